"""Remove passages that an earlier document already has, to the byte.

A string of ``length`` bytes is removed from a document if it also starts in
a document with a smaller id; every first copy stays.

Finding these strings takes the order of all suffixes and, for each suffix, how
far it agrees with a previous or next one from an earlier document (the
longest-previous-factor array).  Sorting every suffix of a large corpus is out
of reach, but equal strings also hold the same smallest hash of a short
sequence of bytes, their anchor.  So:

1. Neighbouring strings with the same anchor form a run.  A hash of anchor and
   content of each run goes to the task in charge of the anchor.  A run that an
   earlier document has as a whole is removed.  What is left open are
   different runs with the same anchor: most lie at the ends of shared passages.
2. The text of the open runs is sent to the same tasks.  Each sorts the
   suffixes it received and compares neighbours in that order.
3. The documents drop the bytes that their removed strings cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.runtime import materialize

#: Bytes of text whose runs one task compares.
PART_BYTES = 16 << 20
#: Bytes of text that a task works on at a time; a longer text is taken whole.
_SLICE = 4 << 20
_CHUNK = 1 << 20
_GRAM = 24
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                               0x27D4EB2F165667C5, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)]
_RUN = np.dtype([("row", "i8"), ("start", "i8"), ("count", "i8"), ("anchor", "u8"), ("content", "u8")])
#: Sorts after all other ids; stands for a null id.
_NO_ID = (1 << 63) - 1


class _Hashes:
    """Hashes of the strings that start at each position, by powers of two."""

    def __init__(self, data: np.ndarray, longest: int):
        self.levels = [(data.astype(np.uint64) + np.uint64(7)) * _ODD[0]]
        while 2 << (len(self.levels) - 1) <= longest:
            step, last = 1 << (len(self.levels) - 1), self.levels[-1]
            both = last[:-step] * _ODD[len(self.levels) % 6] + last[step:]
            self.levels.append(both ^ (both >> np.uint64(31)))

    def of(self, size: int, at: np.ndarray | None = None) -> np.ndarray:
        """Hashes of ``size`` bytes, everywhere or from the positions ``at``."""
        out, offset = None, 0
        for i in reversed(range(len(self.levels))):
            if size >> i & 1:
                part = self.levels[i][offset:] if at is None else self.levels[i][at + offset]
                out = part if out is None else out[:len(part)] * _ODD[2] + part[:len(out)]
                offset += 1 << i
        out = out * _ODD[4]
        return out ^ (out >> np.uint64(32))


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs_of_chunk(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Runs of the texts that lie end to end in ``data``."""
    if len(data) < length:
        return np.zeros(0, dtype=_RUN)
    hashes = _Hashes(data, length)
    anchors = _smallest(hashes.of(_GRAM), length - _GRAM + 1)
    row = np.repeat(np.arange(len(ends)), np.diff(np.r_[0, ends]))
    inside = row[:len(anchors)] == row[length - 1:]
    new = np.r_[True, (anchors[1:] != anchors[:-1]) | (row[1:len(anchors)] != row[:len(anchors) - 1])
                | (inside[1:] != inside[:-1])]
    start = np.flatnonzero(new)
    count = np.diff(np.r_[start, len(anchors)])
    start, count = start[inside[start]], count[inside[start]]
    out = np.zeros(len(start), dtype=_RUN)
    out["row"], out["start"], out["count"], out["anchor"] = row[start], start, count, anchors[start]
    # Strings at every half length cover the run; runs longer than that are rare.
    content = hashes.of(length, start) * _ODD[1] ^ hashes.of(length, start + count - 1)
    for long in np.flatnonzero(count > length):
        middle = np.arange(start[long], start[long] + count[long], length)
        content[long] ^= np.bitwise_xor.reduce(hashes.of(length, middle) * (2 * np.arange(len(middle)) + 1)
                                               .astype(np.uint64))
    out["content"] = (content ^ (count.astype(np.uint64) * _ODD[3])) & np.uint64((1 << 48) - 1)
    return out


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each ends."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8)
    return whole[bounds[0]:bounds[-1]], bounds[1:] - bounds[0]


def find_runs(data: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """All runs of a batch of texts; ``start`` counts from the start of ``data``."""
    out, first, begin = [np.zeros(0, dtype=_RUN)], 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, begin + _CHUNK, side="right")))
        runs = _runs_of_chunk(data[begin:ends[last - 1]], ends[first:last] - begin, length)
        runs["row"] += first
        runs["start"] += begin
        out.append(runs)
        first, begin = last, int(ends[last - 1])
    return np.concatenate(out)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of bounded size."""
    for batch in batches:
        _, ends = _bytes_of(batch.column("text"))
        first, begin = 0, 0
        while first < len(ends):
            last = max(first + 1, int(np.searchsorted(ends, begin + _SLICE, side="right")))
            yield batch.slice(first, last - first)
            first, begin = last, int(ends[last - 1])


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Slices of an array as binary values."""
    values = np.ascontiguousarray(values)
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def _by_key(key: np.ndarray, name: str, columns: dict[str, np.ndarray], kind=np.int64) -> pa.RecordBatch:
    """One row per key (sorted), with the values of each column packed."""
    bounds = np.r_[np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else [], len(key)].astype(np.int64)
    arrays = [pa.array(key[bounds[:-1]].astype(kind)), *(_binary(v, bounds) for v in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, names=[name, *columns])


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), dtype=kind)


def _part(anchors: np.ndarray, parts: int) -> np.ndarray:
    return ((anchors >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def _split48(content: np.ndarray) -> dict[str, np.ndarray]:
    return {"low": content.astype("<u4"), "high": (content >> np.uint64(32)).astype("<u2")}


def _joined48(table: pa.Table) -> np.ndarray:
    return (_unpacked(table, "high", "<u2").astype(np.uint64) << np.uint64(32)) | _unpacked(table, "low", "<u4")


def _to_documents(doc: np.ndarray, marks: np.ndarray, parts: int) -> pa.Table:
    """Pack what was found about documents by the task that gathers it."""
    home = _part(doc.view(np.uint64) * _ODD[0], parts)
    order = np.argsort(home, kind="stable")
    return pa.Table.from_batches([
        _by_key(home[order], "home", {"doc": doc[order], "marks": marks[order]}, np.int32)])


def _gather(table: pa.Table, kind: str) -> pa.Table:
    """One row per document with all that was found about it."""
    doc, marks = _unpacked(table, "doc", "<i8"), _unpacked(table, "marks", kind)
    order = np.argsort(doc, kind="stable")
    return pa.Table.from_batches([_by_key(doc[order], "doc", {"marks": marks[order]})])


def _compare_runs(table: pa.Table, parts: int) -> pa.Table:
    """Which runs an earlier document has, and which stay open."""
    anchor, content, doc = _unpacked(table, "anchor", "<u4"), _joined48(table), _unpacked(table, "doc", "<i8")
    order = np.lexsort((doc, content, anchor))
    anchor, content, doc = anchor[order], content[order], doc[order]
    new_anchor = np.r_[True, anchor[1:] != anchor[:-1]]
    first = np.flatnonzero(new_anchor | np.r_[True, content[1:] != content[:-1]])
    earliest = np.repeat(doc[first], np.diff(np.r_[first, len(doc)]))
    gone = doc > earliest
    # Of each anchor: are there different runs, from different documents?
    group = np.cumsum(new_anchor)[first] - 1
    bounds = np.flatnonzero(new_anchor[first])
    several = np.minimum.reduceat(doc[first], bounds) != np.maximum.reduceat(doc[first], bounds)
    is_open = np.zeros(len(doc), dtype=bool)
    is_open[first[several[group]]] = True
    chosen = np.flatnonzero(gone | is_open)
    # The highest bit tells open runs from removed ones.
    marks = content[chosen] | (is_open[chosen].astype(np.uint64) << np.uint64(63))
    return _to_documents(doc[chosen], marks, parts)


def _compare_suffixes(table: pa.Table, length: int, parts: int) -> pa.Table:
    """Strings of open runs that an earlier document has, as
    (content of the run, first and last string) triples."""
    doc, content = _unpacked(table, "doc", "<i8"), _unpacked(table, "content", "<u8")
    sizes, data = _unpacked(table, "size", "<i8"), _unpacked(table, "text", "u1")
    counts = sizes - length + 1
    run = np.repeat(np.arange(len(doc)), counts)
    place = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts = (np.cumsum(sizes) - sizes)[run] + place
    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[starts].view(f"S{length}").ravel()
    order = np.argsort(doc[run], kind="stable")
    order = order[np.argsort(suffixes[order], kind="stable")]
    # Equal suffixes follow each other, the earliest document first: the
    # previous smaller position of each is the head of its group.
    ordered = suffixes[order]
    heads = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    earliest = np.repeat(doc[run[order[heads]]], np.diff(np.r_[heads, len(order)]))
    gone = np.zeros(len(run), dtype=bool)
    gone[order] = doc[run[order]] > earliest
    at = np.flatnonzero(gone)
    breaks = np.r_[True, (np.diff(at) != 1) | (np.diff(run[at]) != 0)] if len(at) else np.zeros(0, dtype=bool)
    low = at[breaks]
    high = at[np.r_[breaks[1:], True]] if len(at) else at
    triples = np.stack([content[run[low]], place[low].astype(np.uint64), place[high].astype(np.uint64)], axis=1)
    return _to_documents(doc[run[low]], np.ascontiguousarray(triples).view("V24").ravel(), parts)


def _keys(row: np.ndarray, content: np.ndarray) -> np.ndarray:
    """One number for a row of a batch and the content of a run."""
    return (content + row.astype(np.uint64) * _ODD[1]) * _ODD[0]


def _marks(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """Packed values of a binary column, and the row of each."""
    rows = [x or b"" for x in column.to_pylist()]
    values = np.frombuffer(b"".join(rows), dtype=kind)
    return values, np.repeat(np.arange(len(rows)), [len(r) // values.itemsize for r in rows])


def remove_repeated_spans(documents: DataFrame, length: int = 50, part_bytes: int = PART_BYTES,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts in a document with a smaller id.

    Returns a row per row of ``documents``: the id, ``kept`` (the remaining
    bytes) and ``removed`` (start and end of each removed stretch, in bytes).
    Texts count as UTF-8; null is empty.  Strings are judged on the input, not
    on what is left.  Rows with the same id never match each other.  A null
    id counts as larger than all others.  ``length`` is 32 or more.
    """
    if length < 32:
        raise ValueError("length must be at least 32")
    own_id = F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc")
    rows = documents.select(own_id, F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // part_bytes) or 1

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            runs = find_runs(*_bytes_of(batch.column("text")), length)
            part = _part(runs["anchor"], parts)
            order = np.argsort(part, kind="stable")
            runs = runs[order]
            doc = batch.column("doc").to_numpy()[runs["row"]]
            yield _by_key(part[order], "part", {"anchor": runs["anchor"].astype("<u4"),
                                                **_split48(runs["content"]), "doc": doc}, np.int32)

    def send_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, ends = _bytes_of(batch.column("text"))
            runs = find_runs(data, ends, length)
            marks, row = _marks(batch.column("marks"), "<u8")
            asked = marks >> np.uint64(63) == 1
            wanted = _keys(row[asked], marks[asked] & np.uint64((1 << 48) - 1))
            keys, first = np.unique(_keys(runs["row"], runs["content"]), return_index=True)
            runs = runs[first[np.isin(keys, wanted)]]
            part = _part(runs["anchor"], parts)
            order = np.argsort(part, kind="stable")
            runs, part = runs[order], part[order]
            sizes = runs["count"] + length - 1
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            text = data[np.repeat(runs["start"], sizes) + inside]
            packed = _by_key(part, "part", {"doc": batch.column("doc").to_numpy()[runs["row"]],
                                            "content": runs["content"], "size": sizes}, np.int32)
            cuts = np.searchsorted(part, packed.column("part").to_numpy())
            bounds = np.r_[0, np.cumsum(sizes)][np.r_[cuts, len(part)]]
            yield packed.append_column("text", _binary(text, bounds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            data, ends = _bytes_of(batch.column("text"))
            runs = find_runs(data, ends, length)
            keys = _keys(runs["row"], runs["content"])
            marks, row = _marks(batch.column("marks"), "<u8")
            whole = marks >> np.uint64(63) == 0
            gone = runs[np.isin(keys, _keys(row[whole], marks[whole]))]
            low, high = [gone["start"]], [gone["start"] + gone["count"] - 1 + length]
            spans, row = _marks(batch.column("spans"), "V24")
            spans = spans.view("<u8").reshape(-1, 3)
            wanted = _keys(row, spans[:, 0])
            order = np.argsort(wanted, kind="stable")
            left = np.searchsorted(wanted[order], keys, side="left")
            several = np.searchsorted(wanted[order], keys, side="right") - left
            run = np.repeat(np.arange(len(runs)), several)
            which = order[np.repeat(left, several) + np.arange(len(run))
                          - np.repeat(np.cumsum(several) - several, several)]
            low.append(runs["start"][run] + spans[which, 1].astype(np.int64))
            high.append(runs["start"][run] + spans[which, 2].astype(np.int64) + length)
            edge = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(edge, np.concatenate(low), 1)
            np.add.at(edge, np.concatenate(high), -1)
            covered = np.cumsum(edge)[:-1] > 0
            begins = np.r_[0, ends[:-1]]
            kept = np.r_[0, np.cumsum(~covered)]
            # A stretch ends where its document does, even if the next one starts with another.
            first = np.zeros(len(data) + 1, dtype=bool)
            first[begins] = True
            starts = np.flatnonzero(covered & (first[:-1] | ~np.r_[False, covered[:-1]]))
            stops = np.flatnonzero(covered & (np.r_[first[1:-1], True][:len(data)] | ~np.r_[covered[1:], False])) + 1
            owner = np.searchsorted(ends, starts, side="right")
            spans_of = np.searchsorted(owner, np.arange(len(ends) + 1)).astype(np.int32)
            removed = pa.ListArray.from_arrays(pa.array(spans_of), pa.StructArray.from_arrays(
                [pa.array(starts - begins[owner]), pa.array(stops - begins[owner])], names=["start", "end"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), _binary(data[~covered], np.r_[0, kept[ends]]), removed],
                names=["doc", "kept", "removed"])

    packed = "part int, anchor binary, low binary, high binary, doc binary"
    found = "home int, doc binary, marks binary"

    def per_document(packed: DataFrame, kind: str, name: str) -> DataFrame:
        return materialize(packed.groupBy("home").applyInArrow(
            lambda t: _gather(t, kind), "doc long, marks binary"), name)

    marks = per_document(rows.mapInArrow(send_runs, packed).groupBy("part")
                         .applyInArrow(lambda t: _compare_runs(t, parts), found), "<u8", "run-marks")
    spans = per_document(
        rows.join(marks, "doc").select("doc", "text", "marks")
        .mapInArrow(send_open, "part int, doc binary, content binary, size binary, text binary")
        .groupBy("part").applyInArrow(lambda t: _compare_suffixes(t, length, parts), found),
        "V24", "span-marks").withColumnRenamed("marks", "spans")
    result = (rows.join(marks, "doc", "left").join(spans, "doc", "left").select("doc", "text", "marks", "spans")
              .mapInArrow(cut, "doc long, kept binary, removed array<struct<start: long, end: long>>"))
    return result.select(F.nullif("doc", F.lit(_NO_ID)).alias(id_col), "kept", "removed")
