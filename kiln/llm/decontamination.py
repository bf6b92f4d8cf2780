"""Find the passages that documents share with benchmark items.

The documents are cut into shards, and each shard is indexed once by
``phrase_index``.  The indexes are a table of their own, so that later
benchmarks need no new pass over the texts.  Every window of an item's words is
then searched for in every shard, and the words that it covers are returned as
spans to remove.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.phrase_index import PhraseIndex

SHARD_WORDS = 1 << 19
#: Texts of about so many bytes are split into words at a time.
BATCH_BYTES = 1 << 22
BLOCK_ITEMS = 10_000
#: So many occurrences are located at a time.
_AT_ONCE = 1 << 21
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: ASCII letters and digits, and all bytes of other characters, make words.
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_SPANS = "array<struct<start:long,end:long>>"


def text_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts, and how many each text has."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(texts) else _LOWER[:0]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    counts = np.diff(np.searchsorted(starts, offsets))
    letters = _LOWER[data[inside]]
    ends = np.append(np.searchsorted(np.flatnonzero(inside), starts), len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    return words.dictionary_encode(), counts


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``BATCH_BYTES`` of text."""
    for batch in batches:
        sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=-1)).tolist()
        for first, last in zip(cuts, [*cuts[1:], len(batch)], strict=True):
            yield batch.slice(first, last - first)


def index_documents(documents: DataFrame, window: int = 10, shard_words: int = SHARD_WORDS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Index the words of all documents for phrases of up to ``window`` words.

    Returns a row per shard: ``pieces`` (the documents in it, each with a
    number of its own, since ids may repeat), ``vocabulary`` and ``index``.
    A long document lies in several pieces that overlap by ``window - 1``
    words.  Null and empty texts have no words.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in _slices(batches):
            words, counts = text_words(batch.column(1))
            numbers = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(counts)
            step = max(shard_words, 2 * window) - window + 1
            pieces = [(d, at) for d, n in enumerate(counts.tolist()) for at in range(0, max(n - window + 1, 1), step)]
            sizes = np.array([min(counts[d] - at, step + window - 1) for d, at in pieces])
            shard_of = (np.cumsum(sizes) - 1) // shard_words
            cuts = np.flatnonzero(np.diff(shard_of, prepend=-2, append=1 << 62))
            for first, last in zip(cuts[:-1], cuts[1:], strict=True):
                mine, here = pieces[first:last], sizes[first:last]
                begin = [ends[d] - counts[d] + at for d, at in mine]
                used, local = np.unique(np.concatenate([numbers[b:b + n] for b, n in zip(begin, here, strict=True)]),
                                        return_inverse=True)
                index = PhraseIndex(np.split(local, np.cumsum(here)[:-1]), len(used))
                listed = pa.StructArray.from_arrays(
                    [batch.column(0).take(pa.array([d for d, _ in mine])), pa.array([row + d for d, _ in mine]),
                     pa.array([int(counts[d]) for d, _ in mine]), pa.array([at for _, at in mine])],
                    names=["id", "row", "n_words", "at"])
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, len(mine)], pa.int32()), listed),
                     pa.array([b"\n".join(words.dictionary.take(pa.array(used)).to_pylist())], pa.binary()),
                     pa.array([pickle.dumps(index)], pa.binary())], names=["pieces", "vocabulary", "index"])
            row += len(batch)

    kind = documents.schema[id_col].dataType.simpleString()
    return documents.select(id_col, F.coalesce(text_col, F.lit("")).alias("_text")).mapInArrow(
        build, f"pieces array<struct<id:{kind},row:long,n_words:long,at:long>>, vocabulary binary, index binary")


def item_windows(texts: list[str], window: int) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all items; and each window's first word, length and item."""
    words, counts = text_words(pa.array(texts, pa.large_string()))
    starts = np.cumsum(counts) - counts
    per_item = np.where(counts, np.maximum(counts - window + 1, 1), 0)
    item = np.repeat(np.arange(len(texts)), per_item)
    shift = np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    return words, starts[item] + shift, np.minimum(counts, window)[item], item


def _search(index: PhraseIndex, vocabulary: pa.Array, texts: list[str], window: int):
    """Yield (piece, spans, items) for each piece that a window of an item occurs in."""
    words, first, length, item = item_windows(texts, window)
    known = pc.fill_null(pc.index_in(words.dictionary, value_set=vocabulary), -1)
    numbers = known.to_numpy(zero_copy_only=False).astype(np.int64)[words.indices.to_numpy(zero_copy_only=False)]
    column = np.arange(window) - window + length[:, None]
    phrases = np.where(column >= 0, numbers[np.minimum(first[:, None] + np.maximum(column, 0), len(numbers) - 1)]
                       if len(numbers) else 0, -1)
    low, high = index.find(phrases, length)
    found = np.flatnonzero(high > low)
    change = np.zeros(int(index.first[-1]) + 1, np.int64)
    met = np.zeros(0, np.int64)
    many = np.cumsum(high[found] - low[found]) // _AT_ONCE
    for some in np.split(found, np.flatnonzero(np.diff(many)) + 1):
        n = high[some] - low[some]
        which = np.repeat(some, n)
        piece, offset = index.locate(np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + low[which])
        start = index.starts[piece] + offset
        np.add.at(change, start, 1)
        np.add.at(change, start + length[which], -1)
        met = np.union1d(met, piece * len(texts) + item[which])
    edges = np.flatnonzero(np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0))
    starts, ends = edges[::2], edges[1::2]
    owner = np.searchsorted(index.starts, starts, side="right") - 1
    item_owner, met = np.divmod(met, max(len(texts), 1))
    for piece in np.unique(owner):
        mine, begin = owner == piece, index.starts[piece]
        yield (int(piece), list(zip((starts[mine] - begin).tolist(), (ends[mine] - begin).tolist(), strict=True)),
               met[item_owner == piece].tolist())


def _merged(spans: pd.Series) -> pd.Series:
    """Each list of spans in order, with spans that touch made one."""
    def merge(listed) -> list[tuple[int, int]]:
        out: list[list[int]] = []
        for start, end in sorted((s["start"], s["end"]) for s in listed):
            if out and start <= out[-1][1]:
                out[-1][1] = max(out[-1][1], end)
            else:
                out.append([start, end])
        return [tuple(s) for s in out]
    return spans.map(merge)


def shared_passages(indexes: DataFrame, items: DataFrame, window: int = 10, block_items: int = BLOCK_ITEMS,
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Find the windows of all items in the documents of ``index_documents``.

    A window is ``window`` words in a row; a shorter item is one window, and an
    item without words has none.  Returns a row per document: its id,
    ``n_words``, ``spans`` (numbers of the first and last + 1 word of what
    windows cover, merged) and ``items`` (ids of the items found, as sorted
    strings; a null id is an empty one).  Items are searched for in blocks, so neither their number nor
    that of the documents is bounded.  ``indexes`` must be a written table.
    """
    texts = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"),
                         F.coalesce(item_text, F.lit("")).alias("text"))
    n_blocks = max(1, -(-items.count() // block_items))
    blocks = texts.groupBy(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("text").alias("texts")).drop("block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, at, vocabulary, index, ids, words in zip(*batch.columns, strict=True):
                row, at, ids = row.as_py(), at.as_py(), ids.as_py()
                known = pa.array(vocabulary.as_py().split(b"\n"), pa.large_binary())
                found = [(row[p], [{"start": s + at[p], "end": e + at[p]} for s, e in spans], [ids[i] for i in met])
                         for p, spans, met in _search(pickle.loads(index.as_py()), known, words.as_py(), window)]
                if found:
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f, strict=True)) for f in found], schema)

    schema = pa.schema([("row", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", pa.list_(pa.string()))])
    hits = (indexes.select("pieces.row", "pieces.at", "vocabulary", "index").crossJoin(blocks)
            .mapInArrow(search, f"row long, spans {_SPANS}, items array<string>")
            .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans"),
                                F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
            .withColumn("spans", F.pandas_udf(_merged, _SPANS)("spans")))
    documents = indexes.select(F.inline("pieces")).where("at = 0")
    empty = F.array().cast
    return documents.join(hits, "row", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("spans", empty(_SPANS)).alias("spans"),
        F.coalesce("items", empty("array<string>")).alias("items"))
