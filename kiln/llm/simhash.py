"""Near-duplicate documents by SimHash fingerprints within a bit distance.

A fingerprint has 64 bits.  To find all pairs that differ in at most ``d``
bits, the bits are cut into ``d // 2 + 1`` segments: ``d`` differing bits
cannot put two into each of them, so one segment differs in at most one bit.  Every
fingerprint is indexed under each segment with each of its bits deleted in
turn; two segments that differ in at most one bit agree in one of these
variants.  Fingerprints that meet under a variant are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.components import connected_components
from kiln.runtime import materialize

SEED = 42
#: For every byte value, its eight bits, lowest first.
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
#: A run up to this length is compared by shifting whole batches.
_SHORT_RUN = 32


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of ``text`` as a signed 64-bit number.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; without words, and
    for null, the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(line, SEED)]
    else:
        ends = (np.cumsum([len(w) + 1 for w in words]) - 1).tolist()
        starts = [0, *(e + 1 for e in ends[:-1])]
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[s:e], SEED)
                  for s, e in zip(starts, ends[shingle_words - 1:], strict=False)]
    lanes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(lanes[:, i], minlength=256) @ _BITS for i in range(8)])
    bits = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(texts: F.Column, shingle_words: int) -> F.Column:
    """Column of SimHash fingerprints of a text column."""
    @F.pandas_udf("long")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in column], dtype="int64")

    return of(texts)


def _variant_masks(segments: int) -> list[int]:
    """For every bit of the fingerprint, the mask of its segment without it."""
    edges = [round(i * 64 / segments) for i in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:], strict=False):
        whole = (1 << high) - (1 << low)
        masks += [whole & ~(1 << bit) for bit in range(low, high)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _spanning_links(prints: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect what is connected within ``distance``: fewer than
    there are fingerprints, however many of them are close to each other."""
    group = np.arange(len(prints))
    out = []
    for i in range(1, len(prints)):
        near = np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= distance)
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            out += [(i, int(near[f])) for f in first]
            group[i] = groups[0]
            if len(groups) > 1:
                group[:i][np.isin(group[:i], groups[1:])] = groups[0]
    return out


def _links_of_runs(frame: pd.DataFrame, distance: int) -> pd.DataFrame:
    """Links between fingerprints that stand under the same variant; rows of
    a variant follow each other."""
    bit, key = frame["bit"].to_numpy(), frame["variant"].to_numpy()
    prints = frame["print"].to_numpy().view(np.uint64)
    starts = np.flatnonzero(np.r_[True, (bit[1:] != bit[:-1]) | (key[1:] != key[:-1])])
    sizes = np.diff(np.r_[starts, len(frame)])
    run_end = np.repeat(starts + sizes, sizes)
    a, b = [], []
    at = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= _SHORT_RUN), sizes))
    for shift in range(1, _SHORT_RUN):
        at = at[at + shift < run_end[at]]
        if not len(at):
            break
        near = at[np.bitwise_count(prints[at] ^ prints[at + shift]) <= distance]
        a.append(near)
        b.append(near + shift)
    for k in np.flatnonzero(sizes > _SHORT_RUN):
        low = starts[k]
        if pairs := np.array(_spanning_links(prints[low:low + sizes[k]], distance)).T.tolist():
            a.append(np.array(pairs[0]) + low)
            b.append(np.array(pairs[1]) + low)
    a, b = (np.concatenate([np.zeros(0, dtype=np.int64), *x]) for x in (a, b))
    signed = prints.view(np.int64)
    return pd.DataFrame({"a": signed[a], "b": signed[b]}).drop_duplicates()


def near_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the fingerprints (column ``print``,
    distinct) differing in at most ``distance`` bits.

    Every such pair is connected by links, if not always by one of its own.
    """
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for frame in frames:
            if rest is not None:
                frame = pd.concat([rest, frame], ignore_index=True)
            last = frame.iloc[-1]
            open_from = int(np.flatnonzero((frame["bit"] != last["bit"]).to_numpy()
                                           | (frame["variant"] != last["variant"]).to_numpy())
                            .max(initial=-1)) + 1
            if open_from:
                yield _links_of_runs(frame.iloc[:open_from], distance)
            rest = frame.iloc[open_from:]
        if rest is not None:
            yield _links_of_runs(rest, distance)

    masks = F.array(*[F.lit(m).cast("long") for m in _variant_masks(distance // 2 + 1)])
    variants = (prints.select("print", F.posexplode(masks).alias("bit", "mask"))
                .select("bit", F.expr("print & mask").alias("variant"), "print"))
    return (variants.repartition("bit", "variant").sortWithinPartitions("bit", "variant")
            .mapInPandas(links, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, shingle_words: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``documents``: the id, ``fingerprint`` (long)
    and ``component_id``, the smallest id of the group.  Null and empty texts
    have fingerprint 0 and form a group like any other.  Rows with a null id
    have a group, but never name it; a group of null ids only has a null
    ``component_id``.  Other columns are ignored.

    Equal fingerprints are collapsed first, so thousands of copies cost as
    much as one.
    """
    rows = materialize(documents.select(
        F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("print")),
        "fingerprints")
    prints = materialize(rows.groupBy("print").agg(F.min("id").alias("first")), "distinct-prints")
    roots = connected_components(near_links(prints.select("print"), distance))
    rooted = (prints.join(roots.toDF("print", "root"), "print", "left")
              .select("print", "first", F.coalesce("root", "print").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(smallest, "root").select("print", "component_id")
    return (rows.join(groups, "print")
            .select(F.col("id").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))
