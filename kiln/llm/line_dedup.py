"""Remove lines that recur in many documents.

Hashes of all lines are range-partitioned and sorted by hash, document and
position.  Each partition is then read as a stream that counts the documents
of a line and passes its occurrences on once there are enough.  What comes
back per document is a compressed bitmap of the lines to keep, not text.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.runtime import materialize

_SPACE = " \t\n\x0b\x0c\r"
_OCCURRENCE = ["line", "doc", "body", "position"]
#: Kinds of rows that a sorted partition returns: an occurrence of a frequent
#: line, one of a line that may go on in another partition, and the number of
#: documents (in ``position``) that such a line has here.
_FREQUENT, _OPEN, _COUNT = 0, 1, 2


def lines(text: Column) -> Column:
    """The lines of a text; null and the empty text have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What lines are compared by: no outer ASCII white space, A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _stream(frames: Iterator[pd.DataFrame], min_documents: int) -> Iterator[pd.DataFrame]:
    """Read sorted occurrences; hold back fewer than ``min_documents`` documents."""
    held, hot, first = None, None, True

    def as_kind(rows: pd.DataFrame, kind: int) -> pd.DataFrame:
        return rows.assign(kind=np.int32(kind))

    def counted(line: int, documents: int) -> pd.DataFrame:
        return pd.DataFrame({"line": [line], "doc": [0], "body": [0], "position": [documents],
                             "kind": np.array([_COUNT], dtype=np.int32)})

    for frame in frames:
        if hot is not None:
            more = int(np.searchsorted(frame["line"].to_numpy(), hot, side="right"))
            if more:
                yield as_kind(frame.iloc[:more], _FREQUENT)
            if more == len(frame):
                continue
            frame, hot = frame.iloc[more:], None
        if held is not None:
            frame, held = pd.concat([held, frame], ignore_index=True), None
        line, doc, body = (frame[c].to_numpy() for c in ("line", "doc", "body"))
        new_line = np.r_[True, line[1:] != line[:-1]]
        new_doc = new_line | np.r_[True, (doc[1:] != doc[:-1]) | (body[1:] != body[:-1])]
        starts = np.flatnonzero(new_line)
        documents = np.add.reduceat(new_doc.astype(np.int64), starts)
        frequent = np.repeat(documents >= min_documents, np.diff(np.r_[starts, len(frame)]))
        end = starts[-1]
        if first and len(starts) > 1:  # this line may have begun in the partition before
            first = False
            yield counted(line[0], documents[0])
            if documents[0] < min_documents:
                yield as_kind(frame.iloc[:starts[1]], _OPEN)
        if documents[-1] >= min_documents:
            hot, first = line[-1], False
            yield counted(hot, documents[-1])
            yield as_kind(frame[frequent], _FREQUENT)
        else:
            yield as_kind(frame.iloc[:end][frequent[:end]], _FREQUENT)
            held = frame.iloc[end:]
    if held is not None:
        yield counted(held["line"].iloc[0], len(held[["doc", "body"]].drop_duplicates()))
        yield as_kind(held, _OPEN)


def frequent_line_bitmaps(documents: DataFrame, min_documents: int = 10,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the lines to drop: those whose key is found in ``min_documents`` or
    more documents, wherever they stand.

    Returns a row for each document that loses a line: ``doc`` and ``body``
    (hashes of its id and its text), ``n_dropped``, and ``keep``, a deflated
    bitmap of its lines, lowest bit first, in which a line to keep is 1.  Lines of white
    space only are never dropped.  Rows equal in id and text count as one
    document; rows that share the id only are different documents.
    """
    exploded = documents.select(_doc(id_col), _body(text_col),
                                F.posexplode(lines(F.col(text_col))).alias("position", "text"))
    occurrences = materialize(
        exploded.withColumn("key", line_key(F.col("text"))).where("key != ''")
        .select(F.xxhash64("key").alias("line"), "doc", "body", F.col("position").cast("long"))
        .distinct(), "line-hashes")
    streamed = materialize(
        occurrences.repartitionByRange("line", "doc", "body").sortWithinPartitions(*_OCCURRENCE)
        .mapInPandas(lambda frames: _stream(frames, min_documents),
                     "line long, doc long, body long, position long, kind int"), "frequent-lines")
    across = (streamed.where(F.col("kind") == _COUNT).groupBy("line")
              .agg(F.sum("position").alias("n")).where(F.col("n") >= min_documents).select("line"))
    dropped = (streamed.where(F.col("kind") == _FREQUENT)
               .union(streamed.where(F.col("kind") == _OPEN).join(across, "line", "left_semi")
                      .select(streamed.columns)))

    @F.pandas_udf("binary")
    def bitmap(positions: pd.Series) -> pd.Series:
        def of(drop: np.ndarray) -> bytes:
            keep = np.ones((int(max(drop)) // 64 + 1) * 64, dtype=np.uint8)
            keep[drop] = 0
            return zlib.compress(np.packbits(keep, bitorder="little").tobytes())
        return positions.map(of)

    return (dropped.groupBy("doc", "body").agg(F.collect_list("position").alias("positions"))
            .select("doc", "body", F.size("positions").cast("long").alias("n_dropped"),
                    bitmap("positions").alias("keep")))


def _doc(id_col: str) -> Column:
    return F.xxhash64(F.col(id_col)).alias("doc")


def _body(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("body")


def drop_lines(documents: DataFrame, bitmaps: DataFrame,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply the bitmaps of ``frequent_line_bitmaps`` to the same documents.

    Keeps all rows and columns.  A document that loses lines has the others,
    joined by a line feed, as its text; any other is unchanged.  The column
    ``_dropped`` holds the number of lines lost.
    """
    @F.pandas_udf("array<long>")
    def words(keep: pd.Series) -> pd.Series:
        return keep.map(lambda b: np.frombuffer(zlib.decompress(b), dtype="<i8"))

    marks = bitmaps.select(F.col("doc").alias("_doc"), F.col("body").alias("_body"),
                           F.col("n_dropped").alias("_dropped"), words("keep").alias("_keep"))
    named = documents.withColumns({"_doc": _doc(id_col), "_body": _body(text_col)})
    # Lines after the last dropped one lie beyond the bitmap, which ends there.
    kept = F.filter(lines(F.col(text_col)), lambda _, i: F.coalesce(
        F.getbit(F.get(F.col("_keep"), (i / 64).cast("int")), i % 64), F.lit(1)) == 1)
    return (named.join(marks, ["_doc", "_body"], "left")
            .withColumn(text_col, F.when(F.col("_keep").isNull(), F.col(text_col))
                        .otherwise(F.array_join(kept, "\n")))
            .select(*documents.columns, F.coalesce("_dropped", F.lit(0)).alias("_dropped")))
