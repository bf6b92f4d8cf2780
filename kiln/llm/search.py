"""Search a table of vectors for the nearest to each of a set of query vectors.

Queries and candidates are each dealt into parts of bounded size.  Every part
of queries meets every part of candidates in one task, which returns its best
few per query, and these are merged.  Neither side is ever held as a whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART_ROWS = 8192
#: Takes queries, candidates (a vector per row each), candidate ids and the
#: ids to leave out; returns positions of queries and candidates and scores.
Best = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray],
                tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    limit = F.lit(float("inf"))
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == limit))
    return vector.isNotNull() & ~bad


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def search(queries: DataFrame, candidates: DataFrame, k: int, best: Best,
           score_type: str = "double", part_rows: int = PART_ROWS) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query.

    Both tables have ``id`` (long) and ``vector`` (array of doubles) that pass
    ``usable``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``.  A candidate with the
    query's id is left out.  Shorter vectors count as padded with zeros.  Rows
    that repeat an id are candidates of their own; a repeated query is
    answered once, by the best over its rows.
    """
    def parts(rows: DataFrame) -> int:
        return max(1, -(-rows.count() // part_rows))

    n_queries, n_candidates = parts(queries), parts(candidates)

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
        ids = right["id"].to_numpy()
        q, c, score = best(_matrix(left["vector"], width), _matrix(right["vector"], width),
                           ids, left["id"].to_numpy())
        return pd.DataFrame({"query_id": left["id"].to_numpy()[q], "vec_id": ids[c], "score": score})

    found = (dealt(queries, "q", n_queries, "c", n_candidates).groupBy("q", "c")
             .cogroup(dealt(candidates, "c", n_candidates, "q", n_queries).groupBy("q", "c"))
             .applyInPandas(meet, f"query_id long, vec_id long, score {score_type}"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))][:k]
