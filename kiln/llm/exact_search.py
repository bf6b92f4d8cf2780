"""Exact search for the largest inner products by columnar branch and bound.

Candidates lie in vertical layout, one row per dimension.  Scores grow by a
block of dimensions at a time.  After each block, the length of what remains
of query and candidate bounds the rest of the score; candidates that cannot
reach the best ``k`` any more are dropped and the others moved together.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.search import search, top, usable

_BLOCK = 8
#: Whole numbers up to here are exact in double precision.
_EXACT = 2.0 ** 53


def _best_of_part(k: int):
    def best(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, own: np.ndarray):
        columns = np.ascontiguousarray(candidates.T)
        blocks = range(0, len(columns), _BLOCK)

        def rest(matrix: np.ndarray) -> list[np.ndarray]:
            """Length of the vectors from the end of each block on, rounded up."""
            return [np.sqrt((matrix[b + _BLOCK:] ** 2).sum(axis=0)) * (1 + 1e-9) for b in blocks]

        left_q, left_c = rest(queries.T), rest(columns)
        largest = (np.linalg.norm(queries, axis=1).max(initial=0)
                   * np.linalg.norm(candidates, axis=1).max(initial=0))
        exact = largest < _EXACT
        out = [], [], []
        for q, query in enumerate(queries):
            alive = np.flatnonzero(ids != own[q])
            values, score = columns, np.zeros(len(ids))
            if len(alive) < len(ids):
                values, score = columns[:, alive], score[alive]
            for n, b in enumerate(blocks):
                score = score + query[b:b + _BLOCK] @ values[b:b + _BLOCK]
                if len(alive) <= k:
                    continue
                slack = left_q[n][q] * left_c[n][alive]
                sure = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= sure - largest * 1e-12
                if 2 * np.count_nonzero(keep) < len(alive):
                    alive, score, values = alive[keep], score[keep], values[:, keep]
            if exact:
                whole = score.astype(np.int64)
            else:  # too large for doubles: add up the survivors in whole numbers
                limit = np.iinfo(np.int64)
                sums = [sum(int(a) * int(b) for a, b in zip(query, candidates[c], strict=True))
                        for c in alive]
                whole = np.array([min(max(s, limit.min + 1), limit.max) for s in sums], dtype=np.int64)
            first = top(whole, ids[alive], k)
            out[0].append(np.full(len(first), q))
            out[1].append(alive[first])
            out[2].append(whole[first])
        return tuple(np.concatenate(x) for x in out)

    return best


def exact_top_k(vectors: DataFrame, is_query, k: int = 10, scale: int = 1024,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query row.

    Every component x counts as the whole number floor(``scale`` * x).
    ``is_query`` is a condition on the rows; all rows are candidates.  Vectors
    that are null or hold a null or a component that is not finite take no
    part.  See ``search`` for ties, repeated ids and vectors of unequal length.
    """
    whole = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    kept = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull())
    as_rows = lambda rows: rows.select(F.col(id_col).alias("id"), whole.alias("vector"))
    return search(as_rows(kept.where(is_query)), as_rows(kept), k, _best_of_part(k), "long")
