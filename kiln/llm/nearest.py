"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on a number of random lines, and the projections on
each line are kept sorted.  A query opens a window around its own projection
on every line.  Vectors found in enough windows are candidates; while there
are too few, all windows widen together, which stands for hashing anew with
wider buckets.  Candidates are scored on the original vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.llm.search import search, top, usable


def _best_of_part(k: int, lines: int, threshold: float, share: float, seed: int):
    def best(queries: np.ndarray, candidates: np.ndarray, ids: np.ndarray, own: np.ndarray):
        # One more component makes all candidates equally long, so that the
        # largest inner product is the shortest distance.
        lengths = np.linalg.norm(candidates, axis=1)
        longest = lengths.max()
        level = np.c_[candidates, np.sqrt(np.maximum(longest ** 2 - lengths ** 2, 0))] / longest
        directions = np.random.default_rng(seed).standard_normal((level.shape[1], lines))
        projected = level @ directions
        order = np.argsort(projected, axis=0, kind="stable")
        ranked = np.take_along_axis(projected, order, axis=0).T.copy()
        # A window is a range of places on a line, so the place of each vector tells whether it is inside.
        small = np.uint16 if len(ids) < 1 << 16 else np.uint32
        place = np.empty(ranked.shape, small)
        np.put_along_axis(place, order.T, np.arange(len(ids), dtype=small)[None], axis=1)
        shifted, inside = np.empty_like(place), np.empty(place.shape, bool)
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        centres = unit @ directions[:-1]
        wanted = min(len(ids), int(share * len(ids)) + k + 1)
        widths: list[tuple[np.ndarray, np.ndarray]] = []

        def window(q: int, width: int) -> tuple[np.ndarray, np.ndarray]:
            """Where the window of a query begins and ends on every line."""
            while len(widths) <= width:
                radius = 0.25 * 1.2 ** len(widths)
                widths.append(tuple(np.stack([np.searchsorted(r, c) for r, c in
                                              zip(ranked, (centres + d).T, strict=True)], axis=1)
                                    for d in (-radius, radius)))
            return widths[width][0][q], widths[width][1][q]

        out = [], [], []
        first_width = 0
        for turn, q in enumerate(np.argsort(own, kind="stable")):
            query, width = queries[q], first_width
            low, high = window(q, width)
            while True:
                np.subtract(place, low.astype(small)[:, None], out=shifted)
                np.less(shifted, (high - low).astype(small)[:, None], out=inside)
                # Sums of up to 255 lines fit in the bytes of the answers themselves.
                hits = sum(inside[i:i + 255].view(np.uint8).sum(axis=0, dtype=np.uint8).astype(np.int32)
                           for i in range(0, lines, 255))
                found = np.flatnonzero(hits >= threshold * lines)
                if len(found) >= wanted or (high - low).min() == len(ids):
                    break
                width += 1
                low, high = window(q, width)
            if not turn:  # other queries need about as wide a window as the first
                first_width = max(0, width - 1)
            found = found[ids[found] != own[q]]
            score = np.einsum("ij,j->i", candidates[found], query)
            first = top(score, ids[found], k)
            out[0].append(np.full(len(first), q))
            out[1].append(found[first])
            out[2].append(score[first])
        return tuple(np.concatenate(x) for x in out)

    return best


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, lines: int = 64,
                       threshold: float = 0.7, share: float = 0.35, seed: int = 0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """About the ``k`` vectors with the largest inner product for each query row.

    A candidate lies in the windows of at least ``threshold`` of the ``lines``;
    windows widen until about ``share`` of the vectors are candidates.  More of
    either finds more of the true neighbours and takes longer.  ``is_query`` is
    a condition on the rows; all rows are candidates.  Vectors that are null,
    zero, or hold a null or a component that is not finite take no part.  See
    ``search`` for ties, repeated ids and vectors of unequal length.
    """
    vector = F.col(vector_col)
    kept = vectors.where(usable(vector) & F.exists(vector, lambda x: x != 0)
                         & F.col(id_col).isNotNull())
    as_rows = lambda rows: rows.select(F.col(id_col).alias("id"),
                                       vector.cast("array<double>").alias("vector"))
    return search(as_rows(kept.where(is_query)), as_rows(kept), k,
                  _best_of_part(k, lines, threshold, share, seed))
