"""Vector searches against brute force, on random vectors built here."""

import numpy as np
from pyspark.sql import functions as F

from kiln.llm import exact_search, nearest

ODD = [(9001, None), (9002, [1.0, None]), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16)]


def vectors(spark, n=1500, copies=200):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((12, 16))
    table = centres[rng.integers(0, 12, n)] + 0.6 * rng.standard_normal((n, 16))
    table[:copies] = table[0]  # one vector many times: ties
    rows = [(i, v.tolist()) for i, v in enumerate(table)] + ODD
    return table, spark.createDataFrame(rows, "vec_id long, embedding array<double>") \
        .withColumns({"id": F.lit("x"), "score": F.lit(1), "q": F.lit(2)})


def expected(scores, own, k):
    ids = np.arange(len(scores))
    return [int(i) for i in np.lexsort((ids, -scores)) if i != own][:k]


def test_exact_search(spark):
    table, rows = vectors(spark)
    whole = np.floor(table * 1024).astype(np.int64)
    out = exact_search.exact_top_k(rows, F.col("vec_id") % 100 == 0, k=10).toPandas()
    assert set(out.query_id) == set(range(0, 1500, 100))
    for q, found in out.groupby("query_id"):
        scores = whole @ whole[q]
        found = found.sort_values("rank")
        assert found.vec_id.tolist() == expected(scores, q, 10)
        assert found.score.tolist() == scores[found.vec_id].tolist()


def test_exact_search_of_very_large_numbers(spark):
    rows = spark.createDataFrame([(i, [2.0 ** 18 + i, 3.0, -1.0]) for i in range(30)],
                                 "vec_id long, embedding array<double>")
    out = exact_search.exact_top_k(rows, F.col("vec_id") == 0, k=2, scale=1 << 12).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(out, key=lambda r: r["rank"])] == [
        (i, (2 ** 18 * (2 ** 18 + i) + 10) << 24) for i in (29, 28)]


def test_nearest_neighbours_recall(spark):
    table, rows = vectors(spark)
    out = nearest.nearest_neighbours(rows, F.col("vec_id") % 20 == 0, k=20).toPandas()
    recall = []
    for q, found in out.groupby("query_id"):
        scores = table @ table[q]
        best = np.sort(np.delete(scores, q))[-20]
        assert len(found) == 20 and np.allclose(found.score, scores[found.vec_id])
        recall.append((scores[found.vec_id] >= best - 1e-9).mean())
    assert np.mean(recall) >= 0.95


def test_few_and_no_vectors(spark):
    _, rows = vectors(spark)
    few = rows.where("vec_id in (1400, 1401, 1402)")
    for search in (exact_search.exact_top_k, nearest.nearest_neighbours):
        assert search(few, F.col("vec_id") == 1400, k=10).count() == 2
        assert search(rows.limit(0), F.lit(True)).count() == 0
