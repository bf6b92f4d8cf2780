"""Property checks against brute-force versions on small generated tables."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators.bootstrap import group_mean_ci
from kiln.operators.positions import positions

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", "hot"]), st.integers(-5, 5), st.integers(0, 10_000)),
    min_size=1, max_size=300, unique_by=lambda r: (r[0], r[2]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_positions_equal_row_number(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int, k int")
    got = positions(df, [F.col("v").desc(), "k"], by=["g"], num_partitions=parts)
    want = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(F.col("v").desc(), "k")))
    assert sorted(map(tuple, got.select("g", "k", "position").collect())) == \
        sorted(map(tuple, want.select("g", "k", "position").collect()))


def test_bootstrap_matches_resampling_by_hand(spark):
    rng = np.random.default_rng(7)
    groups = {"few": rng.integers(0, 2, 40).astype(float),
              "ages": np.round(rng.gamma(4.0, 7.0, 400), 1),
              "flat": np.full(25, 3.0)}
    df = spark.createDataFrame([(g, float(v)) for g, vs in groups.items() for v in vs], "g string, y double")
    got = {r["g"]: r for r in group_mean_ci(df, ["g"], "y", n_boot=2000, seed=3).collect()}
    for g, ys in groups.items():
        n, s = len(ys), ys.std(ddof=1)
        means = ys[rng.integers(0, n, (4000, n))].mean(axis=1)
        lo, hi = np.percentile(means, [2.5, 97.5])
        r = got[g]
        assert r["n"] == n and math.isclose(r["mean"], ys.mean(), rel_tol=1e-12, abs_tol=1e-12)
        tol = 0.25 * s / math.sqrt(n) + 1e-12
        assert abs(r["lo"] - lo) <= tol and abs(r["hi"] - hi) <= tol, (g, r, lo, hi)
        assert r["lo"] <= r["mean"] <= r["hi"]
