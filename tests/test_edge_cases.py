"""Unusual inputs; all rows are made up for these tests."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.functions.values import json_leaf, json_number
from kiln.operators import density, feeds
from kiln.operators.bootstrap import group_mean_ci
from kiln.operators.positions import positions
from kiln.plans.feeds import run_folder_job
from kiln.sources.csv import read_csv_table
from kiln.streaming.words import word_frequencies_stream


def test_null_groups_keep_their_rows(spark):
    df = spark.createDataFrame([(None, 2), (None, 1), ("a", 3)], "g string, v int")
    assert {tuple(r) for r in positions(df, ["v"], by=["g"]).collect()} == {(None, 1, 1), (None, 2, 2), ("a", 3, 1)}
    df = df.select("g", F.col("v").cast("string").alias("k"), F.col("v").cast("double").alias("x"))
    assert feeds.adaptive_top_k(df, ["g"], "k", "x", 0.0).count() == 3


def test_lines_with_very_many_quoted_fields(spark):
    line = ",".join(f'"a,""{i}"""' for i in range(20_000))
    row = spark.createDataFrame([(line,), ('a,,"b",',)], "line string").select(feeds.split_csv(F.col("line")))
    wide, short = (r[0] for r in row.collect())
    assert len(wide) == 20_000 and wide[7] == 'a,"7"' and short == ["a", "", "b", ""]


def test_constant_values_have_no_bandwidth(spark):
    df = spark.createDataFrame([(7.25,)] * 50, "v double").repartition(7)
    assert density.bandwidths(df, "v").first()["bandwidth"] == 0
    assert density.kernel_density(df, "v").where("y is not null").count() == 0
    assert density.group_density(df, "v").count() == 0


@pytest.mark.parametrize(("text", "expected"), [
    ("12345678901234567890", "12345678901234567890"), ("+007", "7"), ("-0012", "-12"), ("000", "0"),
    ("1e999", "null"), ("12.0", "12"), ("1.5", "1.5"), ("", "null")])
def test_numbers_of_feeds_as_json(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(json_leaf(F.col("t"))).first()[0]
    assert got == expected


def test_large_whole_numbers_are_integers(spark):
    got = spark.createDataFrame([(1e16,), (-0.0,)], "v double").select(json_number(F.col("v"))).collect()
    assert [r[0] for r in got] == ["10000000000000000", "0"]


def test_intervals_of_small_groups_match_direct_resampling(spark):
    rng = np.random.default_rng(4)
    groups = {n: rng.lognormal(size=n) for n in (2, 3, 5, 12, 30, 4000)}
    df = spark.createDataFrame([(n, float(v)) for n, vs in groups.items() for v in vs], "g int, v double")
    for r in group_mean_ci(df, ["g"], "v").collect():
        values = groups[r["g"]]
        means = [rng.choice(values, len(values)).mean() for _ in range(4000)]
        allowed = 0.25 * values.std(ddof=1) / len(values) ** 0.5
        assert abs(r["lo"] - min(np.quantile(means, 0.025), values.mean())) <= allowed
        assert abs(r["hi"] - max(np.quantile(means, 0.975), values.mean())) <= allowed


def test_word_stream_reads_a_table_of_many_files(spark, tmp_folder):
    df = spark.createDataFrame([(1, i, "ash clay ash") for i in range(9)], "book_id long, line_no int, text string")
    df.repartition(3).write.parquet(f"{tmp_folder}/book_lines.parquet")
    assert {tuple(r) for r in word_frequencies_stream(spark, tmp_folder).select("word", "n").collect()} == \
        {("ash", 18), ("clay", 9)}


def test_number_columns_may_hold_missing_tokens(spark, tmp_folder):
    with open(f"{tmp_folder}/t.csv", "w", encoding="utf-8") as fh:
        fh.write("a,b,c\n1,NA,x\nNA,2.5,null\n")
    df = read_csv_table(spark, f"{tmp_folder}/t.csv")
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert [tuple(r) for r in df.collect()] == [(1, None, "x"), (None, 2.5, None)]


def test_a_later_folder_run_reports_only_new_files(spark, tmp_folder):
    landing, out = f"{tmp_folder}/landing", f"{tmp_folder}/out"
    import os
    os.makedirs(landing)

    def land(name: str, text: str) -> None:
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write(text)

    land("acme corp 5%-analytics-all-pages-mom-counts-20240101-20240131.csv", "visits,views\n3,4\n")
    late = "2999-01-01 08:00:00"
    assert run_folder_job(spark, landing, out, late, {"queues": "q"}) == 1
    assert run_folder_job(spark, landing, out, late, {"queues": "q"}) == 0
    land("other-analytics-all-pages-mom-counts-20240101-20240131.csv", "visits\n1\n")
    assert run_folder_job(spark, landing, out, "2999-01-01 09:00:00", {"queues": "q"}) == 1
    texts = [open(f"{d}/{f}", encoding="utf-8").read() for d, _, fs in os.walk(f"{out}/reports") for f in fs]
    data = {json.loads(t)["advertiser"]: json.loads(t)["data"] for t in texts}
    assert data == {"acme corp 5%": {"all": {"pages": {"visits": 3, "views": 4}}}, "other": {"all": {"pages": {"visits": 1}}}}


def test_repeated_names_stay_apart_in_wide_headers(spark):
    headers = {"few": ["a", "a", "a.1", "b", "a.1", "a"], "wide": ["v"] * 20_000}
    rows = spark.createDataFrame([(p, h, h[:-1]) for p, h in headers.items()], "path string, header array<string>, row array<string>")
    found = {p: [] for p in headers}
    for r in feeds.name_fields(rows).orderBy("path", "col_no").collect():
        found[r["path"]].append((r["name"], r["field"]))
    assert found["few"] == [("a", "a"), ("a.2", "a"), ("a.1", "a.1"), ("b", "b"), ("a.1.1", "a.1"), ("a.3", None)]
    assert [n for n, _ in found["wide"]] == ["v", *[f"v.{i}" for i in range(1, 20_000)]]
