"""Plan shape: no Python evaluation, group limits for top-k, pushed-down
scans, and simple laws that hold whatever the partitioning."""

import pytest
from pyspark.sql import functions as F

from kiln.operators import density as D
from kiln.operators import feeds as FD
from kiln.operators import tabular as T
from kiln.plans import cohort, density, feeds, words
from tests.conftest import sf_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    words.word_frequencies, words.top_words_per_book, words.line_tokens, cohort.cohort_summary,
    cohort.survival_by_class_person, cohort.age_density_by_sex, density.kernel_density,
    density.scaled_kernel_curves, density.kernel_density_approx, feeds.feed_manifest,
    feeds.key_value_entries, feeds.feed_reports_backfill,
])
def test_no_python_evaluation(spark, job):
    plan = plan_of(job(spark, sf_dir("0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "FlatMapGroupsInPandas" not in plan


def test_top_k_plans_use_group_limit(spark):
    df = spark.range(0, 5000).select((F.col("id") % 7).alias("g"), F.col("id").cast("string").alias("k"),
                                     (F.col("id") % 101).cast("double").alias("v"))
    assert "WindowGroupLimit" in plan_of(FD.top_k(df, ["g"], "k", "v", 1000))
    assert "WindowGroupLimit" in plan_of(words.top_words_per_book(spark, sf_dir("0.001")))


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(words.word_frequencies_by_book(spark, sf_dir("0.001")))
    assert "ReadSchema: struct<book_id:bigint,text:string>" in plan
    plan = plan_of(cohort.survival_by_port(spark, sf_dir("0.001")))
    assert "ReadSchema: struct<Survived:int,Embarked:string>" in plan


def test_token_rows_equal_word_count_total(spark):
    folder = sf_dir("0.01")
    total = words.word_frequencies_by_book(spark, folder).agg(F.sum("n")).first()[0]
    assert words.line_tokens(spark, folder).count() == total
    per_word = {r["word"]: r["n"] for r in words.word_frequencies_by_book(spark, folder)
                .groupBy("word").agg(F.sum("n").alias("n")).collect()}
    whole = {r["word"]: r["n"] for r in words.word_frequencies(spark, folder).collect()}
    assert all(per_word[w] == n for w, n in whole.items())


def test_rug_marks_sum_to_usable_values(spark):
    folder = sf_dir("0.01")
    rug = density.rug_marks(spark, folder).groupBy("series").agg(F.sum("n").alias("n"))
    bw = density.kernel_bandwidths(spark, folder).filter(F.col("n") > 0).select("series", "n")
    assert sorted(map(tuple, rug.collect())) == sorted(map(tuple, bw.collect()))


def test_small_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2.0), (2, "b", None)], "id long, s string, v double")
    assert T.project(df, [2, "id"]).columns == ["v", "id"]
    ext = D.value_extent(df, "v", pad=2.0).first()
    assert (ext["lo"], ext["hi"]) == (0.0, 4.0)
    keys = FD.with_run_keys(df.limit(1), F.lit("2024-03-01 08:00:00").cast("timestamp_ntz")).first()
    assert (keys["previous_day_compact"], keys["run_time"], keys["run_epoch"]) == \
        ("20240229", "2024-03-01 08:00:00", 1709280000)
