import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kiln.operators import words as W
from kiln.operators.positions import positions
from kiln.plans import words as P
from tests.conftest import data_root, sf_dir
from tests.oracle import assert_same


def test_tokenize_and_fold_small_text(spark):
    lines = spark.createDataFrame(
        [("The cat, the CAT.",), ("don't a_b 42",), ("café caf 日本",), ("",), (None,)], "text string")
    got = {r["word"]: (r["ascii_word"], r["n"], r["position"])
           for r in W.word_frequencies(lines).collect()}
    assert got == {
        "42": ("42", 1, 1), "a_b": ("a_b", 1, 2), "caf": ("caf", 1, 3),
        "café": ("caf", 1, 4), "don": ("don", 1, 5), "t": ("t", 1, 6),
        "cat": ("cat", 2, 7), "the": ("the", 2, 8),
    }


def test_full_case_mapping_splits_dotted_capital_i(spark):
    lines = spark.createDataFrame([("İzmir ΟΔΟΣ",)], "text string")
    words = sorted(r["word"] for r in W.tokenize(lines).collect())
    assert words == ["i", "zmir", "οδος"]


def test_token_numbers_and_whitespace(spark):
    lines = spark.createDataFrame([(1, 1, "  a, b\tc  "), (1, 2, " \t "), (1, 3, "--")],
                                  "book_id long, line_no int, text string")
    got = [tuple(r) for r in W.tokenize(lines, keep=["book_id", "line_no"], with_token_no=True)
           .orderBy("token_no").collect()]
    assert got == [(1, 1, 1, "a"), (1, 1, 2, "b"), (1, 1, 3, "c")]


def test_positions_match_row_number_on_skewed_groups(spark):
    # one hot group with most rows, many small ones, ties inside groups
    rows = [("hot", i % 97, i) for i in range(5000)] + [(f"g{i % 40}", i % 7, i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, k int")
    got = positions(df, [F.col("v").desc(), "k"], by=["g"], num_partitions=7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc(), "k")
    want = df.withColumn("position", F.row_number().over(w))
    assert sorted(map(tuple, got.select("g", "k", "position").collect())) == \
        sorted(map(tuple, want.select("g", "k", "position").collect()))


def test_global_positions_are_a_permutation(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"))
    got = [r["position"] for r in positions(df, ["k"], num_partitions=5).orderBy("k").collect()]
    assert got == list(range(1, 3001))


@pytest.mark.parametrize("name", ["word_frequencies", "document_word_frequencies",
                                  "word_count_listing", "line_tokens",
                                  "word_frequencies_by_book", "top_words_per_book"])
def test_word_jobs_match_reference_sql(spark, name):
    folder = sf_dir("0.01")
    assert_same(getattr(P, name)(spark, folder), folder, getattr(P, name.upper() + "_SQL"))


def test_document_counts_published_figures(spark):
    df = P.document_word_frequencies(spark, sf_dir("0.01"))
    assert df.count() == 68702
    top = df.orderBy(F.col("n").desc()).limit(3).collect()
    assert [(r["word"], r["n"]) for r in top] == [("the", 15304), ("of", 8409), ("de", 6111)]


def test_estimates_within_bounds(spark):
    folder = sf_dir("0.01")
    tokens = W.tokenize(P._book_lines(spark, folder))
    exact_total = tokens.count()
    exact_distinct = tokens.select("word").distinct().count()
    est = P.distinct_words_estimate(spark, folder).first()
    assert est["tokens"] == exact_total
    assert abs(est["distinct_words"] - exact_distinct) <= 0.02 * exact_distinct
    counts = {r["word"]: r["n"] for r in W.count_words(tokens).collect()}
    freq = {r["word"]: r["n_est"] for r in P.frequent_words_estimate(spark, folder).collect()}
    for w, n in counts.items():
        if n >= 0.001 * exact_total:
            assert abs(freq[w] - n) <= 0.01 * n
        if n < 0.0009 * exact_total:
            assert w not in freq


def test_listing_file_round_trip(spark, tmp_folder):
    listing = P.word_count_listing(spark, sf_dir("0.001"))
    out = f"{tmp_folder}/listing"
    P.write_listing(listing, out)
    back = [r["value"] for r in spark.read.text(out).collect()]
    want = [r["line"] for r in listing.orderBy("position").collect()]
    assert back == want and all(":\t\t" in x for x in back)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_collocations_match_reference_sql(spark, folder):
    path = f"{data_root()}/{folder}"
    assert_same(P.word_collocations(spark, path), path, P.WORD_COLLOCATIONS_SQL)


def test_pairs_cross_lines_but_not_books(spark):
    lines = spark.createDataFrame(
        [(1, 1, "no no"), (1, 2, ""), (1, 3, None), (1, 4, "No"), (1, 5, "end"), (2, 1, "no end"), (3, 1, "one")],
        "book long, line int, text string")
    got = {(r[0], r[1]): r[2] for r in W.word_pairs(lines, "book", "line").collect()}
    assert got == {("no", "no"): 2, ("no", "end"): 2}
