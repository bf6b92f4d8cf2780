"""Keywords, misspellings, estimated ages and measurement levels.  Small inputs are made up."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import density
from kiln.operators.words import misspellings
from kiln.plans import cohort, words
from tests.conftest import data_root, sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_keywords_match_sql(spark, name):
    folder = f"{data_root()}/{name}"
    assert_same(words.book_keywords(spark, folder), folder, words.BOOK_KEYWORDS_SQL)


def one_slip(a, b):
    if len(a) == len(b):
        differ = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1
                                    and a[differ[0]] == b[differ[1]] and a[differ[1]] == b[differ[0]])
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspellings_match_comparing_all_words(spark):
    rng = random.Random(6)
    vocabulary = {"".join(rng.choice("abé𐐨") for _ in range(rng.randrange(4, 8))): rng.choice([1, 2, 10, 25, 300]) for _ in range(250)}
    vocabulary |= {"ab1de": 500, "abcd_": 500, "": 900}
    long = {w: n for w, n in vocabulary.items() if len(w) >= 5 and w.isalpha()}
    expected = {}
    for a, b in itertools.permutations(long, 2):
        if long[b] >= 10 * long[a] and one_slip(a, b):
            expected[a] = min(expected.get(a, (0, "")), (-long[b], b))
    table = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    found = {r["word"]: (-r["suggestion_n"], r["suggestion"]) for r in misspellings(table).collect()}
    assert found == expected and len(found) > 20


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_estimated_ages_are_better_than_a_simple_guess(spark, name):
    folder = f"{data_root()}/{name}"
    people = cohort.passengers(spark, folder)
    rows = cohort.passenger_age_estimates(spark, folder).join(people.select("PassengerId", "Age", "Sex", "Pclass"), "PassengerId").toPandas()
    assert len(rows) == people.count() and (rows.estimated_age >= 0).all()
    known = rows[rows.Age.notna()]
    guesses = []
    for fold in range(5):
        others, mine = known[known.fold != fold], known[known.fold == fold]
        simple = mine.join(others.groupby(["Sex", "Pclass"]).Age.median().rename("guess"), on=["Sex", "Pclass"])
        guesses += (simple.guess.fillna(others.Age.median()) - simple.Age).abs().tolist()
    limit = 0.95 if len(known) >= 1000 else 1
    assert (known.estimated_age - known.Age).abs().mean() <= limit * np.mean(guesses)
    filled = rows.Age.fillna(rows.estimated_age)
    assert (rows.filled_age == filled).all() and ((rows.person == "child") == (filled < 12)).all()


def test_ages_of_a_fold_do_not_change_its_estimates(spark):
    people = cohort.passengers(spark, sf_dir("0.001"))
    changed = people.withColumn("Age", F.when(F.col("PassengerId") % 5 == 2, F.lit(99.0)).otherwise(F.col("Age")))
    before, after = ({r["PassengerId"]: r["estimated_age"] for r in cohort.estimate_ages(p).where("fold = 2").collect()}
                     for p in (people, changed))
    assert before == after and before


def test_levels_of_series_with_several_humps(spark):
    rng = np.random.default_rng(3)
    series = {"two": np.concatenate([rng.normal(10, 1, 3000), rng.normal(50, 3, 1000), [1e9, -1e9]]),
              "one": rng.normal(5, 2, 3000), "flat": np.full(20, 3.0), "few": np.array([1.0])}
    rows = [(s, float(v)) for s, values in series.items() for v in values] + [("two", None), ("two", float("nan"))]
    found = density.levels(spark.createDataFrame(rows, "series string, value double"), "value", ["series"]).orderBy("level").collect()
    assert [(r["series"], r["level"]) for r in found][:2] == [("two", 1), ("two", 2)] and len(found) == 2
    assert abs(found[0]["center"] - 10) < 2 and abs(found[1]["center"] - 50) < 5
    assert found[0]["upper"] == pytest.approx(found[1]["lower"]) and 2900 < found[0]["n"] < 3100 and 900 < found[1]["n"] < 1100
