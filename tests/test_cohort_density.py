import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.operators import density as D
from kiln.operators import tabular as T
from kiln.operators.bootstrap import group_mean_ci
from kiln.operators.model import SeparationError, logistic_fit
from kiln.plans import cohort as C
from kiln.plans import density as P
from kiln.sources.csv import read_csv_table
from tests.conftest import data_root, sf_dir
from tests.oracle import assert_same, duck

FOLDERS = ["sf0.01", "odd"]

SQL_JOBS = [
    (P, "kernel_density"), (P, "kernel_density_normalized"), (P, "event_value_density"),
    (P, "kernel_bandwidths"), (P, "rug_marks"), (P, "scaled_kernel_curves"),
    (C, "passenger_profile"), (C, "passenger_labels"), (C, "passenger_preview"), (C, "survival_by_port"),
    (C, "survival_by_filled_port"), (C, "survival_by_class_sex"), (C, "survival_by_class_person"),
    (C, "age_by_class_person"), (C, "age_by_alone"), (C, "age_density_by_sex"),
    (C, "age_density_by_person"),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("module,name", SQL_JOBS)
def test_jobs_match_reference_sql(spark, module, name, folder):
    path = f"{data_root()}/{folder}"
    assert_same(getattr(module, name)(spark, path), path, getattr(module, name.upper() + "_SQL"))


def test_three_point_kernel_sum(spark):
    df = spark.createDataFrame([(1, -1.0), (2, 0.0), (3, 1.0), (4, None), (5, float("nan"))],
                               "id long, value double")
    stats = D.bandwidths(df, "value").first()
    assert stats["n"] == 3
    assert stats["sigma"] == pytest.approx(0.816497, abs=1e-6)
    assert stats["bandwidth"] == pytest.approx(0.694253, abs=1e-6)
    rows = D.kernel_density(df, "value").orderBy("i").collect()
    assert len(rows) == 100 and rows[0]["x"] == -3.0 and rows[-1]["x"] == 3.0
    for i, want in [(0, 0.009114), (99, 0.009114), (49, 0.981789), (50, 0.981789)]:
        assert rows[i]["y"] == pytest.approx(want, abs=1e-6)
    xs = [r["x"] for r in rows]
    area = sum((xs[i + 1] - xs[i]) * (rows[i]["y"] + rows[i + 1]["y"]) / 2 for i in range(99))
    assert area == pytest.approx(2.995995, abs=1e-5)
    scott = D.bandwidths(df, "value", rule="scott").first()["bandwidth"]
    assert scott == pytest.approx(0.802742, abs=1e-6)


def test_constant_and_single_groups_give_null(spark):
    df = spark.createDataFrame([("c", 2.0), ("c", 2.0), ("one", 5.0), ("empty", None)],
                               "g string, value double")
    rows = D.kernel_density(df, "value", ["g"]).collect()
    assert {r["g"] for r in rows} == {"c", "one"}
    assert all(r["y"] is None for r in rows)
    scaled = D.scaled_kernels(df.withColumn("id", F.monotonically_increasing_id()), "value", "id", ["g"])
    assert all(r["kernel"] is None for r in scaled.collect())


def test_normalized_density_has_unit_area(spark):
    df = spark.range(0, 500).select((F.col("id") % 37 * 0.3).alias("value"))
    rows = D.kernel_density(df, "value", normalize=True, pad=6.0).orderBy("i").collect()
    area = sum((rows[i + 1]["x"] - rows[i]["x"]) * (rows[i]["density"] + rows[i + 1]["density"]) / 2
               for i in range(99))
    assert area == pytest.approx(1.0, abs=0.02)


def test_scaled_kernels_peak_at_point_four(spark):
    df = P.scaled_kernel_curves(spark, sf_dir("0.01"))
    peaks = df.groupBy("obs_id").agg(F.max("kernel").alias("p")).filter(F.col("p").isNotNull())
    assert peaks.filter(F.abs(F.col("p") - 0.4) > 1e-9).count() == 0


def test_binned_density_within_tolerance(spark):
    folder = sf_dir("0.01")
    exact = {(r["series"], r["i"]): (r["x"], r["y"]) for r in P.kernel_density(spark, folder).collect()}
    approx = {(r["series"], r["i"]): (r["x"], r["y"]) for r in P.kernel_density_approx(spark, folder).collect()}
    sizes = {r["series"]: r["n"] for r in P.kernel_bandwidths(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, (x, y) in exact.items():
        x2, y2 = approx[k]
        assert x == x2
        assert (y is None) == (y2 is None)
        if y is not None:
            assert abs(y - y2) <= max(0.01 * abs(y), 1e-6 * sizes[k[0]])


def test_partitioning_does_not_change_density(spark):
    df = P.measurements(spark, sf_dir("0.01"))
    a = sorted(map(tuple, D.kernel_density(df, "value", ["series"]).collect()), key=repr)
    b = sorted(map(tuple, D.kernel_density(df.repartition(3), "value", ["series"]).collect()), key=repr)
    assert [r[:3] for r in a] == [r[:3] for r in b]
    for r, s in zip(a, b):
        assert (r[3] is None and s[3] is None) or abs(r[3] - s[3]) <= 1e-9 * max(1, abs(r[3]))


def test_labels_with_missing_values(spark):
    rows = [(1, 0, 3, "male", 30.0, 0, 0, "S"), (2, 1, 1, "female", 40.0, 1, 0, "C"),
            (3, 1, 3, "male", 11.5, 0, 2, "S"), (4, 0, 2, "female", 12.0, 0, 0, "Q"),
            (5, 1, 1, "male", None, 0, 0, None), (6, 1, 2, "female", 3.0, None, 1, "S")]
    df = spark.createDataFrame(rows, "PassengerId long, Survived int, Pclass int, Sex string, "
                                     "Age double, SibSp int, Parch int, Embarked string")
    got = {r["PassengerId"]: tuple(r)[1:] for r in C.labels_of(df).collect()}
    assert got[1] == ("male", "Alone", "S", "no")
    assert got[2] == ("female", "With Family", "C", "yes")
    assert got[3] == ("child", "With Family", "S", "yes")
    assert got[4] == ("female", "Alone", "Q", "no")
    assert got[5] == ("male", "Alone", "S", "yes")
    assert got[6] == ("child", None, "S", "yes")
    ports = {r["port"]: r["survival_rate"] for r in C.survival_by_port_of(df).collect()}
    assert ports == {"S": pytest.approx(2 / 3), "C": 1.0, "Q": 0.0}


def test_profile_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1, 1.0, "a"), (2, float("nan"), None), (3, None, "c")],
                               "id long, v double, s string")
    got = [tuple(r) for r in T.profile(df).orderBy("position").collect()]
    assert got == [(1, "id", "bigint", 3, 3), (2, "v", "double", 1, 3), (3, "s", "string", 2, 3)]


def test_bootstrap_intervals_bracket_mean_and_match_normal_width(spark):
    folder = sf_dir("0.01")
    summary = C.cohort_summary(spark, folder).collect()
    long = C.summary_views(C.passengers(spark, folder))
    sd = {(r["view"], r["x"], r["hue"]): (r["s"], r["n"]) for r in
          long.groupBy("view", "x", "hue").agg(F.stddev_samp("y").alias("s"), F.count("y").alias("n")).collect()}
    assert len(summary) == len(sd)
    for r in summary:
        assert r["lo"] <= r["mean"] <= r["hi"]
        s, n = sd[(r["view"], r["x"], r["hue"])]
        if n >= 30 and s:
            se = s / math.sqrt(n)
            assert abs((r["hi"] - r["lo"]) - 2 * 1.959964 * se * math.sqrt((n - 1) / n)) <= 0.5 * se


def test_bootstrap_is_reproducible_and_partition_independent(spark):
    df = spark.range(0, 400).select((F.col("id") % 3).alias("g"), (F.col("id") % 17).cast("double").alias("y"))
    a = sorted(map(tuple, group_mean_ci(df, ["g"], "y", n_boot=300).collect()))
    b = sorted(map(tuple, group_mean_ci(df.repartition(5), ["g"], "y", n_boot=300).collect()))
    assert a == b


def _irls(X, y):
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        w = p * (1 - p)
        info = X.T @ (X * w[:, None])
        step = np.linalg.solve(info, X.T @ (y - p))
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    p = 1 / (1 + np.exp(-X @ beta))
    info = X.T @ (X * (p * (1 - p))[:, None])
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))


def test_survival_model_matches_newton_fit(spark):
    folder = sf_dir("0.01")
    got = {r["term"]: (r["coefficient"], r["std_error"]) for r in C.survival_model(spark, folder).collect()}
    pdf = C.passengers(spark, folder).toPandas()
    X = np.column_stack([np.ones(len(pdf)), (pdf.Sex == "female").astype(float),
                         (pdf.Pclass == 2).astype(float), (pdf.Pclass == 3).astype(float),
                         (pdf.Age.fillna(99) < 12).astype(float)])
    beta, se = _irls(X, pdf.Survived.to_numpy(float))
    for i, term in enumerate(["intercept", "female", "class2", "class3", "child"]):
        assert got[term][0] == pytest.approx(beta[i], abs=1e-5)
        assert got[term][1] == pytest.approx(se[i], abs=1e-5)


def test_separable_data_fail(spark):
    df = spark.createDataFrame([(0, 0), (0, 0), (1, 1), (1, 1), (0, 0), (1, 1)], "y int, x int")
    with pytest.raises(SeparationError):
        logistic_fit(df, "y", ["x"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_rarity_is_near_the_exact_kernel_sum(spark, folder):
    path = f"{data_root()}/{folder}"
    exact = {r[1]: r[3] for r in duck(path).execute(P.MEASUREMENT_RARITY_SQL).fetchall()}
    got = {r["obs_id"]: r["relative_density"] for r in P.measurement_rarity(spark, path).collect()}
    assert got.keys() == exact.keys()
    for k, want in exact.items():
        assert (got[k] is None) == (want is None), k
        assert want is None or abs(got[k] - want) < 1e-3, (k, got[k], want)


def test_rarity_of_equal_shifted_and_single_values(spark):
    values = [0.0, 0.1, 0.1, 0.4, 5.0]
    rows = ([("near", i, v) for i, v in enumerate(values)] + [("far", i, v + 1e6) for i, v in enumerate(values)]
            + [("same", i, 7.25) for i in range(9)] + [("one", 0, 3.0), ("one", 1, None), ("one", 2, math.inf)])
    df = spark.createDataFrame(rows, "series string, id long, value double").repartition(7)
    got = {(r["series"], r["id"]): r["relative_density"]
           for r in D.relative_density(df, "value", ["series"]).collect()}
    assert len(got) == 20
    assert all(got["same", i] is None for i in range(9)) and got["one", 0] is None
    assert max(got["near", i] for i in range(5)) == pytest.approx(1.0)
    assert got["near", 1] == got["near", 2] and got["near", 4] < 0.5
    assert all(got["near", i] == pytest.approx(got["far", i], abs=1e-3) for i in range(5))


def _squared_error(pairs):
    return sum((p - y) ** 2 for p, y in pairs) / len(pairs)


@pytest.mark.parametrize("folder", ["sf0.001", *FOLDERS])
def test_survival_predictions_are_as_good_as_group_rates(spark, folder):
    people = C.passengers(spark, f"{data_root()}/{folder}").toPandas()
    got = C.survival_predictions(spark, f"{data_root()}/{folder}").toPandas()
    assert len(got) == len(people) and got["probability"].between(0, 1).all()
    chance = dict(zip(got["PassengerId"], got["probability"]))
    simple = []
    for fold in range(5):
        mine = people["PassengerId"] % 5 == fold
        rates = people[~mine].groupby(["Sex", "Pclass"])["Survived"].mean().to_dict()
        overall = people[~mine]["Survived"].mean()
        simple += [(rates.get((r.Sex, r.Pclass), overall), r.Survived) for r in people[mine].itertuples()]
    ours = [(chance[r.PassengerId], r.Survived) for r in people.itertuples()]
    assert _squared_error(ours) <= _squared_error(simple) + 0.01


def test_predictions_ignore_their_own_fold_and_read_csv(spark, tmp_folder):
    table = C.passengers(spark, sf_dir("0.001"))
    flipped = table.withColumn("Survived", F.when(F.col("PassengerId") % 5 == 2, 1 - F.col("Survived"))
                               .otherwise(F.col("Survived")))
    table.write.option("header", True).option("nullValue", "NA").option("escape", '"').csv(f"{tmp_folder}/people")
    listed = read_csv_table(spark, f"{tmp_folder}/people")
    of = lambda df: {r["PassengerId"]: r["probability"] for r in C.predict_survival(df).collect()}
    want = of(table)
    assert {k: v for k, v in of(flipped).items() if k % 5 == 2} == {k: v for k, v in want.items() if k % 5 == 2}
    assert of(listed) == want


def test_intervals_of_any_group_size_without_moving_rows(spark):
    """Made-up outcomes, told apart by their id: the width fits and only cells are shuffled."""
    df = spark.range(1_000_000).select("id", F.when(F.col("id") < 50, "small").otherwise("large").alias("g"),
                                       (F.xxhash64("id") % 5 == 0).cast("double").alias("y"))
    truth = {r["g"]: r for r in df.groupBy("g").agg(F.stddev_samp("y").alias("s"), F.count("y").alias("n")).collect()}
    result = group_mean_ci(df, ["g"], "y", key="id")
    for r in result.collect():
        se = truth[r["g"]]["s"] / math.sqrt(truth[r["g"]]["n"])
        assert r["n"] == truth[r["g"]]["n"]
        if r["g"] == "large":
            assert abs(r["lo"] - (r["mean"] - 1.96 * se)) <= 0.25 * se and abs(r["hi"] - (r["mean"] + 1.96 * se)) <= 0.25 * se
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan
