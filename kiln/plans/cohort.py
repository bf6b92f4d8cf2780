"""Passenger cohort analysis: profile, derived labels, grouped survival and
age statistics, age density curves, bootstrap intervals and a logistic model.

Labels follow the charting conventions of the analysis: a passenger younger
than 12 is a ``child`` (otherwise the recorded sex), ``alone`` says whether
any sibling, spouse, parent or child travelled along, a missing port is
counted as Southampton (``S``) only where asked, and ports are shown in the
order S, C, Q.  NaN in a numeric column means a missing value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import density as D
from kiln.operators import tabular as T
from kiln.operators.bootstrap import group_mean_ci
from kiln.operators.model import logistic_fit, out_of_fold_medians, out_of_fold_rates
from kiln.sources.tables import read_table

PORT_ORDER = ("S", "C", "Q")
PERSON_ORDER = ("male", "female", "child")
PERSON_LABELS = {"male": "Men", "female": "Women", "child": "Children"}
CHILD_BELOW = 12
DEFAULT_PORT = "S"
#: Where no other passenger's age is known.
USUAL_AGE = 28.0


def person(age="Age", sex="Sex"):
    return T.label_below(F.col(age), CHILD_BELOW, "child", F.col(sex))


def alone(sibsp="SibSp", parch="Parch"):
    return T.label_by_sum([F.col(sibsp), F.col(parch)], "With Family", "Alone")


def raw_passengers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passengers")


def passengers(spark: SparkSession, folder: str) -> DataFrame:
    """The passenger list with NaN ages and fares read as missing."""
    return T.without_nan(raw_passengers(spark, folder), "Age", "Fare")


# ---------------------------------------------------------------- profile, labels

def passenger_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each column's type and number of present values."""
    return T.profile(raw_passengers(spark, folder))


def passenger_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The ten passengers with the smallest ids, with the person label."""
    df = raw_passengers(spark, folder).withColumn("person", person())
    head = T.preview(df, ["PassengerId"], 10)
    return head.select("position", *df.columns)


def labels_of(df: DataFrame) -> DataFrame:
    return df.select("PassengerId", person().alias("person"), alone().alias("alone"),
                     T.fill_missing(F.col("Embarked"), DEFAULT_PORT).alias("port_filled"),
                     T.recode(F.col("Survived"), {0: "no", 1: "yes"}).alias("survivor"))


def passenger_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The derived labels of every passenger."""
    return labels_of(raw_passengers(spark, folder))


# ---------------------------------------------------------------- survival rates

def survival_by_port_of(df: DataFrame, port: str = "Embarked") -> DataFrame:
    """Survival rate per port, for ports S, C, Q in that order; rows with a
    missing port or survival flag are left out."""
    rates = T.group_mean(df, [port], "Survived", mean="survival_rate")
    return T.order_categories(rates, port, PORT_ORDER) \
        .select(F.col(port).alias("port"), "position", "n", "survival_rate")


def survival_by_port(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate by port as recorded (missing ports left out)."""
    return survival_by_port_of(passengers(spark, folder))


def survival_by_filled_port(spark: SparkSession, folder: str) -> DataFrame:
    """Survival rate by port, a missing port counted as S."""
    df = passengers(spark, folder).withColumn(
        "port_filled", T.fill_missing(F.col("Embarked"), DEFAULT_PORT))
    return survival_by_port_of(df, "port_filled")


def survival_by_class_sex(spark: SparkSession, folder: str) -> DataFrame:
    return T.group_mean(passengers(spark, folder), ["Pclass", "Sex"], "Survived",
                        mean="survival_rate")


def survival_by_class_person(spark: SparkSession, folder: str) -> DataFrame:
    df = passengers(spark, folder).withColumn("person", person())
    rates = T.group_mean(df, ["Pclass", "person"], "Survived", mean="survival_rate")
    return T.order_categories(rates, "person", PERSON_ORDER, labels=PERSON_LABELS) \
        .select("Pclass", "person", "label", "position", "n", "survival_rate")


def age_by_class_person(spark: SparkSession, folder: str) -> DataFrame:
    df = passengers(spark, folder).withColumn("person", person())
    return T.group_mean(df, ["Pclass", "person"], "Age", mean="mean_age")


def age_by_alone(spark: SparkSession, folder: str) -> DataFrame:
    df = passengers(spark, folder).withColumn("alone", alone())
    return T.group_mean(df, ["alone"], "Age", mean="mean_age")


# ---------------------------------------------------------------- density curves

def _age_density(df: DataFrame, by: str) -> DataFrame:
    oldest = df.agg(F.max("Age")).scalar()
    curves = D.group_density(df.filter(F.col("Age").isNotNull()), "Age", [by], 100, 3.0)
    return curves.filter((F.col("x") >= 0) & (F.col("x") <= oldest)) \
        .select(by, "i", "x", "density")


def age_density_by_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-area age density per sex, shown between age 0 and the oldest."""
    return _age_density(passengers(spark, folder), "Sex")


def age_density_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-area age density for men, women and children."""
    return _age_density(passengers(spark, folder).withColumn("person", person()), "person")


# ---------------------------------------------------------------- model, intervals

def survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression of survival on sex, class and childhood."""
    df = passengers(spark, folder).select(
        "Survived",
        (F.col("Sex") == "female").cast("int").alias("female"),
        (F.col("Pclass") == 2).cast("int").alias("class2"),
        (F.col("Pclass") == 3).cast("int").alias("class3"),
        F.coalesce(F.col("Age") < CHILD_BELOW, F.lit(False)).cast("int").alias("child"))
    df = df.select("Survived", *[F.coalesce(F.col(c), F.lit(0)).alias(c)
                                 for c in ("female", "class2", "class3", "child")])
    return logistic_fit(df, "Survived", ["female", "class2", "class3", "child"])


def summary_views(df: DataFrame) -> DataFrame:
    """The five chart views as one long table ``(id, view, x, hue, y)``.

    One pass over the passengers emits a row per view; rows with a null x,
    hue (in the views that have one) or y are left out, and the port view
    keeps only S, C and Q.
    """
    cls = F.col("Pclass").cast("string")
    none = F.lit(None).cast("string")
    survived = F.col("Survived").cast("double")
    age = F.col("Age").cast("double")
    views = [
        ("survival_class_sex", cls, F.col("Sex"), survived),
        ("survival_class_person", cls, person(), survived),
        ("age_class_person", cls, person(), age),
        ("survival_port", F.col("Embarked"), none, survived),
        ("age_alone", alone(), none, age),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("view"), x.alias("x"), hue.alias("hue"),
                              y.alias("y"), F.lit(hue is not none).alias("has_hue"))
                     for name, x, hue, y in views])
    long = df.select(F.col("PassengerId").alias("id"), F.inline(rows))
    keep = (F.col("x").isNotNull() & F.col("y").isNotNull()
            & (~F.col("has_hue") | F.col("hue").isNotNull())
            & ((F.col("view") != "survival_port") | F.col("x").isin(*PORT_ORDER)))
    return long.filter(keep).drop("has_hue")


def cohort_summary(spark: SparkSession, folder: str, n_boot: int = 2000,
                   seed: int = 0) -> DataFrame:
    """Group means with 95% bootstrap intervals for the five chart views:
    ``(view, x, hue, n, mean, lo, hi)``."""
    long = summary_views(passengers(spark, folder))
    return group_mean_ci(long, ["view", "x", "hue"], "y", 0.95, n_boot, seed, key="id") \
        .select("view", "x", "hue", "n", "mean", "lo", "hi")


# ---------------------------------------------------------------- predictions

FOLDS = 5


def predict_survival(df: DataFrame) -> DataFrame:
    """Each passenger's chance of survival, learned from the passengers of the
    other folds (``PassengerId`` modulo 5): ``(PassengerId, fold, probability,
    predicted)``.

    ``df`` is a passenger list from any source, such as a CSV file read with
    ``read_csv_table``.  Passengers count as similar by sex and class, then also by
    being a child; missing values form groups of their own.
    """
    rows = df.select("PassengerId", F.pmod("PassengerId", F.lit(FOLDS)).cast("int").alias("fold"),
                     "Survived", "Sex", "Pclass", (F.col("Age") < CHILD_BELOW).alias("child"))
    rated = out_of_fold_rates(rows, "fold", "Survived",
                              [[], ["Sex", "Pclass"], ["Sex", "Pclass", "child"]], [1.0, 1.0, 20.0])
    return rated.select("PassengerId", "fold", "probability",
                        (F.col("probability") >= 0.5).cast("int").alias("predicted"))


def survival_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Survival chances of all passengers, each from a model that never saw them."""
    return predict_survival(passengers(spark, folder))


def estimate_ages(df: DataFrame) -> DataFrame:
    """Each passenger's age as passengers of the other folds suggest it:
    ``(PassengerId, fold, estimated_age, filled_age, person)``.

    Passengers are similar by the title in their name and their class.
    ``person`` uses the estimate where no age is recorded.
    """
    rows = df.select("PassengerId", F.pmod("PassengerId", F.lit(FOLDS)).cast("int").alias("fold"), "Sex", "Pclass",
                     F.regexp_extract("Name", r", ([^.]*)\.", 1).alias("title"),
                     F.nullif("Age", F.lit(float("nan"))).alias("Age"))
    aged = out_of_fold_medians(rows, "fold", FOLDS, "Age", [["title", "Pclass"], ["title"], ["Sex", "Pclass"]],
                               enough=12, default=USUAL_AGE, out="estimated_age")
    filled = aged.withColumn("filled_age", F.coalesce("Age", "estimated_age"))
    return filled.select("PassengerId", "fold", "estimated_age", "filled_age", person("filled_age").alias("person"))


def passenger_age_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Ages for all passengers, so that children without a recorded age count as children."""
    return estimate_ages(passengers(spark, folder))


# ---------------------------------------------------------------- reference SQL

_PASSENGERS_SQL = """(SELECT * REPLACE (CASE WHEN isnan(Age) THEN NULL ELSE Age END AS Age)
                      FROM passengers)"""

PASSENGER_LABELS_SQL = """
SELECT PassengerId,
       CASE WHEN Age < 12 THEN 'child' ELSE Sex END AS person,
       CASE WHEN SibSp + Parch > 0 THEN 'With Family' WHEN SibSp + Parch = 0 THEN 'Alone' END AS alone,
       coalesce(Embarked, 'S') AS port_filled,
       CASE Survived WHEN 0 THEN 'no' WHEN 1 THEN 'yes' END AS survivor
FROM passengers
"""

PASSENGER_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY PassengerId) - 1 AS INTEGER) AS position, *,
       CASE WHEN Age < 12 THEN 'child' ELSE Sex END AS person
FROM passengers ORDER BY PassengerId LIMIT 10
"""

SURVIVAL_BY_PORT_SQL = """
SELECT Embarked AS port, CAST(list_position(['S','C','Q'], Embarked) AS INTEGER) AS position,
       count(*) AS n, avg(Survived) AS survival_rate
FROM {p} WHERE Embarked IN ('S','C','Q') AND Survived IS NOT NULL GROUP BY Embarked
""".format(p=_PASSENGERS_SQL)

SURVIVAL_BY_FILLED_PORT_SQL = """
SELECT port, CAST(list_position(['S','C','Q'], port) AS INTEGER) AS position,
       count(*) AS n, avg(Survived) AS survival_rate
FROM (SELECT coalesce(Embarked, 'S') AS port, Survived FROM passengers)
WHERE port IN ('S','C','Q') AND Survived IS NOT NULL GROUP BY port
"""

SURVIVAL_BY_CLASS_SEX_SQL = """
SELECT Pclass, Sex, count(*) AS n, avg(Survived) AS survival_rate
FROM passengers WHERE Pclass IS NOT NULL AND Sex IS NOT NULL AND Survived IS NOT NULL
GROUP BY Pclass, Sex
"""

SURVIVAL_BY_CLASS_PERSON_SQL = """
WITH p AS (SELECT Pclass, CASE WHEN Age < 12 THEN 'child' ELSE Sex END AS person, Survived
           FROM {p})
SELECT Pclass, person,
       CASE person WHEN 'male' THEN 'Men' WHEN 'female' THEN 'Women' WHEN 'child' THEN 'Children' END AS label,
       CAST(list_position(['male','female','child'], person) AS INTEGER) AS position,
       count(*) AS n, avg(Survived) AS survival_rate
FROM p WHERE Pclass IS NOT NULL AND person IN ('male','female','child') AND Survived IS NOT NULL
GROUP BY Pclass, person
""".format(p=_PASSENGERS_SQL)

AGE_BY_CLASS_PERSON_SQL = """
SELECT Pclass, CASE WHEN Age < 12 THEN 'child' ELSE Sex END AS person,
       count(Age) AS n, avg(Age) AS mean_age
FROM {p} WHERE Age IS NOT NULL AND Pclass IS NOT NULL
GROUP BY 1, 2 HAVING person IS NOT NULL
""".format(p=_PASSENGERS_SQL)

AGE_BY_ALONE_SQL = """
SELECT alone, count(*) AS n, avg(Age) AS mean_age
FROM (SELECT CASE WHEN SibSp + Parch > 0 THEN 'With Family' WHEN SibSp + Parch = 0 THEN 'Alone' END AS alone,
             Age FROM {p})
WHERE alone IS NOT NULL AND Age IS NOT NULL GROUP BY alone
""".format(p=_PASSENGERS_SQL)

_AGE_DENSITY_SQL = """
WITH a AS (SELECT {key} AS g, Age FROM {p} WHERE Age IS NOT NULL),
s AS (SELECT g, count(*) AS n, stddev_samp(Age) AS sd, min(Age) AS lo, max(Age) AS hi
      FROM a GROUP BY g HAVING count(*) >= 2 AND stddev_samp(Age) > 0),
b AS (SELECT g, n, sd * pow(n, -0.2) AS h, lo - 3 * sd * pow(n, -0.2) AS glo,
             hi + 3 * sd * pow(n, -0.2) AS ghi FROM s),
x AS (SELECT g, n, h, CAST(i AS INTEGER) AS i, glo + i * (ghi - glo) / 99 AS x
      FROM b, range(100) t(i)),
oldest AS (SELECT max(Age) AS m FROM {p})
SELECT x.g AS {name}, x.i, x.x,
       sum(exp(-0.5 * pow((x.x - a.Age) / x.h, 2))) / (x.n * x.h * sqrt(2 * pi())) AS density
FROM x JOIN a ON a.g = x.g, oldest
WHERE x.x >= 0 AND x.x <= oldest.m
GROUP BY x.g, x.i, x.x, x.n, x.h
"""

AGE_DENSITY_BY_SEX_SQL = _AGE_DENSITY_SQL.format(key="Sex", name="Sex", p=_PASSENGERS_SQL)
AGE_DENSITY_BY_PERSON_SQL = _AGE_DENSITY_SQL.format(
    key="CASE WHEN Age < 12 THEN 'child' ELSE Sex END", name="person", p=_PASSENGERS_SQL)

# Columns of the passenger list with their short type names, in table order.
PASSENGER_COLUMNS = (("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"),
                     ("Name", "string"), ("Sex", "string"), ("Age", "double"), ("SibSp", "int"),
                     ("Parch", "int"), ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"),
                     ("Embarked", "string"))

PASSENGER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS position, '{c}' AS \"column\", '{t}' AS data_type, "
    + (f"count(CASE WHEN NOT isnan({c}) THEN 1 END)" if t == "double" else f"count({c})")
    + " AS non_null, count(*) AS n_rows FROM passengers"
    for i, (c, t) in enumerate(PASSENGER_COLUMNS, start=1))
