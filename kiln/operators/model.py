"""Unpenalised logistic regression with standard errors; rates of similar rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.operators.positions import join_groups
from kiln.runtime import materialize


class SeparationError(ValueError):
    """The maximum-likelihood estimate does not exist (separable data)."""


def logistic_fit(df: DataFrame, label: str, features: Sequence[str],
                 max_iter: int = 100, tol: float = 1e-10) -> DataFrame:
    """Fit ``logit P(label = 1) = b0 + sum b_j x_j`` by maximum likelihood.

    Spark ML's generalised linear regression runs iteratively reweighted least
    squares; each iteration is one distributed aggregation of a small
    (features + 1)^2 matrix.  Standard errors are the square roots of the
    diagonal of the inverse Fisher information at the estimate.

    Returns ``(term, coefficient, std_error)`` with the intercept first.
    Raises ``SeparationError`` when the iterations do not end or a fitted
    probability reaches 0 or 1, which is what (quasi-)separable data lead to:
    the likelihood then has no maximum.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import GeneralizedLinearRegression

    data = VectorAssembler(inputCols=list(features), outputCol="__features") \
        .transform(df.select(*[F.col(c).cast("double") for c in features],
                             F.col(label).cast("double").alias("__label")))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", featuresCol="__features",
                                      labelCol="__label", maxIter=max_iter, tol=tol,
                                      regParam=0.0, fitIntercept=True)
    model = glr.fit(data)
    summary = model.summary
    coefs = [float(model.intercept)] + [float(c) for c in model.coefficients]
    errors = list(summary.coefficientStandardErrors)
    errors = [float(errors[-1])] + [float(e) for e in errors[:-1]]
    p = F.col("prediction")
    certain = model.transform(data).agg(F.min(p * (1 - p))).first()[0]
    if summary.numIterations >= max_iter or certain < 1e-10:
        raise SeparationError(
            "logistic regression did not converge: the classes are separable, "
            "so the maximum-likelihood estimate does not exist")
    names = ["intercept"] + list(features)
    rows = list(zip(names, coefs, errors))
    return df.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double")


def out_of_fold_rates(df: DataFrame, fold: str, label: str, levels: Sequence[Sequence[str]],
                      weights: Sequence[float], out: str = "probability") -> DataFrame:
    """Add ``out``: the chance that ``label`` is 1, learned from other folds only.

    ``levels`` are lists of category columns from coarse to fine, each holding
    the one before.  The rate of a fine group leans on that of the coarser one
    as if ``weights`` more rows had the coarse rate, so small and unseen groups
    have a usable rate too; the coarsest leans on one half.  One aggregation
    counts all folds; what follows works on a row per fold and group.
    """
    finest = list(levels[-1])
    counts = df.groupBy(fold, *finest).agg(F.coalesce(F.sum(label), F.lit(0)).cast("double").alias("__ones"),
                                           F.count(label).alias("__n"))
    rate = F.lit(0.5)
    for keys, weight in zip(levels, weights, strict=True):
        group = [F.lit(0), *keys]
        ones, n = (F.sum(c).over(Window.partitionBy(*group)) - F.sum(c).over(Window.partitionBy(fold, *group))
                   for c in ("__ones", "__n"))
        rate = (ones + weight * rate) / (n + weight)
    return join_groups(df, counts.select(fold, *finest, rate.alias(out)), [fold, *finest])


def out_of_fold_medians(df: DataFrame, fold: str, folds: int, value: str, levels: Sequence[Sequence[str]],
                        enough: int, default: float, out: str) -> DataFrame:
    """Add ``out``: the median ``value`` of similar rows of all other folds.

    ``levels`` are lists of category columns from fine to coarse.  A row gets
    the median of the finest group with at least ``enough`` known values, and
    ``default`` where the other folds have none.  Equal values are counted
    first, so that medians are taken over few rows.
    """
    columns = sorted({c for keys in levels for c in keys})
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(fold, *columns, F.col(value).alias("__v"))
                         .agg(F.count(F.lit(1)).alias("__m")), "fold-values")
    others = counts.withColumn("__to", F.explode(F.sequence(F.lit(0), F.lit(folds - 1)))).where(F.col("__to") != F.col(fold))
    found, rows = [], df
    for i, keys in enumerate([*levels, []]):
        least = enough if keys else 1
        medians = (others.groupBy(F.col("__to").alias(fold), *keys).agg(
            F.percentile("__v", 0.5, F.col("__m")).alias("__q"), F.sum("__m").alias("__n"))
            .where(F.col("__n") >= least).select(fold, *keys, F.col("__q").alias(f"__median{i}")))
        named = medians.withColumnsRenamed({c: f"__of_{c}" for c in [fold, *keys]})
        same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in [fold, *keys]]
        rows = rows.join(named, same, "left").drop(*[f"__of_{c}" for c in [fold, *keys]])
        found.append(f"__median{i}")
    return rows.withColumn(out, F.coalesce(*found, F.lit(default))).drop(*found)
