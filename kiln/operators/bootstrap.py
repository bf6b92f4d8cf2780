"""Group means with percentile bootstrap intervals.

The rows of a group fall at random into cells, of which only the sum and the
number of values are kept, and the cells are folded into at most ``BLOCKS``
blocks.  Every replicate draws as many blocks as there are, with replacement,
and takes the mean of what it drew.  A group with no more rows than blocks is
resampled row by row; a larger one costs no more than that, and its interval
differs little, since blocks of random rows vary as the rows do.  Rows are
neither sorted nor moved: each task adds up its own before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.runtime import materialize

BLOCKS = 1000
#: Rows of a group share a cell by chance only, so small groups keep their rows apart.
CELLS = 1 << 17
_CHUNKS = 32
_SPAN = 1 << 16


def _copies(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Each row's group and value, with a number ``__key`` among its equals.

    Equal rows are counted and numbered anew, so that they get the same numbers however they are
    partitioned.
    """
    counted = df.groupBy(*by, F.col(value).cast("double").alias("__v")).agg(F.count(F.lit(1)).alias("__m"))
    return (counted.withColumn("__i", F.explode(F.expr(f"sequence(0L, (__m - 1) div {_SPAN})")))
            .withColumn("__j", F.explode(F.expr(
                f"sequence(0L, least({_SPAN} - 1L, __m - 1 - __i * {_SPAN}))")))
            .select(*by, "__v", F.struct("__v", "__i", "__j").alias("__key")))


def _blocks(df: DataFrame, by: list[str], value: str, key: str | None, seed: int) -> DataFrame:
    """Per group: its blocks, as an array of (block, sum, number of values)."""
    rows = (df.select(*by, F.col(value).cast("double").alias("__v"), F.col(key).alias("__key")) if key
            else _copies(df, by, value))
    cells = rows.groupBy(*by, F.pmod(F.xxhash64("__key", F.lit(seed)), F.lit(CELLS)).alias("__c")).agg(
        F.sum("__v").alias("s"), F.count(F.lit(1)).alias("n"))
    number = F.row_number().over(Window.partitionBy(*by).orderBy("__c"))
    return (cells.withColumn("b", number % BLOCKS).groupBy(*by, "b").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
            .groupBy(*by).agg(F.array_sort(F.collect_list(F.struct("b", "s", "n"))).alias("__blocks")))


def group_mean_ci(df: DataFrame, by: Sequence[str], value: str, level: float = 0.95,
                  n_boot: int = 2000, seed: int = 0, key: str | None = None) -> DataFrame:
    """Per group of ``by`` (null keys allowed as a group value): ``n``, ``mean``
    and the bootstrap percentile interval ``lo``, ``hi`` of the mean.

    Rows with a null ``value`` are left out.  ``lo <= mean <= hi`` always.
    ``key`` names a column that tells rows apart; without it, rows are told
    apart by counting equal values, which shuffles the distinct ones.
    """
    by = list(by)
    groups = _blocks(df.where(F.col(value).isNotNull()), by, value, key, seed)
    total = lambda field, zero: F.aggregate(f"__blocks.{field}", zero, lambda a, x: a + x)
    groups = (groups.withColumn("n", total("n", F.lit(0).cast("long")))
              .withColumn("mean", total("s", F.lit(0.0)) / F.col("n")))
    # A number stands for the group while its replicates are drawn, which several tasks do.
    groups = materialize(groups.withColumn("__g", F.xxhash64(*by)), "bootstrap-groups")
    spread = (groups.select("__g", F.col("__blocks.s").alias("__s"), F.col("__blocks.n").alias("__n"),
                            F.explode(F.sequence(F.lit(0), F.lit(_CHUNKS - 1))).alias("__chunk"))
              .repartition(_CHUNKS, "__g", "__chunk"))
    drawn = (spread.withColumn("__rep", F.explode(F.expr(f"sequence(__chunk, {n_boot - 1}, {_CHUNKS})")))
             .withColumn("__i", F.explode(F.expr("sequence(1, size(__s))")))
             .withColumn("__pick", F.pmod(F.xxhash64("__rep", "__i", F.lit(seed)), F.size("__s")).cast("int")))
    means = drawn.groupBy("__g", "__rep").agg(
        (F.sum(F.get("__s", "__pick")) / F.sum(F.get("__n", "__pick"))).alias("__mean"))
    tail = (1.0 - level) / 2.0
    bounds = means.groupBy("__g").agg(F.percentile("__mean", F.array(F.lit(tail), F.lit(1.0 - tail))).alias("__q"))
    return groups.join(bounds, "__g").select(
        *by, "n", "mean", F.least(F.col("__q")[0], "mean").alias("lo"), F.greatest(F.col("__q")[1], "mean").alias("hi"))
