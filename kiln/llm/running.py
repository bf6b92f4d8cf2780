"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(rows: DataFrame, by: list[str], bucket: Column, order: list[str],
                  amount: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the group ``by``.

    ``bucket`` is an integer that never falls in the order ``order``.  A group
    is summed bucket by bucket, and only the short table of bucket totals is
    summed in one task per group, so a group may hold most of the rows.
    ``rows`` must give the same rows each time it is read.
    """
    tagged = rows.withColumn("_bucket", bucket)
    keys = [*by, "_bucket"]
    earlier = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = (tagged.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
              .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
              .toDF(*[f"_key{i}" for i in range(len(keys))], "_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = tagged.withColumn("_inside", F.coalesce(F.sum(amount).over(within), F.lit(0)))
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    return (placed.join(totals, same)
            .select(*rows.columns, (F.col("_inside") + F.col("_before")).cast("long").alias(name)))
