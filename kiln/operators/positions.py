"""Row positions (1, 2, ...) in a sort order, globally or within groups.

``row_number()`` over a window puts each window partition in one task, and a
window with no partition puts the whole table in one task.  ``positions``
gives the same numbers without that limit, so that a group holding a large
share of all rows, or a global ordering of a large table, is numbered by many
tasks:

1. range-partition the rows on (group keys, sort keys) and sort each
   partition, so every partition holds a contiguous slice of each group;
2. tag rows with their partition id and with ``monotonically_increasing_id``,
   whose low 33 bits are the row's index within its partition;
3. count the rows of every (partition, group) slice -- a table no larger than
   the number of groups plus the number of partitions -- and turn the counts
   into offsets with a running sum per group;
4. position = offset of the slice + index within the slice + 1.

Steps 3 and 4 both read the tagged rows.  Two separate range exchanges may
choose different bounds (each samples its input with its own seed), so the
tagged rows are written once as a table in the session's work folder and
both branches read that copy.  This also cuts the lineage: a lost executor
re-reads the copy instead of recomputing the upstream job.  When sort keys tie, tied rows take consecutive positions
in an unspecified order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.runtime import materialize

_PID = "__kiln_pid"
_MID = "__kiln_mid"


def _as_sort(c: str | Column) -> Column:
    return F.col(c).asc() if isinstance(c, str) else c


def join_groups(rows: DataFrame, groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join one row per group to its rows; null is a group like any other.

    Later steps do not rely on where the join leaves the rows of a group, so
    adaptive execution can split a very large group over many tasks.
    """
    named = groups.withColumnsRenamed({b: f"__by_{b}" for b in by})
    same = [F.col(b).eqNullSafe(F.col(f"__by_{b}")) for b in by]
    return rows.join(named, same).drop(*[f"__by_{b}" for b in by])


def positions(df: DataFrame, order: Sequence[str | Column], by: Sequence[str] = (),
              name: str = "position", num_partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 1-based position of each row within its group
    (``by``; the whole table when empty) in the order ``order``.

    Equivalent to ``row_number().over(Window.partitionBy(*by).orderBy(*order))``.
    """
    by = list(by)
    sort_cols = [F.col(b).asc() for b in by] + [_as_sort(c) for c in order]
    ranged = (df.repartitionByRange(num_partitions, *sort_cols) if num_partitions
              else df.repartitionByRange(*sort_cols))
    tagged = materialize(ranged.sortWithinPartitions(*sort_cols)
                         .withColumn(_PID, F.spark_partition_id())
                         .withColumn(_MID, F.monotonically_increasing_id()), "positions")
    keys = [_PID] + by
    slices = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"),
                                       F.min(_MID).alias("__first"))
    running = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, "__first",
                           F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    return (join_groups(tagged, slices, keys)
            .withColumn(name, F.col("__offset") + F.col(_MID) - F.col("__first") + 1)
            .drop(_PID, _MID, "__first", "__offset"))
