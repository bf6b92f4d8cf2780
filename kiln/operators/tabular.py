"""Table profiling, derived labels and grouped means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def project(df: DataFrame, cols: Sequence[str | int]) -> DataFrame:
    """Select columns by name or by 0-based position."""
    return df.select(*[F.col(f"`{df.columns[c]}`") if isinstance(c, int) else F.col(c) for c in cols])


def present(c: Column, data_type=None) -> Column:
    """True when a value is neither null nor (for floating types) NaN."""
    if isinstance(data_type, (DoubleType, FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def without_nan(df: DataFrame, *cols: str) -> DataFrame:
    """Turn NaN into NULL in the given floating columns (NaN marks a missing
    value in the source data)."""
    for c in cols:
        df = df.withColumn(c, F.when(~F.isnan(F.col(c)), F.col(c)))
    return df


def profile(df: DataFrame) -> DataFrame:
    """One row per column in table order: ``position, column, data_type,
    non_null, n_rows``.  All counts come from a single aggregation pass."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.when(present(F.col(f"`{f.name}`"), f.dataType), 1)).alias(f"__c{i}")
             for i, f in enumerate(fields)]
    stats = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"__c{i}").alias("non_null"))
        for i, f in enumerate(fields)])
    return stats.select(F.inline(entries), F.col("__rows").alias("n_rows"))


def label_below(value: Column, cutoff: float, label: str, fallback: Column) -> Column:
    """``label`` when ``value < cutoff``, otherwise ``fallback`` (also when
    ``value`` is null)."""
    return F.when(value < cutoff, F.lit(label)).otherwise(fallback)


def label_by_sum(cols: Sequence[Column], positive: str, zero: str) -> Column:
    """``positive`` when the sum is > 0, ``zero`` when it is 0, null when any
    term is null."""
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return F.when(total > 0, F.lit(positive)).when(total == 0, F.lit(zero))


def recode(c: Column, mapping: Mapping) -> Column:
    """Dictionary lookup; unmapped values become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def fill_missing(c: Column, value) -> Column:
    return F.coalesce(c, F.lit(value))


def category_position(c: Column, order: Sequence) -> Column:
    """1-based place of ``c`` in ``order``; 0 when it is not listed."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), c).cast("int")


def order_categories(df: DataFrame, col: str, order: Sequence, position: str = "position",
                     labels: Mapping | None = None, label: str = "label") -> DataFrame:
    """Keep only the listed categories, numbered in display order, and
    optionally attach a display label matched by value."""
    out = df.withColumn(position, category_position(F.col(col), order)) \
        .filter(F.col(position) > 0)
    if labels is not None:
        out = out.withColumn(label, recode(F.col(col), labels))
    return out


def group_mean(df: DataFrame, by: Sequence[str], value: str, n: str = "n",
               mean: str = "mean") -> DataFrame:
    """Per group (null keys left out): the count of present values and their
    mean.  Partial aggregation keeps a dominant group cheap."""
    keyed = df
    for b in by:
        keyed = keyed.filter(F.col(b).isNotNull())
    keyed = keyed.filter(F.col(value).isNotNull())
    return keyed.groupBy(*by).agg(F.count(value).alias(n), F.avg(value).alias(mean))


def preview(df: DataFrame, order: Sequence[str], n: int = 10, offset: int = 0,
            position: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` (after ``offset``), numbered from
    ``offset``.  Plans as a top-k: each task keeps its own first rows."""
    head = df.orderBy(*order).offset(offset).limit(n) if offset else df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return head.withColumn(position, (F.row_number().over(w) - 1 + offset).cast("int"))
