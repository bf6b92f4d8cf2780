"""Kernel density jobs over measurement series and event values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import density as D
from kiln.sources.tables import read_table

POINTS = 100
PAD = 2.0


def measurements(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "measurements")


def kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of one Gaussian kernel per observation on a 100-point grid per
    series, with the rule-of-thumb bandwidth: ``(series, i, x, y)``."""
    return D.kernel_density(measurements(spark, folder), "value", ["series"], POINTS, PAD)


def kernel_density_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """The same curves divided by the series size (unit area)."""
    return D.kernel_density(measurements(spark, folder), "value", ["series"], POINTS, PAD,
                            normalize=True)


def kernel_density_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Binned kernel sums: within 1% of the exact sum, for very large series."""
    return D.kernel_density_binned(measurements(spark, folder), "value", ["series"], POINTS, PAD)


def kernel_bandwidths(spark: SparkSession, folder: str) -> DataFrame:
    """Per series: size, population deviation, bandwidth and grid bounds."""
    return D.bandwidths(measurements(spark, folder), "value", ["series"], "silverman", pad=PAD) \
        .select("series", "n", "sigma", "bandwidth", "grid_lo", "grid_hi")


def scaled_kernel_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Each observation's kernel on its series' grid, scaled to a peak of 0.4."""
    return D.scaled_kernels(measurements(spark, folder), "value", "obs_id", ["series"],
                            POINTS, PAD, 0.4).select("series", "obs_id", "i", "x", "kernel")


def rug_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Observed positions of each series with their multiplicity."""
    return D.rug_marks(measurements(spark, folder), "value", ["series"])


def event_value_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel sum of event values per event type."""
    events = read_table(spark, folder, "events").filter(F.col("event_type").isNotNull())
    return D.kernel_density(events, "value", ["event_type"], POINTS, PAD)


def measurement_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The levels at which each measurement series settles, such as idle and busy."""
    return D.levels(measurements(spark, folder), "value", ["series"])


def measurement_rarity(spark: SparkSession, folder: str) -> DataFrame:
    """How usual each measurement is within its series: 1 for the most usual
    value, near 0 for outliers."""
    scored = D.relative_density(measurements(spark, folder), "value", ["series"])
    return scored.select("series", "obs_id", "value", "relative_density")


# ---------------------------------------------------------------- reference SQL

_KERNEL_SQL = """
WITH v AS (SELECT {g} AS g, value + 0.0 AS value FROM {t}
           WHERE value IS NOT NULL AND NOT isnan(value) {extra}),
s AS (SELECT g, count(*) AS n, stddev_pop(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM v GROUP BY g),
b AS (SELECT g, n, pow(4 * pow(sd, 5) / (3 * n), 0.2) AS h, lo - 2 AS glo, hi + 2 AS ghi FROM s),
x AS (SELECT g, n, h, CAST(i AS INTEGER) AS i, glo + i * (ghi - glo) / 99 AS x
      FROM b, range(100) t(i))
SELECT x.g AS {name}, x.i, x.x,
       CASE WHEN x.h > 0 THEN sum(exp(-0.5 * pow((x.x - v.value) / x.h, 2)))
                              / (x.h * sqrt(2 * pi())) {norm} END AS {out}
FROM x JOIN v ON v.g = x.g GROUP BY x.g, x.i, x.x, x.n, x.h
"""

KERNEL_DENSITY_SQL = _KERNEL_SQL.format(g="series", t="measurements", extra="", name="series",
                                        norm="", out="y")
KERNEL_DENSITY_NORMALIZED_SQL = _KERNEL_SQL.format(g="series", t="measurements", extra="",
                                                   name="series", norm="/ x.n", out="density")
EVENT_VALUE_DENSITY_SQL = _KERNEL_SQL.format(g="event_type", t="events",
                                             extra="AND event_type IS NOT NULL",
                                             name="event_type", norm="", out="y")

KERNEL_BANDWIDTHS_SQL = """
WITH v AS (SELECT series, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
           FROM measurements)
SELECT series, count(value) AS n, stddev_pop(value) AS sigma,
       CASE WHEN count(value) > 0
            THEN pow(4 * pow(stddev_pop(value), 5) / (3 * count(value)), 0.2) END AS bandwidth,
       min(value) - 2 AS grid_lo, max(value) + 2 AS grid_hi
FROM v GROUP BY series
"""

RUG_MARKS_SQL = """
SELECT series, value + 0.0 AS value, count(*) AS n FROM measurements
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY series, value + 0.0
"""

SCALED_KERNEL_CURVES_SQL = """
WITH v AS (SELECT series, obs_id, value FROM measurements
           WHERE value IS NOT NULL AND NOT isnan(value)),
s AS (SELECT series, count(*) AS n, stddev_pop(value) AS sd, min(value) AS lo, max(value) AS hi
      FROM v GROUP BY series),
b AS (SELECT series, pow(4 * pow(sd, 5) / (3 * n), 0.2) AS h, lo - 2 AS glo, hi + 2 AS ghi FROM s),
k AS (SELECT v.series, v.obs_id, CAST(i AS INTEGER) AS i, glo + i * (ghi - glo) / 99 AS x,
             CASE WHEN h > 0 THEN exp(-0.5 * pow((glo + i * (ghi - glo) / 99 - v.value) / h, 2))
                                  / (h * sqrt(2 * pi())) END AS k
      FROM v JOIN b USING (series), range(100) t(i))
SELECT series, obs_id, i, x,
       CASE WHEN max(k) OVER (PARTITION BY obs_id) > 0
            THEN 0.4 * k / max(k) OVER (PARTITION BY obs_id) END AS kernel
FROM k
"""

MEASUREMENT_RARITY_SQL = """
WITH v AS (SELECT series, obs_id, value FROM measurements WHERE isfinite(value)),
s AS (SELECT series, CASE WHEN min(value) < max(value)
                          THEN stddev_pop(value) * pow(4 / (3 * count(*)), 0.2) END AS h
      FROM v GROUP BY series),
c AS (SELECT series, value, count(*) AS n FROM v GROUP BY ALL),
f AS (SELECT a.series, a.value, sum(b.n * exp(-0.5 * pow((a.value - b.value) / h, 2))) AS f
      FROM c a JOIN c b USING (series) JOIN s USING (series) GROUP BY ALL)
SELECT series, obs_id, v.value, f / max(f) OVER (PARTITION BY series) AS relative_density
FROM v JOIN f USING (series, value)
"""
