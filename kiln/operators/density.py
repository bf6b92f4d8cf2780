"""Gaussian kernel density estimation on an evenly spaced grid.

Every estimate is a sum of one Gaussian kernel per observation.  Equal
values contribute equal kernels, so the jobs first count each distinct
(group, value) and weight its kernel by the count; the grid is then generated
next to each distinct value (``explode`` of ``sequence``), and the kernel
values are summed per (group, grid point) with partial aggregation in the
same stage.  The expanded rows are never shuffled or stored: only
``groups x points`` partial sums leave each task.

Per-group statistics (count, spread, bounds) are a one-row-per-group
aggregate joined back to the values; adaptive execution broadcasts it when
its measured size is small and shuffles otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kiln.operators.positions import join_groups
from kiln.runtime import materialize

_G = "__group"
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    by = list(by)
    if by:
        return df, by
    return df.withColumn(_G, F.lit(0)), [_G]


def usable(df: DataFrame, value: str) -> DataFrame:
    """Rows whose value is neither null nor NaN."""
    return df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))


def rule_of_thumb(n: Column, sigma_pop: Column) -> Column:
    """Silverman's rule with the population deviation: (4 sigma^5 / 3n)^(1/5)."""
    return F.pow(F.lit(4.0) * F.pow(sigma_pop, 5) / (F.lit(3.0) * n), 0.2)


def scott(n: Column, sigma_samp: Column) -> Column:
    """Scott's rule: sample deviation times n^(-1/5)."""
    return sigma_samp * F.pow(n.cast("double"), -0.2)


def bandwidths(df: DataFrame, value: str, by: Sequence[str] = (), rule: str = "silverman",
               pad: float | None = 2.0, cut: float | None = None) -> DataFrame:
    """Per group: ``n`` (usable values), ``sigma``, ``bandwidth`` and the grid
    bounds ``grid_lo``/``grid_hi`` = min/max padded by ``pad`` or by
    ``cut`` bandwidths.  ``rule`` is ``silverman`` (population sigma) or
    ``scott`` (sample sigma).  Groups with no usable value get null
    statistics."""
    v = F.when(F.col(value).isNotNull() & ~F.isnan(F.col(value)), F.col(value))
    if rule == "silverman":
        sigma = F.stddev_pop(v)
    elif rule == "scott":
        sigma = F.stddev_samp(v)
    else:
        raise ValueError(f"unknown bandwidth rule {rule!r}")
    # Rounding may leave a deviation above 0 where all values are equal.
    sigma = F.when(F.min(v) == F.max(v), F.when(sigma.isNotNull(), F.lit(0.0))).otherwise(sigma)
    stats = df.groupBy(*by).agg(F.count(v).alias("n"), sigma.alias("sigma"),
                                F.min(v).alias("__min"), F.max(v).alias("__max"))
    n = F.col("n")
    h = rule_of_thumb(n, F.col("sigma")) if rule == "silverman" else scott(n, F.col("sigma"))
    stats = stats.withColumn("bandwidth", F.when(n > 0, h))
    if cut is not None:
        lo = F.col("__min") - F.lit(cut) * F.col("bandwidth")
        hi = F.col("__max") + F.lit(cut) * F.col("bandwidth")
    else:
        lo, hi = F.col("__min") - F.lit(pad), F.col("__max") + F.lit(pad)
    return stats.withColumn("grid_lo", lo).withColumn("grid_hi", hi).drop("__min", "__max")


def value_extent(df: DataFrame, value: str, by: Sequence[str] = (), pad: float = 0.0) -> DataFrame:
    """Per group: the smallest and largest usable value, widened by ``pad``."""
    return usable(df, value).groupBy(*by).agg((F.min(value) - F.lit(pad)).alias("lo"),
                                              (F.max(value) + F.lit(pad)).alias("hi"))


def grid_x(lo: Column, hi: Column, i: Column, points: int) -> Column:
    """Point ``i`` of ``points`` evenly spaced points from lo to hi inclusive."""
    return lo + i.cast("double") * (hi - lo) / F.lit(float(points - 1))


def gaussian(x: Column, v: Column, h: Column) -> Column:
    """Normal density with mean ``v`` and deviation ``h`` at ``x``."""
    return F.exp(F.lit(-0.5) * F.pow((x - v) / h, 2)) / (h * F.lit(SQRT_2PI))


def _value_counts(df: DataFrame, value: str, by: list[str]) -> DataFrame:
    # -0.0 and 0.0 are one value (adding 0.0 turns -0.0 into 0.0).
    return usable(df, value).groupBy(*by, (F.col(value) + F.lit(0.0)).alias("__v")) \
        .agg(F.count(F.lit(1)).alias("__m"))


def _kernel_sum(weighted: DataFrame, stats: DataFrame, by: list[str], points: int,
                normalize: bool, out: str) -> DataFrame:
    """Sum ``__m``-weighted kernels centred on ``__v`` over each group's grid."""
    joined = weighted.join(stats, by)
    grid = joined.select(*by, "__v", "__m", "n", "bandwidth", "grid_lo", "grid_hi",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    h = F.col("bandwidth")
    x = grid_x(F.col("grid_lo"), F.col("grid_hi"), F.col("i"), points)
    k = F.when(h > 0, F.col("__m") * gaussian(x, F.col("__v"), h))
    summed = grid.groupBy(*by, "i").agg(F.max(x).alias("x"), F.sum(k).alias("__y"),
                                        F.max("n").alias("__n"))
    y = F.col("__y") / F.col("__n") if normalize else F.col("__y")
    return summed.select(*by, F.col("i").cast("int").alias("i"), "x", y.alias(out))


def kernel_density(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 100,
                   pad: float = 2.0, normalize: bool = False, out: str | None = None) -> DataFrame:
    """The kernel sum (or, with ``normalize``, the unit-area density) of each
    group on ``points`` grid points from min - pad to max + pad, with the
    rule-of-thumb bandwidth.  ``y`` is null when the bandwidth is 0."""
    df, keys = _keys(df, by)
    stats = bandwidths(df, value, keys, "silverman", pad=pad).filter(F.col("n") > 0)
    res = _kernel_sum(_value_counts(df, value, keys), stats, keys, points, normalize,
                      out or ("density" if normalize else "y"))
    return res if by else res.drop(_G)


def kernel_density_binned(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 100,
                          pad: float = 2.0, bins_per_bandwidth: int = 400,
                          out: str = "y") -> DataFrame:
    """Approximate kernel sum for very large groups: values are first pooled
    into bins of width ``bandwidth / bins_per_bandwidth`` and each bin's
    kernel is centred on the bin's midpoint.

    Moving a value by at most half a bin changes a kernel within 8
    bandwidths of it by under 1% (for the default 400 bins per bandwidth);
    farther kernels are below 1e-14/h each.  The grid itself is exact.
    """
    df, keys = _keys(df, by)
    stats = bandwidths(df, value, keys, "silverman", pad=pad).filter(F.col("n") > 0)
    width = F.col("bandwidth") / F.lit(float(bins_per_bandwidth))
    vals = usable(df, value).join(stats.select(*keys, "bandwidth", "grid_lo"), keys)
    b = F.floor(F.try_divide(F.col(value) - F.col("grid_lo"), width))
    binned = (vals.withColumn("__bin", b)
              .groupBy(*keys, "__bin")
              .agg(F.count(F.lit(1)).alias("__m"),
                   F.max("grid_lo").alias("__lo"), F.max("bandwidth").alias("__h"))
              .select(*keys, "__m",
                      F.coalesce(F.col("__lo") + (F.col("__bin") + F.lit(0.5)) * F.col("__h")
                                 / F.lit(float(bins_per_bandwidth)), F.col("__lo")).alias("__v")))
    res = _kernel_sum(binned, stats, keys, points, False, out)
    return res if by else res.drop(_G)


def group_density(df: DataFrame, value: str, by: Sequence[str] = (), points: int = 100,
                  cut: float = 3.0) -> DataFrame:
    """Unit-area density curve per group with Scott's bandwidth on a grid from
    min - cut*h to max + cut*h.  Groups with fewer than two values or no
    spread give no rows."""
    df, keys = _keys(df, by)
    stats = bandwidths(df, value, keys, "scott", cut=cut) \
        .filter((F.col("n") >= 2) & (F.col("sigma") > 0))
    res = _kernel_sum(_value_counts(df, value, keys), stats, keys, points, True, "density")
    return res if by else res.drop(_G)


def scaled_kernels(df: DataFrame, value: str, ident: str, by: Sequence[str] = (),
                   points: int = 100, pad: float = 2.0, peak: float = 0.4) -> DataFrame:
    """Each observation's own kernel on its group's grid, scaled so that its
    largest value on the grid is ``peak``.

    The largest grid value of a kernel is at the grid point nearest to the
    observation, so the scale is computed in the row itself and no window or
    shuffle is needed.  Null when the bandwidth is 0 or the kernel underflows
    to 0 at every grid point.
    """
    df, keys = _keys(df, by)
    stats = bandwidths(df, value, keys, "silverman", pad=pad).filter(F.col("n") > 0)
    rows = usable(df, value).select(*keys, ident, value).join(stats, keys)
    lo, hi, h, v = F.col("grid_lo"), F.col("grid_hi"), F.col("bandwidth"), F.col(value)
    step = (hi - lo) / F.lit(float(points - 1))
    near = F.least(F.greatest(F.round(F.try_divide(v - lo, step)), F.lit(0.0)),
                   F.lit(float(points - 1)))
    cands = [F.least(F.greatest(near + F.lit(d), F.lit(0.0)), F.lit(float(points - 1)))
             for d in (-1.0, 0.0, 1.0)]
    dmin = F.least(*[F.abs(grid_x(lo, hi, c, points) - v) for c in cands])
    rows = rows.withColumn("__dmin", dmin)
    grid = rows.select(*keys, ident, value, "bandwidth", "grid_lo", "grid_hi", "__dmin",
                       F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    x = grid_x(lo, hi, F.col("i"), points)
    kmax = gaussian(F.col("__dmin"), F.lit(0.0), h)
    ratio = F.exp(-(F.pow(x - v, 2) - F.pow(F.col("__dmin"), 2)) / (F.lit(2.0) * F.pow(h, 2)))
    kernel = F.when((h > 0) & (kmax > 0), F.lit(peak) * ratio)
    res = grid.select(*keys, ident, F.col("i").cast("int").alias("i"), x.alias("x"),
                      kernel.alias("kernel"))
    return res if by else res.drop(_G)


def rug_marks(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Each distinct usable value per group with its multiplicity ``n``."""
    return usable(df, value).groupBy(*by, (F.col(value) + F.lit(0.0)).alias(value)) \
        .agg(F.count(F.lit(1)).alias("n"))


#: Grid steps per bandwidth, and bandwidths after which a kernel counts as 0.
_STEPS, _REACH = 48, 6


def relative_density(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Add ``relative_density``: how usual a row's value is within its group,
    as its kernel density over the greatest at any of the group's values.

    Rows with a null, NaN or infinite value are left out; where all values of
    a group are equal the result is null.  Values are shared out between the
    neighbouring points of a fine grid, and densities are read off between
    them, which keeps the result within 0.001 of the exact sum.  The work
    after the first aggregation depends on the width of a group, not its rows.
    """
    by, v = list(by), F.col(value)
    rows = usable(df, value).filter(F.abs(v) < F.lit(float("inf")))
    stats = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("__n"), F.stddev_pop(v).alias("__sd"),
                                  F.min(v).alias("__lo"), F.max(v).alias("__hi"))
    h = F.col("__sd") * F.pow(F.lit(4.0) / (F.lit(3.0) * F.col("__n")), 0.2)
    # Written once: a second pass could add up in another order and put a value into another cell.
    steps = materialize(stats.select(*by, "__lo", F.when(F.col("__lo") < F.col("__hi"), h / _STEPS).alias("__step")),
                        "density-steps")
    at = (v - F.col("__lo")) / F.col("__step")
    placed = (join_groups(rows, steps, by).withColumn("__cell", F.floor(at))
              .withColumn("__part", at - F.col("__cell")).drop("__lo", "__step"))
    cell, part = F.col("__cell"), F.col("__part")
    cells = materialize(placed.filter(cell.isNotNull()).groupBy(*by, "__cell").agg(
        F.sum(1 - part).alias("__left"), F.sum(part).alias("__right"),
        F.min(part).alias("__first"), F.max(part).alias("__last")), "density-cells")

    reach = _STEPS * _REACH
    weights = cells.select(*by, F.inline(F.array(
        F.struct(cell.alias("__from"), F.col("__left").alias("__w")),
        F.struct((cell + 1).alias("__from"), F.col("__right").alias("__w"))))) \
        .groupBy(*by, "__from").agg(F.sum("__w").alias("__w"))
    spread = weights.select(*by, "__from", "__w", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("__d"))
    points = spread.groupBy(*by, (F.col("__from") + F.col("__d")).alias("__cell")).agg(
        F.sum(F.col("__w") * F.exp(F.lit(-0.5) * F.pow(F.col("__d") / _STEPS, 2))).alias("__f"))

    # Each cell needs the densities at both of its ends.
    ends = join_groups(cells.select(*by, "__cell", "__first", "__last"),
                       points.withColumnRenamed("__f", "__f0"), [*by, "__cell"])
    ends = join_groups(ends, points.select(*by, (cell - 1).alias("__cell"), F.col("__f").alias("__f1")),
                       [*by, "__cell"])

    def between(part: Column) -> Column:
        return F.col("__f0") * (1 - part) + F.col("__f1") * part

    # Between two grid points a density is greatest at an outermost value.
    tops = ends.groupBy(*by).agg(F.max(F.greatest(between(F.col("__first")), between(F.col("__last")))).alias("__top"))
    known = join_groups(ends, tops, by).select(*by, "__cell", "__f0", "__f1", "__top")
    named = known.withColumnsRenamed({c: f"__of_{c}" for c in [*by, "__cell"]})
    same = [F.col(c).eqNullSafe(F.col(f"__of_{c}")) for c in [*by, "__cell"]]
    return (placed.join(named, same, "left")
            .select(*df.columns, (between(part) / F.col("__top")).alias("relative_density")))


def humps(x: np.ndarray, y: np.ndarray, prominence: float) -> list[tuple[float, float, float]]:
    """The humps of a curve: where each is highest, and the lowest points on both sides.

    A hump counts if it rises above the valley to any higher one by at least
    ``prominence`` times the top of the curve.
    """
    edges = [0, *(i for i in range(1, len(y) - 1) if y[i - 1] >= y[i] < y[i + 1]), len(y) - 1]
    while len(edges) > 2:
        tops = [y[a:b + 1].max() for a, b in zip(edges, edges[1:])]
        rises = [min(a, b) - y[e] for a, b, e in zip(tops, tops[1:], edges[1:])]
        least = int(np.argmin(rises))
        if rises[least] >= prominence * y.max():
            break
        del edges[least + 1]
    return [(float(x[a + int(np.argmax(y[a:b + 1]))]), float(x[a]), float(x[b])) for a, b in zip(edges, edges[1:])]


def levels(df: DataFrame, value: str, by: Sequence[str], points: int = 400, prominence: float = 0.1) -> DataFrame:
    """The levels at which the values of each group settle, for groups that have more than one.

    Returns ``level`` (1 for the lowest), ``center`` (where the density is
    highest), ``lower`` and ``upper`` (the valleys around it), ``n`` values in
    between and their ``share``.  The density is that of the logarithmically
    compressed distance from the median, so that far outliers do not hide the rest.
    """
    by = list(by)
    rows = usable(df, value).where(F.abs(value) < F.lit(float("inf")))
    middle = rows.groupBy(*by).agg(F.percentile_approx(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.lit(10000)).alias("__q"),
                                   F.count(F.lit(1)).alias("__all"))
    known = middle.select(*by, "__all", F.col("__q")[1].alias("__mid"), (F.col("__q")[2] - F.col("__q")[0]).alias("__wide")) \
        .where("__wide > 0")
    scaled = (F.col(value) - F.col("__mid")) / F.col("__wide")
    flat = materialize(join_groups(rows.select(*by, value), known, by).select(*by, F.asinh(scaled).alias("__s")), "scaled-values")
    curve = kernel_density_binned(flat, "__s", by, points, 0.5)

    def find(batch: pd.DataFrame) -> pd.DataFrame:
        curve = batch.sort_values("i")
        found = humps(curve["x"].to_numpy(), curve["y"].to_numpy(), prominence) if curve["y"].notna().all() else []
        out = pd.DataFrame(found if len(found) > 1 else [], columns=["__c", "__lo", "__hi"], dtype=float)
        for k, name in enumerate(by):
            out.insert(k, name, pd.Series([batch[name].iloc[0]] * len(out), dtype=object))
        out.insert(len(by), "level", np.arange(1, len(out) + 1, dtype=np.int32))
        return out

    kinds = ", ".join(f"`{c}` {df.schema[c].dataType.simpleString()}" for c in by)
    found = materialize(curve.groupBy(*by).applyInPandas(find, f"{kinds}, level int, __c double, __lo double, __hi double"), "levels")
    inside = join_groups(flat, found, by).where((F.col("__s") >= F.col("__lo")) & (F.col("__s") < F.col("__hi")))
    counted = inside.groupBy(*by, "level", "__c", "__lo", "__hi").agg(F.count(F.lit(1)).alias("n"))
    back = lambda c: F.col("__mid") + F.col("__wide") * F.sinh(c)
    return join_groups(counted, known, by).select(
        *by, "level", back("__c").alias("center"), back("__lo").alias("lower"), back("__hi").alias("upper"), "n",
        (F.col("n") / F.col("__all")).alias("share"))
