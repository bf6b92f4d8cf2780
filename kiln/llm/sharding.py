"""Shuffle rows uniformly into shards of exact size.

How many rows go from each input partition to each shard is drawn first, from
the distribution that a uniform shuffle of all rows would give (a
hypergeometric matrix with the partition sizes as row sums and the shard
sizes as column sums).  Each partition then permutes its own rows and deals
them out by its counts, and each shard permutes what it received.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kiln.llm.running import running_start
from kiln.runtime import materialize

#: A shard is put in order in so many parts at once.
_PARTS = 4096


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows, drawn without return, are among the ``good``.

    Works by inversion around the most likely value, for totals of any size;
    what lies over 12 standard deviations away has no measurable weight.
    """
    low, high = max(0, draws - bad), min(draws, good)
    if low == high:
        return low
    share = good / (good + bad)
    middle = min(max(round(draws * share), low), high)
    reach = int(12 * (draws * share * (1 - share)) ** 0.5) + 12
    k = np.arange(max(low, middle - reach), min(high, middle + reach) + 1, dtype=np.float64)
    steps = (np.log(good - k[:-1]) + np.log(draws - k[:-1])
             - np.log(k[:-1] + 1) - np.log(bad - draws + k[:-1] + 1))
    weight = np.r_[0.0, np.cumsum(steps)]
    total = np.cumsum(np.exp(weight - weight.max()))
    return int(k[min(np.searchsorted(total, rng.random() * total[-1]), len(k) - 1)])


def communication_matrix(partitions: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows to send from each partition (of these sizes) to each shard; shard
    sizes differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(partitions)
    free = [total // shards + (s < total % shards) for s in range(shards)]
    out = np.zeros((len(partitions), shards), dtype=np.int64)
    for i, rows in enumerate(partitions):
        left = sum(free)
        for s in range(shards):
            left -= free[s]
            out[i, s] = hypergeometric(rng, free[s], left, rows)
            free[s] -= int(out[i, s])
            rows -= int(out[i, s])
    return out


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1, ... in the shard).

    Every order of all rows is equally likely, whatever the rows hold, so
    repeated rows, nulls and hot values have no effect.  Shard sizes differ by
    one at most; without rows there are none.  Columns of ``rows`` named
    ``shard`` or ``slot`` are replaced.  The driver holds the matrix: one
    number per input partition and shard.
    """
    columns = [c for c in rows.columns if c not in ("shard", "slot")]
    held = materialize(rows.select(
        *columns, F.spark_partition_id().alias("_from"),
        F.rand(seed).alias("_first"), F.rand(seed + 1).alias("_second")), "rows-to-shard")
    sizes = held.groupBy("_from").count().orderBy("_from").collect()
    matrix = communication_matrix([r["count"] for r in sizes], shards, seed)
    ends = held.sparkSession.createDataFrame(
        [(r["_from"], e) for r, e in zip(sizes, np.cumsum(matrix, axis=1).tolist(), strict=True)],
        "_from int, _ends array<long>")
    local = held.withColumn("_place", F.row_number().over(
        Window.partitionBy("_from").orderBy("_first", "_second")))
    dealt = materialize(local.join(ends, "_from").select(
        *columns, "_second", F.expr("size(filter(_ends, e -> e < _place))").alias("shard")), "dealt-rows")
    return running_start(dealt, ["shard"], F.floor(F.col("_second") * _PARTS).cast("int"),
                         ["_second"], F.lit(1), "slot").select(*columns, "shard", "slot")
