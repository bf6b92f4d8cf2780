"""Session-level helpers shared by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``; where that is unset, a
    sub-folder of the warehouse, which every executor can reach as well.
    """
    configured = (spark.sparkContext.getCheckpointDir()
                  or spark.conf.get(CHECKPOINT_CONF, None))
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/kiln-work"


def _located(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows if nothing has been written there."""
    fs, target = _located(spark, path)
    if fs.exists(target):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Make a new, unique sub-folder of the work folder for one run's output.

    The folder is registered for removal when the session's JVM ends.
    """
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    fs, target = _located(spark, path)
    fs.mkdirs(target)  # only an existing path can be registered
    fs.deleteOnExit(target)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the work
    folder and return a DataFrame reading it back.

    Used where several branches of a job read the same intermediate rows:
    they all read one written copy (columnar, so each branch reads only the
    columns it needs), and the lineage is cut, so a lost executor re-reads
    the copy instead of recomputing the upstream job.  The copy goes when the
    session's JVM ends.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, name) + "/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
