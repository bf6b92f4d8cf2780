"""Parquet tables kept as one ``<name>.parquet`` entry per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name``, one file or a folder of files, from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_settings(spark: SparkSession, folder: str,
                  name: str = "job_settings") -> dict[str, str]:
    """Read a (name, value) configuration table into a dict.

    Configuration is a fixed handful of rows that does not grow with the
    data, so bringing it to the driver is bounded.
    """
    rows = read_table(spark, folder, name).select("name", "value").collect()
    return {r["name"]: r["value"] for r in rows}
