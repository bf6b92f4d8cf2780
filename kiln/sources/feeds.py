"""Feed folders: a listing of the objects and the records of each file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.sources.objects import full_address, list_objects
from kiln.sources.records import csv_records


def list_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """List every file under ``folder`` as ``(path, size_bytes, modified_ts)``.

    Paths are relative to the folder.  Hidden and empty files are listed like any other.
    """
    root = full_address(spark, folder) + "/"
    return list_objects(spark, folder).withColumn("path", F.substring("path", len(root) + 1, 1 << 30))


def read_feed_lines(spark: SparkSession, folder: str, files: DataFrame | None = None) -> DataFrame:
    """Read the CSV records of ``files``, or of all files in ``folder``, as ``(path, line_no, line)``.

    ``files`` are rows of the listing.  ``line_no`` rises down each file; a record may hold line breaks
    within quotes.
    """
    root = full_address(spark, folder) + "/"
    listed = list_feed_files(spark, folder) if files is None else files
    return csv_records(listed.select(F.concat(F.lit(root), "path").alias("address"), "path", "size_bytes"))
