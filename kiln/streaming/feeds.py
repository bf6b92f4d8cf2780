"""Incremental feed ingestion with Structured Streaming.

The landing folder's listing arrives as a stream of appended rows
``(path, size_bytes, modified_ts, listed_at)``: each scheduled run lists the
folder and appends the objects it has not listed before, stamped with the
run time.  The ingest query reads that stream from a folder of files; its
checkpoint records which listing files were consumed, so a restart resumes
where it stopped and a finished run is never reported twice.

Each micro-batch may hold several runs; ``listed_at`` is a grouping key, so
one batch computes all of them in one plan.  For every batch the query

* finds the pending files: accepted names not in the ledger (the starting
  ledger plus the rows earlier batches added);
* builds one report per run, advertiser and period;
* writes the reports, the ledger rows and the outbox rows, each into the
  batch's own partition (``batch_id``), overwriting only that partition, so
  a replayed batch gives the same output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from kiln.operators import feeds as FD
from kiln.plans.feeds import FeedFolder, FeedTables, build_reports, write_reports
from kiln.runtime import materialize, read_or_empty

ARRIVAL_SCHEMA = StructType([
    StructField("path", StringType()),
    StructField("size_bytes", LongType()),
    StructField("modified_ts", TimestampNTZType()),
    StructField("listed_at", TimestampNTZType()),
])

REPORT_COLUMNS = ["run_ts", "advertiser", "end_date", "start_date", "report_name",
                  "report_key", "document"]


def _write_partition(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def _added_ledger(spark: SparkSession, out: str, before: int) -> DataFrame:
    """Ledger rows written by batches before ``before``."""
    added = read_or_empty(spark, f"{out}/ledger", "path string, batch_id long")
    return added.filter(F.col("batch_id") < before).select("path")


def ingest_batch(spark: SparkSession, arrivals: DataFrame, batch_id: int, tables: FeedTables,
                 out: str) -> None:
    """Process one micro-batch of listing arrivals."""
    settings = tables.settings
    ledger = tables.ledger.select("path").unionByName(_added_ledger(spark, out, batch_id))
    # The listing time travels in the file's own row, next to its size.
    prefix = settings["staging_prefix"]
    manifest = FD.feed_manifest(arrivals.withColumn("size_bytes", F.struct("size_bytes", "listed_at")), prefix) \
        .withColumns({"run_ts": F.col("size_bytes.listed_at"), "size_bytes": F.col("size_bytes.size_bytes")})
    pending = manifest.filter(F.col("modified_ts") <= F.col("run_ts")) \
        .join(ledger, "path", "left_anti").dropDuplicates(["path"])
    pending = materialize(pending, "feed-pending")
    docs = build_reports(tables, pending, ["run_ts", "advertiser", "end_date"])
    reports = FD.with_report_names(docs, settings["target_prefix"], F.col("run_ts")).select(*REPORT_COLUMNS)
    reports = materialize(reports, "feed-reports")
    ledger_rows = FD.ledger_rows(pending, settings["processed_prefix"], F.col("run_ts"))
    events = FD.completion_events(reports.withColumnRenamed("run_ts", "__run"), settings,
                                  F.col("__run"))
    outbox = FD.fan_out(events, FD.destinations(settings.get("queues")))
    _write_partition(reports, f"{out}/reports", batch_id)
    _write_partition(ledger_rows, f"{out}/ledger", batch_id)
    _write_partition(events.join(outbox, "message_id"), f"{out}/outbox", batch_id)


def start_feed_ingest(spark: SparkSession, arrivals_dir: str, tables: FeedTables, out: str,
                      checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Start the ingest stream over the listing arrivals in ``arrivals_dir``;
    it processes what has arrived and stops (``availableNow``)."""
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.load(arrivals_dir)
    return (stream.writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: ingest_batch(spark, batch, batch_id, tables, out))
            .trigger(availableNow=True)
            .start())


def ingested_reports(spark: SparkSession, out: str) -> DataFrame:
    """All reports written so far, one row per run, advertiser and period."""
    schema = ", ".join(f"{c} {'timestamp_ntz' if c == 'run_ts' else 'string'}" for c in REPORT_COLUMNS)
    return read_or_empty(spark, f"{out}/reports", schema).select(*REPORT_COLUMNS)


def ingested_ledger(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/ledger").select("path", "advertiser", "archive_key", "run_ts")


def ingested_outbox(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/outbox")


# ------------------------------------------------------------------ real landing folders

def _arrivals(spark: SparkSession, out: str) -> DataFrame:
    return read_or_empty(spark, f"{out}/arrivals", ARRIVAL_SCHEMA.simpleString().removeprefix("struct<")
                         .removesuffix(">").replace(":", " "))


def list_arrivals(spark: SparkSession, tables: FeedFolder, out: str) -> None:
    """List the landing folder and add the files that were not listed before to ``out/arrivals``."""
    now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)).cast("timestamp_ntz")
    new = tables.listing.join(_arrivals(spark, out).select("path"), "path", "left_anti")
    # A store's clock may be ahead of this one.
    new = materialize(new.withColumn("modified_ts", F.least("modified_ts", now)).withColumn("listed_at", now), "arrivals")
    if not new.isEmpty():
        new.write.mode("append").parquet(f"{out}/arrivals")


def start_folder_ingest(spark: SparkSession, folder: str, settings: dict[str, str], out: str,
                        checkpoint: str, ledger: DataFrame | None = None) -> StreamingQuery:
    """Report on the CSV files that have landed in a folder since the last call, as one run.

    The stream consists of files, not of their lines: the folder is listed, new
    files are appended to ``out/arrivals``, and ``start_feed_ingest`` takes them from there.
    Hidden and empty files count, and only the text of new files is read.
    Files must be complete when they appear.  ``settings`` may hold
    ``min_key_value``, ``target_prefix``, ``processed_prefix``, ``queues`` and the event labels.
    """
    tables = FeedFolder(spark, folder, settings, ledger)
    list_arrivals(spark, tables, out)
    return start_feed_ingest(spark, f"{out}/arrivals", tables, out, checkpoint)


# ------------------------------------------------------------------ reports that stay complete

PERIOD = ["advertiser", "end_date"]
COMPLETE_SCHEMA = "advertiser string, end_date string, start_date string, document string, batch_id long"


def complete_batch(spark: SparkSession, arrivals: DataFrame, batch_id: int, tables: FeedFolder, out: str) -> None:
    """Rebuild the reports of all periods that new files belong to, from all their files so far."""
    new = FD.feed_manifest(arrivals, "").join(_added_ledger(spark, out, batch_id), "path", "left_anti")
    new = materialize(new.dropDuplicates(["path"]), "complete-new")
    earlier = FD.feed_manifest(_arrivals(spark, out), "").join(_added_ledger(spark, out, batch_id), "path", "left_semi")
    files = earlier.join(new.select(PERIOD).distinct(), PERIOD, "left_semi").dropDuplicates(["path"]).unionByName(new)
    docs = build_reports(tables, materialize(files, "complete-files"), PERIOD)
    _write_partition(docs, f"{out}/reports", batch_id)
    written = spark.read.parquet(f"{out}/reports").where(F.col("batch_id") == batch_id)
    name = F.concat("advertiser", F.lit("-analytics-mom-"), "end_date", F.lit(".json"))
    write_reports(written.withColumn("report_key", name), f"{out}/objects")
    _write_partition(new.select("path"), f"{out}/ledger", batch_id)


def start_complete_reports(spark: SparkSession, folder: str, settings: dict[str, str], out: str,
                           checkpoint: str, files_per_batch: int | None = None) -> StreamingQuery:
    """Keep one complete report per advertiser and period while a landing folder fills up.

    Works as ``start_folder_ingest``, but a late file gives a new report of all
    files of its period instead of a partial one.  The reports lie in
    ``out/objects``, one JSON object each, and ``complete_reports`` returns them.
    """
    tables = FeedFolder(spark, folder, settings)
    list_arrivals(spark, tables, out)
    reader = spark.readStream.schema(ARRIVAL_SCHEMA).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return (reader.load(f"{out}/arrivals").writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: complete_batch(spark, batch, batch_id, tables, out))
            .trigger(availableNow=True).start())


def complete_reports(spark: SparkSession, out: str) -> DataFrame:
    """The newest report of each advertiser and period."""
    reports = read_or_empty(spark, f"{out}/reports", COMPLETE_SCHEMA)
    # Written, so that it is known to be small and the documents stay where they are.
    newest = materialize(reports.groupBy(PERIOD).agg(F.max("batch_id").alias("batch_id")), "newest-reports")
    return reports.join(newest, [*PERIOD, "batch_id"], "left_semi").select(*PERIOD, "start_date", "document")
