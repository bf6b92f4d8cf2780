"""Feed report jobs over a listing table, a lines table, a ledger and settings.

Tables read from the folder:

* ``feed_files``      listing of the landing folder (path, size_bytes, modified_ts);
* ``feed_lines``      raw lines of the listed files (path, line_no, line);
* ``processed_files`` ledger of files consumed by earlier runs;
* ``job_settings``    (name, value) configuration: folder prefixes, the
  ``min_key_value`` bound, destination ``queues`` and event labels.

The scheduled run handled here is 2024-07-01 08:00 UTC; the incremental job
replays every scheduled run from then to 2025-04-01 12:00.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from kiln.operators import feeds as FD
from kiln.sources.feeds import list_feed_files, read_feed_lines
from kiln.sources.objects import copy_files, small_objects, stream_objects, write_objects, write_once
from kiln.runtime import materialize, read_or_empty
from kiln.sources.tables import read_settings, read_table

RUN_TS = "2024-07-01 08:00:00"
LAST_RUN_TS = "2025-04-01 12:00:00"


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


@dataclass
class FeedTables:
    """The inputs of the feed job."""
    listing: DataFrame
    lines: DataFrame
    ledger: DataFrame
    settings: dict[str, str]
    #: Lines may have been delivered twice.
    repeated = True

    @staticmethod
    def load(spark: SparkSession, folder: str) -> FeedTables:
        """The tables of a folder; each is opened when it is first needed."""
        return _StoredTables(spark, folder)

    @property
    def min_value(self) -> float:
        return float(self.settings["min_key_value"])

    def manifest(self) -> DataFrame:
        return FD.feed_manifest(self.listing, self.settings["staging_prefix"])

    def lines_of(self, files: DataFrame) -> DataFrame:
        """Lines that include those of ``files``, rows of the manifest."""
        return self.lines


class _StoredTables(FeedTables):
    def __init__(self, spark: SparkSession, folder: str):
        self._place = spark, folder

    @cached_property
    def listing(self) -> DataFrame:
        return read_table(*self._place, "feed_files")

    @cached_property
    def lines(self) -> DataFrame:
        return read_table(*self._place, "feed_lines")

    @cached_property
    def ledger(self) -> DataFrame:
        return read_table(*self._place, "processed_files")

    @cached_property
    def settings(self) -> dict[str, str]:
        return read_settings(*self._place)


class FeedFolder(FeedTables):
    """A landing folder of CSV files, of which only the files that a run needs are read.

    Paths are relative to the folder and times are in UTC.
    """
    repeated = False

    def __init__(self, spark: SparkSession, folder: str, settings: dict[str, str],
                 ledger: DataFrame | None = None):
        self._place = spark, folder
        self.settings = {"min_key_value": "200", "target_prefix": "", "processed_prefix": "",
                         **settings, "staging_prefix": ""}
        self.ledger = spark.createDataFrame([], "path string") if ledger is None else ledger

    @cached_property
    def listing(self) -> DataFrame:
        utc = F.to_utc_timestamp("modified_ts", F.current_timezone()).cast("timestamp_ntz")
        return list_feed_files(*self._place).withColumn("modified_ts", utc)

    @property
    def lines(self) -> DataFrame:
        return self.lines_of(self.listing)

    def lines_of(self, files: DataFrame) -> DataFrame:
        return read_feed_lines(*self._place, files)


# ------------------------------------------------------------------ file names

def feed_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted feed files with the fields of their names."""
    return FeedTables.load(spark, folder).manifest()


def feed_name_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Listed objects whose names the job must not read, with the reason."""
    t = FeedTables.load(spark, folder)
    return FD.name_rejects(t.listing, t.settings["staging_prefix"])


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Keep rejected names in a quarantine table (Parquet), one run's worth."""
    rejects.write.mode("overwrite").parquet(path)


def feed_advertiser_files(spark: SparkSession, folder: str) -> DataFrame:
    return FD.advertiser_files(feed_manifest(spark, folder))


def feed_report_periods(spark: SparkSession, folder: str) -> DataFrame:
    return FD.report_periods(feed_manifest(spark, folder)) \
        .select("advertiser", "end_date", "start_date", "n_files")


def latest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    return FD.latest_feeds(feed_manifest(spark, folder))


def feed_run_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return FD.run_assignment(feed_manifest(spark, folder)).drop("advertiser")


# ------------------------------------------------------------------ one run

def _pending(t: FeedTables, run_ts: Column) -> DataFrame:
    return FD.pending_feeds(t.manifest(), t.ledger, run_ts)


def pending_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted files landed by the run and not consumed before."""
    return _pending(FeedTables.load(spark, folder), ts_literal(RUN_TS)) \
        .select("path", "file_name", "advertiser", "modified_ts")


def processed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows the run adds, one per consumed file."""
    t = FeedTables.load(spark, folder)
    run = ts_literal(RUN_TS)
    return FD.ledger_rows(_pending(t, run), t.settings["processed_prefix"], run)


def merge_ledger(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows to append to the ledger: new paths only, each once."""
    return new_rows.dropDuplicates(["path"]).join(ledger.select("path"), "path", "left_anti")


# ------------------------------------------------------------------ file contents

def _all_accepted(spark: SparkSession, folder: str):
    t = FeedTables.load(spark, folder)
    return t, t.manifest()


def feed_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every accepted file parsed as CSV, one row per cell."""
    t, files = _all_accepted(spark, folder)
    return FD.feed_cells(t.lines, files)


def feed_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """What the report can take from each accepted file."""
    t, files = _all_accepted(spark, folder)
    return FD.file_status(files, FD.parsed_rows(t.lines, files))


def _kv(spark: SparkSession, folder: str):
    t, files = _all_accepted(spark, folder)
    rows = FD.parsed_rows(t.lines, files)
    return t, rows, FD.key_value_rows(rows)


def key_value_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The entries each key/value report keeps after adaptive pruning."""
    t, _, kv = _kv(spark, folder)
    return FD.key_value_entries(kv, t.min_value)


def key_value_branch_stats(spark: SparkSession, folder: str) -> DataFrame:
    t, _, kv = _kv(spark, folder)
    return FD.branch_stats(kv, t.min_value)


def key_value_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every positive entry ranked within its file, before pruning."""
    _, _, kv = _kv(spark, folder)
    return FD.rank_entries(FD.positive_entries(kv)).select("path", "position", "key", "value")


def counts_entries(spark: SparkSession, folder: str) -> DataFrame:
    _, rows, _ = _kv(spark, folder)
    return FD.counts_entries(rows)


def placeholder_entries(spark: SparkSession, folder: str) -> DataFrame:
    _, rows, _ = _kv(spark, folder)
    return FD.placeholder_entries(rows)


def _winner_entries(t: FeedTables, files: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Winners per (keys, audience, report) and their report entries.  Only
    winning files are parsed."""
    winners = FD.latest_feeds(files, keys)
    winning_files = files.join(winners.select("path"), "path", "left_semi")
    _, entries = FD.report_entries(t.lines_of(winning_files), winning_files, t.min_value, t.repeated)
    return winners, entries


def feed_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The long table of every report entry of every winning file."""
    t, files = _all_accepted(spark, folder)
    keys = ["advertiser", "end_date"]
    winners, entries = _winner_entries(t, files, keys)
    return winners.join(entries, "path").select(
        "advertiser", "end_date", "audience", "report", "entry", "value_json", "position", "path")


# ------------------------------------------------------------------ reports

def build_reports(t: FeedTables, files: DataFrame, keys: list[str]) -> DataFrame:
    """Documents for ``files`` grouped by ``keys``."""
    winners = FD.latest_feeds(files, keys)
    winning_files = files.join(winners.select("path"), "path", "left_semi")
    entries = FD.document_entries(t.lines_of(winning_files), winning_files, t.min_value, t.repeated)
    return FD.assemble_reports(files, entries, keys)


def feed_reports_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every advertiser's monthly documents from all accepted files."""
    t, files = _all_accepted(spark, folder)
    return build_reports(t, files, ["advertiser", "end_date"]) \
        .select("advertiser", "end_date", "start_date", "document")


def reports_at(t: FeedTables, run_ts: Column) -> DataFrame:
    pending = _pending(t, run_ts)
    docs = build_reports(t, pending, ["advertiser", "end_date"])
    return FD.with_report_names(docs, t.settings["target_prefix"], run_ts) \
        .select("advertiser", "end_date", "start_date", "report_name", "report_key", "document")


def feed_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run: a document per advertiser and period among the
    pending files, with its name and key."""
    return reports_at(FeedTables.load(spark, folder), ts_literal(RUN_TS))


def announced_at(t: FeedTables, run_ts: Column) -> DataFrame:
    """The events of a run's reports.  Names suffice; no file is read."""
    periods = FD.report_periods(_pending(t, run_ts))
    named = FD.with_report_names(periods, t.settings["target_prefix"], run_ts)
    return FD.completion_events(named, t.settings, run_ts)


def completion_events(spark: SparkSession, folder: str) -> DataFrame:
    """One announcement event per report of the run."""
    return announced_at(FeedTables.load(spark, folder), ts_literal(RUN_TS))


def event_fan_out(spark: SparkSession, folder: str) -> DataFrame:
    """Each event addressed to every configured destination queue."""
    t = FeedTables.load(spark, folder)
    events = announced_at(t, ts_literal(RUN_TS))
    return FD.fan_out(events, FD.destinations(t.settings.get("queues")))


def feed_outbox(spark: SparkSession, folder: str) -> DataFrame:
    """The run's outbox: each event as JSON, once per destination queue."""
    t = FeedTables.load(spark, folder)
    events = announced_at(t, ts_literal(RUN_TS))
    queues = FD.destinations(t.settings.get("queues"))
    to = F.array(*[F.lit(q) for q in queues]).cast("array<string>")
    return events.select("message_id", F.explode(to).alias("queue_url"), "event")


def feed_rejects_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected objects per reason and advertiser, the part of the name before
    its first dash, to notice changes in how files are named."""
    return (feed_name_rejects(spark, folder)
            .groupBy("reason", F.substring_index("file_name", "-", 1).alias("advertiser"))
            .agg(F.count(F.lit(1)).alias("n_files")))


def incremental_reports(t: FeedTables, first: str, last: str) -> DataFrame:
    """Replay every scheduled run from ``first`` to ``last``: each file not
    in the starting ledger is consumed by the first run at or after its
    landing time, so every file is reported once and a late file yields a
    later, partial report.  All runs are computed in one plan, with the run
    time as a grouping key."""
    start, end = ts_literal(first), ts_literal(last)
    fresh = t.manifest().join(t.ledger.select("path"), "path", "left_anti")
    run = F.greatest(FD.first_run(F.col("modified_ts")), start)
    files = fresh.withColumn("run_ts", run).filter(F.col("run_ts") <= end)
    docs = build_reports(t, files, ["run_ts", "advertiser", "end_date"])
    return FD.with_report_names(docs, t.settings["target_prefix"], F.col("run_ts")) \
        .select("run_ts", "advertiser", "end_date", "start_date", "report_name", "report_key", "document")


def feed_ingest_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Every scheduled run from 2024-07-01 08:00 to 2025-04-01 12:00."""
    return incremental_reports(FeedTables.load(spark, folder), RUN_TS, LAST_RUN_TS)


# ------------------------------------------------------------------ reference SQL

_ACCEPTED_SQL = """
(SELECT path, file_name,
        regexp_extract(file_name, '{p}', 1) AS advertiser, regexp_extract(file_name, '{p}', 2) AS audience,
        regexp_extract(file_name, '{p}', 3) AS report, regexp_extract(file_name, '{p}', 4) AS format,
        regexp_extract(file_name, '{p}', 5) AS start_date, regexp_extract(file_name, '{p}', 6) AS end_date,
        size_bytes, modified_ts,
        CASE WHEN NOT regexp_full_match(file_name, '{p}') THEN 'bad_name'
             WHEN NOT (contains(file_name, 'counts') OR contains(file_name, 'key_value')) THEN 'no_format'
             WHEN regexp_extract(file_name, '{p}', 1) = 'default' THEN 'placeholder' END AS reason
 FROM (SELECT *, CASE WHEN starts_with(path, (SELECT value FROM job_settings WHERE name = 'staging_prefix'))
                      THEN substr(path, length((SELECT value FROM job_settings WHERE name = 'staging_prefix')) + 1)
                      ELSE path END AS file_name
       FROM feed_files))
""".format(p=r"^([^-/]+)-analytics-([^-]+)-([^-]+)-mom-([^-]+)-(\d{8})-(\d{8})\.csv$")

FEED_MANIFEST_SQL = f"""
SELECT * EXCLUDE (reason) FROM {_ACCEPTED_SQL} WHERE reason IS NULL
"""

FEED_NAME_REJECTS_SQL = f"""
SELECT path, file_name, reason FROM {_ACCEPTED_SQL} WHERE reason IS NOT NULL
"""

FEED_REJECTS_SUMMARY_SQL = f"""
SELECT reason, split_part(file_name, '-', 1) AS advertiser, count(*) AS n_files
FROM ({FEED_NAME_REJECTS_SQL}) GROUP BY ALL
"""

FEED_ADVERTISER_FILES_SQL = f"""
SELECT advertiser, count(*) AS n_files, list_sort(list(file_name)) AS file_names
FROM ({FEED_MANIFEST_SQL}) GROUP BY advertiser
"""

FEED_REPORT_PERIODS_SQL = f"""
SELECT advertiser, end_date, arg_max(start_date, file_name) AS start_date, count(*) AS n_files
FROM ({FEED_MANIFEST_SQL}) GROUP BY advertiser, end_date
"""

LATEST_FEED_FILES_SQL = f"""
SELECT advertiser, end_date, audience, report, arg_max(path, file_name) AS path,
       max(file_name) AS file_name, arg_max(format, file_name) AS format, count(*) - 1 AS superseded
FROM ({FEED_MANIFEST_SQL}) GROUP BY advertiser, end_date, audience, report
"""

_FIRST_RUN_SQL = """
CASE WHEN modified_ts <= date_trunc('month', modified_ts) + INTERVAL 8 HOUR
          THEN date_trunc('month', modified_ts) + INTERVAL 8 HOUR
     WHEN modified_ts <= date_trunc('month', modified_ts) + INTERVAL 12 HOUR
          THEN CASE WHEN modified_ts = date_trunc('hour', modified_ts) THEN modified_ts
                    ELSE date_trunc('hour', modified_ts) + INTERVAL 1 HOUR END
     ELSE date_trunc('month', modified_ts) + INTERVAL 1 MONTH + INTERVAL 8 HOUR END
"""

FEED_RUN_ASSIGNMENT_SQL = f"""
SELECT path, end_date, modified_ts, CAST({_FIRST_RUN_SQL} AS TIMESTAMP) AS first_run_ts,
       CAST({_FIRST_RUN_SQL} AS DATE) > strptime(end_date, '%Y%m%d')::DATE + 1 AS late
FROM ({FEED_MANIFEST_SQL})
"""

PENDING_FEED_FILES_SQL = f"""
SELECT path, file_name, advertiser, modified_ts FROM ({FEED_MANIFEST_SQL})
WHERE modified_ts <= TIMESTAMP '{RUN_TS}' AND path NOT IN (SELECT path FROM processed_files)
"""

PROCESSED_LEDGER_SQL = f"""
SELECT path, advertiser,
       (SELECT value FROM job_settings WHERE name = 'processed_prefix') || '{RUN_TS}/' || file_name AS archive_key,
       TIMESTAMP '{RUN_TS}' AS run_ts
FROM ({PENDING_FEED_FILES_SQL.replace("SELECT path, file_name, advertiser, modified_ts", "SELECT *")})
"""


# ------------------------------------------------------------------ real folders

def reports_from_folder(spark: SparkSession, folder: str, min_value: float = 200.0) -> DataFrame:
    """Report documents for every accepted feed file in a landing folder of
    CSV files (all files, as for a backfill), whatever their names and sizes."""
    t = FeedFolder(spark, folder, {"min_key_value": str(min_value)})
    return build_reports(t, t.manifest(), ["advertiser", "end_date"]) \
        .select("advertiser", "end_date", "start_date", "document")


# ------------------------------------------------------------------ sinks

def write_reports(reports: DataFrame, root: str) -> None:
    """Write each document as one UTF-8 JSON object at ``root/<report_key>``.

    A document appears at its key when it is complete; one that is written
    again replaces itself and nothing else.
    """
    write_objects(reports, root, "report_key", "document")


def report_text(rows: Iterable[Row]) -> Iterator[str]:
    """A document piece by piece, from its rows of ``report_parts`` in order."""
    first = None
    for i, (audience, reports) in enumerate(groupby(rows, itemgetter("audience"))):
        for j, (report, entries) in enumerate(groupby(reports, itemgetter("report"))):
            first = next(entries)
            if not i + j:
                yield first["head"] + "{"
            yield ("" if j else "," * (i > 0) + json.dumps(audience) + ":{") + "," * (j > 0) + json.dumps(report) + ":{"
            yield first["pair"] or ""
            yield from ("," + row["pair"] for row in entries)
            yield "}"
        yield "}"
    yield "}}"


def stream_reports(parts: DataFrame, root: str) -> None:
    """Write the document of each ``report_key`` as ``write_reports`` does, entry by entry.

    ``parts`` are rows of ``report_parts`` with ``report_key`` and the document's ``head``.  They are sorted
    on disk and a document is never held as a whole, so it may be larger than memory.
    """
    order = ["report_key", "audience", "report", "position"]
    stream_objects(parts.select(*order, "pair", "head").repartition("report_key").sortWithinPartitions(*order),
                   root, "report_key", report_text)


def _publish(spark: SparkSession, out: str, number: int, name: str) -> None:
    """Bring out what a committed run has staged; doing it again changes nothing."""
    staged = f"{out}/runs/{name}"
    stream_reports(spark.read.parquet(f"{staged}/reports"), f"{out}/reports")
    copy_files(spark, f"{staged}/outbox", f"{out}/outbox")
    copy_files(spark, f"{staged}/ledger", f"{out}/processed_files")
    write_once(spark, f"{out}/published/{number}", name)


def run_feed_job(spark: SparkSession, t: FeedTables, run_ts: str, out: str) -> int:
    """One scheduled run with its side effects, into the folder ``out``:
    ``reports/`` (documents), ``outbox/`` (one row per event and destination),
    ``rejects/`` (quarantined names) and ``processed_files/`` (the ledger).

    Files in ``t.ledger`` or in the ledger under ``out`` are not pending.  A
    run stages its results and then commits them as the next version, which
    only one run can take; if another was first, it starts again with what
    that one has left.  A committed run that stopped before its results were
    out is completed by the next.  Returns the number of reports; when no
    file is pending nothing is written and 0 is returned.
    """
    run = ts_literal(run_ts)
    while True:
        versions, published = small_objects(spark, f"{out}/versions"), small_objects(spark, f"{out}/published")
        for number in sorted(map(int, versions.keys() - published.keys())):
            _publish(spark, out, number, versions[str(number)])
        left = copy(t)
        left.ledger = t.ledger.select("path").union(
            read_or_empty(spark, f"{out}/processed_files", "path string").select("path"))
        pending = materialize(_pending(left, run), "feed-run-files")
        if pending.isEmpty():
            return 0
        name = uuid.uuid4().hex
        staged = f"{out}/runs/{name}"
        keys = ["advertiser", "end_date"]
        reports = FD.with_report_names(FD.report_periods(pending, keys), t.settings["target_prefix"], run)
        _, entries = _winner_entries(left, pending, keys)
        (FD.report_parts(pending, entries, keys).join(reports, keys).withColumn("head", FD.document_head())
         .select("report_key", "head", "audience", "report", "position", "pair").write.parquet(f"{staged}/reports"))
        events = FD.completion_events(reports, t.settings, run)
        (FD.fan_out(events, FD.destinations(t.settings.get("queues"))).join(events, "message_id")
         .withColumn("run", F.date_format(run, "yyyyMMddHHmmss")).write.parquet(f"{staged}/outbox"))
        rows = FD.ledger_rows(pending, t.settings["processed_prefix"], run)
        merge_ledger(left.ledger, rows).write.parquet(f"{staged}/ledger")
        number = len(versions) + 1
        if write_once(spark, f"{out}/versions/{number}", name):
            _publish(spark, out, number, name)
            write_rejects(FD.name_rejects(t.listing, t.settings["staging_prefix"]), f"{out}/rejects")
            return reports.count()


def run_folder_job(spark: SparkSession, folder: str, out: str, run_ts: str,
                   settings: dict[str, str]) -> int:
    """``run_feed_job`` over the CSV files of a landing folder; a later run
    reports only what has landed since."""
    return run_feed_job(spark, FeedFolder(spark, folder, settings), run_ts, out)


# ------------------------------------------------------------------ delivery and report checks

def feed_delivery_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser and period: how many accepted files there are, how many
    arrived late (their first scheduled run falls after the day following the
    period end), the largest delay in days and the last first-run time.  For
    chasing late deliveries."""
    runs = FD.run_assignment(feed_manifest(spark, folder))
    delay = F.datediff(F.to_date("first_run_ts"),
                       F.date_add(F.try_to_date(F.col("end_date"), "yyyyMMdd"), 1))
    return runs.groupBy("advertiser", "end_date").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count(F.when(F.col("late"), 1)).alias("n_late"),
        F.max(F.when(F.col("late"), delay)).alias("max_days_late"),
        F.max("first_run_ts").alias("last_first_run_ts"))


def report_entry_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per advertiser, period, audience and report: the winning file, its
    status and the number of entries it puts in the report (0 for an empty,
    unusable or fully pruned file).  For spotting empty reports."""
    t, files = _all_accepted(spark, folder)
    keys = ["advertiser", "end_date"]
    winners = FD.latest_feeds(files, keys)
    winning_files = files.join(winners.select("path"), "path", "left_semi")
    status, entries = FD.report_entries(t.lines_of(winning_files), winning_files, t.min_value)
    counts = entries.groupBy("path").agg(F.count(F.lit(1)).alias("n_entries"))
    return (winners.join(status.select("path", "status"), "path")
            .join(counts, "path", "left")
            .select(*keys, "audience", "report", "path", "status",
                    F.coalesce(F.col("n_entries"), F.lit(0)).alias("n_entries")))


def month_on_month_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every number of the monthly reports beside that of the month before, to
    show what rose, fell, appeared or vanished."""
    return FD.month_changes(feed_entries(spark, folder))


def repaired_reports(t: FeedTables) -> DataFrame:
    """Complete documents for periods whose newest report, made from late files
    only, lacks reports that earlier runs had published."""
    runs = t.ledger.groupBy("path").agg(F.min("run_ts").alias("run_ts"))
    consumed = materialize(t.manifest().join(runs, "path"), "consumed-files")
    broken = FD.incomplete_reports(consumed)
    keys = ["advertiser", "end_date"]
    files = consumed.join(broken, keys, "left_semi").drop("run_ts")
    return broken.join(build_reports(t, files, keys), keys).select(
        *keys, "start_date", "last_run_ts", "missing", "document")


def report_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """The reports that need repair, rebuilt from all files consumed so far."""
    return repaired_reports(FeedTables.load(spark, folder))


def write_repairs(repairs: DataFrame, root: str, target_prefix: str, run_ts: str) -> None:
    """Write each rebuilt document as a new object, stamped with ``run_ts``.

    The stamp must be later than the runs that are repaired, so that no
    published report has the same name.
    """
    run = ts_literal(run_ts)
    if not repairs.filter(F.col("last_run_ts") >= run).isEmpty():
        raise ValueError(f"a report was published at or after {run_ts}; repair with a later time")
    write_reports(FD.with_report_names(repairs, target_prefix, run), root)


FEED_DELIVERY_DELAYS_SQL = f"""
WITH r AS ({FEED_RUN_ASSIGNMENT_SQL}),
m AS ({FEED_MANIFEST_SQL})
SELECT m.advertiser, r.end_date, count(*) AS n_files, count(*) FILTER (WHERE r.late) AS n_late,
       max(CASE WHEN r.late THEN datediff('day', strptime(r.end_date, '%Y%m%d')::DATE + 1,
                                          CAST(r.first_run_ts AS DATE)) END) AS max_days_late,
       max(r.first_run_ts) AS last_first_run_ts
FROM r JOIN m USING (path) GROUP BY m.advertiser, r.end_date
"""
