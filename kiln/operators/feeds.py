"""Analytics feed files -> nested JSON reports.

Feed files land in a folder; each one holds one report (``key_value``: a key
column and a numeric column, or ``counts``: one row of named metrics) for one
advertiser, audience and month.  The job turns the files that are pending at
a run into one JSON document per advertiser and period, records the files in
a ledger so they are read once, and announces each document with an event.

Everything is expressed over long tables so that work is spread by Spark:

* listing  ``(path, size_bytes, modified_ts)``: one row per object;
* manifest the accepted listing rows with the fields of their names;
* lines    ``(path, line_no, line)``: the raw lines of the files;
* rows     one row per parsed CSV line with its fields as an array;
* entries  one row per report value (key or metric name, JSON text).

Per-file steps are aggregations or joins keyed by path, never a loop over
files, and a file holding a large share of all lines is split across tasks
(its lines are spread by ``(path, line_no)``; its ranking uses
``positions``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kiln.functions import feed_names as N
from kiln.functions.values import decimal_value, is_missing, json_leaf, json_number, json_string
from kiln.operators.positions import join_groups, positions
from kiln.runtime import materialize as written
from kiln.sources.csv import split_csv

KEY_VALUE = "key_value"
COUNTS = "counts"
STATUS_ORDER = ("empty", "header_only", "bad_width", "key_value", "counts", "unknown_format")
TOP_K = 1000
PIVOT = 100.0
# A field name that ends in a number, as repeated names do.
NUMBERED = r"(?s)^(.*)\.([1-9]\d{0,8})$"
BOM = "﻿"

# ------------------------------------------------------------------ names, manifest


def classify_names(listing: DataFrame, prefix: str) -> DataFrame:
    """Every listing row with ``file_name``, the six name fields and
    ``reason`` (null when accepted; else ``bad_name``, ``no_format`` or
    ``placeholder``, the first test that fails)."""
    name = N.relative_name(F.col("path"), prefix)
    df = listing.withColumn("file_name", name)
    fields = [N.name_field(F.col("file_name"), i + 1).alias(f) for i, f in enumerate(N.NAME_FIELDS)]
    grammatical = N.matches_grammar(F.col("file_name"))
    reason = (F.when(~grammatical, F.lit("bad_name"))
              .when(~N.mentions_format(F.col("file_name")), F.lit("no_format"))
              .when(N.name_field(F.col("file_name"), 1) == N.PLACEHOLDER_ADVERTISER,
                    F.lit("placeholder")))
    return df.select("path", "file_name", *fields, "size_bytes", "modified_ts",
                     reason.alias("reason"))


def feed_manifest(listing: DataFrame, prefix: str) -> DataFrame:
    """Accepted feed files with advertiser, audience, report, format, start
    and end date (``yyyyMMdd`` text)."""
    return classify_names(listing, prefix).filter(F.col("reason").isNull()).drop("reason")


def name_rejects(listing: DataFrame, prefix: str) -> DataFrame:
    """Listed objects the job must not read, with the reason."""
    return classify_names(listing, prefix).filter(F.col("reason").isNotNull()) \
        .select("path", "file_name", "reason")


def advertiser_files(manifest: DataFrame) -> DataFrame:
    """One row per advertiser: ``n_files`` and the sorted ``file_names``.
    An empty result means there is nothing to do."""
    return manifest.groupBy("advertiser").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sort_array(F.collect_list("file_name")).alias("file_names"))


def report_periods(manifest: DataFrame, keys: Sequence[str] = ("advertiser", "end_date")) -> DataFrame:
    """Files grouped by advertiser and end date (whatever their start date);
    the period's start date is that of its greatest file name."""
    return manifest.groupBy(*keys).agg(
        F.max_by("start_date", "file_name").alias("start_date"),
        F.count(F.lit(1)).alias("n_files"))


def latest_feeds(manifest: DataFrame, keys: Sequence[str] = ("advertiser", "end_date")) -> DataFrame:
    """Per (keys, audience, report): the file with the greatest name, which
    replaces every other file of the group, and ``superseded``, the number of
    files it replaces.  One aggregation, no window."""
    grouped = manifest.groupBy(*keys, "audience", "report").agg(
        F.max(F.struct("file_name", "path", "format")).alias("__w"),
        F.count(F.lit(1)).alias("__n"))
    return grouped.select(*keys, "audience", "report", F.col("__w.path").alias("path"),
                          F.col("__w.file_name").alias("file_name"),
                          F.col("__w.format").alias("format"),
                          (F.col("__n") - 1).alias("superseded"))


# ------------------------------------------------------------------ schedule, ledger

RUN_HOURS = (8, 9, 10, 11, 12)


def first_run(ts: Column) -> Column:
    """The first scheduled run at or after ``ts``; runs are at 08:00 to 12:00
    (hourly) on day 1 of every month.  Works on ``timestamp_ntz``."""
    month_start = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    first = month_start + F.expr(f"INTERVAL {RUN_HOURS[0]} HOURS")
    last = month_start + F.expr(f"INTERVAL {RUN_HOURS[-1]} HOURS")
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    ceil_hour = F.when(ts > hour, hour + F.expr("INTERVAL 1 HOUR")).otherwise(hour)
    following = F.add_months(F.trunc(F.to_date(ts), "MM"), 1)
    next_month = F.make_timestamp_ntz(F.year(following), F.month(following), F.lit(1),
                                      F.lit(RUN_HOURS[0]), F.lit(0), F.lit(0))
    return F.when(ts <= first, first).when(ts <= last, ceil_hour).otherwise(next_month)


def run_assignment(manifest: DataFrame) -> DataFrame:
    """Per accepted file: the first scheduled run that sees it and whether
    that run falls later than the day after the file's period end (null when
    the name holds an impossible date)."""
    run = first_run(F.col("modified_ts"))
    end = F.try_to_date(F.col("end_date"), "yyyyMMdd")
    return manifest.select("path", "advertiser", "end_date", "modified_ts", run.alias("first_run_ts"),
                           (F.to_date(run) > F.date_add(end, 1)).alias("late"))


def pending_feeds(manifest: DataFrame, ledger: DataFrame, run_ts: Column) -> DataFrame:
    """Accepted files landed by ``run_ts`` and not yet in the ledger."""
    landed = manifest.filter(F.col("modified_ts") <= run_ts)
    return landed.join(ledger.select("path"), "path", "left_anti")


def archive_key(processed_prefix: str, run_ts: Column, file_name: Column) -> Column:
    return F.concat(F.lit(processed_prefix), F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"),
                    F.lit("/"), file_name)


def ledger_rows(pending: DataFrame, processed_prefix: str, run_ts: Column) -> DataFrame:
    """The ledger rows a run adds: one per consumed file, whatever its content."""
    return pending.select("path", "advertiser",
                          archive_key(processed_prefix, run_ts, F.col("file_name")).alias("archive_key"),
                          run_ts.alias("run_ts"))


def with_run_keys(df: DataFrame, run_ts: Column) -> DataFrame:
    """Add the run's date keys: ``run_date`` and ``previous_day`` as
    ``yyyy-MM-dd`` and ``yyyyMMdd`` text, ``run_time`` as
    ``yyyy-MM-dd HH:mm:ss`` and ``run_epoch`` in seconds."""
    day = F.to_date(run_ts)
    return (df.withColumn("run_date", F.date_format(day, "yyyy-MM-dd"))
            .withColumn("run_date_compact", F.date_format(day, "yyyyMMdd"))
            .withColumn("previous_day", F.date_format(F.date_sub(day, 1), "yyyy-MM-dd"))
            .withColumn("previous_day_compact", F.date_format(F.date_sub(day, 1), "yyyyMMdd"))
            .withColumn("run_time", F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"))
            .withColumn("run_epoch", epoch_seconds(run_ts)))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a zone-free timestamp."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            ts.cast("timestamp_ntz"))


# ------------------------------------------------------------------ parsing lines


def restrict_to(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of the files in ``files`` (a semi-join on path).

    The file list is joined on a derived copy of its path, so that the
    optimizer does not copy the file-name checks that produced the list onto
    every line of the lines table; they run once per listed file.  As in
    ``join_groups``, a very large file can be split over many tasks.
    """
    keys = files.where("path is not null").select(F.substring(F.col("path"), 1, 1 << 30).alias("__path"))
    return lines.join(keys, lines["path"].eqNullSafe(keys["__path"]), "left_semi")


def clean_lines(lines: DataFrame, files: DataFrame, repeated: bool = True) -> DataFrame:
    """The distinct, cleaned, non-empty lines of ``files``: one trailing
    carriage return removed, a byte-order mark removed from each file's first
    line (line number 0), empty lines dropped.  ``(path, line_no, line)``.

    Lines delivered twice are equal in every column, so a plain ``distinct``
    (a hash aggregation, combined on the map side) removes the copies.  Where
    no line can be ``repeated`` this is left out."""
    mine = restrict_to(lines, files)
    if repeated:
        mine = mine.distinct()
    line = F.col("line")
    line = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    line = F.when((F.col("line_no") == 0) & line.startswith(BOM), F.substring(line, F.lit(2), F.lit(1 << 30))) \
        .otherwise(line)
    return mine.select("path", "line_no", line.alias("line")).filter(F.col("line") != "")


def parsed_rows(lines: DataFrame, files: DataFrame, materialize: bool = True, repeated: bool = True) -> DataFrame:
    """Cleaned lines of ``files`` as CSV rows: ``(path, line_no, field1,
    field2, n_fields, fields, is_header, is_first_data, status, n_columns,
    n_data_rows)``.  ``field1``/``field2`` are the first two fields and
    ``fields`` (all fields) is kept only on header and first data rows, the
    only rows that need more than two fields.

    The work is split in two tables:

    * the cleaned lines, deduplicated and split once: ``(path, line_no,
      field1, field2, more, n_fields)`` with ``more`` the fields after the second;
    * one row per file: its header and first data line numbers (the file's
      two smallest line numbers, from a per-file rank filter that keeps two
      rows per file and task before any shuffle, so no file is gathered in
      one task), its width, number of data rows and status (see
      ``file_status``).

    The result joins the two on ``path``.  With ``materialize`` both are
    written as tables in the work folder, so the deduplication and the split
    run once however many branches (status, key/value, counts, placeholder
    entries) read the rows, and each branch reads only its columns."""
    clean = clean_lines(lines, files, repeated)
    fields = split_csv(F.col("line"))
    split = clean.select("path", "line_no", F.get(fields, 0).alias("field1"), F.get(fields, 1).alias("field2"),
                         F.slice(fields, F.lit(3), F.size(fields)).alias("more"), F.size(fields).alias("n_fields"))
    if materialize:
        split = written(split, "feed-lines")
    per_file = _per_file(split, files)
    if materialize:
        per_file = written(per_file, "feed-file-stats")
    rows = join_groups(split, per_file, ["path"])
    is_header = F.col("line_no") == F.col("__h")
    is_first = F.coalesce(F.col("line_no") == F.col("__d"), F.lit(False))
    return rows.select(
        "path", "line_no", "field1", "field2", "n_fields",
        F.when(is_header | is_first, F.slice(F.concat(F.array("field1", "field2"), "more"), F.lit(1), F.col("n_fields")))
        .alias("fields"),
        is_header.alias("is_header"), is_first.alias("is_first_data"),
        "status", "n_columns", "n_data_rows")


def _per_file(split: DataFrame, files: DataFrame) -> DataFrame:
    """``(path, __h, __d, status, n_columns, n_data_rows)`` for every file
    with at least one cleaned line: header line ``__h``, first data line
    ``__d`` (null without data rows) and the file's status."""
    first_two = split.select("path", "line_no").withColumn(
        "__r", F.row_number().over(Window.partitionBy("path").orderBy("line_no"))).filter(F.col("__r") <= 2)
    heads = first_two.groupBy("path").agg(F.min("line_no").alias("__h"),
                                          F.max(F.when(F.col("__r") == 2, F.col("line_no"))).alias("__d"))
    # The widest line may be the header: a header of more than two fields is
    # of the wrong width by itself.
    stats = split.groupBy("path").agg(
        F.min_by("n_fields", "line_no").alias("n_columns"),
        (F.count(F.lit(1)) - 1).alias("n_data_rows"),
        F.max("n_fields").alias("__widest"))
    return files.select("path", "format").join(stats, "path").join(heads, "path").select(
        "path", "__h", "__d",
        _status(F.col("format"), F.col("n_columns"), F.col("n_data_rows"), F.col("__widest")).alias("status"),
        F.col("n_columns").cast("int").alias("n_columns"), "n_data_rows")


def _status(fmt: Column, n_cols: Column, n_data: Column, widest: Column) -> Column:
    n_data = F.coalesce(n_data, F.lit(0))
    return (F.when(n_cols.isNull(), "empty")
            .when(n_data == 0, "header_only")
            .when((fmt == KEY_VALUE) & ((n_cols != 2) | (F.coalesce(widest, F.lit(0)) > 2)), "bad_width")
            .when(fmt == KEY_VALUE, "key_value")
            .when(fmt == COUNTS, "counts")
            .otherwise("unknown_format"))


def feed_cells(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per CSV field: ``(path, row_no, col_no, cell)``; row 0 is the
    header.  Row numbers count cleaned lines within each file."""
    clean = clean_lines(lines, files)
    numbered = positions(clean, ["line_no"], by=["path"], name="__p")
    return numbered.select("path", (F.col("__p") - 1).alias("row_no"),
                           F.posexplode(split_csv(F.col("line"))).alias("__c", "cell")) \
        .select("path", "row_no", (F.col("__c") + 1).cast("int").alias("col_no"), "cell")


def file_status(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file of ``files`` (zero-byte ones too): ``format``, ``status``,
    ``n_columns`` (header fields, null when empty) and ``n_data_rows``.
    Files without any row are ``empty``."""
    per_file = rows.filter(F.col("is_header")).select("path", "status", "n_columns", "n_data_rows")
    df = files.select("path", "format").join(per_file, "path", "left")
    return df.select("path", "format", F.coalesce(F.col("status"), F.lit("empty")).alias("status"),
                     "n_columns", F.coalesce(F.col("n_data_rows"), F.lit(0)).alias("n_data_rows"))


def name_fields(rows: DataFrame) -> DataFrame:
    """``(path, col_no, name, field)`` from a ``header`` and a ``row`` of fields per path.

    A name that repeats an earlier one gets ``.1``, ``.2``, ... in order,
    leaving out what the header has already.  A short row gives null fields.
    """
    pairs = rows.select("path", F.posexplode(F.transform(
        "header", lambda name, i: F.struct(name.alias("name"), F.get("row", i).alias("field")))).alias("i", "p"))
    # A name such as "views.1" also tells the group of "views" that number 1 is taken.
    stem = F.regexp_extract("p.name", NUMBERED, 1)
    number = F.nullif(F.regexp_extract("p.name", NUMBERED, 2), F.lit("")).try_cast("int")
    use = F.struct("i", "p.field")
    known = pairs.select("path", F.inline(F.array(
        F.struct(F.col("p.name").alias("name"), use.alias("use"), F.lit(None).cast("int").alias("taken")),
        F.struct(F.when(number.isNotNull(), stem).alias("name"), F.lit(None).alias("use"), number.alias("taken")))))
    groups = known.where("name is not null").groupBy("path", "name").agg(
        F.array_sort(F.collect_list("use")).alias("uses"), F.collect_set("taken").alias("taken"))
    free = F.array_except(F.sequence(F.lit(1), F.size("uses") + F.size("taken") + 1), F.col("taken"))
    named = groups.withColumn("free", free).select("path", F.inline(F.transform("uses", lambda u, j: F.struct(
        (u["i"] + 1).alias("col_no"), F.when(j == 0, F.col("name")).otherwise(
            F.concat("name", F.lit("."), F.get("free", j - 1).cast("string"))).alias("name"), u["field"].alias("field")))))
    return named.select("path", F.col("col_no").cast("int").alias("col_no"), "name", "field")


# ------------------------------------------------------------------ entries


def key_value_rows(rows: DataFrame) -> DataFrame:
    """Data rows of ``key_value`` files as ``(path, key, value)``; a missing
    key (empty or a missing-value token) is null, and a value that is not a
    decimal number is null."""
    kv = rows.filter((F.col("status") == KEY_VALUE) & ~F.col("is_header"))
    key = F.col("field1")
    return kv.select("path", F.when(~is_missing(key), key).alias("key"),
                     decimal_value(F.col("field2")).alias("value"))


def positive_entries(kv: DataFrame) -> DataFrame:
    return kv.filter(F.col("key").isNotNull() & (F.col("value") > 0))


def branch_stats(kv: DataFrame, min_value: float, by: Sequence[str] = ("path",),
                 pivot: float = PIVOT, k: int = TOP_K) -> DataFrame:
    """Per feed: positive rows, rows above ``pivot``, the pruning branch and
    the rows it keeps before repeated keys merge."""
    positive = F.col("key").isNotNull() & (F.col("value") > 0)
    stats = kv.groupBy(*by).agg(
        F.count_if(positive).alias("n_positive"),
        F.count_if(positive & (F.col("value") > pivot)).alias("n_over_100"),
        F.count_if(positive & (F.col("value") >= min_value)).alias("__over_min"))
    dense = F.col("n_over_100") > k
    return stats.select(*by, "n_positive", "n_over_100",
                        F.when(dense, "threshold").otherwise("top_k").alias("branch"),
                        F.when(dense, F.col("__over_min"))
                        .otherwise(F.least(F.col("n_positive"), F.lit(k))).alias("n_kept"))


def rank_entries(kv: DataFrame, by: Sequence[str] = ("path",), key: str = "key",
                 value: str = "value") -> DataFrame:
    """Every row numbered within its feed by value descending, then key."""
    return positions(kv, [F.col(value).desc(), F.col(key).asc()], by=by)


def top_k(df: DataFrame, by: Sequence[str], key: str, value: str, k: int = TOP_K) -> DataFrame:
    """The first ``k`` rows of each feed by value descending, then key.  A
    plain rank filter plans as a group limit that runs before the shuffle."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(key).asc())
    return df.withColumn("position", F.row_number().over(w).cast("long")) \
        .filter(F.col("position") <= k)


def _branches(pos: DataFrame, by: Sequence[str], value: str, min_value: float, pivot: float = PIVOT,
              k: int = TOP_K) -> tuple[DataFrame, DataFrame]:
    """What dense feeds keep, and the rows of the other feeds (see ``adaptive_top_k``).

    The counts are written, so that their size is known before the rows are
    joined to them: small ones are sent to the rows, which stay where they are.
    """
    counts = written(pos.groupBy(*by).agg(F.count(F.when(F.col(value) > pivot, 1)).alias("__c")), "feed-sizes")
    tagged = join_groups(pos, counts, by)
    return (tagged.filter((F.col("__c") > k) & (F.col(value) >= min_value)).drop("__c"),
            tagged.filter(F.col("__c") <= k).drop("__c"))


def adaptive_top_k(df: DataFrame, by: Sequence[str], key: str, value: str, min_value: float,
                   pivot: float = PIVOT, k: int = TOP_K) -> DataFrame:
    """Prune each feed (group ``by``) of positive values: when more than
    ``k`` values exceed ``pivot`` the feed is dense and keeps every row with
    value >= ``min_value``, uncapped; otherwise it keeps its top ``k``.

    Rows carry ``position`` (rank by value descending, then key).  The positive
    rows are written once and read by the count and by both branches.  The branch
    comes from a per-feed count (partial aggregation) joined back.  In a
    dense feed the kept rows are exactly its top-ranked rows, so ranking only
    them gives the same positions; they are ranked with ``positions``, which
    splits a very large feed over many tasks.  The other feeds use a
    per-group limit that keeps at most ``k`` rows per feed and task before
    the shuffle.
    """
    by = list(by)
    pos = written(df.filter(F.col(value) > 0), "positive-entries")
    dense, sparse = _branches(pos, by, value, min_value, pivot, k)
    return positions(dense, [F.col(value).desc(), F.col(key).asc()], by=by) \
        .unionByName(top_k(sparse, by, key, value, k))


def resolve_duplicate_keys(ranked: DataFrame, by: Sequence[str] = ("path",)) -> DataFrame:
    """A key kept more than once keeps its smallest value and position."""
    return ranked.groupBy(*by, "key").agg(F.min("value").alias("value"),
                                          F.min("position").alias("position"))


def key_value_entries(kv: DataFrame, min_value: float) -> DataFrame:
    """``(path, key, value, position)``: the entries each key/value report
    keeps."""
    pruned = adaptive_top_k(positive_entries(kv), ["path"], "key", "value", min_value)
    return resolve_duplicate_keys(pruned).select("path", "key", "value", "position")


def unranked_entries(kv: DataFrame, min_value: float) -> DataFrame:
    """The rows of ``key_value_entries`` as ``(path, key, value, highest)``.

    Sorted by ``highest`` descending, then key, they are in the order of their
    positions.  A text that needs only this order is spared the ranking, and
    ``kv`` is read once more instead of being written again.
    """
    dense, sparse = _branches(positive_entries(kv), ["path"], "value", min_value)
    kept = dense.unionByName(top_k(sparse, ["path"], "key", "value").drop("position"))
    return kept.groupBy("path", "key").agg(F.min("value").alias("value"), F.max("value").alias("highest"))


def _header_and_first(rows: DataFrame, wanted: str) -> DataFrame:
    mine = rows.filter(F.col("status") == wanted)
    return mine.groupBy("path").agg(F.max(F.when(F.col("is_header"), F.col("fields"))).alias("header"),
                                    F.max(F.when(F.col("is_first_data"), F.col("fields"))).alias("row"))


def counts_entries(rows: DataFrame) -> DataFrame:
    """``(path, col_no, name, value)`` from the first data row of each counts
    file; ``value`` is JSON text (integer, number, null or string)."""
    return name_fields(_header_and_first(rows, COUNTS)).select(
        "path", "col_no", "name", json_leaf(F.col("field")).alias("value"))


def placeholder_entries(rows: DataFrame) -> DataFrame:
    """``(path, col_no, name, value)`` for header-only files; every value is
    the empty JSON string ``""``."""
    return name_fields(_header_and_first(rows, "header_only")).select(
        "path", "col_no", "name", F.lit('""').alias("value"))


def _entries(rows: DataFrame, kv: DataFrame, order: str) -> DataFrame:
    named = counts_entries(rows).unionByName(placeholder_entries(rows)).select(
        "path", F.col("name").alias("entry"), F.col("value").alias("value_json"),
        F.col("col_no").cast(kv.schema[order].dataType).alias(order))
    return kv.select("path", F.col("key").alias("entry"), json_number(F.col("value")).alias("value_json"), order) \
        .unionByName(named)


def report_entries(lines: DataFrame, files: DataFrame, min_value: float,
                   repeated: bool = True) -> tuple[DataFrame, DataFrame]:
    """Status of ``files`` and the long table ``(path, entry, value_json,
    position)`` of everything they put in a report."""
    rows = parsed_rows(lines, files, repeated=repeated)
    return file_status(files, rows), _entries(rows, key_value_entries(key_value_rows(rows), min_value), "position")


def document_entries(lines: DataFrame, files: DataFrame, min_value: float, repeated: bool = True) -> DataFrame:
    """The entries of ``report_entries`` for ``assemble_reports``: ``(path, entry, value_json, order)``.

    Within a file, ``order`` and then ``entry`` give the order of positions.
    """
    rows = parsed_rows(lines, files, repeated=repeated)
    kv = unranked_entries(key_value_rows(rows), min_value)
    return _entries(rows, kv.withColumn("order", -F.col("highest")), "order")


# ------------------------------------------------------------------ documents


def report_parts(files: DataFrame, entries: DataFrame,
                 keys: Sequence[str] = ("advertiser", "end_date")) -> DataFrame:
    """The contents of each document, one row per entry: ``(*keys, audience,
    report, position, pair)`` with ``pair`` the ``"entry":value`` text.

    For each audience and report the file with the greatest name supplies the
    entries; one without entries gives a row with a null ``pair``.
    """
    winners = latest_feeds(files, keys).select(*keys, "audience", "report", "path")
    pair = F.concat(json_string(F.col("entry")), F.lit(":"), F.col("value_json"))
    return winners.join(entries, "path", "left").select(*keys, "audience", "report", "position", pair.alias("pair"))


def document_head() -> Column:
    """The beginning of a document, up to its data."""
    return F.concat(
        F.lit('{"advertiser":'), json_string(F.col("advertiser")),
        F.lit(',"period":"mom","start_date":'), json_string(F.col("start_date")),
        F.lit(',"end_date":'), json_string(F.col("end_date")), F.lit(',"data":'))


#: Pieces of a report's text for each doubling of its values.
PIECES = 64


def report_pieces(entries: DataFrame) -> DataFrame:
    """The text of each file's entries in pieces: ``(path, piece, text)``.

    ``entries`` are those of ``document_entries``.  A piece holds entries with
    close values, so a large file's text is made by many tasks.
    """
    size = F.floor(PIECES * F.log2(F.abs("order")))
    piece = F.when(F.col("order") < 0, -size).otherwise(size)
    in_order = F.array_sort(F.collect_list(F.struct("order", "entry", "value_json")))
    pair = F.transform("entries", lambda e: F.concat(json_string(e["entry"]), F.lit(":"), e["value_json"]))
    return entries.groupBy("path", piece.alias("piece")).agg(in_order.alias("entries")) \
        .select("path", "piece", F.array_join(pair, ",").alias("text"))


def assemble_reports(files: DataFrame, entries: DataFrame,
                     keys: Sequence[str] = ("advertiser", "end_date")) -> DataFrame:
    """One JSON document per group of ``keys`` (advertiser and end date, plus
    a run stamp for incremental runs): ``{advertiser, period: "mom",
    start_date, end_date, data: {audience: {report: {entry: value}}}}``.

    ``files`` are the group's files (manifest rows); for each audience and
    report the file with the greatest name supplies the entries (see
    ``document_entries``), and a file with none gives ``{}``.  Entries are ordered by position.
    """
    keys = list(keys)
    winners = latest_feeds(files, keys).select(*keys, "audience", "report", "path")
    # A row without text opens each report; the pieces of its text follow in order.
    # Only finished texts are gathered, and they are gathered once.
    opening = winners.join(report_periods(files, keys), keys).select(
        *keys, "audience", "report", "start_date", F.lit(0).alias("n"), F.lit(None).cast("long").alias("piece"),
        F.lit(None).cast("string").alias("text"))
    texts = report_pieces(entries).join(winners, "path").select(
        *keys, "audience", "report", F.lit(None).cast("string").alias("start_date"), F.lit(1).alias("n"), "piece", "text")
    parts = opening.unionByName(texts).groupBy(*keys).agg(
        F.max("start_date").alias("start_date"),
        F.array_sort(F.collect_list(F.struct("audience", "report", "n", "piece", "text"))).alias("parts"))

    def text(part: Column, i: Column) -> Column:
        before = F.get("parts", i - 1)
        same = F.coalesce(before["audience"] == part["audience"], F.lit(False))
        start = F.concat(F.when(i == 0, "").when(same, "},").otherwise("}},"),
                         F.when(same, "").otherwise(F.concat(json_string(part["audience"]), F.lit(":{"))),
                         json_string(part["report"]), F.lit(":{"))
        return F.when(part["n"] == 0, start).when(before["n"] == 0, part["text"]).otherwise(F.concat(F.lit(","), part["text"]))

    document = F.concat(document_head(), F.lit("{"), F.array_join(F.transform("parts", text), ""), F.lit("}}}}"))
    return parts.select(*keys, "start_date", document.alias("document"))


def with_report_names(reports: DataFrame, target_prefix: str, run_ts: Column) -> DataFrame:
    """Add ``report_name`` (``<advertiser>-analytics-mom-<start>-<end>_<epoch>.json``)
    and ``report_key`` (``<prefix><day before the run, yyyyMMdd>/<name>``)."""
    name = F.concat(F.col("advertiser"), F.lit("-analytics-mom-"), F.col("start_date"), F.lit("-"),
                    F.col("end_date"), F.lit("_"), epoch_seconds(run_ts).cast("string"), F.lit(".json"))
    day_before = F.date_format(F.date_sub(F.to_date(run_ts), 1), "yyyyMMdd")
    return reports.withColumn("report_name", name).withColumn(
        "report_key", F.concat(F.lit(target_prefix), day_before, F.lit("/"), F.col("report_name")))


# ------------------------------------------------------------------ events


def completion_events(reports: DataFrame, settings: dict[str, str], run_ts: Column) -> DataFrame:
    """One event per report: ``(advertiser, report_name, message_id, event)``
    with ``event`` the JSON announcement; every leaf is a string."""
    message_id = F.concat(F.date_format(run_ts, "yyyy-MM-dd HH:mm:ss"), F.lit("_"), F.col("report_name"))
    s = lambda name: F.lit(settings.get(name, ""))
    event = F.struct(
        s("event_source").alias("source"), message_id.alias("message_id"),
        F.lit("response").alias("message_type"), s("event_job_name").alias("job_name"),
        s("event_status").alias("status"),
        F.struct(
            F.struct(F.lit("analytics_report").alias("type"), s("report_group_name").alias("group_name"),
                     F.col("advertiser").alias("advertiser"),
                     s("processed_prefix").alias("processed_file_loc"),
                     F.lit("1").alias("count")).alias("report_for"),
            F.struct(s("target_bucket").alias("bucket"),
                     F.col("report_key").alias("key")).alias("report_data_location")).alias("result"),
        epoch_seconds(run_ts).cast("string").alias("created_ts"))
    return reports.select("advertiser", "report_name", message_id.alias("message_id"),
                          F.to_json(event).alias("event"))


def destinations(queues: str | None) -> list[str]:
    """Configured destination queues: comma-separated, trimmed, empty items
    dropped, repeats kept once (first occurrence order)."""
    out: list[str] = []
    for item in (queues or "").split(","):
        item = item.strip()
        if item and item not in out:
            out.append(item)
    return out


def fan_out(events: DataFrame, queues: Sequence[str]) -> DataFrame:
    """One outbox row per event and destination queue.  The destinations are
    a short configured list, expanded next to each event (no join)."""
    if not queues:
        return events.select("message_id", F.lit(None).cast("string").alias("queue_url")).limit(0)
    return events.select("message_id", F.explode(F.array(*[F.lit(q) for q in queues])).alias("queue_url"))


# ------------------------------------------------------------------ comparing and repairing reports


def next_month(month: Column) -> Column:
    """The month after ``month`` (yyyyMM); null for an impossible month."""
    following = F.add_months(F.try_to_date(F.concat(month, F.lit("01")), "yyyyMMdd"), 1)
    return F.date_format(following, "yyyyMM")


SERIES = ["advertiser", "audience", "report"]


def monthly_numbers(entries: DataFrame) -> DataFrame:
    """The numbers of the reports, one per entry and month: ``(*SERIES, month, end_date, entry, number)``.

    ``entries`` are report entries with ``advertiser``, ``audience``,
    ``report``, ``end_date``, ``entry`` and ``value_json``.  A month counts by its latest
    end date that has a number.
    """
    numbers = written(
        entries.filter(F.col("value_json").rlike("^-?[0-9]"))
        .select(*SERIES, F.substring("end_date", 1, 6).alias("month"), "end_date", "entry",
                F.col("value_json").cast("double").alias("number")), "report-numbers")
    months = numbers.groupBy(*SERIES, "month").agg(F.max("end_date").alias("end_date"))
    return numbers.join(months, [*SERIES, "month", "end_date"], "left_semi")


def month_changes(entries: DataFrame) -> DataFrame:
    """Compare the numbers of each report (see ``monthly_numbers``) with those of the month before.

    A month gives rows only if it has a number.  Every number
    is sent to its own month and to the next, where one aggregation pairs them, entry by entry:
    the numbers of a large report are not gathered in one task.
    """
    latest = monthly_numbers(entries)
    months = latest.select(*SERIES, "month").distinct()
    none = F.lit(None).cast("double")
    sent = latest.select(*SERIES, "entry", F.inline(F.array(
        F.struct(F.col("month"), F.col("number").alias("value"), none.alias("previous")),
        F.struct(next_month(F.col("month")).alias("month"), none.alias("value"),
                 F.col("number").alias("previous")))))
    paired = (join_groups(sent, months, [*SERIES, "month"])
              .groupBy(*SERIES, "month", "entry")
              .agg(F.max("value").alias("value"), F.max("previous").alias("previous")))
    change = F.col("value") - F.col("previous")
    return paired.select("advertiser", "month", "audience", "report", "entry", "value", "previous",
                         change.alias("change"),
                         (100 * change / F.nullif(F.col("previous"), F.lit(0.0))).alias("change_pct"))


def incomplete_reports(consumed: DataFrame) -> DataFrame:
    """Periods whose newest report lacks what earlier runs had published.

    ``consumed`` are manifest rows with the ``run_ts`` that read them.  Returns
    ``advertiser``, ``end_date``, ``last_run_ts`` and ``missing``, the sorted
    ``audience/report`` names that only earlier runs had.
    """
    keys = ["advertiser", "end_date"]
    published = consumed.groupBy(*keys, "audience", "report").agg(F.max("run_ts").alias("run"))
    name = F.concat_ws("/", "audience", "report")
    periods = published.groupBy(*keys).agg(F.max("run").alias("last_run_ts"),
                                           F.collect_list(F.struct("run", name.alias("name"))).alias("all"))
    lacking = F.filter("all", lambda p: p["run"] < F.col("last_run_ts"))
    return (periods.select(*keys, "last_run_ts",
                           F.array_sort(F.array_distinct(F.transform(lacking, lambda p: p["name"]))).alias("missing"))
            .filter(F.size("missing") > 0))
