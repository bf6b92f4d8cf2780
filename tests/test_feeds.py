import datetime as dt
import json
import os
from contextlib import contextmanager
from glob import glob

import pytest
from pyspark.sql import functions as F

from kiln.operators import feeds as FD
from kiln.plans import feeds as P
from kiln.runtime import work_dir
from kiln.sources.feeds import list_feed_files, read_feed_lines
from tests import feed_reference as R
from tests.conftest import data_root, sf_dir
from tests.oracle import assert_same

SQL_JOBS = ["feed_manifest", "feed_name_rejects", "feed_advertiser_files", "feed_report_periods",
            "latest_feed_files", "feed_run_assignment", "pending_feed_files", "processed_ledger",
            "feed_delivery_delays"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_listing_jobs_match_reference_sql(spark, name, folder):
    path = f"{data_root()}/{folder}"
    assert_same(getattr(P, name)(spark, path), path, getattr(P, name.upper() + "_SQL"))


def _same_json(a, b):
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_same_json(a[k], b[k]) for k in a)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_documents_match_plain_rules(spark, folder):
    path = f"{data_root()}/{folder}"
    settings, listing, lines, _ = R.load(path)
    want = R.documents(R.manifest(settings, listing), lines, float(settings["min_key_value"]))
    got = {(r["advertiser"], r["end_date"]): (r["start_date"], json.loads(r["document"]))
           for r in P.feed_reports_backfill(spark, path).collect()}
    assert got.keys() == want.keys()
    for k, doc in want.items():
        assert got[k][0] == doc["start_date"]
        assert _same_json(got[k][1], doc), k


def test_scheduled_run_matches_plain_rules(spark):
    path = sf_dir("0.01")
    settings, listing, lines, ledger = R.load(path)
    run = dt.datetime(2024, 7, 1, 8, 0)
    files = {p: f for p, f in R.manifest(settings, listing).items()
             if f["modified_ts"] <= run and p not in ledger}
    want = R.documents(files, lines, float(settings["min_key_value"]))
    rows = P.feed_reports(spark, path).collect()
    assert {(r["advertiser"], r["end_date"]) for r in rows} == set(want)
    for r in rows:
        assert _same_json(json.loads(r["document"]), want[(r["advertiser"], r["end_date"])])
        assert r["report_name"] == (f"{r['advertiser']}-analytics-mom-{r['start_date']}-"
                                    f"{r['end_date']}_1719820800.json")
        assert r["report_key"] == settings["target_prefix"] + "20240630/" + r["report_name"]


def test_status_and_entries_match_plain_rules(spark):
    path = sf_dir("0.01")
    settings, listing, lines, _ = R.load(path)
    files = R.manifest(settings, listing)
    min_value = float(settings["min_key_value"])
    status = {r["path"]: r for r in P.feed_file_status(spark, path).collect()}
    assert status.keys() == files.keys()
    kv = {}
    for r in P.key_value_entries(spark, path).collect():
        kv.setdefault(r["path"], {})[r["key"]] = (r["value"], r["position"])
    counts = {(r["path"], r["col_no"]): (r["name"], r["value"]) for r in P.counts_entries(spark, path).collect()}
    for p, f in files.items():
        rows = R.rows_of(lines.get(p, {}))
        st = R.status(f["format"], rows)
        assert status[p]["status"] == st, p
        assert status[p]["n_data_rows"] == max(len(rows) - 1, 0)
        if st == "key_value":
            assert kv.get(p, {}) == R.kv_entries(rows, min_value), p
        if st == "counts":
            for i, n in enumerate(R.names(rows[0])):
                name, value = counts[(p, i + 1)]
                assert name == n
                want = R.leaf(rows[1][i] if i < len(rows[1]) else None)
                assert _same_json(json.loads(value), want)


def test_cells_match_csv_reader(spark):
    path = sf_dir("0.01")
    settings, listing, lines, _ = R.load(path)
    files = R.manifest(settings, listing)
    want = set()
    for p in files:
        for row_no, fields in enumerate(R.rows_of(lines.get(p, {}))):
            for col_no, cell in enumerate(fields):
                want.add((p, row_no, col_no + 1, cell))
    got = {tuple(r) for r in P.feed_cells(spark, path).collect()}
    assert got == want


def test_ranks_and_branch_stats(spark):
    path = sf_dir("0.01")
    ranks = P.key_value_ranks(spark, path)
    w = ranks.groupBy("path").agg(F.count("*").alias("n"), F.max("position").alias("m"),
                                  F.countDistinct("position").alias("d"))
    assert w.filter((F.col("n") != F.col("m")) | (F.col("n") != F.col("d"))).count() == 0
    stats = {r["path"]: r for r in P.key_value_branch_stats(spark, path).collect()}
    assert any(r["branch"] == "threshold" for r in stats.values())
    assert any(r["branch"] == "top_k" for r in stats.values())
    per_file = {r["path"]: r["count"] for r in ranks.groupBy("path").count().collect()}
    for p, r in stats.items():
        assert r["n_positive"] == per_file.get(p, 0)


@pytest.mark.parametrize("rows,min_value,kept", [
    ([(f"k{i:04d}", 1.0) for i in range(999)], 200, 999),
    ([(f"k{i:04d}", 100.0) for i in range(1500)], 200, 1000),
    ([(f"k{i:04d}", 101.0) for i in range(1000)] + [(f"z{i}", 50.0) for i in range(5)], 200, 1000),
    ([(f"k{i:04d}", 101.0) for i in range(1001)], 200, 0),
    ([(f"k{i:04d}", 200.0) for i in range(1001)], 200, 1001),
    ([(f"k{i:04d}", 101.0) for i in range(1001)] + [(f"z{i}", 50.0) for i in range(5)], 50, 1006),
])
def test_adaptive_top_k_boundaries(spark, rows, min_value, kept):
    df = spark.createDataFrame([("f",) + r for r in rows], "feed string, key string, value double")
    out = FD.adaptive_top_k(df, ["feed"], "key", "value", min_value)
    assert out.count() == kept
    if kept:
        assert sorted(r["position"] for r in out.collect()) == list(range(1, kept + 1))


def test_adaptive_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("f", f"k{i:04d}", 100.0) for i in range(1500)], "feed string, key string, value double")
    keys = sorted(r["key"] for r in FD.adaptive_top_k(df, ["feed"], "key", "value", 200).collect())
    assert keys == [f"k{i:04d}" for i in range(1000)]


def _golden_tables(spark):
    # Made-up feed files for the test: five reports of one advertiser and month.
    prefix = "landing/"
    def name(report, fmt):
        return f"{prefix}acme-analytics-all-{report}-mom-{fmt}-20240101-20240131.csv"
    files = {
        name("blank", "counts"): [],
        name("heads", "key_value"): ["page,views"],
        name("pages", "key_value"): ["page,views", "home,50", "cart,20", "home,7", "zero,0", "neg,-3",
                                     ",9", "NA,8", "gap,"],
        name("totals", "counts"): ["visits,orders,rate", "10,,0.5", "99,99,9.9"],
        name("wide", "key_value"): ["a,b,c", "x,1,2"],
        f"{prefix}default-analytics-all-pages-mom-counts-20240101-20240131.csv": ["a", "1"],
        f"{prefix}acme-analytics-all-pages-wow-counts-20240101-20240131.csv": ["a", "1"],
    }
    ts = dt.datetime(2024, 2, 1, 7, 0)
    listing = spark.createDataFrame([(p, sum(len(x) + 1 for x in ls), ts) for p, ls in files.items()],
                                    "path string, size_bytes long, modified_ts timestamp_ntz")
    lines = spark.createDataFrame([(p, i, x) for p, ls in files.items() for i, x in enumerate(ls)],
                                  "path string, line_no long, line string")
    ledger = spark.createDataFrame([], "path string, advertiser string, archive_key string, run_ts timestamp_ntz")
    settings = {"staging_prefix": prefix, "min_key_value": "200", "target_prefix": "out/",
                "processed_prefix": "done/", "queues": " q1, q2,,q1", "event_source": "src",
                "event_job_name": "job", "event_status": "DONE", "report_group_name": "grp",
                "target_bucket": "bucket"}
    return P.FeedTables(listing, lines, ledger, settings)


GOLDEN = {"advertiser": "acme", "period": "mom", "start_date": "20240101", "end_date": "20240131",
          "data": {"all": {"blank": {}, "heads": {"page": "", "views": ""},
                           "pages": {"home": 7, "cart": 20},
                           "totals": {"visits": 10, "orders": None, "rate": 0.5}, "wide": {}}}}


def test_golden_document(spark):
    t = _golden_tables(spark)
    docs = P.build_reports(t, t.manifest(), ["advertiser", "end_date"]).collect()
    assert len(docs) == 1
    assert json.loads(docs[0]["document"]) == GOLDEN
    status = {r["path"].split("-")[3]: r["status"] for r in
              FD.file_status(t.manifest(), FD.parsed_rows(t.lines, t.manifest())).collect()}
    assert status == {"blank": "empty", "heads": "header_only", "pages": "key_value",
                      "totals": "counts", "wide": "bad_width"}


def test_events_and_fan_out(spark):
    t = _golden_tables(spark)
    run = P.ts_literal("2024-03-01 08:00:00")
    reports = P.reports_at(t, run)
    events = FD.completion_events(reports, t.settings, run).collect()
    assert len(events) == 1
    ev = json.loads(events[0]["event"])
    assert ev["message_id"] == "2024-03-01 08:00:00_" + events[0]["report_name"]
    assert ev["result"]["report_data_location"] == {"bucket": "bucket", "key": "out/20240229/" + events[0]["report_name"]}
    assert ev["result"]["report_for"]["count"] == "1" and ev["created_ts"] == "1709280000"

    def leaves(x):
        return [v for y in x.values() for v in (leaves(y) if isinstance(y, dict) else [y])]
    assert all(isinstance(v, str) for v in leaves(ev))
    assert FD.destinations(" q1, q2,,q1") == ["q1", "q2"]
    out = FD.fan_out(FD.completion_events(reports, t.settings, run), ["q1", "q2"]).collect()
    assert sorted(r["queue_url"] for r in out) == ["q1", "q2"]
    assert FD.fan_out(FD.completion_events(reports, t.settings, run), []).count() == 0


def test_first_run_boundaries(spark):
    cases = [("2024-01-31 23:00:00", "2024-02-01 08:00:00"), ("2024-02-01 08:00:00", "2024-02-01 08:00:00"),
             ("2024-02-01 08:00:01", "2024-02-01 09:00:00"), ("2024-02-01 12:00:00", "2024-02-01 12:00:00"),
             ("2024-02-01 12:00:01", "2024-03-01 08:00:00"), ("2024-12-15 00:00:00", "2025-01-01 08:00:00")]
    df = spark.createDataFrame(cases, "ts string, want string").select(
        F.col("ts").cast("timestamp_ntz").alias("ts"), F.col("want").cast("timestamp_ntz").alias("want"))
    assert df.filter(FD.first_run(F.col("ts")) != F.col("want")).count() == 0


def test_ledger_merge_adds_nothing_on_rerun(spark):
    path = sf_dir("0.01")
    t = P.FeedTables.load(spark, path)
    new = P.processed_ledger(spark, path)
    first = P.merge_ledger(t.ledger, new)
    assert first.count() == new.count()
    assert P.merge_ledger(t.ledger.unionByName(first), new).count() == 0


def test_folder_job_reads_real_files(spark, tmp_folder):
    t = _golden_tables(spark)
    folder = os.path.join(tmp_folder, "landing")
    os.makedirs(folder)
    for r in t.lines.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("ls")).collect():
        with open(os.path.join(folder, r["path"].split("/", 1)[1]), "w", encoding="utf-8") as fh:
            fh.write("".join(x["line"] + "\n" for x in r["ls"]))
    open(os.path.join(folder, "acme-analytics-all-blank-mom-counts-20240101-20240131.csv"), "w").close()
    listing = list_feed_files(spark, folder)
    assert listing.filter(F.col("size_bytes") == 0).count() == 1
    assert {r["path"] for r in read_feed_lines(spark, folder).select(F.col("path")).distinct().collect()} \
        .__len__() == 6
    docs = P.reports_from_folder(spark, folder).collect()
    assert len(docs) == 1 and json.loads(docs[0]["document"]) == GOLDEN


def test_run_job_writes_reports_ledger_and_outbox(spark, tmp_folder):
    path = sf_dir("0.01")
    t = P.FeedTables.load(spark, path)
    n = P.run_feed_job(spark, t, P.RUN_TS, tmp_folder)
    reports = P.feed_reports(spark, path).collect()
    assert n == len(reports) > 0
    for r in reports:  # each document is one object at its key
        with open(f"{tmp_folder}/reports/{r['report_key']}", encoding="utf-8") as fh:
            assert json.load(fh) == json.loads(r["document"])
    written = [f for _, _, names in os.walk(f"{tmp_folder}/reports") for f in names]
    assert len(written) == len(reports)
    ledger = spark.read.parquet(f"{tmp_folder}/processed_files")
    assert ledger.count() == P.processed_ledger(spark, path).count()
    outbox = spark.read.parquet(f"{tmp_folder}/outbox")
    assert outbox.count() == 2 * len(reports)
    # the same run again finds its files in the ledger and adds nothing
    assert P.run_feed_job(spark, t, P.RUN_TS, tmp_folder) == 0
    assert spark.read.parquet(f"{tmp_folder}/processed_files").count() == ledger.count()
    # the next run sees the updated ledger: nothing pending, nothing written
    after = P.FeedTables(t.listing, t.lines, t.ledger.unionByName(ledger), t.settings)
    assert P.run_feed_job(spark, after, P.RUN_TS, f"{tmp_folder}/again") == 0
    assert not os.path.exists(f"{tmp_folder}/again")


def test_report_entry_counts_match_plain_rules(spark):
    path = sf_dir("0.01")
    settings, listing, lines, _ = R.load(path)
    files = R.manifest(settings, listing)
    min_value = float(settings["min_key_value"])
    winners = {}
    for p, f in sorted(files.items(), key=lambda pf: pf[1]["file_name"]):
        winners[(f["advertiser"], f["end_date"], f["audience"], f["report"])] = p
    got = {(r["advertiser"], r["end_date"], r["audience"], r["report"]): (r["path"], r["status"], r["n_entries"])
           for r in P.report_entry_counts(spark, path).collect()}
    assert got.keys() == winners.keys()
    for k, p in winners.items():
        rows = R.rows_of(lines.get(p, {}))
        content = R.report_content(files[p]["format"], rows, min_value)
        assert got[k] == (p, R.status(files[p]["format"], rows), len(content)), k


def test_feed_results_do_not_depend_on_session_time_zone(spark):
    path = sf_dir("0.01")

    def snapshot():
        return (sorted(map(tuple, P.feed_run_assignment(spark, path).collect())),
                sorted(map(tuple, P.completion_events(spark, path).collect())),
                sorted(map(tuple, P.processed_ledger(spark, path).collect())))

    before = snapshot()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def _changes(entries):
    """Plain month comparison of entry rows."""
    numbers = [(r["advertiser"], r["audience"], r["report"], r["end_date"], r["entry"], json.loads(r["value_json"]))
               for r in entries]
    numbers = [n for n in numbers if isinstance(n[5], (int, float)) and not isinstance(n[5], bool)]
    last = {}
    for n in numbers:
        last[n[:3], n[3][:6]] = max(last.get((n[:3], n[3][:6]), ""), n[3])
    months = {}
    for n in numbers:
        if last[n[:3], n[3][:6]] == n[3]:
            months.setdefault((n[:3], n[3][:6]), {})[n[4]] = float(n[5])
    out = {}
    for (series, month), now in months.items():
        year, number = int(month[:4]), int(month[4:])
        before = f"{year - (number == 1):04}{(number - 2) % 12 + 1:02}" if 1 <= number <= 12 else None
        then = months.get((series, before), {})
        for entry in now.keys() | then.keys():
            out[(*series, month, entry)] = (now.get(entry), then.get(entry))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_changes_match_plain_comparison(spark, folder):
    path = f"{data_root()}/{folder}"
    want = _changes(P.feed_entries(spark, path).collect())
    rows = P.month_on_month_changes(spark, path).collect()
    got = {(r["advertiser"], r["audience"], r["report"], r["month"], r["entry"]): (r["value"], r["previous"])
           for r in rows}
    assert len(rows) == len(got) and got == want


def test_month_changes_of_january_and_impossible_months(spark):
    rows = [("20231231", "a", "2"), ("20240130", "a", "9"), ("20240131", "a", "3"), ("20240131", "b", "0"),
            ("20240131", "t", '"5"'), ("20241301", "a", "1"), ("20240229", "b", "4")]
    entries = spark.createDataFrame([("x", "all", "r", *r) for r in rows],
                                    "advertiser string, audience string, report string, end_date string,"
                                    " entry string, value_json string")
    got = {(r["month"], r["entry"]): (r["value"], r["previous"], r["change"], r["change_pct"])
           for r in FD.month_changes(entries).collect()}
    assert got == {("202312", "a"): (2, None, None, None), ("202401", "a"): (3, 2, 1, 50),
                   ("202401", "b"): (0, None, None, None), ("202402", "a"): (None, 3, None, None),
                   ("202402", "b"): (4, 0, 4, None), ("202413", "a"): (1, None, None, None)}


@contextmanager
def _as_if_large(spark):
    """Small tables are treated as large ones: none is sent to all tasks, and large groups are split."""
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def _largest_share(spark, make):
    """The largest part of the rows that one task has."""
    with _as_if_large(spark):
        sizes = [r["count"] for r in make().groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_month_changes_of_one_large_report_use_many_tasks(spark):
    entries = spark.range(4000).select(
        F.lit("x").alias("advertiser"), F.lit("all").alias("audience"), F.lit("pages").alias("report"),
        F.lit("20240131").alias("end_date"), F.col("id").cast("string").alias("entry"), F.lit("7").alias("value_json"))
    assert _largest_share(spark, lambda: FD.month_changes(entries)) < 0.3


def _one_file(spark, text, n=4000):
    """A manifest of one key/value file, and its lines with ``text`` of their number as keys."""
    name = "x-analytics-all-pages-mom-key_value-20240101-20240131.csv"
    files = FD.feed_manifest(spark.createDataFrame(
        [(name, 1, dt.datetime(2024, 2, 1))], "path string, size_bytes long, modified_ts timestamp_ntz"), "")
    path = F.concat(F.lit(name), F.substring(F.col("id").cast("string"), 1, 0))  # no constant, which joins leave out
    lines = spark.range(n).select(path.alias("path"), F.col("id").alias("line_no"),
                                  F.concat(text, F.lit(","), F.col("id") + 200).alias("line"))
    return files, lines


def test_lines_of_one_large_file_use_many_tasks(spark):
    files, lines = _one_file(spark, F.col("id").cast("string"))
    assert _largest_share(spark, lambda: FD.clean_lines(lines, files)) < 0.3


def test_text_of_one_large_report_is_made_by_many_tasks(spark):
    files, lines = _one_file(spark, F.col("id").cast("string"))
    entries = FD.document_entries(lines, files, 200)
    assert _largest_share(spark, lambda: FD.report_pieces(entries).select(F.explode(F.split("text", ",")))) < 0.5
    document = FD.assemble_reports(files, entries).first()["document"]
    assert list(json.loads(document)["data"]["all"]["pages"].items()) == [(str(i), i + 200) for i in range(3999, 0, -1)]


def test_split_lines_are_kept_once(spark):
    files, lines = _one_file(spark, F.concat(*[F.sha2(F.concat("id", F.lit(i)), 512) for i in range(8)]))
    copies = f"{work_dir(spark).removeprefix('file:')}/feed-lines-*"
    before = set(glob(copies))
    FD.parsed_rows(lines, files)
    new, = set(glob(copies)) - before
    assert sum(os.path.getsize(f) for f in glob(f"{new}/rows/*.parquet")) < 1.5 * 4000 * 1024


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_repairs_match_plain_rules(spark, folder, tmp_folder):
    path = f"{data_root()}/{folder}"
    settings, listing, lines, _ = R.load(path)
    runs = {r["path"]: r["run_ts"] for r in spark.read.parquet(f"{path}/processed_files.parquet").collect()}
    files = {p: f for p, f in R.manifest(settings, listing).items() if p in runs}
    documents = R.documents(files, lines, float(settings["min_key_value"]))
    published = {}
    for p, f in files.items():
        published.setdefault((f["advertiser"], f["end_date"]), {}).setdefault(runs[p], set()).add(
            f"{f['audience']}/{f['report']}")
    missing = {k: sorted(set().union(*by.values()) - by[max(by)]) for k, by in published.items()}
    repairs = P.report_repairs(spark, path)
    got = {(r["advertiser"], r["end_date"]): r for r in repairs.collect()}
    assert {k: r["missing"] for k, r in got.items()} == {k: m for k, m in missing.items() if m}
    for k, r in got.items():
        assert r["last_run_ts"] == max(published[k]) and _same_json(json.loads(r["document"]), documents[k])
    P.write_repairs(repairs, tmp_folder, "fixed/", "2030-01-01 00:00:00")
    assert sum(len(names) for _, _, names in os.walk(tmp_folder)) == len(got)
    if got:
        with pytest.raises(ValueError, match="later time"):
            P.write_repairs(repairs, tmp_folder, "fixed/", "2000-01-01 00:00:00")
