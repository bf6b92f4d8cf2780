import datetime as dt
import json

from pyspark.sql import functions as F

from kiln.operators.feeds import first_run
from kiln.operators.words import count_words, tokenize
from kiln.plans import feeds as P
from kiln.plans.words import _book_lines
from kiln.streaming import feeds as SF
from kiln.streaming import words as SW
from tests.conftest import sf_dir


def _batch_counts(lines):
    return {r["word"]: r["n"] for r in count_words(tokenize(lines)).collect()}


def test_word_counts_survive_restart(spark, tmp_folder):
    lines = _book_lines(spark, sf_dir("0.01"))
    src, out, ckpt = f"{tmp_folder}/src", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    parts = lines.withColumn("part", F.col("book_id") % 4)
    # first wave: two slices of the table arrive, the stream runs and stops
    for p in (0, 1):
        parts.filter(F.col("part") == p).drop("part").write.mode("append").parquet(src)
    SW.start_word_counts(spark, src, lines.schema, out, ckpt, files_per_batch=1).awaitTermination()
    # second wave after a restart; then a rerun with nothing new
    for p in (2, 3):
        parts.filter(F.col("part") == p).drop("part").write.mode("append").parquet(src)
    SW.start_word_counts(spark, src, lines.schema, out, ckpt, files_per_batch=1).awaitTermination()
    SW.start_word_counts(spark, src, lines.schema, out, ckpt).awaitTermination()
    got = {r["word"]: r["n"] for r in SW.current_counts(spark, out).collect()}
    assert got == _batch_counts(lines)


def _replay(spark, tables, folder, out, ckpt, runs_before=None, files_per_batch=None):
    listed_at = F.greatest(first_run(F.col("modified_ts")), P.ts_literal(P.RUN_TS))
    arr = tables.listing.withColumn("listed_at", listed_at).filter(F.col("listed_at") <= P.ts_literal(P.LAST_RUN_TS))
    if runs_before is not None:
        arr = arr.filter(F.col("listed_at") < F.lit(runs_before).cast("timestamp_ntz"))
    arr.withColumn("run", F.date_format("listed_at", "yyyyMMddHH")).write.mode("append") \
        .partitionBy("run").parquet(folder)
    SF.start_feed_ingest(spark, folder, tables, out, ckpt, files_per_batch).awaitTermination()


def test_feed_ingest_restart_matches_batch_replay(spark, tmp_folder):
    tables = P.FeedTables.load(spark, sf_dir("0.01"))
    folder, out, ckpt = f"{tmp_folder}/arrivals", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    # runs up to October arrive first; the job stops and is restarted later
    _replay(spark, tables, folder, out, ckpt, runs_before="2024-10-01 08:00:00", files_per_batch=3)
    first = SF.ingested_reports(spark, out).count()
    tables.listing.withColumn("listed_at", F.greatest(first_run(F.col("modified_ts")), P.ts_literal(P.RUN_TS))) \
        .filter((F.col("listed_at") >= F.lit("2024-10-01 08:00:00").cast("timestamp_ntz"))
                & (F.col("listed_at") <= P.ts_literal(P.LAST_RUN_TS))) \
        .withColumn("run", F.date_format("listed_at", "yyyyMMddHH")).write.mode("append") \
        .partitionBy("run").parquet(folder)
    SF.start_feed_ingest(spark, folder, tables, out, ckpt).awaitTermination()
    SF.start_feed_ingest(spark, folder, tables, out, ckpt).awaitTermination()  # nothing new
    got = {(r["run_ts"], r["advertiser"], r["end_date"]): (r["report_name"], json.loads(r["document"]))
           for r in SF.ingested_reports(spark, out).collect()}
    want = {(r["run_ts"], r["advertiser"], r["end_date"]): (r["report_name"], json.loads(r["document"]))
            for r in P.feed_ingest_incremental(spark, sf_dir("0.01")).collect()}
    assert 0 < first < len(want)
    assert got == want
    ledger = SF.ingested_ledger(spark, out)
    assert ledger.count() == ledger.select("path").distinct().count()
    assert ledger.join(tables.ledger.select("path"), "path", "left_semi").count() == 0
    # a late file gives a later, partial report for its period
    runs = {}
    for (run, adv, end) in want:
        runs.setdefault((adv, end), []).append(run)
    assert any(len(v) > 1 for v in runs.values())
    assert min(k[0] for k in want) == dt.datetime(2024, 7, 1, 8, 0)


def test_folder_stream_reports_each_file_once(spark, tmp_folder):
    import os

    from tests.test_feeds import GOLDEN, _golden_tables

    t = _golden_tables(spark)
    landing, out, ckpt = f"{tmp_folder}/landing", f"{tmp_folder}/out", f"{tmp_folder}/ckpt"
    os.makedirs(landing)
    files = {r["path"].split("/", 1)[1]: [x["line"] for x in r["ls"]] for r in
             t.lines.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("ls")).collect()}

    def land(name):
        with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
            fh.write("".join(x + "\n" for x in files[name]))

    late = "acme-analytics-all-totals-mom-counts-20240101-20240131.csv"
    for name in files:
        if name != late:
            land(name)
    settings = {"min_key_value": "200", "target_prefix": "out/", "processed_prefix": "done/",
                "queues": "q1"}
    SF.start_folder_ingest(spark, landing, settings, out, ckpt).awaitTermination()
    first = SF.ingested_reports(spark, out).collect()
    assert len(first) == 1
    doc = json.loads(first[0]["document"])
    assert doc["data"]["all"]["pages"] == GOLDEN["data"]["all"]["pages"]
    assert "totals" not in doc["data"]["all"]
    land(late)
    SF.start_folder_ingest(spark, landing, settings, out, ckpt).awaitTermination()
    SF.start_folder_ingest(spark, landing, settings, out, ckpt).awaitTermination()
    reports = SF.ingested_reports(spark, out).collect()
    assert len(reports) == 2
    partial = [json.loads(r["document"]) for r in reports if r["report_name"] != first[0]["report_name"]
               or r["run_ts"] != first[0]["run_ts"]]
    assert partial and partial[0]["data"] == {"all": {"totals": GOLDEN["data"]["all"]["totals"]}}
    # the zero-byte file is consumed like any other; two names are rejected
    ledger = SF.ingested_ledger(spark, out)
    assert ledger.count() == ledger.select("path").distinct().count() == 4
