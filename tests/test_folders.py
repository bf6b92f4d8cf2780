"""Landing folders as they are: hidden and empty files, line breaks in fields, any address.

All feed files are made up for these tests.
"""

import csv
import io
import json
import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from kiln.plans import feeds
from kiln.plans.feeds import reports_from_folder, run_folder_job, write_reports
from kiln.sources import read_csv_table
from kiln.sources.feeds import list_feed_files
from kiln.sources.records import csv_records, cut_records
from kiln.streaming import feeds as stream

NAME = "{}-analytics-all-{}-mom-{}-20240101-20240131.csv"
PAGES = '﻿page,views\r\n"two\nlines",7\r\n"say ""hi"",\r\n\r\nthen go",5\r\n5" pipe,3\r\n'


def land(folder, advertiser="_acme"):
    os.makedirs(folder, exist_ok=True)
    for name, text in ((NAME.format(advertiser, "pages", "key_value"), PAGES),
                       (NAME.format(advertiser, "empty", "counts"), ""), (f"sub/.{advertiser}", "x")):
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as file:
            file.write(text)


DATA = {"all": {"pages": {"two\nlines": 7, 'say "hi",\r\n\r\nthen go': 5, '5" pipe': 3}, "empty": {}}}


def test_hidden_and_empty_files_and_line_breaks_are_reported(spark, tmp_folder):
    land(f"{tmp_folder}/landing")
    listed = {r["path"]: r["size_bytes"] for r in list_feed_files(spark, f"{tmp_folder}/landing").collect()}
    assert len(listed) == 3 and listed["sub/._acme"] == 1 and listed[NAME.format("_acme", "empty", "counts")] == 0
    (report,) = reports_from_folder(spark, f"{tmp_folder}/landing").collect()
    assert report["advertiser"] == "_acme" and json.loads(report["document"])["data"] == DATA


def test_run_with_relative_paths_leaves_no_partial_objects(spark, tmp_folder):
    land(f"{tmp_folder}/landing")
    out = os.path.relpath(f"{tmp_folder}/out")
    assert run_folder_job(spark, os.path.relpath(f"{tmp_folder}/landing"), out, "2999-01-01 08:00:00", {"queues": "q"}) == 1
    written = [os.path.join(d, f) for d, _, files in os.walk(f"{out}/reports") for f in files]
    assert len(written) == 1 and "/29981231/_acme-analytics-mom-" in written[0]
    with open(written[0], encoding="utf-8") as file:
        assert json.load(file)["data"] == DATA
    address = f"file:{tmp_folder}/by address"
    write_reports(spark.createDataFrame([("a b/ü%20.json", "{}")], "report_key string, document string"), address)
    assert os.listdir(f"{tmp_folder}/by address/a b") == ["ü%20.json"]


def test_folder_stream_reads_hidden_and_empty_files(spark, tmp_folder):
    land(f"{tmp_folder}/landing")
    where = f"{tmp_folder}/landing", {}, f"{tmp_folder}/out", f"{tmp_folder}/checkpoint"
    stream.start_folder_ingest(spark, *where).awaitTermination()
    land(f"{tmp_folder}/landing", "late")
    stream.start_folder_ingest(spark, *where).awaitTermination()
    reports = {r["advertiser"]: json.loads(r["document"])["data"] for r in stream.ingested_reports(spark, where[2]).collect()}
    assert reports == {"_acme": DATA, "late": DATA}
    assert stream.ingested_ledger(spark, where[2]).count() == 4


def test_reports_stay_complete_as_files_arrive(spark, tmp_folder):
    where = f"{tmp_folder}/landing", {}, f"{tmp_folder}/out", f"{tmp_folder}/checkpoint"
    land(where[0])
    for report in ("pages2", "pages3"):
        stream.start_complete_reports(spark, *where).awaitTermination()
        with open(os.path.join(where[0], NAME.format("_acme", report, "counts")), "w", encoding="utf-8") as file:
            file.write("visits\n4\n")
    for _ in range(2):
        stream.start_complete_reports(spark, *where).awaitTermination()
    expected = {"all": DATA["all"] | {"pages2": {"visits": 4}, "pages3": {"visits": 4}}}
    (report,) = stream.complete_reports(spark, where[2]).collect()
    assert json.loads(report["document"])["data"] == expected
    with open(f"{where[2]}/objects/_acme-analytics-mom-20240131.json", encoding="utf-8") as file:
        assert json.load(file)["data"] == expected


def test_records_of_any_file_equal_those_of_the_csv_module(spark, tmp_folder):
    rng = random.Random(1)
    pieces = ['"', '"', ",", "\n", "a", "é", '""', '\n"', '",', "\r\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(1, 40))) + '"\n' for _ in range(30)]
    os.makedirs(f"{tmp_folder}/files")
    for i, text in enumerate(texts):
        with open(f"{tmp_folder}/files/{i}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    files = list_feed_files(spark, f"{tmp_folder}/files").selectExpr(f"'file:{tmp_folder}/files/' || path address", "*")
    whole = {i: [t.encode()[a:b].removesuffix(b"\n").decode() for a, b, _ in cut_records(t.encode())]
             for i, t in enumerate(texts)}
    for size in (5, 1 << 20):
        found = {}
        for r in sorted(csv_records(files, size).collect()):
            found.setdefault(int(r["path"]), []).append(r["line"])
        assert found == whole
    fields = lambda text: [row for row in csv.reader(io.StringIO(text.replace("\r", "r"), newline=""))]
    for i, text in enumerate(texts):
        alone = [f for line in whole[i] for f in fields(line) or [[]]]
        assert alone[:-1] == fields(text)[:-1]


def test_csv_table_with_line_breaks(spark, tmp_folder):
    with open(f"{tmp_folder}/t.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([["name", "note"], ["a", "one\ntwo"], ["b", 'x,"y"\r\n']])
    assert {tuple(r) for r in read_csv_table(spark, f"{tmp_folder}/t.csv").collect()} == {("a", "one\ntwo"), ("b", 'x,"y"\r\n')}


def test_runs_started_together_report_each_file_once(spark, tmp_folder):
    land(f"{tmp_folder}/landing")
    run = lambda _: run_folder_job(spark, f"{tmp_folder}/landing", f"{tmp_folder}/out", "2999-01-01 08:00:00", {"queues": "q"})
    with ThreadPoolExecutor(2) as pool:
        assert sorted(pool.map(run, range(2))) == [0, 1]
    ledger = spark.read.parquet(f"{tmp_folder}/out/processed_files")
    assert ledger.count() == ledger.select("path").distinct().count() == 2
    assert spark.read.parquet(f"{tmp_folder}/out/outbox").count() == 1


def test_next_run_completes_one_that_stopped_after_its_commit(spark, tmp_folder, monkeypatch):
    land(f"{tmp_folder}/landing")
    where = spark, f"{tmp_folder}/landing", f"{tmp_folder}/out"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(feeds, "stream_reports", stop)
        with pytest.raises(RuntimeError):
            run_folder_job(*where, "2999-01-01 08:00:00", {"queues": "q"})
    assert not os.path.exists(f"{tmp_folder}/out/reports")
    assert run_folder_job(*where, "2999-01-01 09:00:00", {"queues": "q"}) == 0
    assert len(os.listdir(f"{tmp_folder}/out/reports/29981231")) == 1
    assert spark.read.parquet(f"{tmp_folder}/out/processed_files").count() == 2
