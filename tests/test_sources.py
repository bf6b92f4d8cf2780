import os

from kiln.sources import read_csv_table, read_lines


def test_csv_table_reads_missing_tokens_and_quotes(spark, tmp_folder):
    # made-up CSV rows for the test
    path = os.path.join(tmp_folder, "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('name,score,note\n"Smith, J",1.5,NA\nLee,NaN,"say ""hi"""\n,2,\n')
    rows = sorted((tuple(r) for r in read_csv_table(spark, path).collect()), key=repr)
    assert rows == sorted([("Lee", None, 'say "hi"'), ("Smith, J", 1.5, None), (None, 2.0, None)], key=repr)
    typed = read_csv_table(spark, path, "name string, score double, note string")
    assert typed.count() == 3


def test_read_lines(spark, tmp_folder):
    path = os.path.join(tmp_folder, "book.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("one line\n\nthird\n")
    assert [r["text"] for r in read_lines(spark, path).collect()] == ["one line", "", "third"]


def test_command_line_runs_a_job(spark, tmp_folder):
    from kiln.__main__ import jobs, main
    from tests.conftest import sf_dir

    assert "words.word_frequencies" in jobs() and "feeds.feed_reports" in jobs()
    out = os.path.join(tmp_folder, "freq")
    assert main(["cohort.survival_by_port", sf_dir("0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 3
