"""Run one job over a folder of tables and write its result.

    python -m kiln <job> <tables folder> <output folder> [--format parquet|json|csv]
    python -m kiln --list
    python -m kiln run-feeds <landing folder> <output folder> --run-time "2024-07-01 08:00:00"
                   [--set min_key_value=200 --set queues=a,b ...]

``<job>`` is ``module.function`` of ``kiln.plans`` or ``kiln.streaming``
(for example ``words.word_frequencies`` or ``feeds.feed_reports``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = ("kiln.plans.words", "kiln.plans.cohort", "kiln.plans.density", "kiln.plans.feeds",
           "kiln.plans.traffic", "kiln.streaming.words")


def jobs() -> dict:
    """Every public ``(spark, folder) -> DataFrame`` function of the job modules."""
    out = {}
    for name in MODULES:
        module = importlib.import_module(name)
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != name or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[f"{name.rsplit('.', 1)[-1]}.{fname}"] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m kiln")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true")
    parser.add_argument("--run-time", help="run-feeds: the time of the run, in UTC")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="run-feeds: a job setting")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job == "run-feeds":
        if not args.tables or not args.output or not args.run_time:
            parser.error("run-feeds needs the landing folder, an output folder and --run-time")
        from pyspark.sql import SparkSession

        from kiln.plans.feeds import run_folder_job

        spark = SparkSession.builder.appName("kiln run-feeds").getOrCreate()
        settings = dict(s.split("=", 1) for s in args.set)
        print(run_folder_job(spark, args.tables, args.output, args.run_time, settings), "reports")
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error("give a listed job, the tables folder and an output folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"kiln {args.job}").getOrCreate()
    df = available[args.job](spark, args.tables)
    df.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
