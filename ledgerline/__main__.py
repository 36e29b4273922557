"""Run one named job from the command line.

    python -m ledgerline JOB TABLES_DIR [--show N] [--output PATH]

Prints the job's rows (up to ``--show``) or writes them to Parquet at
``--output``. ``python -m ledgerline --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerline.queries import deliveries, facts, history, jdbc, orders, runs, streams

MODULES = [facts, deliveries, history, runs, jdbc, streams, orders]


def jobs() -> dict:
    """Every public function of the job modules taking (spark, tables_dir), by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result to this Parquet path instead")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ledgerline {args.job}").getOrCreate()
    df = available[args.job](spark, args.tables_dir)
    if args.output:
        df.write.mode("errorifexists").parquet(args.output)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
