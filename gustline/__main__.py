"""Run one job over a folder of tables from the command line.

    python -m gustline JOB TABLES_DIR [--out PATH] [--show N]

Without ``--out`` the first rows are printed; with it the result is written
as Parquet. ``python -m gustline --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job: a function of ``(spark, tables_dir)`` returning its result."""
    from gustline.plans import backfill, build, from_tables, history
    from gustline.sources import polling
    from gustline.streaming import alerts, fan_out, jobs, readmission

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in (from_tables, backfill, build, history, polling, alerts, fan_out, jobs, readmission):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] != ["spark", "tables_dir"]:
                continue
            if module is from_tables:
                found[name] = fn
            elif name.endswith("_job"):
                found[name.removesuffix("_job")] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m gustline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.list:
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name:30s} {summary}")
        return 0
    if not args.job or not args.tables_dir or args.job not in jobs:
        parser.error("give a job from --list and a tables folder")

    from gustline.session import RECOMMENDED_CONF

    builder = SparkSession.builder.appName(f"gustline {args.job}")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    result = jobs[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
