"""Run one job from the command line.

    spark-submit --py-files tidewater.zip -m tidewater JOB TABLES_DIR [--output PATH] [--set NAME=VALUE ...]
    python -m tidewater JOB TABLES_DIR ...

JOB is the name of a job function in ``tidewater.plans`` or ``tidewater.streaming.jobs``. The
result is written as Parquet to ``--output`` when given, otherwise its row count is printed.
``--set`` passes keyword parameters; values are read as JSON when possible (numbers, quoted
text), as ISO dates or timestamps when they look like one, and as text otherwise.
"""

from __future__ import annotations

import argparse
import importlib
import json
from datetime import date, datetime

from pyspark.sql import SparkSession

MODULES = (
    "tidewater.plans.snapshots",
    "tidewater.plans.backfill",
    "tidewater.plans.scheduling",
    "tidewater.plans.retention",
    "tidewater.plans.validation",
    "tidewater.plans.lake_reports",
    "tidewater.plans.table_changes",
    "tidewater.plans.task_history",
    "tidewater.plans.alerts",
    "tidewater.plans.capacity",
    "tidewater.plans.approximate",
    "tidewater.plans.models",
    "tidewater.streaming.jobs",
)


def find_job(name: str):
    for module_name in MODULES:
        module = importlib.import_module(module_name)
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job {name!r}")


def parse_value(text: str):
    for parse in (json.loads, datetime.fromisoformat):
        try:
            value = parse(text)
        except ValueError:
            continue
        if isinstance(value, datetime) and len(text) == 10:
            return date.fromisoformat(text)
        return value
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidewater", description="Run one tidewater job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--output")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    params = {}
    for item in args.set:
        key, _, value = item.partition("=")
        params[key] = parse_value(value)
    spark = SparkSession.builder.appName(f"tidewater-{args.job}").getOrCreate()
    result = find_job(args.job)(spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        print(f"{args.job}: {result.count()} rows")


if __name__ == "__main__":
    main()
