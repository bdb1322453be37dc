"""Command line: run any job over a folder of tables.

    python -m plateflow list
    python -m plateflow run customer_spend --tables /data/tables --show 20
    python -m plateflow run runner_scorecard --tables /data/tables --output /data/out/scorecard
    python -m plateflow load restaurant --exports /data/csv --namespace restaurant
    spark-submit --master yarn --py-files plateflow.zip plateflow/__main__.py run restaurant_report --tables s3://bucket/tables

``--output`` writes the result as Parquet (overwrite). Jobs that write
tables or keep streaming state put them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plateflow.operators import (approximate, assortment, delivery, forecasts, kitchen, loyalty, orders, purchases,
                                 validation, workload)
from plateflow.plans import feed, repair, reports, results
from plateflow.sources.loading import load_tables
from plateflow.sources.tables import PIZZA_TABLES, RESTAURANT_TABLES, SCHEMAS
from plateflow.streaming import jobs as streams

OPERATOR_MODULES = (purchases, loyalty, orders, delivery, validation, approximate, assortment, forecasts, kitchen,
                    workload)
TABLE_GROUPS = {"restaurant": RESTAURANT_TABLES, "pizza": PIZZA_TABLES}

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job taking (spark, tables_dir), by name."""
    found: dict[str, Job] = {}
    for module in (results, reports, feed, repair, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    found.pop("write_report", None)
    return dict(sorted(found.items()))


def summary(name: str, fn: Job) -> str:
    """First docstring line of a job, or of the operator it runs."""
    doc = inspect.getdoc(fn)
    if not doc:
        for module in OPERATOR_MODULES:
            if hasattr(module, name):
                doc = inspect.getdoc(getattr(module, name))
                break
    return (doc or "").splitlines()[0] if doc else ""


def load_exports(spark: SparkSession, group: str, exports_dir: str, namespace: str) -> DataFrame:
    """Read ``<exports_dir>/<table>.csv`` (with a header, all text) and load them typed."""
    raws = {}
    for name in TABLE_GROUPS[group]:
        text_schema = ", ".join(f"`{f.name}` string" for f in SCHEMAS[name].fields)
        raws[name] = (spark.read.schema(text_schema).option("header", "true").option("enforceSchema", "false")
                      .option("mode", "FAILFAST").csv(f"{exports_dir.rstrip('/')}/{name}.csv"))
    return load_tables(raws, SCHEMAS, namespace)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="plateflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    load = sub.add_parser("load", help="load CSV text exports into typed tables, all or nothing")
    load.add_argument("group", choices=sorted(TABLE_GROUPS))
    load.add_argument("--exports", required=True, help="folder holding <table>.csv with headers")
    load.add_argument("--namespace", required=True)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:36s} {summary(name, fn)}")
        return 0
    from plateflow.session import build_session

    spark = SparkSession.getActiveSession() or build_session()
    if args.command == "load":
        load_exports(spark, args.group, args.exports, args.namespace).show(truncate=False)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
