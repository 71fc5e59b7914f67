"""Command line: run the weekly refresh or print a report.

    python -m jobsight weekly --store STORE --responses DIR --crawl DIR [--seed TABLES] [--run-date YYYY-MM-DD]
    python -m jobsight report NAME (--tables TABLES | --store STORE [--seed TABLES]) [--limit N]
    python -m jobsight list

`weekly` ingests the landed responses, enriches from the crawl history and
tags untagged postings, committing each stage to the store folder (which may
start from a seed folder of tables), and prints the run's counters.  `report`
runs one of the reports in `jobsight.catalog` over a folder of tables or over the
newest version of a store.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json

from jobsight import catalog
from jobsight.config import build_session
from jobsight.plans import jobs
from jobsight.schemas import CRAWL_SCHEMA, LANDED_RESPONSE_SCHEMA
from jobsight.sources.store import PostingStore


def _reports() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="jobsight")
    sub = parser.add_subparsers(dest="command", required=True)
    weekly = sub.add_parser("weekly", help="ingest, enrich and tag, committing each stage")
    weekly.add_argument("--store", required=True, help="store folder (shared storage on a cluster)")
    weekly.add_argument("--seed", help="folder of seed tables the store starts from")
    weekly.add_argument("--responses", required=True, help="folder of landed responses (Parquet)")
    weekly.add_argument("--crawl", required=True, help="folder of crawl fetches (Parquet)")
    weekly.add_argument("--run-date", type=dt.date.fromisoformat, default=dt.date.today())
    report = sub.add_parser("report", help="print one report")
    report.add_argument("name")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding <table>.parquet inputs")
    source.add_argument("--store", help="store folder that `weekly` writes")
    report.add_argument("--seed", help="folder of seed tables the store started from")
    report.add_argument("--limit", type=int, default=50)
    sub.add_parser("list", help="list report and job names")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_reports())))
        return
    spark = build_session(args.master)
    if args.command == "weekly":
        store = PostingStore(args.store, seed=args.seed)
        responses = spark.read.schema(LANDED_RESPONSE_SCHEMA).parquet(args.responses)
        crawl = spark.read.schema(CRAWL_SCHEMA).parquet(args.crawl)
        state, counters = jobs.weekly_refresh(spark, store, responses, crawl, args.run_date)
        print(json.dumps({"version": state.version, **counters}))
    else:
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}; see `python -m jobsight list`")
        reports[args.name](spark, args.tables or PostingStore(args.store, seed=args.seed)).show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
