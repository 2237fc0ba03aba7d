"""Command line: run the nightly refresh, write a report, or ingest a feed.

    python -m engagelake refresh --data-dir D --base B --run-date 2026-10-01
    python -m engagelake report engagement_by_course --data-dir D --out O [--format csv]
    python -m engagelake stream sessions --source S --sink K --checkpoint C [--trigger "1 minute"] [--by-day]

The same file can be handed to ``spark-submit``. Session settings (master,
``spark.checkpoint.dir``, shuffle partitions) come from the submit command or the
cluster defaults.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from engagelake.plans import (delivery_reports, engagement_reports, feeds, loads, page_view_reports, register_reports,
                              segmentation)
from engagelake.session import build_session
from engagelake.sources.schema import SESSIONS, STUDENT_FOLLOW_SUBJECT
from engagelake.streaming.ingest import start_ingest
from engagelake.streaming.source import read_feed_files

REPORT_MODULES = (page_view_reports, segmentation, register_reports, engagement_reports, delivery_reports, feeds, loads)
FEEDS = {"sessions": SESSIONS, "follows": STUDENT_FOLLOW_SUBJECT}


def reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every report of the plans by name: public functions that need only ``(spark, data_dir)``."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters.values()
            if [p.name for p in params if p.default is p.empty] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="engagelake", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="reload tables, replace the event days in the input, rebuild the matrix")
    refresh.add_argument("--data-dir", required=True)
    refresh.add_argument("--base", required=True)
    refresh.add_argument("--run-date", default=dt.date.today().isoformat())
    report = sub.add_parser("report", help="compute one report and write it")
    report.add_argument("name", help="report function, e.g. engagement_by_course (an unknown name lists them all)")
    report.add_argument("--data-dir", required=True)
    report.add_argument("--out", required=True)
    report.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    stream = sub.add_parser("stream", help="ingest a feed folder into Parquet")
    stream.add_argument("feed", choices=sorted(FEEDS))
    stream.add_argument("--source", required=True)
    stream.add_argument("--sink", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--trigger", default=None, help="processing-time interval; default: available now")
    stream.add_argument("--by-day", action="store_true", help="partition the sink by event day")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; ``spark`` defaults to a new session with the recommended settings."""
    args = _parser().parse_args(argv)
    # Jobs report row counts, centres and silhouettes through the standard logging module.
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = spark or build_session(app_name=f"engagelake-{args.command}")
    if args.command == "refresh":
        counts = loads.refresh(spark, args.data_dir, args.base, args.run_date)
        print(json.dumps(dict(counts)))
    elif args.command == "report":
        available = reports()
        if args.name not in available:
            raise SystemExit(f"unknown report {args.name!r}; choose from {', '.join(sorted(available))}")
        writer = available[args.name](spark, args.data_dir).write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        trigger = {"processingTime": args.trigger} if args.trigger else None
        lines = read_feed_files(spark, args.source)
        query = start_ingest(lines, FEEDS[args.feed], args.sink, args.checkpoint, trigger, args.by_day)
        query.awaitTermination()
        if query.exception() is not None:
            raise SystemExit(str(query.exception()))
    return 0


if __name__ == "__main__":
    sys.exit(main())
