"""Command-line runner for the batch jobs, the stream jobs and any catalog query.

Examples::

    python -m keepwise daily-refresh --raw /data/raw --warehouse /data/wh --as-of 2024-06-30
    python -m keepwise query scenario_grid --raw /data/raw --out /data/out/scenario_grid
    python -m keepwise ingest-stream --raw /data/raw --warehouse /data/wh
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from keepwise.plans import catalog, jobs
from keepwise.plans.context import DEFAULT_AS_OF, DEFAULT_RUN_TS, RetentionInputs
from keepwise.sources.warehouse import Warehouse
from keepwise.streaming import usage as usage_stream


def _queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == catalog.__name__}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="keepwise", description=__doc__.split("\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name in ("daily-refresh", "weekly-retrain", "health-backfill"):
        s = sub.add_parser(name)
        s.add_argument("--raw", required=True, help="folder of raw tables (<name>.parquet)")
        s.add_argument("--warehouse", required=True, help="root folder of published tables")
        s.add_argument("--as-of", default=DEFAULT_AS_OF)
        s.add_argument("--run-ts", default=DEFAULT_RUN_TS)
        s.add_argument("--derived-histories", action="store_true",
                       help="derive usage, invoices and tickets from the subscriber export alone")
        if name == "health-backfill":
            s.add_argument("--dates", nargs="+", required=True)
    for name in ("ingest-stream", "stream-usage-daily"):
        s = sub.add_parser(name)
        s.add_argument("--raw", required=True, help="folder holding usage_messages.parquet files")
        s.add_argument("--warehouse", required=True)
        s.add_argument("--continuous", action="store_true", help="keep running instead of draining once")
        s.add_argument("--interval", default="1 minute")
    land = sub.add_parser("load-landing", help="replace the raw landing table with a subscriber export CSV")
    land.add_argument("--csv", required=True)
    land.add_argument("--warehouse", required=True)
    q = sub.add_parser("query")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("--raw", required=True)
    q.add_argument("--out", required=True, help="Parquet folder to write the result to")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    # Batch runs need no web UI.
    spark = (SparkSession.builder.appName(f"keepwise-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command == "query":
        _queries()[args.name](spark, args.raw).write.mode("overwrite").parquet(args.out)
        return 0
    wh = Warehouse(spark, args.warehouse)
    if args.command == "load-landing":
        print(f"landing rows: {jobs.publish_landing(args.csv, wh).count()}")
        return 0
    if args.command in ("ingest-stream", "stream-usage-daily"):
        messages = usage_stream.read_message_stream(spark, args.raw)
        if args.command == "ingest-stream":
            query = usage_stream.ingest_usage_stream(
                messages, wh.path("raw", "usage_events_stream"), wh.path("checkpoints", "usage_events_stream"),
                available_now=not args.continuous, processing_time=args.interval)
        else:
            query = usage_stream.stream_usage_daily(
                messages, wh.path("mart", "usage_daily_stream_changes"), wh.path("checkpoints", "usage_daily_stream"),
                available_now=not args.continuous, processing_time=args.interval)
        query.awaitTermination()
        if args.command == "stream-usage-daily":
            usage_stream.compact_stream_usage_daily(spark, wh.path("mart", "usage_daily_stream_changes"),
                                                    wh.path("mart", "usage_daily_stream"))
        return 0
    inputs = RetentionInputs(spark, args.raw, args.as_of, derived_histories=args.derived_histories)
    if args.command == "daily-refresh":
        jobs.daily_refresh(inputs, wh, run_ts=args.run_ts).show(truncate=False)
    elif args.command == "weekly-retrain":
        jobs.weekly_retrain(inputs, wh, run_ts=args.run_ts).show(truncate=False)
    else:
        jobs.health_backfill(inputs, wh, args.dates).groupBy("snapshot_date").count().show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
