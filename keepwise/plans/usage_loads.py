"""Incremental loads of the usage message feed into the daily usage table.

A load takes the messages of one publish date.  Loads that are due run together, in one
pass over their messages, and rewrite only those days of the table that new or late events
touch; all other days keep their files.

A run first writes down which dates it loads, then stores the new counts, rewrites the
touched days, and at last enters its loads in the journal.  A run that was cut short is done
again for the same dates: days that already carry its number are left as they are, so no event
counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.functions import timestamp_literal, utc_date
from keepwise.sources.warehouse import Warehouse, publish_table
from keepwise.streaming.usage import decode_usage_messages

PLANS = ("staging", "usage_load_plans")
COUNTS = ("staging", "usage_load_counts")
TABLE = ("mart", "usage_days")
JOURNAL = ("monitoring", "usage_loads")

JOURNAL_COLUMNS = ("load_date", "messages", "events_loaded", "late_events", "days_touched", "customer_days_touched")


def load_usage_messages(messages: DataFrame, wh: Warehouse) -> DataFrame:
    """Load all publish dates of ``messages`` that are not in the journal yet, and return the journal.

    The feed must hold a publish date completely before it is loaded.  Copies of a message count
    once; messages without a customer or a time are counted in the journal only.
    """
    unfinished = _unfinished_run(wh)
    run, dates = unfinished or _plan_run(messages, wh)
    if dates:
        due = messages.where(F.col("publish_ts").between(_midnight(min(dates)), _midnight(max(dates) + dt.timedelta(days=1)))
                             & utc_date("publish_ts").isin(dates)).withColumn("load_date", utc_date("publish_ts"))
        counts = wh.publish(_event_counts(due), *COUNTS)
        _rewrite_touched_days(counts, run, wh)
        wh.publish(_journal_rows(due, counts, run), *JOURNAL, partition_by="run")
        if unfinished:  # dates that came since it began
            return load_usage_messages(messages, wh)
    return wh.read(*JOURNAL).select(*JOURNAL_COLUMNS)


def read_usage_days(wh: Warehouse) -> DataFrame:
    """The daily usage table: events per customer and day."""
    return wh.read(*TABLE).select("customer_id", "usage_date", "usage_events")


def _midnight(day: dt.date):
    return timestamp_literal(dt.datetime.combine(day, dt.time()))


def _unfinished_run(wh: Warehouse) -> tuple[int, list[dt.date]] | None:
    """Number and dates of a run that planned its loads but did not reach the journal."""
    if not wh.exists(*PLANS):
        return None
    plans = wh.read(*PLANS)
    if wh.exists(*JOURNAL):
        plans = plans.join(wh.read(*JOURNAL).select("run").distinct(), "run", "left_anti")
    rows = plans.where("load_date is not null").collect()  # a row for each day at most
    return (rows[0].run, [row.load_date for row in rows]) if rows else None


def _plan_run(messages: DataFrame, wh: Warehouse) -> tuple[int, list[dt.date]]:
    """Write down the next run: its number and the publish dates that no earlier run has loaded."""
    dates = messages.select(utc_date("publish_ts").alias("load_date")).where("load_date is not null").distinct()
    last = 0
    if wh.exists(*JOURNAL):
        finished = wh.read(*JOURNAL)
        last = finished.agg(F.max("run")).first()[0] or 0
        dates = dates.join(finished, "load_date", "left_anti")
    due = [row.load_date for row in dates.collect()]
    if due or not last:
        plan = wh.spark.createDataFrame([(last + 1, day) for day in due], "run int, load_date date").coalesce(1)
        wh.publish(plan, *PLANS, partition_by="run", values=[last + 1])
    if not due and not last:
        empty = wh.spark.createDataFrame([], "load_date date, messages long, events_loaded long, late_events long, "
                                             "days_touched long, customer_days_touched long, run int")
        wh.publish(empty, *JOURNAL, partition_by="run", values=[0])
    return last + 1, due


def _event_counts(due: DataFrame) -> DataFrame:
    """Loaded events for each load, customer and day."""
    events = decode_usage_messages(due, keep=("message_id", "load_date")).where("customer_id is not null and event_ts is not null")
    return (events.dropDuplicates(["message_id"]).groupBy("load_date", "customer_id", utc_date("event_ts").alias("usage_date"))
            .agg(F.count("*").alias("usage_events")))


def _rewrite_touched_days(counts: DataFrame, run: int, wh: Warehouse) -> None:
    """Add ``counts`` to the stored days that they touch, but for days that this run has written before."""
    new = counts.select("customer_id", "usage_date", "usage_events")
    if wh.exists(*TABLE):
        stored = wh.read(*TABLE)
        new = new.join(stored.where(F.col("run") == run).select("usage_date").distinct(), "usage_date", "left_anti")
        touched = stored.join(F.broadcast(new.select("usage_date").distinct()), "usage_date", "left_semi")  # days
        new = new.unionByName(touched.select(*new.columns))
    days = new.groupBy("customer_id", "usage_date").agg(F.sum("usage_events").alias("usage_events")).withColumn("run", F.lit(run))
    publish_table(days.hint("rebalance", F.col("usage_date")), wh.root, *TABLE, partition_by="usage_date")


def _journal_rows(due: DataFrame, counts: DataFrame, run: int) -> DataFrame:
    late = F.col("usage_date") < F.col("load_date")
    loaded = counts.groupBy("load_date").agg(
        F.sum("usage_events").alias("events_loaded"), F.sum(F.when(late, F.col("usage_events")).otherwise(0)).alias("late_events"),
        F.count_distinct("usage_date").alias("days_touched"), F.count("*").alias("customer_days_touched"))
    received = due.groupBy("load_date").agg(F.count_distinct("message_id").alias("messages"))
    return received.join(loaded, "load_date", "left").select(
        "load_date", "messages", *[F.coalesce(c, F.lit(0)).alias(c) for c in JOURNAL_COLUMNS[2:]], F.lit(run).alias("run")).coalesce(1)
