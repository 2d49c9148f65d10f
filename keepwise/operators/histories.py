"""Stand-in histories derived from the subscriber export.

The export has no invoices, tickets or usage, so deterministic histories are
derived from tenure, charges and the cancellation label, seeded by the stable hash
``r = h(customer_id)``:

* invoices: one per month of tenure, 1 in 17 failed;
* tickets: ``min(12, floor(tenure / 6) + 2 if canceled)`` per customer;
* usage days: a spine of ``min(120, max(7, 4 * tenure))`` days ending at the
  snapshot, with an intensity from the charges;
* usage events: one row per event of each day.

Ids number all rows globally (by customer id in binary order, then date or
index).  Instead of sorting the expanded rows, the compact per-customer (or
per-day) rows are numbered with a weighted ``global_row_number`` and each
expanded row adds its index to its parent's offset, so only the small side is
ever sorted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.functions import as_date, canceled, padded_id, stable_hash, utc_midnight
from keepwise.operators.ordering import global_row_number
from keepwise.operators.staging import chosen_subscribers

# Ticket priorities and event types of the derived histories, indexed from 0.
TICKET_PRIORITIES = ("low", "medium", "high", "critical")
EVENT_TYPES = ("login", "api_call", "feature_use", "export")
FAILED_INVOICE_MODULUS = 17
MAX_TICKETS = 12
MAX_USAGE_DAYS = 120
MIN_USAGE_DAYS = 7
MAX_INTENSITY = 25
SECONDS_PER_DAY = 86_400


def _pick(values: tuple[str, ...], index) -> F.Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index % len(values)).cast("int") + 1)


def expand_invoices(clean: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One invoice per month of tenure, from the start month up to the month before ``as_of``."""
    as_of = as_date(as_of)
    subs = chosen_subscribers(clean).select(
        "customer_id", "tenure", "monthly_mrr",
        F.when(F.col("tenure") > 0, F.col("tenure")).otherwise(0).alias("_n"),
        (stable_hash("customer_id") + stable_hash(F.concat("customer_id", F.lit(":inv")))).alias("_seed"),
    )
    numbered = global_row_number(subs, [F.col("customer_id").asc()], weight=F.col("_n"), out="_end")
    t = F.col("tenure").cast("int")
    rows = numbered.where(F.col("_n") > 0).withColumn("mo", F.explode(F.sequence(F.lit(0), t - 1)))
    seed = F.col("_seed") + F.col("mo")
    return rows.select(
        padded_id("I", F.col("_end_before") + F.col("mo") + 1, 7).alias("invoice_id"),
        "customer_id",
        F.add_months(F.add_months(F.lit(as_of), -t), F.col("mo")).alias("invoice_date"),
        F.col("monthly_mrr").alias("amount"),
        F.when(seed % FAILED_INVOICE_MODULUS == 0, "failed").otherwise("paid").alias("status"),
    )


def expand_tickets(clean: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Derived support tickets: more for long tenure and two extra for canceled subscribers."""
    as_of = as_date(as_of)
    t = F.col("tenure")
    extra = F.when(canceled("cancel_label"), F.lit(2)).otherwise(F.lit(0))
    subs = chosen_subscribers(clean).select(
        "customer_id", "tenure",
        F.add_months(F.lit(as_of), -t.cast("int")).alias("start_date"),
        F.when(t.isNull(), F.lit(0)).otherwise(F.least(F.lit(MAX_TICKETS), F.floor(t / 6) + extra)).alias("_n"),
        stable_hash("customer_id").alias("_r"),
    )
    numbered = global_row_number(subs, [F.col("customer_id").asc()], weight=F.col("_n"), out="_end")
    rows = numbered.where(F.col("_n") > 0).withColumn("ti", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))
    r = F.col("_r")
    days = (r + 11 * F.col("ti")) % F.greatest(10 * F.col("tenure"), F.lit(1))
    return rows.select(
        padded_id("T", F.col("_end_before") + F.col("ti"), 7).alias("ticket_id"),
        "customer_id",
        F.timestamp_seconds(F.unix_seconds(utc_midnight("start_date")) + days * SECONDS_PER_DAY).alias("created_at"),
        _pick(TICKET_PRIORITIES, r + F.col("ti")).alias("priority"),
        F.round(F.lit(4.0) + (r % 80) + 3 * F.col("ti"), 2).cast("double").alias("resolution_hours"),
    )


def expand_usage_days(clean: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Daily usage intensity spine per subscriber ending on ``as_of``.

    Halves round away from zero.  Subscribers with NULL tenure or charges get no rows.
    """
    as_of = as_date(as_of)
    subs = chosen_subscribers(clean).where(F.col("tenure").isNotNull() & F.col("monthly_mrr").isNotNull())
    # Each subscriber becomes up to 120 rows: fix the task count so adaptive execution does not
    # merge the small subscriber partitions into a few tasks before the expansion.
    subs = subs.repartition(int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer_id")
    bonus = F.when(F.lower(F.col("internet_service")) == "no", F.lit(0)).otherwise(F.lit(5))
    intensity = F.greatest(F.lit(1), F.least(F.lit(MAX_INTENSITY), F.round(F.col("monthly_mrr") / 5).cast("long") + bonus))
    width = F.least(F.lit(MAX_USAGE_DAYS), F.greatest(F.lit(MIN_USAGE_DAYS), 4 * F.col("tenure"))).cast("int")
    days = subs.select(
        "customer_id",
        width.alias("_w"),
        intensity.cast("long").alias("_intensity"),
        stable_hash("customer_id").alias("_r"),
        F.explode(F.sequence(F.lit(0), width - 1)).alias("day_index"),
    )
    r = F.col("_r")
    return days.select(
        "customer_id",
        F.date_sub(F.lit(as_of), (F.col("_w") - 1 - F.col("day_index")).cast("int")).alias("usage_date"),
        F.col("day_index").cast("long").alias("day_index"),
        F.greatest(F.lit(0), F.col("_intensity") + (r + F.col("day_index")) % 5 - 2).cast("long").alias("daily_events"),
    )


def expand_usage_events(usage_days: DataFrame) -> DataFrame:
    """One event per unit of each day's ``daily_events``, with global ids, times and types.

    Day rows are numbered by a running sum of ``daily_events`` in (customer,
    date) order; event i of a day is number ``before + i``.
    """
    days = usage_days.where(F.col("daily_events") > 0).select("customer_id", "usage_date", "daily_events")
    numbered = global_row_number(
        days, [F.col("customer_id").asc(), F.col("usage_date").asc()], weight=F.col("daily_events"), out="_end"
    )
    per_day = numbered.select(
        "customer_id", "_end_before", "daily_events", stable_hash("customer_id").alias("_r"),
        F.unix_seconds(utc_midnight("usage_date")).alias("_midnight"),
    )
    events = per_day.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("daily_events").cast("int"))))
    n = F.col("_end_before") + F.col("i")
    r = F.col("_r")
    return events.select(
        padded_id("E", n, 9).alias("event_id"),
        "customer_id",
        F.timestamp_seconds(F.col("_midnight") + (r + n) % SECONDS_PER_DAY).alias("event_ts"),
        _pick(EVENT_TYPES, r + n).alias("event_type"),
    )
