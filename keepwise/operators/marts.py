"""Marts: per-customer daily usage, monthly billing and monthly support.

Each mart aggregates a raw feed up to ``as_of``.  Filters on the raw time
columns are written against literal bounds so they reach the Parquet scan, and
every aggregate is a hash aggregate, so a customer holding a large share of
the rows is combined on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions import as_date, clean_text, month_start, timestamp_literal, utc_date

# Ticket priorities that count as high priority.
HIGH_PRIORITIES = ("high", "critical")


def end_of_day(as_of: str | dt.date):
    """Exclusive upper bound: midnight UTC after ``as_of``."""
    nxt = as_date(as_of) + dt.timedelta(days=1)
    return timestamp_literal(dt.datetime(nxt.year, nxt.month, nxt.day))


def usage_daily(events: DataFrame, as_of: str | dt.date | None = None, since: str | dt.date | None = None) -> DataFrame:
    """Event count per customer and UTC day; idle days have no row.

    Rows without a customer are skipped; with ``as_of`` rows dated after it are
    ignored, and with ``since`` rows dated before it.  Repeated rows count each
    time.
    """
    rows = events.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("event_ts") < end_of_day(as_of))
    if since is not None:
        rows = rows.where(F.col("event_ts") >= end_of_day(as_date(since) - dt.timedelta(days=1)))
    return (
        rows.groupBy("customer_id", utc_date("event_ts").alias("usage_date"))
        .agg(F.count(F.lit(1)).alias("usage_events"))
    )


def billing_monthly(invoices: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Billed amount (all statuses, credits included) and failed-invoice count per customer and month."""
    rows = invoices
    if as_of is not None:
        rows = rows.where(F.col("invoice_date") <= F.lit(as_date(as_of)))
    return rows.groupBy("customer_id", month_start("invoice_date").alias("invoice_month")).agg(
        F.sum("amount").alias("billed_amount"),
        F.count_if(clean_text("status") == "failed").alias("failed_invoices"),
    )


def support_monthly(tickets: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Mean resolution hours and high-priority ticket count per customer and UTC month."""
    rows = tickets
    if as_of is not None:
        rows = rows.where(F.col("created_at") < end_of_day(as_of))
    return rows.groupBy("customer_id", month_start(utc_date("created_at")).alias("support_month")).agg(
        F.avg("resolution_hours").alias("avg_resolution_hours"),
        F.count_if(clean_text("priority").isin(*HIGH_PRIORITIES)).alias("high_priority_tickets"),
    )


def usage_daily_from_spine(usage_days: DataFrame) -> DataFrame:
    """Daily usage from a derived usage spine without expanding it into events.

    Derived events never leave their day, so counting them per customer and
    day gives exactly the spine's ``daily_events`` on days that have any.
    """
    return usage_days.where(F.col("daily_events") > 0).select(
        "customer_id", "usage_date", F.col("daily_events").alias("usage_events")
    )


def revenue_bridge(invoices: DataFrame, as_of) -> DataFrame:
    """What changed each month's paid revenue: new, returning, growing, shrinking and lost customers.

    A payment is a paid invoice with a positive amount; copies of one count once.  Every month from the
    first payment to ``as_of`` has a row, and ``closing_revenue`` is the next month's
    ``opening_revenue``.  Amounts are summed in whole cents.
    """
    last = F.trunc(F.lit(as_date(as_of)), "month")
    paid = invoices.where((F.col("invoice_date") <= F.lit(as_date(as_of))) & (clean_text("status") == "paid") & (F.col("amount") > 0))
    monthly = (paid.select("invoice_id", "customer_id", "invoice_date", "amount").distinct()
               .groupBy("customer_id", month_start("invoice_date").alias("month"))
               .agg(F.round(100 * F.sum("amount")).cast("long").alias("cents")))
    months = Window.partitionBy("customer_id").orderBy("month")
    rows = monthly.withColumns({
        "paid_before": F.lag("month").over(months), "before": F.lag("cents").over(months), "paid_next": F.lead("month").over(months),
        "following": F.add_months("month", 1)})
    both = F.col("paid_before") == F.add_months("month", -1)

    def cents(condition: Column, amount: Column) -> Column:
        return F.when(condition, amount).otherwise(0)

    flows = rows.select(
        "month", F.col("cents").alias("closing"), cents(F.col("paid_before").isNull(), F.col("cents")).alias("new"),
        cents(~both, F.col("cents")).alias("returning"), cents(both & (F.col("cents") > F.col("before")), F.col("cents") - F.col("before")).alias("expansion"),
        cents(both & (F.col("cents") < F.col("before")), F.col("before") - F.col("cents")).alias("contraction"), F.lit(0).alias("lost"))
    gone = rows.where((F.col("following") <= last) & ~F.coalesce(F.col("paid_next") == F.col("following"), F.lit(False))).select(
        F.col("following").alias("month"), F.col("cents").alias("lost"))
    kinds = ("new", "returning", "expansion", "contraction", "lost", "closing")
    sums = flows.unionByName(gone, allowMissingColumns=True).groupBy("month").agg(*[F.sum(k).alias(k) for k in kinds])
    # From here on there is one row for each month.
    spine = sums.agg(F.min("month").alias("first")).where("first is not null").select(
        F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("month"))
    filled = spine.join(sums, "month", "left").fillna(0)
    opening = F.coalesce(F.lag("closing").over(Window.orderBy("month")), F.lit(0))
    return filled.withColumn("opening", opening).select(
        "month", (F.col("opening") / 100).alias("opening_revenue"), (F.col("new") / 100).alias("new_revenue"),
        (F.col("returning") / 100).alias("returning_revenue"), *[(F.col(k) / 100).alias(k) for k in ("expansion", "contraction")],
        (F.col("lost") / 100).alias("lost_revenue"), (F.col("closing") / 100).alias("closing_revenue"))
