"""Customer health features and the labelled training set.

Four features describe a customer at a snapshot date D:

* ``monthly_mrr`` from the subscription;
* ``usage_drop_pct``: usage over D-30..D (31 days) against D-60..D-31 (30 days),
  as a relative change, NULL without a comparable earlier period;
* ``failed_invoices_90d``: failed invoices in D's calendar month and the three before;
* ``avg_resolution_hours_30d``: the unweighted mean of the monthly mean
  resolution time over D's calendar month and the one before.

Every builder takes a list of snapshot dates and computes all of them in one
pass: each activity row is attached to the snapshot dates whose window holds
it (a filter over a literal array of dates, not a join), then one aggregate
keyed by (snapshot_date, customer_id) produces every snapshot.  Activity dated
after a snapshot never reaches it, so backfills cannot see the future.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions import as_date, canceled, clean_text, date_literal_array, month_start, utc_date
from keepwise.operators.marts import end_of_day, usage_daily
from keepwise.operators.staging import chosen_subscribers

DateLike = str | dt.date
MIN_TENURE_DAYS = 14


def _dates(dates: DateLike | Iterable[DateLike]) -> list[dt.date]:
    if isinstance(dates, (str, dt.date)):
        return [as_date(dates)]
    out = sorted({as_date(d) for d in dates})
    if not out:
        raise ValueError("at least one snapshot date is needed")
    return out


def attach_snapshots(
    df: DataFrame, day: Column, dates: list[dt.date], window_start: Callable[[Column], Column]
) -> DataFrame:
    """One copy of each row per snapshot date D with ``window_start(D) <= day <= D``."""
    matches = F.filter(date_literal_array(dates), lambda d: (day <= d) & (day >= window_start(d)))
    return df.withColumn("snapshot_date", F.explode(matches))


def _usage_window_start(d: Column) -> Column:
    return F.date_sub(d, 60)


def _billing_window_start(d: Column) -> Column:
    return F.add_months(F.trunc(d, "month"), -3)


def _support_window_start(d: Column) -> Column:
    return F.add_months(F.trunc(d, "month"), -1)


def usage_trend_at(
    events: DataFrame | None, dates: DateLike | Iterable[DateLike], daily: DataFrame | None = None
) -> DataFrame:
    """Usage totals and relative change per (snapshot_date, customer_id).

    Takes raw ``events``, or ``daily`` usage rows (customer_id, usage_date,
    usage_events) when the daily mart already exists.
    """
    ds = _dates(dates)
    if daily is None:
        daily = usage_daily(events, ds[-1], since=ds[0] - dt.timedelta(days=60))
    else:
        daily = daily.where(F.col("usage_date").between(F.lit(ds[0] - dt.timedelta(days=60)), F.lit(ds[-1])))
    tagged = attach_snapshots(daily, F.col("usage_date"), ds, _usage_window_start)
    recent = F.col("usage_date") >= F.date_sub("snapshot_date", 30)
    agg = tagged.groupBy("snapshot_date", "customer_id").agg(
        F.sum(F.when(recent, F.col("usage_events"))).alias("usage_30d"),
        F.sum(F.when(~recent, F.col("usage_events"))).alias("usage_prev_30d"),
    )
    change = F.try_divide(
        (F.col("usage_30d") - F.col("usage_prev_30d")).cast("double"),
        F.nullif(F.col("usage_prev_30d"), F.lit(0)).cast("double"),
    )
    return agg.withColumn("usage_drop_pct", change)


def recent_failed_invoices_at(invoices: DataFrame, dates: DateLike | Iterable[DateLike]) -> DataFrame:
    """Failed invoices per (snapshot_date, customer_id) over the snapshot's month and the three before."""
    ds = _dates(dates)
    rows = invoices.where(
        (F.col("invoice_date") <= F.lit(ds[-1]))
        & (F.col("invoice_date") >= F.lit(_month_floor(ds[0], 3)))
    )
    tagged = attach_snapshots(rows, F.col("invoice_date"), ds, _billing_window_start)
    return tagged.groupBy("snapshot_date", "customer_id").agg(
        F.count_if(clean_text("status") == "failed").alias("failed_invoices_90d")
    )


def recent_resolution_hours_at(tickets: DataFrame, dates: DateLike | Iterable[DateLike]) -> DataFrame:
    """Unweighted mean of monthly mean resolution hours over the snapshot's month and the one before."""
    ds = _dates(dates)
    lower = _month_floor(ds[0], 1)
    rows = tickets.where(
        (F.col("created_at") < end_of_day(ds[-1]))
        & (F.col("created_at") >= end_of_day(lower - dt.timedelta(days=1)))
    ).withColumn("_day", utc_date("created_at"))
    tagged = attach_snapshots(rows, F.col("_day"), ds, _support_window_start)
    monthly = tagged.groupBy("snapshot_date", "customer_id", month_start("_day").alias("_month")).agg(
        F.avg("resolution_hours").alias("_hours")
    )
    return monthly.groupBy("snapshot_date", "customer_id").agg(F.avg("_hours").alias("avg_resolution_hours_30d"))


def _month_floor(d: dt.date, months_back: int) -> dt.date:
    y, m = d.year, d.month - months_back
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, m, 1)


def subscriptions_at(clean: DataFrame, dates: DateLike | Iterable[DateLike]) -> DataFrame:
    """Subscriptions as of every snapshot date, keyed by (snapshot_date, customer_id)."""
    ds = _dates(dates)
    chosen = chosen_subscribers(clean).withColumn("snapshot_date", F.explode(date_literal_array(ds)))
    is_canceled = canceled("cancel_label")
    start = F.add_months(F.col("snapshot_date"), -F.col("tenure").cast("int"))
    return chosen.select(
        "snapshot_date",
        "customer_id",
        F.when(is_canceled, "canceled").otherwise("active").alias("status"),
        "monthly_mrr",
        start.alias("start_date"),
        F.when(is_canceled, F.add_months(start, F.col("tenure").cast("int"))).alias("cancel_date"),
    )


def health_features(
    clean: DataFrame,
    events: DataFrame | None,
    invoices: DataFrame,
    tickets: DataFrame,
    dates: DateLike | Iterable[DateLike],
    daily_usage: DataFrame | None = None,
) -> DataFrame:
    """Health rows per subscription and snapshot date, with subscription status and start date.

    Features are matched on the exact customer id; activity of customers
    without a subscription is ignored.  Missing failures and resolution hours
    are 0; a missing usage change stays NULL.  ``daily_usage`` may replace
    ``events`` with an existing daily usage mart.
    """
    ds = _dates(dates)
    keys = ["snapshot_date", "customer_id"]
    subs = subscriptions_at(clean, ds)
    usage = usage_trend_at(events, ds, daily=daily_usage).select(*keys, "usage_drop_pct")
    failed = recent_failed_invoices_at(invoices, ds)
    hours = recent_resolution_hours_at(tickets, ds)
    return (
        subs.join(usage, keys, "left")
        .join(failed, keys, "left")
        .join(hours, keys, "left")
        .select(
            "customer_id",
            "snapshot_date",
            "monthly_mrr",
            "usage_drop_pct",
            F.coalesce("failed_invoices_90d", F.lit(0)).cast("long").alias("failed_invoices_90d"),
            F.coalesce("avg_resolution_hours_30d", F.lit(0.0)).cast("double").alias("avg_resolution_hours_30d"),
            "status",
            "start_date",
        )
    )


HEALTH_COLUMNS = (
    "customer_id", "snapshot_date", "monthly_mrr", "usage_drop_pct", "failed_invoices_90d",
    "avg_resolution_hours_30d",
)
FEATURES = ("monthly_mrr", "usage_drop_pct", "failed_invoices_90d", "avg_resolution_hours_30d")


def health_snapshot(
    clean: DataFrame, events: DataFrame, invoices: DataFrame, tickets: DataFrame, as_of: DateLike
) -> DataFrame:
    """The four health features of every subscriber as of ``as_of``."""
    return health_features(clean, events, invoices, tickets, [as_of]).select(*HEALTH_COLUMNS)


def training_set(health: DataFrame, min_tenure_days: int = MIN_TENURE_DAYS) -> DataFrame:
    """Labelled rows for model fitting from ``health_features`` output.

    The label ``churned_30d`` is 1 for canceled subscriptions, else 0.  Rows
    whose subscription started fewer than ``min_tenure_days`` before the
    snapshot are dropped, and a NULL usage change becomes 0.
    """
    return health.where(F.datediff("snapshot_date", "start_date") >= min_tenure_days).select(
        "snapshot_date",
        "customer_id",
        "monthly_mrr",
        F.coalesce("usage_drop_pct", F.lit(0.0)).alias("usage_drop_pct"),
        "failed_invoices_90d",
        "avg_resolution_hours_30d",
        F.when(F.col("status") == "canceled", F.lit(1)).otherwise(F.lit(0)).cast("long").alias("churned_30d"),
    )


def usage_trend(events: DataFrame, as_of: DateLike) -> DataFrame:
    """Usage in the last 31 days against the 30 days before, per customer."""
    return usage_trend_at(events, [as_of]).select("customer_id", "usage_30d", "usage_prev_30d", "usage_drop_pct")


def recent_failed_invoices(invoices: DataFrame, as_of: DateLike) -> DataFrame:
    return recent_failed_invoices_at(invoices, [as_of]).select("customer_id", "failed_invoices_90d")


def recent_resolution_hours(tickets: DataFrame, as_of: DateLike) -> DataFrame:
    return recent_resolution_hours_at(tickets, [as_of]).select("customer_id", "avg_resolution_hours_30d")
