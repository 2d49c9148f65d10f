"""Customer activity from daily usage: active customers of any period, and when a customer's usage began to fall."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions import as_date

#: Size of the distinct-count sketches as a power of two: a standard error of 0.8 %, in at most 16 KB for a day and tier.
SKETCH_SIZE = 14

PERIODS = {"day": F.col, "week": lambda day: F.date_trunc("week", day).cast("date"), "month": lambda day: F.trunc(day, "month")}


def daily_activity(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """A sketch of the customers active on each day, per plan tier: ``usage_date, plan_tier, customers``.

    Sketches can be joined, so these rows answer for any period without the usage itself.
    Customers who are not in ``customers`` form a NULL tier.
    """
    tiers = customers.select("customer_id", "plan_tier")
    return usage.join(tiers, "customer_id", "left").groupBy("usage_date", "plan_tier").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def active_customers(activity: DataFrame, periods=tuple(PERIODS)) -> DataFrame:
    """Different customers active in each day, week (from Monday) and month, per tier and for ``all`` tiers together."""
    rows = activity.select("customers", "usage_date", F.explode(F.array("plan_tier", F.lit("all"))).alias("plan_tier"))
    rows = rows.select("customers", "plan_tier", F.explode(F.array(*[
        F.struct(F.lit(name).alias("period"), PERIODS[name]("usage_date").alias("period_start")) for name in periods])).alias("of"))
    return rows.groupBy("of.period", "of.period_start", "plan_tier").agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("active_customers"))


def usage_decline_start(usage: DataFrame, as_of, window_days: int = 180, least_days: int = 14, fall_percent: int = 30) -> DataFrame:
    """Customers whose mean daily usage has fallen by more than ``fall_percent``, and the day on which the fall began.

    A customer's series runs from the first day with usage in the window to ``as_of``; days without
    a row count 0.  The fall begins on the day before which usage exceeds the series' mean the most
    in total (of equal ones the first), with at least ``least_days`` on both sides.

    Between two days with usage this excess only shrinks, so one candidate for each of them is enough
    and idle days need no rows.  Comparisons are in whole numbers.
    """
    day = as_date(as_of)
    recent = usage.where(F.col("usage_date").between(day - dt.timedelta(days=window_days - 1), day))
    customer, in_order = Window.partitionBy("customer_id"), Window.partitionBy("customer_id").orderBy("usage_date")
    end = F.lit(day + dt.timedelta(days=1))
    rows = recent.select(
        "customer_id", F.min("usage_date").over(customer).alias("first"), F.sum("usage_events").over(customer).alias("total"),
        F.sum("usage_events").over(in_order).alias("before"), F.date_add("usage_date", 1).alias("next_day"),
        F.coalesce(F.lead("usage_date").over(in_order), end).alias("next_usage"))
    rows = rows.withColumn("decline_date", F.greatest("next_day", F.date_add("first", least_days))).where(
        F.col("decline_date") <= F.least("next_usage", F.date_sub(end, least_days)))
    rows = rows.withColumns({"days": F.datediff(end, "first"), "days_before": F.datediff("decline_date", "first")})
    excess = F.col("before") * F.col("days") - F.col("days_before") * F.col("total")
    best = rows.groupBy("customer_id").agg(F.max_by(
        F.struct("decline_date", "before", "total", "days", "days_before"), F.struct(excess, -F.col("days_before"))).alias("at")).select("customer_id", "at.*")
    after, days_after = F.col("total") - F.col("before"), F.col("days") - F.col("days_before")
    fallen = 100 * after * F.col("days_before") < (100 - fall_percent) * F.col("before") * days_after
    return best.where(fallen).select("customer_id", "decline_date", (F.col("before") / F.col("days_before")).alias("mean_before"),
                                     (after / days_after).alias("mean_after"))
