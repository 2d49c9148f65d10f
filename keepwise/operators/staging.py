"""Staging: clean subscriber rows and the subscription, customer and plan tables.

The subscriber export is one row per customer with no history.  Cleaning keeps
seven columns, trims ids and labels, and turns unparseable charges into NULL.
``subscriptions`` then picks one row per customer id, and every later table
is built from that choice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions import as_date, canceled, lower_trim, stable_hash, strip_ws, utc_midnight
from keepwise.operators.ordering import latest_per_key

# Plan tiers and their rank in the plan dimension; any other tier ranks 0.
PLAN_RANKS = {"basic": 1, "pro": 2, "enterprise": 3}


def clean_subscribers(landing: DataFrame) -> DataFrame:
    """Project the export onto seven typed columns; drops no rows.

    ``SeniorCitizen`` and ``tenure`` are cast strictly to integers, so text
    that is not a whole number fails the run instead of passing as NULL.
    ``MonthlyCharges`` that does not parse as a finite number becomes NULL.
    """
    charges = strip_ws("MonthlyCharges").try_cast("double")
    return landing.select(
        strip_ws("customerID").alias("customer_id"),
        strip_ws("SeniorCitizen").cast("long").alias("senior_citizen"),
        strip_ws("tenure").cast("long").alias("tenure"),
        F.when(F.isnan(charges) | (F.abs(charges) == float("inf")), F.lit(None).cast("double"))
        .otherwise(charges)
        .alias("monthly_mrr"),
        F.col("Contract").alias("contract"),
        F.col("InternetService").alias("internet_service"),
        lower_trim("Churn").alias("cancel_label"),
    )


def chosen_subscribers(clean: DataFrame) -> DataFrame:
    """One staged row per customer id: greatest tenure, then greatest charges (NULL lowest).

    Rows without an id (NULL or empty after trimming) are left out.
    """
    keyed = clean.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    return latest_per_key(keyed, ["customer_id"], [F.col("tenure"), F.col("monthly_mrr")])


def subscriptions(clean: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One subscription per customer, derived from the chosen subscriber row.

    ``start_date`` is ``as_of`` minus tenure calendar months (a day past the
    month's end becomes its last day); canceled subscribers cancel tenure months
    after the start, in a second month step.
    """
    as_of = as_date(as_of)
    chosen = chosen_subscribers(clean)
    is_canceled = canceled("cancel_label")
    start = F.add_months(F.lit(as_of), -F.col("tenure").cast("int"))
    return chosen.select(
        F.concat(F.lit("S"), F.format_string("%08d", stable_hash(F.concat("customer_id", F.lit(":sub"))))).alias(
            "subscription_id"
        ),
        "customer_id",
        F.when(is_canceled, "canceled").otherwise("active").alias("status"),
        "monthly_mrr",
        start.alias("start_date"),
        F.when(is_canceled, F.add_months(start, F.col("tenure").cast("int"))).alias("cancel_date"),
    )


def subscription_snapshot(subs: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Every subscription stamped with ``snapshot_date``; one snapshot per run, no day spine."""
    return subs.select(
        "customer_id", "status", "monthly_mrr", "start_date", "cancel_date",
        F.lit(as_date(as_of)).alias("snapshot_date"),
    )


def customer_dimension(clean: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Customer dimension: creation time, fixed country and industry, size and plan tier."""
    as_of = as_date(as_of)
    chosen = chosen_subscribers(clean)
    contract = F.lower(F.col("contract"))
    return chosen.select(
        "customer_id",
        utc_midnight(F.add_months(F.lit(as_of), -F.col("tenure").cast("int"))).alias("created_at"),
        F.lit("US").alias("country"),
        F.lit("Telecom").alias("industry"),
        F.when(F.col("senior_citizen") == 1, F.lit(50)).otherwise(F.lit(100)).cast("long").alias("company_size"),
        F.when(contract.contains("two year"), "enterprise")
        .when(contract.contains("one year"), "pro")
        .otherwise("basic")
        .alias("plan_tier"),
    )


def plan_dimension(customers: DataFrame) -> DataFrame:
    """Distinct plan tiers in use with their rank."""
    rank = F.lit(0)
    for tier, r in PLAN_RANKS.items():
        rank = F.when(F.col("plan_tier") == tier, F.lit(r)).otherwise(rank)
    return customers.select("plan_tier").distinct().select("plan_tier", rank.cast("long").alias("plan_rank"))


def retention_curve(clean: DataFrame) -> DataFrame:
    """How the share of customers kept falls with tenure, per plan tier.

    Active customers count up to their present tenure only.  Customers without a
    tenure are left out.
    """
    tiers = customer_dimension(clean, dt.date(2000, 1, 1)).select("customer_id", "plan_tier")
    ended = chosen_subscribers(clean).select("customer_id", "tenure", canceled("cancel_label").alias("ended"))
    months = (ended.where("tenure is not null").join(tiers, "customer_id").groupBy("plan_tier", F.col("tenure").alias("tenure_months"))
              .agg(F.count("*").alias("customers"), F.count_if("ended").alias("canceled")))
    later = Window.partitionBy("plan_tier").orderBy(F.desc("tenure_months"))
    earlier = Window.partitionBy("plan_tier").orderBy("tenure_months")
    rates = months.withColumn("at_risk", F.sum("customers").over(later)).withColumn(
        "cancel_rate", F.col("canceled") / F.col("at_risk"))
    kept = F.aggregate(F.collect_list("cancel_rate").over(earlier), F.lit(1.0), lambda share, rate: share * (1 - rate))
    return rates.select("plan_tier", "tenure_months", "at_risk", "canceled", "cancel_rate", kept.alias("kept_share"))


def judge_subscribers(landing: DataFrame) -> DataFrame:
    """Export rows with the reason why a refresh cannot take them; NULL for accepted rows.

    The first of these applies: ``missing_id``; ``bad_number`` (tenure or
    SeniorCitizen is no whole number, or MonthlyCharges no decimal number);
    ``superseded`` by the accepted row of the same id, the one with the greatest
    tenure and then the greatest charge.  Adds ``customer_id, tenure_months,
    monthly_mrr`` as read.
    """
    whole, decimal = r"^[0-9]+$", r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"

    def number(column: str, pattern: str, kind: str) -> Column:
        return F.when(strip_ws(column).rlike(pattern), strip_ws(column).try_cast(kind))

    read = landing.withColumns({
        "customer_id": F.nullif(strip_ws("customerID"), F.lit("")),
        "tenure_months": number("tenure", whole, "long"),
        "monthly_mrr": number("MonthlyCharges", decimal, "double"),
    })
    bad = F.col("tenure_months").isNull() | F.col("monthly_mrr").isNull() | number("SeniorCitizen", whole, "long").isNull()
    reason = F.when(F.col("customer_id").isNull(), "missing_id").when(bad, "bad_number")
    judged = read.withColumn("reason", reason)
    best_first = Window.partitionBy("customer_id").orderBy(F.desc("tenure_months"), F.desc("monthly_mrr"))
    ranked = judged.where("reason is null").withColumn("reason", F.when(F.row_number().over(best_first) > 1, "superseded"))
    return ranked.union(judged.where("reason is not null"))
