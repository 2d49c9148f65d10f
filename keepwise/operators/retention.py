"""Retention decisions: risk drivers, priced actions, the ranked shortlist and what-if grids.

The flow is scores -> ``action_list`` (a risk driver per customer from its
latest features) -> ``price_actions`` (policy cost, success rate, expected
saving and ROI) -> ``rank_interventions`` (rank by ROI per snapshot, flag the
first ``capacity``) -> ``scenario_grid`` and ``capacity_marginal_gain``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions import as_date
from keepwise.operators.ordering import global_row_number, latest_per_key

# Risk drivers in priority order, each with its recommended action; ``action_list`` has the conditions.
DRIVER_RULES = (
    ("payment_issues", "billing_outreach"),
    ("support_pain", "csm_escalation"),
    ("usage_drop", "product_training_session"),
    ("general_engagement_risk", "retention_email_and_checkin"),
)

# Default retention policy: (driver, action name, action cost, success rate).
# The last row also prices a driver that matches no row.
DEFAULT_POLICY = (
    ("payment_issues", "billing_outreach", 8.0, 0.18),
    ("usage_drop", "product_training_call", 25.0, 0.28),
    ("support_pain", "priority_support_callback", 30.0, 0.32),
    ("general_engagement_risk", "csm_checkin_email", 2.0, 0.07),
)

DEFAULT_CAPACITY = 200
# What-if grid: outreach capacities and risk thresholds.
DEFAULT_CAPACITIES = (100, 200, 300, 500)
DEFAULT_THRESHOLDS = (0.6, 0.7, 0.8)

DECISION_COLUMNS = (
    "snapshot_date", "customer_id", "predicted_prob", "monthly_mrr", "mrr_at_risk",
    "primary_risk_driver", "base_recommended_action", "policy_action_name", "action_cost",
    "action_success_rate", "expected_mrr_saved", "roi_score", "priority_rank",
    "selected_for_intervention",
)


def priority_order() -> list[Column]:
    """Shortlist order: ROI descending with NULL last, ties broken by customer id."""
    return [F.col("roi_score").desc_nulls_last(), F.col("customer_id").asc_nulls_last()]


def action_list(scores: DataFrame, training: DataFrame, as_known_then: bool = False) -> DataFrame:
    """Attach each scored customer's features and pick a risk driver and action.

    The features are the customer's newest, or with ``as_known_then`` those of the
    score's own snapshot date.
    """
    features = training.select(
        "customer_id", "snapshot_date", "usage_drop_pct", "failed_invoices_90d", "avg_resolution_hours_30d")
    if as_known_then:
        joined = scores.join(features, ["snapshot_date", "customer_id"], "left")
    else:
        newest = latest_per_key(features, ["customer_id"], ["snapshot_date"]).drop("snapshot_date")
        joined = scores.join(newest, "customer_id", "left")
    conditions = [
        F.col("failed_invoices_90d") >= 2,
        F.col("avg_resolution_hours_30d") > 48,
        F.col("usage_drop_pct") < -0.3,
    ]
    driver = F.lit(DRIVER_RULES[-1][0])
    action = F.lit(DRIVER_RULES[-1][1])
    for cond, (drv, act) in reversed(list(zip(conditions, DRIVER_RULES[:-1]))):
        driver = F.when(cond, F.lit(drv)).otherwise(driver)
        action = F.when(cond, F.lit(act)).otherwise(action)
    return joined.select(
        *[c for c in scores.columns],
        driver.alias("primary_risk_driver"),
        action.alias("recommended_action"),
        (F.col("predicted_prob") * F.col("monthly_mrr")).alias("priority_score"),
    )


def _policy_lookup(policy: Sequence[tuple[str, str, float, float]], index: int) -> Column:
    fallback = F.lit(policy[-1][index])
    out = fallback
    for row in reversed(policy):
        out = F.when(F.col("primary_risk_driver") == F.lit(row[0]), F.lit(row[index])).otherwise(out)
    return out


def price_actions(actions: DataFrame, policy: Sequence[tuple[str, str, float, float]] = DEFAULT_POLICY) -> DataFrame:
    """Price each customer's action under ``policy``.

    The policy is a short literal table, so it is applied as a CASE expression
    rather than joined.  ``expected_mrr_saved = probability * MRR * success
    rate`` and ``roi_score = saved - cost`` (a difference, not a ratio).
    """
    rate = _policy_lookup(policy, 3).cast("double")
    cost = _policy_lookup(policy, 2).cast("double")
    saved = F.col("predicted_prob") * F.col("monthly_mrr") * F.col("action_success_rate")
    return (
        actions.select(
            "snapshot_date", "customer_id", "predicted_prob", "monthly_mrr", "mrr_at_risk",
            "primary_risk_driver",
            F.col("recommended_action").alias("base_recommended_action"),
            _policy_lookup(policy, 1).alias("policy_action_name"),
            cost.alias("action_cost"),
            rate.alias("action_success_rate"),
        )
        .withColumn("expected_mrr_saved", saved)
        .withColumn("roi_score", F.col("expected_mrr_saved") - F.col("action_cost"))
    )


def rank_interventions(priced: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Rank every customer by ROI within its snapshot and flag the first ``capacity``.

    Unselected rows are kept.  Numbering is distributed (see
    ``global_row_number``), so a snapshot with many customers is not sorted in
    one task.
    """
    ranked = global_row_number(priced, priority_order(), partition_by=["snapshot_date"], out="priority_rank")
    return ranked.select(
        *[c for c in DECISION_COLUMNS if c not in ("priority_rank", "selected_for_intervention")],
        "priority_rank",
        (F.col("priority_rank") <= capacity).alias("selected_for_intervention"),
    )


def shortlist(priced: DataFrame, capacity: int = DEFAULT_CAPACITY) -> DataFrame:
    """Only the selected rows of ``rank_interventions``: the first ``capacity`` customers
    of each snapshot with their ``priority_rank``.

    The window is filtered against a literal bound, so Spark keeps a top-k per
    partition before the shuffle and only ``capacity`` rows per partition and
    snapshot move; the ranks equal the full ranking's for these rows.
    """
    w = Window.partitionBy("snapshot_date").orderBy(*priority_order())
    top = priced.withColumn("priority_rank", F.row_number().over(w).cast("long")).where(
        F.col("priority_rank") <= int(capacity))
    return top.select(
        *[c for c in DECISION_COLUMNS if c not in ("priority_rank", "selected_for_intervention")],
        "priority_rank",
        F.lit(True).alias("selected_for_intervention"),
    )


def backtest_outreach(
    scores: DataFrame, training: DataFrame, outcomes: DataFrame, capacity: int = DEFAULT_CAPACITY,
) -> DataFrame:
    """How well each snapshot's outreach would have met the customers who then canceled.

    ``training`` has the features known at every snapshot date, and ``outcomes`` the
    label ``churned_30d`` (0 or 1) of each scored customer; copies count once.
    Returns one row per snapshot; a share of nothing is NULL.
    """
    key = ["snapshot_date", "customer_id"]
    canceled = F.col("churned_30d") == 1
    labels = outcomes.select(*key, "churned_30d").dropDuplicates(key)
    everyone = labels.groupBy("snapshot_date").agg(
        F.count("*").alias("scored_customers"), F.count_if(canceled).alias("canceled_customers"))
    selected = shortlist(price_actions(action_list(scores, training, as_known_then=True)), capacity)
    reached = selected.join(labels, key, "left").groupBy("snapshot_date").agg(
        F.count("*").alias("selected_customers"), F.count_if(canceled).alias("canceled_selected"),
        F.sum("expected_mrr_saved").alias("total_expected_mrr_saved"), F.sum("action_cost").alias("total_action_cost"))
    return everyone.join(reached, "snapshot_date").select(
        "snapshot_date", "scored_customers", "selected_customers", "canceled_customers", "canceled_selected",
        F.try_divide("canceled_selected", "selected_customers").alias("precision"),
        F.try_divide("canceled_selected", "canceled_customers").alias("recall"),
        "total_expected_mrr_saved", "total_action_cost")


def scenario_grid(
    decisions: DataFrame,
    capacities: Iterable[int] = DEFAULT_CAPACITIES,
    thresholds: Iterable[float] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """What-if rollup for every capacity and risk threshold, per snapshot.

    Takes priced actions or decisions (the selection flag is not used).  A
    cell keeps customers with probability >= threshold, takes the first
    ``capacity`` of them in shortlist order and sums risk, saving and cost.
    Ranking per (snapshot, threshold) is filtered against the largest capacity
    as a literal, so Spark applies a per-partition top-k before the shuffle.
    A cell with no eligible customer has no row.
    """
    caps = sorted({int(c) for c in capacities})
    thrs = sorted({float(t) for t in thresholds})
    prob = F.col("predicted_prob")
    eligible = decisions.select(
        "snapshot_date", "customer_id", "mrr_at_risk", "expected_mrr_saved", "action_cost", "roi_score",
        F.explode(F.filter(F.array(*[F.lit(t) for t in thrs]), lambda t: prob >= t)).alias("risk_threshold"),
    )
    w = Window.partitionBy("snapshot_date", "risk_threshold").orderBy(*priority_order())
    top = eligible.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= caps[-1])
    cells = top.withColumn(
        "capacity_limit",
        F.explode(F.filter(F.array(*[F.lit(c).cast("long") for c in caps]), lambda c: F.col("_rank") <= c)),
    )
    agg = cells.groupBy("snapshot_date", "capacity_limit", "risk_threshold").agg(
        F.count(F.lit(1)).alias("selected_customers"),
        F.sum("mrr_at_risk").alias("total_mrr_at_risk_selected"),
        F.sum("expected_mrr_saved").alias("total_expected_mrr_saved"),
        F.sum("action_cost").alias("total_action_cost"),
    )
    net = F.col("total_expected_mrr_saved") - F.col("total_action_cost")
    return agg.select(
        "snapshot_date",
        F.concat(
            F.lit("cap_"), F.col("capacity_limit").cast("string"), F.lit("_thr_"),
            F.replace(F.col("risk_threshold").cast("string"), F.lit("."), F.lit("")),
        ).alias("scenario_id"),
        "capacity_limit",
        "risk_threshold",
        "selected_customers",
        "total_mrr_at_risk_selected",
        "total_expected_mrr_saved",
        "total_action_cost",
        net.alias("net_expected_value"),
        F.try_divide(net, F.col("selected_customers").cast("double")).alias("avg_roi_per_customer"),
    )


def capacity_marginal_gain(scenarios: DataFrame) -> DataFrame:
    """Net value gained by moving from each capacity to every larger one, per snapshot and threshold.

    The pairs are those of the capacities that the scenarios have.
    """
    nets = F.sort_array(F.collect_list(F.struct("capacity_limit", "net_expected_value"))).alias("nets")
    base = scenarios.groupBy("snapshot_date", "risk_threshold").agg(nets).select("*", F.explode("nets").alias("base"))
    larger = F.filter("nets", lambda n: n["capacity_limit"] > F.col("base.capacity_limit"))
    return base.select("snapshot_date", "risk_threshold", "base", F.explode(larger).alias("new")).select(
        "snapshot_date", "risk_threshold",
        F.col("base.capacity_limit").alias("base_capacity"), F.col("new.capacity_limit").alias("new_capacity"),
        (F.col("new.net_expected_value") - F.col("base.net_expected_value")).alias("marginal_net_value"))


def newest_snapshot(
    df: DataFrame, snapshot_dates: Iterable[str | dt.date] | None = None, newest_date: Column | None = None
) -> DataFrame:
    """Rows of the given snapshot dates, or of the newest snapshot when none are given.

    ``newest_date`` may supply the newest date as a cheaper expression (for
    example a scalar subquery over the source table); by default it is the
    maximum of ``df`` itself.
    """
    if snapshot_dates is not None:
        return df.where(F.col("snapshot_date").isin(*[as_date(d) for d in snapshot_dates]))
    if newest_date is None:
        newest_date = df.select(F.max("snapshot_date")).scalar()
    return df.where(F.col("snapshot_date") == newest_date)


def customer_risk(scores: DataFrame, priced: DataFrame, selected: DataFrame,
                  customer_ids: Sequence[str] | None = None) -> DataFrame:
    """Newest score of each requested customer (all when ``customer_ids`` is None) with its
    priced action of that snapshot and whether the shortlists have it; unknown ids give no row."""
    def wanted(df: DataFrame) -> DataFrame:
        return df if customer_ids is None else df.where(F.col("customer_id").isin(*customer_ids))

    key = ["customer_id", "snapshot_date"]
    latest = latest_per_key(wanted(scores), ["customer_id"], ["snapshot_date"])
    action = wanted(priced).select(*key, "primary_risk_driver", "policy_action_name", "expected_mrr_saved", "roi_score")
    flags = wanted(selected).select(*key, "selected_for_intervention")
    return latest.join(action, key, "left").join(flags, key, "left").withColumn(
        "selected_for_intervention", F.coalesce("selected_for_intervention", F.lit(False)))


def top_interventions(decisions: DataFrame, limit: int = 50, snapshot_dates=None,
                      newest_date: Column | None = None) -> DataFrame:
    """Selected customers of the newest snapshot by rank, the first ``limit`` of them."""
    if int(limit) < 1:
        raise ValueError("limit must be at least 1")
    rows = newest_snapshot(decisions, snapshot_dates, newest_date).where(F.col("selected_for_intervention"))
    return rows.orderBy("priority_rank").limit(int(limit)).select(
        "snapshot_date", "customer_id", "predicted_prob", "monthly_mrr", "mrr_at_risk",
        "primary_risk_driver", "policy_action_name", "expected_mrr_saved", "roi_score", "priority_rank",
    )
