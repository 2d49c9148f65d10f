"""Report queries behind the dashboard tiles, and the ad-hoc ``explore`` query.

Each report is a grouped aggregate over a published table with optional
multi-value filters; tiles return at most 500 rows (the shortlist 200).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepwise.functions import as_date
from keepwise.operators.monitoring import BASELINE_MODEL, CHALLENGER_MODEL
from keepwise.operators.retention import newest_snapshot

TILE_LIMIT = 500
HIGH_RISK = 0.7


def _in(df: DataFrame, column: str, values: Iterable | None) -> DataFrame:
    if values is None:
        return df
    vals = list(values)
    if column.endswith("date"):
        vals = [as_date(v) for v in vals]
    return df.where(F.col(column).isin(*vals))


def _with_customer(df: DataFrame, customers: DataFrame | None, needed: bool) -> DataFrame:
    if not needed or customers is None:
        return df
    dims = customers.select("customer_id", "country", "industry", "plan_tier")
    return df.join(dims, "customer_id", "left")


def risk_kpis(scores: DataFrame, high_risk: float = HIGH_RISK, snapshot_dates=None,
              newest_date: Column | None = None) -> DataFrame:
    """High-risk count, total MRR at risk and mean probability of the newest snapshot."""
    rows = newest_snapshot(scores, snapshot_dates, newest_date)
    return rows.agg(
        F.count_if(F.col("predicted_prob") >= high_risk).alias("high_risk_customers"),
        F.sum("mrr_at_risk").alias("total_mrr_at_risk"),
        F.avg("predicted_prob").alias("avg_predicted_prob"),
    )


def risk_trend(scores: DataFrame, snapshot_dates=None) -> DataFrame:
    """Mean probability per snapshot, in date order."""
    rows = _in(scores, "snapshot_date", snapshot_dates)
    return rows.groupBy("snapshot_date").agg(F.avg("predicted_prob").alias("avg_predicted_prob")).orderBy(
        "snapshot_date"
    )


def risk_by_segment(
    scores: DataFrame,
    customers: DataFrame,
    by: str = "plan_tier",
    snapshot_dates=None,
    plan_tiers=None,
    newest_date: Column | None = None,
) -> DataFrame:
    """MRR at risk by plan tier (or country), largest first; customers without a dimension row form NULL."""
    if by not in ("plan_tier", "country"):
        raise ValueError("by must be plan_tier or country")
    rows = _with_customer(newest_snapshot(scores, snapshot_dates, newest_date), customers, True)
    rows = _in(rows, "plan_tier", plan_tiers)
    return (
        rows.groupBy(by)
        .agg(F.sum("mrr_at_risk").alias("total_mrr_at_risk"))
        .orderBy(F.col("total_mrr_at_risk").desc_nulls_last(), F.col(by).asc_nulls_last())
        .limit(TILE_LIMIT)
    )


def champion_summary(champion: DataFrame) -> DataFrame:
    """Champion name with baseline and challenger AUC (maxima over the champion table)."""
    return champion.agg(
        F.max("champion_model_name").alias("champion_model_name"),
        F.max("baseline_auc").alias("baseline_auc"),
        F.max("challenger_auc").alias("challenger_auc"),
    )


def _selected(decisions: DataFrame, customers: DataFrame | None, snapshot_dates, plan_tiers,
              newest_date: Column | None = None) -> DataFrame:
    rows = newest_snapshot(decisions, snapshot_dates, newest_date).where(F.col("selected_for_intervention"))
    if plan_tiers is not None:
        rows = _in(_with_customer(rows, customers, True), "plan_tier", plan_tiers)
    return rows


def cohort_kpis(decisions: DataFrame, customers: DataFrame | None = None, snapshot_dates=None,
                plan_tiers=None, newest_date: Column | None = None) -> DataFrame:
    """Size, expected saving and MRR at risk of the selected outreach cohort."""
    rows = _selected(decisions, customers, snapshot_dates, plan_tiers, newest_date)
    return rows.agg(
        F.count(F.lit(1)).alias("selected_customers"),
        F.sum("expected_mrr_saved").alias("total_expected_mrr_saved"),
        F.sum("mrr_at_risk").alias("total_mrr_at_risk"),
    )


def intervention_shortlist(decisions: DataFrame, customers: DataFrame, snapshot_dates=None, plan_tiers=None,
                           drivers=None, newest_date: Column | None = None) -> DataFrame:
    """Selected customers by rank with their plan tier."""
    rows = _with_customer(newest_snapshot(decisions, snapshot_dates, newest_date).where(F.col("selected_for_intervention")),
                          customers, True)
    rows = _in(_in(rows, "plan_tier", plan_tiers), "primary_risk_driver", drivers)
    return rows.orderBy("snapshot_date", "priority_rank").select(
        "customer_id", "predicted_prob", "monthly_mrr", "mrr_at_risk", "primary_risk_driver",
        "policy_action_name", "roi_score", "expected_mrr_saved", "plan_tier", "priority_rank",
    )


def cohort_mix(decisions: DataFrame, customers: DataFrame | None = None, by: str = "primary_risk_driver",
               snapshot_dates=None, plan_tiers=None, newest_date: Column | None = None) -> DataFrame:
    """Selected customers counted by risk driver (or policy action), largest group first."""
    if by not in ("primary_risk_driver", "policy_action_name"):
        raise ValueError("by must be primary_risk_driver or policy_action_name")
    rows = _selected(decisions, customers, snapshot_dates, plan_tiers, newest_date)
    return (
        rows.groupBy(by)
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.col("customers").desc(), F.col(by).asc_nulls_last())
    )


def auc_history(log: DataFrame, models: Sequence[str] | None = None,
                baseline: str = BASELINE_MODEL, challenger: str = CHALLENGER_MODEL) -> DataFrame:
    """Maximum AUC per logged run time, one column per model, run times ascending."""
    names = [m for m in (baseline, challenger) if models is None or m in models]
    rows = log.where(F.col("model_name").isin(*names))

    def best(name: str) -> Column:
        return F.max(F.when(F.col("model_name") == name, F.col("auc")))

    return (
        rows.groupBy("run_ts")
        .agg(best(baseline).alias("baseline_auc"), best(challenger).alias("challenger_auc"))
        .orderBy("run_ts")
    )


def top_decile_trend(top_decile: DataFrame) -> DataFrame:
    """Maximum top-decile precision and recall per snapshot, ascending."""
    return (
        top_decile.groupBy("snapshot_date")
        .agg(F.max("precision_at_10").alias("precision_at_10"), F.max("recall_at_10").alias("recall_at_10"))
        .orderBy("snapshot_date")
    )


def deciles_text(deciles: Column) -> Column:
    """Decile boundaries written with exactly four decimals, joined by ', '."""
    return F.array_join(F.transform(deciles, lambda x: F.format_string("%.4f", x)), ", ")


def drift_trend(distribution: DataFrame) -> DataFrame:
    """Score mean, spread, count and decile text per snapshot for the drift tile."""
    return (
        distribution.groupBy("snapshot_date")
        .agg(
            F.max("avg_prob").alias("avg_prob"),
            F.max("std_prob").alias("std_prob"),
            F.max("scored_customers").alias("scored_customers"),
            F.max(deciles_text(F.col("prob_deciles"))).alias("deciles_text"),
        )
        .orderBy("snapshot_date")
    )


def _scenario_filters(df: DataFrame, snapshot_dates=None, thresholds=None, capacities=None) -> DataFrame:
    df = _in(df, "snapshot_date", snapshot_dates)
    if thresholds is not None:
        df = df.where(F.col("risk_threshold").isin(*[float(t) for t in thresholds]))
    if capacities is not None:
        cap_col = "capacity_limit" if "capacity_limit" in df.columns else "new_capacity"
        df = df.where(F.col(cap_col).isin(*[int(c) for c in capacities]))
    return df


def scenario_ranking(scenarios: DataFrame, by: str = "net", snapshot_dates=None, thresholds=None,
                     capacities=None) -> DataFrame:
    """Scenarios by net value (``by='net'``) or by expected saving (``by='saving'``), descending."""
    rows = _scenario_filters(scenarios, snapshot_dates, thresholds, capacities)
    agg = rows.groupBy("scenario_id").agg(
        F.sum("net_expected_value").alias("net_expected_value"),
        F.sum("total_expected_mrr_saved").alias("total_expected_mrr_saved"),
        F.sum("total_action_cost").alias("total_action_cost"),
    )
    key = {"net": "net_expected_value", "saving": "total_expected_mrr_saved"}[by]
    return agg.orderBy(F.col(key).desc_nulls_last(), "scenario_id").limit(TILE_LIMIT)


def scenario_detail(scenarios: DataFrame, snapshot_dates=None, thresholds=None, capacities=None) -> DataFrame:
    """Per scenario id, capacity and threshold: summed customers, saving, cost and net value."""
    rows = _scenario_filters(scenarios, snapshot_dates, thresholds, capacities)
    return (
        rows.groupBy("scenario_id", "capacity_limit", "risk_threshold")
        .agg(
            F.sum("selected_customers").alias("selected_customers"),
            F.sum("total_expected_mrr_saved").alias("total_expected_mrr_saved"),
            F.sum("total_action_cost").alias("total_action_cost"),
            F.sum("net_expected_value").alias("net_expected_value"),
        )
        .orderBy(F.col("net_expected_value").desc_nulls_last(), "scenario_id")
        .limit(TILE_LIMIT)
    )


def marginal_gain_report(gains: DataFrame, snapshot_dates=None, thresholds=None) -> DataFrame:
    """Marginal net value summed over snapshots per capacity pair and threshold, descending."""
    rows = _scenario_filters(gains, snapshot_dates, thresholds)
    return (
        rows.groupBy("base_capacity", "new_capacity", "risk_threshold")
        .agg(F.sum("marginal_net_value").alias("marginal_net_value"))
        .orderBy(F.col("marginal_net_value").desc_nulls_last(), "base_capacity", "new_capacity", "risk_threshold")
        .limit(TILE_LIMIT)
    )


# Measures offered by ``explore`` for each published fact table: name -> aggregate.
EXPLORE_MEASURES: Mapping[str, Mapping[str, Callable[[], Column]]] = {
    "scores": {
        "count": lambda: F.count(F.lit(1)),
        "high_risk_count": lambda: F.count_if(F.col("predicted_prob") >= HIGH_RISK),
        "total_mrr_at_risk": lambda: F.sum("mrr_at_risk"),
        "avg_predicted_prob": lambda: F.avg("predicted_prob"),
    },
    "decisions": {
        "count": lambda: F.count(F.lit(1)),
        "selected_count": lambda: F.count_if(F.col("selected_for_intervention")),
        "total_expected_mrr_saved": lambda: F.sum("expected_mrr_saved"),
        "total_mrr_at_risk": lambda: F.sum("mrr_at_risk"),
        "avg_roi_score": lambda: F.avg("roi_score"),
    },
    "scenarios": {
        "total_selected_customers": lambda: F.sum("selected_customers"),
        "total_net_expected_value": lambda: F.sum("net_expected_value"),
        "total_expected_mrr_saved": lambda: F.sum("total_expected_mrr_saved"),
        "total_action_cost": lambda: F.sum("total_action_cost"),
    },
    "marginal_gain": {"total_marginal_net_value": lambda: F.sum("marginal_net_value")},
    "champion": {
        "champion_model_name": lambda: F.max("champion_model_name"),
        "baseline_auc": lambda: F.max("baseline_auc"),
        "challenger_auc": lambda: F.max("challenger_auc"),
    },
    "metrics_log": {"max_auc": lambda: F.max("auc"), "max_log_loss": lambda: F.max("log_loss")},
    "top_decile": {"max_precision_at_10": lambda: F.max("precision_at_10"), "max_recall_at_10": lambda: F.max("recall_at_10")},
    "score_distribution": {
        "max_avg_prob": lambda: F.max("avg_prob"),
        "max_std_prob": lambda: F.max("std_prob"),
        "max_scored_customers": lambda: F.max("scored_customers"),
    },
}
CUSTOMER_FIELDS = ("country", "industry", "plan_tier")


def explore(
    fact: DataFrame,
    kind: str,
    dimensions: Sequence[str],
    measures: Sequence[str],
    filters: Mapping[str, Iterable] | None = None,
    sort: Sequence[tuple[str, bool]] | None = None,
    limit: int | None = None,
    customers: DataFrame | None = None,
) -> DataFrame:
    """Ad-hoc grouped query over a published table.

    ``kind`` names the fact table's measure set (see ``EXPLORE_MEASURES``).
    Customer fields (country, industry, plan tier) left-join the customer
    dimension only when a dimension or filter uses them.  ``filters`` maps a
    column to allowed values; ``sort`` is a list of (column, descending); all
    groups are returned unless ``limit`` is given.
    """
    available = EXPLORE_MEASURES[kind]
    unknown = [m for m in measures if m not in available]
    if unknown:
        raise ValueError(f"unknown measures for {kind}: {unknown}")
    filters = dict(filters or {})
    uses_customer = any(c in CUSTOMER_FIELDS for c in [*dimensions, *filters])
    rows = _with_customer(fact, customers, uses_customer)
    for column, values in filters.items():
        rows = _in(rows, column, values)
    out = rows.groupBy(*dimensions).agg(*[available[m]().alias(m) for m in measures])
    order = [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_first() for c, desc in (sort or [])]
    order += [F.col(d).asc_nulls_first() for d in dimensions]
    out = out.orderBy(*order) if order else out
    return out if limit is None else out.limit(int(limit))
