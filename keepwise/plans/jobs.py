"""Batch jobs that publish tables: snapshots, backfills, monitoring, model training,
metrics logging and the daily and weekly refreshes.

Each job writes into a ``Warehouse`` (a root folder with five layers).
Snapshot tables are partitioned by ``snapshot_date`` and written with dynamic
partition overwrite, so a rerun for one date replaces only that date.  The
metrics log is append-only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.functions import as_date, timestamp_literal
from keepwise.operators import (
    evaluations,
    features,
    marts,
    models,
    monitoring,
    quality,
    retention,
    scoring,
    staging,
    table_history,
)
from keepwise.plans.context import (
    DEFAULT_BACKFILL_DATES,
    DEFAULT_RUN_TS,
    DEFAULT_SELECTION_TS,
    RetentionInputs,
)
from keepwise.sources.tables import load_landing_csv
from keepwise.sources.warehouse import Warehouse, append_model_metrics

BASELINE_MODEL_PATH = ("ml", "baseline_model")
CHALLENGER_MODEL_PATH = ("ml", "challenger_model")

# Declared column tests of the staged tables: (table, column).
NOT_NULL_TESTS = (
    ("clean_subscribers", "customer_id"),
    ("subscriptions", "customer_id"),
    ("customer_dimension", "customer_id"),
    ("usage_daily", "customer_id"),
    ("billing_monthly", "customer_id"),
    ("support_monthly", "customer_id"),
    ("health_snapshot", "customer_id"),
    ("subscription_snapshot", "monthly_mrr"),
    ("training_set", "churned_30d"),
)
UNIQUE_TESTS = (
    ("clean_subscribers", "customer_id"),
    ("subscriptions", "customer_id"),
    ("customer_dimension", "customer_id"),
)


def publish_landing(csv_path: str, wh: Warehouse) -> DataFrame:
    """Load a subscriber export CSV and replace the raw landing table with it.

    The table is written as ``raw/subscriber_landing`` under the warehouse
    root, so ``RetentionInputs(spark, <root>/raw)`` reads it like any raw table.
    """
    landing = load_landing_csv(wh.spark, csv_path)
    landing.write.mode("overwrite").parquet(wh.path("raw", "subscriber_landing.parquet"))
    return wh.spark.read.parquet(wh.path("raw", "subscriber_landing.parquet"))


def _snapshot_rows(df: DataFrame, dates: Iterable[dt.date]) -> DataFrame:
    return df.where(F.col("snapshot_date").isin(*[as_date(d) for d in dates]))


def publish_subscription_snapshot(inputs: RetentionInputs, wh: Warehouse) -> DataFrame:
    """Write the subscription snapshot of ``as_of``, replacing only that date's partition."""
    snap = staging.subscription_snapshot(inputs.subscriptions, inputs.as_of)
    out = wh.publish(snap, "mart", "subscription_days", partition_by="snapshot_date", values=[inputs.as_of])
    return _snapshot_rows(out, [inputs.as_of]).select(*snap.columns)


def health_backfill(inputs: RetentionInputs, wh: Warehouse, dates: Iterable = DEFAULT_BACKFILL_DATES) -> DataFrame:
    """Rebuild health snapshots for past dates in one pass; only those dates' partitions change.

    Each date sees only activity dated on or before it, and subscriptions are
    derived as of that date.
    """
    ds = sorted({as_date(d) for d in dates})
    health = features.health_features(inputs.clean, inputs.events, inputs.invoices, inputs.tickets, ds)
    out = wh.publish(health.select(*features.HEALTH_COLUMNS), "mart", "customer_health",
                     partition_by="snapshot_date", values=ds)
    return _snapshot_rows(out, ds).select(*features.HEALTH_COLUMNS)


def publish_snapshot_history(snapshots: DataFrame, wh: Warehouse) -> DataFrame:
    """Bring the stored history up to date with ``snapshots``, and return it.

    The first run folds all of them.  Later ones add each later snapshot, one after the other, and rewrite
    only the intervals that ended on the newest date; all others are stored by the date on which they ended.
    """
    name = ("mart", "snapshot_history")
    if not wh.exists(*name):
        wh.publish(table_history.snapshot_history(snapshots), *name, partition_by="valid_to")
        return wh.read(*name).select(*table_history.HISTORY_COLUMNS)
    newest = wh.read(*name).agg(F.max("valid_to")).first()[0]
    later = snapshots.where(F.col("snapshot_date") > F.lit(newest)) if newest else snapshots
    for day in sorted(row.snapshot_date for row in later.select("snapshot_date").distinct().collect()):
        ending = wh.read(*name).where(F.col("valid_to") == F.lit(newest)).select(*table_history.HISTORY_COLUMNS)
        extended = table_history.extend_history(ending, snapshots.where(F.col("snapshot_date") == F.lit(day)))
        wh.publish(extended, *name, partition_by="valid_to", values=[newest] if newest else [])
        newest = day
    return wh.read(*name).select(*table_history.HISTORY_COLUMNS)


def staged_tables(inputs: RetentionInputs) -> dict[str, DataFrame]:
    return {
        "clean_subscribers": inputs.clean,
        "subscriptions": inputs.subscriptions,
        "customer_dimension": inputs.customers,
        "subscription_snapshot": staging.subscription_snapshot(inputs.subscriptions, inputs.as_of),
        "usage_daily": inputs.daily_usage,
        "billing_monthly": marts.billing_monthly(inputs.invoices, inputs.as_of),
        "support_monthly": marts.support_monthly(inputs.tickets, inputs.as_of),
        "health_snapshot": inputs.health,
        "training_set": inputs.training,
    }


def staging_quality_gate(inputs: RetentionInputs) -> DataFrame:
    """Results of every declared not-null and unique test on the staged tables."""
    return quality.column_tests(staged_tables(inputs), NOT_NULL_TESTS, UNIQUE_TESTS)


def daily_model_monitoring(
    inputs: RetentionInputs,
    wh: Warehouse,
    scores: DataFrame | None = None,
    log: DataFrame | None = None,
    run_ts=DEFAULT_SELECTION_TS,
) -> DataFrame:
    """Write score statistics, the score distribution and top-decile quality for ``as_of``
    (replacing that date only) and replace the champion table; return the day's summary row."""
    as_of = inputs.as_of
    scores = inputs.scores_as_of if scores is None else scoring.scores_at(scores, as_of)
    log = inputs.metrics_log if log is None else log
    stats = wh.publish(monitoring.score_stats_by_day(scores), "monitoring", "score_stats",
                       partition_by="snapshot_date", values=[inputs.as_of])
    wh.publish(monitoring.score_distribution(scores, as_of), "monitoring", "score_deciles",
               partition_by="snapshot_date", values=[inputs.as_of])
    top = wh.publish(monitoring.top_decile_quality(scores, inputs.training, as_of), "monitoring",
                     "top_decile_quality", partition_by="snapshot_date", values=[inputs.as_of])
    champion = wh.publish(monitoring.pick_champion(log, run_ts), "monitoring", "champion")
    day = F.lit(as_of)
    parts = [
        stats.where(F.col("snapshot_date") == day).select("scored_customers", "avg_score", "std_score"),
        top.where(F.col("snapshot_date") == day).select("precision_at_10", "recall_at_10"),
        champion.select("champion_model_name"),
    ]
    # Each part has at most one row: stack them and read every column with one aggregate.
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return stacked.agg(
        *[F.max(c).alias(c) for c in ("scored_customers", "avg_score", "std_score", "precision_at_10",
                                      "recall_at_10", "champion_model_name")]
    ).select(day.alias("snapshot_date"), "*")


def log_model_evaluations(documents: DataFrame, wh: Warehouse) -> DataFrame:
    """Append one metrics-log row per evaluation document; the log is created when absent."""
    append_model_metrics(evaluations.metrics_log_rows(documents), wh.metrics_log_path())
    return wh.read_metrics_log()


def train_and_save_baseline(inputs: RetentionInputs, wh: Warehouse):
    model = models.train_baseline(inputs.training, wh.path(*BASELINE_MODEL_PATH))
    return model, models.coefficient_table(model)


def publish_retention(inputs: RetentionInputs, wh: Warehouse, scores: DataFrame, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Write action list, decisions, scenarios, marginal gains and quality results for ``as_of``."""
    day_scores = scoring.scores_at(scores, inputs.as_of)
    actions = wh.publish(retention.action_list(day_scores, inputs.training), "mart", "outreach_actions",
                         partition_by="snapshot_date", values=[inputs.as_of])
    decisions = wh.publish(retention.rank_interventions(retention.price_actions(_snapshot_rows(actions, [inputs.as_of]))),
                           "mart", "outreach_decisions", partition_by="snapshot_date", values=[inputs.as_of])
    decisions = _snapshot_rows(decisions, [inputs.as_of])
    scenarios = wh.publish(retention.scenario_grid(decisions), "mart", "outreach_scenarios",
                           partition_by="snapshot_date", values=[inputs.as_of])
    scenarios = _snapshot_rows(scenarios, [inputs.as_of])
    wh.publish(retention.capacity_marginal_gain(scenarios), "mart", "capacity_gains",
               partition_by="snapshot_date", values=[inputs.as_of])
    wh.publish(quality.quality_report(inputs.customers, inputs.training, day_scores, decisions, scenarios, run_ts),
               "monitoring", "quality_results")
    return decisions


# Where each staged table is published: (layer, name, partitioned by snapshot date).
STAGED_LAYOUT = {
    "clean_subscribers": ("staging", "clean_subscribers", False),
    "subscriptions": ("staging", "subscriptions", False),
    "customer_dimension": ("mart", "customers", False),
    "subscription_snapshot": ("mart", "subscription_days", True),
    "usage_daily": ("mart", "usage_days", False),
    "billing_monthly": ("mart", "billing_months", False),
    "support_monthly": ("mart", "support_months", False),
    "health_snapshot": ("mart", "customer_health", True),
    "training_set": ("ml", "training_rows", True),
}


def publish_staged(inputs: RetentionInputs, wh: Warehouse) -> dict[str, DataFrame]:
    """Publish every staged table once and return the published copies.

    Snapshot tables replace only ``as_of``'s partition and are read back for
    that date.  Daily usage comes first and the health rows are stored whole, so that the
    tables made from them, and all later steps, do not read the events again.
    """
    published: dict[str, DataFrame] = {}
    usage = wh.publish(inputs.daily_usage, *STAGED_LAYOUT["usage_daily"][:2])
    health = features.health_features(inputs.clean, None, inputs.invoices, inputs.tickets, [inputs.as_of], daily_usage=usage)
    inputs.adopt(daily_usage=usage, health_wide=wh.publish(health, "staging", "health_rows"))
    built = staged_tables(inputs)
    published["usage_daily"] = built.pop("usage_daily")
    for name, df in built.items():
        layer, table, by_date = STAGED_LAYOUT[name]
        out = wh.publish(df, layer, table, partition_by="snapshot_date" if by_date else None,
                         values=[inputs.as_of] if by_date else [])
        published[name] = _snapshot_rows(out, [inputs.as_of]) if by_date else out
    inputs.adopt(
        clean=published["clean_subscribers"],
        subscriptions=published["subscriptions"],
        customers=published["customer_dimension"],
        health=published["health_snapshot"],
        training=published["training_set"],
    )
    return published


def _gate(inputs: RetentionInputs, wh: Warehouse, staged: dict[str, DataFrame]) -> list[dict]:
    results = wh.publish(quality.column_tests(staged, NOT_NULL_TESTS, UNIQUE_TESTS), "monitoring",
                         "staging_test_results")
    return quality.enforce_gate(results)


def store_training(inputs: RetentionInputs, wh: Warehouse) -> RetentionInputs:
    """Write ``as_of``'s training rows once, for models to read as often as they need."""
    rows = wh.publish(inputs.training, "ml", "training_rows", partition_by="snapshot_date", values=[inputs.as_of])
    return inputs.adopt(training=_snapshot_rows(rows, [inputs.as_of]))


def _log_metrics(inputs: RetentionInputs, wh: Warehouse, model_name: str, metrics: DataFrame, run_ts) -> None:
    """Append a model's held-out metrics to the log, which begins with the rows given as input."""
    if not wh.exists("monitoring", "model_metrics_history"):
        append_model_metrics(inputs.metrics_log, wh.metrics_log_path())
    append_model_metrics(metrics.select(timestamp_literal(run_ts).alias("run_ts"), F.lit(model_name).alias("model_name"), "*"),
                         wh.metrics_log_path())


def evaluate_baseline_holdout(inputs: RetentionInputs, wh: Warehouse, run_ts=DEFAULT_SELECTION_TS) -> DataFrame:
    """Fit the baseline without the test customers, measure it on them and log the result."""
    model, fitted = models.train_held_out_baseline(inputs.training)
    metrics = wh.publish(models.score_held_out(model, inputs.training), "monitoring", "baseline_holdout")
    _log_metrics(inputs, wh, monitoring.BASELINE_MODEL, metrics, run_ts)
    return fitted.agg(F.count("*").alias("fitted_rows")).join(metrics).select(
        timestamp_literal(run_ts).alias("run_ts"), "fitted_rows", *metrics.columns)


def publish_challenger_scores(inputs: RetentionInputs, wh: Warehouse, budget_seconds: float = 3600.0):
    """Train and save the challenger and write its scores of ``as_of`` to a table of their own.

    Returns the model and the scores.
    """
    model, _ = models.train_challenger(inputs.training, path=wh.path(*CHALLENGER_MODEL_PATH),
                                       budget_seconds=budget_seconds)
    scores = wh.publish(models.score_customers(model, inputs.training, inputs.as_of), "ml", "challenger_scores",
                        partition_by="snapshot_date", values=[inputs.as_of])
    return model, _snapshot_rows(scores, [inputs.as_of]).select(*scoring.SCORE_COLUMNS)


def publish_baseline_scores(inputs: RetentionInputs, wh: Warehouse) -> DataFrame:
    """Fit the baseline on all training rows, save it and write its scores of ``as_of``."""
    model = models.train_baseline(inputs.training, wh.path(*BASELINE_MODEL_PATH))
    scores = wh.publish(models.score_customers(model, inputs.training, inputs.as_of), "ml", "customer_scores",
                        partition_by="snapshot_date", values=[inputs.as_of])
    return _snapshot_rows(scores, [inputs.as_of])


def keep_earlier_scores(inputs: RetentionInputs, wh: Warehouse) -> None:
    """Add the batch predictions of earlier snapshots that the score table does not have yet."""
    earlier = inputs.scores.where(F.col("snapshot_date") < F.lit(inputs.as_of))
    if wh.exists("ml", "customer_scores"):
        earlier = earlier.join(wh.read("ml", "customer_scores").select("snapshot_date").distinct(), "snapshot_date", "left_anti")
    wh.publish(earlier.select(*scoring.SCORE_COLUMNS), "ml", "customer_scores", partition_by="snapshot_date")


def daily_refresh(inputs: RetentionInputs, wh: Warehouse, run_ts=DEFAULT_SELECTION_TS) -> DataFrame:
    """Daily batch: stage and publish marts and features, gate on quality, train and
    score the baseline, then write monitoring and retention tables.

    A failed gate raises ``QualityGateError`` before training; every test result is
    written first.  Each step reads the tables the previous step published.  The
    logged metrics are those on customers that the measured model never saw, and
    the score table keeps the snapshots before ``as_of``.
    Returns the day's outreach decisions.
    """
    _gate(inputs, wh, publish_staged(inputs, wh))
    scores = publish_baseline_scores(inputs, wh)
    if not inputs.derived_histories:
        keep_earlier_scores(inputs, wh)
    evaluate_baseline_holdout(inputs, wh, run_ts)
    daily_model_monitoring(inputs, wh, scores=scores, log=wh.read_metrics_log(), run_ts=run_ts)
    return publish_retention(inputs, wh, scores, run_ts).select(*retention.DECISION_COLUMNS)


def weekly_retrain(inputs: RetentionInputs, wh: Warehouse, run_ts=DEFAULT_SELECTION_TS) -> DataFrame:
    """Weekly batch: rebuild features, gate, train both models, compare them on customers
    that neither has seen, and refresh monitoring and the champion.

    Evaluation documents of other tools are logged once each.  Retention tables are
    left alone.  Returns both models' metrics and which one is the champion.
    """
    _gate(inputs, wh, publish_staged(inputs, wh))
    scores = publish_baseline_scores(inputs, wh)
    evaluate_baseline_holdout(inputs, wh, run_ts)
    challenger, _ = publish_challenger_scores(inputs, wh)
    measured = wh.publish(models.score_held_out(challenger, inputs.training), "monitoring", "challenger_holdout")
    _log_metrics(inputs, wh, monitoring.CHALLENGER_MODEL, measured, run_ts)
    _log_new_evaluations(inputs.eval_documents, wh)
    daily_model_monitoring(inputs, wh, scores=scores, log=wh.read_metrics_log(), run_ts=run_ts)
    return compare_models(wh.read("monitoring", "baseline_holdout"), measured)


def _log_new_evaluations(documents: DataFrame, wh: Warehouse) -> None:
    """Log the evaluation documents whose model and time the log does not have yet."""
    logged = wh.read_metrics_log().select("model_name", "run_ts").distinct()
    rows = evaluations.metrics_log_rows(documents).distinct().join(logged, ["model_name", "run_ts"], "left_anti")
    append_model_metrics(rows, wh.metrics_log_path())


def compare_models(baseline: DataFrame, challenger: DataFrame) -> DataFrame:
    """One row per model role with its held-out metrics; only a strictly higher AUC makes the challenger champion."""
    base, new = baseline.select("auc").scalar(), challenger.select("auc").scalar()
    wins = F.coalesce(new > base, F.lit(False))
    return baseline.select(F.lit("baseline").alias("model_role"), "*", (~wins).alias("is_champion")).union(
        challenger.select(F.lit("challenger"), "*", wins))
