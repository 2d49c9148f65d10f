"""Runnable queries over a folder of raw tables.

Every function takes ``(spark, root)`` where ``root`` holds the raw tables as
``<name>.parquet``, and returns a DataFrame.  Jobs that publish tables write
them under a fresh folder in the session's checkpoint root and return what
they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepwise.operators import (
    activity,
    evaluations,
    features,
    histories,
    marts,
    model_search,
    models,
    monitoring,
    quality,
    reports,
    retention,
    scoring,
    staging,
    table_history,
    timelines,
)
from keepwise.plans import jobs, usage_loads
from keepwise.plans.context import (
    DEFAULT_AS_OF,
    DEFAULT_BACKFILL_DATES,
    DEFAULT_RUN_TS,
    DEFAULT_SELECTION_TS,
    RetentionInputs,
)
from keepwise.sources.tables import RAW_SCHEMAS
from keepwise.sources.warehouse import Warehouse, run_workspace
from keepwise.streaming import sessions as session_stream
from keepwise.streaming import usage as usage_stream


def _inputs(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> RetentionInputs:
    return RetentionInputs(spark, root, as_of)


def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse folder for one run of ``job`` under the checkpoint root."""
    return Warehouse(spark, run_workspace(spark, job))


# Staging and marts ---------------------------------------------------------------------------


def clean_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """The subscriber export cleaned to seven typed columns; every row kept."""
    return _inputs(spark, root).clean


def subscriptions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One subscription per customer id with status, start and cancel dates as of ``as_of``."""
    return _inputs(spark, root, as_of).subscriptions


def customer_dimension(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension: creation time, country, industry, company size and plan tier."""
    return _inputs(spark, root, as_of).customers


def plan_dimension(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Plan tiers in use with their rank."""
    return staging.plan_dimension(_inputs(spark, root, as_of).customers)


def usage_daily(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage events per customer and UTC day up to ``as_of``."""
    return marts.usage_daily(_inputs(spark, root).events, as_of)


def billing_monthly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Billed amount and failed-invoice count per customer and month up to ``as_of``."""
    return marts.billing_monthly(_inputs(spark, root).invoices, as_of)


def support_monthly(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean resolution hours and high-priority tickets per customer and month up to ``as_of``."""
    return marts.support_monthly(_inputs(spark, root).tickets, as_of)


# Features ------------------------------------------------------------------------------------


def usage_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Usage of the last 31 days against the 30 days before, per customer."""
    return features.usage_trend(_inputs(spark, root).events, as_of)


def recent_failed_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failed invoices over ``as_of``'s month and the three before, per customer."""
    return features.recent_failed_invoices(_inputs(spark, root).invoices, as_of)


def recent_resolution_hours(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean of monthly mean resolution hours over ``as_of``'s month and the one before."""
    return features.recent_resolution_hours(_inputs(spark, root).tickets, as_of)


def health_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The four health features of every subscriber as of ``as_of``."""
    return _inputs(spark, root, as_of).health


def training_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Labelled health rows of subscribers with at least 14 days of tenure."""
    return _inputs(spark, root, as_of).training


# Scores and retention ------------------------------------------------------------------------


def normalize_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Batch predictions of every snapshot in the score schema."""
    return _inputs(spark, root).scores


def action_list(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk driver and recommended action of every scored customer."""
    return _inputs(spark, root, as_of).actions


def rank_interventions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Priced decisions of every snapshot ranked by ROI, the first 200 flagged for outreach."""
    return _inputs(spark, root, as_of).decisions


def scenario_grid(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What-if rollup of outreach value per snapshot, capacity and risk threshold."""
    return _inputs(spark, root, as_of).scenarios


def capacity_marginal_gain(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Net value gained between every pair of capacities, per snapshot and threshold."""
    return _inputs(spark, root, as_of).gains


def top_interventions(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, limit: int = 200) -> DataFrame:
    """The newest snapshot's outreach shortlist in rank order."""
    inp = _inputs(spark, root, as_of)
    return retention.top_interventions(inp.shortlist_newest, limit, newest_date=inp.newest_date)


def customer_risk(spark: SparkSession, root: str, customer_ids=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Risk lookup; without ids it answers for every scored customer.

    Nobody is ranked for it: whether a customer is selected comes from the bounded shortlists.
    """
    inp = _inputs(spark, root, as_of)
    return retention.customer_risk(inp.scores, inp.priced, retention.shortlist(inp.priced), customer_ids)


# Monitoring ----------------------------------------------------------------------------------


def score_stats_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Row count, mean and spread of cancellation scores per snapshot."""
    return monitoring.score_stats_by_day(_inputs(spark, root).scores)


def score_distribution(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Approximate decile profile of ``as_of``, written to the distribution table's ``as_of`` partition."""
    profile = monitoring.score_distribution(_inputs(spark, root, as_of).scores_as_of, as_of)
    out = _warehouse(spark, "score_distribution").publish(profile, "monitoring", "score_deciles",
                                                          partition_by="snapshot_date", values=[as_of])
    return out.select(*profile.columns)


def score_distribution_exact(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Exact decile boundaries, mean, spread and count of ``as_of``'s scores."""
    return monitoring.score_distribution_exact(_inputs(spark, root, as_of).scores_as_of, as_of)


def top_decile_quality(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top-decile precision and recall of ``as_of``'s scores against the newest labels."""
    inp = _inputs(spark, root, as_of)
    return monitoring.top_decile_quality(inp.scores_as_of, inp.training, as_of)


def _champion(spark: SparkSession, root: str, run_ts=DEFAULT_SELECTION_TS) -> DataFrame:
    return monitoring.pick_champion(_inputs(spark, root).metrics_log, run_ts)


def pick_champion(spark: SparkSession, root: str, run_ts=DEFAULT_SELECTION_TS) -> DataFrame:
    """Choose the champion and replace the one-row champion table with it."""
    return _warehouse(spark, "pick_champion").publish(_champion(spark, root, run_ts), "monitoring", "champion")


def latest_model_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest champion choice beside the newest top-decile quality."""
    return monitoring.latest_model_report(_champion(spark, root), top_decile_quality(spark, root, as_of))


# Quality -------------------------------------------------------------------------------------


def not_null_violations(spark: SparkSession, root: str, table: str = "usage_events",
                        column: str = "customer_id") -> DataFrame:
    """Rows of a raw table whose column is NULL (default: usage events without a customer)."""
    return quality.not_null_violations(_inputs(spark, root).raw(table), column)


def unique_violations(spark: SparkSession, root: str, column: str = "customer_id") -> DataFrame:
    """Customer ids held by more than one cleaned subscriber row, with their counts."""
    return quality.unique_violations(_inputs(spark, root).clean, column)


def quality_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, run_ts=DEFAULT_RUN_TS) -> DataFrame:
    """Record the five retention checks of ``as_of`` in the quality results table."""
    inp = _inputs(spark, root, as_of)
    # Ranking does not change ROI, so the NULL-ROI check reads the priced rows.
    report = quality.quality_report(inp.customers, inp.training, inp.scores_as_of, inp.priced, inp.scenarios,
                                    run_ts)
    return _warehouse(spark, "quality_report").publish(report, "monitoring", "quality_results")


# Reports -------------------------------------------------------------------------------------


def risk_by_segment(spark: SparkSession, root: str, by: str = "plan_tier", as_of=DEFAULT_AS_OF) -> DataFrame:
    """MRR at risk of the newest snapshot by plan tier (or country), largest first."""
    inp = _inputs(spark, root, as_of)
    return reports.risk_by_segment(inp.scores, inp.customers, by, newest_date=inp.newest_date)


def risk_by_country(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """MRR at risk by country, largest first."""
    return risk_by_segment(spark, root, "country", as_of)


def risk_kpis(spark: SparkSession, root: str) -> DataFrame:
    """High-risk count, MRR at risk and mean probability of the newest snapshot."""
    inp = _inputs(spark, root)
    return reports.risk_kpis(inp.scores, newest_date=inp.newest_date)


def risk_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean cancellation probability per snapshot."""
    return reports.risk_trend(_inputs(spark, root).scores)


def champion_summary(spark: SparkSession, root: str) -> DataFrame:
    """Champion name with baseline and challenger AUC for the dashboard."""
    return reports.champion_summary(_champion(spark, root))


def cohort_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Size, expected saving and MRR at risk of the newest outreach cohort."""
    inp = _inputs(spark, root, as_of)
    return reports.cohort_kpis(inp.shortlist_newest, inp.customers, newest_date=inp.newest_date)


def cohort_mix(spark: SparkSession, root: str, by: str = "primary_risk_driver", as_of=DEFAULT_AS_OF) -> DataFrame:
    """Newest outreach cohort counted by risk driver (or policy action), largest first."""
    inp = _inputs(spark, root, as_of)
    return reports.cohort_mix(inp.shortlist_newest, inp.customers, by, newest_date=inp.newest_date)


def cohort_mix_by_action(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Selected outreach customers counted by policy action, largest group first."""
    return cohort_mix(spark, root, "policy_action_name", as_of)


def intervention_shortlist(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The shortlist tile: selected customers by rank with their plan tier."""
    inp = _inputs(spark, root, as_of)
    return reports.intervention_shortlist(inp.shortlist_newest, inp.customers, newest_date=inp.newest_date)


def auc_history(spark: SparkSession, root: str) -> DataFrame:
    """AUC per logged run time, one column per model."""
    return reports.auc_history(_inputs(spark, root).metrics_log)


def top_decile_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top-decile precision and recall per snapshot."""
    return reports.top_decile_trend(top_decile_quality(spark, root, as_of))


def drift_trend(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Score mean, spread, count and decile text per snapshot for the drift tile."""
    return reports.drift_trend(score_distribution_exact(spark, root, as_of))


def scenario_ranking(spark: SparkSession, root: str, by: str = "net", as_of=DEFAULT_AS_OF) -> DataFrame:
    """What-if scenarios by net value (or by saving), with saving and cost."""
    return reports.scenario_ranking(_inputs(spark, root, as_of).scenarios, by)


def scenario_ranking_by_saving(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What-if scenarios with saving and cost, largest saving first."""
    return scenario_ranking(spark, root, "saving", as_of)


def scenario_detail(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers, saving, cost and net value per scenario, capacity and threshold."""
    return reports.scenario_detail(_inputs(spark, root, as_of).scenarios)


def marginal_gain_report(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Marginal net value per capacity pair and threshold, summed over snapshots."""
    return reports.marginal_gain_report(_inputs(spark, root, as_of).gains)


#: Published fact tables that ``explore`` offers, and where the inputs have them.
FACTS = {
    "scores": "scores", "decisions": "decisions", "scenarios": "scenarios", "marginal_gain": "gains", "metrics_log": "metrics_log",
    "champion": "champion", "top_decile": "top_decile", "score_distribution": "score_distribution",
}


def explore(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, fact: str = "decisions",
            dimensions=("snapshot_date", "plan_tier", "primary_risk_driver"),
            measures=("count", "selected_count", "total_expected_mrr_saved", "total_mrr_at_risk", "avg_roi_score"),
            filters=None, sort=(("snapshot_date", False),), limit: int | None = None) -> DataFrame:
    """Group a fact table by chosen fields; by default the outreach decisions by snapshot, plan tier and driver.

    ``filters`` maps a column to allowed values and ``sort`` lists (column,
    descending); see ``reports.explore``.
    """
    inp = _inputs(spark, root, as_of)
    return reports.explore(getattr(inp, FACTS[fact]), fact, dimensions, measures, filters, sort, limit, inp.customers)


# Derived histories ---------------------------------------------------------------------------


def expand_invoices(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Derived monthly invoice history of every subscriber."""
    return histories.expand_invoices(_inputs(spark, root).clean, as_of)


def expand_tickets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Derived support tickets of every subscriber."""
    return histories.expand_tickets(_inputs(spark, root).clean, as_of)


def expand_usage_days(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Derived daily usage-intensity spine of every subscriber, ending on ``as_of``."""
    return histories.expand_usage_days(_inputs(spark, root).clean, as_of)


def expand_usage_events(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Derived usage events, one row per event of the usage spine."""
    return histories.expand_usage_events(histories.expand_usage_days(_inputs(spark, root).clean, as_of))


def derived_health_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Health features computed only from the subscriber export, through the derived
    invoice, ticket and usage histories (for deployments with no activity feeds).

    Daily usage comes straight from the usage spine, so the events are never expanded.
    """
    clean = _inputs(spark, root).clean
    days = histories.expand_usage_days(clean, as_of)
    health = features.health_features(
        clean, None, histories.expand_invoices(clean, as_of), histories.expand_tickets(clean, as_of), [as_of],
        daily_usage=marts.usage_daily_from_spine(days),
    )
    return health.select(*features.HEALTH_COLUMNS)


# Models and evaluations ----------------------------------------------------------------------


def evaluate_classifier(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Quality of the batch predictions of ``as_of`` against their own label."""
    inp = _inputs(spark, root, as_of)
    labelled = scoring.labelled_predictions(inp.predictions, as_of)
    return models.evaluate_classifier(labelled, label="churned_30d")


def extract_eval_metrics(spark: SparkSession, root: str) -> DataFrame:
    """AUC, log loss, precision and recall of each model's newest evaluation document."""
    return evaluations.extract_eval_metrics(_inputs(spark, root).eval_documents)


# Jobs that publish tables --------------------------------------------------------------------


def subscription_snapshot(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Subscriptions stamped with ``as_of``, written to that date's partition only."""
    return jobs.publish_subscription_snapshot(_inputs(spark, root, as_of), _warehouse(spark, "subscription_snapshot"))


def health_backfill(spark: SparkSession, root: str, dates=DEFAULT_BACKFILL_DATES) -> DataFrame:
    """Health snapshots for past dates, each from data dated on or before it, in one pass."""
    return jobs.health_backfill(_inputs(spark, root), _warehouse(spark, "health_backfill"), dates)


def staging_quality_gate(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Results of the declared not-null and unique tests on the staged tables."""
    return jobs.staging_quality_gate(_inputs(spark, root, as_of))


def daily_model_monitoring(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write the day's monitoring tables and return its summary row."""
    return jobs.daily_model_monitoring(_inputs(spark, root, as_of), _warehouse(spark, "daily_model_monitoring"))


def log_model_evaluations(spark: SparkSession, root: str) -> DataFrame:
    """Append metrics of every evaluation document to a new metrics log and return it."""
    return jobs.log_model_evaluations(_inputs(spark, root).eval_documents, _warehouse(spark, "log_model_evaluations"))


def train_baseline(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fit and save the baseline logistic regression; returns its coefficients."""
    wh = _warehouse(spark, "train_baseline")
    _, coefficients = jobs.train_and_save_baseline(jobs.store_training(_inputs(spark, root, as_of), wh), wh)
    return coefficients


def train_challenger(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Search challenger models and save the winner; returns the leaderboard."""
    wh = _warehouse(spark, "train_challenger")
    _, board = models.train_challenger(jobs.store_training(_inputs(spark, root, as_of), wh).training, path=wh.path(*jobs.CHALLENGER_MODEL_PATH))
    return board


def challenger_halving(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Search 16 challenger models on growing samples, save the survivor and return how far each one came."""
    wh = _warehouse(spark, "challenger_halving")
    training = jobs.store_training(_inputs(spark, root, as_of), wh).training
    return model_search.search_by_halving(training, path=wh.path(*jobs.CHALLENGER_MODEL_PATH))[1]


def _accepted(spark: SparkSession, root: str, as_of) -> RetentionInputs:
    """Inputs of the refreshes: the accepted export takes the place of the raw one."""
    return RetentionInputs(spark, root, as_of, subscribers="subscriber_export")


def daily_refresh(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the daily refresh; returns the outreach decisions of ``as_of``."""
    return jobs.daily_refresh(_accepted(spark, root, as_of), _warehouse(spark, "daily_refresh"))


def weekly_retrain(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Run the weekly retrain; returns both models' held-out metrics and the champion."""
    return jobs.weekly_retrain(_accepted(spark, root, as_of), _warehouse(spark, "weekly_retrain"))


def evaluate_baseline_holdout(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The baseline's metrics on customers left out of its fit, also appended to the metrics log."""
    wh = _warehouse(spark, "evaluate_baseline_holdout")
    return jobs.evaluate_baseline_holdout(jobs.store_training(_inputs(spark, root, as_of), wh), wh)


def publish_challenger_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Train the challenger and publish its score of every training row."""
    wh = _warehouse(spark, "publish_challenger_scores")
    return jobs.publish_challenger_scores(jobs.store_training(_inputs(spark, root, as_of), wh), wh)[1]


def backtest_outreach(spark: SparkSession, root: str) -> DataFrame:
    """Replay every scored snapshot's outreach with the features known then, against who really canceled."""
    inp = _inputs(spark, root)
    dates = [row.snapshot_date for row in inp.predictions.select("snapshot_date").distinct().collect()]
    known = features.health_features(inp.clean, inp.events, inp.invoices, inp.tickets, dates or [inp.as_of])
    return retention.backtest_outreach(inp.scores, features.training_set(known), inp.predictions)


def score_deciles_period(spark: SparkSession, root: str) -> DataFrame:
    """Score deciles of each month and quarter, from one stored sketch per snapshot."""
    sketches = monitoring.score_sketches(_inputs(spark, root).scores)
    return monitoring.period_deciles(_warehouse(spark, "score_deciles_period").publish(sketches, "monitoring", "score_sketches"))


def score_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each snapshot's score distribution has moved from the one before."""
    return monitoring.score_drift(_inputs(spark, root).scores)


def score_before_event(spark: SparkSession, root: str) -> DataFrame:
    """Every invoice and support ticket with the customer's newest score from before its date."""
    inp = _inputs(spark, root)
    return timelines.score_before_event(inp.invoices, inp.tickets, inp.scores)


def overlapping_tickets(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Pairs of a customer's support tickets that were open at the same time."""
    return timelines.overlapping_tickets(_inputs(spark, root).tickets, as_of)


def active_customers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Active customers per day, week and month by plan tier, from a stored summary of each day."""
    inp = _inputs(spark, root, as_of)
    summary = activity.daily_activity(inp.daily_usage, inp.customers)
    return activity.active_customers(_warehouse(spark, "active_customers").publish(summary, "mart", "daily_activity"))


def usage_decline_start(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customers whose usage has fallen, with the day on which the fall began."""
    return activity.usage_decline_start(_inputs(spark, root, as_of).daily_usage, as_of)


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """The weekly customer snapshots as one history of validity intervals; the newest snapshot is added to the stored rest."""
    inp, wh = _inputs(spark, root), _warehouse(spark, "snapshot_history")
    snapshots = inp.predictions.select("snapshot_date", "customer_id", "monthly_mrr", F.col("churned_30d").alias("canceled"))
    jobs.publish_snapshot_history(snapshots.where(F.col("snapshot_date") < inp.newest_date), wh)
    return jobs.publish_snapshot_history(snapshots, wh)


def table_difference(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """What changes in the daily usage table when repeated events count once."""
    events, wh = _inputs(spark, root).events, _warehouse(spark, "table_difference")
    published = wh.publish(marts.usage_daily(events, as_of), "mart", "usage_days")
    rebuilt = wh.publish(marts.usage_daily(events.distinct(), as_of), "staging", "usage_days")
    return table_history.table_difference(published, rebuilt)


def revenue_bridge(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each month's change in paid revenue by new, returning, growing, shrinking and lost customers."""
    return marts.revenue_bridge(_inputs(spark, root).invoices, as_of)


def calibrate_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The newest scores corrected to the cancellation rates seen at such scores before."""
    return models.calibrate_scores(_inputs(spark, root).predictions, as_of)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of customers kept by tenure, per plan tier."""
    return staging.retention_curve(_inputs(spark, root).clean)


def quarantine_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Split the raw export into accepted and quarantined rows, write both and return the quarantined ones."""
    wh = _warehouse(spark, "quarantine_subscribers")
    judged = wh.publish(staging.judge_subscribers(_inputs(spark, root).landing), "staging", "judged_subscribers")
    columns = _inputs(spark, root).landing.columns
    wh.publish(judged.where("reason is null").select(*columns), "staging", "accepted_subscribers")
    wh.publish(judged.where("reason is not null").select(*columns, "reason"), "staging", "quarantined_subscribers")
    return judged.where("reason is not null").select("customer_id", "tenure_months", "monthly_mrr", "reason").withColumnRenamed(
        "tenure_months", "tenure")


def ingest_usage_stream(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the whole message stream once (available-now trigger) and return the raw stream table."""
    work = run_workspace(spark, "ingest_usage_stream")
    table, ckpt = f"{work}/raw/usage_events_stream", f"{work}/checkpoints/usage_events_stream"
    usage_stream.ingest_usage_stream(usage_stream.read_message_stream(spark, root), table, ckpt).awaitTermination()
    return spark.read.schema(RAW_SCHEMAS["usage_events"]).parquet(table)


def incremental_usage_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load the usage messages publish date by publish date into the daily usage table; returns the load journal."""
    return usage_loads.load_usage_messages(_inputs(spark, root).raw("usage_messages"), _warehouse(spark, "incremental_usage_refresh"))


def stream_usage_daily(spark: SparkSession, root: str) -> DataFrame:
    """Fold the whole message stream into daily counts once and return the current table."""
    work = run_workspace(spark, "stream_usage_daily")
    changes, ckpt = f"{work}/mart/usage_daily_stream_changes", f"{work}/checkpoints/usage_daily_stream"
    usage_stream.stream_usage_daily(usage_stream.read_message_stream(spark, root), changes, ckpt).awaitTermination()
    return usage_stream.compact_stream_usage_daily(spark, changes, f"{work}/mart/usage_daily_stream")


def stream_usage_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Follow the whole message stream once and return its usage sessions."""
    work = run_workspace(spark, "stream_usage_sessions")
    tables, ckpt = f"{work}/mart/usage_sessions_stream", f"{work}/checkpoints/usage_sessions_stream"
    session_stream.stream_usage_sessions(usage_stream.read_message_stream(spark, root), tables, ckpt).awaitTermination()
    return session_stream.read_usage_sessions(spark, tables)


def baseline_scores(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Fit the baseline on the training set and score every training row (the daily scoring step)."""
    inp = jobs.store_training(_inputs(spark, root, as_of), _warehouse(spark, "baseline_scores"))
    model = models.train_baseline(inp.training)
    return models.score_customers(model, inp.training, as_of)


def split_training_set(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Training rows with their train, validation or test assignment."""
    return models.split_dataset(_inputs(spark, root, as_of).training)
