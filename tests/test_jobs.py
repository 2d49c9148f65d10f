"""End-to-end daily and weekly jobs on the smallest tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keepwise.operators import quality
from keepwise.plans import catalog, jobs
from keepwise.plans.context import RetentionInputs
from keepwise.sources.warehouse import Warehouse
from tests.conftest import data_dir

RUN_TS = dt.datetime(2024, 7, 1)


def accepted(spark, **options):
    return RetentionInputs(spark, data_dir("sf0.001"), subscribers="subscriber_export", **options)


def test_gate_stops_dirty_refresh_before_training(spark, workdir):
    wh = Warehouse(spark, workdir)
    with pytest.raises(quality.QualityGateError) as err:
        jobs.daily_refresh(RetentionInputs(spark, data_dir("sf0.01")), wh)
    assert "unique_clean_subscribers_customer_id" in err.value.failed
    assert wh.read("monitoring", "staging_test_results").count() == 12
    assert not wh.exists(*jobs.BASELINE_MODEL_PATH)


def test_daily_refresh_publishes_every_layer_and_reruns(spark, workdir):
    wh = Warehouse(spark, workdir)
    decisions = jobs.daily_refresh(accepted(spark), wh)
    n = decisions.count()
    scores = wh.read("ml", "customer_scores")
    today = F.col("snapshot_date") == F.lit(dt.date(2024, 6, 30))
    assert n == scores.where(today).count() == wh.read("ml", "training_rows").count() > 0
    before = catalog.normalize_predictions(spark, data_dir("sf0.001")).where(~today)
    assert sorted(map(str, scores.where(~today).select(*before.columns).collect())) == sorted(map(str, before.collect()))
    assert decisions.where("selected_for_intervention").count() == min(200, n)
    assert wh.read("monitoring", "quality_results").count() == 5
    logged = wh.read_metrics_log().where(F.col("run_ts") == F.lit(RUN_TS)).collect()
    champion = wh.read("monitoring", "champion").first()
    assert len(logged) == 1 and champion.baseline_auc == logged[0].auc
    all_scores = scores.count()
    jobs.daily_refresh(accepted(spark), wh)
    assert wh.read("mart", "outreach_decisions").count() == n and wh.read("ml", "customer_scores").count() == all_scores


def test_refreshes_read_the_events_once(spark, workdir):
    inputs = accepted(spark)
    staged = jobs.publish_staged(inputs, Warehouse(spark, workdir))
    read = {path.rsplit("/", 1)[1] for table in (*staged.values(), inputs.health, inputs.training, inputs.daily_usage) for path in table.inputFiles()}
    assert "usage_events.parquet" not in read
    expected = catalog.health_snapshot(spark, data_dir("sf0.001"))
    stored = {r.customer_id: r for r in inputs.health.select(*expected.columns).collect()}
    assert all(stored[r.customer_id].usage_drop_pct == r.usage_drop_pct for r in expected.collect() if r.customer_id in stored)


def test_weekly_retrain_champion_is_the_better_on_unseen_customers(spark, workdir):
    wh = Warehouse(spark, workdir)
    rows = {r.model_role: r for r in jobs.weekly_retrain(accepted(spark), wh).collect()}
    assert set(rows) == {"baseline", "challenger"} and sum(r.is_champion for r in rows.values()) == 1
    champion = wh.read("monitoring", "champion").first()
    assert (champion.baseline_auc, champion.challenger_auc) == (rows["baseline"].auc, rows["challenger"].auc)
    assert ("challenger" in champion.champion_model_name) == rows["challenger"].is_champion
    assert not wh.exists("mart", "outreach_decisions")
    evaluations = wh.read_metrics_log().where(F.col("run_ts") < F.lit(RUN_TS)).count()
    jobs._log_new_evaluations(accepted(spark).eval_documents, wh)
    assert wh.read_metrics_log().where(F.col("run_ts") < F.lit(RUN_TS)).count() == evaluations


@pytest.mark.parametrize("baseline, challenger, wins", [(0.7, 0.8, True), (0.7, 0.6, False), (0.7, 0.7, False), (0.7, None, False)])
def test_only_a_strictly_better_challenger_wins(spark, baseline, challenger, wins):
    schema = "test_rows long, auc double, log_loss double, precision double, recall double"
    one, other = (spark.createDataFrame([(9, auc, 0.5, 0.5, 0.5)], schema) for auc in (baseline, challenger))
    assert {r.model_role: r.is_champion for r in jobs.compare_models(one, other).collect()} == {"baseline": not wins, "challenger": wins}


def test_daily_refresh_on_derived_histories(spark, workdir):
    """The export-only flow: activity is derived from the subscriber rows."""
    wh = Warehouse(spark, workdir)
    inputs = accepted(spark, derived_histories=True)
    assert jobs.daily_refresh(inputs, wh).count() > 0
    assert wh.read("mart", "usage_days").count() == inputs.usage_days.where("daily_events > 0").count()


def test_daily_model_monitoring_summary(spark):
    folder = data_dir("sf0.001")
    row = catalog.daily_model_monitoring(spark, folder).first()
    stats = catalog.score_stats_by_day(spark, folder).where("snapshot_date = '2024-06-30'").first()
    assert (row.scored_customers, row.avg_score) == (stats.scored_customers, stats.avg_score)
    assert row.champion_model_name == catalog.pick_champion(spark, folder).first().champion_model_name


def test_log_model_evaluations_has_every_document(spark):
    folder = data_dir("sf0.001")
    assert catalog.log_model_evaluations(spark, folder).count() == spark.read.parquet(f"{folder}/eval_documents.parquet").count()


def test_baseline_scores_and_derived_health(spark):
    folder = data_dir("sf0.001")
    scores = catalog.baseline_scores(spark, folder)
    assert scores.where("predicted_prob between 0 and 1").count() == catalog.training_set(spark, folder).count()
    derived = catalog.derived_health_snapshot(spark, folder)
    assert derived.count() == catalog.subscriptions(spark, folder).count()
