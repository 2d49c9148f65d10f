"""Hand-worked cases for decisions, what-if grids, monitoring and quality."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keepwise.operators import monitoring, quality, reports, retention, scoring
from keepwise.operators.ordering import global_row_number, latest_per_key
from keepwise.plans import catalog
from tests.conftest import data_dir

SNAP = dt.date(2024, 3, 31)
SCORE_DDL = "snapshot_date date, customer_id string, predicted_prob double, monthly_mrr double, mrr_at_risk double"
TRAIN_DDL = ("snapshot_date date, customer_id string, monthly_mrr double, usage_drop_pct double, "
             "failed_invoices_90d long, avg_resolution_hours_30d double, churned_30d long")


def scores(spark, rows):
    return spark.createDataFrame([(SNAP, c, p, m, None if p is None or m is None else p * m) for c, p, m in rows],
                                 SCORE_DDL)


def test_driver_rules_and_pricing(spark):
    training = spark.createDataFrame(
        [(SNAP, "D1", 100.0, -0.5, 2, 60.0, 0), (SNAP, "D2", 100.0, -0.5, 1, 60.0, 0),
         (SNAP, "D3", 100.0, -0.5, 1, 48.0, 0), (SNAP, "D4", 100.0, -0.3, 1, 48.0, 0)], TRAIN_DDL)
    sc = scores(spark, [("D1", 0.8, 100.0), ("D2", 0.5, 10.0), ("D3", 0.5, 10.0), ("D4", 0.5, 10.0), ("D5", 0.5, 10.0)])
    priced = {r.customer_id: r for r in retention.price_actions(retention.action_list(sc, training)).collect()}
    assert [priced[k].primary_risk_driver for k in ("D1", "D2", "D3", "D4", "D5")] == [
        "payment_issues", "support_pain", "usage_drop", "general_engagement_risk", "general_engagement_risk"]
    d1 = priced["D1"]
    assert d1.mrr_at_risk == pytest.approx(80.0)
    assert d1.expected_mrr_saved == pytest.approx(14.4)
    assert d1.roi_score == pytest.approx(6.4)
    assert priced["D2"].policy_action_name == "priority_support_callback"


def test_rank_ties_break_by_customer_id(spark):
    rows = [(f"C{i:03d}", 0.01, 1.0) for i in range(201)]
    priced = retention.price_actions(retention.action_list(scores(spark, rows), spark.createDataFrame([], TRAIN_DDL)))
    ranked = retention.rank_interventions(priced).collect()
    selected = sorted(r.customer_id for r in ranked if r.selected_for_intervention)
    assert selected == [f"C{i:03d}" for i in range(200)]
    assert sorted(r.priority_rank for r in ranked) == list(range(1, 202))


def test_scenario_grid_threshold_cut_and_marginal_pairs(spark):
    rows = [(f"S{i}", 0.7 if i == 0 else 0.65, 50.0) for i in range(5)]
    priced = retention.price_actions(retention.action_list(scores(spark, rows), spark.createDataFrame([], TRAIN_DDL)))
    grid = retention.scenario_grid(retention.rank_interventions(priced))
    cells = grid.collect()
    assert len(cells) == 8
    assert {r.scenario_id for r in cells if r.capacity_limit == 100} == {"cap_100_thr_06", "cap_100_thr_07"}
    gains = retention.capacity_marginal_gain(grid).collect()
    assert len(gains) == 12
    by = {(r.risk_threshold, r.base_capacity, r.new_capacity): r.marginal_net_value for r in gains}
    assert by[(0.6, 100, 500)] == pytest.approx(by[(0.6, 100, 300)] + by[(0.6, 300, 500)])


def test_capacity_limits_selection(spark):
    rows = [(f"K{i:03d}", 0.9, float(100 + i)) for i in range(150)]
    priced = retention.price_actions(retention.action_list(scores(spark, rows), spark.createDataFrame([], TRAIN_DDL)))
    grid = {(r.capacity_limit, r.risk_threshold): r for r in
            retention.scenario_grid(retention.rank_interventions(priced)).collect()}
    assert grid[(100, 0.8)].selected_customers == 100
    assert grid[(200, 0.8)].selected_customers == 150
    top = sorted((0.9 * (100 + i) * 0.07 - 2.0 for i in range(150)), reverse=True)[:100]
    assert grid[(100, 0.8)].net_expected_value == pytest.approx(sum(top))


def test_top_decile_without_cancellations(spark):
    sc = scores(spark, [(f"T{i:02d}", i / 100, 10.0) for i in range(23)])
    training = spark.createDataFrame([(SNAP, f"T{i:02d}", 10.0, 0.0, 0, 0.0, 0) for i in range(23)], TRAIN_DDL)
    row = monitoring.top_decile_quality(sc, training, SNAP).first()
    assert row.customers_in_top10pct == 3 and row.precision_at_10 == 0.0 and row.recall_at_10 is None


def test_top_decile_picks_highest(spark):
    sc = scores(spark, [(f"T{i:02d}", i / 100, 10.0) for i in range(20)])
    training = spark.createDataFrame(
        [(SNAP, f"T{i:02d}", 10.0, 0.0, 0, 0.0, 1 if i in (19, 5) else 0) for i in range(20)], TRAIN_DDL)
    row = monitoring.top_decile_quality(sc, training, SNAP).first()
    assert (row.customers_in_top10pct, row.canceled_in_top10pct, row.all_canceled) == (2, 1, 2)
    assert row.precision_at_10 == 0.5 and row.recall_at_10 == 0.5


LOG_DDL = "run_ts timestamp, model_name string, auc double, log_loss double, precision double, recall double"
B, C = monitoring.BASELINE_MODEL, monitoring.CHALLENGER_MODEL


@pytest.mark.parametrize(
    "rows,expected",
    [
        ([(1, B, 0.8), (1, C, 0.8)], B),
        ([(1, B, 0.7), (2, C, None)], B),
        ([(1, C, 0.6)], C),
        ([(1, "legacy", 0.9)], None),
        ([(1, B, 0.7), (2, C, 0.9), (3, C, 0.6)], B),
        ([(1, B, None), (2, C, 0.6)], B),
    ],
)
def test_pick_champion(spark, rows, expected):
    log = spark.createDataFrame([(dt.datetime(2024, 1, d), m, a, None, None, None) for d, m, a in rows], LOG_DDL)
    out = monitoring.pick_champion(log, "2024-07-01 00:00:00").collect()
    assert [r.champion_model_name for r in out] == ([] if expected is None else [expected])


def test_latest_model_report_sides(spark):
    log = spark.createDataFrame([(dt.datetime(2024, 1, 1), B, 0.7, None, None, None)], LOG_DDL)
    champion = monitoring.pick_champion(log, "2024-07-01 00:00:00")
    empty_top = spark.createDataFrame([], "snapshot_date date, precision_at_10 double, recall_at_10 double")
    row = monitoring.latest_model_report(champion, empty_top).first()
    assert row.champion_model_name == B and row.snapshot_date is None
    none = monitoring.latest_model_report(champion.limit(0), empty_top).collect()
    assert none == []


def test_exact_and_approximate_deciles(spark):
    values = [float(v) for v in [5, 1, 4, 2, 3, 3, 9, 7, 8, 6, 10, 2]]
    sc = scores(spark, [(f"Q{i}", v, 1.0) for i, v in enumerate(values)] + [("QN", None, 1.0)])
    exact = monitoring.score_distribution_exact(sc, SNAP).first()
    srt = sorted(values)
    m = len(srt)
    expected = [srt[max(1, -(-i * m // 10)) - 1] for i in range(11)]
    assert exact.prob_deciles == expected
    assert exact.scored_customers == 13
    approx = monitoring.score_distribution(sc, SNAP).first()
    assert approx.prob_deciles[0] == 1.0 and approx.prob_deciles[-1] == 10.0
    for q, v in enumerate(approx.prob_deciles):
        target = max(1, -(-q * m // 10))
        positions = [i + 1 for i, x in enumerate(srt) if x == v]
        assert min(abs(p - target) for p in positions) <= max(1, 0.01 * m)


def test_quality_report_flags_empty_scenarios(spark):
    empty_grid = spark.createDataFrame([], "snapshot_date date, scenario_id string")
    customers = spark.createDataFrame([("A",), (None,)], "customer_id string")
    training = spark.createDataFrame([], TRAIN_DDL)
    sc = scores(spark, [("A", None, 1.0)])
    decisions = spark.createDataFrame([("A", None)], "customer_id string, roi_score double")
    out = {r.check_name: r for r in quality.quality_report(customers, training, sc, decisions, empty_grid,
                                                            "2024-06-30 00:00:00").collect()}
    assert out["retention_what_if_simulator_empty"].failed_rows == 1
    assert out["dim_customer_null_customer_id"].failed_rows == 1 and not out["dim_customer_null_customer_id"].passed
    assert out["fct_churn_training_null_label"].passed


def test_global_row_number_matches_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 2000).select(
        (F.col("id") % 7).alias("g"), ((F.col("id") * 37) % 101).alias("v"), F.col("id").alias("k"))
    order = [F.col("v").desc(), F.col("k").asc()]
    got = global_row_number(df, order, partition_by=["g"], out="rn", num_partitions=5)
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(got.collect()) == sorted(want.collect())
    weighted = global_row_number(df, [F.col("k").asc()], weight=F.col("v"), out="cum", num_partitions=6)
    want_w = df.withColumn("cum", F.sum("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted((r.k, r.cum) for r in weighted.collect()) == sorted((r.k, r.cum) for r in want_w.collect())


def test_latest_per_key_nulls_lowest(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", 2, 2), ("b", None, 3)], "k string, o int, v int")
    assert sorted((r.k, r.v) for r in latest_per_key(df, ["k"], ["o"]).collect()) == [("a", 2), ("b", 3)]


def test_shortlist_equals_selected_rows_of_full_ranking(spark):
    rows = [(f"R{i:03d}", (i % 17) / 17, float(10 + i % 7)) for i in range(300)]
    priced = retention.price_actions(retention.action_list(scores(spark, rows), spark.createDataFrame([], TRAIN_DDL)))
    full = retention.rank_interventions(priced, capacity=50).where("selected_for_intervention")
    top = retention.shortlist(priced, capacity=50)
    assert sorted(full.collect()) == sorted(top.collect())
    assert sorted(retention.scenario_grid(priced).collect()) == sorted(
        retention.scenario_grid(retention.rank_interventions(priced)).collect())


def test_empty_inputs_give_empty_or_null_results(spark):
    empty_scores = spark.createDataFrame([], SCORE_DDL)
    empty_training = spark.createDataFrame([], TRAIN_DDL)
    priced = retention.price_actions(retention.action_list(empty_scores, empty_training))
    assert retention.rank_interventions(priced).count() == 0
    assert retention.scenario_grid(priced).count() == 0
    assert retention.capacity_marginal_gain(retention.scenario_grid(priced)).count() == 0
    exact = monitoring.score_distribution_exact(empty_scores, SNAP).first()
    assert exact.prob_deciles is None and exact.scored_customers == 0
    approx = monitoring.score_distribution(empty_scores, SNAP).first()
    assert approx.prob_deciles is None and approx.scored_customers == 0
    top = monitoring.top_decile_quality(empty_scores, empty_training, SNAP).first()
    assert top.scored_customers == 0 and top.precision_at_10 is None


def test_normalize_predictions_rules(spark):
    predictions = spark.createDataFrame(
        [(SNAP, "c1", 5.0, ([0.2, 0.8],)), (SNAP, "c1", 5.0, ([0.2, 0.8],)), (SNAP, "c2", 5.0, ([0.2],)), (SNAP, "c3", None, None)],
        "snapshot_date date, customer_id string, monthly_mrr double, predicted_churned_30d struct<scores: array<double>>")
    rows = {r.customer_id: r for r in scoring.normalize_predictions(predictions).collect()}
    assert {k: r.predicted_prob for k, r in rows.items()} == {"c1": 0.8, "c2": None, "c3": None}
    assert rows["c1"].mrr_at_risk == 4.0
    explicit = scoring.normalize_predictions(predictions, F.lit(0.5)).where("customer_id = 'c1'").first()
    assert explicit.mrr_at_risk == 2.5
    with pytest.raises(AnalysisException):
        scoring.normalize_predictions(predictions.drop("predicted_churned_30d"))


def test_marginal_gains_follow_the_grid_given(spark):
    rows = [(f"G{i:04d}", 0.9, 1000.0) for i in range(120)]
    priced = retention.price_actions(retention.action_list(scores(spark, rows), spark.createDataFrame([], TRAIN_DDL)))
    gain = retention.capacity_marginal_gain(retention.scenario_grid(priced, capacities=[50, 1000], thresholds=[0.5])).first()
    assert (gain.base_capacity, gain.new_capacity) == (50, 1000)
    assert gain.marginal_net_value == pytest.approx(70 * (0.9 * 1000 * 0.07 - 2.0))


def test_shortlists_of_several_snapshots_and_large_cohorts_are_whole(spark):
    training = spark.createDataFrame([], TRAIN_DDL)
    day = scores(spark, [(f"L{i:04d}", 0.9, 100.0 + i) for i in range(700)])
    both = day.union(day.withColumn("snapshot_date", F.lit(dt.date(2024, 4, 7))))
    decisions = retention.rank_interventions(retention.price_actions(retention.action_list(both, training)), capacity=600)
    customers = day.select("customer_id", F.lit("pro").alias("plan_tier"), F.lit("US").alias("country"), F.lit("x").alias("industry"))
    listed = reports.intervention_shortlist(decisions, customers, snapshot_dates=[SNAP, dt.date(2024, 4, 7)])
    assert listed.count() == 1200
    assert retention.top_interventions(decisions, 600).count() == 600
    groups = reports.explore(decisions, "decisions", ["snapshot_date", "customer_id"], ["count"], customers=customers)
    assert groups.count() == 1400


@pytest.mark.parametrize("fact", sorted(catalog.FACTS))
def test_explore_offers_every_published_table(spark, fact):
    measures = list(reports.EXPLORE_MEASURES[fact])
    found = catalog.explore(spark, data_dir("sf0.001"), fact=fact, dimensions=(), measures=measures, sort=()).collect()
    assert len(found) == 1 and found[0][measures[0]] is not None


def test_period_deciles_keep_their_rank_error(spark):
    rng = random.Random(5)
    rows = [(dt.date(2024, 4, 7) + dt.timedelta(days=7 * (i % 12)), round(rng.betavariate(2, 5 + i % 3), 3)) for i in range(60_000)]
    sketches = monitoring.score_sketches(spark.createDataFrame([*rows, (SNAP, None)], "snapshot_date date, predicted_prob double"))
    found = {(r.period, r.period_start): r for r in monitoring.period_deciles(sketches).collect()}
    assert found.keys() == {("month", dt.date(2024, m, 1)) for m in (4, 5, 6)} | {("quarter", dt.date(2024, 4, 1))}
    scores = sorted(p for _, p in rows)
    quarter = found["quarter", dt.date(2024, 4, 1)]
    assert quarter.scored_rows == len(rows) and (quarter.prob_deciles[0], quarter.prob_deciles[-1]) == (scores[0], scores[-1])
    for i, boundary in enumerate(quarter.prob_deciles):  # equal scores take up a range of ranks
        assert bisect_left(scores, boundary) / len(scores) - 0.01 <= i / 10 <= bisect_right(scores, boundary) / len(scores) + 0.01


def test_score_drift_worked_example(spark):
    rows = [(dt.date(2024, 1, 1), p) for p in (0.1, 0.1, 0.2, 0.9)] + [(dt.date(2024, 1, 8), p) for p in (0.1, 0.2, 0.2, 0.9, None)]
    rows.append((dt.date(2024, 1, 15), None))
    out = monitoring.score_drift(spark.createDataFrame(rows, "snapshot_date date, predicted_prob double")).orderBy("snapshot_date").collect()
    assert [r.previous_date.day for r in out] == [1, 8]
    assert out[0].max_gap == pytest.approx(0.25) and out[0].mean_shift == pytest.approx(0.025)
    assert out[1].max_gap is None and out[1].mean_shift is None


def test_backtest_of_the_newest_snapshot_agrees_with_its_decisions(spark):
    folder = data_dir("sf0.001")
    newest = catalog.backtest_outreach(spark, folder).orderBy(F.desc("snapshot_date")).first()
    chosen = catalog.rank_interventions(spark, folder).where(
        (F.col("snapshot_date") == newest.snapshot_date) & F.col("selected_for_intervention"))
    expected = chosen.agg(F.count("*"), F.sum("expected_mrr_saved"), F.sum("action_cost")).first()
    assert (newest.selected_customers, newest.total_expected_mrr_saved, newest.total_action_cost) == pytest.approx(tuple(expected))


def test_backtest_without_cancellations_has_no_recall(spark):
    scored = spark.sql("select date'2024-05-05' snapshot_date, 'a' customer_id, 0.5d predicted_prob, 10d monthly_mrr, 5d mrr_at_risk")
    training = spark.sql("select date'2024-05-12' snapshot_date, 'a' customer_id, -0.9d usage_drop_pct, 3L failed_invoices_90d, 0d avg_resolution_hours_30d")
    out = retention.backtest_outreach(scored, training, scored.withColumn("churned_30d", F.lit(0))).first()
    # features of a later snapshot are not known yet, so the general action's cost applies
    assert (out.precision, out.recall, out.total_action_cost) == (0.0, None, 2.0)
