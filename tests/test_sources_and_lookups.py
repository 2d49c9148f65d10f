"""Sources and sinks, id sequences and the risk lookups."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keepwise.operators import retention, staging
from keepwise.operators.ordering import sequence_ids
from keepwise.sources import Warehouse, append_model_metrics, load_landing_csv, publish_table, read_table


def test_landing_csv_round_trip(spark, workdir):
    # Made-up export rows with a padded id, a blank charge and a label in odd case.
    path = os.path.join(workdir, "landing.csv")
    with open(path, "w") as fh:
        fh.write("customerID,SeniorCitizen,tenure,MonthlyCharges,Contract,InternetService,Churn\n")
        fh.write(" A1 ,0,3,20.5,One year,DSL, YES \n")
        fh.write("A2,1,0, ,Month-to-month,No,No\n")
    clean = {r.customer_id: r for r in staging.clean_subscribers(load_landing_csv(spark, path)).collect()}
    assert clean["A1"].monthly_mrr == 20.5 and clean["A1"].cancel_label == "yes" and clean["A1"].tenure == 3
    assert clean["A2"].monthly_mrr is None and clean["A2"].senior_citizen == 1


def test_landing_csv_without_required_columns_fails(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    with open(path, "w") as fh:
        fh.write("id,value\n1,2\n")
    with pytest.raises(ValueError):
        load_landing_csv(spark, path)


def test_metrics_log_appends_and_fills_missing(spark, workdir):
    log = os.path.join(workdir, "log")
    rows = spark.createDataFrame([(dt.datetime(2024, 1, 1), "m", 0.7, 0.5)],
                                 "run_ts timestamp, model_name string, roc_auc double, recall double")
    append_model_metrics(rows, log)
    append_model_metrics(rows, log)
    out = spark.read.parquet(log).collect()
    assert len(out) == 2
    assert out[0].auc == 0.7 and out[0].recall == 0.5 and out[0].precision is None and out[0].log_loss is None


def test_publish_replaces_only_given_partitions(spark, workdir):
    first = spark.createDataFrame([(dt.date(2024, 1, 1), 1), (dt.date(2024, 1, 2), 2)], "snapshot_date date, v int")
    publish_table(first, workdir, "mart", "t", partition_by="snapshot_date")
    second = spark.createDataFrame([(dt.date(2024, 1, 2), 3)], "snapshot_date date, v int")
    publish_table(second, workdir, "mart", "t", partition_by="snapshot_date")
    rows = sorted((r.snapshot_date.day, r.v) for r in read_table(spark, workdir, "mart", "t").collect())
    assert rows == [(1, 1), (2, 3)]
    with pytest.raises(ValueError):
        publish_table(first, workdir, "nowhere", "t")


def test_empty_snapshots_can_be_read_and_replace_their_date_only(spark, workdir):
    day, other = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = spark.createDataFrame([(day, 1), (other, 2)], "snapshot_date date, v int")
    publish_table(rows.limit(0), workdir, "mart", "t", "snapshot_date", [day])
    assert read_table(spark, workdir, "mart", "t").count() == 0
    publish_table(rows, workdir, "mart", "t", "snapshot_date", [day, other])
    publish_table(rows.limit(0), workdir, "mart", "t", "snapshot_date", [day])
    assert [r.v for r in read_table(spark, workdir, "mart", "t").collect()] == [2]


def test_sequence_ids_plain_and_weighted(spark):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", 0), ("d", 1)], "k string, n int")
    plain = {r.k: r.id for r in sequence_ids(df, [F.col("k").asc()], "X", 3).collect()}
    assert plain == {"a": "X001", "b": "X002", "c": "X003", "d": "X004"}
    weighted = {r.k: r.id for r in sequence_ids(df, [F.col("k").asc()], "Y", 2, weight=F.col("n")).collect()}
    assert weighted == {"a": "Y01", "b": "Y04", "c": "Y06", "d": "Y06"}
    wide = sequence_ids(spark.range(12).select(F.col("id").cast("string").alias("k")), [F.col("k").asc()], "Z", 1)
    assert sorted(r.id for r in wide.collect())[-1] == "Z9" and wide.where("id = 'Z12'").count() == 1


SCORES = "snapshot_date date, customer_id string, predicted_prob double, monthly_mrr double, mrr_at_risk double"


def test_customer_risk_and_top_interventions(spark):
    old, new = dt.date(2024, 6, 23), dt.date(2024, 6, 30)
    scores = spark.createDataFrame(
        [(old, "A", 0.9, 10.0, 9.0), (new, "A", 0.2, 10.0, 2.0), (new, "B", 0.8, 100.0, 80.0)], SCORES)
    empty_training = spark.createDataFrame(
        [], "snapshot_date date, customer_id string, usage_drop_pct double, failed_invoices_90d long, "
            "avg_resolution_hours_30d double, churned_30d long")
    decisions = retention.rank_interventions(retention.price_actions(retention.action_list(scores, empty_training)),
                                             capacity=1)
    risk = {r.customer_id: r for r in retention.customer_risk(scores, decisions, decisions, ["A", "Z"]).collect()}
    assert list(risk) == ["A"] and risk["A"].snapshot_date == new and risk["A"].predicted_prob == 0.2
    top = retention.top_interventions(decisions, limit=5).collect()
    assert [(r.customer_id, r.priority_rank) for r in top] == [("B", 1)]
    with pytest.raises(ValueError):
        retention.top_interventions(decisions, limit=0)


def test_explore_joins_customers_only_when_needed(spark):
    from keepwise.operators import reports

    snap = dt.date(2024, 6, 30)
    scores = spark.createDataFrame(
        [(snap, "A", 0.9, 10.0, 9.0), (snap, "B", 0.5, 20.0, 10.0), (snap, "C", 0.75, 4.0, 3.0)], SCORES)
    customers = spark.createDataFrame([("A", "US", "Telecom", "pro"), ("B", "US", "Telecom", "basic")],
                                      "customer_id string, country string, industry string, plan_tier string")
    by_tier = reports.explore(scores, "scores", ["plan_tier"], ["count", "high_risk_count", "total_mrr_at_risk"],
                              sort=[("total_mrr_at_risk", True)], customers=customers).collect()
    assert [(r.plan_tier, r["count"], r.high_risk_count, r.total_mrr_at_risk) for r in by_tier] == [
        ("basic", 1, 0, 10.0), ("pro", 1, 1, 9.0), (None, 1, 1, 3.0)]
    plain = reports.explore(scores, "scores", ["snapshot_date"], ["avg_predicted_prob"], customers=customers)
    assert "plan_tier" not in plain.columns and "country" not in str(plain._jdf.queryExecution().optimizedPlan())
    filtered = reports.explore(scores, "scores", [], ["count"], filters={"plan_tier": ["pro"]}, customers=customers)
    assert filtered.first()["count"] == 1
    with pytest.raises(ValueError):
        reports.explore(scores, "scores", [], ["no_such_measure"])


def test_report_filters(spark):
    from keepwise.operators import reports

    rows = [(dt.date(2024, 6, d), f"cap_{c}_thr_0{t}", c, t / 10, 1, 10.0 * c, 1.0, 10.0 * c - 1.0)
            for d in (23, 30) for c in (100, 200) for t in (6, 7)]
    grid = spark.createDataFrame(rows, "snapshot_date date, scenario_id string, capacity_limit long, "
                                       "risk_threshold double, selected_customers long, "
                                       "total_expected_mrr_saved double, total_action_cost double, "
                                       "net_expected_value double")
    ranked = reports.scenario_ranking(grid, thresholds=[0.7], snapshot_dates=["2024-06-30"]).collect()
    assert [r.scenario_id for r in ranked] == ["cap_200_thr_07", "cap_100_thr_07"]
    detail = reports.scenario_detail(grid, capacities=[100]).collect()
    assert {r.scenario_id for r in detail} == {"cap_100_thr_06", "cap_100_thr_07"}
    assert all(r.selected_customers == 2 for r in detail)


def test_failed_write_leaves_stored_dates_and_an_empty_one_clears_its_date(spark, workdir):
    wh = Warehouse(spark, workdir)
    schema = "snapshot_date date, n int"
    days = [dt.date(2024, 6, d) for d in (1, 2, 3)]

    def stored():
        return {(r.snapshot_date, r.n) for r in wh.read("mart", "days").collect()}

    wh.publish(spark.createDataFrame([(d, 1) for d in days], schema), "mart", "days", "snapshot_date", days)
    broken = spark.createDataFrame([(d, 2) for d in days], schema).withColumn(
        "n", F.when(F.col("snapshot_date") == days[2], F.raise_error(F.lit("lost")).cast("int")).otherwise(F.col("n")))
    with pytest.raises(Exception, match="lost"):
        wh.publish(broken, "mart", "days", "snapshot_date", days)
    assert stored() == {(d, 1) for d in days}
    wh.publish(spark.createDataFrame([(days[1], 3)], schema), "mart", "days", "snapshot_date", days[:2])
    assert stored() == {(days[1], 3), (days[2], 1)}
    wh.publish(spark.createDataFrame([], schema), "mart", "none", "snapshot_date", ["2024-06-01"])
    assert wh.read("mart", "none").count() == 0 and set(wh.read("mart", "none").columns) == {"n", "snapshot_date"}
