"""Hand-worked cases for staging, marts and health features (as_of 2024-03-31)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from keepwise.functions import stable_hash
from keepwise.operators import features, marts, staging
from keepwise.sources.tables import LANDING_COLUMNS

AS_OF = dt.date(2024, 3, 31)


def landing(spark, rows):
    """Subscriber export rows given as dicts of the columns that matter; the rest are NULL."""
    full = [tuple(r.get(c) for c in LANDING_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in LANDING_COLUMNS))


# Made-up subscribers covering trimming, empty ranges, caps and unparseable charges.
EDGE_ROWS = [
    {"customerID": " A1 ", "SeniorCitizen": "0", "tenure": "0", "MonthlyCharges": "20.0", "Contract": "Month-to-month",
     "InternetService": "No", "Churn": "No"},
    {"customerID": "A2", "SeniorCitizen": "1", "tenure": "1", "MonthlyCharges": "72.5", "Contract": "Month-to-month",
     "InternetService": "DSL", "Churn": " YES "},
    {"customerID": "A3", "SeniorCitizen": "0", "tenure": "5", "MonthlyCharges": "2.0", "Contract": "ONE YEAR",
     "InternetService": "No", "Churn": "No"},
    {"customerID": "A4", "SeniorCitizen": "0", "tenure": "72", "MonthlyCharges": "118.0", "Contract": "Two year",
     "InternetService": "Fiber", "Churn": "true"},
    {"customerID": "A5", "SeniorCitizen": "0", "tenure": "12", "MonthlyCharges": "n/a", "Contract": None,
     "InternetService": None, "Churn": None},
]


def test_stable_hash_value(spark):
    assert spark.range(1).select(stable_hash(F.lit("C000000001"))).first()[0] == 24492235


def test_clean_and_dimension(spark):
    clean = staging.clean_subscribers(landing(spark, EDGE_ROWS))
    rows = {r.customer_id: r for r in clean.collect()}
    assert set(rows) == {"A1", "A2", "A3", "A4", "A5"}
    assert rows["A2"].cancel_label == "yes" and rows["A5"].monthly_mrr is None
    dims = {r.customer_id: r for r in staging.customer_dimension(clean, AS_OF).collect()}
    assert [dims[k].plan_tier for k in ("A1", "A2", "A3", "A4", "A5")] == ["basic", "basic", "pro", "enterprise", "basic"]
    assert dims["A2"].company_size == 50
    subs = {r.customer_id: r for r in staging.subscriptions(clean, AS_OF).collect()}
    assert subs["A2"].status == "canceled"
    assert subs["A2"].start_date == dt.date(2024, 2, 29)
    assert subs["A2"].cancel_date == dt.date(2024, 3, 29)


def test_duplicate_ids_keep_longest_tenure(spark):
    # Made-up repeated export of one id with different tenure and charges, plus rows without an id.
    rows = [
        {"customerID": "B1", "tenure": "3", "MonthlyCharges": "10"},
        {"customerID": "B1\t", "tenure": "7", "MonthlyCharges": None},
        {"customerID": "B1", "tenure": "7", "MonthlyCharges": "5"},
        {"customerID": None, "tenure": "9"},
        {"customerID": "  ", "tenure": "9"},
    ]
    subs = staging.subscriptions(staging.clean_subscribers(landing(spark, rows)), AS_OF).collect()
    assert len(subs) == 1 and subs[0].monthly_mrr == 5.0


def events(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", c, ts, "login") for i, (c, ts) in enumerate(rows)],
        "event_id string, customer_id string, event_ts timestamp, event_type string",
    )


def at(d: dt.date, hour: int = 12) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, hour)


def test_usage_trend_flat_and_stopped(spark):
    flat = [("U1", at(AS_OF - dt.timedelta(days=k))) for k in range(61)]
    stopped = [("U2", at(AS_OF - dt.timedelta(days=k))) for k in range(31, 61)]
    late = [("U1", at(AS_OF + dt.timedelta(days=2)))]
    out = {r.customer_id: r for r in features.usage_trend(events(spark, flat + stopped + late), AS_OF).collect()}
    assert out["U1"].usage_30d == 31 and out["U1"].usage_prev_30d == 30
    assert abs(out["U1"].usage_drop_pct - 1 / 30) < 1e-12
    assert out["U2"].usage_30d is None and out["U2"].usage_drop_pct is None


def test_usage_daily_skips_null_customer_and_future(spark):
    rows = [("U1", at(AS_OF)), ("U1", at(AS_OF)), (None, at(AS_OF)), ("U1", at(AS_OF + dt.timedelta(days=1), 0))]
    out = marts.usage_daily(events(spark, rows), AS_OF).collect()
    assert [(r.customer_id, r.usage_date, r.usage_events) for r in out] == [("U1", AS_OF, 2)]


def test_recent_failed_invoices_window(spark):
    invoices = spark.createDataFrame(
        [("i1", "C", dt.date(2023, 11, 30), 10.0, "failed"), ("i2", "C", dt.date(2023, 12, 1), 10.0, " FAILED"),
         ("i3", "C", dt.date(2024, 4, 1), 10.0, "failed")],
        "invoice_id string, customer_id string, invoice_date date, amount double, status string",
    )
    out = features.recent_failed_invoices(invoices, AS_OF).collect()
    assert [(r.customer_id, r.failed_invoices_90d) for r in out] == [("C", 1)]


def test_recent_resolution_hours_mean_of_monthly_means(spark):
    tickets = spark.createDataFrame(
        [(1, "C", at(dt.date(2024, 2, 3)), "high", 10.0), (2, "C", at(dt.date(2024, 2, 9)), "low", 20.0),
         (3, "C", at(dt.date(2024, 3, 5)), "low", 90.0), (4, "C", at(dt.date(2024, 3, 6)), "low", None)],
        "ticket_id long, customer_id string, created_at timestamp, priority string, resolution_hours double",
    )
    out = features.recent_resolution_hours(tickets, AS_OF).collect()
    assert out[0].avg_resolution_hours_30d == 52.5


def test_training_set_minimum_tenure_days(spark):
    health = spark.createDataFrame(
        [("K1", AS_OF, 10.0, None, 0, 0.0, "active", AS_OF - dt.timedelta(days=13)),
         ("K2", AS_OF, 10.0, None, 0, 0.0, "canceled", AS_OF - dt.timedelta(days=14))],
        "customer_id string, snapshot_date date, monthly_mrr double, usage_drop_pct double, "
        "failed_invoices_90d long, avg_resolution_hours_30d double, status string, start_date date",
    )
    out = features.training_set(health).collect()
    assert [(r.customer_id, r.churned_30d, r.usage_drop_pct) for r in out] == [("K2", 1, 0.0)]


def test_backfill_dates_see_only_their_past(spark):
    clean = staging.clean_subscribers(landing(spark, [{"customerID": "Z", "tenure": "30", "MonthlyCharges": "9"}]))
    ev = events(spark, [("Z", at(dt.date(2024, 3, 1))), ("Z", at(dt.date(2024, 3, 20)))])
    empty_inv = spark.createDataFrame([], "invoice_id string, customer_id string, invoice_date date, amount double, "
                                          "status string")
    empty_tix = spark.createDataFrame([], "ticket_id long, customer_id string, created_at timestamp, priority string, "
                                          "resolution_hours double")
    dates = [dt.date(2024, 3, 10), dt.date(2024, 3, 31)]
    out = features.health_features(clean, ev, empty_inv, empty_tix, dates)
    single = [features.health_snapshot(clean, ev, empty_inv, empty_tix, d).first() for d in dates]
    multi = {r.snapshot_date: r for r in out.collect()}
    for d, one in zip(dates, single):
        assert multi[d].usage_drop_pct == one.usage_drop_pct


def test_quarantine_reasons_and_retention_curve(spark):
    columns = ["customerID", "SeniorCitizen", "tenure", "MonthlyCharges", "Contract", "InternetService", "Churn"]
    # Made-up export rows.
    rows = [("A", "0", "1", "5.0", "One year", "DSL", "Yes"), ("B", "0", "2", "5.0", "One year", "DSL", "No"),
            ("C ", "0", "3", "6", "One year", "DSL", "yes"), ("C", "0", "2", "9", "One year", "DSL", "No"),
            (" ", "0", "2", "9", "One year", "DSL", "No"), ("D", "0", "2", "72,50", "One year", "DSL", "No")]
    landing = spark.createDataFrame(rows, columns)
    judged = staging.judge_subscribers(landing)
    assert sorted((r.customer_id or "", r.reason or "") for r in judged.collect()) == [
        ("", "missing_id"), ("A", ""), ("B", ""), ("C", ""), ("C", "superseded"), ("D", "bad_number")]
    accepted = judged.where("reason is null").select(*columns)
    curve = staging.retention_curve(staging.clean_subscribers(accepted)).orderBy("tenure_months").collect()
    assert [(r.at_risk, r.canceled) for r in curve] == [(3, 1), (2, 0), (1, 1)]
    assert [r.kept_share for r in curve] == pytest.approx([2 / 3, 2 / 3, 0.0])
