"""The command-line runner."""

import os

from keepwise.__main__ import main
from tests.conftest import data_dir


def test_query_command_writes_result(spark, workdir):
    out = os.path.join(workdir, "grid")
    assert main(["query", "scenario_grid", "--raw", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_backfill_command_publishes_dates(spark, workdir):
    wh = os.path.join(workdir, "wh")
    assert main(["health-backfill", "--raw", data_dir("sf0.001"), "--warehouse", wh,
                 "--dates", "2024-06-23", "2024-06-30"]) == 0
    dates = {r.snapshot_date.isoformat() for r in
             spark.read.parquet(os.path.join(wh, "mart", "customer_health")).collect()}
    assert dates == {"2024-06-23", "2024-06-30"}


def test_load_landing_command(spark, workdir):
    # Made-up two-row export.
    csv = os.path.join(workdir, "export.csv")
    with open(csv, "w") as fh:
        fh.write("customerID,SeniorCitizen,tenure,MonthlyCharges,Contract,InternetService,Churn\n")
        fh.write("X1,0,5,10.0,One year,DSL,No\nX2,1,7,12.5,Two year,No,Yes\n")
    wh = os.path.join(workdir, "wh")
    assert main(["load-landing", "--csv", csv, "--warehouse", wh]) == 0
    from keepwise.plans import catalog

    subs = catalog.subscriptions(spark, os.path.join(wh, "raw"))
    assert sorted(r.customer_id for r in subs.collect()) == ["X1", "X2"]
