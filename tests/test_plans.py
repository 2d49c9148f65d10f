"""Physical-plan checks: pruning and pushdown reach the scan, hot paths stay in the JVM."""

from keepwise.plans import catalog
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_usage_daily_prunes_and_pushes_down(spark):
    text = plan_text(catalog.usage_daily(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,event_ts:timestamp>" in text
    assert "LessThan(event_ts," in text and "IsNotNull(customer_id)" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text


def test_decision_chain_has_no_python_and_partial_top_k(spark):
    folder = data_dir("sf0.001")
    for name in ("rank_interventions", "scenario_grid", "health_snapshot", "top_decile_quality"):
        text = plan_text(getattr(catalog, name)(spark, folder))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name
    grid = plan_text(catalog.scenario_grid(spark, folder))
    assert "WindowGroupLimit" in grid


def test_shortlist_rank_is_not_a_single_partition_window(spark):
    text = plan_text(catalog.rank_interventions(spark, data_dir("sf0.001")))
    assert "rangepartitioning" in text.lower() or "ExistingRDD" in text or "Scan ExistingRDD" in text
    assert "row_number()" not in text
