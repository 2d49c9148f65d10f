"""Data-quality checks: declared column tests, the staging gate and the recorded report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.functions import timestamp_literal


class QualityGateError(RuntimeError):
    """Raised when a staging test fails; carries the failing test names."""

    def __init__(self, failed: Sequence[str]):
        super().__init__(f"staging quality gate failed: {', '.join(failed)}")
        self.failed = list(failed)


def not_null_violations(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL, unchanged; repeated rows appear as often as they occur."""
    return df.where(F.col(column).isNull())


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def _check_row(name: str, failed: DataFrame) -> DataFrame:
    return failed.select(F.lit(name).alias("check_name"), F.col("failed_rows").cast("long").alias("failed_rows"))


def column_tests(
    tables: Mapping[str, DataFrame],
    not_null: Sequence[tuple[str, str]],
    unique: Sequence[tuple[str, str]],
) -> DataFrame:
    """One row per declared test: ``check_name``, ``failed_rows``, ``passed``.

    Not-null tests count NULL rows; unique tests count distinct non-NULL values
    held by more than one row.  Each test is a global aggregate, so the result
    has exactly one row per test.
    """
    parts: list[DataFrame] = []
    for table, column in not_null:
        failed = tables[table].agg(F.count_if(F.col(column).isNull()).alias("failed_rows"))
        parts.append(_check_row(f"not_null_{table}_{column}", failed))
    for table, column in unique:
        failed = unique_violations(tables[table], column).agg(F.count(F.lit(1)).alias("failed_rows"))
        parts.append(_check_row(f"unique_{table}_{column}", failed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failed_rows") == 0)


def enforce_gate(results: DataFrame) -> list[dict]:
    """Collect the test results (one small row per test) and raise if any failed."""
    rows = [r.asDict() for r in results.collect()]
    failed = sorted(r["check_name"] for r in rows if not r["passed"])
    if failed:
        raise QualityGateError(failed)
    return rows


def quality_report(
    customers: DataFrame,
    training: DataFrame,
    scores: DataFrame,
    decisions: DataFrame,
    scenarios: DataFrame,
    run_ts: str | dt.datetime,
) -> DataFrame:
    """Five recorded checks on the retention and model tables; the run is never stopped."""
    checks = [
        ("dim_customer_null_customer_id", customers.agg(F.count_if(F.col("customer_id").isNull()).alias("failed_rows"))),
        ("fct_churn_training_null_label", training.agg(F.count_if(F.col("churned_30d").isNull()).alias("failed_rows"))),
        ("customer_churn_scores_null_prob",
         scores.agg(F.count_if(F.col("predicted_prob").isNull()).alias("failed_rows"))),
        ("retention_decision_engine_null_roi",
         decisions.agg(F.count_if(F.col("roi_score").isNull()).alias("failed_rows"))),
        ("retention_what_if_simulator_empty",
         scenarios.agg(F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("failed_rows"))),
    ]
    out = None
    for name, failed in checks:
        part = _check_row(name, failed)
        out = part if out is None else out.unionByName(part)
    return out.select(
        timestamp_literal(run_ts).alias("checked_at"),
        "check_name",
        "failed_rows",
        (F.col("failed_rows") == 0).alias("passed"),
    )
