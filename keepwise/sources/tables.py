"""Raw input tables.

Each raw table is read by name from a folder of Parquet files
(``<root>/<name>.parquet``) and projected onto its declared schema, so later
column pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LANDING_COLUMNS = (
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure", "PhoneService",
    "MultipleLines", "InternetService", "OnlineSecurity", "OnlineBackup", "DeviceProtection",
    "TechSupport", "StreamingTV", "StreamingMovies", "Contract", "PaperlessBilling",
    "PaymentMethod", "MonthlyCharges", "TotalCharges", "Churn",
)

# Declared column types of every raw table this library reads.
RAW_SCHEMAS: dict[str, str] = {
    "subscriber_landing": ", ".join(f"{c} string" for c in LANDING_COLUMNS),
    "usage_events": "event_id string, customer_id string, event_ts timestamp, event_type string",
    "usage_messages": "message_id string, publish_ts timestamp, value string",
    "invoices": "invoice_id string, customer_id string, invoice_date date, amount double, status string",
    "support_tickets": (
        "ticket_id long, customer_id string, created_at timestamp, priority string, "
        "resolution_hours double"
    ),
    "batch_predictions": (
        "snapshot_date date, customer_id string, monthly_mrr double, churned_30d long, "
        "predicted_churned_30d struct<classes: array<string>, scores: array<double>>"
    ),
    "eval_documents": "model_name string, document string",
    "model_metrics_log": (
        "run_ts timestamp, model_name string, auc double, log_loss double, precision double, "
        "recall double"
    ),
}


def raw_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def _declared_columns(name: str) -> list[tuple[str, str]]:
    """(column, type) pairs of a raw table's declared schema, split at top-level commas."""
    parts, depth, current = [], 0, ""
    for ch in RAW_SCHEMAS[name]:
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            parts.append(current)
            current = ""
        else:
            current += ch
    parts.append(current)
    return [tuple(p.strip().split(" ", 1)) for p in parts]


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared columns and types.

    Passing the declared schema skips schema inference from file footers, and
    every later projection prunes the Parquet read.
    """
    ddl = ", ".join(f"`{c}` {t}" for c, t in _declared_columns(name))
    return spark.read.schema(ddl).parquet(raw_path(root, name))


def load_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a subscriber export CSV with one header row; every column is read as text.

    A missing file raises, so a refresh never runs on a stale landing table.
    """
    df = spark.read.option("header", True).option("inferSchema", False).csv(path)
    missing = [c for c in ("customerID", "tenure", "MonthlyCharges", "Churn") if c not in df.columns]
    if missing:
        raise ValueError(f"landing file {path} lacks columns {missing}")
    return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c)
                       for c in LANDING_COLUMNS])
