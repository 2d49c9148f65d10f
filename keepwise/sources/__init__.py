"""Readers and writers: raw input tables, published tables, the metrics log."""

from keepwise.sources.tables import RAW_SCHEMAS, load_landing_csv, read_raw
from keepwise.sources.warehouse import (
    Warehouse,
    append_model_metrics,
    checkpoint_root,
    publish_table,
    read_table,
)

__all__ = [
    "RAW_SCHEMAS",
    "Warehouse",
    "append_model_metrics",
    "checkpoint_root",
    "load_landing_csv",
    "publish_table",
    "read_raw",
    "read_table",
]
