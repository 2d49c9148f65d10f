"""Published tables.

Tables live in five layers (raw, staging, mart, ml, monitoring) under one root
folder, one Parquet directory per table.  Full rebuilds replace a table,
snapshot tables replace only the partitions of the dates they were built for,
and the model metrics log is append-only.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LAYERS = ("raw", "staging", "mart", "ml", "monitoring")

METRICS_LOG_SCHEMA = (
    "run_ts timestamp, model_name string, auc double, log_loss double, precision double, "
    "recall double"
)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    A local session without that setting checkpoints under its warehouse folder
    (``spark.sql.warehouse.dir``); on a cluster it is an error to leave it out.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if not named and not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(named or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return sc.getCheckpointDir()


def run_workspace(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run of a job."""
    return os.path.join(checkpoint_root(spark), "keepwise-runs", f"{name}-{uuid.uuid4().hex[:12]}")


def publish_table(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: str | None = None,
    values: Iterable = (),
) -> str:
    """Create or replace table ``layer.name`` under ``root``.

    With ``partition_by`` only the partitions present in ``df`` and those of
    ``values`` are replaced, so re-running a snapshot job for one date leaves other
    dates untouched, and a date of ``values`` without rows ends up empty.  Stored rows
    go only when the new ones are complete: a write that fails changes nothing.
    """
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    path = os.path.join(root, layer, name)
    if partition_by:
        schema = df.drop(partition_by).schema
        folders = [os.path.join(path, f"{partition_by}={value}") for value in values]
        before = [_data_files(df.sparkSession, folder, schema) for folder in folders]
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
        # An empty file for each date without new rows clears its old ones and gives readers the schema.
        empty = df.sparkSession.createDataFrame([], schema)
        for folder, files in zip(folders, before):
            if _data_files(df.sparkSession, folder, schema) == files:
                empty.write.mode("overwrite").parquet(folder)
    else:
        df.write.mode("overwrite").parquet(path)
    return path


def _data_files(spark: SparkSession, folder: str, schema: StructType) -> set[str]:
    """Names of a folder's data files, which differ from one write to the next; none when it does not exist."""
    try:
        return set(spark.read.schema(schema).parquet(folder).inputFiles())
    except AnalysisException:
        return set()


def read_table(spark: SparkSession, root: str, layer: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, layer, name))


def append_model_metrics(metrics: DataFrame, path: str) -> str:
    """Append rows to the model metrics log at ``path``; the log is created when absent.

    ``metrics`` may use ``roc_auc`` for ``auc``; a metric it lacks is written as
    a NULL double.  Earlier rows are never rewritten.
    """
    cols = set(metrics.columns)
    auc = F.col("auc") if "auc" in cols else (F.col("roc_auc") if "roc_auc" in cols else F.lit(None))
    out = metrics.select(
        F.col("run_ts").cast("timestamp").alias("run_ts"),
        F.col("model_name").cast("string").alias("model_name"),
        auc.cast("double").alias("auc"),
        *[
            (F.col(c) if c in cols else F.lit(None)).cast("double").alias(c)
            for c in ("log_loss", "precision", "recall")
        ],
    )
    out.write.mode("append").parquet(path)
    return path


class Warehouse:
    """A root folder of published tables, addressed by layer and name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def publish(self, df: DataFrame, layer: str, name: str, partition_by: str | None = None,
                values: Iterable = ()) -> DataFrame:
        publish_table(df, self.root, layer, name, partition_by, values)
        return self.read(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return read_table(self.spark, self.root, layer, name)

    def exists(self, layer: str, name: str) -> bool:
        """Whether table ``layer.name`` has been published (its folder holds readable data)."""
        try:
            self.spark.read.parquet(self.path(layer, name)).schema
        except AnalysisException:
            return False
        return True

    def metrics_log_path(self) -> str:
        return self.path("monitoring", "model_metrics_history")

    def read_metrics_log(self) -> DataFrame:
        if not self.exists("monitoring", "model_metrics_history"):
            return self.spark.createDataFrame([], METRICS_LOG_SCHEMA)
        return self.read("monitoring", "model_metrics_history")
