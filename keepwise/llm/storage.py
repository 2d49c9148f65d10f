"""Intermediate tables in the folder that all executors share.

Operators that read a costly intermediate result more than once write it as a
Parquet table under the session's checkpoint folder.  A lost executor then costs
its running tasks only, and the lineage before the table is never run again.
"""

from __future__ import annotations

import atexit

from pyspark import SparkContext
from pyspark.sql import DataFrame

from keepwise.sources.warehouse import run_workspace

_written: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of this run and read back with the same columns."""
    spark = df.sparkSession
    path = run_workspace(spark, name)
    if not _written:
        atexit.register(_remove_written)
    _written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _remove_written() -> None:
    """At the end of the process, delete the folders that ``stored`` made in it."""
    context = SparkContext._active_spark_context
    if context is None or context._jsc is None:
        return
    jvm = context._jvm
    for path in _written:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
