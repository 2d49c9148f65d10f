"""Exact duplicates by sorting whole texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwise.llm.storage import stored

#: Copies are compared in runs of this many consecutive ids, so that no task sorts all copies of one text.
RUN_IDS = 1 << 16
PREFIX_CHARS = 32


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find documents whose whole texts are identical; the largest id of equal texts stays.

    Rows are dealt into ranges of the sorted texts, by splitters that Spark samples
    from short keys, and sorted by their whole text, so equal texts lie next to
    each other and are told apart by full comparison.  Runs of one text that ended
    up in several ranges are joined by their SHA-256 digest.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: ``doc_id, keep_id, group_size, kept, text_sha256``.  A null text
    counts as empty.  Of rows that repeat both text and id, one is kept.  An id
    that is null sorts below all others.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select(
        "*", F.substring("text", 1, PREFIX_CHARS).alias("prefix"), F.sha2("text", 256).alias("text_sha256"),
        F.floor(F.col("doc_id") / RUN_IDS).alias("run"))
    place = ["prefix", "text_sha256", "run"]
    equal = Window.partitionBy(*place, "text")
    copies = equal.orderBy(F.desc_nulls_last("doc_id"))
    runs = stored(
        keyed.repartitionByRange(*place).select(
            "doc_id", "text_sha256", F.row_number().over(copies).alias("place"), F.first("doc_id").over(copies).alias("run_id"),
            F.count("*").over(equal).alias("run_size")),
        "runs")
    groups = (runs.where("place = 1").groupBy("text_sha256")
              .agg(F.max("run_id").alias("keep_id"), F.sum("run_size").alias("group_size")))
    return runs.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"), "text_sha256")
