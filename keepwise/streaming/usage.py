"""Usage events from the message stream.

Messages carry UTF-8 JSON objects with ``event_id``, ``customer_id``,
``event_ts`` (UTC text ``yyyy-MM-dd HH:mm:ss``) and ``event_type``.

* ``ingest_usage_stream`` decodes messages and appends them to the raw stream
  table.  It is stateless: redelivered, late and old events are appended like
  any other, and a value that is not a JSON object gives no row.
* ``stream_usage_daily`` counts each micro-batch per customer and day and writes
  the counts into that batch's own folder (replaced when a batch is replayed).
  The current daily table is their sum, so late events count and no state grows.

Both jobs checkpoint progress, so a stop and restart neither loses nor
repeats messages.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepwise.functions import utc_date, utc_timestamp_from_text
from keepwise.sources.tables import RAW_SCHEMAS

EVENT_COLUMNS = ("event_id", "customer_id", "event_ts", "event_type")


_EVENT = "struct<event_id string, customer_id string, event_ts string, event_type string>"


def decode_usage_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode message values into usage events; works on batch and streaming frames.

    A value counts when it is exactly one JSON object.  Fields keep their text as
    sent (a JSON number becomes its decimal text); a missing or NULL field, or a
    time in any other form, is NULL; unknown fields are dropped.  Columns of ``keep``
    follow those of the event.
    """
    # Text after the object spoils the enclosing object; a second or a broken one shows in the array.
    alone = F.from_json(F.concat(F.lit('{"v":'), "value", F.lit("}")), f"v {_EVENT}, broken string",
                        {"columnNameOfCorruptRecord": "broken"})
    listed = F.from_json(F.concat(F.lit("["), "value", F.lit("]")), f"array<{_EVENT}>")
    event = messages.select(*keep, alone.alias("alone"), listed.alias("listed")).where(
        "alone.broken is null and alone.v is not null and size(listed) = 1 and listed[0] is not null").select("alone.v.*", *keep)
    return event.select(
        "event_id", "customer_id", utc_timestamp_from_text(F.col("event_ts")).alias("event_ts"), "event_type", *keep)


def read_message_stream(spark: SparkSession, folder: str, name: str = "usage_messages",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of message files ``<name>.parquet`` (or a folder of them) under ``folder``."""
    reader = spark.readStream.schema(RAW_SCHEMAS["usage_messages"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = os.path.join(folder, name + ".parquet")
    if _is_directory(spark, path):
        return reader.parquet(path)
    # A single file: stream the folder, keeping only that file name.
    return reader.option("pathGlobFilter", name + ".parquet").parquet(folder)


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory on whatever file system it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(folder).isDirectory()


def ingest_usage_stream(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Append decoded usage events to the Parquet table at ``path``.

    The file sink and checkpoint together make the append exactly-once across restarts.
    """
    writer = (
        decode_usage_messages(messages)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time
                                                                                     or "1 minute")
    return writer.start()


def stream_usage_daily(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                       processing_time: str | None = None) -> StreamingQuery:
    """Count each micro-batch's usage per customer and day into the table of partial counts at ``path``.

    Nothing is kept between batches.  A batch that is run again after a failure
    replaces its own folder, so no event counts twice.
    """
    events = decode_usage_messages(messages).where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("customer_id", utc_date("event_ts").alias("usage_date")).agg(F.count("*").alias("usage_events"))
        counts.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_counts)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time
                                                                                     or "1 minute")
    return writer.start()


def read_stream_usage_daily(spark: SparkSession, path: str) -> DataFrame:
    """Current daily usage counts: the sum of all batches' partial counts."""
    return spark.read.parquet(path).groupBy("customer_id", "usage_date").agg(F.sum("usage_events").alias("usage_events"))


def compact_stream_usage_daily(spark: SparkSession, changes: str, table: str) -> DataFrame:
    """Write the current daily usage table at ``table`` from the partial counts at ``changes``."""
    read_stream_usage_daily(spark, changes).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
