"""Usage sessions from the message stream.

A session is a customer's run of events with less than ``gap`` between neighbours.  Each
micro-batch first joins its own events to sessions and then merges these with the sessions that
were still open.  Sessions that no event on time can reach any more are closed and written
once; only the open ones are read again by the next batch, so the work of a batch does not grow
with the age of the stream.

Folders under ``path``:

* ``sessions``: closed sessions, a folder for each micro-batch;
* ``open``: sessions that may still grow, in two folders that batches fill in turns, so that a
  batch that is run again finds what it found before;
* ``late``: events set aside because they came too late or are dated after their message.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepwise.functions import utc_date
from keepwise.streaming.usage import decode_usage_messages

GAP = "30 minutes"
#: How long after it happened an event may be published and still count.
ON_TIME_WITHIN = "24 hours"
#: How far behind the newest message others may come.  Ids are remembered for so long to leave out
#: copies, and what comes later still is ignored, as nobody can tell whether it is a copy.
REDELIVERED_WITHIN = "7 days"

_OPEN = "customer_id string, session_start timestamp, session_end timestamp, events long, batch_id long"


def merge_sessions(pieces: DataFrame, keys: Sequence[str] = ("customer_id",), gap: str = GAP) -> DataFrame:
    """Join ``pieces`` (``session_start, session_end, events``) of equal ``keys`` that lie less than ``gap`` apart."""
    in_order = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    before = F.max("session_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("session_start") >= before + F.expr(f"interval {gap}"), F.lit(True))
    numbered = pieces.withColumn("apart", apart.cast("int")).withColumn("number", F.sum("apart").over(in_order))
    return numbered.groupBy(*keys, "number").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("events").alias("events")).drop("number")


def sessions_of(events: DataFrame, gap: str = GAP) -> DataFrame:
    """Sessions of ``customer_id, event_ts``; a busy customer's days are joined apart before they meet."""
    moments = events.groupBy("customer_id", F.col("event_ts").alias("session_start")).agg(F.count("*").alias("events"))
    days = moments.withColumns({"session_end": F.col("session_start"), "day": utc_date("session_start")})
    return merge_sessions(merge_sessions(days, ("customer_id", "day"), gap).drop("day"), gap=gap)


def stream_usage_sessions(messages: DataFrame, path: str, checkpoint: str, *, gap: str = GAP, on_time_within: str = ON_TIME_WITHIN,
                          redelivered_within: str = REDELIVERED_WITHIN, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Keep the sessions under ``path`` up to date with the message stream; ``read_usage_sessions`` returns them.

    Events count when they are published within ``on_time_within`` after they happened.  Messages
    may come in any order within ``redelivered_within``: an event that reaches a closed session is joined to it on reading.
    """
    events = (decode_usage_messages(messages.withWatermark("publish_ts", redelivered_within), keep=("message_id", "publish_ts"))
              .where("customer_id is not null and event_ts is not null").dropDuplicatesWithinWatermark(["message_id"]))
    delay = F.expr(f"interval {on_time_within}")
    on_time = F.col("publish_ts").between(F.col("event_ts"), F.col("event_ts") + delay)

    def write_sessions(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        batch.where(~on_time).write.mode("overwrite").parquet(f"{path}/late/batch_id={batch_id}")
        pieces = sessions_of(batch.where(on_time), gap)
        if batch_id:
            pieces = pieces.unionByName(_open_sessions(spark, path, batch_id - 1))
        # No event that is still to come on time can lie before this moment.
        reached = batch.agg((F.max("publish_ts") - delay - F.expr(f"interval {gap}")).alias("reached")).first().reached
        closed = F.coalesce(F.col("session_end") < F.lit(reached), F.lit(False))
        sessions = merge_sessions(pieces, gap=gap).withColumn("closed", closed).persist()
        sessions.where("closed").drop("closed").write.mode("overwrite").parquet(f"{path}/sessions/batch_id={batch_id}")
        still_open = sessions.where("not closed").drop("closed").withColumn("batch_id", F.lit(batch_id).cast("long"))
        mark = spark.createDataFrame([(None, None, None, None, batch_id)], _OPEN)  # says which batch wrote the folder
        still_open.unionByName(mark).write.mode("overwrite").parquet(_open_folder(path, batch_id))
        sessions.unpersist()
        batch.unpersist()

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write_sessions)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_usage_sessions(spark: SparkSession, path: str, gap: str = GAP) -> DataFrame:
    """All sessions so far, open ones included: ``customer_id, session_start, session_end, events``."""
    newest = spark.read.schema(_OPEN).parquet(f"{path}/open").agg(F.max("batch_id")).first()[0]
    closed = spark.read.schema(_OPEN).parquet(f"{path}/sessions").where(F.col("batch_id") <= newest).drop("batch_id")
    return merge_sessions(closed.unionByName(_open_sessions(spark, path, newest)), gap=gap)


def read_late_events(spark: SparkSession, path: str) -> DataFrame:
    """Events that were set aside."""
    return spark.read.parquet(f"{path}/late").drop("batch_id")


def _open_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, "open", f"turn={batch_id % 2}")


def _open_sessions(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Sessions that batch ``batch_id`` left open."""
    stored = spark.read.schema(_OPEN).parquet(_open_folder(path, batch_id))
    return stored.where((F.col("batch_id") == batch_id) & F.col("customer_id").isNotNull()).drop("batch_id")
