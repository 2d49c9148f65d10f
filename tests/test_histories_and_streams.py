"""Derived histories, the message stream jobs and the publishing jobs."""

import datetime as dt
import json
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from keepwise.operators import histories, staging
from keepwise.plans import catalog
from keepwise.streaming import usage as usage_stream
from tests.conftest import data_dir
from tests.test_features_and_staging import EDGE_ROWS, landing

AS_OF = dt.date(2024, 3, 31)


def test_edge_subscriber_histories(spark):
    clean = staging.clean_subscribers(landing(spark, EDGE_ROWS))
    inv = histories.expand_invoices(clean, AS_OF).groupBy("customer_id").count().collect()
    assert {r.customer_id: r["count"] for r in inv} == {"A2": 1, "A3": 5, "A4": 72, "A5": 12}
    tix = histories.expand_tickets(clean, AS_OF).groupBy("customer_id").count().collect()
    assert {r.customer_id: r["count"] for r in tix} == {"A2": 2, "A4": 12, "A5": 2}
    days = histories.expand_usage_days(clean, AS_OF)
    per = {r.customer_id: r for r in days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("daily_events").alias("mx"), F.sum("daily_events").alias("total")).collect()}
    assert {k: v.n for k, v in per.items()} == {"A1": 7, "A2": 7, "A3": 20, "A4": 120}
    assert per["A4"].total == 3000
    a3 = days.where(F.col("customer_id") == "A3").collect()
    assert sum(1 for r in a3 if r.daily_events > 0) == 12 and sum(r.daily_events for r in a3) == 24
    assert max(r.usage_date for r in days.collect()) == AS_OF


def test_event_ids_follow_global_order_and_days(spark):
    clean = staging.clean_subscribers(landing(spark, EDGE_ROWS))
    days = histories.expand_usage_days(clean, AS_OF)
    events = histories.expand_usage_events(days)
    n = events.count()
    assert events.select("event_id").distinct().count() == n
    ordered = events.withColumn("n", F.substring("event_id", 2, 20).cast("long")).withColumn(
        "rn", F.row_number().over(Window.orderBy("customer_id", "event_ts", "n")))
    numbers = sorted(r.n for r in ordered.select("n").collect())
    assert numbers == list(range(1, n + 1))
    per_day = events.groupBy("customer_id", F.to_date("event_ts").alias("usage_date")).count()
    joined = days.where("daily_events > 0").join(per_day, ["customer_id", "usage_date"], "full")
    assert joined.where(F.col("count").isNull() | (F.col("count") != F.col("daily_events"))).count() == 0
    first = events.where(F.col("customer_id") == "A1").orderBy("event_id").first()
    assert first.event_id == "E000000001"


def test_ticket_ids_by_customer_then_index(spark):
    clean = staging.clean_subscribers(landing(spark, EDGE_ROWS))
    rows = histories.expand_tickets(clean, AS_OF).orderBy("ticket_id").collect()
    assert [r.ticket_id for r in rows] == [f"T{i:07d}" for i in range(1, len(rows) + 1)]
    assert [r.customer_id for r in rows] == sorted(r.customer_id for r in rows)


def write_messages(spark, folder, rows, name="usage_messages"):
    df = spark.createDataFrame(rows, "message_id string, publish_ts timestamp, value string")
    df.coalesce(1).write.mode("append").parquet(os.path.join(folder, name + ".parquet"))


# Made-up broker messages: a redelivery, an unknown field, a bad time format, a number id and broken JSON.
MESSAGES = [
    ("1", dt.datetime(2024, 1, 1, 1), json.dumps({"event_id": "PE1", "customer_id": "C1",
                                                  "event_ts": "2024-01-01 00:59:59", "event_type": "login",
                                                  "props": {"x": 1}})),
    ("1", dt.datetime(2024, 1, 1, 1), json.dumps({"event_id": "PE1", "customer_id": "C1",
                                                  "event_ts": "2024-01-01 00:59:59", "event_type": "login",
                                                  "props": {"x": 1}})),
    ("2", dt.datetime(2024, 1, 2, 1), json.dumps({"event_id": 1234567890, "customer_id": " c1 ",
                                                  "event_ts": "2023/12/30 10:00:00", "event_type": "export"})),
    ("3", dt.datetime(2024, 1, 2, 2), '{"event_id": "PE3", "customer_id": "C2", "event_ts": "2023-06-01 23:00:00"'),
    ("4", dt.datetime(2024, 1, 2, 3), json.dumps({"event_id": "PE4", "customer_id": "C2",
                                                  "event_ts": "2023-06-01 23:00:00", "event_type": None})),
    ("5", dt.datetime(2024, 1, 2, 4), json.dumps([1, 2])),
]


def test_ingest_appends_once_and_restarts(spark, workdir):
    src = os.path.join(workdir, "in")
    write_messages(spark, src, MESSAGES)
    table, ckpt = os.path.join(workdir, "raw"), os.path.join(workdir, "ckpt")
    usage_stream.ingest_usage_stream(usage_stream.read_message_stream(spark, src), table, ckpt).awaitTermination()
    rows = spark.read.parquet(table).collect()
    assert len(rows) == 4
    assert sorted(r.event_id for r in rows) == ["1234567890", "PE1", "PE1", "PE4"]
    assert {r.event_ts for r in rows if r.event_id == "1234567890"} == {None}
    assert set(spark.read.parquet(table).columns) == {"event_id", "customer_id", "event_ts", "event_type"}
    usage_stream.ingest_usage_stream(usage_stream.read_message_stream(spark, src), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == 4
    write_messages(spark, src, MESSAGES[:1])
    usage_stream.ingest_usage_stream(usage_stream.read_message_stream(spark, src), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == 5


def test_stream_daily_counts_equal_batch(spark, workdir):
    src = os.path.join(workdir, "in")
    write_messages(spark, src, MESSAGES)
    table, ckpt = os.path.join(workdir, "daily"), os.path.join(workdir, "ckpt")
    usage_stream.stream_usage_daily(usage_stream.read_message_stream(spark, src), table, ckpt).awaitTermination()
    write_messages(spark, src, MESSAGES[:1])
    usage_stream.stream_usage_daily(usage_stream.read_message_stream(spark, src), table, ckpt).awaitTermination()
    got = {(r.customer_id, r.usage_date): r.usage_events
           for r in usage_stream.read_stream_usage_daily(spark, table).collect()}
    assert got == {("C1", dt.date(2024, 1, 1)): 3, ("C2", dt.date(2023, 6, 1)): 1}


def test_stream_tables_match_batch_decode(spark):
    folder = data_dir("sf0.001")
    streamed = catalog.ingest_usage_stream(spark, folder)
    batch = usage_stream.decode_usage_messages(spark.read.parquet(os.path.join(folder, "usage_messages.parquet")))
    assert sorted(streamed.collect()) == sorted(batch.collect())


def test_snapshot_jobs_replace_only_their_dates(spark, workdir):
    from keepwise.plans import jobs
    from keepwise.plans.context import RetentionInputs
    from keepwise.sources.warehouse import Warehouse

    folder = data_dir("sf0.001")
    wh = Warehouse(spark, workdir)
    early = [dt.date(2024, 5, 5), dt.date(2024, 5, 12)]
    first = jobs.health_backfill(RetentionInputs(spark, folder), wh, early).count()
    jobs.health_backfill(RetentionInputs(spark, folder), wh, [dt.date(2024, 5, 12), dt.date(2024, 6, 30)])
    table = wh.read("mart", "customer_health")
    dates = {r.snapshot_date for r in table.select("snapshot_date").distinct().collect()}
    assert dates == {dt.date(2024, 5, 5), dt.date(2024, 5, 12), dt.date(2024, 6, 30)}
    assert table.where(F.col("snapshot_date").isin(*early)).count() == first
    single = catalog.health_snapshot(spark, folder, "2024-05-12").collect()
    backfilled = table.where(F.col("snapshot_date") == dt.date(2024, 5, 12)).drop("snapshot_date").collect()
    assert sorted(map(tuple, backfilled)) == sorted(tuple(r[c] for c in backfilled[0].__fields__) for r in single)


def test_daily_usage_from_spine_equals_counted_events(spark):
    from keepwise.operators import features, marts

    clean = staging.clean_subscribers(landing(spark, EDGE_ROWS))
    days = histories.expand_usage_days(clean, AS_OF)
    from_spine = marts.usage_daily_from_spine(days)
    from_events = marts.usage_daily(histories.expand_usage_events(days), AS_OF)
    assert sorted(from_spine.collect()) == sorted(from_events.collect())
    inv, tix = histories.expand_invoices(clean, AS_OF), histories.expand_tickets(clean, AS_OF)
    a = features.health_features(clean, None, inv, tix, [AS_OF], daily_usage=from_spine)
    b = features.health_features(clean, histories.expand_usage_events(days), inv, tix, [AS_OF])
    assert sorted(a.collect()) == sorted(b.collect())


def test_only_single_json_objects_are_decoded(spark):
    # Made-up message values, some of them corrupted on purpose.
    values = ['{"event_id":"a"}', '{"event_id":"b"} junk', '{"event_id":"c"}}', '{"event_id":"d"},{"event_id":"e"}', '[1]', '7',
              'null', '{"event_id":"f","event_id":"g"}', '{"event_id":12,"props":{"x":[1]}}', '{"event_id":', '{}', '']
    messages = spark.createDataFrame([(v,) for v in values], "value string")
    found = [r.event_id for r in usage_stream.decode_usage_messages(messages).collect()]
    assert found[0] == "a" and found[1] in ("f", "g") and found[2:] == ["12", None]
