"""Joins along time: the newest earlier row, and spans that overlap.

Neither join gathers a key's whole history in one task, so a customer with a large
share of all rows is spread like any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwise.functions import as_date, timestamp_literal, utc_date
from keepwise.sources.warehouse import checkpoint_root

MICROS_PER_HOUR = 3_600_000_000

#: Widths of the bins in which overlapping spans meet, from an hour to almost two years.
BIN_WIDTHS = tuple(MICROS_PER_HOUR * 4**size for size in range(8))


def newest_before(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str) -> DataFrame:
    """``events`` with column ``state``: the row of ``states`` with the same key and the latest time before the event's.

    The state is a struct of all columns of ``states``; it is null when nothing is earlier or the
    key is null.  Every event gives one row, repeated ones too.  Of several states with one key and
    time, the greatest row counts.

    Both tables are dealt to range partitions by key and time.  Inside a partition the last
    state is carried on from row to row; what a partition ends with is carried over its border, from
    a table with one row for each partition.
    """
    asked = events.select(F.col(key).alias("key"), F.col(event_time).alias("time"), F.lit(False).alias("known"), F.struct("*").alias("event"))
    given = states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull()).select(
        F.col(key).alias("key"), F.col(state_time).alias("time"), F.lit(True).alias("known"), F.struct("*").alias("state"))
    rows = asked.unionByName(given, allowMissingColumns=True)
    # An event comes before the states of its own time; the hash spreads events of one key and time.
    order = [F.col("key"), F.col("time"), F.col("known"), F.col("state"), F.xxhash64("event")]
    n = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_root(events.sparkSession)
    # Borders and rows must come from one partitioning, and range bounds are sampled anew on every run.
    placed = (rows.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .select("key", "event", "state", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
              .checkpoint())

    keys = placed.groupBy("part", "key").agg(
        F.min("place").alias("first"), F.max_by("state", F.when(F.col("state").isNotNull(), F.col("place"))).alias("state"))
    borders = keys.groupBy("part").agg(
        F.min_by(F.struct("key"), "first").alias("begins"), F.max_by(F.struct("key", "state"), "first").alias("ends"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    carried = borders.select("part", "begins", F.last(F.when(F.col("ends.state").isNotNull(), F.col("ends")), ignorenulls=True).over(earlier).alias("ends"))
    carried = carried.where("begins.key = ends.key").select("part", F.col("ends.key").alias("key"), F.col("ends.state").alias("carried"))

    so_far = Window.partitionBy("part", "key").orderBy("place")
    found = placed.withColumn("state", F.last("state", ignorenulls=True).over(so_far)).where("event is not null")
    return found.join(carried, ["part", "key"], "left").select("event.*", F.coalesce("state", "carried").alias("state"))


def overlapping_pairs(spans: DataFrame, key: str) -> DataFrame:
    """Pairs of spans of one key that share time, each pair once: ``first`` and ``second``, structs of all columns.

    ``spans`` has ``begins`` and ``ends`` in microseconds and a unique ``id`` within the key; the
    end itself does not belong to a span, and an empty span meets nothing.  ``first`` begins earlier, or
    at the same time with the smaller id.

    A span lies in the few bins of a width near its own length, and looks for earlier ones in the one bin
    of each width that holds its beginning.  So only spans that are close in time are compared.
    """
    length = F.col("ends") - F.col("begins")
    width = F.coalesce(*[F.when(length <= w, F.lit(w)) for w in BIN_WIDTHS], F.lit(BIN_WIDTHS[-1]))
    spans = spans.where("begins < ends").select(F.col(key).alias("key"), F.struct("*").alias("span"), "begins", "ends", "id", width.alias("width"))
    lying = spans.select("key", "width", F.col("span").alias("first"), F.explode(F.sequence(
        F.col("begins") - F.pmod("begins", "width"), F.col("ends") - 1 - F.pmod(F.col("ends") - 1, F.col("width")), F.col("width"))).alias("bin"))
    looking = spans.drop("width").select("key", F.col("span").alias("second"), "begins", F.explode(F.array(*map(F.lit, BIN_WIDTHS))).alias("width"))
    looking = looking.select("key", "width", "second", (F.col("begins") - F.pmod("begins", "width")).alias("bin"))
    before = F.struct("first.begins", "first.id") < F.struct("second.begins", "second.id")
    return lying.join(looking, ["key", "width", "bin"]).where(before & (F.col("second.begins") < F.col("first.ends"))).select("first", "second")


def score_before_event(invoices: DataFrame, tickets: DataFrame, scores: DataFrame) -> DataFrame:
    """Every invoice and support ticket with the customer's newest score from before its date.

    A score of the event's own date could have been influenced by it and does not count.  Shows
    which failed payments and complaints the model saw coming.
    """
    billed = invoices.select(F.lit("invoice").alias("event_kind"), F.col("invoice_id").alias("event_id"), "customer_id",
                             F.col("invoice_date").alias("event_date"))
    asked = tickets.select(F.lit("ticket").alias("event_kind"), F.col("ticket_id").cast("string").alias("event_id"), "customer_id",
                           utc_date("created_at").alias("event_date"))
    known = scores.where("predicted_prob is not null").select("customer_id", "snapshot_date", "predicted_prob")
    found = newest_before(billed.union(asked), known, "customer_id", "event_date", "snapshot_date")
    return found.select("event_kind", "event_id", "customer_id", "event_date", F.col("state.snapshot_date").alias("score_date"),
                        F.col("state.predicted_prob").alias("predicted_prob"))


def overlapping_tickets(tickets: DataFrame, as_of) -> DataFrame:
    """Pairs of a customer's support tickets that were open at the same time, with the hours they share.

    Versions of one ticket (equal id, customer and creation time) count once, with the longest
    duration; a ticket without one is open until the end of ``as_of``.
    """
    day = as_date(as_of)
    midnight = timestamp_literal(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    begins = F.unix_micros("created_at")
    known = (tickets.where((F.col("created_at") < midnight) & F.col("customer_id").isNotNull())
             .groupBy("customer_id", F.col("ticket_id").alias("id"), "created_at").agg(F.max("resolution_hours").alias("hours")))
    ends = F.when(F.col("hours").isNull(), F.unix_micros(midnight)).otherwise(
        begins + F.round(F.col("hours") * MICROS_PER_HOUR).cast("long"))
    pairs = overlapping_pairs(known.select("customer_id", "id", "created_at", begins.alias("begins"), ends.alias("ends")), "customer_id")
    shared = F.least("first.ends", "second.ends") - F.col("second.begins")
    return pairs.select(
        "first.customer_id", F.col("first.id").alias("first_ticket_id"), F.col("first.created_at").alias("first_created_at"),
        F.col("second.id").alias("second_ticket_id"), F.col("second.created_at").alias("second_created_at"),
        (shared / MICROS_PER_HOUR).alias("overlap_hours"))
