"""Tables over time: one history instead of many snapshots, and what differs between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("customer_id", "valid_from", "valid_to", "monthly_mrr", "canceled")

#: Buckets of rows whose digests are compared.
BUCKETS = 4096


def snapshot_history(snapshots: DataFrame) -> DataFrame:
    """Fold snapshots (``snapshot_date, customer_id, monthly_mrr, canceled``) into intervals of unchanged values.

    An interval spans snapshots that follow each other; one without the customer ends it.  Equal
    rows of a snapshot count once, and NULL equals NULL.
    """
    values = ["customer_id", "monthly_mrr", "canceled"]
    rows = snapshots.select("snapshot_date", *values).distinct()
    dates = rows.select("snapshot_date").distinct().withColumn("number", F.row_number().over(Window.orderBy("snapshot_date")))  # few
    # Numbers of snapshots in a row grow as fast as numbers of rows, so their difference names the run.
    run = F.col("number") - F.row_number().over(Window.partitionBy(*values).orderBy("number"))
    return rows.join(dates, "snapshot_date").withColumn("run", run).groupBy(*values, "run").agg(
        F.min("snapshot_date").alias("valid_from"), F.max("snapshot_date").alias("valid_to")).select(*HISTORY_COLUMNS)


def extend_history(newest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """The intervals that replace ``newest``, those which end on the newest date so far, when a later ``snapshot`` arrives.

    Unchanged customers' intervals grow to the new date, all others stay as they are, and new
    values begin an interval.  Older intervals take no part.
    """
    day = F.first("snapshot_date", ignorenulls=True)
    values = ["customer_id", "monthly_mrr", "canceled"]
    rows = newest.unionByName(snapshot.select(*values, "snapshot_date").distinct(), allowMissingColumns=True)
    met = rows.groupBy(*values).agg(F.max("valid_from").alias("since"), F.max("valid_to").alias("until"), day.alias("now"))
    return met.select("customer_id", F.coalesce("since", "now").alias("valid_from"), F.coalesce("now", "until").alias("valid_to"),
                      "monthly_mrr", "canceled")


def table_difference(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows that do not occur equally often in both tables, with ``published_rows`` and ``rebuilt_rows``.

    Rows are dealt to buckets by their hash, and each table gives one digest for every bucket.
    Only rows of buckets with different digests are shuffled and compared; a digest holds the number
    of rows and the sums of two hashes, so neither order nor place matters.
    """
    columns = published.columns

    def bucketed(table: DataFrame) -> DataFrame:
        return table.select(*columns).withColumn("bucket", F.pmod(F.xxhash64(F.lit(1), *columns), F.lit(BUCKETS)))

    def digests(table: DataFrame, side: str) -> DataFrame:
        halves = [F.sum(part) for seed in (2, 3) for h in [F.xxhash64(F.lit(seed), *columns)]
                  for part in (F.shiftright(h, 32), h.bitwiseAND(F.lit(0xFFFFFFFF)))]
        return table.groupBy("bucket").agg(F.struct(F.count("*"), *halves).alias(side))

    one, other = bucketed(published), bucketed(rebuilt)
    changed = digests(one, "one").join(digests(other, "other"), "bucket", "full").where(~F.col("one").eqNullSafe(F.col("other"))).select("bucket")
    rows = one.withColumns({"published_rows": F.lit(1), "rebuilt_rows": F.lit(0)}).unionByName(
        other.withColumns({"published_rows": F.lit(0), "rebuilt_rows": F.lit(1)}))
    counted = rows.join(F.broadcast(changed), "bucket", "left_semi").groupBy(*columns).agg(  # BUCKETS rows at most
        F.sum("published_rows").alias("published_rows"), F.sum("rebuilt_rows").alias("rebuilt_rows"))
    return counted.where("published_rows <> rebuilt_rows")
