"""Ordering operators: newest row per key and distributed global numbering.

A window ordered over a whole table (or over one snapshot of it) runs in a
single task.  ``global_row_number`` numbers rows in a total order without that
bottleneck: the rows are range-partitioned on the sort key and sorted inside
each partition; each row's position inside its partition comes from
``monotonically_increasing_id`` (the partition index sits in the upper bits,
the position in the lower 33); the partition sizes form a table with at most
one row per partition and group, whose prefix sums give every partition's
starting offset.  That small table is broadcast back, so the big side is
shuffled exactly once.  The numbered partitions are checkpointed so that
both uses see the same rows whatever happens to executors in between.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keepwise.sources.warehouse import checkpoint_root

_LOCAL_MASK = (1 << 33) - 1


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """Keep the row with the greatest ``order`` per key (NULL ordering values are lowest).

    Uses ``max_by`` in a hash aggregate, so partial aggregation collapses a hot
    key on the map side instead of sorting all its rows in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def _null_safe_join_condition(cols: Sequence[str]) -> Column:
    cond = F.col("t._pid") == F.col("o._pid")
    for c in cols:
        cond = cond & F.col(f"t.`{c}`").eqNullSafe(F.col(f"o.`{c}`"))
    return cond


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str] = (),
    weight: Column | None = None,
    out: str = "row_number",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_by`` within ``partition_by``.

    With ``weight``, ``out`` is instead the running sum of ``weight`` up to and
    including the row (a weighted position), and ``out + "_before"`` the sum
    before it.  ``order_by`` should be a total order (add a unique tie-break);
    rows that tie completely get distinct but arbitrary positions.

    ``partition_by`` is meant for few, large groups such as snapshot dates: the
    offsets table has at most ``num_partitions + groups`` rows and is broadcast.
    For many small groups a plain window is the right tool.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = list(partition_by)
    sort_exprs = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)

    w_col = "_w"
    base = df if weight is None else df.withColumn(w_col, weight.cast("long"))
    tagged = (
        base.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mono"), 33).cast("int"))
        .withColumn("_idx", F.col("_mono").bitwiseAND(F.lit(_LOCAL_MASK)))
        .drop("_mono")
    )
    # The sizes and the rows must come from the same partitioning.  Range bounds are sampled
    # when a plan runs, and the optimizer may prune the two uses of ``tagged`` differently, so
    # the tagged rows are written once to the checkpoint folder and both uses read that copy.
    # This also cuts the lineage: a lost executor re-reads the copy instead of re-sampling.
    checkpoint_root(spark)
    tagged = tagged.checkpoint(eager=True)

    # Per (partition, group) sizes; depends only on partition contents, not on row order.
    aggs = [F.count(F.lit(1)).alias("_n")]
    if weight is not None:
        aggs.append(F.sum(w_col).alias("_wsum"))
    stats = tagged.groupBy("_pid", *groups).agg(*aggs)
    # Rows of earlier groups in the same partition come first (groups lead the sort key).
    in_pid = Window.partitionBy("_pid").orderBy(*[F.col(g).asc_nulls_first() for g in groups]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    across = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = stats.select(
        "_pid",
        *groups,
        F.coalesce(F.sum("_n").over(in_pid), F.lit(0)).alias("_first"),
        F.coalesce(F.sum("_n").over(across), F.lit(0)).alias("_before"),
        *(
            [F.coalesce(F.sum("_wsum").over(across), F.lit(0)).alias("_wbefore")]
            if weight is not None
            else []
        ),
    )

    joined = tagged.alias("t").join(F.broadcast(offsets.alias("o")), _null_safe_join_condition(groups), "inner")
    keep = [F.col(f"t.`{c}`").alias(c) for c in base.columns] + [F.col("t._pid").alias("_pid"),
                                                                  F.col("t._idx").alias("_idx")]
    if weight is None:
        position = F.col("o._before") + (F.col("t._idx") - F.col("o._first")) + F.lit(1)
        return joined.select(*keep, position.cast("long").alias(out)).drop("_pid", "_idx")

    # Weighted: running sum inside each (partition, group) run, plus the offset of earlier partitions.
    # Rows of one range partition stay together for the running sum.  An explicit partition
    # count keeps adaptive execution from merging them into a few tasks: callers often
    # expand each numbered row into many rows right after this.
    staged = joined.select(*keep, F.col("o._wbefore").alias("_wbefore")).repartition(n, "_pid")
    local = Window.partitionBy("_pid", *groups).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    running = (F.col("_wbefore") + F.sum(w_col).over(local)).cast("long")
    return (
        staged.withColumn(out, running)
        .withColumn(out + "_before", (F.col(out) - F.col(w_col)).cast("long"))
        .drop("_pid", "_idx", "_wbefore", w_col)
    )


def sequence_ids(
    df: DataFrame,
    order_by: Sequence[Column],
    prefix: str,
    width: int,
    out: str = "id",
    weight: Column | None = None,
) -> DataFrame:
    """Gap-free ids in a total order: ``prefix`` + position zero-padded to at least ``width`` digits.

    With ``weight``, each row reserves ``weight`` consecutive numbers and gets
    the first of them, so rows expanded from it later can number themselves.
    """
    numbered = global_row_number(df, order_by, weight=weight, out="_seq")
    first = F.col("_seq") if weight is None else F.col("_seq_before") + F.lit(1)
    ids = F.concat(F.lit(prefix), F.format_string(f"%0{width}d", first.cast("long")))
    return numbered.withColumn(out, ids).drop("_seq", "_seq_before")
