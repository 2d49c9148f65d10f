"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepwise.llm.words import word_count

#: Weights of the sources in order of their names, repeated from the start when there are more.
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2

#: Documents of one size and source are ranked in this many groups, so that none has to be ranked in one task.
RANK_GROUPS = 1024


def source_targets(
    sizes: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
) -> DataFrame:
    """Words to take from each source, from a table ``source, source_size`` with one row per source.

    Together the targets are ``share`` of all words, in proportion to the weights.
    No target is above ``most_copies`` times its source's size; what a source
    cannot take is shared among the others by weight.  Sources are ordered by code
    point, null last.
    """
    everything = Window.partitionBy()
    number = F.pmod(F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1, F.lit(len(weights)))
    weighted = sizes.select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), number + 1).alias("weight"),
        (F.col("source_size") * float(most_copies)).alias("most"), (F.sum("source_size").over(everything) * share).alias("total"))

    # All targets rise evenly by weight.  Sources reach their limits in this order; the rest share what is left.
    room = F.struct(F.col("most") / F.col("weight"), "source")
    earlier = Window.orderBy(room).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("total") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    rising = weighted.withColumn("level", left / sharing)
    below_limit = F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct(room.alias("room"), "level"))
    return rising.withColumn("final", F.min(below_limit).over(everything)["level"]).select(
        "source", "source_size", F.least("most", F.col("final") * F.col("weight")).alias("target"))


def sample_copies(
    sized: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES,
    seed: int = 17,
) -> DataFrame:
    """How often to take each document so that every source comes near its target.

    A source's documents stand in a row by size, each as wide as the copies it is
    expected to give; a comb of whole numbers with one random offset per source is
    laid over the row, and a document is taken once for every tooth that falls on
    it.  Neighbours are alike in size, so the words taken stay close to the target.

    Reads ``doc_id, source, size`` and returns every row with its other columns and
    ``source_size, target, copies`` (0 to ``most_copies``).  A null source is a
    source of its own; a source without words gives no copies.  The same rows and
    seed give the same copies.  An empty table gives no rows.
    """
    tie = F.xxhash64("doc_id", F.lit(seed))
    rows = sized.withColumn("part", F.pmod(tie, F.lit(RANK_GROUPS)))

    # Documents before each (source, size, part): prefix sums over counts, not over documents.
    by_part = rows.groupBy("source", "size", "part").agg(F.count("*").alias("docs"))
    by_size = by_part.groupBy("source", "size").agg(F.sum("docs").alias("docs"))
    smaller = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, -1)
    lower = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size_starts = by_size.select(
        F.col("source").alias("s"), F.col("size").alias("n"), F.coalesce(F.sum("docs").over(smaller), F.lit(0)).alias("size_start"))
    part_starts = by_part.select(
        F.col("source").alias("s"), F.col("size").alias("n"), F.col("part").alias("p"),
        F.coalesce(F.sum("docs").over(lower), F.lit(0)).alias("part_start"))
    sources = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    targets = source_targets(sources, weights=weights, share=share, most_copies=most_copies).withColumnRenamed("source", "s")

    # The counts are joined first, so documents are dealt out once, by source, size and part.
    one, other, third = part_starts.alias("one"), size_starts.alias("other"), targets.alias("third")
    starts = (one.join(other, F.col("one.s").eqNullSafe(F.col("other.s")) & (F.col("one.n") == F.col("other.n")))
              .join(third, F.col("one.s").eqNullSafe(F.col("third.s")))
              .select("one.*", "other.size_start", "third.source_size", "third.target"))
    placed = rows.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("n")) & (F.col("part") == F.col("p"))).drop(
        "s", "n", "p")
    rank = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy(tie, "doc_id"))
    each = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    end = F.col("size_start") + F.col("part_start") + F.col("rank")
    copies = F.floor(end * each + offset) - F.floor((end - 1) * each + offset)
    return (placed.withColumn("rank", rank).withColumn("copies", copies.cast("int"))
            .drop("part", "rank", "size_start", "part_start"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as ``sample_copies`` takes it, with their own columns."""
    sized = docs.select(
        "doc_id", "source", word_count("text").alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    taken = sample_copies(sized, **options).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")
