"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepwise.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns, ``a`` and ``b``; direction, order and repeats
    do not matter, and links with a null end or from a node to itself are left
    out.  Returns ``node, component`` with one row per linked node; no links give
    no rows.  Every pass replaces each node's neighbours by its smallest one, so
    long chains shrink in a logarithmic number of passes.
    """
    edges = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first()
        if state == before or state[0] == 0:
            break
        before = state
        edges = stored(_to_lowest(_to_lowest_upwards(edges)), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _to_lowest_upwards(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's smallest neighbour (or the node itself)."""
    both = edges.union(edges.select("low", "high")).toDF("node", "other")
    lowest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
    return (both.where("other > node").join(lowest, "node")
            .select(F.col("other").alias("high"), F.col("root").alias("low")).distinct())


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Link every node and its neighbours below it to the smallest of them."""
    lowest = edges.groupBy("high").agg(F.min("low").alias("root"))
    moved = edges.join(lowest, "high").where("low > root").select(F.col("low").alias("high"), "root")
    return moved.union(lowest).toDF("high", "low").distinct()
