"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.store import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Label every linked node with the smallest node id it can reach.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats, loops and rows with
    a NULL don't matter.  Returns ``node`` and ``component`` for nodes that have a link to
    another node.  Without links the result is empty.

    Alternates two steps until nothing changes, which takes a number of rounds that grows
    with the logarithm of the graph.  Large-star ties each node's larger neighbours to its
    smallest one; small-star ties its smaller neighbours and itself to the smallest.  The
    minimum per node is pre-aggregated and joined back, so a hub whose links are a large
    share of all is split like any skewed join.
    """
    edges = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    edges = scratch.write(edges)
    seen = _state(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v")
            .where("u <> v")
            .distinct()
        )
        after = scratch.write(small)
        scratch.drop(edges)
        edges, before, seen = after, seen, _state(after)
        if seen == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return tuple(row)
