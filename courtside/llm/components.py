"""Connected components of a large graph, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of edges (a, b); a component is named by its smallest node.

    Each step links every larger neighbour of a node to its smallest neighbour,
    then every smaller one. Links only ever get shorter, and the process ends
    with each component a star around its smallest node. Smallest neighbours
    are aggregates joined back by node, so the links of a much-linked node are
    never gathered in one place. Null ends and loops are ignored.
    """
    links = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        # Large star: both directions; larger neighbours move to the smallest of the neighbourhood.
        both = links.select(F.col("a").alias("node"), F.col("b").alias("near")).unionAll(
            links.select(F.col("b").alias("node"), F.col("a").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        large = both.where("near > node").join(lowest, "node").select(
            F.col("near").alias("a"), F.least("node", "low").alias("b")).distinct()
        # Small star: each node and its smaller neighbours move to the smallest one.
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        moved = large.join(least, "a")
        links = stored(moved.select("a", F.col("low").alias("b")).unionAll(
            moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
