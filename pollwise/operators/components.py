"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _toward_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every node's neighbours to the least node among them and itself."""
    around = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    least = around.groupBy("high").agg(F.min("low").alias("least")).withColumn("least", F.least("high", "least"))
    joined = around.join(least, "high")
    if both_ways:
        return joined.where(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    onward = joined.where(F.col("low") != F.col("least")).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return onward.unionByName(least.select("high", F.col("least").alias("low")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of ``links`` (columns a and b).

    Alternating-star contraction: each round re-links larger, then smaller
    neighbours of every node to the least one nearby. Rounds grow with the
    logarithm of a component's size, also for long chains, and the loop runs
    until nothing changes. Each round is checkpointed to the shared folder.
    Links with a null end are ignored; a link from a node to itself keeps it.
    """
    ends = links.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = ends.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    nodes, before = nodes.checkpoint(), None
    while (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != before:
        before = state
        edges = _toward_least(_toward_least(edges, True).distinct(), False).distinct().checkpoint()
    return nodes.join(edges.withColumnRenamed("high", "node"), "node", "left").select("node", F.coalesce("low", "node").alias("component"))
