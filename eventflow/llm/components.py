"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.session import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hook a node's neighbours to the least node it knows: the larger ones, or the smaller ones and itself."""
    if larger:
        near = links.union(links.select("low", "high")).toDF("node", "other")
        moved = F.col("other") > F.col("node")
    else:
        near = links.select(F.col("high").alias("node"), F.col("low").alias("other"))
        moved = F.lit(True)
    least = near.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    hooked = near.where(moved).join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    if not larger:
        hooked = hooked.union(least.select("node", "least"))
    return hooked.where("high != low").distinct()


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links; two numbers reach the driver."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return (node, component) for every node that has a link to another node.

    ``component`` is the least node reachable. Links are hooked in turn to
    the least larger-side and smaller-side neighbour until nothing changes,
    which takes a number of rounds that grows with the logarithm of the
    longest path. Each round is written to the shared checkpoint folder. A
    node with many links is only ever aggregated or joined to one row, so
    no task holds a whole component. Null ends, self links and repeated
    links are ignored.
    """
    links = materialize(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    before = None
    while before != (now := _digest(links)):
        before = now
        links = materialize(_star(_star(links, larger=True), larger=False))
    lows = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(lows)
