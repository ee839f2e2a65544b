"""Partition layout jobs: where each row is placed, reported as data.

Each job ends with ``spark_partition_id()`` right after the exchange that
placed the rows, so the placement rules (same key together, even spread,
seeded randomness, resizing) can be checked on the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import routing
from eventflow.sources.tables import read_table


def partition_by_key(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Readings hash-partitioned by sensor id into 64 partitions: seq, id, partition_id."""
    rows = read_table(spark, root, "sensor_readings").select("seq", "id")
    return routing.partition_ids(routing.by_key(rows, n, "id"))


def rebalance_rows(spark: SparkSession, root: str, n: int = 64) -> DataFrame:
    """Behaviour events spread round-robin over 64 partitions: seq, partition_id."""
    rows = read_table(spark, root, "behavior_log").select("seq")
    return routing.partition_ids(routing.round_robin(rows, n))


def shuffle_rows(spark: SparkSession, root: str, n: int = 64, seed: int = 7) -> DataFrame:
    """Behaviour events placed pseudo-randomly (reproducible for a seed): seq, partition_id."""
    rows = read_table(spark, root, "behavior_log").select("seq")
    placed = routing.seeded_shuffle(rows, n, seed, "seq")
    return routing.partition_ids(placed).select("seq", "partition_id")


def resize(df: DataFrame, start: int, n: int) -> DataFrame:
    """Change the partition count from ``start`` to ``n``: ``coalesce`` going down
    (merges whole partitions, no shuffle), ``repartition`` going up."""
    return df.coalesce(n) if n < start else df.repartition(n)


def resize_partitions(spark: SparkSession, root: str, start: int = 2, n: int = 4) -> DataFrame:
    """Readings laid out in ``start`` partitions, then resized to ``n``: seq, partition_id."""
    rows = read_table(spark, root, "sensor_readings").select("seq").repartition(start)
    # The first placement stays in the rows, or Spark would drop that step as useless.
    before = rows.withColumn("before", F.spark_partition_id())
    return routing.partition_ids(resize(before, start, n)).where("before >= 0").select("seq", "partition_id")


def resize_partitions_down(spark: SparkSession, root: str) -> DataFrame:
    """Readings in 4 partitions coalesced to 2: seq, before (the 4-way id), partition_id."""
    rows = read_table(spark, root, "sensor_readings").select("seq").repartition(4)
    before = rows.withColumn("before", F.spark_partition_id())
    return routing.partition_ids(resize(before, 4, 2))
