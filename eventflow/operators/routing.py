"""Placing rows in partitions and routing rows to named outputs.

The partition jobs report where each row was placed (``spark_partition_id``
right after the exchange that placed it), so placement rules can be checked
as data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tag_routes(df: DataFrame, routes: Mapping[str, Column], name: str = "route") -> DataFrame:
    """Copy each row to every route whose condition holds, in one pass.

    The conditions become an array of route names that is exploded: no
    second scan per output, and a null condition means "not on this route".
    """
    tags = F.array(*[F.when(cond, F.lit(route)) for route, cond in routes.items()])
    return df.select(F.explode(F.filter(tags, lambda t: t.isNotNull())).alias(name), "*")


def split_routes(tagged: DataFrame, names, name: str = "route") -> dict[str, DataFrame]:
    """Separate DataFrames per route from one tagged DataFrame (persist it first to read once)."""
    return {r: tagged.where(F.col(name) == F.lit(r)).drop(name) for r in names}


def by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Hash-partition by key: equal keys share a partition."""
    return df.repartition(n, *keys)


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Spread rows evenly over ``n`` partitions whatever the keys.

    Spark sorts rows locally before a round-robin exchange, so a retried
    task places every row where the first attempt did.
    """
    return df.repartition(n)


def seeded_shuffle(
    df: DataFrame, n: int, seed: int, unique: str, group_rows: int = 1_000_000
) -> DataFrame:
    """Even, pseudo-random placement that depends only on a seed and a unique column.

    Rows get a seeded hash of ``unique``. They are split by that hash into
    random groups of about ``group_rows`` rows; inside a group, rows are
    ranked by the hash (a seeded permutation) and dealt round-robin over the
    ``n`` targets, starting at a seeded offset per group. Every target
    therefore receives the same number of rows give or take one per group,
    the placement ignores every other column (no key skew), and it is a
    pure function of the data and the seed, so task retries and re-runs
    place each row identically. Adds ``target`` and moves rows there.
    """
    total = df.count()
    groups = max(1, -(-total // group_rows))
    salt = F.xxhash64(F.col(unique), F.lit(seed))
    salted = df.withColumn("_salt", salt).withColumn("_group", F.pmod(F.col("_salt"), F.lit(groups)))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy("_salt", unique))
    offset = F.pmod(F.xxhash64(F.col("_group"), F.lit(seed)), F.lit(n))
    dealt = salted.withColumn("target", F.pmod(rank + offset, F.lit(n)).cast("int"))
    return dealt.drop("_salt", "_group").repartitionById(n, "target")


def partition_ids(df: DataFrame, name: str = "partition_id") -> DataFrame:
    return df.withColumn(name, F.spark_partition_id())
