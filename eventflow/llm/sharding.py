"""Shards of nearly equal size whose groups stay together.

Groups are put in a fixed order, by a hash, and the order is cut into
contiguous shards. The smallest capacity for which the cuts work out is
found by binary search; a greedy pass over the group sizes checks each try.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.text import place_rows
from eventflow.session import materialize
from eventflow.sources.tables import read_table

SHARDS = 40
#: Stretches of the order that are never cut. Their sizes are all that reaches the driver.
STRETCHES = 1 << 16
#: What a row costs besides its text.
ROW_BYTES = 16


def _ends(upto: np.ndarray, capacity: int, shards: int) -> np.ndarray:
    """Where each shard ends if all are filled up to ``capacity`` in turn; ``upto`` has the sizes added up from 0."""
    ends, at = [], 0
    for _ in range(shards):
        at = int(np.searchsorted(upto, upto[at] + capacity, side="right")) - 1
        ends.append(at)
    return np.array(ends)


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Least size of the largest shard over all ways to cut ``sizes`` into ``shards`` stretches."""
    upto = np.concatenate([[0], np.cumsum(sizes)])
    low, high = max(int(sizes.max(initial=0)), -(-int(upto[-1]) // shards)), int(upto[-1])
    while low < high:
        middle = (low + high) // 2
        if _ends(upto, middle, shards)[-1] == len(sizes):
            high = middle
        else:
            low = middle + 1
    return low


def cut_stretches(sizes: np.ndarray, shards: int) -> np.ndarray:
    """First stretch of every shard but the first; no shard exceeds the smallest capacity.

    Within what the capacity allows, each shard ends where it comes nearest
    to an equal part of what is left, so that the last ones aren't short.
    """
    capacity = smallest_capacity(sizes, shards)
    upto = np.concatenate([[0], np.cumsum(sizes)])
    # Filled from the far end, the shards after this one reach back to here.
    earliest = len(sizes) - _ends(np.concatenate([[0], np.cumsum(sizes[::-1])]), capacity, shards)[::-1]
    cuts, at = [], 0
    for shard in range(1, shards):
        latest = int(np.searchsorted(upto, upto[at] + capacity, side="right")) - 1
        wanted = upto[at] + (upto[-1] - upto[at]) / (shards - shard + 1)
        near = int(np.searchsorted(upto, wanted))
        near -= near > at and wanted - upto[near - 1] < upto[near] - wanted
        at = int(np.clip(near, max(earliest[shard], at), latest))
        cuts.append(at)
    return np.array(cuts, int)


def shard_rows(
    df: DataFrame, size: str, group: Column, shards: int = SHARDS, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` and ``slot``: shards hold nearly equal sums of ``size``; slots count from 0 in each.

    Rows with equal ``group`` hashes share a shard. So do groups in the same
    one of STRETCHES stretches of the order, each a small part of a large
    table. A group larger than a shard's part makes its shard that much
    larger. Null groups are one group, null sizes count as 0, repeated rows
    get slots of their own; other columns stay.
    """
    df = df.drop("shard", "slot")
    stretch = F.shiftrightunsigned(F.xxhash64(group), 64 - (STRETCHES.bit_length() - 1))
    placed = materialize(df.withColumn("_stretch", stretch))
    sizes = np.zeros(STRETCHES, np.int64)
    for row in placed.groupBy("_stretch").agg(F.sum(size)).collect():
        sizes[row[0]] = row[1] or 0
    cuts = F.array(*[F.lit(int(c)) for c in cut_stretches(sizes, shards)]) if shards > 1 else F.array().cast("array<int>")
    dealt = placed.withColumn("shard", F.size(F.filter(cuts, lambda cut: cut <= F.col("_stretch"))))
    columns = [F.col("_stretch"), *map(F.col, order)]
    return place_rows(dealt, ["shard"], columns, {"slot": F.lit(1).cast("bigint")}).select(*df.columns, "shard", "slot")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document; shards hold nearly equal numbers of bytes."""
    text = F.coalesce("text", F.lit(""))
    sized = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")
    )
    dealt = shard_rows(sized, "size", F.col("_text"), order=("doc_id", "_text"))
    law = F.lit("bytes").alias("law")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
