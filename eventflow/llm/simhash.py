"""Near copies by SimHash fingerprints a few bits apart.

Two fingerprints at most ``2 r`` bits apart have a common neighbour within
``r`` bits of both. Every fingerprint therefore sends out all its variants
within half the allowed distance, and fingerprints that meet on a variant
are near each other. For an odd distance one differing bit is left over:
the 64 bits are cut into three blocks and each block is left out in turn,
so that the block holding the odd bit is out of the way once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.text import text_udf
from eventflow.session import materialize, ship_package
from eventflow.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
#: First bit and width of each block that is left out once.
BLOCKS = ((0, 21), (21, 21), (42, 22))
#: Shingles whose bits are added up at a time.
AT_ONCE = 100_000


def simhash(text: str, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint: each bit is that of most word shingles' XXH64 values.

    Words are split at ASCII white space, A-Z lower-cased. Fewer words than
    a shingle form one shingle; a text without words gets zero.
    """
    import re

    import xxhash

    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(len(words) - shingle + 1, 1)
    last = ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, AT_ONCE):
        spans = zip(starts[at : min(at + AT_ONCE, n)].tolist(), last[at : at + AT_ONCE].tolist(), strict=False)
        values = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(spark: SparkSession, text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed 64-bit integer (null: as the empty text)."""
    ship_package(spark)

    def make():
        return lambda value: (int(np.uint64(simhash(value, shingle)).astype(np.int64)),)

    return text_udf(make, "bits bigint")(text)["bits"]


def _without_block(bits: Column, block: int) -> Column:
    """The other bits moved together, marked with the block's number."""
    start, width = BLOCKS[block]
    high = F.shiftleft(F.shiftrightunsigned(bits, start + width), start) if start + width < 64 else F.lit(0)
    return high.bitwiseOR(bits.bitwiseAND(F.lit((1 << start) - 1))).bitwiseOR(F.lit(block << 44))


def variants(prints: DataFrame) -> DataFrame:
    """(variant, bits): each fingerprint with each block left out and at most one other bit flipped."""
    balls = []
    for block, (_, width) in enumerate(BLOCKS):
        flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << i).cast("bigint") for i in range(64 - width)])
        kept = _without_block(F.col("bits"), block)
        balls.append(F.transform(flips, kept.bitwiseXOR))
    return prints.select(F.explode(F.concat(*balls)).alias("variant"), "bits")


def _find(haystack: np.ndarray, needles: np.ndarray) -> np.ndarray:
    """Index of each needle in a sorted array, or -1."""
    at = np.minimum(np.searchsorted(haystack, needles), len(haystack) - 1)
    return np.where(haystack[at] == needles, at, -1)


def _meetings(variant: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Links (pairs of fingerprints) among whole groups of equal variants, sorted by variant.

    Fingerprints that meet and agree on the block left out are at most two
    bits apart; if that block differs in one bit, at most three. A
    difference of three bits within the block shows only between
    fingerprints that agree everywhere else. Each case links group members
    to a representative, never every pair.
    """
    first = np.concatenate(([True], variant[1:] != variant[:-1]))
    group = np.cumsum(first) - 1
    shared = np.bincount(group)[group] > 1
    variant, bits, group = variant[shared], bits[shared], group[shared]
    if not len(bits):
        return np.empty((0, 2), np.int64)
    group = np.unique(group, return_inverse=True)[1]
    value, block = bits.view(np.uint64), variant >> 44
    start, width = np.array(BLOCKS, np.uint64)[block].T
    out = (value >> start) & ((np.uint64(1) << width) - np.uint64(1))
    place = (group.astype(np.uint64) << np.uint64(22)) | out
    order = np.argsort(place, kind="stable")
    place, bits, value, start, width, variant, block = (x[order] for x in (place, bits, value, start, width, variant, block))
    heads = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
    links = [np.stack([bits, bits[heads[np.cumsum(np.isin(np.arange(len(bits)), heads)) - 1]]], 1)]
    distinct = place[heads]
    for bit in range(22):
        found = _find(distinct, distinct ^ np.uint64(1 << bit))
        hit = found >= 0
        links.append(np.stack([bits[heads[hit]], bits[heads[found[hit]]]], 1))
    kept_high = np.where(start + width < 64, (value >> np.minimum(start + width, np.uint64(63))) << start, np.uint64(0))
    own = (kept_high | (value & ((np.uint64(1) << start) - np.uint64(1)))).astype(np.int64) | (block << 44) == variant
    same, where = place[own], bits[own]
    mates = np.bincount((same >> np.uint64(22)).astype(np.int64))[(same >> np.uint64(22)).astype(np.int64)] > 1 if len(same) else own[:0]
    same, where = same[mates], where[mates]
    threes = np.array([sum(1 << i for i in c) for c in combinations(range(22), 3)], np.uint64)
    for at in range(0, len(same), 1000):
        found = _find(same, (same[at : at + 1000, None] ^ threes[None, :]).ravel())
        hit = np.flatnonzero(found >= 0)
        links.append(np.stack([where[at + hit // len(threes)], where[found[hit]]], 1))
    pairs = np.concatenate(links)
    pairs = np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1)
    return np.unique(pairs, axis=0)


def _link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by variant; a group cut by a batch's end waits for the next."""
    variant, bits = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        variant = np.concatenate([variant, batch.column(0).to_numpy(zero_copy_only=False)])
        bits = np.concatenate([bits, batch.column(1).to_numpy(zero_copy_only=False)])
        whole = int(np.searchsorted(variant, variant[-1])) if len(variant) else 0
        if whole:
            pairs = _meetings(variant[:whole], bits[:whole])
            variant, bits = variant[whole:], bits[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])
    if len(variant):
        pairs = _meetings(variant, bits)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def near_links(prints: DataFrame) -> DataFrame:
    """(a, b): links that connect all distinct ``bits`` values at most MAX_BITS apart.

    Pairs joined through other links may be left out, so a group of many
    near fingerprints gives links in proportion to its size.
    """
    ship_package(prints.sparkSession)
    # Fingerprints are few bytes and become many variants, so they are dealt over all tasks, however few bytes they are.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("bits").distinct().repartition(tasks)
    met = variants(spread).repartition("variant").sortWithinPartitions("variant")
    return met.mapInArrow(_link_sorted, "a bigint, b bigint")


def simhash_groups(
    df: DataFrame,
    doc: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return ``doc``, ``bits`` (fingerprint) and ``component`` (least id reachable) per row.

    Fingerprints link at three or fewer differing bits; no other likeness is
    checked. Null and empty texts have fingerprint zero and link like any
    other; equal fingerprints always link. Null ids keep their row and get
    their group's least id (null if it has none); repeated rows stay.
    """
    prints = materialize(df.select(F.col(doc).alias("_doc"), fingerprints(df.sparkSession, F.col(text), shingle).alias("bits")))
    parts = connected_components(near_links(prints), "a", "b").withColumnRenamed("node", "bits")
    least = prints.groupBy("bits").agg(F.min("_doc").alias("_least"))
    placed = least.join(parts, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    labels = placed.groupBy("component").agg(F.min("_least").alias("_label"))
    labelled = placed.join(labels, "component").select("bits", F.col("_label").alias("component"))
    return prints.join(labelled, "bits").select(F.col("_doc").alias(doc), "bits", "component")


def drop_near_copies(df: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one row of each near-copy group: that with the least id, then the least hash of its text.

    Rows that repeat both id and text are one document. A null id counts as
    the least, and is told apart from other null ids by its text.
    """
    keyed = df.withColumn("_key", F.struct(F.col(doc), F.xxhash64(text)))
    kept = simhash_groups(keyed, "_key", text).select(F.col("component").alias("_key")).distinct()
    return keyed.join(kept, "_key", "leftsemi").dropDuplicates(["_key"]).select(*df.columns)


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    groups = simhash_groups(read_table(spark, root, "documents"))
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )
