"""Hard negatives: rows of other labels that score nearly as high as an anchor's own kind.

Vectors become whole numbers, and scores are exact inner products. Several
candidates are packed into one wide number per component: each candidate's
component, raised so that none is negative, gets a field of its own. One
product of an anchor with such numbers adds up all fields side by side, and
unpacking gives every candidate's exact score. The numbers are doubles,
whose 53 bits hold whole numbers exactly and multiply at full speed.

Rows lie in blocks, dealt by a hash of their id. A task holds one block of
rows and lets all blocks of anchors pass by, so its memory is bounded.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.session import fresh_path, ship_package

#: Bits of a double that hold whole numbers exactly.
BITS = 53
#: Rows and anchors in a block; anchors are scored STEP at a time.
BLOCK_ROWS, BLOCK_ANCHORS, STEP = 16_384, 4_096, 64
#: Scores beyond this count as this.
LARGEST = 2**63 - 1
BLOCK = pa.schema([
    ("block", pa.int64()), ("ids", pa.binary()), ("labels", pa.binary()), ("vectors", pa.binary()), ("number", pa.string()),
    ("positives", pa.binary()),
])
BLOCK_COLUMNS = "block bigint, ids binary, labels binary, vectors binary, number string, positives binary"


@dataclass
class Block:
    """Rows by ascending id: ids, label numbers, vectors of whole numbers, and up to n (id, score) of positives each."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray

    def pack(self, number: int) -> dict:
        """The block as one row, its vectors in the smallest type of number that holds them."""
        kinds = [k for k in (np.int8, np.int16, np.int32) if np.array_equal(self.vectors.astype(k), self.vectors)]
        vectors = self.vectors.astype(kinds[0]) if kinds else self.vectors
        parts = (self.ids, self.labels, vectors)
        return {
            "block": number, **{n: p.tobytes() for n, p in zip(("ids", "labels", "vectors"), parts, strict=True)},
            "number": vectors.dtype.str, "positives": self.positives.tobytes(),
        }

    @classmethod
    def unpack(cls, row: dict) -> Block:
        ids = np.frombuffer(row["ids"], np.int64)
        vectors = np.frombuffer(row["vectors"], row["number"]).reshape(len(ids), -1).astype(np.float64)
        positives = np.frombuffer(row["positives"], np.int64).reshape(len(ids), -1, 2)
        return cls(ids, np.frombuffer(row["labels"], np.int64), vectors, positives)


def _filled(lists: pa.ChunkedArray, filling: float, least: int) -> np.ndarray:
    """Lists of numbers as a matrix of at least ``least`` columns, short ones filled up."""
    lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    out = np.full((len(lengths), max(lengths.max(initial=0), least)), filling, values.dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _pack_group(table: pa.Table) -> pa.Table:
    """All rows of a block as one; of rows with equal ids the least by label and vector stays."""
    ids, labels, vectors = table.column("id").to_numpy(), table.column("label").to_numpy(), _filled(table.column("vector"), 0.0, 1)
    positives = _filled(table.column("positives"), -1, 2)
    order = np.lexsort((labels, ids))
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], labels, ids))
    order = order[np.diff(ids[order], prepend=ids[order[0]] - 1) != 0]
    block = Block(ids[order], labels[order], vectors[order], positives[order])
    return pa.Table.from_pylist([block.pack(table.column("block")[0].as_py())], BLOCK)


class Packed:
    """Vectors with the components of several of them in the fields of one wide number."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.low = min(vectors.min(initial=0), 0.0)
        self.high = vectors.max(initial=0) - self.low
        self.bits = 0.0

    def _pack(self, bits: float) -> None:
        self.bits, self.fields = bits, int(BITS // bits)
        if self.fields:
            raised = np.pad(self.vectors - self.low, ((0, -len(self.vectors) % self.fields), (0, 0)))
            groups = raised.reshape(-1, self.fields, raised.shape[1])
            self.wide = np.ascontiguousarray(sum(groups[:, i] * 2.0 ** (bits * i) for i in range(self.fields)).T)

    def scores(self, anchors: np.ndarray) -> np.ndarray:
        """Exact scores of some anchors with all vectors; missing components count as zero."""
        width = min(anchors.shape[1], self.vectors.shape[1])
        anchors = anchors[:, :width]
        most = np.abs(anchors).sum(axis=1).max(initial=1)
        bits = np.ceil(np.log2(most + 1) + np.log2(self.high + 1)) + 1
        if bits != self.bits:
            self._pack(bits)
        if not self.fields:
            # Products of more than 53 bits: Python's own whole numbers have no widest field.
            whole = np.frompyfunc(int, 1, 1)
            exact = whole(anchors).astype(object) @ whole(self.vectors[:, :width]).astype(object).T
            return np.clip(exact, -LARGEST, LARGEST).astype(np.int64)
        # A field holds a score of either sign as its distance from the field's middle.
        bits = int(bits)
        middle = 1 << (bits - 1)
        sums = (anchors @ self.wide[:width]).astype(np.int64) + sum(middle << (bits * i) for i in range(self.fields))
        fields = [((sums >> (bits * i)) & ((1 << bits) - 1)) - middle for i in range(self.fields)]
        apart = np.stack(fields, axis=2).reshape(len(anchors), -1)[:, : len(self.vectors)]
        return apart + (anchors.sum(axis=1) * self.low).astype(np.int64)[:, None]


def best(scores: np.ndarray, fits: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` highest scores that fit, highest first, equal ones in order."""
    at = np.flatnonzero(fits)
    own = scores[at]
    if len(at) > n:
        enough = own >= np.partition(own, len(at) - n)[len(at) - n]
        at, own = at[enough], own[enough]
    return at[np.argsort(-own, kind="stable")[:n]]


def _positives(rows: Block, n: int) -> Callable[[Block], Iterator[tuple]]:
    """For a block of anchors, each one's best rows of its own label in a block of rows."""
    kinds = {value: np.flatnonzero(rows.labels == value) for value in np.unique(rows.labels)}
    packed = {value: Packed(rows.vectors[at]) for value, at in kinds.items()}

    def find(anchors: Block) -> Iterator[tuple]:
        for value in np.intersect1d(anchors.labels, rows.labels):
            own, ids = np.flatnonzero(anchors.labels == value), rows.ids[kinds[value]]
            for part in np.split(own, range(STEP, len(own), STEP)):
                for anchor, scores in zip(part, packed[value].scores(anchors.vectors[part]), strict=True):
                    for i in best(scores, ids != anchors.ids[anchor], n):
                        yield int(anchors.ids[anchor]), int(ids[i]), int(scores[i])

    return find


def _negatives(rows: Block, n: int, band: tuple[int, int]) -> Callable[[Block], Iterator[tuple]]:
    """For a block of anchors, the best rows of other labels within the band of each positive."""
    packed = Packed(rows.vectors)

    def find(anchors: Block) -> Iterator[tuple]:
        for start in range(0, len(anchors.ids), STEP):
            for anchor, scores in enumerate(packed.scores(anchors.vectors[start : start + STEP]), start):
                other = rows.labels != anchors.labels[anchor]
                for positive, score in anchors.positives[anchor].tolist():
                    low, high = -(-band[0] * score // 100), band[1] * score // 100
                    if 0 <= score and low <= high:
                        for i in best(scores, other & (scores >= low) & (scores <= high), n):
                            yield int(anchors.ids[anchor]), positive, score, int(rows.ids[i]), int(scores[i])

    return find


def _meet(rows: DataFrame, anchors: DataFrame, n_blocks: int, start: Callable[[Block], Callable[[Block], Iterator[tuple]]], columns: list[str]) -> DataFrame:
    """Let all blocks of anchors pass every one of the ``n_blocks`` blocks of rows, and collect what ``start(rows)`` finds."""
    passing = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)).cast("array<bigint>")))
    both = rows.withColumn("passes", F.lit(False)).unionByName(passing.withColumn("passes", F.lit(True)))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, block = None, None
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                if not row["passes"]:
                    find, block = start(Block.unpack(row)), row["block"]
                elif row["block"] == block:
                    found = np.array(list(find(Block.unpack(row))), np.int64).reshape(-1, len(columns))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found.T], names=columns)

    tasks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    dealt = both.repartition(tasks, "block").sortWithinPartitions("block", "passes")
    return dealt.mapInArrow(walk, ", ".join(f"{c} bigint" for c in columns))


def _first(df: DataFrame, keys: list[str], score: str, tie: str, n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def whole_numbers(vector: Column, scale: float) -> Column:
    """The vector's components times ``scale``, rounded down; null if any is missing or not finite."""
    parts = F.transform(vector, lambda x: x.cast("double") * F.lit(float(scale)))
    bad = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    # Doubles of 2^53 and more are whole already.
    down = F.transform(parts, lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x))
    return F.when(~bad, down)


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, band: tuple[int, int] = (30, 90), scale: float = 256.0,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    An anchor's positives are its best other rows of the same label. For
    each of them, its hard negatives are the best rows of other labels whose
    score is between ``band`` percent of the positive's, ranked from 1.
    Equal scores go by smaller id. A positive score below zero has no such
    band, and anchors without positives or negatives have no rows.

    Rows take no part if their id, label or vector is null or a component
    is null or not finite. Of rows with equal ids, the least by label and
    vector counts. Shorter vectors are filled up with zeros. Scores beyond
    64 bits count as the largest or smallest such number.
    """
    spark = df.sparkSession
    ship_package(spark)
    plain = df.where(F.col(row_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(row_id).cast("bigint").alias("id"), F.xxhash64(label).alias("label"), whole_numbers(F.col(vector), scale).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("vector is not null")
    n_blocks = max(1, math.ceil(df.count() / BLOCK_ROWS))
    n_anchor_blocks = max(1, math.ceil(df.where(is_anchor).count() / BLOCK_ANCHORS))

    def blocks(part: DataFrame, n: int, own: Column) -> DataFrame:
        dealt = part.select("id", "label", "vector", own.cast("array<bigint>").alias("positives"), F.pmod(F.xxhash64("id"), F.lit(n)).alias("block"))
        return dealt.groupBy("block").applyInArrow(_pack_group, BLOCK_COLUMNS)

    path = fresh_path(spark, "hard-negatives")
    blocks(plain, n_blocks, F.array()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    anchors = plain.where("is_anchor")
    found = _meet(
        rows, blocks(anchors, n_anchor_blocks, F.array()), n_blocks, lambda block: _positives(block, positives),
        ["anchor_id", "positive_id", "positive_score"],
    )
    chosen = _first(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(
        F.flatten(F.collect_list(F.array("positive_id", "positive_score"))).alias("own")
    )
    armed = anchors.join(chosen, F.col("id") == F.col("anchor_id"))
    found = _meet(
        rows, blocks(armed, n_anchor_blocks, F.col("own")), n_blocks, lambda block: _negatives(block, negatives, band),
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
    )
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
