"""The trie of conversations: every sequence of first turns that some of them share is a node.

A turn's id is a hash of what it says. Conversations become rows of turn
ids, are cut into ranges of their order, and each range is a matrix: sorted,
a node of depth d is a run of rows with equal first d columns. Where a column
changes, so do all nodes below it; what the rows of a run add up to describes
its node. Only nodes on the edge of a range can go on in the next one; their
parts are put together afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from eventflow.session import fresh_path, materialize, ship_package

#: Turns in a range of conversations, cells of a matrix, and columns that are sorted as such.
RANGE_TURNS, CELLS, COLUMNS = 500_000, 2_000_000, 64
NO_ENDS = sha256().hexdigest()
NODES = pa.schema([
    ("part", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends_sha256", pa.string()), ("key", pa.binary()),
    ("parent_key", pa.binary()), ("ends", pa.binary()), ("first", pa.list_(pa.binary())), ("last", pa.list_(pa.binary())),
    ("sizes", pa.list_(pa.int64())),
])
#: What parts of a node add up to.
SUMS = ["n_convs", "n_children", "n_leaves", "saved"]


class Conversations:
    """Conversations as rows of turn ids (pairs of numbers) of any length, with the bytes of each turn."""

    def __init__(self, table: pa.Table):
        self.ids = table.column("conv_id").to_numpy()
        turns, sizes = (table.column(c).combine_chunks() for c in ("turns", "sizes"))
        self.lengths = sizes.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.turns = turns.flatten().to_numpy().reshape(-1, 2)
        self.sizes = sizes.flatten().to_numpy()
        order = np.lexsort((self.turns[:, 1], self.turns[:, 0]))
        changes = np.any(self.turns[order[1:]] != self.turns[order[:-1]], axis=1)
        #: Turn ids as numbers from 1 in the same order; 0 stands for no turn.
        self.codes = np.empty(len(self.turns), np.int64)
        self.codes[order] = np.cumsum(np.concatenate(([True], changes)))[: len(order)]

    def matrix(self, values: np.ndarray, rows: np.ndarray, width: int) -> np.ndarray:
        """The rows' values side by side, short rows filled up with zeros."""
        lengths = np.minimum(self.lengths[rows], width)
        out = np.zeros((len(rows), width), np.int64)
        filled = np.arange(width) < lengths[:, None]
        at = self.starts[rows][:, None] + np.arange(width)
        out[filled] = values[at[filled]]
        return out

    def order(self, most: int) -> np.ndarray:
        """Rows by turn ids, then by conversation id. Turns beyond the first ``most`` are ranked as a whole."""
        rows = np.arange(len(self.ids))
        tails = [self.codes[s + most : s + n].astype(">u8").tobytes() for s, n in zip(self.starts, self.lengths) if n > most]
        rank = {tail: i for i, tail in enumerate(sorted(set(tails)), 1)}
        beyond = np.zeros(len(rows), np.int64)
        beyond[self.lengths > most] = [rank[tail] for tail in tails]
        columns = self.matrix(self.codes, rows, min(most, self.lengths.max(initial=0)))
        return np.lexsort((self.ids, beyond, *columns.T[::-1]))

    def path(self, row: int) -> list[bytes]:
        """Keys of the nodes that lead to a row, the root's first."""
        digest, keys = blake2b(digest_size=16), []
        keys.append(digest.digest())
        for turn in self.turns[self.starts[row] : self.starts[row] + self.lengths[row]]:
            digest.update(turn.tobytes())
            keys.append(digest.digest())
        return keys

    def parts(self, cells: int, columns: int) -> Iterator[np.ndarray]:
        """Sorted rows in runs whose matrices have at most ``cells`` cells, or one row."""
        order = self.order(columns)
        start, width = 0, 0
        for at, length in enumerate(self.lengths[order].tolist()):
            if at > start and (at + 1 - start) * max(width, length, 1) > cells:
                yield order[start:at]
                start, width = at, 0
            width = max(width, length)
        yield order[start:]


def _spark_type(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"array<{_spark_type(kind.value_type)}>"
    return {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}[kind]


def _digest(ids: np.ndarray) -> str:
    return sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def part_nodes(convs: Conversations, rows: np.ndarray, part: int) -> Iterator[pa.RecordBatch]:
    """All nodes of some sorted rows as if there were no others, then the paths to the first and last row.

    Nodes that hold the first or last row have a ``key`` and list their
    ``ends`` (ids of conversations that end there) instead of a digest;
    nodes below such nodes name them in ``parent_key``.
    """
    n, lengths, ids = len(rows), convs.lengths[rows], convs.ids[rows]
    width = int(lengths.max(initial=0))
    codes, sizes = convs.matrix(convs.codes, rows, width), convs.matrix(convs.sizes, rows, width)
    changed = np.ones((n, width), bool)
    np.logical_or.accumulate(codes[1:] != codes[:-1], axis=1, out=changed[1:])
    starts = changed & (codes > 0)
    # A turn that the row before has too is saved, for the node where it stands and for all above.
    saved = np.cumsum(np.where(starts, 0, sizes)[:, ::-1], axis=1)[:, ::-1]
    # The last row of a childless node stands for it: the next row leaves it, and longer rows would have come later.
    leaf = np.ones(n, np.int64)
    leaf[:-1] = (lengths[:-1] > 0) & changed[np.arange(1, n), lengths[:-1] - 1] if width else 0
    first, last = convs.path(rows[0]), convs.path(rows[-1])
    lowest, edge = np.zeros(n, np.int64), np.zeros(n, np.int8)

    def total(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values.astype(np.int64), at)

    for depth in range(width + 1):
        at = np.flatnonzero(changed[:, depth - 1]) if depth else np.array([0])
        low = np.minimum.reduceat(ids, at)
        counts = np.diff(at, append=n)
        ends_here = total(lengths == depth)
        children = total(starts[:, depth]) if depth < width else np.zeros(len(at), np.int64)
        side = np.where(at == 0, 1, np.where(at + counts == n, 2, 0)).astype(np.int8)
        real = np.flatnonzero(codes[at, depth - 1] > 0) if depth else np.array([0])
        keys = [None if s == 0 else (first if s == 1 else last)[depth] for s in side[real]]
        above = [None if not depth or s == 0 else (first if s == 1 else last)[depth - 1] for s in edge[at[real]]]
        own = [ids[i : i + k] for i, k in zip(at[real].tolist(), ends_here[real].tolist())]
        columns = [
            np.full(len(real), part), low[real], np.full(len(real), depth), lowest[at[real]], counts[real], children[real],
            total(leaf)[real], (total(saved[:, max(depth - 1, 0)]) if width else np.zeros(1, np.int64))[real],
            [None if k else _digest(i) if len(i) else NO_ENDS for k, i in zip(keys, own)],
            keys, above, [i.tobytes() if k else None for k, i in zip(keys, own)],
        ]
        nothing = [pa.nulls(len(real), f.type) for f in NODES][len(columns) :]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)] + nothing, schema=NODES)
        lowest, edge = np.repeat(low, counts), np.repeat(side, counts)
    sizes = convs.sizes[convs.starts[rows[0]] :][: lengths[0]].tolist()
    yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": last, "sizes": sizes}], NODES)


def _range_nodes(batches: Iterator[pa.RecordBatch], cells: int, columns: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    held = list(batches)
    if sum(map(len, held)):
        convs = Conversations(pa.Table.from_batches(held))
        for i, rows in enumerate(convs.parts(cells, columns)):
            yield from part_nodes(convs, rows, (TaskContext.get().partitionId() << 32) + i)


def _corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What changes in the nodes that two neighbouring parts share, for each part and the end of the one before."""
    for batch in batches:
        for row in batch.to_pylist():
            shared = sum(a == b for a, b in zip(row["first"], row["before"]))
            sizes = np.array([0, *row["sizes"][: shared - 1]], np.int64)
            goes_on = len(row["before"]) == shared
            columns = {
                "part": np.full(shared, row["part"]), "key": row["first"][:shared], "n_convs": np.zeros(shared, np.int64),
                "n_children": -(np.arange(shared) < shared - 1).astype(np.int64), "n_leaves": np.full(shared, -int(goes_on)),
                "saved": np.cumsum(sizes[::-1])[::-1],
            }
            yield pa.RecordBatch.from_pydict({f.name: pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(shared, f.type) for f in NODES})


def _put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key from its parts, which follow each other in order."""
    node, digest = None, None

    def finish() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], NODES)

    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            if node is None or row["key"] != node["key"]:
                if node is not None:
                    yield finish()
                node, digest, any_ends = row | {"ends": None}, sha256(), False
            else:
                node |= {c: node[c] + row[c] for c in SUMS}
                for c in ("conv_id", "depth", "parent_key"):
                    known = [x[c] for x in (node, row) if x[c] is not None]
                    node[c] = min(known, default=None)
            if row["ends"]:
                ids = np.frombuffer(row["ends"], np.int64).tolist()
                digest.update(("," * any_ends + ",".join(map(str, ids))).encode())
                any_ends = True
    if node is not None:
        yield finish()


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
    says: tuple[str, ...] = ("role", "text"), text: str = "text",
) -> DataFrame:
    """One row for each distinct sequence of first turns, the root's being empty.

    Columns: ``conv_id`` (smallest of the conversations that begin so) and
    ``depth``, which name a node; ``parent_conv_id`` (null for the root);
    ``n_convs``; ``n_children``; ``n_leaves``, childless nodes from here
    on; ``saved_tokens``, bytes of last texts that need not be stored again,
    from here on; ``ends_sha256``, a digest of the ascending ids of
    conversations that end here, joined by commas.

    Turns go by ``turn``, null first, equal ones by a hash of what they say;
    repeated rows are turns of their own. Null roles and texts count as
    empty. ``conversations`` adds ids of conversations that may have no
    turns. Rows without an id are left out, and without conversations there
    is no root. A conversation must fit a row, at 24 bytes a turn.
    """
    spark = turns.sparkSession
    ship_package(spark)
    words = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in says]
    said = F.struct(
        F.col(turn).alias("turn"), F.xxhash64(F.lit(0), *words).alias("a"), F.xxhash64(F.lit(1), *words).alias("b"),
        F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("bigint").alias("size"),
    )
    rows = turns.select(F.col(conv_id).cast("bigint").alias("conv_id"), said.alias("said"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select(F.col(conv_id).cast("bigint").alias("conv_id"), F.lit(None).cast(rows.schema["said"].dataType).alias("said"))
        )
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    convs = materialize(
        whole.select("conv_id", F.flatten(F.transform("said", lambda s: F.array(s["a"], s["b"]))).alias("turns"), F.col("said.size").alias("sizes"))
    )
    n_turns = convs.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(math.ceil(n_turns / RANGE_TURNS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    schema = ", ".join(f"{f.name} {_spark_type(f.type)}" for f in NODES)
    path = fresh_path(spark, "prefix-trie")
    convs.repartitionByRange(ranges, "turns", "conv_id").mapInArrow(
        partial(_range_nodes, cells=CELLS, columns=COLUMNS), schema
    ).write.parquet(path)
    found = spark.read.parquet(path)

    # Only numbers of parts are put in order in one task; a part stands for many thousand turns.
    ends = found.where("first is not null").select("part", "first", "last", "sizes")
    order = ends.select("part", F.lag("part").over(Window.orderBy("part")).alias("previous")).where("previous is not null")
    before = ends.select(F.col("part").alias("previous"), F.col("last").alias("before"))
    neighbours = ends.join(order, "part").join(before, "previous").select("part", "first", "sizes", "before")
    edge = found.where("key is not null")
    edges = edge.unionByName(neighbours.mapInArrow(_corrections, schema))
    joined = materialize(edges.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_put_together, schema))

    nodes = found.where("first is null and key is null").unionByName(joined)
    # A part has few nodes that others share, so looking parents up by part has no common key.
    parents = edge.select("part", "key").join(joined.select("key", F.col("conv_id").alias("above")), "key")
    parents = parents.select("part", F.col("key").alias("parent_key"), "above")
    return nodes.join(parents, ["part", "parent_key"], "left").select(
        "conv_id", "depth", F.when(F.col("depth") > 0, F.coalesce("above", "parent_conv_id")).alias("parent_conv_id"),
        "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), "ends_sha256",
    )
