"""Packing token pieces into as few fixed-size training sequences as possible.

Only the number of pieces of each length matters for the packing, and there
are no more lengths than a sequence has tokens. The plan is therefore made
from a small table of counts, by linear grouping: long pieces are rounded up
within groups of equal cardinality, which leaves few sizes; configurations
of these sizes are chosen to fill sequences; actual lengths take the places
of the rounded ones; and short pieces go where they fit best. Ranks within
each length then tell every piece its place in the plan.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.text import place_rows, text_udf, word_tokens
from eventflow.session import materialize, ship_package
from eventflow.sources.tables import read_table

SEQUENCE = 4096
END_ID = 1
#: Pieces up to this share of a sequence are short.
SHORT = 1 / 8
GROUPS = 256


@dataclass(frozen=True)
class Sequences:
    """``count`` sequences that hold the same lengths: (length, times) side by side, and free tokens."""

    parts: tuple[tuple[int, int], ...]
    free: int
    count: int


def _fullest(room: int, sizes: list[int], left: dict[int, int]) -> list[tuple[int, int]]:
    """(size, times) whose sum comes nearest to ``room``; sums are the set bits of one integer."""
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for size in sizes:
        if size > room or not left[size]:
            continue
        reached = sums
        for _ in range(min(left[size], room // size)):
            grown = reached | (reached << size) & mask
            if grown == reached:
                break
            reached = grown
        steps.append((size, sums))
        sums = reached
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, []
    for size, before in reversed(steps):
        times = 0
        while not before >> total & 1:
            total -= size
            times += 1
        if times:
            chosen.append((size, times))
    return chosen


def _configurations(left: dict[int, int], capacity: int) -> Iterator[tuple[list[tuple[int, int]], int]]:
    """Fillings of a sequence, each with how often it is used: the largest size left and what suits it best."""
    left = dict(left)
    sizes = sorted(left, reverse=True)
    while sizes:
        largest = sizes[0]
        left[largest] -= 1
        chosen = dict(_fullest(capacity - largest, sizes, left))
        left[largest] += 1
        chosen[largest] = chosen.get(largest, 0) + 1
        count = min(left[size] // times for size, times in chosen.items())
        for size, times in chosen.items():
            left[size] -= count * times
        sizes = [size for size in sizes if left[size]]
        yield sorted(chosen.items(), reverse=True), count


def _take(queue: list[list[int]], count: int) -> list[tuple[int, int]]:
    """Remove ``count`` pieces from the end of a queue of [length, count]."""
    taken = []
    while count:
        length, there = queue[-1]
        now = min(there, count)
        taken.append((length, now))
        count -= now
        queue[-1][1] -= now
        if not queue[-1][1]:
            queue.pop()
    return taken


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE, groups: int = GROUPS) -> list[Sequences]:
    """Sequences for ``counts`` pieces of each length, each at most ``capacity`` long.

    Rounding lengths costs room and not rounding them leaves odd ones over,
    so the plan is also made with a group per length and with every piece
    taken as short; the one with the fewest sequences counts.
    """
    ways = ((groups, SHORT), (sum(counts.values()), SHORT), (1, 1.0))
    return min((_plan(counts, capacity, *way) for way in ways), key=lambda plan: sum(s.count for s in plan))


def _plan(counts: dict[int, int], capacity: int, groups: int, short: float) -> list[Sequences]:
    long = sorted((n for n in counts if n > capacity * short), reverse=True)
    per_group = max(1, -(-sum(counts[n] for n in long) // max(groups, 1)))
    queues: dict[int, list[list[int]]] = {}
    passed, group, top = 0, -1, 0
    for length in long:
        if passed // per_group != group:
            group, top = passed // per_group, length
            queues[top] = []
        queues[top].insert(0, [length, counts[length]])
        passed += counts[length]

    made: list[Sequences] = []
    for sizes, count in _configurations({top: sum(c for _, c in q) for top, q in queues.items()}, capacity):
        # Actual pieces take the places; sequences split where the actual lengths change.
        columns = [_take(queues[size], count) for size, times in sizes for _ in range(times)]
        while count:
            now = min(column[0][1] for column in columns)
            lengths = [column[0][0] for column in columns]
            made.append(Sequences(tuple((n, 1) for n in lengths), capacity - sum(lengths), now))
            count -= now
            columns = [[(c[0][0], c[0][1] - now), *c[1:]] if c[0][1] > now else c[1:] for c in columns]

    full = [s for s in made if not s.free]
    free = sorted((s for s in made if s.free), key=lambda s: s.free)
    for length in sorted((n for n in counts if n <= capacity * short), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(free, length, key=lambda s: s.free)
            best = free.pop(at) if at < len(free) else Sequences((), capacity, left)
            times = min(best.free // length, left)
            now = min(best.count, left // times)
            left -= now * times
            filled = Sequences((*best.parts, (length, times)), best.free - times * length, now)
            if filled.free:
                insort(free, filled, key=lambda s: s.free)
            else:
                full.append(filled)
            if best.parts and best.count > now:
                insort(free, replace(best, count=best.count - now), key=lambda s: s.free)
    return full + free


def place_table(plan: list[Sequences]) -> np.ndarray:
    """Rows (length, first rank, first sequence, times, offset), sorted; each holds up to the next row's first rank."""
    rows, used, sequence = [], {}, 0
    for made in plan:
        offset = 0
        for length, times in made.parts:
            rows.append((length, used.get(length, 0), sequence, times, offset))
            used[length] = used.get(length, 0) + made.count * times
            offset += length * times
        sequence += made.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(
    df: DataFrame, length: str = "length", order: tuple[str, ...] = ("doc_id", "piece"), capacity: int = SEQUENCE
) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each row's ``length`` tokens go.

    Sequences hold at most ``capacity`` tokens without gaps. Every length
    must lie between 1 and ``capacity``, so the table of counts that reaches
    the driver has at most ``capacity`` rows, whatever the input. Repeated
    rows get places of their own; other columns stay.
    """
    ship_package(df.sparkSession)
    df = df.drop("sequence_id", "offset")
    counts = {r[0]: r[1] for r in df.groupBy(length).count().collect()}
    if any(n is None or not 1 <= n <= capacity for n in counts):
        raise ValueError(f"{length} must lie between 1 and {capacity}")
    table = place_table(plan_sequences(counts, capacity))
    # One sortable number per row: ranks of one length lie between those of its neighbours.
    widest = max(counts.values(), default=0) + 1
    starts = table[:, 0] * widest + table[:, 1]

    @F.arrow_udf(returnType="struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        size, rank = (c.to_numpy(zero_copy_only=False) for c in (lengths, ranks))
        row = table[np.searchsorted(starts, size * widest + rank, side="right") - 1]
        ahead = rank - row[:, 1]
        found = [row[:, 2] + ahead // row[:, 3], row[:, 4] + ahead % row[:, 3] * size]
        return pa.StructArray.from_arrays([pa.array(c) for c in found], names=["sequence_id", "offset"])

    ranked = place_rows(df, [length], [F.col(c) for c in order], {"_rank": F.lit(1).cast("bigint")})
    placed = ranked.withColumn("_place", place(F.col(length).cast("bigint"), F.col("_rank")))
    return placed.select(*df.columns, "_place.sequence_id", "_place.offset")


def token_pieces(spark: SparkSession, text: Column, capacity: int = SEQUENCE, vocabulary: str | None = None) -> Column:
    """Array of (piece, start, length, ids_crc32) of a text's tokens and the end id, cut at ``capacity``.

    The checksum is that of the piece's ids as little-endian unsigned
    32-bit integers. A null text is an empty one: one piece that holds only
    the end id.
    """
    ship_package(spark)

    def make():
        tokens = word_tokens(vocabulary)

        def each(value: str) -> tuple:
            ids = tokens.ids(value) + END_ID.to_bytes(4, "little")
            parts = [ids[at : at + 4 * capacity] for at in range(0, len(ids), 4 * capacity)]
            return [len(p) // 4 for p in parts], [zlib.crc32(p) for p in parts]

        return each

    cut = text_udf(make, "lengths array<int>, sums array<bigint>")(text)
    return F.transform(
        F.arrays_zip(cut["lengths"], cut["sums"]),
        lambda piece, at: F.struct(
            at.alias("piece"),
            (at * capacity).cast("bigint").alias("start"),
            piece["lengths"].cast("bigint").alias("length"),
            piece["sums"].alias("ids_crc32"),
        ),
    )


def pack_texts(df: DataFrame, doc: str = "doc_id", text: str = "text", capacity: int = SEQUENCE) -> DataFrame:
    """One row per piece of each text with its place in a training sequence.

    Texts longer than a sequence are cut into whole sequences and a rest;
    no other text is cut. Null ids keep their rows.
    """
    pieces = df.select(F.col(doc).alias("doc_id"), F.explode(token_pieces(df.sparkSession, F.col(text), capacity)).alias("p"))
    return pack_pieces(materialize(pieces.select("doc_id", "p.*")), order=("doc_id", "piece", "ids_crc32"), capacity=capacity)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces, placed in sequences of 4096 tokens."""
    return pack_texts(read_table(spark, root, "documents"))
