"""Passages that occur twice or more anywhere in a collection of texts.

A passage is any string of WIDTH bytes. As in suffix sorting by bucket
refinement, positions start in buckets of a short gram and a bucket is
refined by the identifiers found at later offsets: the identifier of the
first ``2 k`` bytes is made from those of the first ``k`` bytes at this
position and at the position ``k`` later, so each level reuses the one
before. Buckets with one member are finished and go no further.

Here identifiers are 64-bit hashes, so equal strings get equal identifiers
on every machine and nothing has to be sorted globally. Positions are
thinned out first: of the grams within a passage only the one with the
least identifier counts, which equal passages share. Most texts end there,
because their grams occur once. Neighbouring passages with the same least
gram form a block; blocks are compared as a whole, and only those that
differ somewhere are compared in pieces, and pieces passage by passage.

To compare buckets across the cluster, texts are packed into batches. A
batch sends its distinct identifiers, dealt over slots by value, and learns
for each how many batches have it. However common a
passage is, a batch sends it once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.session import materialize, ship_package
from eventflow.sources.tables import read_table

WIDTH = 200
GRAM = 64
#: Passages of a block at most, so that its first and last one cover it.
BLOCK = 128
#: Passages of a piece at most.
PIECE = 16
#: Text bytes in a packed batch; one text alone may be longer.
BATCH_BYTES = 1_000_000
#: Passages looked at together, few enough for their identifiers to stay in a processor's cache.
STEP = 100_000
#: Text bytes per slot of a collection that needs one slot; slots grow with the root of the size.
SLOT_BYTES = 16_384

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mix(first: np.ndarray, later: np.ndarray, level: int) -> np.ndarray:
    """Identifier of a string from those of its two parts."""
    ids = first * (_ODD[level % 3] + np.uint64(2 * level))
    ids += later
    ids ^= ids >> np.uint64(32)
    ids *= _ODD[(level + 1) % 3]
    ids ^= ids >> np.uint64(29)
    return ids


_BYTES = _mix(np.arange(1, 257, dtype=np.uint64), np.arange(256, dtype=np.uint64) << np.uint64(40), 0)


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or greatest of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


@dataclass
class Runs:
    """Runs of neighbouring passages: blocks, or pieces of them.

    Equal passages always lie in runs of equal ``group``; runs with equal
    ``ids`` hold the same passages. ``settled`` runs are known to occur
    again and only speak for others.
    """

    first: np.ndarray
    length: np.ndarray
    group: np.ndarray
    ids: np.ndarray
    settled: np.ndarray

    def pick(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in vars(self).values()))

    def places(self) -> np.ndarray:
        """Every passage's place."""
        before = np.cumsum(self.length) - self.length
        return np.arange(self.length.sum()) + np.repeat(self.first - before, self.length)


@dataclass
class Passages:
    """Identifiers of the passages in a stretch of text that begins ``at``, and their blocks."""

    at: int
    ids: np.ndarray
    blocks: Runs
    anchors: np.ndarray
    anchor_ids: np.ndarray

    def pieces(self, blocks: Runs) -> Runs:
        """Cut blocks where the distance to the first least gram passes a multiple of PIECE."""
        places = blocks.places()
        values, rank = np.unique(self.anchor_ids, return_inverse=True)
        anchors = np.sort((rank << 32) + self.anchors)
        wanted = np.repeat(np.searchsorted(values, blocks.group), blocks.length)
        anchor = anchors[np.searchsorted(anchors, (wanted << 32) + places)] & 0xFFFFFFFF if len(places) else places
        part = (anchor - places) // PIECE
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != 1) | (np.diff(anchor) != 0) | (np.diff(part) != 0)
        new[(np.cumsum(blocks.length) - blocks.length)[blocks.length > 0]] = True
        start = np.flatnonzero(new)
        length = np.diff(np.append(start, len(places)))
        block = np.repeat(np.arange(len(blocks.length)), blocks.length)[start]
        group = _mix(blocks.group[block], part[start].astype(np.uint64), 4)
        return Runs(places[start], length, group, _whole(self.ids, places[start], length), blocks.settled[block])


def _whole(ids: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Identifier of a run short enough for its first and last passage to cover it."""
    return _mix(ids[first], ids[first + length - 1], 3) + length.astype(np.uint64)


def passages(data: np.ndarray, ends: np.ndarray) -> Iterator[Passages]:
    """Passages of joined texts that end at ``ends``; none crosses from one text to the next."""
    for at in range(0, len(data) - WIDTH + 1, STEP):
        part = data[at : at + STEP + WIDTH - 1]
        n = len(part) - WIDTH + 1
        inside = np.ones(n, bool)
        for end in ends[(ends > at) & (ends < at + len(part))] - at:
            inside[max(end - WIDTH + 1, 0) : end] = False
        if not inside.any():
            continue
        ids, size, levels = _BYTES[part], 1, {}
        while size < 128:
            ids = _mix(ids[:-size], ids[size:], size)
            size *= 2
            levels[size] = ids
        full = _mix(_mix(levels[128][:n], levels[64][128 : 128 + n], 1), levels[8][192 : 192 + n], 2)
        grams = levels[GRAM]
        least = np.where(inside, _slide(grams, WIDTH - GRAM + 1, np.minimum), np.uint64(0))
        edge = np.zeros(WIDTH - GRAM, np.uint64)
        reach = _slide(np.concatenate([edge, least, edge]), WIDTH - GRAM + 1, np.maximum)
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        length = np.diff(np.append(first, n))
        cuts = -(-length // BLOCK)
        first = np.repeat(first - BLOCK * (np.cumsum(cuts) - cuts), cuts) + BLOCK * np.arange(cuts.sum())
        length = np.diff(np.append(first, n))
        first, length = first[inside[first]], length[inside[first]]
        # Least values crowd near zero; multiplied by an odd number they spread over all slots.
        blocks = Runs(first, length, least[first] * _ODD[0], _whole(full, first, length), np.zeros(len(first), bool))
        anchors = np.flatnonzero(reach == grams)
        yield Passages(at, full, blocks, anchors, grams[anchors] * _ODD[0])


@dataclass
class Shared:
    """Distinct identifiers of a batch, in order, and what is known of each across all batches.

    ``again``: it occurs twice or more anywhere; ``batches``: how many
    batches have it; ``lead``: this batch is the one that speaks for it.
    """

    keys: np.ndarray
    again: np.ndarray
    lead: np.ndarray
    batches: np.ndarray

    def find(self, ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.keys, ids)

    def open(self, runs: Runs, mixed: np.ndarray) -> np.ndarray:
        """Runs whose passages the next refinement has to compare.

        These are runs that occur once while their group occurs again. A run
        that occurs again is settled itself, but others of its group may
        share a part of it. One batch speaks for it then: its lead, if some
        batch has the group without the run, and any batch that has both.
        """
        at, group = self.find(runs.ids), self.find(runs.group)
        speaks = self.lead[at] & (self.batches[group] > self.batches[at]) | _among(mixed, runs.group)
        return self.again[group] & (speaks | ~self.again[at] & ~runs.settled)


def _join(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(arrays) if arrays else np.empty(0, np.uint64)


def _among(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in an array in ascending order."""
    at = np.searchsorted(ordered, values)
    return np.append(ordered, 0)[at] == values if len(ordered) else np.zeros(len(values), bool)


def _mixed(runs: list[Runs]) -> np.ndarray:
    """Groups of which a batch has different runs."""
    group, ids = _join([r.group for r in runs]), _join([r.ids for r in runs])
    order = np.argsort(group)
    group, ids = group[order], ids[order]
    return np.unique(group[1:][(group[1:] == group[:-1]) & (ids[1:] != ids[:-1])])


class Refinement:
    """The passages of one batch, refined as far as the answers of other batches are known."""

    def __init__(self, data: np.ndarray, ends: np.ndarray, answers: list[list | None], slots: int):
        self.parts = list(passages(data, ends))
        self.runs = [p.blocks for p in self.parts]
        self.again = np.zeros(len(data) + 1, np.int64)
        self.keys = _join([np.concatenate([p.anchor_ids, p.blocks.ids]) for p in self.parts])
        for level, answer in enumerate(answers):
            known = _shared(self.keys, answer, slots)
            if level < 2:
                self._cover([r.pick(known.again[known.find(r.ids)] & ~r.settled) for r in self.runs])
                mixed = _mixed(self.runs)
                chosen = []
                for run in self.runs:
                    run.settled = run.settled | known.again[known.find(run.ids)]
                    chosen.append(run.pick(known.open(run, mixed)))
                self.runs = chosen
            if level == 0:
                self.runs = [p.pieces(r) for p, r in zip(self.parts, self.runs, strict=True)]
                self.keys = _join([np.concatenate([r.group, r.ids]) for r in self.runs])
            elif level == 1:
                self.keys = _join([p.ids[r.places()] for p, r in zip(self.parts, self.runs, strict=True)])
            else:
                self._cover([self._singles(p, r, known) for p, r in zip(self.parts, self.runs, strict=True)])

    @staticmethod
    def _singles(part: Passages, runs: Runs, known: Shared) -> Runs:
        places = runs.pick(~runs.settled).places()
        places = places[known.again[known.find(part.ids[places])]]
        return Runs(places, np.ones_like(places), places, places, places)

    def _cover(self, found: list[Runs]) -> None:
        for part, runs in zip(self.parts, found, strict=True):
            self.again[part.at + runs.first] += 1
            self.again[part.at + runs.first + runs.length + WIDTH - 1] -= 1

    def covered(self) -> np.ndarray:
        """Whether each byte lies in a passage that occurs again."""
        return np.cumsum(self.again[:-1]) > 0


def _slots(keys: np.ndarray, slots: int) -> np.ndarray:
    """Slot of each identifier; slots are ranges of values, so order is kept."""
    return ((keys >> np.uint64(32)) * np.uint64(slots)) >> np.uint64(32)


def _pack(text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch.column(text)])
            cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=0, append=-1))
            for start, end in zip([0, *cuts[:-1]], cuts, strict=True) if len(batch) else ():
                if end > start:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                        writer.write_batch(batch.slice(start, end - start))
                    size = int(sizes[end - 1] - (sizes[start - 1] if start else 0))
                    row = [[number], [size], [sink.getvalue().to_pybytes()]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(row, (pa.int64(), pa.int64(), pa.binary()), strict=True)],
                        names=["batch", "n_bytes", "rows"],
                    )
                    number += 1

    return pack


def _unpack(rows: bytes, text: str) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Rows of a packed batch, their joined text bytes and where each text ends."""
    table = pa.ipc.open_stream(rows).read_all().combine_chunks()
    texts = [t.as_py() or b"" for t in table.column(text).cast(pa.binary())]
    return table, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])


def _shared(keys: np.ndarray, answers: list | None, slots: int) -> Shared:
    """Put a batch's own repeats and the answers about other batches together."""
    distinct, counts = np.unique(keys, return_counts=True)
    lead, batches = np.ones(len(distinct), bool), np.ones(len(distinct), np.uint32)
    ends = np.cumsum(np.bincount(_slots(distinct, slots).astype(np.int64), minlength=slots))
    for answer in answers or ():
        end = ends[answer["slot"]]
        start = ends[answer["slot"] - 1] if answer["slot"] else 0
        elsewhere = start + np.flatnonzero(np.unpackbits(np.frombuffer(answer["again"], np.uint8), count=end - start))
        batches[elsewhere] = np.frombuffer(answer["batches"], "<u4")
        lead[start:end] = np.unpackbits(np.frombuffer(answer["lead"], np.uint8), count=end - start)
    return Shared(distinct, (batches > 1) | (counts > 1), lead, batches)


def _answer(table: pa.Table) -> pa.Table:
    """For each batch of a slot: which identifiers other batches have too, how many do, and who leads."""
    parts = [np.frombuffer(k.as_py(), "<u8") for k in table.column("keys")]
    keys = np.concatenate(parts)
    order = np.argsort(keys, kind="stable")
    first = np.concatenate(([True], np.diff(keys[order]) != 0))
    lead, batches = np.empty(len(keys), bool), np.empty(len(keys), np.uint32)
    lead[order] = first
    batches[order] = np.bincount(np.cumsum(first) - 1)[np.cumsum(first) - 1]
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    counts = np.split(batches, cuts)
    columns = {
        "again": [np.packbits(c > 1).tobytes() for c in counts],
        "lead": [np.packbits(x).tobytes() for x in np.split(lead, cuts)],
        "batches": [c[c > 1].astype("<u4").tobytes() for c in counts],
    }
    return pa.table({"slot": table.column("slot"), "batch": table.column("batch")} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})


def _keep_by_batch(packed: DataFrame, parts: int) -> DataFrame:
    """Write the batches once, dealt so that later joins on ``batch`` leave them where they are.

    Spark forgets how a written table was dealt if adaptive execution made
    it, so that is off for this one step.
    """
    conf = packed.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(packed.repartition(parts, "batch"))
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row in range(len(batch)):
            yield {name: batch.column(name)[row].as_py() for name in batch.schema.names}


def _ask(packed: DataFrame, find: Callable[[dict], np.ndarray], slots: int) -> DataFrame:
    """(batch, answers): what is known across batches of the identifiers found in each."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            keys = np.unique(find(row))
            slot, start = np.unique(_slots(keys, slots), return_index=True)
            blobs = [k.astype("<u8").tobytes() for k in np.split(keys, start[1:])] if len(keys) else []
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot.astype(np.int32)), pa.array([row["batch"]] * len(slot), pa.int64()), pa.array(blobs, pa.binary())],
                names=["slot", "batch", "keys"],
            )

    sent = packed.mapInArrow(send, "slot int, batch bigint, keys binary")
    answers = sent.groupBy("slot").applyInArrow(
        _answer, "slot int, batch bigint, again binary, lead binary, batches binary"
    )
    each = F.collect_list(F.struct("slot", "again", "lead", "batches"))
    return materialize(answers.groupBy("batch").agg(each.alias("answers")))


def _whole_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """``gone`` widened so that a UTF-8 character that loses a byte goes as a whole."""
    first = (data & 0xC0) != 0x80
    first[:1] = True
    starts = np.flatnonzero(first)
    return np.repeat(np.logical_or.reduceat(gone, starts), np.diff(starts, append=len(data)))


def remove_repeats(
    df: DataFrame, text: str = "text", result: str = "repeats", whole_characters: bool = False
) -> DataFrame:
    """Add a struct column ``result``: ``n_bytes``, removed ``spans`` and the ``kept`` bytes.

    Every byte inside a WIDTH-byte passage that also starts anywhere else,
    in the same text or another, is removed, overlapping occurrences too;
    all copies go, none is spared. Spans are (start, length) byte runs in
    order. With ``whole_characters``, they grow to whole UTF-8 characters.
    Null and empty texts, and those shorter than WIDTH, lose nothing.
    Repeated rows count as separate texts. All other columns stay; one named
    ``result`` is replaced.
    """
    spark = df.sparkSession
    ship_package(spark)
    df = df.drop(result)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = _keep_by_batch(df.mapInArrow(_pack(text), "batch bigint, n_bytes bigint, rows binary"), parts)
    total = packed.agg(F.sum("n_bytes")).first()[0] or 0
    slots = max(1, math.ceil(math.sqrt(total / SLOT_BYTES)))
    asked = packed.select("batch", "rows")
    levels = ["grams", "pieces", "singles"]

    def refined(row: dict) -> tuple[pa.Table, np.ndarray, np.ndarray, Refinement]:
        table, data, ends = _unpack(row["rows"], text)
        return table, data, ends, Refinement(data, ends, [row[level] for level in levels if level in row], slots)

    for level in levels:
        answers = _ask(asked, lambda row: refined(row)[3].keys, slots)
        asked = asked.join(answers.withColumnRenamed("answers", level), "batch", "left")
    span = pa.struct([("start", pa.int64()), ("length", pa.int64())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            table, data, ends, refinement = refined(row)
            gone = refinement.covered()
            spans, kept = [], []
            for start, end in zip([0, *ends[:-1]], ends, strict=True):
                own = gone[start:end]
                if whole_characters and own.any():
                    own = _whole_characters(data[start:end], own)
                turns = np.flatnonzero(np.diff(own, prepend=False, append=False))
                spans.append([{"start": a, "length": b - a} for a, b in turns.reshape(-1, 2).tolist()])
                kept.append(data[start:end][~own].tobytes())
            sizes = pa.array(np.diff(ends, prepend=0), pa.int64())
            found = pa.StructArray.from_arrays(
                [sizes, pa.array(spans, pa.list_(span)), pa.array(kept, pa.binary())], names=["n_bytes", "spans", "kept"]
            )
            yield from table.append_column(result, found).to_batches()

    kind = T._parse_datatype_string("n_bytes bigint, spans array<struct<start: bigint, length: bigint>>, kept binary")
    return asked.mapInArrow(finish, T.StructType([*df.schema.fields, T.StructField(result, kind)]))


def without_repeats(df: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with repeated passages cut out of their texts.

    A character that loses some of its bytes goes as a whole; all others
    stay as they are. Null texts become empty, and so do texts that consist
    of repeated passages only.
    """
    cut = remove_repeats(df, text, "_repeats", whole_characters=True)
    return cut.withColumn(text, F.col("_repeats")["kept"].cast("string")).select(*df.columns)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is repeated passages, and a digest of the rest."""
    found = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    part = F.col("repeats")
    removed = F.aggregate(part["spans"], F.lit(0).cast("bigint"), lambda n, s: n + s["length"])
    return found.select(
        "doc_id",
        part["n_bytes"].alias("n_bytes"),
        removed.alias("n_removed"),
        F.size(part["spans"]).cast("bigint").alias("n_spans"),
        F.sha2(part["kept"], 256).alias("kept_sha256"),
    )
