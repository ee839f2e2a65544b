"""Texts scored by the difference of two language models' losses.

A model of wanted texts and a model of all texts read the same document. If
the first predicts its tokens better, the document is of the wanted kind.
The models match in everything but their texts: one vocabulary, the same
smoothing, and background counts scaled to the size of the target's.

Token pairs are counted in a table that grows with the texts. To score
texts, batches of them ask it for the pairs that they hold, each pair once
a batch, however common it is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventflow.llm.text import text_udf, word_tokens
from eventflow.session import materialize, ship_package
from eventflow.sources.tables import read_table

#: Ids of the vocabulary, and one more that stands before a text's first token.
TOKENS = 49_409
#: Tokens in a batch of texts; one text alone may be longer.
BATCH_TOKENS = 500_000
#: Tokens per slot of a collection that needs one slot; slots grow with the root of the size.
SLOT_TOKENS = 4_096
#: How many pairs' worth of evidence the single-token model counts for.
PRIOR = 50.0
#: Spreads pairs over slots; the product with a pair fits 63 bits.
_ODD = 0x5851F42D


@dataclass
class Models:
    """Counts of both models: a table (pair, target, background), and single tokens, target first.

    A pair is the id of its first token times TOKENS plus that of its second.
    """

    pairs: DataFrame
    single: np.ndarray


@dataclass
class Singles:
    """What losses need besides a pair's own counts; its size is that of the vocabulary."""

    scale: np.ndarray
    alone: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, single: np.ndarray) -> Singles:
        sizes = single.sum(1, keepdims=True)
        scale = np.minimum(1.0, sizes[0] / np.maximum(sizes, 1))
        alone = PRIOR * (single * scale + 1) / (sizes * scale + TOKENS)
        return cls(scale.T, alone.T, (single * scale + PRIOR).T)

    def losses(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Bits that the target and the background model need for the second token of each pair."""
        before, token = np.divmod(pairs, TOKENS)
        return -np.log2((counts * self.scale + self.alone[token]) / self.first[before])


def token_ids(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Token ids of a text column as little-endian 16-bit integers (null: none)."""
    ship_package(spark)

    def make():
        tokens = word_tokens(vocabulary)
        return lambda value: (np.frombuffer(tokens.ids(value), "<u4").astype("<u2").tobytes(),)

    return text_udf(make, "ids binary")(text)["ids"]


def _token_pairs(ids: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Every token together with the one before it, and how many tokens each text has."""
    texts = [t.as_py() or b"" for t in ids]
    pairs = np.frombuffer(b"".join(texts), "<u2").astype(np.int64)
    sizes = np.array([len(t) // 2 for t in texts], np.int64)
    before = np.roll(pairs, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = TOKENS - 1
    pairs += before * TOKENS
    return pairs, sizes


def _parts(batch: pa.RecordBatch, ids: str) -> Iterator[tuple[pa.RecordBatch, int]]:
    """The rows in parts of about BATCH_TOKENS tokens, and each part's number of tokens."""
    ends = np.cumsum([len(t.as_buffer()) // 2 if t.is_valid else 0 for t in batch.column(ids)])
    start = 0
    while start < len(batch):
        done = int(ends[start - 1]) if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + BATCH_TOKENS, "right")))
        yield batch.slice(start, end - start), int(ends[end - 1]) - done
        start = end


def fit_models(df: DataFrame, target: Column | str, ids: str = "ids", packed: bool = False) -> Models:
    """Count token pairs over all texts, and over those where ``target`` holds.

    Tasks add up their own counts before these meet. Null ``ids`` are no
    tokens and a null ``target`` is false. A token's first-of-a-pair count is
    taken as its own count, so a text's last token is counted too.

    With ``packed``, ``df`` holds packed batches, and ``target`` names a column
    of their rows. The function that counts also unpacks them: with two
    functions in a task, an executor would need twice as many Python workers.
    """
    ship_package(df.sparkSession)
    ids_column, target_column = (ids, target) if packed else ("ids", "target")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in unpack_batches(batches) if packed else batches:
            for part, _ in _parts(batch, ids_column):
                pairs, sizes = _token_pairs(part.column(ids_column))
                found, total = np.unique(pairs, return_counts=True)
                wanted = np.repeat(part.column(target_column).fill_null(False).to_numpy(zero_copy_only=False), sizes)
                own, times = np.unique(pairs[wanted], return_counts=True)
                among = np.zeros_like(total)
                among[np.searchsorted(found, own)] = times
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (found, among, total)], names=["pair", "target", "background"])

    rows = df.select("rows") if packed else df.select(F.col(ids).alias("ids"), F.coalesce(target, F.lit(False)).alias("target"))
    counts = rows.mapInArrow(count, "pair bigint, target bigint, background bigint").groupBy("pair")
    pairs = materialize(counts.agg(F.sum("target").alias("target"), F.sum("background").alias("background")))
    # Every token is the second of one pair; the mark before texts is the first of one pair a text.
    token, before = F.col("pair") % TOKENS, F.floor(F.col("pair") / TOKENS)
    ends = F.when(before == TOKENS - 1, F.array(token, before)).otherwise(F.array(token))
    sums = pairs.select(F.explode(ends).alias("token"), "target", "background").groupBy("token").agg(F.sum("target"), F.sum("background"))
    single = np.zeros((2, TOKENS))
    # At most TOKENS rows.
    for token, *both in sums.collect():
        single[:, token] = both
    return Models(pairs, single)


def pack_batches(df: DataFrame, ids: str = "ids") -> DataFrame:
    """(batch, n_tokens, rows): the rows in numbered batches, written once, so that all steps see the same ones."""
    ship_package(df.sparkSession)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            for part, size in _parts(batch, ids):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(part)
                columns = [pa.array([number], pa.int64()), pa.array([size], pa.int64()), pa.array([sink.getvalue().to_pybytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["batch", "n_tokens", "rows"])
                number += 1

    return materialize(df.mapInArrow(pack, "batch bigint, n_tokens bigint, rows binary"))


def _unpack(rows: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(rows.as_buffer()).read_all()


def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of packed batches, for functions that run in tasks."""
    for batch in batches:
        for rows in batch.column("rows"):
            yield from _unpack(rows).to_batches()


def _slots(pairs, slots: int):
    """Slot of each pair, for arrays and columns alike."""
    spread = pairs * _ODD
    low = spread.bitwiseAND(F.lit(0xFFFFFFFF)) if isinstance(pairs, Column) else spread & 0xFFFFFFFF
    return F.shiftright(low * slots, 32) if isinstance(pairs, Column) else low * slots >> 32


def _answer(asked: pa.Table, counted: pa.Table) -> pa.Table:
    """Both counts of every pair that the batches ask a slot for; pairs never counted have none."""
    pairs = counted.column("pair").to_numpy()
    order = np.argsort(pairs)
    # One more row, of a pair that does not exist, answers for those not found.
    pairs = np.append(pairs[order], TOKENS * TOKENS)
    counts = np.zeros((len(pairs), 2), "<f4")
    for i, name in enumerate(("target", "background")):
        counts[:-1, i] = counted.column(name).to_numpy()[order]
    answers = []
    for blob in asked.column("pairs"):
        wanted = np.frombuffer(blob.as_py(), "<u4").astype(np.int64)
        at = np.searchsorted(pairs, wanted)
        answers.append(counts[np.where(pairs[at] == wanted, at, -1)].tobytes())
    return pa.table({"batch": asked.column("batch"), "slot": asked.column("slot"), "counts": pa.array(answers, pa.binary())})


def score_batches(packed: DataFrame, schema: T.StructType, models: Models, ids: str = "ids", result: str = "scores") -> DataFrame:
    """The rows of packed batches with their scores, as ``score_texts`` describes them."""
    spark = packed.sparkSession
    singles = spark.sparkContext.broadcast(Singles.of(models.single))
    total = packed.agg(F.sum("n_tokens")).first()[0] or 0
    slots = max(1, math.ceil(math.sqrt(total / SLOT_TOKENS)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, rows in zip(batch.column("batch"), batch.column("rows"), strict=True):
                pairs = np.unique(_token_pairs(_unpack(rows).column(ids))[0])
                slot = _slots(pairs, slots)
                order = np.argsort(slot, kind="stable")
                used, start = np.unique(slot[order], return_index=True)
                blobs = [p.astype("<u4").tobytes() for p in np.split(pairs[order], start[1:])] if len(pairs) else []
                columns = [pa.array(used, pa.int64()), pa.array([number.as_py()] * len(used), pa.int64()), pa.array(blobs, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["slot", "batch", "pairs"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, answers in zip(batch.column("rows"), batch.column("answers"), strict=True):
                table = _unpack(rows)
                pairs, sizes = _token_pairs(table.column(ids))
                distinct, place = np.unique(pairs, return_inverse=True)
                means = np.zeros((len(sizes), 2))
                if len(pairs):
                    counts = np.empty((len(distinct), 2), np.float32)
                    parts = [a["counts"] for a in sorted(answers.as_py(), key=lambda a: a["slot"])]
                    counts[np.argsort(_slots(distinct, slots), kind="stable")] = np.frombuffer(b"".join(parts), "<f4").reshape(-1, 2)
                    losses = singles.value.losses(distinct, counts)
                    some = sizes > 0
                    starts = (np.cumsum(sizes) - sizes)[some]
                    for model in (0, 1):
                        means[some, model] = np.add.reduceat(losses[place, model], starts) / sizes[some]
                columns = [sizes, means[:, 0], means[:, 1], means[:, 0] - means[:, 1]]
                scores = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["n_tokens", "target_loss", "background_loss", "difference"])
                yield from table.combine_chunks().append_column(result, scores).to_batches()

    asked = packed.select("batch", "rows").mapInArrow(ask, "slot bigint, batch bigint, pairs binary")
    counted = models.pairs.withColumn("slot", _slots(F.col("pair"), slots))
    answers = asked.groupBy("slot").cogroup(counted.groupBy("slot")).applyInArrow(_answer, "batch bigint, slot bigint, counts binary")
    answers = answers.groupBy("batch").agg(F.collect_list(F.struct("slot", "counts")).alias("answers"))
    kind = T._parse_datatype_string("n_tokens bigint, target_loss double, background_loss double, difference double")
    # A merge join at every size: answers grow with the texts, so they are not for broadcasting.
    joined = packed.join(answers.hint("merge"), "batch", "left").select("rows", "answers")
    return joined.mapInArrow(finish, T.StructType([*schema.fields, T.StructField(result, kind)]))


def score_texts(df: DataFrame, models: Models, ids: str = "ids", result: str = "scores") -> DataFrame:
    """Add a struct ``result``: ``n_tokens``, mean ``target_loss`` and ``background_loss`` in bits, and their ``difference``.

    A negative difference means that the target model fits better. Texts
    without tokens get zeros. Other columns and repeated rows stay; a column
    named ``result`` is replaced.
    """
    df = df.drop(result)
    return score_batches(pack_batches(df, ids), df.schema, models, ids, result)


def quality_likeness(spark: SparkSession, root: str) -> DataFrame:
    """How much better a model of the documents labelled good predicts each document than one of all documents."""
    documents = read_table(spark, root, "documents").select("doc_id", token_ids(spark, F.col("text")).alias("ids"))
    good = read_table(spark, root, "labels").where("quality = 1").select("doc_id").distinct().withColumn("_good", F.lit(True))
    # A merge join at every size: labels grow with the documents, so they are not for broadcasting.
    marked = documents.join(good.hint("merge"), "doc_id", "left")
    # Tokens are read three times; finding them costs more than keeping them.
    packed = pack_batches(marked)
    models = fit_models(packed, "_good", packed=True)
    return score_batches(packed, marked.schema, models).select("doc_id", "scores.*")
