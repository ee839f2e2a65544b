"""Mixing sources to target weights with a low-discrepancy schedule.

The multiples of the golden ratio, taken modulo 1, fill the unit interval
more evenly than random draws at every length. Each slot of the schedule is
one such point, and the source whose stretch of the cumulative weights holds
the point gets the slot, so any stretch of the schedule has nearly the right
mix. A source's slots are ranked, its documents are shuffled and laid end to
end (again and again, if it is repeated), and the words it owes are cut into
equal blocks, one for each slot.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.text import place_rows, word_count
from eventflow.operators.scan import Measure, running
from eventflow.session import materialize
from eventflow.sources.tables import read_table

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST = 2.0
BLOCK_WORDS = 4096
GOLDEN = (math.sqrt(5) - 1) / 2
#: Cells of the unit interval that match points with sources by equality.
CELLS = 4096
#: Slots ranked together.
STRETCH = 100_000
#: Parts of a source that are joined to its figures apart.
PARTS = 64


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target`` words, and each source's stretch ``low`` to ``high`` of the cumulative targets.

    Sources take the weights in turn, in code-point order with null last.
    They divide ``share`` times all words by weight; none gets more than
    ``most`` times its own size, and what it can't use goes to the others.
    ``sizes`` has one row per source, which is all these windows order.
    """
    by_name = Window.orderBy(F.col("_source")["source"].isNull(), F.col("_source")["source"])
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))).cast("int")
    weighed = sizes.withColumn("weight", F.array(*[F.lit(float(w)) for w in weights])[turn])
    limit = most * F.col("source_size")
    # Sources reach their limit in this order; the level at which the rest share what is left only rises until the last that does.
    filling = Window.orderBy(limit / F.col("weight"), F.col("_source"))
    before, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    spent, used = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in (limit, F.col("weight")))
    left = share * F.sum("source_size").over(everyone) - spent
    levels = weighed.withColumn("_level", left / (F.sum("weight").over(everyone) - used))
    shared = levels.withColumn("target", F.least(limit, F.max("_level").over(everyone) * F.col("weight")))
    upto = F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = F.greatest(F.sum("target").over(everyone), F.lit(1e-9))
    return shared.select("_source", "source_size", "target", ((upto - F.col("target")) / whole).alias("low"), (upto / whole).alias("high"))


def schedule(targets: DataFrame, slots: int) -> DataFrame:
    """(slot, _source, rank): which source fills each slot, and how many slots it had before.

    Every source also gets one slot where its stretch begins, so that one
    too small to be hit still takes part.
    """
    points = targets.sparkSession.range(slots).select(
        F.col("id").cast("double").alias("slot"), F.pmod((F.col("id") + 0.5) * GOLDEN, F.lit(1.0)).alias("point")
    )
    cells = targets.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS))))
    hit = points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
    hit = hit.where("point >= low and point < high").select("slot", "_source")
    first = targets.select((F.col("low") * slots - 0.5).alias("slot"), "_source")
    ranked = running(
        hit.union(first), ["_source"], ["slot"], F.floor(F.col("slot") / STRETCH), [Measure("rank", "sum", F.lit(1))]
    )
    return ranked.withColumn("rank", F.col("rank") - 1)


def mix_sources(
    df: DataFrame,
    source: str = "source",
    size: str = "size",
    order: tuple[str, ...] = ("doc_id",),
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: float = MOST,
    block: int = BLOCK_WORDS,
    result: str = "mix",
) -> DataFrame:
    """Add a struct column ``result``: ``source_size``, ``target``, ``taken`` and ``times``.

    ``taken`` is how many of the row's words the schedule takes, repeats
    counted; ``times`` how often it takes the row's first word, which suits
    a mix of whole rows. Every source is taken to within a word of its
    target and no row more than ``most`` times (rounded up) its size. The
    shuffle depends on a hash of the ``order`` columns alone, so reruns
    agree. Null sources form one source; rows without words are never
    taken; repeated rows are taken one after the other. Other columns stay.
    """
    df = df.drop(result)
    rows = df.withColumn("_source", F.struct(F.col(source).alias("source"))).withColumn("_size", F.col(size).cast("bigint"))
    placed = place_rows(rows, ["_source"], [F.xxhash64(*order), *map(F.col, order)], {"_start": F.col("_size"), "_row": F.lit(1)})
    sizes = rows.groupBy("_source").agg(F.sum("_size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most))
    words = targets.agg(F.sum("target")).first()[0] or 0.0
    slots = materialize(schedule(targets, math.ceil(words / block)))
    owed = F.round("target").cast("bigint")
    blocks = slots.groupBy("_source").agg(F.count("*").alias("n")).join(targets, "_source")
    blocks = blocks.select("_source", "source_size", "target", owed.alias("_owed"), F.ceil(owed / F.col("n")).alias("_block"))

    # One row per source meets all the source's rows; parts keep those of a large source apart.
    placed = placed.withColumn("_part", F.pmod("_row", F.lit(PARTS)))
    blocks = blocks.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))

    # Each time a row comes round, its words up to what the source owes fall into one block or several.
    turns = placed.select("_source", "_part", "_row", "_start", "_size").join(blocks, ["_source", "_part"])
    turns = turns.withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))))
    turns = turns.withColumn("_from", F.col("_start") + F.col("_turn") * F.col("source_size"))
    turns = turns.withColumn("_to", F.least(F.col("_from") + F.col("_size"), F.col("_owed")))
    pieces = turns.where("_from < _to").withColumn("rank", F.explode(F.expr("sequence(_from div _block, (_to - 1) div _block)")))
    length = F.least("_to", (F.col("rank") + 1) * F.col("_block")) - F.greatest("_from", F.col("rank") * F.col("_block"))
    filled = pieces.join(slots, ["_source", "rank"]).groupBy("_source", "_row").agg(
        F.sum(length).alias("taken"), F.sum(F.expr("int(rank = _from div _block)")).alias("times")
    )
    judged = placed.select("_source", "_part", "_row").join(blocks, ["_source", "_part"]).join(filled, ["_source", "_row"], "left")
    mix = F.struct("source_size", "target", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("taken", "times")])
    return placed.join(judged.select("_source", "_row", mix.alias(result)), ["_source", "_row"]).select(*df.columns, result)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    documents = read_table(spark, root, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("text").alias("hash"))
    mixed = mix_sources(materialize(sized), order=("doc_id", "hash"))
    return mixed.select("doc_id", "size", *[F.col("mix")[c].alias(c) for c in ("source_size", "target", "taken")])
