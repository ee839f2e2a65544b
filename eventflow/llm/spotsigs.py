"""Document fingerprints from spots in the text: SpotSigs.

A common word (an anchor) and the content words that follow it form a
signature. Anchors are dense in running text and rare in menus and lists,
so the set of signatures describes the prose. Sets can only be alike if
their sizes are, which rules most pairs out before anything is compared.
"""

from __future__ import annotations

import hashlib
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.llm.text import WORD, text_udf
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

#: Common words of English, German, French and Spanish.
ANCHORS = frozenset(
    "a an and are as at be by for from has he in is it its of on or that the this to was were which with you "
    "als am auf aus bei das dem den der des die ein eine er es für im ist mit nicht sich sie und von war zu "
    "au aux avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con del el los las no para por se su una y".split()
)
#: Content words in a signature.
CHAIN = 2
#: Content words after which a stretch counts as one without anchors.
GAP = 10
EDGE = string.punctuation + "“”„«»‘’¿¡…"


def spot_signatures(text: str, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit signatures of a text.

    Case and punctuation at a word's edges don't count. Where no anchor
    follows within GAP content words, as in lists or at the end of a text,
    each word is one, so that only texts without words have no signatures.
    """
    import xxhash

    found, after, since = set(), [""] * chain, GAP
    for word in reversed(WORD.findall(text.lower())):
        word = word.strip(EDGE) or word
        common = word in ANCHORS
        since = 0 if common else since + 1
        if common or since > GAP:
            found.add(" ".join([word, *after]))
        if not common:
            after = [word, *after[:-1]]
    return np.unique(np.fromiter((xxhash.xxh32_intdigest(s) for s in found), np.uint32, len(found)))


def size_partition(size: int, least: float) -> int:
    """Partition of a set by size: sets with a Jaccard likeness of ``least`` lie in the same or neighbouring ones."""
    return int(np.log(max(size, 1)) / -np.log(least)) if 0 < least < 1 else 0


def jaccard(one: np.ndarray, other: np.ndarray, least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets, or 0 if it can't reach ``least``.

    Sets in partitions apart are not compared. The others are compared in
    stretches, and given up once the signatures left can't make up for what
    is missing. Two empty sets are alike.
    """
    if not len(one) and not len(other):
        return 1.0
    if abs(size_partition(len(one), least) - size_partition(len(other), least)) > 1:
        return 0.0
    small, large = sorted((one, other), key=len)
    needed = least * (len(small) + len(large)) / (1 + least)
    shared, step = 0, 256
    for at in range(0, len(small), step):
        part = small[at : at + step]
        place = np.minimum(np.searchsorted(large, part), len(large) - 1)
        shared += int((large[place] == part).sum())
        if shared + len(small) - at - len(part) < needed:
            return 0.0
    return shared / (len(small) + len(large) - shared)


def signatures(spark: SparkSession, text: Column, chain: int = CHAIN) -> Column:
    """Signature set of a text column as little-endian 32-bit integers (null: as the empty text)."""
    ship_package(spark)
    return text_udf(lambda: lambda value: (spot_signatures(value, chain).astype("<u4").tobytes(),), "spots binary")(text)["spots"]


def likeness(one: Column, other: Column, least: float = 0.0) -> Column:
    """Pruned Jaccard likeness of two signature columns."""

    @F.arrow_udf(returnType="double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sets = ((np.frombuffer(x.as_py() or b"", "<u4") for x in pair) for pair in zip(left, right, strict=True))
        return pa.array([jaccard(a, b, least) for a, b in sets], pa.float64())

    return compare(one, other)


def deal_in_order(df: DataFrame, order: str) -> DataFrame:
    """Put rows in ranges of descending ``order`` (``_range``), with the row that follows each range.

    The first row of a range is also given to the range before it, marked
    as ``_guest``, and that of the first range to the last. So every row
    meets its follower without a look at other ranges. Nulls come last.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 4 * parts
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    cuts = df.agg(F.percentile_approx(order, shares, 16 * ranges)).first()[0] or []
    bounds = F.array(*[F.lit(c).cast("double") for c in sorted(set(cuts))]) if cuts else F.array().cast("array<double>")
    above = F.size(F.filter(bounds, lambda cut: cut > F.col(order)))
    placed = df.withColumn("_range", F.when(F.col(order).isNull(), F.size(bounds) + 1).otherwise(above))
    # One row for each range, of which there are as many as the session's partitions ask for.
    heads = sorted(tuple(r) for r in placed.groupBy("_range").agg(F.max(order)).collect())
    guests = [(head, heads[i - 1][0]) for i, (_, head) in enumerate(heads)]
    kind = df.schema[order].dataType.simpleString()
    visits = F.broadcast(spark.createDataFrame(guests, f"_head {kind}, _before int"))
    both = placed.join(visits, F.col(order).eqNullSafe(F.col("_head")), "left")
    stays = F.array(F.struct(F.col("_range").alias("at"), F.lit(0).alias("guest")))
    visit = F.array(F.struct(F.col("_before").alias("at"), F.lit(1).alias("guest")))
    dealt = both.withColumn("_in", F.explode(F.when(F.col("_before").isNull(), stays).otherwise(F.concat(stays, visit))))
    return dealt.select(*df.columns, F.col("_in")["at"].alias("_range"), F.col("_in")["guest"].alias("_guest"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint, and how alike it stays when its second half is overwritten.

    The overwriting text is the beginning of the next document. All figures
    of a document come from one function, so that a task needs one worker.
    """
    ship_package(spark)
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, root, "documents").select("doc_id", text.alias("text"))
    order = Window.partitionBy("_range").orderBy("_guest", F.col("doc_id").desc_nulls_last(), "text")
    pairs = deal_in_order(documents, "doc_id").withColumn("next", F.lead("text").over(order)).where("_guest = 0")

    @F.arrow_udf(
        returnType="struct<n_chars: bigint, edited_sha256: string, fingerprint: string, edited_fingerprint: string, "
        "near_edited: double, near_next: double>"
    )
    def compare(texts: pa.Array, followers: pa.Array) -> pa.Array:
        rows = []
        for own, after in zip(texts, followers, strict=True):
            own, after = own.as_py(), after.as_py()
            half = len(own) // 2
            edited = own[: len(own) - half] + after[:half]
            spots, changed, other = (spot_signatures(t) for t in (own, edited, after))
            digest = hashlib.sha256(edited.encode()).hexdigest()
            prints = [s.astype("<u4").tobytes().hex() for s in (spots, changed)]
            rows.append((len(own), digest, *prints, jaccard(spots, changed), jaccard(spots, other)))
        kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        columns = list(zip(*rows, strict=True)) or [()] * len(names)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return pairs.select("doc_id", compare("text", "next").alias("found")).select("doc_id", "found.*")
