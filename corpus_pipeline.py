"""From raw documents to packed training sequences, one written stage after the other.

Each stage takes the documents that the stage before it kept and returns
documents with the same columns; the last returns the packed pieces. Stages
are written as Parquet under the shared checkpoint folder and read again, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.mixing import mix_sources
from eventflow.llm.packing import pack_texts
from eventflow.llm.quality import quality_rules
from eventflow.llm.repeats import without_repeats
from eventflow.llm.simhash import drop_near_copies
from eventflow.llm.text import word_count
from eventflow.session import fresh_path
from eventflow.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rules and fit their language's vocabulary bands."""
    return quality_rules(docs, result="_quality").where("_quality.kept").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group whose SimHash fingerprints link within three bits."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without the passages of 200 bytes and more that occur again anywhere."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Whole documents, as often as the source schedule takes them: never, once or twice."""
    sized = docs.withColumns({"_size": word_count(F.col("text")), "_hash": F.xxhash64("text")})
    mixed = mix_sources(sized, size="_size", order=("doc_id", "_hash"), result="_mix")
    return mixed.where("_mix.times > 0").withColumn("_time", F.explode(F.expr("sequence(1, _mix.times)"))).select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 4096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
