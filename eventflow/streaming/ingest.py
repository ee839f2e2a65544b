"""Streaming ingest of the raw feed: typed rows and quarantine, exactly once.

The feed is read as a stream from its earliest offsets with a fixed
schema. Each micro-batch is parsed once (persisted), then its valid rows
and its malformed lines are written as new attempt folders of the batch in
the two tables (:mod:`eventflow.sinks.files`). Progress is committed to the
checkpoint only after both writes, and readers keep one attempt per batch,
so after any number of restarts every message is in exactly one table,
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sinks import files
from eventflow.sources import feed as FD
from eventflow.sources.tables import stream_table
from eventflow.streaming.runner import run_available


def kafka_feed(spark: SparkSession, servers: str, topics: str, starting: str = "earliest") -> DataFrame:
    """The feed from Kafka in the raw-feed shape (needs the spark-sql-kafka package)."""
    return feed_columns(
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
        .load()
    )


def feed_columns(records: DataFrame) -> DataFrame:
    """Kafka's columns in the raw-feed shape: the value is the payload, partition and offset give the feed position."""
    return records.select(
        F.col("topic"),
        F.col("partition").alias("feed_partition"),
        F.col("offset").alias("feed_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def write_split(fmt: FD.FeedFormat, rows_path: str, quarantine_path: str):
    """``foreachBatch`` writer for one topic: typed rows and quarantine per batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = FD.parse(batch, fmt).persist()
        try:
            files.write_batch(FD.valid_rows(parsed, fmt), rows_path, batch_id)
            files.write_batch(FD.quarantine_rows(parsed), quarantine_path, batch_id)
        finally:
            parsed.unpersist()

    return write


def run_feed_ingest(
    spark: SparkSession, root: str, topic: str, rows_path: str, quarantine_path: str, checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Ingest every feed message available now for one topic, resuming from the checkpoint."""
    feed = stream_table(spark, root, "raw_lines", max_files_per_trigger)
    rows = feed.where(feed["topic"] == topic)
    writer = rows.writeStream.foreachBatch(write_split(FD.FORMATS[topic], rows_path, quarantine_path))
    run_available(writer, checkpoint)


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """An ingest table (each batch once) without its batch column."""
    return files.read_batches(spark, path).drop("batch_id")
