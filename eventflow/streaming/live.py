"""Live tables kept by streams: a dashboard, corrected window counts, first
copies of readings and matched payments.

A micro-batch adds its own part of a result under its batch id
(:mod:`eventflow.sinks.files`), and the table is the sum, or the newest
value, over all batches. A replayed batch replaces its part, so stops,
restarts and replays change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import floor_to
from eventflow.operators.joins import payments
from eventflow.sinks import files
from eventflow.sources.tables import stream_table
from eventflow.streaming.runner import run_available
from eventflow.streaming.sensors import matched_within, unmatched_within, with_event_time

DASHBOARD = "metric string, label string, behavior string, n bigint"
COUNTS = "id string, start bigint, readings bigint, late bigint"
LATE = "seq bigint, id string, ts bigint, vc int"
FIRST = "id string, ts bigint, first struct<seq: bigint, vc: int>"


def _entry(metric: str, label=None, behavior=None):
    return F.struct(
        F.lit(metric).alias("metric"), F.lit(label).cast("string").alias("label"),
        F.lit(behavior).cast("string").alias("behavior"),
    )


def run_dashboard(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Add all new shop, marketing and ad events to the dashboard under ``out``.

    Counts need no state: every batch adds its own. Only the visitors seen
    so far are remembered, by a second query.
    """

    def stream(name: str) -> DataFrame:
        return stream_table(spark, root, name, max_files_per_trigger)

    views = stream("behavior_log").where(F.col("behavior") == F.lit("pv"))
    marketing = F.explode(
        F.array(_entry("marketing", F.col("channel"), F.col("behavior")), _entry("marketing_total", None, F.col("behavior")))
    )
    entries = (
        views.select(_entry("page_views", None, "pv").alias("e"))
        .unionByName(stream("marketing_events").select(marketing.alias("e")))
        .unionByName(stream("ad_clicks").select(_entry("ad_clicks", F.col("province")).alias("e")))
    ).select("e.*")
    visitors = views.where(F.col("user_id").isNotNull()).select("user_id").dropDuplicates(["user_id"])
    newcomers = visitors.select(_entry("visitors", None, "pv").alias("e")).select("e.*")

    def adder(name: str):
        def add(batch: DataFrame, batch_id: int) -> None:
            counts = batch.groupBy("metric", "label", "behavior").agg(F.count(F.lit(1)).alias("n"))
            files.write_batch(counts, f"{out}/{name}", batch_id)

        return add

    run_available(entries.writeStream.foreachBatch(adder("events")), f"{out}/events-checkpoint")
    run_available(newcomers.writeStream.foreachBatch(adder("visitors")), f"{out}/visitors-checkpoint")


def dashboard(spark: SparkSession, out: str) -> DataFrame:
    """The dashboard as it stands: metric, label, behavior, n."""
    always = spark.createDataFrame([("page_views", None, "pv", 0), ("visitors", None, "pv", 0)], DASHBOARD)
    added = [files.read_batches(spark, f"{out}/{name}", DASHBOARD).drop("batch_id") for name in ("events", "visitors")]
    rows = always.unionByName(added[0]).unionByName(added[1])
    return rows.groupBy("metric", "label", "behavior").agg(F.sum("n").alias("n"))


def count_with_corrections(out: str, size_ms: int, hold_ms: int):
    """``foreachBatch`` writer counting readings per sensor and window, with a late output.

    A window accepts readings, which correct its count, until an earlier
    batch has seen a reading ``hold_ms`` past the window's end. The largest
    time seen so far is written with each batch for the next one to read, so
    a replay judges as before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = files.read_batch(spark, f"{out}/marks", batch_id - 1, "max_ts bigint").agg(F.max("max_ts")).first()[0]
        start = floor_to("ts", size_ms)
        late = F.lit(False) if seen is None else F.lit(seen) >= start + F.lit(size_ms + hold_ms)
        rows = batch.select("seq", "id", "ts", "vc", start.alias("start"), late.alias("is_late")).persist()
        try:
            counts = rows.groupBy("id", "start").agg(
                F.count(F.lit(1)).alias("readings"), F.count_if("is_late").alias("late")
            )
            files.write_batch(counts, f"{out}/counts", batch_id)
            files.write_batch(rows.where("is_late").select("seq", "id", "ts", "vc"), f"{out}/late", batch_id)
            newest = F.greatest(F.max("ts"), F.lit(seen).cast("bigint"))
            files.write_batch(rows.agg(newest.alias("max_ts")), f"{out}/marks", batch_id)
        finally:
            rows.unpersist()

    return write


def run_corrected_counts(
    spark: SparkSession, root: str, out: str, size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000,
    max_files_per_trigger: int | None = None,
) -> None:
    """Count all new readings per sensor and window into the tables under ``out``."""
    readings = stream_table(spark, root, "sensor_readings", max_files_per_trigger)
    write = count_with_corrections(out, size_ms, delay_ms + lateness_ms)
    run_available(readings.writeStream.foreachBatch(write), f"{out}/checkpoint")


def corrected_counts(spark: SparkSession, out: str, size_ms: int = 5000) -> DataFrame:
    """Every window's count as it stands: id, window_start, window_end, readings, n, late."""
    counts = files.read_batches(spark, f"{out}/counts", COUNTS)
    total = counts.groupBy("id", "start").agg(F.sum("readings").alias("readings"), F.sum("late").alias("late"))
    return total.select(
        "id", F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis(F.col("start") + F.lit(size_ms)).alias("window_end"),
        "readings", (F.col("readings") - F.col("late")).alias("n"), "late",
    )


def late_readings(spark: SparkSession, out: str) -> DataFrame:
    """Readings that came after their window stopped accepting any: seq, id, ts, vc."""
    return files.read_batches(spark, f"{out}/late", LATE).drop("batch_id")


def run_first_copies(
    spark: SparkSession, root: str, out: str, delay: str = "5 minutes", max_files_per_trigger: int | None = None
) -> None:
    """Write the first-arrived copy of each new (sensor, event time) under ``out``.

    The state of a reading is forgotten once the watermark has passed it;
    copies that arrive later still are dropped. Within a batch the first
    copy is the one with the smallest (arrival_ts, seq).
    """
    timed = with_event_time(stream_table(spark, root, "sensor_readings", max_files_per_trigger), delay)
    first = F.min_by(F.struct("seq", "vc"), F.struct("arrival_ts", "seq")).alias("first")
    copies = timed.groupBy("id", "event_ts").agg(first).select("id", F.unix_millis("event_ts").alias("ts"), "first")

    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(batch, f"{out}/rows", batch_id)

    run_available(copies.writeStream.outputMode("update").foreachBatch(write), f"{out}/checkpoint")


def first_copies(spark: SparkSession, out: str) -> DataFrame:
    """The readings passed on so far, one per (sensor, event time): seq, id, ts, vc."""
    updates = files.read_batches(spark, f"{out}/rows", FIRST)
    newest = updates.groupBy("id", "ts").agg(F.max_by("first", "batch_id").alias("first"))
    return newest.select("first.seq", "id", "ts", "first.vc")


def run_matches(
    spark: SparkSession, root: str, out: str, bound_s: int = 900, max_files_per_trigger: int | None = None
) -> None:
    """Append payments and receipts at most ``bound_s`` apart to a table under ``out``."""
    paid = payments(stream_table(spark, root, "order_events", max_files_per_trigger))
    received = stream_table(spark, root, "receipts", max_files_per_trigger)
    matches = matched_within(paid, received, bound_s)
    writer = matches.writeStream.outputMode("append").format("parquet").option("path", f"{out}/rows")
    run_available(writer, f"{out}/checkpoint")


def matches(spark: SparkSession, out: str) -> DataFrame:
    """The distinct matches so far: tx_id, order_id, pay_time, receipt_time, pay_channel."""
    schema = "tx_id string, order_id bigint, pay_time bigint, receipt_time bigint, pay_channel string"
    return spark.read.schema(schema).parquet(f"{out}/rows").distinct()


def run_unmatched(
    spark: SparkSession, root: str, out: str, bound_s: int = 900, max_files_per_trigger: int | None = None
) -> None:
    """Append payments and receipts that waited ``bound_s`` for a counterpart in vain to a table under ``out``."""
    paid = payments(stream_table(spark, root, "order_events", max_files_per_trigger))
    received = stream_table(spark, root, "receipts", max_files_per_trigger)
    writer = unmatched_within(paid, received, bound_s).writeStream.outputMode("append").format("parquet")
    run_available(writer.option("path", f"{out}/rows"), f"{out}/checkpoint")


def unmatched(spark: SparkSession, out: str) -> DataFrame:
    """The distinct rows reported so far: side, tx_id, event_time, order_id, pay_channel."""
    schema = "side string, tx_id string, event_time bigint, order_id bigint, pay_channel string"
    return spark.read.schema(schema).parquet(f"{out}/rows").distinct()
