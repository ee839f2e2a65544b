"""Streaming sensor queries: closed-window counts, bounded de-duplication,
time-bounded reconciliation.

Event time is ``ts`` (epoch ms) turned into a timestamp; the watermark
bounds how long state for a window, a key or an unmatched payment is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import stream_table
from eventflow.streaming.runner import run_available


def with_event_time(readings: DataFrame, delay: str) -> DataFrame:
    return readings.withColumn("event_ts", F.timestamp_millis("ts")).withWatermark("event_ts", delay)


def window_counts(readings: DataFrame, size: str = "5 seconds", delay: str = "3 seconds") -> DataFrame:
    """Readings per sensor and event-time window, emitted once the watermark closes it (append mode)."""
    timed = with_event_time(readings, delay)
    win = F.window("event_ts", size)
    return timed.groupBy("id", win.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )


def run_window_counts(
    spark: SparkSession, root: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> None:
    """Append closed window counts to a Parquet table (the file sink commits each batch once)."""
    readings = stream_table(spark, root, "sensor_readings", max_files_per_trigger)
    writer = window_counts(readings).writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(writer, checkpoint)


def first_copies(readings: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """The first-arrived copy of each (sensor, event time), with state bounded by the watermark.

    Copies are grouped by (id, event time); the group keeps the copy with
    the smallest (arrival_ts, seq) and is emitted, then forgotten, once the
    watermark passes its event time.
    """
    timed = with_event_time(readings, delay)
    first = F.min_by(F.struct("seq", "vc"), F.struct("arrival_ts", "seq"))
    return timed.groupBy("id", "event_ts").agg(first.alias("r"), F.min("ts").alias("ts")).select(
        F.col("r.seq").alias("seq"), "id", "ts", F.col("r.vc").alias("vc")
    )


def _joined_within(payments: DataFrame, receipts: DataFrame, bound_s: int, delay: str, how: str) -> DataFrame:
    """Stream-stream join of payments (p_tx, pay_time) and receipts (r_tx, receipt_time) within ``bound_s`` either way.

    Both sides carry a watermark, and the join condition bounds how far
    apart matching rows can be, so Spark drops buffered rows once no future
    row can match them.
    """
    p = payments.select(
        F.col("tx_id").alias("p_tx"), "order_id", F.col("event_time").alias("pay_time"),
        F.timestamp_seconds("event_time").alias("p_ts"),
    ).withWatermark("p_ts", delay)
    r = receipts.select(
        F.col("tx_id").alias("r_tx"), "pay_channel", F.col("event_time").alias("receipt_time"),
        F.timestamp_seconds("event_time").alias("r_ts"),
    ).withWatermark("r_ts", delay)
    cond = (
        (F.col("p_tx") == F.col("r_tx"))
        & (F.col("r_ts") >= F.col("p_ts") - F.expr(f"INTERVAL {bound_s} SECONDS"))
        & (F.col("r_ts") <= F.col("p_ts") + F.expr(f"INTERVAL {bound_s} SECONDS"))
    )
    return p.join(r, cond, how)


def matched_within(
    payments: DataFrame, receipts: DataFrame, bound_s: int = 900, delay: str = "20 minutes"
) -> DataFrame:
    """Payments matched with receipts at most ``bound_s`` apart."""
    return _joined_within(payments, receipts, bound_s, delay, "inner").select(
        F.col("p_tx").alias("tx_id"), "order_id", "pay_time", "receipt_time", "pay_channel"
    )


def unmatched_within(
    payments: DataFrame, receipts: DataFrame, bound_s: int = 900, delay: str = "1 millisecond"
) -> DataFrame:
    """Payments and receipts without a counterpart at most ``bound_s`` away, each when its waiting time ends.

    The clock is the earlier of both sides' latest times, less ``delay``; by
    default rows may come at the latest time once more, but not before it.
    """
    both = _joined_within(payments, receipts, bound_s, delay, "full_outer")
    paid = F.col("p_tx").isNotNull()
    return both.where(F.col("p_tx").isNull() | F.col("r_tx").isNull()).select(
        F.when(paid, "payment").otherwise("receipt").alias("side"), F.coalesce("p_tx", "r_tx").alias("tx_id"),
        F.coalesce("pay_time", "receipt_time").alias("event_time"), "order_id", "pay_channel",
    )


def event_time_timers(readings: DataFrame, delay_ms: int = 5, watermark: str = "3 seconds") -> DataFrame:
    """Event-time follow-ups ``ts + delay`` per sensor, each firing once when the watermark passes it.

    Equal (sensor, time) follow-ups are one group of a watermarked
    aggregation; append mode emits a group exactly once, after the
    watermark has passed its time, and then drops its state.
    """
    fire = F.timestamp_millis(F.col("ts") + F.lit(delay_ms))
    timed = readings.select("id", fire.alias("fire_ts")).withWatermark("fire_ts", watermark)
    return timed.groupBy("id", "fire_ts").agg(F.count(F.lit(1)).alias("registrations")).select(
        "id", (F.unix_millis("fire_ts")).alias("fire_ms")
    )


def arrival_timers(readings: DataFrame, delay_ms: int = 5, watermark: str = "1 second") -> DataFrame:
    """Processing-time follow-ups ``arrival_ts + delay`` per sensor, merged and fired once each."""
    fire = F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(delay_ms * 1000))
    timed = readings.select("id", fire.alias("fire_ts")).withWatermark("fire_ts", watermark)
    return timed.groupBy("id", "fire_ts").agg(F.count(F.lit(1)).alias("registrations")).select("id", "fire_ts")


def sliding_window_counts(
    readings: DataFrame, size: str = "6 seconds", slide: str = "3 seconds", delay: str = "3 seconds"
) -> DataFrame:
    """Readings per sensor in sliding event-time windows, each emitted once when closed."""
    timed = with_event_time(readings, delay)
    win = F.window("event_ts", size, slide)
    return timed.groupBy("id", win.alias("w")).agg(F.count(F.lit(1)).alias("n")).select(
        "id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"
    )


def session_counts(readings: DataFrame, gap: str = "3 seconds", delay: str = "3 seconds") -> DataFrame:
    """Readings per sensor in event-time sessions, each emitted once the watermark closes it.

    Spark's session windows end at the last event plus the gap and merge
    events exactly one gap apart, the same rule as the batch job.
    """
    timed = with_event_time(readings, delay)
    session = F.session_window("event_ts", gap)
    return timed.groupBy("id", session.alias("s")).agg(F.count(F.lit(1)).alias("n")).select(
        "id", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "n"
    )
