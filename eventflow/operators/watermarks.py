"""Event-time watermarks replayed over a recorded log, and late-data rules.

A stream's watermark trails the largest event time seen so far:
``W = M - delay - 1 ms`` where ``M`` is the largest event time among rows
that arrived *earlier* (across all keys). Replaying the log in arrival
order gives every row the watermark it met, which decides whether its
window was still open (on time), closed but inside the allowed lateness
(accepted late), or gone (too late).

``M`` is a global running maximum, computed with the bucketed prefix scan
over arrival time, so no single task sees the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.functions.time import floor_to
from eventflow.operators.scan import BUCKET, Measure, bucket_tasks, running, with_order_bucket


def max_time_before(
    df: DataFrame,
    time: str,
    order: Sequence[str] = ("arrival_ts", "seq"),
    name: str = "max_before",
    target_rows: int | None = None,
) -> DataFrame:
    """Add the largest ``time`` among rows strictly earlier in ``order`` (null for the first)."""
    bucketed = with_order_bucket(df, order[0], target_rows, keyed=False)
    return running(
        bucketed, [], list(order), BUCKET, [Measure(name, "max", F.col(time), exclusive=True)],
        bucket_tasks(df, target_rows),
    ).drop(BUCKET)


def with_watermark_met(
    df: DataFrame, time: str, delay: int, order: Sequence[str] = ("arrival_ts", "seq"),
    name: str = "watermark", target_rows: int | None = None,
) -> DataFrame:
    """Add the watermark each row met on arrival: ``M - delay - 1`` (null for the first row)."""
    out = max_time_before(df, time, order, "_max_before", target_rows)
    return out.withColumn(name, F.col("_max_before") - F.lit(delay + 1)).drop("_max_before")


def on_time(watermark: Column, end: Column) -> Column:
    """A row is on time while the watermark is below ``end - 1``."""
    return watermark.isNull() | (watermark < end - F.lit(1))


def within_lateness(watermark: Column, end: Column, lateness: int) -> Column:
    """A row still counts while the watermark is below ``end - 1 + lateness``."""
    return watermark.isNull() | (watermark < end + F.lit(lateness - 1))


def counts_dropping_late(
    df: DataFrame, keys: Sequence[str], time: str, size: int, delay: int,
    to_ts=F.timestamp_millis,
) -> DataFrame:
    """Rows per (keys, tumbling window), dropping rows whose window had closed."""
    marked = with_watermark_met(df, time, delay)
    start = floor_to(F.col(time), size)
    kept = marked.where(on_time(F.col("watermark"), start + F.lit(size)))
    return kept.groupBy(*keys, start.alias("_s")).agg(F.count(F.lit(1)).alias("n")).select(
        *keys, to_ts(F.col("_s")).alias("window_start"), to_ts(F.col("_s") + F.lit(size)).alias("window_end"), "n"
    )


def _classified(
    df: DataFrame, time: str, size: int, delay: int, lateness: int, order: Sequence[str]
) -> DataFrame:
    """Rows with ``_s`` (window start) and ``_class``: 0 on time, 1 accepted late, 2 too late."""
    marked = with_watermark_met(df, time, delay, order)
    start = floor_to(F.col(time), size)
    end = start + F.lit(size)
    wm = F.col("watermark")
    return marked.withColumn("_s", start).withColumn(
        "_class",
        F.when(on_time(wm, end), F.lit(0)).when(within_lateness(wm, end, lateness), F.lit(1)).otherwise(F.lit(2)),
    )


def lateness_firings(
    df: DataFrame, keys: Sequence[str], time: str, size: int, delay: int, lateness: int,
    order: Sequence[str] = ("arrival_ts", "seq"), to_ts=F.timestamp_millis,
) -> DataFrame:
    """Window firings with allowed lateness.

    Per (keys, window): firing 0 carries the count of on-time rows (only if
    there are any); each accepted late row, in arrival order, adds firing
    1, 2, ... with the corrected count. With the window's counted rows
    ordered on-time first, then late ones by arrival, a late row's corrected
    count is its row number and its firing number is that minus the on-time
    count, so one window pass over (keys, window) gives every firing.
    """
    rows = _classified(df, time, size, delay, lateness, order).where(F.col("_class") < 2)
    part = Window.partitionBy(*keys, "_s")
    rn = F.row_number().over(part.orderBy("_class", *order))
    on_count = F.sum(F.when(F.col("_class") == 0, 1).otherwise(0)).over(part)
    ranked = rows.select(*keys, "_s", "_class", rn.alias("_rn"), on_count.alias("_c0"))
    fired = ranked.where((F.col("_class") == 1) | (F.col("_rn") == 1)).select(
        *keys,
        to_ts(F.col("_s")).alias("window_start"),
        to_ts(F.col("_s") + F.lit(size)).alias("window_end"),
        F.when(F.col("_class") == 0, F.lit(0)).otherwise(F.col("_rn") - F.col("_c0")).cast("int").alias("firing"),
        F.when(F.col("_class") == 0, F.col("_c0")).otherwise(F.col("_rn")).cast("long").alias("n"),
    )
    return fired


def too_late(
    df: DataFrame, time: str, size: int, delay: int, lateness: int,
    order: Sequence[str] = ("arrival_ts", "seq"), to_ts=F.timestamp_millis,
) -> DataFrame:
    """Rows that arrived after their window's allowed lateness, with ``window_start``."""
    rows = _classified(df, time, size, delay, lateness, order).where(F.col("_class") == 2)
    return rows.withColumn("window_start", to_ts(F.col("_s"))).drop("_s", "_class", "watermark")


def sliding_counts_with_lateness(
    df: DataFrame, keys: Sequence[str], time: str, size: int, slide: int, delay: int, lateness: int,
    to_ts=F.timestamp_millis, marked: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sliding-window counts with allowed lateness, plus rows late for every window.

    A row counts in each of its windows whose lateness has not expired when
    it arrives; it is late only when all of its windows have expired (that
    is, the latest of them). ``marked`` may pass in ``df`` already carrying
    its ``watermark`` column (for instance persisted, to feed both outputs).
    """
    if marked is None:
        marked = with_watermark_met(df, time, delay)
    last = floor_to(F.col(time), slide)
    first = floor_to(F.col(time) - F.lit(size), slide) + F.lit(slide)
    wm = F.col("watermark")
    expanded = marked.select(*keys, wm, F.explode(F.sequence(first, last, F.lit(slide))).alias("_s"))
    counted = expanded.where(within_lateness(wm, F.col("_s") + F.lit(size), lateness))
    counts = counted.groupBy(*keys, "_s").agg(F.count(F.lit(1)).alias("n")).select(
        *keys, to_ts(F.col("_s")).alias("window_start"), to_ts(F.col("_s") + F.lit(size)).alias("window_end"), "n"
    )
    late = marked.where(~within_lateness(wm, last + F.lit(size), lateness)).drop("watermark")
    return counts, late
