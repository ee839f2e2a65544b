"""Watermark and late-data jobs over the sensor log.

Each reading meets a watermark ``W = M - delay - 1 ms`` on arrival, where
``M`` is the largest event time (ms) among readings of any sensor that
arrived before it (order: arrival_ts, seq). Windows are tumbling or sliding
on event time, aligned to the epoch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import floor_to
from eventflow.operators import watermarks as WM
from eventflow.sources.tables import read_table

KEY = ["id"]

_M = "max(ts) OVER (ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def _dropping_sql(delay: int) -> str:
    return f"""
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT id, (ts // 5000) * 5000 AS s, {_M} - {delay + 1} AS w FROM sensor_readings)
WHERE w IS NULL OR w < s + 5000 - 1
GROUP BY id, s
"""


WATERMARK_MONOTONIC_SQL = _dropping_sql(0)


def watermark_monotonic(spark: SparkSession, root: str, size_ms: int = 5000) -> DataFrame:
    """Readings per sensor and 5-second window under a zero-delay watermark."""
    return WM.counts_dropping_late(_readings(spark, root), KEY, "ts", size_ms, 0)


WATERMARK_BOUNDED_SQL = _dropping_sql(3000)


def watermark_bounded(
    spark: SparkSession, root: str, size_ms: int = 5000, delay_ms: int = 3000
) -> DataFrame:
    """Readings per sensor and 5-second window under a watermark 3 s behind."""
    return WM.counts_dropping_late(_readings(spark, root), KEY, "ts", size_ms, delay_ms)


LATENESS_AUDIT_SQL = f"""
SELECT seq, id, ts, {_M} - 3001 AS watermark_ms, {_M} - 3001 - ts AS behind_ms FROM sensor_readings
"""


def lateness_audit(spark: SparkSession, root: str, delay_ms: int = 3000) -> DataFrame:
    """Each reading with the watermark it met and how far its event time lies behind it."""
    marked = WM.with_watermark_met(
        _readings(spark, root).select("seq", "id", "ts", "arrival_ts"), "ts", delay_ms, name="watermark_ms"
    )
    return marked.select(
        "seq", "id", "ts", "watermark_ms", (F.col("watermark_ms") - F.col("ts")).alias("behind_ms")
    )


_CLASSIFIED = f"""
SELECT seq, id, ts, vc, arrival_ts, (ts // 5000) * 5000 AS s, {_M} - 3001 AS w FROM sensor_readings
"""

ALLOWED_LATENESS_COUNTS_SQL = f"""
WITH c AS (SELECT *, CASE WHEN w IS NULL OR w < s + 5000 - 1 THEN 0
                          WHEN w < s + 5000 + 2999 THEN 1 ELSE 2 END AS k FROM ({_CLASSIFIED})),
o AS (SELECT id, s, count(*) AS c0 FROM c WHERE k = 0 GROUP BY id, s),
l AS (SELECT id, s, row_number() OVER (PARTITION BY id, s ORDER BY arrival_ts, seq) AS f FROM c WHERE k = 1)
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       0 AS firing, CAST(c0 AS BIGINT) AS n FROM o
UNION ALL
SELECT l.id, make_timestamp(l.s * 1000), make_timestamp((l.s + 5000) * 1000), CAST(f AS INTEGER),
       CAST(coalesce(c0, 0) + f AS BIGINT) FROM l LEFT JOIN o ON l.id = o.id AND l.s = o.s
"""


def allowed_lateness_counts(
    spark: SparkSession, root: str, size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000
) -> DataFrame:
    """Window firings with 3 s delay and 3 s allowed lateness (one corrected count per late reading)."""
    return WM.lateness_firings(_readings(spark, root), KEY, "ts", size_ms, delay_ms, lateness_ms)


TOO_LATE_READINGS_SQL = f"""
SELECT seq, id, ts, vc, make_timestamp(s * 1000) AS window_start FROM ({_CLASSIFIED})
WHERE w >= s + 5000 + 2999
"""


def too_late_readings(
    spark: SparkSession, root: str, size_ms: int = 5000, delay_ms: int = 3000, lateness_ms: int = 3000
) -> DataFrame:
    """The late output: readings that arrived after their window's allowed lateness."""
    late = WM.too_late(_readings(spark, root), "ts", size_ms, delay_ms, lateness_ms)
    return late.select("seq", "id", "ts", "vc", "window_start")


SLIDING_COUNTS_WITH_LATENESS_SQL = f"""
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 30000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT id, w, unnest(range(((ts - 30000) // 5000) * 5000 + 5000, (ts // 5000) * 5000 + 1, 5000)) AS s
      FROM (SELECT id, ts, {_M} - 2001 AS w FROM sensor_readings))
WHERE w IS NULL OR w < s + 30000 + 1999
GROUP BY id, s
"""

SLIDING_LATE_OUTPUT_SQL = f"""
SELECT seq, id, ts, vc FROM (SELECT *, {_M} - 2001 AS w FROM sensor_readings)
WHERE w >= (ts // 5000) * 5000 + 30000 + 1999
"""


def sliding_counts_and_late(
    spark: SparkSession, root: str, size_ms: int = 30000, slide_ms: int = 5000,
    delay_ms: int = 2000, lateness_ms: int = 2000,
) -> tuple[DataFrame, DataFrame]:
    """Counts per sensor in 30 s windows every 5 s (2 s delay and lateness), and the late output."""
    counts, late = WM.sliding_counts_with_lateness(
        _readings(spark, root), KEY, "ts", size_ms, slide_ms, delay_ms, lateness_ms
    )
    return counts, late.select("seq", "id", "ts", "vc")


def sliding_counts_with_lateness(spark: SparkSession, root: str) -> DataFrame:
    """Final counts per sensor in 30 s windows every 5 s with 2 s delay and lateness."""
    counts, _ = sliding_counts_and_late(spark, root)
    return counts


def sliding_late_output(spark: SparkSession, root: str) -> DataFrame:
    """Readings that expired in all six of their sliding windows."""
    _, late = sliding_counts_and_late(spark, root)
    return late


SENSOR_WINDOW_AVG_SQL = f"""
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS total, avg(vc) AS avg_vc
FROM (SELECT id, vc, (ts // 10000) * 10000 AS s, {_M} AS m FROM sensor_readings)
WHERE vc IS NOT NULL AND (m IS NULL OR m < s + 10000)
GROUP BY id, s
"""


def sensor_window_avg(spark: SparkSession, root: str, size_ms: int = 10000) -> DataFrame:
    """Mean level per sensor in 10 s event-time windows, without delay.

    A reading is dropped when an earlier-arrived reading (any sensor) had
    already reached its window's end; null levels are ignored after the
    watermark is taken, since they still advance event time.
    """
    marked = WM.max_time_before(_readings(spark, root), "ts", name="_m")
    start = floor_to(F.col("ts"), size_ms)
    kept = marked.where(
        F.col("vc").isNotNull() & (F.col("_m").isNull() | (F.col("_m") < start + F.lit(size_ms)))
    )
    return kept.groupBy("id", start.alias("_s")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("vc").cast("long")).alias("total")
    ).select(
        "id",
        F.timestamp_millis("_s").alias("window_start"),
        F.timestamp_millis(F.col("_s") + F.lit(size_ms)).alias("window_end"),
        "n", "total", (F.col("total") / F.col("n")).alias("avg_vc"),
    )


def write_sliding_with_late(spark: SparkSession, root: str, counts_path: str, late_path: str) -> None:
    """Write the sliding-window counts and the late output as two new Parquet tables.

    The watermark replay is computed once (persisted) and feeds both writes.
    """
    readings = _readings(spark, root)
    marked = WM.with_watermark_met(readings, "ts", 2000).persist()
    try:
        counts, late = WM.sliding_counts_with_lateness(
            marked.drop("watermark"), KEY, "ts", 30000, 5000, 2000, 2000, marked=marked
        )
        counts.write.mode("error").parquet(counts_path)
        late.select("seq", "id", "ts", "vc").write.mode("error").parquet(late_path)
    finally:
        marked.unpersist()
