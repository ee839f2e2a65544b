"""Water-level sensor jobs: running values, alerts, count windows, time windows.

A reading is (id, ts, vc): the sensor id (compared exactly; ``WS-...`` and
``ws-...`` are different sensors), event time ``ts`` in epoch milliseconds
and the water level ``vc``. Arrival order is ascending (arrival_ts, seq).
Running values skip readings with a null level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import floor_to, hour_window_of_ms
from eventflow.operators import running as R
from eventflow.operators.routing import split_routes, tag_routes
from eventflow.operators.segments import steady_segments
from eventflow.operators.windows import sessions, sliding_counts, tumbling
from eventflow.sources.tables import read_table

ARRIVAL = ["arrival_ts", "seq"]
KEY = ["id"]


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def levels(spark: SparkSession, root: str) -> DataFrame:
    """Readings that carry a level."""
    return readings(spark, root).where(F.col("vc").isNotNull())


_RUN = "PARTITION BY id ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"

RUNNING_LEVEL_SUM_SQL = f"""
SELECT seq, id, ts, CAST(sum(vc) OVER ({_RUN}) AS BIGINT) AS running_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_level_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the sum of its sensor's levels so far (bigint)."""
    out = R.running_sum(levels(spark, root), KEY, ARRIVAL, "vc", "running_sum")
    return out.select("seq", "id", "ts", "running_sum")


RUNNING_LEVEL_AVG_SQL = f"""
SELECT seq, id, CAST(sum(vc) OVER ({_RUN}) AS DOUBLE) / count(vc) OVER ({_RUN}) AS running_avg
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_level_avg(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the mean of its sensor's levels so far."""
    out = R.running_mean(levels(spark, root), KEY, ARRIVAL, "vc", "running_avg")
    return out.select("seq", "id", "running_avg")


RUNNING_LEVEL_MAX_SQL = f"""
SELECT seq, id, first_value(ts) OVER ({_RUN}) AS first_ts, max(vc) OVER ({_RUN}) AS max_vc
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_level_max(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the highest level so far, carrying the sensor's first ts."""
    out = R.running_max_keep_first(levels(spark, root), KEY, ARRIVAL, "vc", "ts")
    return out.select("seq", "id", F.col("first_ts"), F.col("max_vc"))


RUNNING_MAX_READING_SQL = f"""
SELECT seq, id, b.s AS max_seq, b.t AS max_ts, -b.nv AS max_vc
FROM (SELECT seq, id, min({{'nv': -vc, 'a': arrival_ts, 's': seq, 't': ts}}) OVER ({_RUN}) AS b
      FROM sensor_readings WHERE vc IS NOT NULL)
"""


def running_max_reading(spark: SparkSession, root: str) -> DataFrame:
    """Per reading, the reading with the highest level so far (earliest on ties)."""
    out = R.running_max_row(levels(spark, root), KEY, ARRIVAL, "vc", ["seq", "ts", "vc"])
    return out.select(
        "seq", "id",
        F.col("best.seq").alias("max_seq"), F.col("best.ts").alias("max_ts"), F.col("best.vc").alias("max_vc"),
    )


LEVEL_JUMP_ALERTS_SQL = """
SELECT seq, id, prev_vc, vc FROM (
  SELECT seq, id, vc, lag(vc) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
WHERE abs(vc - prev_vc) > 10
"""


def level_jump_alerts(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Readings whose level differs from the sensor's previous one by more than 10."""
    out = R.jump_alerts(levels(spark, root), KEY, ARRIVAL, "vc", threshold)
    return out.select("seq", "id", "prev_vc", "vc")


COUNT_WINDOW_SUMS_SQL = """
SELECT id, CAST((n - 1) // 3 + 1 AS BIGINT) AS window_no, max_by(seq, n) AS last_seq, CAST(sum(vc) AS BIGINT) AS total
FROM (SELECT id, seq, vc, row_number() OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS n
      FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY id, (n - 1) // 3 HAVING count(*) = 3
"""


def count_window_sums(spark: SparkSession, root: str, size: int = 3) -> DataFrame:
    """Sum of levels over each complete group of three readings per sensor."""
    out = R.count_window_tumbling(levels(spark, root), KEY, ARRIVAL, "vc", size)
    return out.select("id", "window_no", "last_seq", "total")


SLIDING_COUNT_WINDOW_SUMS_SQL = """
SELECT id, n, seq, total FROM (
  SELECT id, seq, CAST(row_number() OVER w AS BIGINT) AS n,
         CAST(sum(vc) OVER (PARTITION BY id ORDER BY arrival_ts, seq ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS total
  FROM sensor_readings WHERE vc IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY arrival_ts, seq))
WHERE n % 2 = 0
"""


def sliding_count_window_sums(
    spark: SparkSession, root: str, size: int = 5, slide: int = 2
) -> DataFrame:
    """On every second reading per sensor, the sum of its last five readings."""
    out = R.count_window_sliding(levels(spark, root), KEY, ARRIVAL, "vc", size, slide)
    return out.select("id", "n", "seq", "total")


RUNNING_TOP3_LEVELS_SQL = f"""
SELECT seq, id, list_slice(list_reverse_sort(list(vc) OVER ({_RUN})), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL
"""


def running_top3_levels(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per reading, the three highest levels of its sensor so far, highest first."""
    out = R.running_top_k(levels(spark, root).select("id", "arrival_ts", "seq", "vc"), KEY, ARRIVAL, "vc", k)
    return out.select("seq", "id", f"top{k}")


FIRST_READING_PER_LEVEL_SQL = """
SELECT seq, id, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id, vc ORDER BY arrival_ts, seq) AS r
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE r = 1
"""


def first_reading_per_level(spark: SparkSession, root: str) -> DataFrame:
    """The first-arrived reading of every (sensor, level) pair."""
    out = R.first_per_group(levels(spark, root), ["id", "vc"], ARRIVAL, ["seq", "ts"])
    return out.select("seq", "id", "ts", "vc")


DEDUP_RESENT_READINGS_SQL = """
SELECT seq, id, ts, vc FROM (
  SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY arrival_ts, seq) AS r FROM sensor_readings)
WHERE r = 1
"""


def dedup_resent_readings(spark: SparkSession, root: str) -> DataFrame:
    """One reading per (sensor, event time): the first-arrived copy."""
    out = R.first_per_group(readings(spark, root), ["id", "ts"], ARRIVAL, ["seq", "vc"])
    return out.select("seq", "id", "ts", "vc")


LOW_LEVEL_SIDE_OUTPUT_SQL = """
SELECT 'main' AS route, seq, id, ts, vc FROM sensor_readings
UNION ALL
SELECT 'side' AS route, seq, id, ts, vc FROM sensor_readings WHERE vc <= 5
"""


def low_level_side_output(spark: SparkSession, root: str, limit: int = 5) -> DataFrame:
    """Every reading on the main route, and readings with level <= 5 also on the side route."""
    tagged = tag_routes(readings(spark, root), {"main": F.lit(True), "side": F.col("vc") <= limit})
    return tagged.select("route", "seq", "id", "ts", "vc")


def write_low_level_routes(
    spark: SparkSession, root: str, main_path: str, side_path: str, limit: int = 5
) -> None:
    """Write the main and side outputs as two new Parquet tables from one pass.

    The readings are tagged once and persisted; each output is a filter of
    the tagged rows.
    """
    tagged = tag_routes(readings(spark, root), {"main": F.lit(True), "side": F.col("vc") <= limit}).persist()
    try:
        routes = split_routes(tagged, ["main", "side"])
        routes["main"].write.mode("error").parquet(main_path)
        routes["side"].write.mode("error").parquet(side_path)
    finally:
        tagged.unpersist()


SENSOR_LEVEL_TOTALS_SQL = """
SELECT id, CAST(count(*) AS BIGINT) AS n, CAST(sum(vc) AS BIGINT) AS total, avg(vc) AS avg_vc, max(vc) AS max_vc
FROM sensor_readings GROUP BY id
"""


def sensor_level_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: readings, level sum, mean and maximum over the whole input."""
    return readings(spark, root).groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("vc").cast("long")).alias("total"),
        F.avg("vc").alias("avg_vc"),
        F.max("vc").alias("max_vc"),
    )


SENSOR_EVENT_TUMBLING_SQL = """
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 5000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT id, (ts // 5000) * 5000 AS s FROM sensor_readings) GROUP BY id, s
"""


def sensor_event_tumbling(spark: SparkSession, root: str, size_ms: int = 5000) -> DataFrame:
    """Readings per sensor in 5-second event-time windows (late rows included)."""
    return tumbling(readings(spark, root), KEY, "ts", size_ms, {"n": F.count(F.lit(1))})


SENSOR_EVENT_SLIDING_SQL = """
SELECT id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 6000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT id, unnest(range(((ts - 6000) // 3000) * 3000 + 3000, (ts // 3000) * 3000 + 1, 3000)) AS s
      FROM sensor_readings)
GROUP BY id, s
"""


def sensor_event_sliding(
    spark: SparkSession, root: str, size_ms: int = 6000, slide_ms: int = 3000
) -> DataFrame:
    """Readings per sensor in 6-second event-time windows starting every 3 seconds."""
    return sliding_counts(readings(spark, root), KEY, "ts", size_ms, slide_ms)


SENSOR_EVENT_SESSIONS_SQL = """
WITH o AS (SELECT id, ts, seq, max(ts + 3000) OVER (PARTITION BY id ORDER BY ts, seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end
           FROM sensor_readings),
f AS (SELECT id, ts, seq, sum(CASE WHEN prev_end IS NULL OR ts > prev_end THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, make_timestamp(min(ts) * 1000) AS session_start, make_timestamp((max(ts) + 3000) * 1000) AS session_end,
       CAST(count(*) AS BIGINT) AS n
FROM f GROUP BY id, sid
"""


def sensor_event_sessions(spark: SparkSession, root: str, gap_ms: int = 3000) -> DataFrame:
    """Readings per sensor in event-time sessions closed by 3 seconds of silence.

    Readings exactly one gap apart share a session.
    """
    def opens(previous: Column, current: Column) -> Column:
        return previous.isNull() | (current["ts"] - previous["ts"] > gap_ms)

    rows = readings(spark, root).select("id", "seq", "ts")
    numbered = R.segments_by_previous(rows, KEY, ["ts", "seq"], ["ts"], opens, "session")
    return numbered.groupBy("id", "session").agg(
        F.timestamp_millis(F.min("ts")).alias("session_start"),
        F.timestamp_millis(F.max("ts") + F.lit(gap_ms)).alias("session_end"),
        F.count(F.lit(1)).alias("n"),
    ).drop("session")


LEVEL_GAP_SESSIONS_SQL = """
WITH r AS (SELECT id, seq, epoch_us(arrival_ts) AS t, epoch_us(arrival_ts) + CAST(vc AS BIGINT) * 1000000 AS e
           FROM sensor_readings WHERE vc > 0),
o AS (SELECT *, max(e) OVER (PARTITION BY id ORDER BY t, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r),
f AS (SELECT *, sum(CASE WHEN pe IS NULL OR t > pe THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY t, seq ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT id, make_timestamp(min(t)) AS session_start, make_timestamp(max(e)) AS session_end, CAST(count(*) AS BIGINT) AS n
FROM f GROUP BY id, sid
"""


def level_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Readings per sensor in arrival-time sessions whose gap each reading sets (vc seconds).

    Each reading covers [arrival, arrival + gap); overlapping or touching
    intervals merge, and a session ends at the largest covered end.
    """
    rows = readings(spark, root).where(F.col("vc") > 0)
    start = F.unix_micros("arrival_ts")
    spans = rows.select(
        "id", "seq", start.alias("_start"), (start + F.col("vc").cast("long") * 1_000_000).alias("_end")
    )
    out = sessions(spans, KEY, "_start", "_end", "seq")
    return out.select(
        "id",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros("session_end").alias("session_end"),
        "n",
    )


SENSOR_HOURLY_HEALTH_SQL = """
WITH p AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS prev_vc
           FROM sensor_readings WHERE vc IS NOT NULL),
j AS (SELECT s.id, s.ts, s.vc, CASE WHEN abs(p.vc - p.prev_vc) > 10 THEN 1 ELSE 0 END AS jump
      FROM sensor_readings s LEFT JOIN p ON s.seq = p.seq)
SELECT id, make_timestamp((ts // 3600000) * 3600000 * 1000) AS window_start, CAST(count(*) AS BIGINT) AS n,
       CAST(count(vc) AS BIGINT) AS n_valid, min(vc) AS min_vc, max(vc) AS max_vc, avg(vc) AS avg_vc,
       CAST(sum(jump) AS BIGINT) AS jumps
FROM j GROUP BY id, ts // 3600000
"""


def sensor_hourly_health(spark: SparkSession, root: str, threshold: int = 10) -> DataFrame:
    """Per sensor and UTC hour of ts: readings, valid readings, level range and mean, jumps.

    A jump is a reading whose level differs by more than ``threshold`` from
    the sensor's previous non-null reading in arrival order, whichever hour
    that one fell in.
    """
    rows = readings(spark, root)
    with_prev = R.previous_value(rows, KEY, ARRIVAL, "vc", "_prev")
    start, _ = hour_window_of_ms("ts")
    jump = (F.abs(F.col("vc") - F.col("_prev")) > threshold).cast("long")
    return with_prev.groupBy("id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("vc").alias("n_valid"),
        F.min("vc").alias("min_vc"),
        F.max("vc").alias("max_vc"),
        F.avg("vc").alias("avg_vc"),
        F.coalesce(F.sum(jump), F.lit(0)).cast("long").alias("jumps"),
    )


SENSOR_MINUTE_LEVELS_SQL = """
WITH r AS (SELECT id, ts, arg_max(vc, {'a': arrival_ts, 's': seq}) AS vc,
                  lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts
           FROM sensor_readings WHERE vc IS NOT NULL GROUP BY id, ts)
SELECT id, make_timestamp(m * 1000) AS minute, vc AS level, m - ts AS age_ms
FROM (SELECT *, unnest(range(((ts + 59999) // 60000) * 60000,
                             least(ts + 600001, coalesce(next_ts, ts + 600001)), 60000)) AS m FROM r)
"""


def sensor_minute_levels(spark: SparkSession, root: str, step_ms: int = 60_000, carry_ms: int = 600_000) -> DataFrame:
    """Each sensor's level at every full minute, carried over silences of up to 10 minutes.

    Only a minute's last reading can set the level at later minutes. It is
    copied to the minutes in its reach, and each minute keeps the youngest
    copy: two aggregations without an ordering over a sensor's history.
    """
    tick = floor_to(F.col("ts") + F.lit(step_ms - 1), step_ms)
    youngest = F.max(F.struct("ts", "arrival_ts", "seq", "vc")).alias("r")
    last = levels(spark, root).groupBy("id", tick.alias("tick")).agg(youngest)
    reach = F.sequence("tick", floor_to(F.col("r.ts") + F.lit(carry_ms), step_ms), F.lit(step_ms).cast("long"))
    series = last.select("id", "r", F.explode(reach).alias("minute")).groupBy("id", "minute").agg(F.max("r").alias("r"))
    return series.select(
        "id", F.timestamp_millis("minute").alias("minute"), F.col("r.vc").alias("level"),
        (F.col("minute") - F.col("r.ts")).alias("age_ms"),
    )


def sensor_level_segments(spark: SparkSession, root: str, band: int = 10) -> DataFrame:
    """Each sensor's history as steady stretches, in which the level stays within ``band`` units."""
    found = steady_segments(levels(spark, root), "id", ["ts", "arrival_ts", "seq"], "vc", band)
    return found.select(
        "id", "segment_no", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), "n",
        F.col("low").cast("int").alias("min_vc"), F.col("high").cast("int").alias("max_vc"), (F.col("total") / F.col("n")).alias("avg_vc"),
    )
