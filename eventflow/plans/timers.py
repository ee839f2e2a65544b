"""Timer, alert and pattern jobs over the sensor log and the login log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import alerts as A
from eventflow.sources.tables import read_table

ARRIVAL = ["arrival_ts", "seq"]
KEY = ["id"]


def _readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


ARRIVAL_FOLLOWUP_TIMERS_SQL = """
SELECT DISTINCT id, make_timestamp(epoch_us(arrival_ts) + 5000) AS fire_ts FROM sensor_readings
"""


def with_arrival_follow_ups(
    spark: SparkSession, root: str, delay_ms: int = 5
) -> tuple[DataFrame, DataFrame]:
    """(main output, follow-ups): every reading passes through unchanged, and each
    registers a processing-time follow-up ``delay_ms`` after its arrival."""
    rows = _readings(spark, root)
    fire = F.timestamp_micros(F.unix_micros("arrival_ts") + F.lit(delay_ms * 1000))
    return rows, A.follow_ups(rows, KEY, fire, "fire_ts")


def arrival_followup_timers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (sensor, arrival + 5 ms) follow-ups; equal ones fire once."""
    return with_arrival_follow_ups(spark, root)[1]


EVENT_TIME_TIMERS_SQL = "SELECT DISTINCT id, ts + 5 AS fire_ms FROM sensor_readings"


def with_event_time_follow_ups(
    spark: SparkSession, root: str, delay_ms: int = 5
) -> tuple[DataFrame, DataFrame]:
    """(main output, follow-ups) for event-time timers at ``ts + delay_ms``.

    Over a finished log the watermark passes every timer, so each distinct
    (sensor, time) fires, including ones registered behind the watermark.
    """
    rows = _readings(spark, root)
    return rows, A.follow_ups(rows, KEY, F.col("ts") + F.lit(delay_ms), "fire_ms")


def event_time_timers(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (sensor, ts + 5 ms) event-time follow-ups."""
    return with_event_time_follow_ups(spark, root)[1]


def _runs(spark: SparkSession, root: str) -> DataFrame:
    rows = _readings(spark, root).where(F.col("vc").isNotNull()).select(
        "id", "seq", "arrival_ts", "vc", F.unix_micros("arrival_ts").alias("t")
    )
    return A.rising_runs(rows, KEY, ARRIVAL, "vc")


def rising_level_alerts(spark: SparkSession, root: str, duration_s: int = 5) -> DataFrame:
    """Alerts when a sensor's level keeps rising for 5 s of processing time.

    A non-rise cancels the pending alert; after an alert the next rise
    re-arms it. Each alert reports its deadline and the level reached then.
    """
    alerts = A.rearming_alerts(_runs(spark, root), KEY, ARRIVAL, "t", "vc", duration_s * 1_000_000)
    return alerts.select("id", F.timestamp_micros("alert_t").alias("alert_ts"), "level")


def rising_run_alerts(spark: SparkSession, root: str, duration_s: int = 5) -> DataFrame:
    """One alert per rising run that lasts past 5 s of processing time."""
    alerts = A.alert_once_per_run(_runs(spark, root), KEY, ARRIVAL, "t", "vc", duration_s * 1_000_000)
    return alerts.select("id", F.timestamp_micros("alert_t").alias("alert_ts"), "level")


RISING_RUN_ALERTS_SQL = """
WITH r AS (SELECT id, seq, arrival_ts, vc, epoch_us(arrival_ts) AS t,
                  lag(vc) OVER (PARTITION BY id ORDER BY arrival_ts, seq) AS pv
           FROM sensor_readings WHERE vc IS NOT NULL),
k AS (SELECT *, (pv IS NULL OR vc > pv) AS rise,
             sum(CASE WHEN pv IS NULL OR vc > pv THEN 0 ELSE 1 END)
               OVER (PARTITION BY id ORDER BY arrival_ts, seq ROWS UNBOUNDED PRECEDING) AS run_no FROM r),
b AS (SELECT id, run_no, min(CASE WHEN rise THEN t END) + 5000000 AS d, min(t) AS first_t FROM k GROUP BY id, run_no),
a AS (SELECT b.id, b.run_no, b.d FROM b LEFT JOIN b c ON b.id = c.id AND c.run_no = b.run_no + 1
      WHERE b.d IS NOT NULL AND (c.first_t IS NULL OR c.first_t > b.d))
SELECT a.id, make_timestamp(a.d) AS alert_ts, CAST(arg_max(k.vc, {'t': k.t, 's': k.seq}) AS INTEGER) AS level
FROM a JOIN k ON a.id = k.id AND a.run_no = k.run_no AND k.t <= a.d
GROUP BY a.id, a.run_no, a.d
"""


LOGIN_FAILURE_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM login_log),
o AS (SELECT *, lower(status) = 'fail' AS f FROM d),
p AS (SELECT *, lag(event_time) OVER w AS pt, lag(f) OVER w AS pf FROM o
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, f, ip, status)),
s AS (SELECT *, sum(CASE WHEN f AND (pf IS NULL OR NOT pf OR event_time - pt > 60) THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY event_time, f, ip, status ROWS UNBOUNDED PRECEDING) AS b FROM p)
SELECT user_id, min(event_time) AS first_time, max(event_time) AS last_time, CAST(count(*) AS BIGINT) AS fails
FROM s WHERE f GROUP BY user_id, b HAVING count(*) >= 3
"""


def login_failure_bursts(
    spark: SparkSession, root: str, max_gap_s: int = 60, min_fails: int = 3
) -> DataFrame:
    """Bursts of three or more consecutive failed logins per user, each within 60 s.

    Exact repeated rows count once. At equal times a success sorts before
    a failure; any non-failure breaks a burst.
    """
    logins = read_table(spark, root, "login_log").distinct()
    is_fail = F.lower(F.col("status")) == F.lit("fail")
    ordered = logins.withColumn("_f", is_fail)
    return A.failure_bursts(
        ordered, ["user_id"], ["event_time", "_f", "ip", "status"], "event_time",
        F.col("_f"), max_gap_s, min_fails,
    ).select("user_id", "first_time", "last_time", "fails")


def pattern_step_match(
    spark: SparkSession, root: str, step: str = "start", threshold: int = 100
) -> DataFrame:
    """Readings matching a one-step named pattern: step ``start`` where level > 100.

    Each matching reading becomes one match, tagged with the step name;
    columns: pattern_step, seq, id, ts, vc. The condition is a Spark column,
    so the match runs inside the scan in batch and in a stream alike.
    """
    rows = _readings(spark, root)
    return match_step(rows, step, F.col("vc") > threshold)


def match_step(df: DataFrame, step: str, condition) -> DataFrame:
    """Rows satisfying ``condition``, tagged with the pattern step they matched."""
    return df.where(condition).select(F.lit(step).alias("pattern_step"), "seq", "id", "ts", "vc")


PATTERN_STEP_MATCH_SQL = """
SELECT 'start' AS pattern_step, seq, id, ts, vc FROM sensor_readings WHERE vc > 100
"""
