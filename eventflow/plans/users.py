"""What users do across the shop, the app, the ads and the login page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import DAY_MS
from eventflow.sources.tables import read_table

#: Name of a count, the table whose rows it counts, its time column, and milliseconds in a unit of it.
EVENTS = {
    "shop_events": ("behavior_log", "ts", 1000),
    "app_events": ("marketing_events", "ts", 1),
    "ad_clicks": ("ad_clicks", "ts", 1000),
    "logins": ("login_log", "event_time", 1000),
}

USER_ACTIVITY_DAILY_SQL = """
WITH e AS (
  SELECT user_id, ts * 1000 AS t, 0 AS k FROM behavior_log UNION ALL SELECT user_id, ts, 1 FROM marketing_events
  UNION ALL SELECT user_id, ts * 1000, 2 FROM ad_clicks UNION ALL SELECT user_id, event_time * 1000, 3 FROM login_log)
SELECT user_id, CAST(make_timestamp((t // 86400000) * 86400000000) AS DATE) AS day,
       CAST(count(*) FILTER (WHERE k = 0) AS BIGINT) AS shop_events, CAST(count(*) FILTER (WHERE k = 1) AS BIGINT) AS app_events,
       CAST(count(*) FILTER (WHERE k = 2) AS BIGINT) AS ad_clicks, CAST(count(*) FILTER (WHERE k = 3) AS BIGINT) AS logins,
       make_timestamp(min(t) * 1000) AS first_time, make_timestamp(max(t) * 1000) AS last_time
FROM e GROUP BY user_id, t // 86400000
"""


def user_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    """One line per user and UTC day: events in the shop, app, ads and at login, and the first and last of them.

    All tables go through one aggregation, which counts before it shuffles,
    so a user with very many events costs no task more than others.
    """
    day = F.date_from_unix_date(F.floor(F.col("ms") / DAY_MS).cast("int"))
    events = None
    for name, (table, time, per_unit) in EVENTS.items():
        rows = read_table(spark, root, table).select("user_id", (F.col(time) * per_unit).alias("ms"), F.lit(name).alias("event"))
        events = rows if events is None else events.unionByName(rows)
    return events.groupBy("user_id", day.alias("day")).agg(
        *[F.count_if(F.col("event") == name).alias(name) for name in EVENTS],
        F.timestamp_millis(F.min("ms")).alias("first_time"), F.timestamp_millis(F.max("ms")).alias("last_time"),
    )
