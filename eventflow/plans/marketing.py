"""App marketing and ad-click jobs: counts per channel, behaviour, province.

Texts are grouped exactly as stored (``'Install'`` and ``'install'`` are
different groups, a null channel is its own group); repeated rows are
re-sent events and count again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import hour_window_of_ms, hour_window_of_seconds, utc_day_of_seconds
from eventflow.operators.counts import approx_distinct_count, count_by
from eventflow.operators.running import with_running
from eventflow.operators.scan import Measure
from eventflow.sources.tables import read_table

CHANNEL_BEHAVIOR_COUNTS_SQL = """
SELECT channel, behavior, CAST(count(*) AS BIGINT) AS n FROM marketing_events GROUP BY channel, behavior
"""


def channel_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Marketing events per (channel, behaviour)."""
    events = read_table(spark, root, "marketing_events")
    return count_by(events, ["channel", "behavior"])


CHANNEL_BEHAVIOR_LABELS_SQL = """
SELECT concat_ws('-', channel, behavior) AS label, CAST(count(*) AS BIGINT) AS n
FROM marketing_events GROUP BY channel, behavior
"""


def channel_behavior_labels(spark: SparkSession, root: str) -> DataFrame:
    """The same counts keyed by one ``channel-behavior`` label, as dashboards show them."""
    counts = channel_behavior_counts(spark, root)
    return counts.select(F.concat_ws("-", "channel", "behavior").alias("label"), "n")


BEHAVIOR_COUNTS_SQL = "SELECT behavior, CAST(count(*) AS BIGINT) AS n FROM marketing_events GROUP BY behavior"


def behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Marketing events per behaviour over all channels."""
    return count_by(read_table(spark, root, "marketing_events"), ["behavior"])


CHANNEL_BEHAVIOR_HOURLY_SQL = """
SELECT channel, behavior, make_timestamp(h * 1000) AS window_start, make_timestamp((h + 3600000) * 1000) AS window_end,
       CAST(count(*) AS BIGINT) AS n
FROM (SELECT channel, behavior, (ts // 3600000) * 3600000 AS h FROM marketing_events)
GROUP BY channel, behavior, h
"""


def channel_behavior_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Marketing events per (channel, behaviour, UTC hour of ``ts`` in ms)."""
    events = read_table(spark, root, "marketing_events")
    start, end = hour_window_of_ms("ts")
    return count_by(
        events, ["channel", "behavior", start.alias("window_start"), end.alias("window_end")]
    )


AD_CLICKS_BY_PROVINCE_SQL = "SELECT province, CAST(count(*) AS BIGINT) AS clicks FROM ad_clicks GROUP BY province"


def ad_clicks_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per province, whatever the ad (the ad is not part of the key)."""
    return count_by(read_table(spark, root, "ad_clicks"), ["province"], "clicks")


def approx_clickers_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct clicking users per province (HyperLogLog, 2^14 registers)."""
    clicks = read_table(spark, root, "ad_clicks")
    return approx_distinct_count(clicks, "user_id", ["province"], "users_estimate")


EXACT_CLICKERS_BY_PROVINCE_SQL = """
SELECT province, CAST(count(DISTINCT user_id) AS DOUBLE) AS users_estimate FROM ad_clicks GROUP BY province
"""

PROVINCE_AD_CLICKS_HOURLY_SQL = """
SELECT province, make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS clicks
FROM (SELECT province, (ts // 3600) * 3600 AS h FROM ad_clicks) GROUP BY province, h
"""


def province_ad_clicks_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per (province, UTC hour of ``ts`` in seconds)."""
    clicks = read_table(spark, root, "ad_clicks")
    start, end = hour_window_of_seconds("ts")
    return count_by(clicks, ["province", start.alias("window_start"), end.alias("window_end")], "clicks")


AD_CLICK_HEAVY_PAIRS_SQL = """
SELECT CAST(make_timestamp((ts // 86400) * 86400000000) AS DATE) AS click_day, user_id, ad_id,
       CAST(count(*) AS BIGINT) AS clicks
FROM ad_clicks GROUP BY 1, user_id, ad_id HAVING count(*) > 20
"""


def ad_click_heavy_pairs(spark: SparkSession, root: str, limit: int = 20) -> DataFrame:
    """(day, user, ad) groups with more than ``limit`` clicks (re-sent clicks count)."""
    clicks = read_table(spark, root, "ad_clicks")
    per_day = count_by(
        clicks, [utc_day_of_seconds("ts").alias("click_day"), "user_id", "ad_id"], "clicks"
    )
    return per_day.where(F.col("clicks") > limit)


INSTALL_CHANNEL_PURCHASES_SQL = """
WITH b AS (SELECT DISTINCT user_id, item_id, category_id, ts, ts * 1000 AS ms FROM behavior_log WHERE behavior = 'buy'),
i AS (SELECT user_id, ts AS ms, min(channel) AS channel FROM marketing_events WHERE behavior = 'install'
      GROUP BY user_id, ts)
SELECT CAST(make_timestamp(b.ts * 1000000) AS DATE) AS purchase_day, i.channel, count(*) AS purchases,
       count(DISTINCT b.user_id) AS buyers
FROM b ASOF LEFT JOIN i ON b.user_id = i.user_id AND b.ms >= i.ms GROUP BY ALL
"""


def install_channel_purchases(spark: SparkSession, root: str) -> DataFrame:
    """Purchases per UTC day and marketing channel of the buyer's latest install before them.

    Installs and purchases are merged into one order per user, and the
    latest install is carried forward to the purchases, so a busy user is
    spread over many tasks. Resent purchases count once; purchases without
    an earlier install have a null channel.
    """
    bought = read_table(spark, root, "behavior_log").where(F.col("behavior") == F.lit("buy")).drop("seq").distinct()
    installs = read_table(spark, root, "marketing_events").where(F.col("behavior") == F.lit("install"))
    latest = installs.groupBy("user_id", F.col("ts").alias("ms")).agg(F.struct(F.min("channel").alias("channel")).alias("install"))
    purchases = bought.select("user_id", "ts", (F.col("ts") * 1000).alias("ms"), F.lit(True).alias("is_purchase"))
    both = purchases.unionByName(latest.withColumn("is_purchase", F.lit(False)), allowMissingColumns=True)
    carried = with_running(
        both, ["user_id"], ["ms", "is_purchase"], [Measure("latest", "last", F.col("install"))]
    ).where("is_purchase")
    return carried.groupBy(
        utc_day_of_seconds("ts").alias("purchase_day"), F.col("latest.channel").alias("channel")
    ).agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"))
