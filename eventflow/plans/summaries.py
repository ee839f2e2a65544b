"""Reports from stored summaries: small sketches per hour or day that merge to any longer period.

Each job first writes one summary row per key and hour (or day), a single
aggregation over the log that combines before it shuffles, and then builds
its periods from the written summaries alone. New hours can be appended,
and other periods reported, without reading the log again.

* Level quantiles: KLL sketches, rank error under 0.7%.
* Visitors: theta sketches, which can be intersected. A share s of common
  visitors is known to about 1 / sqrt(s * 2^20).
* Most viewed items: frequent-item sketches, error at most 3.5 / 32768 of
  all views, or 0.011%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import DAY_MS, HOUR_MS, floor_to, utc_day_of_seconds
from eventflow.plans.shop import is_pv
from eventflow.session import fresh_path
from eventflow.sources.tables import read_table

QUANTILE_SIZE = 400
VISITORS_LOG_SIZE = 20
ITEMS_TRACKED = 20_000


def _stored(summaries: DataFrame, path: str) -> DataFrame:
    summaries.write.mode("error").parquet(path)
    return summaries.sparkSession.read.parquet(path)


def hourly_levels(readings: DataFrame) -> DataFrame:
    """One level summary per sensor and hour of ts: id, hour (epoch ms), n, levels."""
    known = readings.where(F.col("vc").isNotNull())
    level = F.col("vc").cast("bigint")
    return known.groupBy("id", floor_to("ts", HOUR_MS).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(level, QUANTILE_SIZE).alias("levels")
    )


def daily_quantiles(summaries: DataFrame) -> DataFrame:
    """Quantiles per sensor and UTC day, and per day over all sensors (null id), from hourly summaries."""
    merged = [F.sum("n").alias("n"), F.kll_merge_agg_bigint("levels", QUANTILE_SIZE).alias("levels")]
    day = F.date_from_unix_date(F.floor(F.col("hour") / DAY_MS).cast("int"))
    sensors = summaries.groupBy("id", day.alias("day")).agg(*merged)
    everything = summaries.groupBy(day.alias("day")).agg(*merged).withColumn("id", F.lit(None).cast("string"))
    both = sensors.unionByName(everything)
    at = F.kll_sketch_get_quantile_bigint("levels", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    found = both.select("id", "day", "n", at.alias("q"))
    return found.select("id", "day", "n", *[F.col("q")[i].cast("int").alias(p) for i, p in enumerate(("p50", "p90", "p99"))])


def level_quantiles_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of water levels per sensor and day, and over all sensors."""
    summaries = hourly_levels(read_table(spark, root, "sensor_readings"))
    return daily_quantiles(_stored(summaries, out or fresh_path(spark, "hourly-levels")))


def daily_visitors(log: DataFrame) -> DataFrame:
    """One summary of page-view visitors per UTC day: day, visitors."""
    views = log.where(is_pv() & F.col("user_id").isNotNull())
    return views.groupBy(utc_day_of_seconds("ts").alias("day")).agg(F.theta_sketch_agg("user_id", VISITORS_LOG_SIZE).alias("visitors"))


def returned_within(summaries: DataFrame, days: int) -> DataFrame:
    """For each day and each of the next ``days`` with visitors: the day's visitors, and how many came back."""
    later_day = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))
    first = summaries.select(F.col("day").alias("first_day"), F.col("visitors").alias("first"), later_day.alias("later_day"))
    later = summaries.select(F.col("day").alias("later_day"), F.col("visitors").alias("later"))
    return first.join(later, "later_day").select(
        "first_day", "later_day", F.theta_sketch_estimate("first").cast("double").alias("visitors"),
        F.theta_sketch_estimate(F.theta_intersection("first", "later")).cast("double").alias("returned"),
    )


def returning_visitors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """How many of a day's shop visitors come back on each of the next seven days."""
    summaries = daily_visitors(read_table(spark, root, "behavior_log"))
    return returned_within(_stored(summaries, out or fresh_path(spark, "daily-visitors")), 7)


def hourly_items(log: DataFrame) -> DataFrame:
    """One summary of item views per hour: hour (epoch s), items."""
    views = log.where(is_pv() & F.col("item_id").isNotNull())
    items = F.call_function("approx_top_k_accumulate", F.col("item_id"), F.lit(ITEMS_TRACKED))
    return views.groupBy(floor_to("ts", 3600).alias("hour")).agg(items.alias("items"))


def most_viewed(summaries: DataFrame, n: int) -> DataFrame:
    """The ``n`` most viewed items per UTC day, and over all days (null day), from hourly summaries."""
    combined = F.call_function("approx_top_k_combine", F.col("items"), F.lit(ITEMS_TRACKED)).alias("items")
    day, always = utc_day_of_seconds("hour"), F.lit(None).cast("date")
    periods = summaries.groupBy(day.alias("day")).agg(combined).unionByName(summaries.groupBy(always.alias("day")).agg(combined))
    # All tracked items come back, so that equal estimates are ranked by item.
    counts = F.call_function("approx_top_k_estimate", F.col("items"), F.lit(ITEMS_TRACKED))
    ranked = F.array_sort(F.transform(counts, lambda c: F.struct((-c["count"]).alias("below"), c["item"].alias("item"))))
    top = periods.select("day", F.posexplode(F.slice(ranked, 1, n)).alias("at", "found"))
    return top.select("day", (F.col("at") + 1).alias("item_rank"), F.col("found.item").alias("item_id"), (-F.col("found.below")).alias("views"))


def top_items_by_period(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The ten most viewed items of each day and of the whole log, with estimated views."""
    summaries = hourly_items(read_table(spark, root, "behavior_log"))
    return most_viewed(_stored(summaries, out or fresh_path(spark, "hourly-items")), 10)
