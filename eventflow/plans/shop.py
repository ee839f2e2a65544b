"""Shop behaviour jobs: page views, visitors and hot items.

A page view is a ``behavior_log`` row whose behaviour is exactly ``'pv'``
(dirty spellings such as ``'PV'`` or ``' pv'`` are not views). Arrival order
is ascending ``seq``; event time ``ts`` is in epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import hour_window_of_seconds, utc_day_of_seconds
from eventflow.operators.counts import approx_distinct_count, count_rows, distinct_count
from eventflow.operators.scan import Measure, bucket_tasks, number_bucket, running
from eventflow.operators.windows import sliding_top_k
from eventflow.sources.tables import read_table



def is_pv():
    """A page view: behaviour exactly 'pv' (case and white space matter; null is not)."""
    return F.col("behavior") == F.lit("pv")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "behavior_log")


PAGE_VIEW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS pv FROM behavior_log WHERE behavior = 'pv'"


def page_view_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of page views over the whole log (resent rows count again)."""
    return count_rows(_log(spark, root).where(is_pv()), "pv")


PAGE_VIEWS_PER_EVENT_SQL = """
SELECT seq, CAST(sum(CASE WHEN behavior = 'pv' THEN 1 ELSE 0 END)
                 OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS pv_so_far
FROM behavior_log
"""


def page_views_per_event(spark: SparkSession, root: str) -> DataFrame:
    """For every event in seq order, the global number of page views so far.

    A global running count is a prefix scan over ``seq``: the table is cut
    into seq ranges of bounded size, each scanned in its own task, and the
    counts of earlier ranges are added from a small per-range summary.
    """
    log = _log(spark, root).select("seq", "behavior")
    flagged = log.withColumn("_pv", F.when(is_pv(), 1).otherwise(0).cast("long"))
    bucket = number_bucket(flagged, "seq", keyed=False)
    out = running(flagged, [], ["seq"], bucket, [Measure("pv_so_far", "sum", F.col("_pv"))], bucket_tasks(log))
    return out.select("seq", "pv_so_far")


UNIQUE_VISITORS_SQL = (
    "SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS uv FROM behavior_log WHERE behavior = 'pv'"
)


def unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct users with a page view."""
    return distinct_count(_log(spark, root).where(is_pv()), "user_id", name="uv")


UNIQUE_VISITORS_RUNNING_SQL = """
SELECT seq, CAST(sum(first_view) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
       AS uv_so_far
FROM (SELECT seq, CASE WHEN seq = min(seq) OVER (PARTITION BY user_id) THEN 1 ELSE 0 END AS first_view
      FROM behavior_log WHERE behavior = 'pv')
"""


def unique_visitors_running(spark: SparkSession, root: str) -> DataFrame:
    """On every page view in seq order, the distinct visitors so far.

    A view raises the count exactly when it is its user's first view. The
    first views come from a ``min(seq)`` aggregation per user (map-side
    combined, so the crawler user costs nothing extra). They are merged into
    the views as +1 events placed just before the view at the same seq (a
    union, not a join), and a prefix scan over seq ranges sums them.
    """
    views = _log(spark, root).where(is_pv()).select("seq", "user_id")
    firsts = views.groupBy("user_id").agg(F.min("seq").alias("seq")).select(
        "seq", F.lit(0).alias("_kind"), F.lit(1).cast("long").alias("_first")
    )
    events = views.select("seq", F.lit(1).alias("_kind"), F.lit(0).cast("long").alias("_first")).unionByName(firsts)
    bucket = number_bucket(events, "seq", keyed=False)
    tasks = bucket_tasks(_log(spark, root))
    out = running(events, [], ["seq", "_kind"], bucket, [Measure("uv_so_far", "sum", F.col("_first"))], tasks)
    return out.where(F.col("_kind") == 1).select("seq", "uv_so_far")


DISTINCT_BEHAVIOR_COUNTS_SQL = """
SELECT behavior, CAST(count(*) AS BIGINT) AS events
FROM (SELECT DISTINCT user_id, item_id, category_id, behavior, ts FROM behavior_log)
GROUP BY behavior
"""


def distinct_behavior_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per behaviour after collapsing resent copies (seq ignored, nulls equal)."""
    events = _log(spark, root).dropDuplicates(
        ["user_id", "item_id", "category_id", "behavior", "ts"]
    )
    return events.groupBy("behavior").agg(F.count(F.lit(1)).alias("events"))


def approx_unique_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct page-view visitors per UTC day (HyperLogLog, 2^14 registers)."""
    views = _log(spark, root).where(is_pv()).withColumn("view_day", utc_day_of_seconds("ts"))
    return approx_distinct_count(views, "user_id", ["view_day"], "uv_estimate")


EXACT_UNIQUE_VISITORS_DAILY_SQL = """
SELECT CAST(make_timestamp((ts // 86400) * 86400000000) AS DATE) AS view_day,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS uv_estimate
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""


HOURLY_PAGE_VIEWS_SQL = """
SELECT make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       CAST(count(*) AS BIGINT) AS pv
FROM (SELECT (ts // 3600) * 3600 AS h FROM behavior_log WHERE behavior = 'pv') GROUP BY h
"""


def _hourly(df: DataFrame) -> DataFrame:
    start, end = hour_window_of_seconds("ts")
    return df.withColumn("window_start", start).withColumn("window_end", end)


def hourly_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Page views per UTC hour of event time, however late they arrived."""
    views = _hourly(_log(spark, root).where(is_pv()).select("ts"))
    return views.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("pv"))


HOURLY_UNIQUE_VISITORS_SQL = """
SELECT make_timestamp(h * 1000000) AS window_start, make_timestamp((h + 3600) * 1000000) AS window_end,
       CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM (SELECT (ts // 3600) * 3600 AS h, user_id FROM behavior_log WHERE behavior = 'pv') GROUP BY h
"""


def hourly_unique_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct page-view visitors per UTC hour of event time."""
    views = _hourly(_log(spark, root).where(is_pv()).select("ts", "user_id"))
    return distinct_count(views, "user_id", ["window_start", "window_end"], "uv")


HOT_ITEMS_SLIDING_TOP3_SQL = """
WITH v AS (SELECT item_id, ts FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL),
w AS (SELECT item_id, unnest(range(((ts - 3600) // 300) * 300 + 300, (ts // 300) * 300 + 1, 300)) AS s FROM v),
c AS (SELECT s, item_id, count(*) AS views FROM w GROUP BY s, item_id),
r AS (SELECT s, item_id, views, row_number() OVER (PARTITION BY s ORDER BY views DESC, item_id) AS item_rank FROM c)
SELECT make_timestamp(s * 1000000) AS window_start, make_timestamp((s + 3600) * 1000000) AS window_end,
       CAST(item_rank AS INTEGER) AS item_rank, item_id, CAST(views AS BIGINT) AS views
FROM r WHERE item_rank <= 3
"""


def hot_items_sliding_top3(
    spark: SparkSession, root: str, size: int = 3600, slide: int = 300, k: int = 3
) -> DataFrame:
    """The k most viewed items per one-hour window sliding every five minutes.

    Views are counted per (item, 5-minute pane), then per window in tasks of
    bounded size (see :func:`eventflow.operators.windows.sliding_top_k`), and
    the per-window ranking keeps k rows per window.
    """
    views = _log(spark, root).where(is_pv() & F.col("item_id").isNotNull()).select("item_id", "ts")
    return sliding_top_k(views, "item_id", "ts", size, slide, k)


DAILY_PURCHASE_FUNNEL_SQL = """
WITH s AS (SELECT DISTINCT user_id, behavior, ts, CAST(make_timestamp(ts * 1000000) AS DATE) AS day
           FROM behavior_log WHERE behavior IN ('pv', 'cart', 'buy')),
v AS (SELECT day, user_id, min(ts) AS ts FROM s WHERE behavior = 'pv' GROUP BY day, user_id),
c AS (SELECT s.day, s.user_id, min(s.ts) AS ts FROM s JOIN v USING (day, user_id)
      WHERE s.behavior = 'cart' AND s.ts >= v.ts GROUP BY s.day, s.user_id),
b AS (SELECT DISTINCT s.day, s.user_id FROM s JOIN c USING (day, user_id) WHERE s.behavior = 'buy' AND s.ts >= c.ts)
SELECT day, count(v.user_id) AS viewers, count(c.user_id) AS carters, count(b.user_id) AS buyers
FROM v LEFT JOIN c USING (day, user_id) LEFT JOIN b USING (day, user_id) GROUP BY day
"""


def daily_purchase_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day, visitors who viewed, then put something in the cart, then bought.

    The order of the steps is judged by event time, equal seconds allowed.
    A visitor's cart times are kept as a set of seconds, so even the busiest
    visitor holds at most a day's 86,400 of them.
    """

    def at(step: str) -> Column:
        return F.when(F.col("behavior") == F.lit(step), F.col("ts"))

    steps = _log(spark, root).where(F.col("behavior").isin("pv", "cart", "buy"))
    visits = steps.groupBy(utc_day_of_seconds("ts").alias("day"), "user_id").agg(
        F.min(at("pv")).alias("viewed"), F.collect_set(at("cart")).alias("carts"), F.max(at("buy")).alias("bought")
    )
    carted = F.exists("carts", lambda t: t >= F.col("viewed"))
    bought = F.exists("carts", lambda t: (t >= F.col("viewed")) & (t <= F.col("bought")))
    return visits.where(F.col("viewed").isNotNull()).groupBy("day").agg(
        F.count("user_id").alias("viewers"),
        F.count(F.when(carted, F.col("user_id"))).alias("carters"),
        F.count(F.when(bought, F.col("user_id"))).alias("buyers"),
    )
