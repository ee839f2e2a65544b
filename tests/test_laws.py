"""Laws the jobs promise: placement rules, estimate bounds, exactly-once splits, idempotent sinks."""

import os
import tempfile

import duckdb
from pyspark.sql import functions as F

from eventflow.plans import feeds, layout, marketing, shop
from eventflow.sinks import keyvalue
from tests.conftest import data_root


def _counts(df):
    return [r["count"] for r in df.groupBy("partition_id").count().collect()]


def test_partition_by_key_keeps_sensors_together(spark, small):
    df = layout.partition_by_key(spark, small)
    assert df.count() == df.select("seq").distinct().count()
    spread = df.groupBy("id").agg(F.countDistinct("partition_id").alias("k"))
    assert spread.where("k > 1").count() == 0
    assert df.where("partition_id < 0 OR partition_id > 63").count() == 0


def test_rebalance_and_shuffle_are_even(spark, odd):
    for job in (layout.rebalance_rows, layout.shuffle_rows):
        df = job(spark, odd)
        n = df.count()
        assert n == df.select("seq").distinct().count() == 45000
        counts = _counts(df)
        assert len(counts) == 64
        assert min(counts) >= int(0.9 * n / 64) and max(counts) <= -(-int(1.1 * n) // 64) + 1


def test_shuffled_rows_are_where_they_say(spark, odd):
    placed = layout.shuffle_rows(spark, odd)
    assert placed.rdd.getNumPartitions() == 64
    actual = placed.withColumn("now", F.spark_partition_id())
    assert actual.where("now != partition_id").count() == 0


def test_shuffle_is_seeded_and_reproducible(spark, small):
    a = sorted(layout.shuffle_rows(spark, small, seed=1).collect())
    b = sorted(layout.shuffle_rows(spark, small, seed=1).collect())
    c = sorted(layout.shuffle_rows(spark, small, seed=2).collect())
    assert a == b and a != c


def test_shuffle_ignores_the_hot_user(spark, small):
    log = spark.read.parquet(os.path.join(small, "behavior_log.parquet"))
    hot = log.groupBy("user_id").count().orderBy(F.desc("count")).first()["user_id"]
    placed = layout.shuffle_rows(spark, small).join(log.select("seq", "user_id"), "seq")
    per_partition = placed.where(F.col("user_id") == hot).groupBy("partition_id").count().collect()
    assert len(per_partition) > 32


def test_resize_up_and_down(spark, small):
    up = layout.resize_partitions(spark, small)
    assert up.count() == up.select("seq").distinct().count() == 1500
    assert sorted(r[0] for r in up.select("partition_id").distinct().collect()) == [0, 1, 2, 3]
    down = layout.resize_partitions_down(spark, small)
    assert down.groupBy("before").agg(F.countDistinct("partition_id").alias("k")).where("k > 1").count() == 0
    assert sorted(r[0] for r in down.select("partition_id").distinct().collect()) == [0, 1]


def _exact(sql, root):
    con = duckdb.connect()
    for t in ("behavior_log", "ad_clicks"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return {r[0]: r[1] for r in con.execute(sql).fetchall()}


def test_approx_distinct_within_five_percent(spark):
    root = data_root("sf0.01")
    est = {r[0]: r[1] for r in shop.approx_unique_visitors_daily(spark, root).collect()}
    exact = _exact(shop.EXACT_UNIQUE_VISITORS_DAILY_SQL, root)
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    est = {r[0]: r[1] for r in marketing.approx_clickers_by_province(spark, root).collect()}
    exact = _exact(marketing.EXACT_CLICKERS_BY_PROVINCE_SQL, root)
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_each_feed_message_lands_once(spark, odd):
    raw = spark.read.parquet(os.path.join(odd, "raw_lines.parquet"))
    for topic in ("sensor", "order", "receipt", "adclick"):
        good = {
            "sensor": feeds.sensor_feed, "order": feeds.order_feed_ingest,
            "receipt": feeds.receipt_feed_ingest, "adclick": feeds.adclick_feed_ingest,
        }[topic](spark, odd).select("feed_partition", "feed_offset")
        bad = feeds.quarantine(spark, odd, topic).select("feed_partition", "feed_offset")
        assert good.intersect(bad).count() == 0
        total = raw.where(F.col("topic") == topic).count()
        assert good.count() + bad.count() == total


class DictStore:
    """A file-backed key-value store double: one JSON file per key, version-checked."""

    def __init__(self, folder):
        self.folder = folder

    def set_if_newer(self, key, value, version):
        import json

        path = os.path.join(self.folder, key)
        if os.path.exists(path):
            with open(path) as f:
                held = json.load(f)
            if tuple(held["version"]) >= tuple(str(v) for v in version):
                return
        with open(path, "w") as f:
            json.dump({"value": value, "version": [str(v) for v in version]}, f)

    def close(self):
        pass


def test_latest_per_key_ignores_event_time(spark):
    import datetime as dt

    rows = spark.createDataFrame(
        [(1, "a", 50, 1, dt.datetime(2026, 3, 2, 0, 0, 1)), (2, "a", 10, 2, dt.datetime(2026, 3, 2, 0, 0, 2))],
        "seq bigint, id string, ts bigint, vc int, arrival_ts timestamp",
    )
    latest = keyvalue.latest_per_key(rows, "id", ["arrival_ts", "seq"], ["ts"]).collect()
    assert [(r["seq"], r["ts"]) for r in latest] == [(2, 10)]


def test_feed_numbers_are_strict(spark):
    from eventflow.sources import feed as FD

    # Made-up feed lines for the test: good ones, and numbers with stray characters.
    rows = [
        ("sensor", 0, 1, "ws-1,100,5"), ("sensor", 0, 2, "ws-1,+100,-5"), ("sensor", 0, 3, "ws-1,100\n,5"),
        ("sensor", 0, 4, "ws-1, 100,5"), ("sensor", 0, 5, "ws-1,100,99999999999"), ("sensor", 0, 6, ",100,5"),
        ("sensor", 0, 7, "ws-1,100,5,"), ("sensor", 0, 8, "ws-1;100;5"), ("sensor", 0, 9, "ws 1,7,٣"),
    ]
    feed = spark.createDataFrame(
        [(t, p, o, None, pl) for t, p, o, pl in rows],
        "topic string, feed_partition int, feed_offset bigint, arrival_ts timestamp, payload string",
    )
    good, bad = FD.split_feed(feed, FD.SENSOR)
    assert sorted(r["feed_offset"] for r in good.collect()) == [1, 2]
    assert sorted(r["feed_offset"] for r in bad.collect()) == [3, 4, 5, 6, 7, 8, 9]


def test_redelivered_feed_lines_are_kept_at_each_position(spark):
    import datetime as dt

    from eventflow.sources import feed as FD

    t0 = dt.datetime(2026, 3, 2)
    # Made-up feed lines for the test: two messages delivered again at new positions.
    rows = [
        ("sensor", 0, 1, t0, "ws-1,100,5"),
        ("sensor", 0, 3, t0 + dt.timedelta(seconds=9), "ws-1,100,5"),
        ("sensor", 0, 2, t0, "bad line"),
        ("sensor", 0, 4, t0 + dt.timedelta(seconds=3), "bad line"),
        ("order", 1, 1, t0, "ws-2,100,6"),
    ]
    feed = spark.createDataFrame(
        rows, "topic string, feed_partition int, feed_offset bigint, arrival_ts timestamp, payload string"
    )
    good, bad = FD.split_feed(feed, FD.SENSOR)
    assert sorted(r["feed_offset"] for r in good.collect()) == [1, 3]
    assert sorted(r["feed_offset"] for r in bad.collect()) == [2, 4]


def test_two_output_writers(spark, small):
    from eventflow.plans import lateness, sensors

    work = tempfile.mkdtemp(prefix="outputs-")
    main, side = os.path.join(work, "main"), os.path.join(work, "side")
    sensors.write_low_level_routes(spark, small, main, side)
    assert spark.read.parquet(main).count() == 1500
    assert spark.read.parquet(side).where("vc > 5 OR vc IS NULL").count() == 0
    counts, late = os.path.join(work, "counts"), os.path.join(work, "late")
    lateness.write_sliding_with_late(spark, small, counts, late)
    assert spark.read.parquet(counts).exceptAll(lateness.sliding_counts_with_lateness(spark, small)).count() == 0
    assert spark.read.parquet(late).exceptAll(lateness.sliding_late_output(spark, small)).count() == 0
