"""Small hand-built cases at the edges: ties, strict thresholds, window bounds.

Times are offsets added to 2024-01-01 00:00 UTC in milliseconds, a multiple
of every window size used here.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F
from eventflow.operators import alerts as A
from eventflow.operators import joins as J
from eventflow.operators import running as R
from eventflow.operators import watermarks as WM

BASE_MS = 1704067200000
BASE = dt.datetime(2024, 1, 1)
ORDER = ["arrival_ts", "seq"]


def readings(spark, values, times=None):
    """One sensor's readings in arrival order, one second apart unless times are given."""
    rows = []
    for i, v in enumerate(values):
        t = times[i] if times else i * 1000
        rows.append((i + 1, "s1", BASE_MS + t, v, BASE + dt.timedelta(milliseconds=i * 1000)))
    return spark.createDataFrame(rows, "seq bigint, id string, ts bigint, vc int, arrival_ts timestamp")


def by_seq(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("seq").collect()]


LEVELS = [20, 30, 41, 41, 10]


@pytest.fixture(params=[None, 2], ids=["one-bucket", "two-row-buckets"])
def target(request):
    return request.param


def test_running_sum_and_mean(spark, target):
    df = readings(spark, LEVELS)
    out = R.running_sum(df, ["id"], ORDER, "vc", "s", target_rows=target)
    assert [r[0] for r in by_seq(out, "s")] == [20, 50, 91, 132, 142]
    out = R.running_mean(df, ["id"], ORDER, "vc", "m", target_rows=target)
    assert [round(r[0], 6) for r in by_seq(out, "m")] == [20, 25, round(91 / 3, 6), 33, 28.4]


def test_running_max_and_max_row(spark, target):
    df = readings(spark, LEVELS)
    out = R.running_max_keep_first(df, ["id"], ORDER, "vc", "ts", target_rows=target)
    assert by_seq(out, "max_vc", "first_ts") == [(m, BASE_MS) for m in [20, 30, 41, 41, 41]]
    out = R.running_max_row(df, ["id"], ORDER, "vc", ["seq"], target_rows=target)
    assert [r["best"]["seq"] for r in out.orderBy("seq").collect()] == [1, 2, 3, 3, 3]


def test_jump_alerts_are_strict(spark, target):
    out = R.jump_alerts(readings(spark, LEVELS), ["id"], ORDER, "vc", 10, target_rows=target)
    assert [r[0] for r in by_seq(out, "seq")] == [3, 5]


def test_running_top3(spark, target):
    out = R.running_top_k(readings(spark, LEVELS), ["id"], ORDER, "vc", 3, target_rows=target)
    assert [list(r[0]) for r in by_seq(out, "top3")] == [
        [20], [30, 20], [41, 30, 20], [41, 41, 30], [41, 41, 30]
    ]


def test_first_per_level(spark):
    out = R.first_per_group(readings(spark, LEVELS), ["id", "vc"], ORDER, ["seq"])
    assert sorted(r["seq"] for r in out.collect()) == [1, 2, 3, 5]


def test_count_windows(spark, target):
    ones = readings(spark, [1] * 8)
    tumbling_sums = R.count_window_tumbling(ones, ["id"], ORDER, "vc", 3, target_rows=target)
    assert sorted((r["last_seq"], r["total"]) for r in tumbling_sums.collect()) == [(3, 3), (6, 3)]
    sliding = R.count_window_sliding(ones, ["id"], ORDER, "vc", 5, 2, target_rows=target)
    assert sorted((r["n"], r["total"]) for r in sliding.collect()) == [(2, 2), (4, 4), (6, 5), (8, 5)]


def test_watermarks_and_lateness(spark):
    times = [1, 7, 2, 8, 3, 11, 4]
    df = readings(spark, [1] * 7, times=times).withColumn("ts", F.col("ts") - F.lit(BASE_MS))
    marked = WM.with_watermark_met(df, "ts", 3, target_rows=2)
    assert [r[0] for r in by_seq(marked, "watermark")] == [None, -3, 3, 3, 4, 4, 7]
    firings = WM.lateness_firings(df, ["id"], "ts", 5, 3, 3, to_ts=lambda c: c)
    got = sorted((r["window_start"], r["firing"], r["n"]) for r in firings.collect())
    assert (0, 0, 2) in got and (0, 1, 3) in got
    late = WM.too_late(df, "ts", 5, 3, 3, to_ts=lambda c: c)
    assert [r["ts"] for r in late.collect()] == [4]


def test_sliding_lateness_late_only_when_all_windows_expired(spark):
    seconds = [10, 1, 34, 1]
    df = readings(spark, [1] * 4, times=[s * 1000 for s in seconds]).withColumn(
        "ts", F.col("ts") - F.lit(BASE_MS)
    )
    counts, late = WM.sliding_counts_with_lateness(df, ["id"], "ts", 30000, 5000, 2000, 2000, to_ts=lambda c: c)
    assert [r["seq"] for r in late.collect()] == [4]
    per_window = {r["window_start"]: r["n"] for r in counts.collect()}
    assert -25000 not in per_window and per_window[-20000] == 1 and per_window[0] == 2


def test_rising_alerts(spark):
    seconds = [(0, 10), (2, 11), (6, 12), (12, 13), (13, 5)]
    df = spark.createDataFrame(
        [(i, "s1", BASE + dt.timedelta(seconds=s), v) for i, (s, v) in enumerate(seconds)],
        "seq bigint, id string, arrival_ts timestamp, vc int",
    ).withColumn("t", F.unix_micros("arrival_ts"))
    runs = A.rising_runs(df, ["id"], ORDER, "vc", target_rows=2)
    rearm = A.rearming_alerts(runs, ["id"], ORDER, "t", "vc", 5_000_000).collect()
    base_us = int((BASE - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    assert sorted(((r["alert_t"] - base_us) // 1_000_000, r["level"]) for r in rearm) == [(5, 11), (11, 12)]
    once = A.alert_once_per_run(runs, ["id"], ORDER, "t", "vc", 5_000_000).collect()
    assert [((r["alert_t"] - base_us) // 1_000_000, r["level"]) for r in once] == [(5, 11)]


def test_event_timers_merge(spark):
    df = readings(spark, [1] * 4, times=[10, 10, 18, 30])
    out = A.follow_ups(df, ["id"], F.col("ts") - F.lit(BASE_MS) + 5, "fire")
    assert sorted(r["fire"] for r in out.collect()) == [15, 23, 35]


def test_reconcile_either_arrival_order(spark):
    orders = spark.createDataFrame(
        [(1, "pay", "a", 100), (2, "pay", "b", 103), (3, "pay", "c", 104), (4, "create", "", 105),
         (5, "create", None, 106), (1, "pay", "a", 100)],
        "order_id bigint, event_type string, tx_id string, event_time bigint",
    )
    receipts = spark.createDataFrame(
        [("a", "card", 101), ("b", "wallet", 102), ("d", "card", 105), ("b", "wallet", 102)],
        "tx_id string, pay_channel string, event_time bigint",
    )
    matched = J.reconcile(orders, receipts).collect()
    assert sorted((r["tx_id"], r["order_id"]) for r in matched) == [("a", 1), ("b", 2)]
    lonely = J.unmatched(orders, receipts).collect()
    assert sorted((r["tx_id"], r["side"]) for r in lonely) == [("c", "payment"), ("d", "receipt")]


def test_control_tie_goes_to_control(spark):
    t = [BASE + dt.timedelta(seconds=s) for s in range(8)]
    data = spark.createDataFrame(
        [(10, "s1", t[0]), (11, "s1", t[2]), (12, "s1", t[4]), (13, "s1", t[6]), (14, "s1", t[5])],
        "seq bigint, id string, arrival_ts timestamp",
    )
    control = spark.createDataFrame(
        [(1, t[1], "1"), (2, t[3], "0"), (3, t[5], "x")], "seq bigint, arrival_ts timestamp, setting string"
    )
    out = J.latest_control(data, control, "arrival_ts", "setting", ["seq"], target_rows=2)
    got = [(r["seq"], r["config"]) for r in out.select("seq", J.config_of(F.col("setting")).alias("config"))
           .orderBy("seq").collect()]
    assert got == [(10, "other"), (11, "config 1"), (12, "config 0"), (13, "other"), (14, "other")]
