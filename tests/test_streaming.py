"""Streaming jobs: restarts neither lose nor repeat input, and agree with batch."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from eventflow.plans import feeds
from eventflow.streaming import ingest, sensors
from tests.conftest import data_root


def _halves(table_name, src_root):
    """A fresh folder holding the first half of a table; returns (folder, second half)."""
    table = pq.read_table(os.path.join(src_root, f"{table_name}.parquet"))
    half = table.num_rows // 2
    folder = tempfile.mkdtemp(prefix="stream-in-")
    os.mkdir(os.path.join(folder, f"{table_name}.parquet"))
    pq.write_table(table.slice(0, half), os.path.join(folder, f"{table_name}.parquet", "part-0.parquet"))
    # A table with a similar name, which no stream may read.
    pq.write_table(table, os.path.join(folder, f"{table_name}_old.parquet"))
    return folder, table.slice(half)


def test_feed_ingest_survives_restarts(spark):
    src = data_root("odd")
    folder, rest = _halves("raw_lines", src)
    work = tempfile.mkdtemp(prefix="ingest-")
    rows, bad, ck = (os.path.join(work, p) for p in ("rows", "bad", "ck"))
    ingest.run_feed_ingest(spark, folder, "sensor", rows, bad, ck)
    pq.write_table(rest, os.path.join(folder, "raw_lines.parquet", "part-1.parquet"))
    ingest.run_feed_ingest(spark, folder, "sensor", rows, bad, ck)
    got = ingest.read_output(spark, rows)
    expected = feeds.sensor_feed(spark, src)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0
    quarantined = ingest.read_output(spark, bad)
    assert quarantined.count() == feeds.quarantine(spark, src, "sensor").count()


def test_window_counts_emit_each_window_once(spark):
    src = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="win-")
    sensors.run_window_counts(spark, src, os.path.join(work, "out"), os.path.join(work, "ck"))
    out = spark.read.parquet(os.path.join(work, "out"))
    assert out.count() > 0
    assert out.count() == out.select("id", "window_start").distinct().count()


def test_first_copies_stream_matches_batch(spark):
    src = data_root("odd")
    from eventflow.plans.sensors import dedup_resent_readings
    from eventflow.sources.tables import stream_table

    work = tempfile.mkdtemp(prefix="dedup-")
    query = (
        sensors.first_copies(stream_table(spark, src, "sensor_readings"), "5 minutes")
        .writeStream.outputMode("append").format("parquet")
        .option("path", os.path.join(work, "out")).option("checkpointLocation", os.path.join(work, "ck"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination(300)
    got = spark.read.parquet(os.path.join(work, "out"))
    expected = dedup_resent_readings(spark, src)
    # Groups within the last 5 minutes of event time stay open in state.
    assert 0.9 * expected.count() <= got.count() <= expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def _arrival_parts(src_root, parts=3):
    """A fresh folder with the readings split, in arrival order, into several files."""
    table = pq.read_table(os.path.join(src_root, "sensor_readings.parquet")).sort_by(
        [("arrival_ts", "ascending"), ("seq", "ascending")]
    )
    folder = tempfile.mkdtemp(prefix="arrivals-")
    step = -(-table.num_rows // parts)
    os.mkdir(os.path.join(folder, "sensor_readings.parquet"))
    for i in range(parts):
        path = os.path.join(folder, "sensor_readings.parquet", f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # The file source takes files in modification-time order (millisecond
        # precision); space them out so the parts arrive in order.
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def _drain(df, work, mode="append"):
    query = (
        df.writeStream.outputMode(mode).format("parquet")
        .option("path", os.path.join(work, "out")).option("checkpointLocation", os.path.join(work, "ck"))
        .trigger(availableNow=True).start()
    )
    finished = query.awaitTermination(300)
    if not finished:
        query.stop()
    assert finished and query.exception() is None


def test_keyed_running_state_matches_batch(spark):
    from eventflow.plans import sensors as batch
    from eventflow.session import ship_package
    from eventflow.sources.tables import stream_table
    from eventflow.streaming import keyed

    ship_package(spark)
    src = data_root("odd")
    folder = _arrival_parts(src)
    work = tempfile.mkdtemp(prefix="keyed-")
    _drain(keyed.running_levels(stream_table(spark, folder, "sensor_readings", 1)), work)
    got = spark.read.parquet(os.path.join(work, "out"))
    assert got.select("seq", "id", "ts", "running_sum").exceptAll(batch.running_level_sum(spark, src)).count() == 0
    assert got.select("seq", "id", "top3").exceptAll(batch.running_top3_levels(spark, src)).count() == 0
    jumps = got.where(F.abs(F.col("vc") - F.col("prev_vc")) > 10).select("seq", "id", "prev_vc", "vc")
    assert jumps.exceptAll(batch.level_jump_alerts(spark, src)).count() == 0
    assert got.count() == batch.running_level_sum(spark, src).count()


def test_keyed_first_per_level_matches_batch(spark):
    from eventflow.plans import sensors as batch
    from eventflow.session import ship_package
    from eventflow.sources.tables import stream_table
    from eventflow.streaming import keyed

    ship_package(spark)
    src = data_root("sf0.001")
    folder = _arrival_parts(src)
    work = tempfile.mkdtemp(prefix="first-")
    _drain(keyed.first_per_level(stream_table(spark, folder, "sensor_readings", 1)), work)
    got = spark.read.parquet(os.path.join(work, "out"))
    expected = batch.first_reading_per_level(spark, src)
    assert got.count() == expected.count()
    assert got.select(*expected.columns).exceptAll(expected).count() == 0


def test_late_routes_are_batch_too_late(spark):
    from eventflow.plans.lateness import too_late_readings
    from eventflow.session import ship_package
    from eventflow.sources.tables import stream_table
    from eventflow.streaming import keyed

    ship_package(spark)
    src = data_root("sf0.01")
    folder = _arrival_parts(src, parts=6)
    work = tempfile.mkdtemp(prefix="late-")
    stream = stream_table(spark, folder, "sensor_readings", 1)
    timed = sensors.with_event_time(stream, "3 seconds")
    _drain(keyed.late_routes(timed, 5000, 3000), work)
    got = spark.read.parquet(os.path.join(work, "out"))
    assert got.where("route = 'main'").count() + got.where("route = 'late'").count() == 15000
    late = got.where("route = 'late'").select("seq")
    assert late.count() > 0
    assert late.exceptAll(too_late_readings(spark, src).select("seq")).count() == 0


def test_stream_rise_alerts_are_batch_alerts(spark):
    from eventflow.plans.timers import rising_level_alerts
    from eventflow.session import ship_package
    from eventflow.sources.tables import stream_table
    from eventflow.streaming import keyed

    ship_package(spark)
    src = data_root("sf0.001")
    folder = _arrival_parts(src)
    work = tempfile.mkdtemp(prefix="rise-")
    _drain(keyed.rising_alerts(stream_table(spark, folder, "sensor_readings", 1)), work)
    got = spark.read.parquet(os.path.join(work, "out")).select(
        "id", F.timestamp_micros("alert_us").alias("alert_ts"), "level"
    )
    expected = rising_level_alerts(spark, src)
    assert got.exceptAll(expected).count() == 0
    pending = expected.exceptAll(got).groupBy("id").count().where("count > 1").count()
    assert pending == 0


def test_event_time_timers_stream(spark):
    from eventflow.plans.timers import event_time_timers
    from eventflow.sources.tables import stream_table

    src = data_root("sf0.001")
    folder = _arrival_parts(src)
    work = tempfile.mkdtemp(prefix="timers-")
    _drain(sensors.event_time_timers(stream_table(spark, folder, "sensor_readings", 1)), work)
    got = spark.read.parquet(os.path.join(work, "out"))
    expected = event_time_timers(spark, src)
    assert got.count() == got.select("id", "fire_ms").distinct().count()
    assert got.exceptAll(expected).count() == 0
    assert got.count() >= 0.9 * expected.count()


def test_time_bounded_stream_join(spark):
    from eventflow.plans.payments import reconcile_time_bounded
    from eventflow.sources.tables import stream_table

    src = data_root("sf0.001")
    work = tempfile.mkdtemp(prefix="match-")
    orders = stream_table(spark, src, "order_events").where("tx_id IS NOT NULL AND tx_id <> ''")
    receipts = stream_table(spark, src, "receipts")
    _drain(sensors.matched_within(orders, receipts), work)
    got = spark.read.parquet(os.path.join(work, "out")).dropDuplicates(["tx_id"])
    expected = reconcile_time_bounded(spark, src)
    assert got.select("tx_id").exceptAll(expected.select("tx_id")).count() <= 2
    assert got.count() >= 0.95 * expected.count()


def test_stream_sessions_are_batch_sessions(spark):
    from eventflow.plans.sensors import sensor_event_sessions
    from eventflow.sources.tables import stream_table

    src = data_root("sf0.001")
    folder = _arrival_parts(src)
    work = tempfile.mkdtemp(prefix="sessions-")
    # A one-day delay keeps late readings in their sessions, as the batch job does.
    _drain(sensors.session_counts(stream_table(spark, folder, "sensor_readings", 1), delay="1 day"), work)
    got = spark.read.parquet(os.path.join(work, "out"))
    expected = sensor_event_sessions(spark, src)
    assert got.count() > 0
    assert got.exceptAll(expected).count() == 0
