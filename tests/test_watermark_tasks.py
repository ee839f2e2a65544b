"""Watermarks are replayed in tasks of bounded size, though they follow all sensors at once."""

import pytest
from pyspark.sql import functions as F

from eventflow.operators import scan, watermarks
from eventflow.plans import lateness, shop
from eventflow.sources.tables import read_table


JOBS = [
    lateness.sliding_counts_with_lateness, lateness.watermark_bounded, lateness.watermark_monotonic,
    lateness.sensor_window_avg,
]


@pytest.mark.parametrize("job", JOBS)
def test_arrivals_of_all_sensors_are_dealt_over_tasks(spark, small, monkeypatch, job):
    dealt = []

    def running(df, *rest):
        dealt.append(df)
        return scan.running(df, *rest)

    monkeypatch.setattr(scan, "KEYLESS_TARGET_ROWS", 300)
    monkeypatch.setattr(watermarks, "running", running)
    job(spark, small)
    sizes = [r["count"] for r in dealt[0].groupBy(scan.BUCKET).count().collect()]
    assert sum(sizes) == 1500 and max(sizes) <= 310


def rows_per_task(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_a_task_sorts_one_range_of_arrivals_whatever_the_shuffle_partitions(spark, small):
    readings = read_table(spark, small, "sensor_readings")
    sizes = rows_per_task(watermarks.with_watermark_met(readings, "ts", 0, target_rows=100))
    assert sum(sizes) == 1500 and max(sizes) <= 110


def test_a_task_counts_one_range_of_page_views(spark, small, monkeypatch):
    monkeypatch.setattr(scan, "KEYLESS_TARGET_ROWS", 100)
    sizes = rows_per_task(shop.page_views_per_event(spark, small))
    assert len(sizes) > 10 and max(sizes) <= 100


@pytest.mark.parametrize("job", [lateness.watermark_monotonic, lateness.sensor_window_avg])
def test_a_job_replays_one_range_of_arrivals_per_task(spark, small, monkeypatch, job):
    replayed = []

    def running(*args):
        replayed.append(scan.running(*args))
        return replayed[0]

    monkeypatch.setattr(scan, "KEYLESS_TARGET_ROWS", 100)
    monkeypatch.setattr(watermarks, "running", running)
    job(spark, small)
    assert max(rows_per_task(replayed[0])) <= 110
