"""Steady segments against a plain loop over every sensor's readings."""

import pytest

from eventflow.operators.segments import steady_segments
from eventflow.plans.sensors import sensor_level_segments
from eventflow.sources.tables import read_table
from tests.conftest import data_root


def by_hand(readings, band=10):
    """Segments of (id, ts, arrival_ts, seq, vc) rows."""
    out, number, values, times = [], 0, [], []
    rows = sorted(readings) + [None]
    for before, row in zip([None, *rows], rows):
        joins = row and before and row[0] == before[0] and max([*values, row[4]]) - min([*values, row[4]]) <= band
        if before and not joins:
            out.append((before[0], number, times[0], times[-1], len(values), min(values), max(values), pytest.approx(sum(values) / len(values))))
            values, times = [], []
        if row and not joins:
            number = number + 1 if before and row[0] == before[0] else 1
        if row:
            values.append(row[4])
            times.append(row[1])
    return out


@pytest.mark.parametrize("name, target_rows", [("odd", None), ("sf0.001", "300")])
def test_segments_of_all_sensors(spark, name, target_rows):
    rows = read_table(spark, data_root(name), "sensor_readings").where("vc is not null").collect()
    if target_rows:
        spark.conf.set("eventflow.scan.targetRows", target_rows)
    try:
        found = sorted(map(tuple, sensor_level_segments(spark, data_root(name)).collect()))
    finally:
        spark.conf.unset("eventflow.scan.targetRows")
    assert found == by_hand([(r.id, r.ts, r.arrival_ts, r.seq, r.vc) for r in rows])


def test_band_holds_the_whole_segment(spark):
    rows = spark.createDataFrame([("a", i, v) for i, v in enumerate([5, 15, 16, 7, 6, 17])], "id string, t int, v int")
    found = steady_segments(rows, "id", ["t"], "v", 10).orderBy("segment_no").collect()
    assert [(r.first.t, r.last.t, r.low, r.high) for r in found] == [(0, 1, 5, 15), (2, 4, 6, 16), (5, 5, 17, 17)]
    assert steady_segments(rows.limit(0), "id", ["t"], "v", 10).count() == 0
