"""Live tables end equal to their batch counterparts through stops, restarts and several batches."""

import os
import tempfile

import pandas as pd
import pyarrow.parquet as pq
import pytest
from eventflow.plans.sensors import LEVEL_GAP_SESSIONS_SQL, dedup_resent_readings
from eventflow.streaming import live
from tests.conftest import data_root


def _split(names, src, order=None, parts=3):
    """A folder with the first part of each table, and a function that adds the next part."""
    folder = tempfile.mkdtemp(prefix="live-in-")
    tables = {}
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        tables[name] = table.sort_by([(column, "ascending") for column in order]) if order else table
        os.mkdir(os.path.join(folder, f"{name}.parquet"))

    def add(i):
        for name, table in tables.items():
            step = -(-table.num_rows // parts)
            pq.write_table(table.slice(i * step, step), os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet"))

    return folder, add


def test_a_replayed_batch_of_counts_changes_nothing(spark):
    readings = spark.read.parquet(os.path.join(data_root("sf0.001"), "sensor_readings.parquet"))
    out = tempfile.mkdtemp(prefix="replayed-")
    write = live.count_with_corrections(out, 5000, 6000)
    write(readings, 0)
    write(readings.where("seq % 3 = 0"), 1)
    before = live.corrected_counts(spark, out).collect()
    write(readings.where("seq % 3 = 0"), 1)
    assert sorted(before) == sorted(live.corrected_counts(spark, out).collect())
