"""Writers keep each row once through failed tasks, failed replays and other partition counts."""

import os
import tempfile

import pytest
from eventflow.session import ship_package
from eventflow.sinks import custom

SCHEMA = "seq bigint, id string, vc int"


def _rows(spark, n=1500, parts=4):
    return spark.range(0, n, 1, parts).selectExpr(
        "id AS seq", "concat('s', id % 7) AS id", "IF(id % 5 = 0, NULL, CAST(id % 90 AS INT)) AS vc"
    )


def _failing(folder, after):
    """File connections that break after some rows."""
    connect = custom.file_connector(folder)

    def open_one(partition_id, batch_id):
        inner = connect(partition_id, batch_id)
        left = [after]

        class Breaking:
            def insert(self, row):
                left[0] -= 1
                if left[0] < 0:
                    raise RuntimeError("made-up fault of the target")
                inner.insert(row)

            def commit(self):
                return inner.commit()

            def close(self):
                inner.close()

        return Breaking()

    return open_one


def test_custom_connections_write_each_row_once(spark):
    ship_package(spark)
    work = tempfile.mkdtemp(prefix="custom-")
    target, records = os.path.join(work, "rows"), os.path.join(work, "batches")
    rows = _rows(spark)
    with pytest.raises(Exception, match="made-up fault"):
        custom.write_with(rows, _failing(target, 100), records, 0)
    assert custom.write_with(rows, custom.file_connector(target), records, 0)
    # Replays: one that would break midway, one with another partition count.
    assert not custom.write_with(rows, _failing(target, 100), records, 0)
    assert not custom.write_with(_rows(spark, parts=2), custom.file_connector(target), records, 0)
    got = custom.read_files(spark, target, records, SCHEMA)
    assert got.count() == 1500 and got.exceptAll(rows).count() == 0
    assert custom.write_with(_rows(spark, 10), custom.file_connector(target), records, 1)
    assert custom.read_files(spark, target, records, SCHEMA).count() == 1510
