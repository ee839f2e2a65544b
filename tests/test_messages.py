"""Labels of printed rows, keyless messages, bulk requests to a search index, and the shape of Kafka records."""

import datetime as dt
import json
import os
import tempfile
import uuid

import pytest

from eventflow.session import ship_package
from eventflow.sinks.console import console_stream, labelled, show_labelled
from eventflow.sinks.keyvalue import bulk_index
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.ingest import feed_columns


@pytest.fixture
def rows(spark):
    return spark.createDataFrame([("a", 1, 5), ("b", 2, None)], "id string, ts bigint, vc int")


def test_labels_tell_outputs_apart(rows, capsys):
    assert [tuple(r) for r in labelled(rows, "levels").collect()] == [("levels", "a", 1, 5), ("levels", "b", 2, None)]
    show_labelled(rows, "levels", 1)
    shown = capsys.readouterr().out
    assert "|levels|a  |1  |5  |" in shown and "|b " not in shown


def test_labelled_streams_run(spark):
    folder = tempfile.mkdtemp(prefix="console-")
    spark.range(3).write.parquet(f"{folder}/in")
    stream = console_stream(spark.readStream.schema("id bigint").parquet(f"{folder}/in"), "ids", f"{folder}/checkpoint")
    try:
        stream.processAllAvailable()
        assert stream.lastProgress["numInputRows"] in (0, 3) and stream.exception() is None
    finally:
        stream.stop()


def test_bulk_requests_hold_every_document_once(spark):
    ship_package(spark)
    folder = tempfile.mkdtemp(prefix="bulk-")

    class Client:
        """A search index that keeps each request in a file."""

        def bulk_index(self, actions):
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as out:
                json.dump(actions, out)

        def close(self):
            with open(os.path.join(folder, f"closed-{uuid.uuid4().hex}"), "w"):
                pass

    docs = spark.range(0, 25, 1, 2).selectExpr("cast(id AS string) AS id", "concat('doc ', id) AS doc", "id AS t", "-id AS seq")
    bulk_index(docs, "id", "doc", ["t", "seq"], Client, chunk=5)
    names = os.listdir(folder)
    requests = [json.load(open(os.path.join(folder, n))) for n in names if not n.startswith("closed")]
    assert sum(n.startswith("closed") for n in names) == 2
    assert sorted(map(len, requests)) == [2, 3, 5, 5, 5, 5]
    assert sorted((a for r in requests for a in r), key=lambda a: a[2]) == [[str(i), f"doc {i}", [i, -i]] for i in range(25)]


def test_kafka_records_become_feed_rows(spark):
    now = dt.datetime(2026, 3, 2, 12)
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    found = feed_columns(spark.createDataFrame([(None, "é,1,2".encode(), "sensor", 3, 7, now, 0)], schema))
    assert tuple(found.first()) == ("sensor", 3, 7, now, "é,1,2")
    assert found.schema.simpleString() == spark.createDataFrame([], SCHEMAS["raw_lines"]).schema.simpleString()
