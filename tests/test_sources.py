"""Plain sources: header-less CSV with a fixed schema, text lines, literal rows, a text stream."""

import os
import tempfile

import pytest

from eventflow.sources.tables import from_rows, read_lines, stream_text


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_lines_fill_a_fixed_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up order log lines for the test; the empty field is an empty transaction id.
    path = _write(folder, "orders.csv", "71,create,,1772600000\n71,pay,txa1,1772600042\n88,refund,,1772611111")
    df = read_lines(spark, path, "order_id bigint, event_type string, tx_id string, event_time bigint")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(71, "create", None, 1772600000), (71, "pay", "txa1", 1772600042), (88, "refund", None, 1772611111)]


def test_malformed_csv_fails_by_default(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = _write(folder, "readings.csv", "ws-1,1000,5\nws-2,not-a-number,6\n")
    df = read_lines(spark, path, "id string, ts bigint, vc int")
    with pytest.raises(Exception):
        df.collect()


def test_text_lines_and_literal_rows(spark):
    folder = tempfile.mkdtemp(prefix="txt-")
    path = _write(folder, "words.txt", "a b\n\nc")
    assert [r["value"] for r in read_lines(spark, path).collect()] == ["a b", "", "c"]
    rows = from_rows(spark, [("ws-1", 1, 5), ("ws-2", 2, None)], "id string, ts bigint, vc int")
    assert rows.count() == 2 and rows.where("vc IS NULL").count() == 1


def test_text_stream_reads_each_file_once(spark):
    folder = tempfile.mkdtemp(prefix="txt-stream-")
    work = tempfile.mkdtemp(prefix="txt-out-")
    _write(folder, "part-0.txt", "a b\nc\n")
    query = (
        stream_text(spark, folder).writeStream.format("parquet")
        .option("path", os.path.join(work, "out")).option("checkpointLocation", os.path.join(work, "ck"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination(120)
    _write(folder, "part-1.txt", "d\n")
    query = (
        stream_text(spark, folder).writeStream.format("parquet")
        .option("path", os.path.join(work, "out")).option("checkpointLocation", os.path.join(work, "ck"))
        .trigger(availableNow=True).start()
    )
    query.awaitTermination(120)
    assert sorted(r["value"] for r in spark.read.parquet(os.path.join(work, "out")).collect()) == ["a b", "c", "d"]
