"""Loading the event tables, plain text files and literal rows.

Every table is one Parquet data set named ``<root>/<name>.parquet``. The
schemas below are fixed so that streaming reads never infer anything and a
malformed file fails fast instead of silently changing types.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, str] = {
    "behavior_log": (
        "seq bigint, user_id bigint, item_id bigint, category_id int, "
        "behavior string, ts bigint"
    ),
    "sensor_readings": "seq bigint, id string, ts bigint, vc int, arrival_ts timestamp",
    "marketing_events": "user_id bigint, behavior string, channel string, ts bigint",
    "ad_clicks": "user_id bigint, ad_id bigint, province string, city string, ts bigint",
    "order_events": "order_id bigint, event_type string, tx_id string, event_time bigint",
    "receipts": "tx_id string, pay_channel string, event_time bigint",
    "control_lines": "seq bigint, arrival_ts timestamp, setting string",
    "login_log": "user_id bigint, ip string, status string, event_time bigint",
    "text_lines": "seq bigint, arrival_ts timestamp, line string",
    "raw_lines": (
        "topic string, feed_partition int, feed_offset bigint, "
        "arrival_ts timestamp, payload string"
    ),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table as a batch DataFrame (column pruning and filters push down)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a stream with its fixed schema.

    The table is a folder of part files or one file. Files added to the
    folder arrive as new micro-batches while the query runs or after a
    restart; tables with similar names are left alone.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Spark streams a single file only if the path is a pattern; this one matches just the table.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def read_lines(
    spark: SparkSession, path: str, schema: str | T.StructType | None = None
) -> DataFrame:
    """Read a text file as one row per line, or a header-less CSV with a fixed schema.

    Without a schema the result has one ``value`` column. With a schema the
    lines are split at commas and filled by position; no quoting, no header.
    """
    if schema is None:
        return spark.read.text(path)
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | T.StructType
) -> DataFrame:
    """Make a small DataFrame from literal rows (for examples and fixtures)."""
    return spark.createDataFrame(list(rows), schema)


def stream_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded stream of text lines from files dropped into ``folder``: one ``value`` per line.

    A replayable stand-in for a socket: files are remembered in the
    checkpoint, so a restarted query neither skips nor re-reads a line.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
