"""Writing through caller-supplied connection code, exactly once per batch.

The caller provides a *connection factory*: called once per task with the
(partition id, batch id), it returns an object with

* ``insert(row)``: takes one row as a dict;
* ``commit()``: called after the task's last row, returns a name for what
  was written (a file, a transaction id);
* ``close()``: always called, also after a failure; must not publish.

The committed names are the output rows of the writing tasks, and Spark
writes them as one small file: the record of the batch. A task that fails
midway never commits, a repeated task leaves one name, and a batch that has
a record is skipped, however the replay is partitioned. Readers take only
what the records name, so left-overs of failed attempts do not count.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyarrow import RecordBatch
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sinks import files

Connect = Callable[[int, int], Any]


def write_with(df: DataFrame, connect: Connect, records: str, batch_id: int) -> bool:
    """Insert every row of a batch through one connection per task.

    ``records`` is a shared folder holding the records of finished batches.
    Returns False, and writes nothing, if the batch already has a record.
    """
    if files.has_batch(df.sparkSession, records, batch_id):
        return False

    def write_partition(batches):
        from pyspark import TaskContext

        connection = connect(TaskContext.get().partitionId(), batch_id)
        try:
            for batch in batches:
                for row in batch.to_pylist():
                    connection.insert(row)
            name = connection.commit()
        finally:
            connection.close()
        yield RecordBatch.from_pydict({"name": [name]})

    # One file, so that the record of a batch appears whole or not at all.
    written = df.mapInArrow(write_partition, "name string").repartition(1)
    files.write_batch(written, records, batch_id)
    return True


def batch_writer(connect: Connect, records: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch of a stream once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_with(batch, connect, records, batch_id)

    return write


def open_folder(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path of a local path or a URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    if folder.startswith("/"):
        return arrow_fs.LocalFileSystem(), folder
    return arrow_fs.FileSystem.from_uri(folder)


class FileConnection:
    """One JSON-lines file per task attempt in a shared folder."""

    def __init__(self, folder: str, partition_id: int, batch_id: int):
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        self.name = f"batch-{batch_id:08d}-part-{partition_id:05d}-{uuid.uuid4().hex}.jsonl"
        self.stream = system.open_output_stream(f"{path}/{self.name}", buffer_size=1 << 20)

    def insert(self, row: dict) -> None:
        self.stream.write((json.dumps(row, ensure_ascii=False) + "\n").encode("utf-8"))

    def commit(self) -> str:
        self.stream.close()
        return self.name

    def close(self) -> None:
        if not self.stream.closed:
            self.stream.close()


def file_connector(folder: str) -> Connect:
    return lambda partition_id, batch_id: FileConnection(folder, partition_id, batch_id)


def read_files(spark: SparkSession, folder: str, records: str, schema: str) -> DataFrame:
    """The rows of all recorded batches that file connections wrote to ``folder``."""
    names = files.read_batches(spark, records, "name string").select("name")
    rows = spark.read.schema(schema).json(folder).withColumn("_file", F.col("_metadata.file_name"))
    return rows.join(names, rows["_file"] == names["name"], "left_semi").drop("_file")
