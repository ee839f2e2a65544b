"""Last-writer-wins upserts into key-value stores and search indexes.

Both targets keep, per key, the latest row in arrival order. The
reduction to one row per key happens in Spark (``max_by`` with a
map-side combine), and every write carries the row's *version* -- its
arrival position -- so the store can refuse a write older than what it
holds. That makes retried tasks and replayed batches harmless.

The clients are supplied by the caller as a zero-argument factory that
returns an object with the methods used below; one client is opened per
task and closed when the task ends, also on failure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyValueClient(Protocol):
    def set_if_newer(self, key: str, value: str, version: tuple) -> None: ...

    def close(self) -> None: ...


class SearchClient(Protocol):
    def bulk_index(self, docs: Sequence[tuple[str, str, tuple]]) -> None: ...

    def close(self) -> None: ...


def latest_per_key(
    df: DataFrame, key: str, order: Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """One row per key: the ``payload`` columns and ``order`` of the key's last row."""
    last = F.max_by(
        F.struct(*[F.col(c) for c in (*order, *payload)]), F.struct(*[F.col(c) for c in order])
    )
    return df.groupBy(key).agg(last.alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in (*order, *payload)]
    )


def upsert(
    df: DataFrame,
    key: str,
    value: str,
    version: Sequence[str],
    client_factory: Callable[[], Any],
) -> None:
    """Write ``value`` under ``key`` for every row, refusing older versions."""
    cols = [key, value, *version]

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            for row in rows:
                client.set_if_newer(row[0], row[1], tuple(row[2:]))
        finally:
            client.close()

    df.select(*cols).foreachPartition(write_partition)


def bulk_index(
    df: DataFrame,
    doc_id: str,
    doc: str,
    version: Sequence[str],
    client_factory: Callable[[], Any],
    chunk: int = 500,
) -> None:
    """Index documents in bulk requests of up to ``chunk`` actions per task."""
    cols = [doc_id, doc, *version]

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch = []
            for row in rows:
                batch.append((row[0], row[1], tuple(row[2:])))
                if len(batch) >= chunk:
                    client.bulk_index(batch)
                    batch = []
            if batch:
                client.bulk_index(batch)
        finally:
            client.close()

    df.select(*cols).foreachPartition(write_partition)
