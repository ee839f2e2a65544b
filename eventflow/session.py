"""Spark session set-up and the shared folder used for checkpoints."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_session(
    master: str = "local[*]",
    app_name: str = "eventflow",
    shuffle_partitions: int = 8,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    Times are handled as UTC, adaptive execution re-plans joins and shuffle
    sizes at run time, and streaming state lives in RocksDB so that large
    keyed state spills to local disk instead of the JVM heap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` (on-disk Parquet).

    Scan splits target ``partition_bytes``. Every map task writes a block
    for every shuffle partition, so their number grows with the square root
    of the input: 200 up to 50 GB, about 9,000 for 100 TB. Large partitions
    sort and aggregate on disk; adaptive execution merges small ones and
    splits skewed ones. Broadcasts stay capped at 64 MB, above which joins
    shuffle instead. Pass the result as ``extra`` to :func:`build_session`.
    """
    scan_tasks = max(1, -(-input_bytes // partition_bytes))
    shuffle_partitions = max(200, round(14 * math.sqrt(scan_tasks)))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder, setting it up if needed.

    On a cluster the folder must be named by ``spark.checkpoint.dir`` (a
    shared file system such as HDFS or an object store). Only a local-mode
    session without that setting falls back to a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="eventflow-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of the session.

    Jobs that run package code inside tasks (sink writers, stateful
    processors) call this once; it zips the package and hands it to
    ``SparkContext.addPyFile``, which copies it to every executor -- the
    in-job equivalent of ``spark-submit --py-files``.
    """
    import os
    import shutil

    sc = spark.sparkContext
    marker = sc.applicationId
    if marker in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="eventflow-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "eventflow"), "zip", os.path.dirname(package_dir), "eventflow"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(marker)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    it is computed a single time, and its lineage is cut, so a lost
    executor costs a re-read of the checkpoint rather than a recomputation.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
