"""Tables stored in buckets of a key, so that joins and groupings on the key need no shuffle.

Rows are dealt once, when they are written. Two tables with the same number
of buckets then meet bucket by bucket, in this session or a later one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Store the distinct rows of ``df`` under ``path`` in ``buckets`` buckets of ``key``, and read them.

    The copies of a row meet in its bucket's task, which writes one file.
    An existing table is never replaced (the write fails instead).
    """
    name = f"buckets_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, key).distinct()
    dealt.write.mode("error").format("parquet").option("path", path).bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return df.sparkSession.table(name)


def read_buckets(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """A table that :func:`write_buckets` stored, for instance in an earlier session."""
    name = f"buckets_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{c}` {kind}" for c, kind in spark.read.parquet(path).dtypes)
    place = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS "
        f"LOCATION '{place}'"
    )
    return spark.table(name)
