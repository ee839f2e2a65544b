"""Caller-supplied logic through the Arrow-batched hooks."""

import pandas as pd
from pyspark.sql import functions as F

from eventflow.functions import udfs


def test_vectorized_scalar(spark):
    df = spark.range(5).withColumn("v", F.col("id").cast("int"))
    double = udfs.vectorized(lambda s: s * 2, "int")
    assert [r[0] for r in df.select(double("v")).orderBy(F.col("v")).collect()] == [0, 2, 4, 6, 8]


def test_resource_opened_and_closed_once_per_task(spark):
    df = spark.range(10).repartition(3)
    opened = spark.sparkContext.accumulator(0)
    closed = spark.sparkContext.accumulator(0)

    def open_resource():
        opened.add(1)
        return 100

    def close_resource(resource):
        closed.add(1)

    out = udfs.map_with_resource(
        df, open_resource, lambda r, b: pd.DataFrame({"id": b["id"] + r}), close_resource, "id long"
    )
    assert sorted(r[0] for r in out.collect()) == list(range(100, 110))
    assert opened.value == closed.value == 3


def test_fold_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0)], "k string, v double")
    out = udfs.fold_groups(df, ["k"], "v", lambda s: float(s.max() - s.min()), "double", "spread")
    assert sorted((r["k"], r["spread"]) for r in out.collect()) == [("a", 2.0), ("b", 0.0)]

