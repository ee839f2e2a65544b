"""Final counts: per group, exact distinct and approximate distinct.

All of these are hash aggregations with a map-side partial step, so a hot
group (one crawler user, one province) is reduced inside each task before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "n") -> DataFrame:
    """Rows per group; null keys form their own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_count(
    df: DataFrame, value: str, keys: Sequence[str | Column] = (), name: str = "n"
) -> DataFrame:
    """Exact number of distinct non-null ``value`` per group.

    Spark plans this as two aggregations: first by (keys, value), then by
    keys, so each distinct pair is shuffled once however skewed the keys are.
    """
    agg = F.count_distinct(F.col(value)).alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)


def approx_distinct_count(
    df: DataFrame,
    value: str,
    keys: Sequence[str | Column] = (),
    name: str = "n",
    lg_config_k: int = 14,
) -> DataFrame:
    """HyperLogLog estimate of distinct ``value`` per group, as double.

    Each task builds a fixed-size sketch per group (2^lg_config_k
    registers) and the sketches are merged, so memory per group stays
    constant whatever the number of distinct values. With the default
    2^14 registers the relative standard error is about 0.8%, so estimates
    stay well inside 5%. The sketches are mergeable (``hll_union``), which
    lets daily sketches roll up into longer periods without rescanning.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_config_k)
    agg = F.hll_sketch_estimate(sketch).cast("double").alias(name)
    return df.groupBy(*keys).agg(agg) if keys else df.agg(agg)
