"""Ordered walks: sequential per-group logic over sorted partitions.

Some state machines (a re-arming timer, a bounded top-k list) have no
associative form. They are run by one ``mapInPandas`` pass per partition
after a hash exchange on the group columns and a sort within partitions,
so each Python worker streams through many groups in order, holding only
the current group's small state; no group is materialised as a whole.
The groups themselves must be bounded by the caller (a key's run, or a
(key, time bucket) pair), never a whole hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from eventflow.session import ship_package


def ordered_walk(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    walker: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Stream each partition, sorted by (groups, order), through ``walker``.

    ``walker`` receives pandas batches in sorted order (a group may span
    batches) and yields result batches. The package is shipped to the
    workers, so walkers may use its helpers.
    """
    ship_package(df.sparkSession)
    return (
        df.repartition(*groups)
        .sortWithinPartitions(*groups, *order)
        .mapInPandas(walker, schema)
    )


_PANDAS_TYPES = {"bigint": "int64", "int": "int32", "double": "float64", "string": "object"}


def typed_series(values: list, spark_type: str) -> pd.Series:
    """A pandas column with the dtype matching ``spark_type``.

    Untyped (object) columns, notably empty ones, are not accepted by the
    Arrow conversion for numeric Spark types.
    """
    return pd.Series(values, dtype=_PANDAS_TYPES.get(spark_type, "object"))
