"""Entry points for caller-supplied Python logic, on PySpark's own hooks.

Built-in column expressions come first; these helpers are for logic that
has none. Each one batches rows through Arrow rather than calling Python
per row, and each keeps the work partitioned by Spark.

* a value, predicate, key or gap computed from columns -> ``vectorized``
  (a pandas UDF over column batches);
* zero or more rows per row -> ``explode`` of a column holding an array,
  or ``vectorized`` returning arrays;
* rows from a whole partitioned, ordered table -> a table function, as
  :class:`eventflow.operators.segments.BandWalk`;
* per-task set-up and tear-down around a row mapper -> ``map_with_resource``;
* a custom fold per group -> ``fold_groups`` (a grouped-aggregate pandas UDF);
* per-key sequential logic with state -> :func:`eventflow.operators.walk.ordered_walk`
  in batch and :mod:`eventflow.streaming.keyed` on a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vectorized(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap ``fn(series, ...) -> series`` as a pandas UDF usable in any column expression."""
    return F.pandas_udf(fn, return_type)


def map_with_resource(
    df: DataFrame,
    open_resource: Callable[[], Any],
    fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
    close_resource: Callable[[Any], None],
    schema: str,
) -> DataFrame:
    """Map each task's batches with a resource opened once per task and always closed.

    ``open_resource()`` runs when the task starts, ``fn(resource, batch)``
    maps every Arrow batch, and ``close_resource(resource)`` runs when the
    task ends, including on failure.
    """

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close_resource(resource)

    return df.mapInPandas(per_task, schema)


def fold_groups(
    df: DataFrame, keys: Sequence[str], value: str, fn: Callable[[pd.Series], Any], return_type: str, name: str
) -> DataFrame:
    """A custom fold of ``value`` per group, as a grouped-aggregate pandas UDF.

    The fold sees all of a group's values at once, so use it for groups of
    bounded size; associative folds should be built from Spark aggregates.
    """

    def fold(values: pd.Series) -> float:
        return fn(values)

    agg = F.pandas_udf(fold, return_type)
    return df.groupBy(*keys).agg(agg(F.col(value)).alias(name))
