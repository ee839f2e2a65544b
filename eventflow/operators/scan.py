"""Running (prefix) values over ordered rows without a single hot task.

A running value such as "sum of levels of this sensor so far" is a window
function ordered by arrival. Written naively as
``Window.partitionBy(key).orderBy(order)``, every row of a hot key lands in
one task, and a global order (no key) sends the whole table to one task.

Here the order is cut into *buckets*: contiguous ranges of an order column
(``floor(order_value / width)``). Each (key, bucket) group is scanned by an
ordinary window; a small per-(key, bucket) summary gives, through a second
window over buckets, the value carried in from all earlier buckets; one
join combines the two. Only associative combines are allowed (sum, max,
min, first, last), which is what makes the split exact.

Buckets are ranges of the order column with about ``target_rows`` rows each
(default 10,000,000, or the session setting ``eventflow.scan.targetRows``):
their bounds are approximate quantiles of the order column, so bursts of
arrivals get narrow buckets and quiet periods wide ones, hot keys are
spread over many buckets, and no group grows with the table. Without keys
a whole bucket is one group, sorted by one task, so buckets are smaller
then (1,000,000 rows) and dealt one by one over as many tasks as there are
buckets (:func:`bucket_tasks`). For a unique
integer order (an arrival ``seq``) fixed-width ranges already bound every
bucket, and no statistics are needed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

DEFAULT_TARGET_ROWS = 10_000_000
KEYLESS_TARGET_ROWS = 1_000_000
CUTS = 1000
TARGET_ROWS_CONF = "eventflow.scan.targetRows"
BUCKET = "_scan_bucket"
GROUP = "_scan_group"
TASK = "_scan_task"
KINDS = ("sum", "max", "min", "first", "last")


def target_rows_for(df: DataFrame, target_rows: int | None, keyed: bool = True) -> int:
    """Rows per bucket: the argument, else the session setting, else 10,000,000 with keys and 1,000,000 without."""
    if target_rows:
        return target_rows
    conf = df.sparkSession.conf.get(TARGET_ROWS_CONF, None)
    if conf:
        return int(conf)
    return DEFAULT_TARGET_ROWS if keyed else KEYLESS_TARGET_ROWS


def bucket_tasks(df: DataFrame, target_rows: int | None = None) -> int:
    """Tasks for a scan over all rows of ``df``: one per bucket, and one for the rows with the largest order value."""
    return 1 + math.ceil(df.count() / target_rows_for(df, target_rows, keyed=False))


@dataclass(frozen=True)
class Measure:
    """One running value: ``kind`` of ``value`` over the key's rows so far.

    ``exclusive`` counts only rows strictly before the current one (the
    ``lag``-style "previous" value, or a watermark met on arrival).
    ``first`` and ``last`` skip nulls.
    """

    name: str
    kind: str
    value: Column
    exclusive: bool = False

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running kind {self.kind!r}")


def with_order_bucket(
    df: DataFrame, column: str, target_rows: int | None = None, keyed: bool = True
) -> DataFrame:
    """Add ``_scan_bucket``: ranges of ``column`` holding about ``target_rows`` rows each.

    Pass ``keyed=False`` for a scan over all rows, whose buckets go to one task each.
    ``column`` is a timestamp or a number. One aggregation gives the row
    count and up to ``CUTS`` approximate quantiles, so the driver holds the
    same few numbers for a table of any size. Where more buckets are needed
    than there are quantiles, each range between two of them is divided
    evenly. Null values get a bucket of their own.
    """
    target = target_rows_for(df, target_rows, keyed)
    dtype = dict(df.dtypes)[column]
    number = F.unix_micros(F.col(column)) if dtype.startswith("timestamp") else F.col(column)
    value = number.cast("double")
    ranks = [i / CUTS for i in range(CUTS + 1)]
    rows, found = df.agg(
        F.count(F.lit(1)), F.percentile_approx(value, ranks, 10 * CUTS)
    ).first()
    found = found or [0.0] * (CUTS + 1)
    pieces = max(1, math.ceil(rows / target))
    ranges = min(pieces, CUTS)
    cuts = sorted({found[i * CUTS // ranges] for i in range(1, ranges + 1)})
    parts = math.ceil(pieces / ranges)
    splits = [-math.inf, *cuts, math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="_order_value", outputCol="_order_range", handleInvalid="keep"
    ).transform(df.withColumn("_order_value", value))
    at = F.col("_order_range").cast("int")
    low = F.get(F.lit([found[0], *cuts]), at)
    high = F.get(F.lit([*cuts, cuts[-1]]), at)
    share = F.try_divide(F.col("_order_value") - low, high - low)
    part = F.least(F.greatest(F.floor(share * parts), F.lit(0)), F.lit(parts - 1))
    bucket = F.col("_order_range").cast("long") * parts + F.coalesce(part, F.lit(0))
    return bucketed.withColumn(BUCKET, bucket).drop("_order_value", "_order_range")


def number_bucket(
    df: DataFrame, col: str, target_rows: int | None = None, width: int | None = None, keyed: bool = True
) -> Column:
    """Bucket column over an integer order column.

    For a unique column (an arrival ``seq``) a width of ``target_rows``
    bounds every bucket by ``target_rows`` rows, so no statistics are needed.
    """
    if width is None:
        width = target_rows_for(df, target_rows, keyed)
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def group_of(keys: Sequence[str], bucket: Column) -> Column:
    """A (key, bucket) group as one struct: equal nulls in it are equal in joins too."""
    fields = [F.col(key).alias(f"k{i}") for i, key in enumerate(keys)]
    return F.struct(*fields, bucket.alias("bucket"))


def over_buckets(keys: Sequence[str]) -> WindowSpec:
    """Window over the group summaries of each key, in bucket order."""
    order = F.col(f"{GROUP}.bucket")
    if not keys:
        return Window.orderBy(order)
    return Window.partitionBy(*[F.col(f"{GROUP}.k{i}") for i in range(len(keys))]).orderBy(order)


def _within(kind: str, v: Column, frame) -> Column:
    if kind == "sum":
        return F.sum(v).over(frame)
    if kind == "max":
        return F.max(v).over(frame)
    if kind == "min":
        return F.min(v).over(frame)
    if kind == "first":
        return F.first(v, ignorenulls=True).over(frame)
    return F.last(v, ignorenulls=True).over(frame)


def _bucket_total(kind: str, v: Column, order: Column) -> Column:
    if kind == "sum":
        return F.sum(v)
    if kind == "max":
        return F.max(v)
    if kind == "min":
        return F.min(v)
    ordered = F.when(v.isNotNull(), order)
    if kind == "first":
        return F.min_by(v, ordered)
    return F.max_by(v, ordered)


def _carry(kind: str, v: Column, frame) -> Column:
    if kind in ("sum", "max", "min"):
        return _within(kind, v, frame)
    if kind == "first":
        return F.first(v, ignorenulls=True).over(frame)
    return F.last(v, ignorenulls=True).over(frame)


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "sum":
        return F.when(carried.isNull() & local.isNull(), F.lit(None)).otherwise(
            F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
        )
    if kind == "max":
        return F.greatest(carried, local)
    if kind == "min":
        return F.least(carried, local)
    if kind == "first":
        return F.coalesce(carried, local)
    return F.coalesce(local, carried)


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    measures: Sequence[Measure],
    tasks: int | None = None,
) -> DataFrame:
    """Add one column per measure holding its running value in ``order`` per key.

    ``bucket`` (a column or the name of one) must be non-decreasing in
    ``order`` within a key (see :func:`with_order_bucket` and
    :func:`number_bucket`); ``order`` must be a total order within a key
    (end it with a unique column). With ``tasks``, buckets are dealt in turn
    over that many tasks, whatever the session's number of shuffle
    partitions; this suits scans without keys, which have few groups.
    """
    keys = list(keys)
    if isinstance(bucket, str):
        bucket = F.col(bucket)
    base = df.withColumn(GROUP, group_of(keys, bucket)).select(
        "*", *[m.value.alias(f"_v_{m.name}") for m in measures]
    )
    rows, groups = base, [GROUP]
    if tasks:
        turn = F.coalesce(F.pmod(bucket, F.lit(tasks)), F.lit(0)).cast("int")
        rows, groups = base.withColumn(TASK, turn).repartitionById(tasks, TASK), [TASK, GROUP]
    w_in = Window.partitionBy(*groups).orderBy(*order)
    inclusive = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    exclusive = w_in.rowsBetween(Window.unboundedPreceding, -1)
    within = rows.select(
        "*",
        *[
            _within(m.kind, F.col(f"_v_{m.name}"), exclusive if m.exclusive else inclusive)
            .alias(f"_w_{m.name}")
            for m in measures
        ],
    )
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = base.groupBy(GROUP).agg(
        *[
            _bucket_total(m.kind, F.col(f"_v_{m.name}"), order_struct).alias(f"_b_{m.name}")
            for m in measures
        ]
    )
    w_prev = over_buckets(keys).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        GROUP,
        *[_carry(m.kind, F.col(f"_b_{m.name}"), w_prev).alias(f"_c_{m.name}") for m in measures],
    )
    # A shuffled join would bring the dealt buckets together again.
    joined = within.join(F.broadcast(carry) if tasks else carry, on=GROUP, how="inner")
    out = joined.select(
        *df.columns,
        *[
            _combine(m.kind, F.col(f"_c_{m.name}"), F.col(f"_w_{m.name}")).alias(m.name)
            for m in measures
        ],
    )
    return out
