"""Per-key running values in arrival order (sums, means, maxima, top-k, count windows).

Every operator here takes rows of one key in a total order (for sensors:
``arrival_ts`` then ``seq``) and emits one value per row as if the key's
rows had been folded one at a time. All of them run on the bucketed prefix
scan in :mod:`eventflow.operators.scan`, so a hot key is spread over many
(key, time-bucket) tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.scan import BUCKET, GROUP, Measure, group_of, over_buckets, running, with_order_bucket


def with_bucket(df: DataFrame, order: Sequence[str], target_rows: int | None = None) -> DataFrame:
    """Add the scan bucket column once, for several scans over the same order.

    Buckets are quantile ranges of ``order[0]``. Chained scans (a scan whose
    input is another scan's output) then share one bucketing instead of
    re-deriving it from a recomputed input.
    """
    return with_order_bucket(df, order[0], target_rows)


def with_running(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    measures: Sequence[Measure],
    target_rows: int | None = None,
) -> DataFrame:
    """Add running measures per key in ``order`` (bucketed over ``order[0]``).

    Uses the bucket column added by :func:`with_bucket` when present.
    """
    if BUCKET in df.columns:
        return running(df, key, order, BUCKET, measures)
    return running(with_bucket(df, order, target_rows), key, order, BUCKET, measures).drop(BUCKET)


def running_sum(df, key, order, value: str, name: str, **kw) -> DataFrame:
    return with_running(df, key, order, [Measure(name, "sum", F.col(value).cast("long"))], **kw)


def running_mean(df, key, order, value: str, name: str, **kw) -> DataFrame:
    """Mean so far from a (sum, count) accumulator."""
    out = with_running(
        df, key, order,
        [Measure("_s", "sum", F.col(value).cast("long")), Measure("_n", "sum", F.lit(1).cast("long"))],
        **kw,
    )
    return out.withColumn(name, F.col("_s") / F.col("_n")).drop("_s", "_n")


def running_max_keep_first(df, key, order, value: str, carry: str, **kw) -> DataFrame:
    """Largest value so far, with ``carry`` taken from the key's first row.

    Adds ``max_<value>`` and ``first_<carry>``.
    """
    return with_running(
        df, key, order,
        [Measure(f"max_{value}", "max", F.col(value)), Measure(f"first_{carry}", "first", F.col(carry))],
        **kw,
    )


def running_max_row(df, key, order, value: str, fields: Sequence[str], **kw) -> DataFrame:
    """The whole row holding the largest value so far; the earliest wins a tie.

    The running minimum of ``(-value, order...)`` picks the largest value and,
    among equals, the earliest row. Adds ``best`` (a struct of ``fields``).
    """
    ranked = F.struct(
        (-F.col(value)).alias("_neg"), *[F.col(c) for c in order], *[F.col(f).alias(f"f_{f}") for f in fields]
    )
    out = with_running(df, key, order, [Measure("_best", "min", ranked)], **kw)
    return out.withColumn(
        "best", F.struct(*[F.col("_best")[f"f_{f}"].alias(f) for f in fields])
    ).drop("_best")


def previous_value(df, key, order, value: str, name: str, **kw) -> DataFrame:
    """The key's previous non-null ``value`` (null for the first)."""
    return with_running(df, key, order, [Measure(name, "last", F.col(value), exclusive=True)], **kw)


def jump_alerts(df, key, order, value: str, threshold: int, **kw) -> DataFrame:
    """Rows whose value differs from the key's previous one by more than ``threshold``."""
    rows = df.where(F.col(value).isNotNull())
    out = previous_value(rows, key, order, value, f"prev_{value}", **kw)
    return out.where(F.abs(F.col(value) - F.col(f"prev_{value}")) > threshold)


def row_numbers(df, key, order, name: str = "n", **kw) -> DataFrame:
    """1-based position of each row within its key."""
    return with_running(df, key, order, [Measure(name, "sum", F.lit(1).cast("long"))], **kw)


def count_window_tumbling(df, key, order, value: str, size: int, **kw) -> DataFrame:
    """Sum over consecutive groups of ``size`` rows per key; incomplete groups emit nothing.

    Returns key, ``window_no`` (from 1), ``last_seq`` and ``total``.
    """
    numbered = row_numbers(df, key, order, "_n", **kw)
    grouped = numbered.groupBy(
        *key, (F.floor((F.col("_n") - 1) / size) + 1).cast("long").alias("window_no")
    ).agg(
        F.count(F.lit(1)).alias("_size"),
        F.max_by("seq", "_n").alias("last_seq"),
        F.sum(F.col(value).cast("long")).alias("total"),
    )
    return grouped.where(F.col("_size") == size).drop("_size")


def count_window_sliding(df, key, order, value: str, size: int, slide: int, **kw) -> DataFrame:
    """On every ``slide``-th row per key, the sum of the last ``size`` rows (fewer at first).

    Each row is copied to the (at most ``ceil(size / slide)``) emitting
    positions whose window holds it, then summed per (key, position): a
    bounded expansion plus a map-side combined aggregation, with no
    per-key ordering beyond the row numbering.
    """
    numbered = row_numbers(df, key, order, "_n", **kw)
    first_emit = F.col("_n") + F.pmod(F.lit(slide) - F.pmod(F.col("_n"), F.lit(slide)), F.lit(slide))
    last_emit = F.col("_n") + F.lit(size - 1)
    expanded = numbered.select(
        *key, "_n", "seq", F.col(value).cast("long").alias("_v"),
        F.explode(
            F.when(first_emit <= last_emit, F.sequence(first_emit, last_emit, F.lit(slide)))
            .otherwise(F.array().cast("array<bigint>"))
        ).alias("n"),
    )
    grouped = expanded.groupBy(*key, "n").agg(
        F.max(F.when(F.col("_n") == F.col("n"), F.col("seq"))).alias("seq"),
        F.sum("_v").alias("total"),
    )
    return grouped.where(F.col("seq").isNotNull())


def _with_top(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], k: int) -> DataFrame:
    """Add ``_top``: the ``k`` largest ``_v`` of the group's rows so far, descending.

    The first place is a running maximum. A row's value, or the maximum it
    displaces, whichever is smaller, competes for the next place.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    so_far = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = window.rowsBetween(Window.unboundedPreceding, -1)
    places = [f"_p{i}" for i in range(k)]
    out = df.withColumn("_c", F.col("_v"))
    for place in places:
        out = out.select("*", F.max("_c").over(so_far).alias(place), F.max("_c").over(before).alias("_held"))
        passed_on = F.when(F.col("_held").isNotNull() & F.col("_c").isNotNull(), F.least("_c", "_held"))
        out = out.withColumn("_c", passed_on).drop("_held")
    return out.withColumn("_top", F.array_compact(F.array(*places))).drop("_c", *places)


def running_top_k(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, k: int = 3,
    target_rows: int | None = None,
) -> DataFrame:
    """After every row, the key's ``k`` largest values so far, descending, repeats kept.

    The top k of every (key, bucket) give, over a key's buckets, the values
    carried into each bucket. These join the bucket's rows as its first
    rows, so that running maxima inside the bucket finish the job.
    ``value`` must not be null. Returns key, ``seq`` and ``top<k>``.
    """
    if "seq" not in order:
        raise ValueError("order must include seq")
    rows = with_bucket(df, order, target_rows).select(
        *key, *[c for c in order if c not in key], BUCKET, F.col(value).alias("_v")
    )
    group = [*key, BUCKET]
    # A ranked filter that Spark applies inside each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.col("_v").desc()))
    best = rows.select(*group, "_v", rank.alias("_r")).where(F.col("_r") <= k)
    tops = _with_top(best, key, [BUCKET, "_r"], k).groupBy(*group).agg(F.max_by("_top", "_r").alias("_top"))
    carried = F.lag("_top").over(Window.partitionBy(*key).orderBy(BUCKET))
    seeds = tops.select(*group, carried.alias("_top"))
    first = seeds.select(*group, F.explode("_top").alias("_v"), F.lit(False).alias("_own"))
    seeded = rows.withColumn("_own", F.lit(True)).unionByName(first, allowMissingColumns=True)
    out = _with_top(seeded, group, ["_own", *order], k)
    return out.where("_own").select(*key, "seq", F.col("_top").alias(f"top{k}"))


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """The earliest row (in ``order``) of each group, as a map-side combined aggregation.

    ``min_by`` keeps one candidate per group inside each task before the
    shuffle, so repeated keys and hot groups cost one row each.
    """
    best = F.min_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(*group).agg(best.alias("_row")).select(
        *group, *[F.col("_row")[f].alias(f) for f in fields if f not in group]
    )


def segments_by_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
    opens: Callable[[Column, Column], Column],
    name: str = "segment",
    target_rows: int | None = None,
) -> DataFrame:
    """Number the segments of each key where a row opens a segment by comparing
    it with the key's previous row, in one shuffle of the data.

    ``opens(prev, cur)`` gets two structs of ``fields`` (``prev`` is null for
    the key's first row) and returns whether ``cur`` opens a new segment.
    Adds ``name`` (openings so far, counting this row) and ``opened``.

    Inside a (key, bucket) group the previous row is a ``lag``; only each
    bucket's first row needs the row carried in from the previous bucket.
    So a per-bucket summary (first row, last row, openings after the first
    row) is enough to finish every bucket: one window over the summary per
    key gives each bucket's carried-in previous row and openings before it.
    """
    bucketed = df if BUCKET in df.columns else with_bucket(df, order, target_rows)
    bucketed = bucketed.withColumn(GROUP, group_of(key, F.col(BUCKET)))
    w = Window.partitionBy(GROUP).orderBy(*order)
    cur = F.struct(*[F.col(f).alias(f) for f in fields])
    rn = F.row_number().over(w)
    prev_in = F.lag(cur).over(w)
    staged = bucketed.select("*", cur.alias("_cur"), prev_in.alias("_prev_in"), rn.alias("_rn"))
    local = F.when(F.col("_rn") > 1, opens(F.col("_prev_in"), F.col("_cur"))).otherwise(F.lit(False))
    staged = staged.withColumn("_open_local", local).withColumn(
        "_opens_in",
        F.sum(F.col("_open_local").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = staged.groupBy(GROUP).agg(
        F.min_by("_cur", order_struct).alias("_first"),
        F.max_by("_cur", order_struct).alias("_last"),
        F.max("_opens_in").alias("_local"),
    )
    sw = over_buckets(key)
    carry = summary.select(GROUP, "_first", "_local", F.lag("_last").over(sw).alias("_prev_last"))
    carry = carry.withColumn("_first_open", opens(F.col("_prev_last"), F.col("_first")).cast("long"))
    carry = carry.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_local") + F.col("_first_open")).over(sw.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(GROUP, "_prev_last", "_first_open", "_before")
    joined = staged.join(carry, on=GROUP, how="inner")
    opened = F.when(F.col("_rn") == 1, F.col("_first_open") == 1).otherwise(F.col("_open_local"))
    out = joined.withColumn("opened", opened).withColumn(
        name, F.col("_before") + F.col("_first_open") + F.col("_opens_in")
    )
    drop = [GROUP, "_cur", "_prev_in", "_rn", "_open_local", "_opens_in", "_prev_last", "_first_open", "_before"]
    out = out.drop(*drop)
    return out if BUCKET in df.columns else out.drop(BUCKET)
