"""Steady stretches of a series: values that stay within a band join one segment.

Where a segment ends depends on where it began, so the rule needs a walk in
order. A step wider than the band always ends a segment, though, whatever
came before: the series is cut there, and a table function walks the pieces
independently. A busy series spreads over many tasks, and each piece
passes through row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.running import segments_by_previous
from eventflow.operators.scan import BUCKET, Measure, running, with_order_bucket
from eventflow.session import materialize, ship_package


class BandWalk:
    """Table function: (at, value) rows of one piece, in order, become one row per segment."""

    def __init__(self):
        self.segment = None

    def eval(self, row, band: int):
        """Take one row (key, at, value); give back the segment that it ends, if any."""
        value = row["value"]
        ended = self.segment
        if ended is not None and max(ended["high"], value) - min(ended["low"], value) <= band:
            ended.update(last=row["at"], n=ended["n"] + 1, low=min(ended["low"], value), high=max(ended["high"], value), total=ended["total"] + value)
            return
        self.segment = {"key": row["key"], "first": row["at"], "last": row["at"], "n": 1, "low": value, "high": value, "total": value}
        if ended is not None:
            yield tuple(ended.values())

    def terminate(self):
        if self.segment is not None:
            yield tuple(self.segment.values())


def steady_segments(df: DataFrame, key: str, order: Sequence[str], value: str, band: int, target_rows: int | None = None) -> DataFrame:
    """(key, segment_no, first, last, n, low, high, total): segments whose values differ by at most ``band``.

    Per key, in ``order`` (a total order that begins with a number), a row
    joins the open segment if the segment's highest and lowest value with it
    are at most ``band`` apart, and else opens the next. ``first`` and
    ``last`` are structs of the order columns of those rows, times in
    microseconds.
    """
    ship_package(df.sparkSession)

    def cut(previous: Column, current: Column) -> Column:
        return previous.isNotNull() & (F.abs(current[value] - previous[value]) > band)

    pieces = segments_by_previous(df, [key], order, [value], cut, "piece", target_rows)
    kinds = dict(df.dtypes)
    # Times travel as numbers, which Python takes much faster.
    at = F.struct(*[(F.unix_micros(c) if kinds[c].startswith("timestamp") else F.col(c)).alias(c) for c in order])
    rows = pieces.select(F.col(key).alias("key"), "piece", at.alias("at"), F.col(value).cast("bigint").alias("value"))
    types = dict(rows.dtypes)
    walk = F.udtf(
        BandWalk,
        returnType=f"key {types['key']}, first {types['at']}, last {types['at']}, n bigint, low bigint, high bigint, total bigint",
    )
    # Numbering reads the segments three times; they are walked once.
    found = materialize(walk(rows.asTable().partitionBy("key", "piece").orderBy("at"), F.lit(band)))
    starts = [F.col("first")[c].alias(f"_{c}") for c in order]
    bucketed = with_order_bucket(found.select("*", *starts), f"_{order[0]}", target_rows)
    numbered = running(bucketed, ["key"], [f"_{c}" for c in order], BUCKET, [Measure("segment_no", "sum", F.lit(1).cast("bigint"))])
    return numbered.select(F.col("key").alias(key), "segment_no", "first", "last", "n", "low", "high", "total")
