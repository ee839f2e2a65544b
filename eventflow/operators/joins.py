"""Two-input operators: payment/receipt reconciliation and control-stream enrichment.

Reconciliation reduces each side to one row per transaction id *before*
joining (a map-side combined ``min`` over a struct), so repeated rows and
hot ids never multiply inside the join, and the join itself is one-to-one.

Control enrichment is an as-of lookup with no key: each data row takes the
latest control row at or before it. Instead of a range join against a
broadcast control table (whose size is not bounded), the two inputs are
merged into one ordered stream and the latest setting is carried forward
with the bucketed prefix scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import BUCKET, Measure, bucket_tasks, running, with_order_bucket


def earliest_per_id(df: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """One row per ``key``: the first in ``order`` (later order columns break ties)."""
    best = F.min(F.struct(*[F.col(c).alias(c) for c in order], *[F.col(f).alias(f"_f_{f}") for f in fields]))
    return df.groupBy(key).agg(best.alias("_b")).select(
        key, *[F.col(f"_b.{c}").alias(c) for c in order], *[F.col(f"_b._f_{f}").alias(f) for f in fields]
    )


def payments(order_events: DataFrame) -> DataFrame:
    """Payment side: order events carrying a transaction id (null and empty ids dropped)."""
    return order_events.where(F.col("tx_id").isNotNull() & (F.col("tx_id") != F.lit("")))


def chosen_payments(order_events: DataFrame) -> DataFrame:
    """Per tx_id, the earliest payment (smallest order_id on a tie): tx_id, pay_time, order_id."""
    paid = payments(order_events).select("tx_id", F.col("event_time").alias("pay_time"), "order_id")
    return earliest_per_id(paid, "tx_id", ["pay_time", "order_id"], [])


def chosen_receipts(receipts: DataFrame) -> DataFrame:
    """Per tx_id, the earliest receipt (smallest pay_channel on a tie)."""
    rec = receipts.select("tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    return earliest_per_id(rec, "tx_id", ["receipt_time", "pay_channel"], [])


def reconcile(order_events: DataFrame, receipts: DataFrame, bound: int | None = None) -> DataFrame:
    """Transactions paid and received, one row each, whichever side came first.

    With ``bound`` (seconds), only pairs whose receipt lies within
    ``bound`` before or after the payment match.
    """
    matched = chosen_payments(order_events).join(chosen_receipts(receipts), "tx_id", "inner")
    if bound is not None:
        matched = matched.where(F.abs(F.col("receipt_time") - F.col("pay_time")) <= bound)
    return matched.select("tx_id", "order_id", "pay_time", "receipt_time", "pay_channel")


def unmatched(order_events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Transactions seen on one side only: tx_id, side, first_time, order_id."""
    pays = chosen_payments(order_events)
    recs = chosen_receipts(receipts)
    both = pays.join(recs, "tx_id", "full_outer")
    return both.where(F.col("pay_time").isNull() | F.col("receipt_time").isNull()).select(
        "tx_id",
        F.when(F.col("pay_time").isNotNull(), F.lit("payment")).otherwise(F.lit("receipt")).alias("side"),
        F.coalesce(F.col("pay_time"), F.col("receipt_time")).alias("first_time"),
        F.when(F.col("pay_time").isNotNull(), F.col("order_id")).alias("order_id"),
    )


def latest_control(
    data: DataFrame,
    control: DataFrame,
    time: str,
    control_value: str,
    data_cols: Sequence[str],
    name: str = "setting",
    target_rows: int | None = None,
) -> DataFrame:
    """Attach to every data row the latest control value at or before it.

    Both inputs carry ``time`` and ``seq``. They are unioned with a rank that
    puts a control row before a data row at the same time (control wins a
    tie) and ordered by (time, rank, seq); the last non-null control value
    so far is a running ``last``. A data row with no earlier control row
    gets null.
    """
    d = data.select(
        F.col(time).alias("_t"), F.lit(1).alias("_rank"), F.col("seq").alias("_seq"),
        F.lit(None).cast("string").alias("_ctl"), *data_cols,
    )
    c = control.select(
        F.col(time).alias("_t"), F.lit(0).alias("_rank"), F.col("seq").alias("_seq"),
        F.col(control_value).cast("string").alias("_ctl"),
        *[F.lit(None).cast(t).alias(n) for n, t in data.select(*data_cols).dtypes],
    )
    both = d.unionByName(c)
    merged = with_order_bucket(both, "_t", target_rows, keyed=False)
    out = running(
        merged, [], ["_t", "_rank", "_seq"], BUCKET, [Measure(name, "last", F.col("_ctl"))],
        bucket_tasks(both, target_rows),
    )
    return out.where(F.col("_rank") == 1).select(*data_cols, name)


def config_of(setting: Column) -> Column:
    """``'1'`` selects config 1, ``'0'`` config 0; anything else (or none) is ``other``."""
    return (
        F.when(setting == F.lit("1"), F.lit("config 1"))
        .when(setting == F.lit("0"), F.lit("config 0"))
        .otherwise(F.lit("other"))
    )
