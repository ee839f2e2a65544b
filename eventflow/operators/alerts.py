"""Timers and alerts replayed over a recorded log.

* Follow-up timers: every row registers a timer at (its time + delay) for
  its key; timers with equal key and time fire once. Over a finished log
  every timer fires, so the firings are the distinct (key, time) pairs.
* Rising alerts: a key's level keeps rising for a duration. Rows are cut
  into *runs* of consecutive rises (a non-rise closes a run), numbered in
  one bucketed ordered pass; runs are independent, so the per-run timer
  logic works over (key, run) groups rather than over a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.running import segments_by_previous


def follow_ups(df: DataFrame, keys: Sequence[str], fire_at: Column, name: str) -> DataFrame:
    """Distinct (keys, fire time) timers; equal timers merge into one firing."""
    return df.select(*keys, fire_at.alias(name)).distinct()


def rising_runs(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str,
    target_rows: int | None = None,
) -> DataFrame:
    """Mark rises and number the runs of consecutive rises per key.

    A row is a rise when its value exceeds the key's previous value (the
    first row is a rise). ``run_no`` counts non-rises so far, so run ``k``
    is its opening non-rise (for ``k > 0``) followed by the rises after it.
    Both come from one ordered pass (:func:`segments_by_previous`).
    """

    def non_rise(prev: Column, cur: Column) -> Column:
        return prev.isNotNull() & (cur[value] <= prev[value])

    runs = segments_by_previous(df, key, order, [value], non_rise, "run_no", target_rows)
    return runs.withColumn("rise", ~F.col("opened")).drop("opened")


def _lasting_runs(
    runs: DataFrame, key: Sequence[str], order: Sequence[str], t: str, value: str, duration: int
) -> DataFrame:
    """Runs that no non-rise interrupts at or before their first rise + duration, as arrays, in one aggregation.

    A non-rise opens its own run and closes the one before, so it is counted
    in both. Levels rise strictly within a run, which bounds its length by
    the number of levels. Returns key, ``first_rise``, ``close_t`` and
    ``rows``: (t, value, rise) in order.
    """
    opens = F.array(F.col("run_no"))
    in_runs = F.when(F.col("rise"), opens).otherwise(F.array(F.col("run_no"), F.col("run_no") - 1))
    parts = runs.select(
        *key, F.explode(in_runs).alias("_run"), "run_no",
        F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], F.col(t).alias("t"), F.col(value).alias("value"), "rise").alias("_row"),
    )
    closes = F.col("_run") < F.col("run_no")
    own = F.when(~closes, F.col("_row"))
    found = parts.groupBy(*key, "_run").agg(
        F.min(F.when(~closes & F.col("_row.rise"), F.col("_row.t"))).alias("first_rise"),
        F.min(F.when(closes, F.col("_row.t"))).alias("close_t"), F.collect_list(own).alias("rows"),
    )
    lasting = F.col("close_t").isNull() | (F.col("close_t") > F.col("first_rise") + F.lit(duration))
    return found.where(F.col("first_rise").isNotNull() & lasting).withColumn("rows", F.sort_array("rows"))


def alert_once_per_run(
    runs: DataFrame, key: Sequence[str], order: Sequence[str], t: str, value: str, duration: int
) -> DataFrame:
    """One alert per run that no non-rise interrupts at or before first rise + duration.

    Returns key, ``alert_t`` (the deadline, in ``t`` units) and ``level``,
    the value of the key's last row at or before the deadline.
    """
    alerting = _lasting_runs(runs, key, order, t, value, duration).withColumn("alert_t", F.col("first_rise") + F.lit(duration))
    upto = F.filter("rows", lambda row: row["t"] <= F.col("alert_t"))
    return alerting.select(*key, "alert_t", F.element_at(upto, -1)["value"].alias("level"))


def rearming_alerts(
    runs: DataFrame, key: Sequence[str], order: Sequence[str], t: str, value: str, duration: int
) -> DataFrame:
    """Alerts of a re-arming rise timer, each run folded in arrival order.

    A rise with no pending deadline sets ``t + duration``; a row arriving
    after the deadline first fires it (and, being a rise, re-arms); the
    non-rise that closes the run cancels a deadline it does not pass. A
    deadline left at the end of the input fires. The level reported is the
    value of the last row at or before the deadline, which is always the
    row just before the alert fired.
    """
    kind = dict(runs.dtypes)[value]
    none = F.lit(None)

    def alert(state: Column) -> Column:
        return F.struct(state["deadline"].alias("alert_t"), state["level"].alias("level"))

    def state(deadline: Column, level: Column, alerts: Column) -> Column:
        return F.struct(deadline.cast("bigint").alias("deadline"), level.cast(kind).alias("level"), alerts.alias("alerts"))

    def step(before: Column, row: Column) -> Column:
        fires = before["deadline"] < row["t"]
        pending = F.when(~fires, before["deadline"])
        armed = F.when(row["rise"], F.coalesce(pending, row["t"] + F.lit(duration)))
        alerts = F.when(fires, F.array_append(before["alerts"], alert(before))).otherwise(before["alerts"])
        return state(armed, row["value"], alerts)

    def finish(last: Column) -> Column:
        left = last["deadline"].isNotNull() & (F.col("close_t").isNull() | (last["deadline"] < F.col("close_t")))
        return F.when(left, F.array_append(last["alerts"], alert(last))).otherwise(last["alerts"])

    start = state(none, none, F.array().cast(f"array<struct<alert_t: bigint, level: {kind}>>"))
    found = _lasting_runs(runs, key, order, t, value, duration)
    return found.select(*key, F.inline(F.aggregate("rows", start, step, finish)))


def failure_bursts(
    df: DataFrame, key: Sequence[str], order: Sequence[str], t: str, is_fail: Column, max_gap: int,
    min_len: int, target_rows: int | None = None,
) -> DataFrame:
    """Maximal runs of consecutive failures, each within ``max_gap`` of the previous.

    Any non-failure breaks a run. A failure opens a burst unless the key's
    previous row is a failure at most ``max_gap`` earlier; bursts are
    numbered in one ordered pass (:func:`segments_by_previous`). Returns
    key, ``first_time``, ``last_time`` and ``fails`` for runs of at least
    ``min_len`` failures.
    """
    marked = df.withColumn("_fail", is_fail)

    def opens(prev: Column, cur: Column) -> Column:
        return cur["_fail"] & (prev.isNull() | ~prev["_fail"] | (cur[t] - prev[t] > max_gap))

    numbered = segments_by_previous(marked, key, order, [t, "_fail"], opens, "_burst", target_rows)
    bursts = numbered.where(F.col("_fail")).groupBy(*key, "_burst").agg(
        F.min(t).alias("first_time"), F.max(t).alias("last_time"), F.count(F.lit(1)).alias("fails")
    )
    return bursts.where(F.col("fails") >= min_len).drop("_burst")
