"""Per-key running state on a stream, emitted for every reading.

Spark's streaming aggregations emit once per key per micro-batch; the
sensor jobs need a value for every reading (running sum, mean, maximum,
the maximum reading, the previous level, top three, count-window sums).
``applyInPandasWithState`` keeps that state per sensor between
micro-batches. Inside a batch, a sensor's rows arrive in chunks and in no
particular order, so they are concatenated and sorted by arrival
(arrival_ts, seq) before being folded. Rows with a null level pass no
state and emit nothing.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

RUNNING_SCHEMA = (
    "seq bigint, id string, ts bigint, vc int, n bigint, running_sum bigint, running_avg double, "
    "max_vc int, first_ts bigint, max_seq bigint, max_ts bigint, prev_vc int, top3 array<int>, "
    "last3_sum bigint, last5_sum bigint"
)
RUNNING_STATE = (
    "n bigint, total bigint, max_vc int, first_ts bigint, max_seq bigint, max_ts bigint, "
    "prev_vc int, t1 int, t2 int, t3 int, r1 int, r2 int, r3 int, r4 int"
)


def _fold_levels(key, batches, state):
    """Fold one sensor's rows of a micro-batch into its running state."""
    pdf = pd.concat(list(batches), ignore_index=True)
    pdf = pdf[pdf["vc"].notna()].sort_values(["arrival_ts", "seq"])
    if state.exists:
        n, total, max_vc, first_ts, max_seq, max_ts, prev, t1, t2, t3, r1, r2, r3, r4 = state.get
    else:
        n = total = 0
        max_vc = first_ts = max_seq = max_ts = prev = t1 = t2 = t3 = r1 = r2 = r3 = r4 = None
    top = [v for v in (t1, t2, t3) if v is not None]
    recent = [v for v in (r1, r2, r3, r4) if v is not None]
    out = []
    for seq, ts, vc in zip(pdf["seq"].tolist(), pdf["ts"].tolist(), pdf["vc"].tolist()):
        vc = int(vc)
        n += 1
        total += vc
        if first_ts is None:
            first_ts = int(ts)
        if max_vc is None or vc > max_vc:
            max_vc, max_seq, max_ts = vc, int(seq), int(ts)
        top = sorted(top + [vc], reverse=True)[:3]
        window = recent + [vc]
        out.append(
            (int(seq), key[0], int(ts), vc, n, total, total / n, max_vc, first_ts, max_seq, max_ts,
             prev, list(top), sum(window[-3:]), sum(window[-5:]))
        )
        recent = window[-4:]
        prev = vc
    padded_top = top + [None] * (3 - len(top))
    padded_recent = [None] * (4 - len(recent)) + recent
    state.update((n, total, max_vc, first_ts, max_seq, max_ts, prev, *padded_top, *padded_recent))
    columns = [c.split(" ")[0] for c in RUNNING_SCHEMA.split(", ")]
    result = pd.DataFrame(out, columns=columns)
    yield result.astype(
        {"seq": "int64", "ts": "int64", "vc": "int32", "n": "int64", "running_sum": "int64",
         "running_avg": "float64", "max_vc": "int32", "first_ts": "int64", "max_seq": "int64",
         "max_ts": "int64", "prev_vc": "Int32", "last3_sum": "int64", "last5_sum": "int64"}
    )


def running_levels(readings: DataFrame) -> DataFrame:
    """Every reading with its sensor's running values (see ``RUNNING_SCHEMA``).

    ``n`` numbers the sensor's readings, so count windows are
    ``n % 3 == 0`` (``last3_sum``) and ``n % 2 == 0`` (``last5_sum``);
    level jumps compare ``vc`` with ``prev_vc``.
    """
    return readings.groupBy("id").applyInPandasWithState(
        _fold_levels, RUNNING_SCHEMA, RUNNING_STATE, "append", GroupStateTimeout.NoTimeout
    )


def _first_of_pair(key, batches, state):
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["arrival_ts", "seq"])
    if state.exists or pdf.empty:
        yield pdf.iloc[0:0][["seq", "id", "ts", "vc"]].astype({"seq": "int64", "ts": "int64", "vc": "int32"})
        return
    state.update((True,))
    yield pdf.iloc[0:1][["seq", "id", "ts", "vc"]].astype({"seq": "int64", "ts": "int64", "vc": "int32"})


def first_per_level(readings: DataFrame) -> DataFrame:
    """The first-arrived reading of each (sensor, level); the memory of seen pairs never expires."""
    return readings.where(readings["vc"].isNotNull()).groupBy("id", "vc").applyInPandasWithState(
        _first_of_pair, "seq bigint, id string, ts bigint, vc int", "seen boolean", "append",
        GroupStateTimeout.NoTimeout,
    )


def late_routes(readings: DataFrame, size_ms: int, lateness_ms: int) -> DataFrame:
    """Tag readings ``main`` or ``late`` against the stream's watermark.

    Windowed aggregations silently drop expired rows; a stateful function
    without timeouts still receives them and can read the current
    watermark, so expired rows can be routed to a late output. ``readings``
    must carry a watermark (``withWatermark``).
    """
    size, lateness = size_ms, lateness_ms

    def route(key, batches, state):
        wm = state.getCurrentWatermarkMs()
        for pdf in batches:
            end = pdf["ts"] - pdf["ts"] % size + size
            late = (wm > 0) & (wm >= end + lateness - 1)
            out = pdf[["seq", "id", "ts", "vc"]].assign(route=late.map({True: "late", False: "main"}))
            yield out.astype({"seq": "int64", "ts": "int64", "vc": "Int32"})

    # A row's route depends on its time alone, so rows are dealt evenly, whatever their sensor.
    shares = readings.withColumn("share", F.pmod(F.xxhash64("seq"), F.lit(1024)))
    return shares.groupBy("share").applyInPandasWithState(
        route, "seq bigint, id string, ts bigint, vc int, route string", "unused int", "append",
        GroupStateTimeout.NoTimeout,
    )


def rising_alerts(readings: DataFrame, duration_s: int = 5, idle_timeout: bool = False) -> DataFrame:
    """Re-arming rise alerts on a stream, driven by each reading's arrival time.

    State per sensor: the last level, a pending deadline and the level at
    it. A reading arriving after the deadline fires it first. With
    ``idle_timeout`` (for long-running queries) a sensor that goes quiet
    fires its pending deadline when a processing-time timeout expires;
    without it a pending deadline waits for the sensor's next reading.
    """
    duration_us = duration_s * 1_000_000

    def step(key, batches, state):
        last, deadline, level = state.get if state.exists else (None, None, None)
        alerts = []
        if state.hasTimedOut:
            if deadline is not None:
                alerts.append((key[0], deadline, level))
            state.remove()
        else:
            pdf = pd.concat(list(batches), ignore_index=True)
            pdf = pdf[pdf["vc"].notna()].sort_values(["arrival_ts", "seq"])
            times = (pdf["arrival_ts"].astype("int64") // 1000).tolist()
            for t, v in zip(times, pdf["vc"].tolist()):
                v = int(v)
                if deadline is not None and deadline < t:
                    alerts.append((key[0], deadline, level))
                    deadline = None
                if last is None or v > last:
                    if deadline is None:
                        deadline = t + duration_us
                else:
                    deadline = None
                last, level = v, v
            state.update((last, deadline, level))
            if idle_timeout and deadline is not None:
                state.setTimeoutDuration(duration_s * 1000)
        out = pd.DataFrame(alerts, columns=["id", "alert_us", "level"])
        yield out.astype({"alert_us": "int64", "level": "Int32"})

    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle_timeout else GroupStateTimeout.NoTimeout
    return readings.groupBy("id").applyInPandasWithState(
        step, "id string, alert_us bigint, level int", "last int, deadline bigint, level int", "append",
        timeout,
    )
