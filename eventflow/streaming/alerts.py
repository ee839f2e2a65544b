"""Live alerts on rising and jumping levels, with the setting in force at each alert.

Two streams run side by side. The readings keep state per sensor (last
level, open run) and a timer for each open run, which is deleted if the run
ends early and fires by itself once the clock has passed it, without new
readings of its sensor. The control stream adds to a history of settings.
An alert is written once and looks its setting up in the history by its
time, so it doesn't matter which stream is ahead.

``arrival_ts`` is the clock of both streams.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventflow.operators.joins import config_of, latest_control
from eventflow.session import ship_package
from eventflow.sinks import files
from eventflow.sources.tables import SCHEMAS, stream_table
from eventflow.streaming.runner import run_available, stateful_session, timer_ms

ALERT = "kind string, id string, alert_us bigint, seq bigint, level int"
RUN = "level int, seq bigint, open boolean, deadline_us bigint"


class LevelAlerts(StatefulProcessor):
    """Jumps and lasting rises of one sensor.

    A run opens with a reading above the one before (a first reading counts)
    and ends with one that is not. It alerts once, ``duration_us`` after it
    opened, with the last reading up to then.
    """

    def __init__(self, jump: int, duration_us: int):
        self.jump = jump
        self.duration_us = duration_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", RUN)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        level, last, is_open, deadline = self.run.get() if self.run.exists() else (None, None, False, None)
        timer = deadline
        alerts = []
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["arrival_us", "seq"])
        for now, seq, vc in zip(batch["arrival_us"].tolist(), batch["seq"].tolist(), batch["vc"].tolist()):
            if deadline is not None and deadline < now:
                alerts.append(("rise", key[0], deadline, last, level))
                deadline = None
            if level is not None and abs(vc - level) > self.jump:
                alerts.append(("jump", key[0], now, seq, vc))
            if level is not None and vc <= level:
                is_open, deadline = False, None
            elif not is_open:
                is_open, deadline = True, now + self.duration_us
            level, last = vc, seq
        self.run.update((level, last, is_open, deadline))
        if timer != deadline:
            if timer is not None:
                self.handle.deleteTimer(timer_ms(timer))
            if deadline is not None:
                self.handle.registerTimer(timer_ms(deadline))
        yield _alerts(alerts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        level, last, is_open, deadline = self.run.get()
        if deadline is not None and timer_ms(deadline) <= expiredTimerInfo.getExpiryTimeInMs():
            self.run.update((level, last, is_open, None))
            yield _alerts([("rise", key[0], deadline, last, level)])

    def close(self) -> None:
        pass


def _alerts(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=[field.split(" ")[0] for field in ALERT.split(", ")])
    return found.astype({"alert_us": "int64", "seq": "int64", "level": "int32"})


def level_alerts(readings: DataFrame, jump: int = 10, duration_s: int = 5) -> DataFrame:
    """Alerts (ALERT) of a stream of readings; those without a level are left out.

    The clock runs a second behind the latest arrival, so that readings of
    the same moment may come in two batches.
    """
    timed = readings.where(F.col("vc").isNotNull()).select(
        "id", "seq", "vc", F.unix_micros("arrival_ts").alias("arrival_us"), "arrival_ts"
    ).withWatermark("arrival_ts", "1 second")
    return timed.groupBy("id").transformWithStateInPandas(
        LevelAlerts(jump, duration_s * 1_000_000), ALERT, outputMode="append", timeMode="EventTime"
    )


def _write_to(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(batch, path, batch_id)

    return write


def run_alerts(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Log alerts and settings of everything new in both streams under ``out``.

    Runs that are still open afterwards are noted with their deadlines; the
    next call goes on with them.
    """
    session = stateful_session(spark)
    ship_package(spark)
    settings = stream_table(session, root, "control_lines", max_files_per_trigger)
    run_available(settings.writeStream.foreachBatch(_write_to(f"{out}/settings")), f"{out}/settings-checkpoint")
    alerts = level_alerts(stream_table(session, root, "sensor_readings", max_files_per_trigger))
    run_available(alerts.writeStream.foreachBatch(_write_to(f"{out}/alerts")), f"{out}/alerts-checkpoint")
    runs = session.read.format("statestore").option("stateVarName", "run").load(f"{out}/alerts-checkpoint")
    waiting = runs.where("value.deadline_us is not null").select(
        F.lit("rise").alias("kind"), F.col("key.id").alias("id"), F.col("value.deadline_us").alias("alert_us"), "value.seq", "value.level"
    )
    # A row without a kind, so that a newer note without runs replaces an older one.
    mark = session.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in waiting.dtypes])
    files.write_batch(waiting.unionByName(mark), f"{out}/waiting", 0)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts with the configuration then in force: kind, seq, id, alert_ts, level, config.

    Runs that were open when the streams last stopped alert at their deadlines.
    """
    logged = [files.read_batches(spark, f"{out}/{part}", ALERT).drop("batch_id") for part in ("alerts", "waiting")]
    found = logged[0].unionByName(logged[1]).where("kind is not null").withColumn("arrival_ts", F.timestamp_micros("alert_us"))
    history = files.read_batches(spark, f"{out}/settings", SCHEMAS["control_lines"])
    tagged = latest_control(found, history, "arrival_ts", "setting", ["kind", "seq", "id", "arrival_ts", "level"])
    return tagged.select("kind", "seq", "id", F.col("arrival_ts").alias("alert_ts"), "level", config_of(F.col("setting")).alias("config"))
