"""Live sessions of readings, each of which says itself how long it lasts.

State per sensor is its one open session. A reading that arrives before the
session's end joins it and may move the end; a timer at the end closes the
session without waiting for the sensor's next reading.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventflow.session import ship_package
from eventflow.sinks import files
from eventflow.sources.tables import stream_table
from eventflow.streaming.runner import run_available, stateful_session, timer_ms

SESSION = "id string, start_us bigint, end_us bigint, n bigint"


class GapSessions(StatefulProcessor):
    """Closed sessions of one sensor from readings that cover ``start_us`` to ``end_us`` each."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.session = handle.getValueState("session", "start_us bigint, end_us bigint, n bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        start, end, n = self.session.get() if self.session.exists() else (None, None, 0)
        if end is not None:
            self.handle.deleteTimer(timer_ms(end))
        closed = []
        batch = pd.concat(list(rows), ignore_index=True).sort_values("start_us")
        for begins, ends in zip(batch["start_us"].tolist(), batch["end_us"].tolist()):
            if end is not None and begins > end:
                closed.append((key[0], start, end, n))
                start, end, n = None, None, 0
            start, end, n = begins if start is None else start, ends if end is None else max(end, ends), n + 1
        self.session.update((start, end, n))
        self.handle.registerTimer(timer_ms(end))
        yield _sessions(closed)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.session.exists():
            session = self.session.get()
            if timer_ms(session[1]) <= expiredTimerInfo.getExpiryTimeInMs():
                self.session.clear()
                yield _sessions([(key[0], *session)])

    def close(self) -> None:
        pass


def _sessions(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["id", "start_us", "end_us", "n"])
    return found.astype({"start_us": "int64", "end_us": "int64", "n": "int64"})


def level_sessions(readings: DataFrame) -> DataFrame:
    """Closed sessions (SESSION) of a stream of readings that each last ``vc`` seconds from their arrival.

    Readings without a positive level are in no session, but move the clock.
    """
    start = F.unix_micros("arrival_ts")
    timed = readings.withWatermark("arrival_ts", "1 millisecond")
    # A condition on the time as well stays above the watermark, which so sees all readings.
    lasting = timed.where(F.when(F.col("arrival_ts").isNotNull(), F.col("vc") > 0))
    spans = lasting.select("id", "arrival_ts", start.alias("start_us"), (start + F.col("vc").cast("bigint") * 1_000_000).alias("end_us"))
    return spans.groupBy("id").transformWithStateInPandas(GapSessions(), SESSION, outputMode="append", timeMode="EventTime")


def run_level_sessions(spark: SparkSession, root: str, out: str, max_files_per_trigger: int | None = None) -> None:
    """Write every session that new readings or the clock have closed under ``out``."""
    session = stateful_session(spark)
    ship_package(spark)
    closed = level_sessions(stream_table(session, root, "sensor_readings", max_files_per_trigger))

    def write(batch: DataFrame, batch_id: int) -> None:
        files.write_batch(batch, f"{out}/rows", batch_id)

    run_available(closed.writeStream.foreachBatch(write), f"{out}/checkpoint")


def closed_sessions(spark: SparkSession, out: str) -> DataFrame:
    """The sessions written so far: id, session_start, session_end, n."""
    return files.read_batches(spark, f"{out}/rows", SESSION).select(
        "id", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"), "n"
    )
