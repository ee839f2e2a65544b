"""Epoch arithmetic: bucket starts, timestamps and days, free of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(value: Column | str, size: int) -> Column:
    """Largest multiple of ``size`` not above ``value`` (works for negatives)."""
    value = _col(value)
    return value - F.pmod(value, F.lit(size))


def ms_to_ts(ms: Column | str) -> Column:
    return F.timestamp_millis(_col(ms))


def s_to_ts(seconds: Column | str) -> Column:
    return F.timestamp_seconds(_col(seconds))


def micros(ts: Column | str) -> Column:
    """Epoch microseconds of a timestamp column."""
    return F.unix_micros(_col(ts))


def utc_day_of_seconds(seconds: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds value, whatever the session zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def hour_window_of_seconds(seconds: Column | str) -> tuple[Column, Column]:
    """(start, end) timestamps of the UTC hour holding an epoch-seconds value."""
    start = floor_to(_col(seconds), 3600)
    return F.timestamp_seconds(start), F.timestamp_seconds(start + F.lit(3600))


def hour_window_of_ms(ms: Column | str) -> tuple[Column, Column]:
    start = floor_to(_col(ms), HOUR_MS)
    return F.timestamp_millis(start), F.timestamp_millis(start + F.lit(HOUR_MS))
