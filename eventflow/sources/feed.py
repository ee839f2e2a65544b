"""Parsing the raw message feed into typed rows, with a quarantine for bad lines.

A feed message is (topic, feed_partition, feed_offset, arrival_ts, payload);
the payload is a comma-separated record without header or quoting. Each
topic has a fixed field list; a line is valid only when it has exactly that
many fields and every field passes its rule:

* ``long`` / ``int``: an optional sign then decimal digits only, fitting the type;
* ``text``: non-empty, kept as is (no trimming);
* ``optional``: any text, an empty field becomes null.

Parsing is built from ``split``, ``rlike`` and ``try_cast`` column
expressions, so it runs inside the scan's generated code; a malformed line
never raises, it lands in the quarantine with its feed position.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^[+-]?[0-9]+\z"


@dataclass(frozen=True)
class FeedFormat:
    topic: str
    fields: tuple[tuple[str, str], ...]


# Field lists of the four topics, in payload order: (name, rule).
SENSOR = FeedFormat("sensor", (("id", "text"), ("ts", "long"), ("vc", "int")))
ORDER = FeedFormat(
    "order", (("order_id", "long"), ("event_type", "text"), ("tx_id", "optional"), ("event_time", "long"))
)
RECEIPT = FeedFormat("receipt", (("tx_id", "text"), ("pay_channel", "text"), ("event_time", "long")))
ADCLICK = FeedFormat(
    "adclick",
    (("user_id", "long"), ("ad_id", "long"), ("province", "text"), ("city", "text"), ("ts", "long")),
)
FORMATS = {f.topic: f for f in (SENSOR, ORDER, RECEIPT, ADCLICK)}


def _field(parts: Column, i: int, rule: str) -> tuple[Column, Column]:
    """(value, ok) for the i-th field under ``rule``."""
    raw = F.get(parts, i)
    if rule in ("long", "int"):
        spark_type = "bigint" if rule == "long" else "int"
        value = raw.try_cast(spark_type)
        ok = raw.rlike(NUMBER) & value.isNotNull()
        return value, ok
    if rule == "text":
        return raw, raw.isNotNull() & (F.length(raw) > 0)
    return F.when(raw != F.lit(""), raw), raw.isNotNull()


def parse(feed: DataFrame, fmt: FeedFormat) -> DataFrame:
    """Add ``_valid`` and the typed fields to the feed rows of one topic."""
    rows = feed.where(F.col("topic") == F.lit(fmt.topic))
    parts = F.split(F.col("payload"), ",", -1)
    values, checks = [], [F.size(parts) == F.lit(len(fmt.fields))]
    for i, (name, rule) in enumerate(fmt.fields):
        value, ok = _field(parts, i, rule)
        values.append(F.when(F.size(parts) == F.lit(len(fmt.fields)), value).alias(name))
        checks.append(F.coalesce(ok, F.lit(False)))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return rows.select("feed_partition", "feed_offset", "payload", *values, valid.alias("_valid"))


def valid_rows(parsed: DataFrame, fmt: FeedFormat) -> DataFrame:
    return parsed.where(F.col("_valid")).select(
        "feed_partition", "feed_offset", *[name for name, _ in fmt.fields]
    )


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_valid")).select("feed_partition", "feed_offset", "payload")


def split_feed(feed: DataFrame, fmt: FeedFormat) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantined lines) of one topic; each message lands in exactly one."""
    parsed = parse(feed, fmt)
    return valid_rows(parsed, fmt), quarantine_rows(parsed)
