"""Feed ingest jobs: typed rows and quarantined lines per topic of the raw feed.

The batch jobs parse each line once and write it into one table, divided
into typed rows and quarantined lines (:func:`ingest`), and return the typed
rows. The streaming form (reading the feed as a stream from its
earliest offsets and writing both tables with exactly-once batches) is
:func:`eventflow.streaming.ingest.run_feed_ingest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators import joins as J
from eventflow.session import fresh_path
from eventflow.sources import feed as FD
from eventflow.sources.tables import read_table


def _num(col: str, kind: str) -> str:
    t = "BIGINT" if kind == "long" else "INTEGER"
    return f"(regexp_full_match(p[{col}], '[+-]?[0-9]+') AND TRY_CAST(p[{col}] AS {t}) IS NOT NULL)"


def _feed_sql(fmt: FD.FeedFormat) -> str:
    n = len(fmt.fields)
    checks, values = [f"len(p) = {n}"], []
    for i, (name, rule) in enumerate(fmt.fields, start=1):
        if rule in ("long", "int"):
            checks.append(_num(str(i), rule))
            values.append(f"TRY_CAST(p[{i}] AS {'BIGINT' if rule == 'long' else 'INTEGER'}) AS {name}")
        elif rule == "text":
            checks.append(f"length(p[{i}]) > 0")
            values.append(f"p[{i}] AS {name}")
        else:
            values.append(f"NULLIF(p[{i}], '') AS {name}")
    return f"""
SELECT feed_partition, feed_offset, {', '.join(values)}
FROM (SELECT feed_partition, feed_offset, string_split(payload, ',') AS p FROM raw_lines WHERE topic = '{fmt.topic}')
WHERE {' AND '.join(checks)}
"""


def _typed(spark: SparkSession, root: str, fmt: FD.FeedFormat) -> DataFrame:
    rows, _ = FD.split_feed(read_table(spark, root, "raw_lines"), fmt)
    return rows


def _ingested(spark: SparkSession, root: str, fmt: FD.FeedFormat) -> DataFrame:
    """Write a topic's table to a fresh folder and return its typed rows."""
    return ingest(spark, root, fmt.topic, fresh_path(spark, f"{fmt.topic}-feed"))[0]


def quarantine(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """Malformed lines of one topic: feed_partition, feed_offset, payload."""
    _, bad = FD.split_feed(read_table(spark, root, "raw_lines"), FD.FORMATS[topic])
    return bad


SENSOR_FEED_INGEST_SQL = _feed_sql(FD.SENSOR)
ORDER_FEED_INGEST_SQL = _feed_sql(FD.ORDER)
RECEIPT_FEED_INGEST_SQL = _feed_sql(FD.RECEIPT)
ADCLICK_FEED_INGEST_SQL = _feed_sql(FD.ADCLICK)


FEED_SETTLEMENT_LEDGER_SQL = f"""
WITH o AS ({ORDER_FEED_INGEST_SQL}), c AS ({RECEIPT_FEED_INGEST_SQL}),
p AS (SELECT tx_id, arg_min(order_id, {{'t': event_time, 'o': order_id}}) AS order_id, min(event_time) AS pay_time
      FROM o WHERE tx_id IS NOT NULL GROUP BY tx_id),
r AS (SELECT tx_id, min(event_time) AS receipt_time,
             arg_min(pay_channel, {{'t': event_time, 'c': pay_channel}}) AS pay_channel FROM c GROUP BY tx_id)
SELECT tx_id, CASE WHEN receipt_time IS NULL THEN 'no_receipt' WHEN pay_time IS NULL THEN 'no_payment'
                   ELSE 'settled' END AS status, order_id, pay_time, receipt_time, pay_channel
FROM p FULL JOIN r USING (tx_id)
"""


def feed_settlement_ledger(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One line for every transaction in the raw feed: settled, no_receipt or no_payment.

    Writes two tables under ``out``: ``ledger`` (returned) and
    ``quarantine``, the malformed order and receipt lines with their topic.
    """
    out = out or fresh_path(spark, "settlement")
    orders, bad_orders = ingest(spark, root, "order", f"{out}/order-feed")
    receipts, bad_receipts = ingest(spark, root, "receipt", f"{out}/receipt-feed")
    lines = [bad.select(F.lit(topic).alias("topic"), "*") for topic, bad in (("order", bad_orders), ("receipt", bad_receipts))]
    lines[0].unionByName(lines[1]).write.mode("error").parquet(f"{out}/quarantine")
    both = J.chosen_payments(orders).join(J.chosen_receipts(receipts), "tx_id", "full_outer")
    status = (
        F.when(F.col("receipt_time").isNull(), "no_receipt").when(F.col("pay_time").isNull(), "no_payment")
        .otherwise("settled")
    )
    ledger = both.select("tx_id", status.alias("status"), "order_id", "pay_time", "receipt_time", "pay_channel")
    ledger.write.mode("error").parquet(f"{out}/ledger")
    return spark.read.parquet(f"{out}/ledger")


def sensor_feed(spark: SparkSession, root: str) -> DataFrame:
    """Typed sensor readings from the feed: feed_partition, feed_offset, id, ts, vc."""
    return _typed(spark, root, FD.SENSOR)


def order_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed order events from the feed (an empty tx_id becomes null)."""
    return _ingested(spark, root, FD.ORDER)


def receipt_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed bank receipts from the feed."""
    return _ingested(spark, root, FD.RECEIPT)


def adclick_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed ad clicks from the feed."""
    return _ingested(spark, root, FD.ADCLICK)


def ingest(spark: SparkSession, root: str, topic: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse one topic's lines into a new table under ``path``; returns (typed rows, quarantined lines).

    One pass over the feed writes both, in a folder each, so reading one
    leaves the other alone. Typed rows don't repeat their payload. An
    existing folder is never replaced (the write fails instead).
    """
    fmt = FD.FORMATS[topic]
    parsed = FD.parse(read_table(spark, root, "raw_lines"), fmt)
    kept = parsed.withColumn("payload", F.when(~F.col("_valid"), F.col("payload")))
    kept.write.mode("error").partitionBy("_valid").parquet(path)
    written = spark.read.schema(kept.schema).parquet(path)
    return FD.valid_rows(written, fmt), FD.quarantine_rows(written)
