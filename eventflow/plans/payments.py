"""Order payment and bank receipt jobs: reconciliation, unmatched ids, timeouts.

Payments are ``order_events`` rows with a non-empty ``tx_id`` (any event
type); receipts are all ``receipts`` rows. Per tx_id and side the earliest
row is used (ties: smallest order_id, or smallest pay_channel), so repeated
rows and arrival order change nothing. Times are epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import utc_day_of_seconds
from eventflow.operators import joins as J
from eventflow.session import fresh_path
from eventflow.sinks.buckets import write_buckets
from eventflow.sources.tables import read_table

_CHOSEN = """
p AS (SELECT tx_id, arg_min(order_id, {'t': event_time, 'o': order_id}) AS order_id, min(event_time) AS pay_time
      FROM order_events WHERE tx_id IS NOT NULL AND tx_id <> '' GROUP BY tx_id),
r AS (SELECT tx_id, min(event_time) AS receipt_time,
             arg_min(pay_channel, {'t': event_time, 'c': pay_channel}) AS pay_channel
      FROM receipts GROUP BY tx_id)
"""

ORDER_RECEIPT_RECONCILE_SQL = f"""
WITH {_CHOSEN}
SELECT p.tx_id, p.order_id, p.pay_time, r.receipt_time, r.pay_channel FROM p JOIN r ON p.tx_id = r.tx_id
"""


def order_receipt_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Transactions both paid and received: tx_id, order_id, pay_time, receipt_time, pay_channel."""
    return J.reconcile(read_table(spark, root, "order_events"), read_table(spark, root, "receipts"))


RECONCILE_UNMATCHED_SQL = f"""
WITH {_CHOSEN}
SELECT p.tx_id, 'payment' AS side, p.pay_time AS first_time, p.order_id FROM p
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.tx_id = p.tx_id)
UNION ALL
SELECT r.tx_id, 'receipt', r.receipt_time, CAST(NULL AS BIGINT) FROM r
WHERE NOT EXISTS (SELECT 1 FROM p WHERE r.tx_id = p.tx_id)
"""


def reconcile_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Transactions paid but never received, or received but never paid."""
    return J.unmatched(read_table(spark, root, "order_events"), read_table(spark, root, "receipts"))


RECONCILE_TIME_BOUNDED_SQL = f"""
WITH {_CHOSEN}
SELECT p.tx_id, p.order_id, p.pay_time, r.receipt_time, r.pay_channel FROM p JOIN r ON p.tx_id = r.tx_id
WHERE abs(r.receipt_time - p.pay_time) <= 900
"""


def reconcile_time_bounded(spark: SparkSession, root: str, bound_s: int = 900) -> DataFrame:
    """Matches whose receipt lies within 15 minutes before or after the payment."""
    return J.reconcile(
        read_table(spark, root, "order_events"), read_table(spark, root, "receipts"), bound=bound_s
    )


UNPAID_ORDER_TIMEOUTS_SQL = """
SELECT order_id, create_time, pay_time FROM (
  SELECT order_id, min(CASE WHEN event_type = 'create' THEN event_time END) AS create_time,
         min(CASE WHEN lower(event_type) = 'pay' THEN event_time END) AS pay_time
  FROM order_events GROUP BY order_id)
WHERE create_time IS NOT NULL AND (pay_time IS NULL OR pay_time - create_time > 900)
"""


def unpaid_order_timeouts(spark: SparkSession, root: str, timeout_s: int = 900) -> DataFrame:
    """Created orders not paid within 15 minutes of creation (or never paid)."""
    events = read_table(spark, root, "order_events")
    per_order = events.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == F.lit("create"), F.col("event_time"))).alias("create_time"),
        F.min(F.when(F.lower(F.col("event_type")) == F.lit("pay"), F.col("event_time"))).alias("pay_time"),
    )
    return per_order.where(
        F.col("create_time").isNotNull()
        & (F.col("pay_time").isNull() | (F.col("pay_time") - F.col("create_time") > timeout_s))
    )


CONTROL_CONFIG_ENRICHMENT_SQL = """
WITH m AS (
  SELECT arrival_ts, 1 AS rk, seq, NULL AS setting, seq AS rseq, id FROM sensor_readings
  UNION ALL
  SELECT arrival_ts, 0, seq, setting, NULL, NULL FROM control_lines),
l AS (SELECT *, last_value(setting IGNORE NULLS) OVER (ORDER BY arrival_ts, rk, seq
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur FROM m)
SELECT rseq AS seq, id, CASE WHEN cur = '1' THEN 'config 1' WHEN cur = '0' THEN 'config 0' ELSE 'other' END AS config
FROM l WHERE rk = 1
"""


def control_config_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Every reading tagged with the configuration chosen by the latest control line before it."""
    data = read_table(spark, root, "sensor_readings").select("seq", "id", "arrival_ts")
    control = read_table(spark, root, "control_lines")
    tagged = J.latest_control(data, control, "arrival_ts", "setting", ["seq", "id"])
    return tagged.select("seq", "id", J.config_of(F.col("setting")).alias("config"))


RECEIPT_DELAY_BY_CHANNEL_SQL = f"""
WITH {_CHOSEN},
m AS (SELECT r.pay_channel, r.receipt_time - p.pay_time AS delay FROM p JOIN r ON p.tx_id = r.tx_id)
SELECT pay_channel, CAST(count(*) AS BIGINT) AS matched, min(delay) AS min_delay_s, max(delay) AS max_delay_s,
       avg(delay) AS avg_delay_s, CAST(sum(CASE WHEN delay < 0 THEN 1 ELSE 0 END) AS BIGINT) AS receipts_first,
       CAST(sum(CASE WHEN abs(delay) > 900 THEN 1 ELSE 0 END) AS BIGINT) AS beyond_15_min
FROM m GROUP BY pay_channel
"""


def receipt_delay_by_channel(spark: SparkSession, root: str, bound_s: int = 900) -> DataFrame:
    """Settlement delay per payment channel over matched transactions.

    For every channel: matched transactions, the smallest, largest and mean
    receipt-minus-payment delay in seconds, how many receipts came before
    their payment, and how many fell outside the 15-minute matching bound
    (the ones a time-bounded matcher would miss).
    """
    matched = order_receipt_reconcile(spark, root)
    delay = F.col("receipt_time") - F.col("pay_time")
    return matched.groupBy("pay_channel").agg(
        F.count(F.lit(1)).alias("matched"),
        F.min(delay).alias("min_delay_s"),
        F.max(delay).alias("max_delay_s"),
        F.avg(delay).alias("avg_delay_s"),
        F.count_if(delay < 0).alias("receipts_first"),
        F.count_if(F.abs(delay) > bound_s).alias("beyond_15_min"),
    )


def store_by_transaction(spark: SparkSession, root: str, out: str, buckets: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Store payments and receipts under ``out``, both in buckets of tx_id, and return the two tables.

    Every later match by transaction (:func:`eventflow.operators.joins.reconcile`
    and others) reads them without a shuffle. ``buckets`` defaults to the
    session's number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    paid = J.payments(read_table(spark, root, "order_events")).select("tx_id", "order_id", "event_time")
    received = read_table(spark, root, "receipts")
    return write_buckets(paid, f"{out}/payments", "tx_id", buckets), write_buckets(received, f"{out}/receipts", "tx_id", buckets)


ORDER_TO_CASH_DAILY_SQL = """
WITH o AS (SELECT order_id, min(event_time) FILTER (WHERE event_type = 'create') AS created,
                  max(CASE WHEN tx_id <> '' THEN 1 ELSE 0 END) AS paid,
                  max(CASE WHEN tx_id <> '' AND tx_id IN (SELECT tx_id FROM receipts) THEN 1 ELSE 0 END) AS settled
           FROM order_events GROUP BY order_id)
SELECT CAST(make_timestamp((created // 86400) * 86400000000) AS DATE) AS day, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(paid) AS BIGINT) AS paid, CAST(sum(settled) AS BIGINT) AS settled
FROM o WHERE created IS NOT NULL GROUP BY 1
"""


def order_to_cash_daily(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per day of creation: orders, those with a payment, and those with a payment that the bank received."""
    paid, received = store_by_transaction(spark, root, out or fresh_path(spark, "by-transaction"))
    settled = paid.hint("merge").join(received.hint("merge"), "tx_id", "left_semi")

    def fact(rows: DataFrame, created=None, is_paid: bool = False, is_settled: bool = False) -> DataFrame:
        time = F.lit(None).cast("bigint") if created is None else F.col(created)
        return rows.select("order_id", time.alias("created"), F.lit(is_paid).alias("paid"), F.lit(is_settled).alias("settled"))

    created = read_table(spark, root, "order_events").where(F.col("event_type") == F.lit("create"))
    facts = fact(created, "event_time").unionByName(fact(paid, is_paid=True)).unionByName(fact(settled, is_settled=True))
    orders = facts.groupBy("order_id").agg(F.min("created").alias("created"), *[F.max(c).alias(c) for c in ("paid", "settled")])
    return orders.where("created is not null").groupBy(utc_day_of_seconds("created").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("paid").alias("paid"), F.count_if("settled").alias("settled")
    )
