"""Tables stored by transaction match without a shuffle, with the same rows as the plain tables."""

import io
import tempfile
from contextlib import redirect_stdout

import pytest

from eventflow.operators import joins as J
from eventflow.plans import payments
from eventflow.sinks.buckets import read_buckets
from tests.conftest import data_root
from tests.oracle import assert_same


def plan_of(df):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_stored_tables_match_without_an_exchange(spark, name):
    out = tempfile.mkdtemp(prefix="buckets-") + "/o'ne"
    first = payments.store_by_transaction(spark, data_root(name), out, 5)
    again = [read_buckets(spark, f"{out}/{t}", "tx_id", 5) for t in ("payments", "receipts")]
    for paid, received in (first, again):
        matched = J.reconcile(paid.hint("merge"), received.hint("merge"))
        assert_same(matched, payments.ORDER_RECEIPT_RECONCILE_SQL, data_root(name))
        joined = paid.hint("merge").join(received.hint("merge"), "tx_id")
        assert "Exchange" not in plan_of(joined) and "SortMergeJoin" in plan_of(joined)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "Exchange" not in plan_of(J.reconcile(*again))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["odd", "sf0.001", "sf0.01"])
def test_order_to_cash(spark, name):
    assert assert_same(payments.order_to_cash_daily(spark, data_root(name)), payments.ORDER_TO_CASH_DAILY_SQL, data_root(name)) > 0
