"""Reports from stored summaries lie within their stated error of exact results."""

import numpy as np
import pandas as pd
import pytest

from eventflow.plans import summaries
from eventflow.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import duck

SIZES = ["odd", "sf0.01"]


@pytest.mark.parametrize("name", SIZES)
def test_level_quantiles(spark, name):
    found = summaries.level_quantiles_daily(spark, data_root(name)).toPandas()
    rows = duck(data_root(name)).execute("SELECT id, ts // 86400000 AS day, vc FROM sensor_readings WHERE vc IS NOT NULL").df()
    groups = {(i, d): np.sort(g.vc) for (i, d), g in rows.groupby(["id", "day"])} | {(None, d): np.sort(g.vc) for d, g in rows.groupby("day")}
    assert len(found) == len(groups)
    for r in found.itertuples():
        levels = groups[None if pd.isna(r.id) else r.id, (r.day - pd.Timestamp("1970-01-01").date()).days]
        assert r.n == len(levels) and r.p50 <= r.p90 <= r.p99
        for q, level in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            below, upto = np.searchsorted(levels, level, "left"), np.searchsorted(levels, level, "right")
            assert upto > below and upto >= (q - 0.02) * r.n and below <= (q + 0.02) * r.n


@pytest.mark.parametrize("name", SIZES)
def test_returning_visitors(spark, name):
    exact = duck(data_root(name)).execute("""
        WITH v AS (SELECT DISTINCT ts // 86400 AS d, user_id FROM behavior_log WHERE behavior = 'pv'),
        n AS (SELECT d, count(*) AS visitors FROM v GROUP BY d)
        SELECT a.d, b.d, a.visitors, (SELECT count(*) FROM v x JOIN v y USING (user_id) WHERE x.d = a.d AND y.d = b.d)
        FROM n a JOIN n b ON b.d BETWEEN a.d + 1 AND a.d + 7""").fetchall()
    day = lambda d: (d - pd.Timestamp("1970-01-01").date()).days
    found = {(day(r[0]), day(r[1])): r[2:] for r in summaries.returning_visitors(spark, data_root(name)).collect()}
    assert len(found) == len(exact) > 0
    for first, later, visitors, returned in exact:
        assert found[first, later] == (pytest.approx(visitors, rel=0.05), pytest.approx(returned, rel=0.05))


@pytest.mark.parametrize("name, tracked", [("odd", 20_000), ("sf0.01", 20_000), ("sf0.01", 2_000)])
def test_top_items(spark, monkeypatch, name, tracked):
    """Also with so small a summary that it must forget items."""
    monkeypatch.setattr(summaries, "ITEMS_TRACKED", tracked)
    share = 0.0005 if tracked == 20_000 else 3.5 / 4096
    rows = duck(data_root(name)).execute(
        "SELECT ts // 86400 AS day, item_id FROM behavior_log WHERE behavior = 'pv' AND item_id IS NOT NULL"
    ).df()
    views = {d: g.item_id.value_counts() for d, g in rows.groupby("day")} | {None: rows.item_id.value_counts()}
    found = summaries.top_items_by_period(spark, data_root(name)).toPandas()
    assert found.day.nunique() + 1 == len(views)
    for day, top in found.groupby("day", dropna=False):
        exact = views[None if pd.isna(day) else (day - pd.Timestamp("1970-01-01").date()).days]
        error = share * exact.sum()
        top = top.sort_values("item_rank")
        assert top.item_rank.tolist() == list(range(1, min(10, len(exact)) + 1)) and top.item_id.is_unique
        assert sorted(zip(-top.views, top.item_id)) == list(zip(-top.views, top.item_id))
        assert (abs(exact[top.item_id].to_numpy() - top.views.to_numpy()) <= error).all()
        tenth = exact.nlargest(10).min()
        assert set(exact[exact > tenth + 2 * error].index) <= set(top.item_id) <= set(exact[exact >= tenth - 2 * error].index)


def test_no_rows(spark):
    log, readings = (read_table(spark, data_root("odd"), t).limit(0) for t in ("behavior_log", "sensor_readings"))
    assert summaries.most_viewed(summaries.hourly_items(log), 10).count() == 0
    assert summaries.returned_within(summaries.daily_visitors(log), 7).count() == 0
    assert summaries.daily_quantiles(summaries.hourly_levels(readings)).count() == 0
