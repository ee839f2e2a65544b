"""The bucketed prefix scan equals a one-row-at-a-time fold, whatever the bucketing.

Random keyed rows (with null values, repeated keys and a hot key) are
scanned with random bucket widths and partition counts, and every measure
kind is compared with a plain pandas fold in order.
"""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventflow.operators.scan import Measure, running

ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b"]),
        st.one_of(st.none(), st.integers(min_value=-50, max_value=50)),
    ),
    min_size=1,
    max_size=40,
)


def brute(rows):
    """Expected running values per row index, folding each key's rows in order."""
    state = {}
    out = []
    for key, v in rows:
        s = state.setdefault(key, {"sum": None, "max": None, "min": None, "first": None, "last": None})
        prev_last = s["last"]
        if v is not None:
            s["sum"] = v if s["sum"] is None else s["sum"] + v
            s["max"] = v if s["max"] is None else max(s["max"], v)
            s["min"] = v if s["min"] is None else min(s["min"], v)
            s["first"] = v if s["first"] is None else s["first"]
            s["last"] = v
        out.append((s["sum"], s["max"], s["min"], s["first"], s["last"], prev_last))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(min_value=1, max_value=15), parts=st.integers(min_value=1, max_value=5))
def test_scan_matches_fold(spark, rows, width, parts):
    pdf = pd.DataFrame(
        {"k": [r[0] for r in rows], "seq": list(range(len(rows))), "v": pd.array([r[1] for r in rows], dtype="Int64")}
    )
    df = spark.createDataFrame(pdf, "k string, seq long, v long").repartition(parts)
    v = F.col("v")
    measures = [
        Measure("s", "sum", v), Measure("mx", "max", v), Measure("mn", "min", v),
        Measure("f", "first", v), Measure("l", "last", v), Measure("p", "last", v, exclusive=True),
    ]
    out = running(df, ["k"], ["seq"], F.floor(F.col("seq") / width).cast("long"), measures)
    got = [tuple(r[c] for c in ("s", "mx", "mn", "f", "l", "p")) for r in out.orderBy("seq").collect()]
    assert got == brute(rows)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, width=st.integers(min_value=1, max_value=15))
def test_global_scan_matches_fold(spark, rows, width):
    pdf = pd.DataFrame({"seq": list(range(len(rows))), "v": pd.array([r[1] for r in rows], dtype="Int64")})
    df = spark.createDataFrame(pdf, "seq long, v long")
    out = running(df, [], ["seq"], F.floor(F.col("seq") / width).cast("long"),
                  [Measure("s", "sum", F.col("v")), Measure("m", "max", F.col("v"), exclusive=True)])
    got = [(r["s"], r["m"]) for r in out.orderBy("seq").collect()]
    expected, total, best = [], None, None
    for _, v in rows:
        prev_best = best
        if v is not None:
            total = v if total is None else total + v
            best = v if best is None else max(best, v)
        expected.append((total, prev_best))
    assert got == expected


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, target=st.integers(min_value=1, max_value=12))
def test_segments_match_fold(spark, rows, target):
    from eventflow.operators.running import segments_by_previous

    values = [0 if v is None else v for _, v in rows]
    pdf = pd.DataFrame({"k": [r[0] for r in rows], "seq": list(range(len(rows))), "v": values})
    df = spark.createDataFrame(pdf, "k string, seq long, v long")

    def opens(prev, cur):
        return prev.isNotNull() & (cur["v"] <= prev["v"])

    out = segments_by_previous(df, ["k"], ["seq"], ["v"], opens, "seg", target_rows=target)
    got = [(r["seg"], r["opened"]) for r in out.orderBy("seq").collect()]
    last, count, expected = {}, {}, []
    for (key, _), v in zip(rows, values):
        opened = key in last and v <= last[key]
        count[key] = count.get(key, 0) + int(opened)
        last[key] = v
        expected.append((count[key], opened))
    assert got == expected
