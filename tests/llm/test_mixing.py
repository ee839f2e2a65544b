"""Mixing against targets found by repeated sharing, and laws of the schedule."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventflow.llm.mixing import mix_sources, schedule


def targets_by_hand(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, active = {s: 0.0 for s in names}, share * sum(sizes.values()), set(names)
    while left > 1e-6 and active:
        total = sum(weight[s] for s in active)
        for s in active:
            target[s] += left * weight[s] / total
        left = sum(max(target[s] - most * sizes[s], 0) for s in names)
        for s in names:
            target[s] = min(target[s], most * sizes[s])
        active = {s for s in names if target[s] < most * sizes[s] - 1e-9}
    return target


@pytest.mark.parametrize("block", [7, 5000])
def test_words_taken_meet_targets(spark, block):
    rows = [(i, ["b", "a", None, "é", "c", "b"][i % 6] if i % 3 else "b", i % 41, "x") for i in range(900)]
    rows += [(5, "a", 9, "x")] * 3 + [(None, "a", 30, "x"), (7000, "tiny", 1, None), (7001, "none", 0, "x"), (7002, "a", 0, "x")]
    frame = spark.createDataFrame(rows, "doc_id int, source string, size int, target string")
    found = mix_sources(frame, block=block).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter(r[:3] for r in rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.mix.taken
        assert 0 <= r.mix.taken <= 2 * r.size and r.mix.times <= 2
    expected = targets_by_hand(sizes)
    for r in found:
        assert r.mix.source_size == sizes[r.source] and r.mix.target == pytest.approx(expected[r.source])
    assert all(abs(taken[s] - expected[s]) <= 1 for s in sizes)
    again = mix_sources(frame.repartition(3), block=block).collect()
    assert Counter((r.doc_id, r.size, r.mix) for r in again) == Counter((r.doc_id, r.size, r.mix) for r in found)


def test_every_stretch_of_the_schedule_has_the_mix(spark):
    shares = {"a": (0.0, 0.5), "b": (0.5, 0.8), "c": (0.8, 1.0)}
    targets = spark.createDataFrame([((s,), *span) for s, span in shares.items()], "_source struct<source: string>, low double, high double")
    slots = schedule(targets, 3000).withColumn("part", F.floor(F.col("slot") / 300)).where("part >= 0")
    for r in slots.groupBy("part", "_source").count().collect():
        low, high = shares[r._source.source]
        assert abs(r["count"] - 300 * (high - low)) <= 5
    assert slots.select("_source", "rank").distinct().count() == slots.count()


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id int, source string, size int")).count() == 0
