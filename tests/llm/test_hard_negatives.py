"""Hard negatives against a loop over all pairs."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm import hard_negatives
from eventflow.llm.hard_negatives import LARGEST, Packed, mine_hard_negatives


def by_hand(rows, is_anchor, positives=5, negatives=10, band=(30, 90), scale=256.0):
    good = {}
    for i, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2])):
        if None not in vector and all(math.isfinite(x * scale) for x in vector):
            good.setdefault(i, ([math.floor(x * scale) for x in vector], label))
    out = []
    for a, (anchor, label) in good.items():
        if is_anchor(a):
            score = {i: max(-LARGEST, min(LARGEST, sum(x * y for x, y in zip(anchor, v)))) for i, (v, _) in good.items()}
            ranked = sorted(score, key=lambda i: (-score[i], i))
            for p in [i for i in ranked if i != a and good[i][1] == label][:positives]:
                fits = [i for i in ranked if good[i][1] != label and band[0] * score[p] <= 100 * score[i] <= band[1] * score[p]]
                out += [(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:negatives], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [1.0, 1000.0, 1e12])
def test_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 60)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    rng = random.Random(size)
    vector = lambda n=6: [rng.choice([-0.5, 0.25, 0.5, rng.uniform(-0.2, 1)]) * size for _ in range(n)]
    rows = [(i, vector(), rng.choice([1, 1, 2, 3])) for i in range(300)]
    rows += [(i, rows[0][1], 2) for i in range(300, 320)]
    rows += [
        (320, None, 1), (330, vector(), None), (340, [0.1, None], 1), (350, [math.nan, 1.0], 1), (360, [math.inf], 2), (370, [], 1),
        (380, vector(3), 2), (None, vector(), 1), rows[10], rows[20], (390, [0.0] * 6, 3),
    ]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = mine_hard_negatives(frame.withColumn("block", F.lit("x")), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == by_hand(rows, lambda i: i % 10 == 0)


def test_fields_hold_exact_scores():
    rng = np.random.default_rng(1)
    for bits in (1, 4, 8, 12, 20, 24, 25, 26, 30, 40):
        rows, anchors = (rng.integers(-(2**bits), 2**bits, (n, 9)) for n in (23, 5))
        exact = (anchors.astype(object) @ rows.astype(object).T).clip(-LARGEST, LARGEST)
        assert (Packed(rows.astype(float)).scores(anchors.astype(float)) == exact.astype(np.int64)).all()


def test_no_rows(spark):
    frame = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert mine_hard_negatives(frame, F.lit(True)).count() == 0
    assert mine_hard_negatives(spark.createDataFrame([(1, [1.0], 1)], frame.schema), F.lit(None).cast("boolean")).count() == 0
