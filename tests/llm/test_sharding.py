"""Shards against every way to cut a short list, and laws of the dealt rows."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm.sharding import cut_stretches, shard_rows, smallest_capacity


@pytest.mark.parametrize("seed", range(30))
def test_smallest_capacity_by_trying_all_cuts(seed):
    rng = random.Random(seed)
    sizes = np.array([rng.choice([0, 1, 5, rng.randint(0, 40)]) for _ in range(rng.randint(1, 9))])
    shards = rng.randint(1, 5)
    spots = range(len(sizes) + 1)
    ways = [[0, *c, len(sizes)] for c in combinations(sorted([*spots] * (shards - 1)), shards - 1)]
    best = min(max(sizes[a:b].sum() for a, b in zip(w, w[1:])) for w in ways)
    assert smallest_capacity(sizes, shards) == best
    ends = [0, *cut_stretches(sizes, shards), len(sizes)]
    assert len(ends) == shards + 1 and ends == sorted(ends)
    assert max(sizes[a:b].sum() for a, b in zip(ends, ends[1:])) == best


def test_rows_are_dealt_evenly_with_groups_together(spark):
    rows = [(i, f"text {i * i % 4001}", 50 + i % 90, "x") for i in range(6000)]
    rows += [(1, "text 1", 51, "x")] * 3 + [(None, None, None, None), (7, None, 4, None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, size int, shard string")
    found = shard_rows(frame, "size", F.col("text"), shards=7).collect()
    assert len(found) == len(rows)
    sizes, slots, homes = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in found:
        sizes[r.shard] += r["size"] or 0
        slots[r.shard].append(r.slot)
        homes[r.text].add(r.shard)
    assert max(sizes.values()) < 1.02 * min(sizes.values()) and len(sizes) == 7
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())


def test_no_rows(spark):
    assert shard_rows(spark.createDataFrame([], "doc_id int, text string, size int"), "size", F.col("text")).count() == 0
