"""The trie of made-up conversations against one built from dictionaries."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventflow.llm import prefix_trie as trie
from eventflow.llm.prefix_trie import prefix_trie


def by_hand(conversations):
    """``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = {}
    for path in sorted(members, key=len, reverse=True):
        below = [out[p] for p in out if len(p) == len(path) + 1 and p[:-1] == path]
        own = (len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        out[path] = (
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(below),
            sum(b[5] for b in below) or 1, own + sum(b[6] for b in below), sha256(ends.encode()).hexdigest(),
        )
    return sorted(out.values(), key=lambda r: (r[1], r[0]))


def found_in(spark, conversations):
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    return sorted(map(tuple, prefix_trie(turns, ids).collect()), key=lambda r: (r[1], r[0]))


@pytest.mark.parametrize("seed, cells, columns", [(0, 2_000_000, 64), (1, 12, 2), (2, 1, 1), (3, 40, 3)])
def test_random_conversations(spark, monkeypatch, seed, cells, columns):
    rng = random.Random(seed)
    conversations = {}
    for c in rng.sample(range(1000), 150):
        n = rng.choice([0, 1, 2, 3, 5, 9])
        conversations[c] = [(rng.choice("ua"), rng.choice(["", "a", "éé"])) for _ in range(n)]
    copies = [("u", "same"), ("a", "same")]
    conversations |= {c: copies for c in range(2000, 2060)} | {3000: copies * 20}
    monkeypatch.setattr(trie, "CELLS", cells)
    monkeypatch.setattr(trie, "COLUMNS", columns)
    assert found_in(spark, conversations) == by_hand(conversations)


def test_odd_rows(spark):
    rows = [
        (1, None, "u", "first"), (1, 0, "u", None), (1, 3, None, "x"), (2, 0, "u", "first"), (2, 1, "u", ""), (2, 2, "", "x"),
        (None, 0, "u", "x"), (3, 0, "u", "twice"), (3, 0, "u", "twice"),
    ]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string").withColumn("key", F.lit(1))
    found = sorted(map(tuple, prefix_trie(turns).collect()), key=lambda r: (r[1], r[0]))
    same = [("u", "first"), ("u", ""), ("", "x")]
    assert found == by_hand({1: same, 2: same, 3: [("u", "twice")] * 2})
    assert prefix_trie(turns.limit(0)).count() == 0
