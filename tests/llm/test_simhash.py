"""Near-copy groups against a comparison of every pair of fingerprints."""

import random
import re

import numpy as np
import xxhash

from eventflow.llm.components import connected_components
from eventflow.llm.simhash import near_links, simhash, simhash_groups


def least_reachable(nodes, linked):
    """Least node each node can reach, by plain search."""
    out = {}
    for start in sorted(nodes):
        if start in out:
            continue
        out[start] = start
        todo = [start]
        while todo:
            here = todo.pop()
            for there in nodes:
                if there not in out and linked(here, there):
                    out[there] = start
                    todo.append(there)
    return out


def test_fingerprint_bits_follow_most_shingles():
    text = "One two\tTHREE four\n\nfive ÉTÉ six six six six"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    values = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))
    assert simhash(text) == expected
    assert simhash("Two words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash(" \n") == simhash("") == 0


def test_links_connect_what_every_pair_connects(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(60):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.add(value)
            low = rng.choice([0, 21, 42, None])
            spots = range(64) if low is None else range(low, low + 21)
            for bit in rng.sample(spots, rng.randint(1, 5)):
                value ^= 1 << bit
    signed = {int(np.uint64(v).astype(np.int64)) for v in values}
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= 3
    links = near_links(spark.createDataFrame([(v,) for v in signed], "bits bigint"))
    assert all(near(r.a, r.b) for r in links.collect())
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in signed} == least_reachable(signed, near)


def test_components_of_a_long_path(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7), (None, 3), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b")
    assert {(r.node, r.component) for r in found.collect()} == {(i, 1) for i in range(1, 61)} | {(100, 100), (101, 100)}


def test_odd_rows(spark):
    rows = [(5, "a b c d e", 1), (3, "A b  c d\te", 2), (3, "A b  c d\te", 2), (9, None, 3), (None, "", 4), (8, "x y z", None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, bits int")
    found = sorted((r.doc_id or -1, r.component) for r in simhash_groups(frame).collect())
    assert found == [(-1, 9), (3, 3), (3, 3), (5, 3), (8, 8), (9, 9)]
    assert simhash_groups(frame.limit(0)).count() == 0
