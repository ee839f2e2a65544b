"""Signatures, pruned likeness and order of neighbours against plain versions."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventflow.llm.spotsigs import edited_fingerprints, jaccard, likeness, signatures, spot_signatures


def test_signatures_follow_anchors():
    import xxhash

    spots = {"the cat sat", "on mat ", "the mat ", "mat  "}
    assert set(spot_signatures("The cat sat on the mat.").tolist()) == {xxhash.xxh32_intdigest(s) for s in spots}
    assert len(spot_signatures("xyzzy plugh")) == 2 and not len(spot_signatures(" \n"))


@pytest.mark.parametrize("least", [0.0, 0.5, 0.8])
def test_pruned_likeness_equals_plain(least):
    rng = random.Random(1)
    for _ in range(400):
        whole = rng.sample(range(5000), rng.randint(0, 900))
        one, other = ({x for x in whole if rng.random() < rng.choice([0.5, 0.95, 1])} for _ in range(2))
        plain = len(one & other) / len(one | other) if one | other else 1.0
        found = jaccard(*(np.array(sorted(s), np.uint32) for s in (one, other)), least)
        assert found in ((plain,) if plain >= least else (plain, 0.0))


def test_documents_meet_their_followers(spark, tmp_path):
    rng = random.Random(4)
    words = ["the", "a", "of", *(f"w{i}é" for i in range(60))]
    rows = [(i * i, " ".join(rng.choices(words, k=rng.randint(0, 60))), "x") for i in range(150)]
    rows += [(None, "the end of it", None), (9, None, "x"), (16, rows[4][1], "x")]
    spark.createDataFrame(rows, "doc_id bigint, text string, _range string").write.parquet(f"{tmp_path}/documents.parquet")
    texts = sorted(((r[0], r[1] or "") for r in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    expected = []
    for (doc, text), (_, follower) in zip(texts, [*texts[1:], texts[0]]):
        half = len(text) // 2
        edited = text[: len(text) - half] + follower[:half]
        sets = [spot_signatures(t) for t in (text, edited, follower)]
        near = [jaccard(sets[0], s) for s in sets[1:]]
        expected.append((str(doc), len(text), hashlib.sha256(edited.encode()).hexdigest(), *near))
    found = edited_fingerprints(spark, str(tmp_path)).collect()
    assert sorted((str(r.doc_id), *r[1:3], r.near_edited, r.near_next) for r in found) == sorted(expected)
    assert all(r.near_edited == 1 for r in found if r.fingerprint == r.edited_fingerprint)


def test_column_functions(spark):
    frame = spark.createDataFrame([("the cat sat on the mat", "the cat sat on a mat"), (None, "the end"), ("a b", "a b")], "one string, other string")
    spots = frame.select(signatures(spark, F.col("one")).alias("one"), signatures(spark, F.col("other")).alias("other"))
    found = [r.near for r in spots.select(likeness(F.col("one"), F.col("other"), 0.1).alias("near")).collect()]
    assert 0.1 < found[0] < 1 and found[1:] == [0.0, 1.0]


@pytest.mark.parametrize("rows", [[], [(1, "the one and only text")]])
def test_few_rows(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert edited_fingerprints(spark, str(tmp_path)).count() == len(rows)
