"""Model losses against plain counting, and accuracy on held-out made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from eventflow.llm import lm_scores
from eventflow.llm.lm_scores import PRIOR, TOKENS, fit_models, pack_batches, score_texts, token_ids
from eventflow.llm.text import word_tokens


def made_up(rng, wanted):
    words = ["red", "green", "blue", "stone", "river", "cloud", "light", "dark"]
    order = words if wanted else words[::-1]
    at, out = rng.randrange(8), []
    for _ in range(rng.randint(20, 60)):
        at = (at + 1) % 8 if rng.random() < 0.7 else rng.randrange(8)
        out.append(order[at])
    return " ".join(out)


def test_losses_and_held_out_accuracy(spark):
    rng = random.Random(6)
    rows = [(i, made_up(rng, i % 3 == 0), i % 3 == 0) for i in range(300)] + [(900, None, True), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, scores boolean").repartition(3)
    frame = frame.withColumn("ids", token_ids(spark, F.col("text")))
    models = fit_models(frame.where("doc_id < 200 or doc_id >= 900"), F.col("scores"))

    tokens = word_tokens()
    ids = {i: np.frombuffer(tokens.ids(t or ""), "<u4").tolist() for i, t, _ in rows}
    single, pairs = [Counter(), Counter()], [Counter(), Counter()]
    for i, _, wanted in rows:
        if i < 200 and ids[i]:
            for model in (0, 1) if wanted else (1,):
                single[model].update([*ids[i], TOKENS - 1])
                pairs[model].update(zip([TOKENS - 1, *ids[i]], ids[i]))
    sizes = [sum(s.values()) for s in single]

    def loss(model, before, token):
        scale = min(1, sizes[0] / sizes[model])
        alone = (single[model][token] * scale + 1) / (sizes[model] * scale + TOKENS)
        return -math.log2((pairs[model][before, token] * scale + PRIOR * alone) / (single[model][before] * scale + PRIOR))

    found = {r.doc_id: r.scores for r in score_texts(frame, models, result="scores").collect()}
    for i in (3, 250, 299):
        expected = [np.mean([loss(m, a, b) for a, b in zip([TOKENS - 1, *ids[i]], ids[i])]) for m in (0, 1)]
        assert np.allclose([found[i].target_loss, found[i].background_loss], expected, rtol=1e-4)
    held_out = [(found[i].difference < 0) == wanted for i, _, wanted in rows if 200 <= i < 900]
    assert np.mean(held_out) > 0.95
    assert found[900] == found[901] == (0, 0.0, 0.0, 0.0) and len(found) == len(rows)


def test_rare_pairs_share_no_counts(spark):
    """Random token ids, nearly every pair of which occurs once: each pair has its own count, unseen ones have none."""
    rng = np.random.default_rng(3)
    texts = rng.integers(0, TOKENS - 1, (400, 1000))
    rows = [(i, t.astype("<u2").tobytes(), i % 2 == 0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id int, ids binary, good boolean")
    models = fit_models(frame.where("doc_id < 390"), F.col("good"))
    known = [t.tolist() for t in texts[:390]]
    single = Counter(x for t in known for x in [TOKENS - 1, *t])
    pairs = Counter(p for t in known for p in zip([TOKENS - 1, *t], t))
    size = single.total()
    half = Counter(x for t in known[::2] for x in [TOKENS - 1, *t]).total() / size
    found = {r.doc_id: r.scores.background_loss for r in score_texts(frame, models).where("doc_id >= 380").collect()}
    for i in range(380, 400):
        t = texts[i].tolist()
        losses = [
            -math.log2((pairs[a, b] * half + PRIOR * (single[b] * half + 1) / (size * half + TOKENS)) / (single[a] * half + PRIOR))
            for a, b in zip([TOKENS - 1, *t], t)
        ]
        assert math.isclose(found[i], np.mean(losses), rel_tol=1e-5)


def test_no_rows(spark):
    empty = spark.createDataFrame([], "ids binary, good boolean")
    assert score_texts(empty, fit_models(empty, F.col("good"))).count() == 0


def test_packed_texts_give_the_same_models(spark):
    rng = np.random.default_rng(4)
    rows = [(rng.integers(0, 50, n).astype("<u2").tobytes(), good) for n, good in ((30, True), (0, True), (200, None), (90, False))]
    frame = spark.createDataFrame([*rows, (None, True)], "tokens binary, good boolean")
    plain = fit_models(frame, F.col("good"), "tokens")
    packed = fit_models(pack_batches(frame, "tokens"), "good", "tokens", packed=True)
    assert sorted(packed.pairs.collect()) == sorted(plain.pairs.collect())
    assert packed.single.sum() > 0 and (packed.single == plain.single).all()


def test_a_task_needs_one_python_worker(spark, small, monkeypatch):
    """Workers that have tokenised keep their words, so more of them than tasks fill an executor's memory."""
    plans = []

    def materialize(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df.checkpoint()

    monkeypatch.setattr(lm_scores, "materialize", materialize)
    lm_scores.quality_likeness(spark, small)
    assert [plan.count("MapInArrow") for plan in plans] == [1, 1]
