"""Repeated passages against a dictionary of every passage."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventflow.llm import repeats
from eventflow.llm.repeats import WIDTH, remove_repeats, without_repeats


def kept_by_hand(texts):
    data = [(t or "").encode() for t in texts]
    often = Counter(d[i : i + WIDTH] for d in data for i in range(len(d) - WIDTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - WIDTH + 1):
            if often[d[i : i + WIDTH]] > 1:
                gone[i : i + WIDTH] = b"\1" * WIDTH
        out.append((bytes(b for b, g in zip(d, gone) if not g), "".join(map(str, gone)).count("01") + (gone[:1] == b"\1")))
    return out


def made_up_texts():
    """Random texts with shared passages around the least width, copies, periods and odd rows."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passages = [prose(60)[:n] for n in (150, 199, 200, 201, 230, 260)]
    texts = [prose(rng.randint(5, 90)) + p + prose(rng.randint(0, 90)) for p in passages for _ in range(3)]
    texts += [texts[0], texts[0], "ab" * 180, "x" * 201, "y" * 200, None, "", "z", prose(400)]
    near = prose(300)
    texts += [near[:i] + "#" + near[i + 1 :] for i in range(0, 1200, 90)]
    return texts


def test_kept_bytes_and_spans(spark, monkeypatch):
    texts = made_up_texts()
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id int, text string, rows string")
    found = remove_repeats(frame.repartition(5)).orderBy("doc_id").collect()
    assert [(bytes(r.repeats.kept), len(r.repeats.spans)) for r in found] == kept_by_hand(texts)
    assert [r.text for r in found] == texts


def test_long_texts_are_cut_into_steps(monkeypatch):
    monkeypatch.setattr(repeats, "STEP", 300)
    texts = [t or "" for t in made_up_texts()]
    data = [t.encode() for t in texts]
    joined, ends = np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(d) for d in data])
    gone = repeats.Refinement(joined, ends, [None, None, None], 1).covered()
    kept = [joined[a:b][~gone[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
    assert kept == [k for k, _ in kept_by_hand(texts)]


@pytest.mark.parametrize("seed", range(25))
def test_batches_agree_with_one_look_at_all(seed):
    """The refinement of many small batches, with answers exchanged here instead of by Spark."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abc") for _ in range(rng.randint(1, 6))).encode()
    base = [b" ".join(word() for _ in range(rng.randint(40, 150))) for _ in range(3)] + [rng.choice([b"ab", b"q", b"xyz"]) * 150]
    texts = []
    for _ in range(40):
        text = bytearray(b"".join(rng.choice(base)[rng.randint(0, 90) :][: rng.randint(150, 500)] for _ in range(rng.randint(1, 3))))
        for _ in range(rng.choice([0, 0, 1, 3])):
            text[rng.randrange(len(text))] = rng.choice(b"abc #")
        texts.append(bytes(text))
    batches, answers, slots = [texts[i::9] for i in range(9)], [[] for _ in range(9)], 3
    joined = [(np.frombuffer(b"".join(b), np.uint8), np.cumsum([len(t) for t in b])) for b in batches]
    for _ in range(3):
        sent = []
        for i, batch in enumerate(joined):
            keys = np.unique(repeats.Refinement(*batch, answers[i], slots).keys)
            of = repeats._slots(keys, slots)
            sent += [(slot, i, keys[of == slot].tobytes()) for slot in range(slots) if (of == slot).any()]
        found = []
        for slot in {row[0] for row in sent}:
            columns = zip(*[row for row in sent if row[0] == slot])
            found += repeats._answer(pa.table(dict(zip(["slot", "batch", "keys"], map(list, columns))))).to_pylist()
        for i in range(9):
            answers[i].append([row for row in found if row["batch"] == i])
    for i, (data, ends) in enumerate(joined):
        gone = repeats.Refinement(data, ends, answers[i], slots).covered()
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip([0, *ends[:-1]], ends)]
        everywhere = dict(zip(texts, (k for k, _ in kept_by_hand([t.decode() for t in texts]))))
        assert kept == [everywhere[t] for t in batches[i]]


def test_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "text string, n int")).count() == 0


def test_texts_keep_every_other_character(spark):
    shared = "é" * 150
    texts = ["caf� au lait", f"x{shared}�end", f"yz{shared}éa", None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = [r.text for r in without_repeats(frame).orderBy("doc_id").collect()]
    assert found == ["caf� au lait", "x�end", "yza", "", ""]
