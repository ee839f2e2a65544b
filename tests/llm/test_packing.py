"""Packing: whole tokenisation, no gaps or overflow, and few sequences."""

import bisect
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventflow.llm.packing import pack_pieces, pack_texts, place_table, plan_sequences
from eventflow.llm.text import WORD, WORD_VOCABULARY, WordTokens
from eventflow.sources.tables import read_table


def check_sequences(rows, capacity):
    """Pieces fill each sequence from 0 on without gaps; returns the number of sequences."""
    spans = defaultdict(list)
    for r in rows:
        spans[r.sequence_id].append((r.offset, r.length))
    for parts in spans.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(spans)


def best_fit_decreasing(counts, capacity):
    """Sequences that the plain method needs, one piece at a time."""
    free, used = [], 0
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            at = bisect.bisect_left(free, length)
            used += at == len(free)
            room = (free.pop(at) if at < len(free) else capacity) - length
            bisect.insort(free, room)
    return used


@pytest.mark.parametrize("seed", range(8))
def test_plan_uses_every_piece_and_few_sequences(seed):
    rng = random.Random(seed)
    capacity = rng.choice([100, 4096])
    top = rng.choice([capacity // 9, capacity // 2, capacity])
    counts = {rng.randint(1, top): rng.randint(1, 10 ** rng.randint(0, 4)) for _ in range(rng.choice([3, 60, 900]))}
    plan = plan_sequences(counts, capacity, groups=64)
    used = defaultdict(int)
    for s in plan:
        assert sum(n * t for n, t in s.parts) + s.free == capacity and s.free >= 0
        for n, t in s.parts:
            used[n] += t * s.count
    assert used == counts
    assert sum(s.count for s in plan) <= 1.01 * best_fit_decreasing(counts, capacity) + 2
    assert len(place_table(plan)) < 60 * len(counts) + 60


def test_pieces_get_places(spark):
    rows = [(i % 300, 0, [7, 50, 99, 100, 1, 33][i * i % 6]) for i in range(3000)]
    found = pack_pieces(spark.createDataFrame(rows, "doc_id int, piece int, length int"), capacity=100).collect()
    assert sorted(r[:3] for r in found) == sorted(rows)
    assert check_sequences(found, 100) <= 1.05 * sum(r[2] for r in rows) / 100
    with pytest.raises(ValueError):
        pack_pieces(spark.createDataFrame([(1, 0, 101)], "doc_id int, piece int, length int"), capacity=100)


def test_texts_are_tokenised_whole(spark, odd):
    documents = read_table(spark, odd, "documents").select("doc_id", "text")
    odd_texts = ["It's 5%. ²! x). A.B.!? ΟΔΟΣ, İx. don'T' e\u0301!", "don't  STOP <|endoftext|> now", "é x ́y", "", None, "\t\n", "a" * 5000, "1 2" * 9000]
    documents = documents.union(spark.createDataFrame([(10**6 + i, t) for i, t in enumerate(odd_texts)], "doc_id bigint, text string"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    tokenizer.encode_special_tokens = True
    expected = []
    for doc, text in documents.collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 4096)):
            part = np.array(ids[at : at + 4096], "<u4")
            expected.append((-1 if doc is None else doc, piece, at, len(part), zlib.crc32(part.tobytes())))
    found = pack_texts(documents).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:5]) for r in found) == sorted(expected)
    assert check_sequences(found, 4096) <= 1.01 * sum(r.length for r in found) / 4096 + 1


def test_only_six_ascii_characters_end_a_word():
    """The others of Unicode's white space stay inside words."""
    met = []
    tokens = WordTokens(lambda words: met.extend(words) or [[len(w)] for w in words])
    text = "a\tb\nc\x0bd\x0ce\rf  g\x1ch\x1fi\x85j\xa0k\u2003l\u3000m "
    assert np.frombuffer(tokens.ids(text), "<u4").tolist() == [len(w) for w in WORD.findall(text)]
    assert sorted(met) == sorted(WORD.findall(text))


def test_no_rows(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id int, text string, length int")).count() == 0
