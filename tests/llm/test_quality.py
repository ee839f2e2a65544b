"""Quality measures against plain counting, and verdicts on odd rows."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from eventflow.llm.quality import Band, base_measures, quality_rules
from eventflow.sources.tables import read_table


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    repeated = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@pytest.mark.parametrize("seed", range(40))
def test_base_measures(seed):
    rng = random.Random(seed)
    text = "".join(rng.choice(["a", "b", "é#", " ", " ", "\n", "\t", "\x0b", "\xa0"]) for _ in range(rng.randint(0, 300)))
    assert base_measures(text) == by_hand(text)


def test_verdicts_on_labelled_documents(spark, small):
    """Documents labelled good are kept unless the base rules fail; most of the others go."""
    judged = quality_rules(read_table(spark, os.path.join(os.path.dirname(small), "sf0.1"), "documents"), result="q")
    labels = read_table(spark, os.path.join(os.path.dirname(small), "sf0.1"), "labels")
    found = {(r.quality, r.kept): r["count"] for r in judged.where("not q.base_failed").join(labels, "doc_id").groupBy("quality", "q.kept").count().collect()}
    assert found.get((1, False), 0) <= 0.001 * found[1, True]
    assert found[0, False] >= 0.8 * (found[0, False] + found.get((0, True), 0))


def test_odd_rows(spark):
    rng = random.Random(8)
    long = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000))
    rows = [(1, None, "en", 1), (2, "", None, 2), (3, "too few words", "xx", 3), (4, long, None, 4), (4, long, None, 4), (5, "漢字 " * 3 + " ".join("仮名文字列表示確認用"), "ja", 5)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, lang string, quality int")
    found = {r.doc_id: r for r in quality_rules(frame, result="q").collect()}
    assert [found[i].q.base_failed for i in (1, 2, 3, 4, 5)] == [True, True, True, False, False]
    assert found[4].q.kept and found[5].q.byte_share > 0 and found[5].quality == 5
    strict = quality_rules(frame, default=Band((0.3, 12.0), 0.0, 4.0), result="q").where(F.col("q.kept")).collect()
    assert {r.doc_id for r in strict} == {4}
    assert quality_rules(frame.limit(0)).count() == 0
