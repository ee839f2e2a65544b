"""URL parts, rules and held-out accuracy of the classifier. All URLs are made up."""

import random
from urllib.parse import urlsplit

import pytest

from eventflow.llm.urls import fit_url_model, judge_urls


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(2)
    bad, good = ["casino", "pills", "bets", "jackpot"], ["garden", "museum", "school", "weather"]
    syllable = lambda: rng.choice("bdfklmnprst") + rng.choice("aeiou")
    rows = []
    for i in range(400):
        name = [syllable() + syllable(), rng.choice(bad if i % 2 else good)]
        rng.shuffle(name)
        rows.append((f"https://{'-'.join(name)}.example.com/{syllable()}/{i}", i % 2))
    return rows


def test_held_out_accuracy(spark, labelled):
    model = fit_url_model(spark.createDataFrame([*labelled[:200], ("x://y", None)], "url string, blocked int"))
    found = judge_urls(spark.createDataFrame(labelled[200:], "url string, label int"), model, rules=()).collect()
    assert sum((r.verdict == "block") == r.label for r in found) >= 0.95 * len(found)
    for r in found:
        parts = urlsplit(r.url)
        assert (r.host, r.path, r.rule) == (parts.netloc, parts.path, None)


def test_rules_and_odd_urls(spark, labelled):
    cases = {
        "http://a.EXAMPLE.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "http://notnet/": ("notnet", "/", None, None),
        "http://example.com/de/#a": ("example.com", "/de/", "example.com/de/", "block"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, None),
        "u://x.org/fr/a://b/c": ("x.org", "/fr/a://b/c", "org/fr/", "allow"),
        "http://net": ("net", "", None, None),
        "http://é.ÉX.net/A?": ("é.Éx.net", "/A", "net/", "block"),
        "no scheme/net/": ("", "", None, None),
        None: ("", "", None, None),
        "": ("", "", None, None),
    }
    model = fit_url_model(spark.createDataFrame(labelled[:60], "url string, blocked int"))
    frame = spark.createDataFrame([(u, "clash", 1) for u in cases], "url string, host string, _grams int")
    found = judge_urls(frame, model).collect()
    for r in found:
        host, path, rule, verdict = cases[r.url]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ([verdict] if verdict else ["allow", "block"])
    assert len(found) == len(cases) and judge_urls(frame.limit(0), model).count() == 0
