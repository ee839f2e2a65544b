"""Spans of personal data against a plain loop over the patterns. All data in the texts is made up."""

import hashlib
import random
import re
from dataclasses import replace

from pyspark.sql import functions as F

from eventflow.llm.personal_data import BLOCK, FURTHER, PLAIN, _matches, document_personal_data, find_personal_data, spans_text, sums_before
from eventflow.sources.tables import read_table

#: The plain forms as one would write them without care for speed.
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The further forms likewise.
FURTHER_FORMS = (
    r"(?<![0-9A-Za-z.])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z+.-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    r"(?<![0-9A-Za-z+/_-])[0-9A-Za-z+/_-]{20,}+",
)


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def by_hand(text):
    out = []
    for kind, form in FORMS.items():
        for m in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 13 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15
            ):
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return ",".join(out)


def found_in(spark, texts, part="plain", **patterns):
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string")
    found = find_personal_data(frame, **patterns).select("n", spans_text(F.col("personal")[part]).alias("s")).orderBy("n")
    return [r.s for r in found.collect()]


def test_plain_spans_of_random_texts(spark):
    rng = random.Random(5)
    pieces = [
        "a.b@c.de", "x@y.z_q@r.s", "a@b", "@", "+", ".", "..", "%", "-", " ", "  ", "(", "\n", "é", "😀", "1.2.3.4", "1.2.3.4.5.6.7.8",
        "256.1.1.1", "0001.002.03.4", "4111 1111 1111 1111", "4111-1111-1111-1112", "79927398713", "12", "7", "+1 (017) 555-7713",
        "+49 30 1234567", "+1", "word", "A9", "4" * 30,
    ]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 14))) for _ in range(1500)] + [None, ""]
    assert found_in(spark, texts) == [by_hand(t) for t in texts]


def test_very_long_texts(spark):
    """Texts on which patterns that go back over what they have read would never finish."""
    many = "m@x.org 4111111111111111, " * 3000
    texts = ["a" * 300_000, "1" * 300_000, "1 " * 150_000, "+1" + " " * 300_000, "a@" + "b." * 100_000, "1." * 40_000, many]
    quick = [by_hand(t) for t in texts[5:]]
    assert found_in(spark, texts) == ["", "", "", "", "email:0:200001", *quick]


def test_further_spans(spark):
    texts = [
        "4111111111111111 5500000000000004", "account DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432.", "DE89 3704 0044 0532 0130 01",
        "Call 030 1234 5678 today", "Line 030 1234 5678 today", 'token = "0123456789abcdef0123456789abcdef"', "0123456789abcdef0123456789abcdef",
        "SSN 078-05-1120", "part 078-05-1120", "m@x.org +49 30 12345678",
    ]
    assert found_in(spark, texts, "spans") == [
        "card:0:16,card:17:33", "iban:8:35,iban:39:61", "", "phone:5:18", "", "secret:9:41", "", "national_id:4:15", "", "email:0:7,phone:8:23",
    ]


def test_further_spans_of_random_texts(spark):
    """Quick forms and traces find what the plainly written forms find."""
    rng = random.Random(8)
    pieces = [
        " ", " ", " ", "-", ".", "(", ")", "/", "+", "_", "\n", "é", "A", "x", "7", "030", "078-05-1120", "(030) 1234 5678", "030/1234567",
        "4111 1111 1111 1111", "4111111111111111", "5500-0000-0000-0004", "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "call",
        "token ", "ssn ", "password=", "0123456789abcdef0123", "abcdefghijklmnopqrstuvwxyz", "1abcdefghij", "abcdefghij", "abcdefghi2", "4" * 12,
    ]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 12))) for _ in range(3000)] + [None, ""]
    plainly = tuple(replace(p, pattern=form, trace="") for p, form in zip(FURTHER, FURTHER_FORMS, strict=True))
    found = found_in(spark, texts, "spans")
    assert found == found_in(spark, texts, "spans", further=plainly)
    assert all(any(kind in s for s in found) for kind in ("card", "phone", "iban", "national_id", "secret"))


def test_texts_without_matches_are_not_split(spark):
    text = "Mail a@b or call 12+3, in 2024-01-15 or so, at 10.5.1"
    pairs = [_matches(F.col("text"), p).alias(f"m{i}") for i, p in enumerate([*PLAIN, *FURTHER])]
    assert list(spark.createDataFrame([(text,)], "text string").select(*pairs).first()) == [[]] * len(pairs)


def test_sums_before(spark):
    sizes = [0, 1, 2, BLOCK - 1, BLOCK, BLOCK + 1, 3 * BLOCK + 7]
    rows = [(n, [(7 * i) % 11 for i in range(n)]) for n in sizes]
    frame = spark.createDataFrame(rows, "n int, v array<bigint>")
    for n, v, s in frame.select("n", "v", sums_before(F.col("v"))).collect():
        assert s == [sum(v[:i]) for i in range(n)]


def test_other_columns_and_no_rows(spark):
    frame = spark.createDataFrame([(None, "x", 1.5, 7)], "text string, m0 string, _text double, personal int")
    found = find_personal_data(frame)
    assert found.columns == ["text", "m0", "_text", "personal"]
    assert found.first()[:3] == (None, "x", 1.5) and found.first().personal.spans == []
    assert find_personal_data(frame.limit(0)).count() == 0


def test_documents(spark, odd):
    texts = {r.doc_id: r.text for r in read_table(spark, odd, "documents").collect()}
    rows = document_personal_data(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = by_hand(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [expected.count(f"{k}:") for k in FORMS]
        assert set(filter(None, expected.split(","))) <= set(r.spans.split(","))
