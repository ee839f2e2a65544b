"""Personal data in texts: patterns propose spans, checksums confirm them, words nearby decide about the rest.

Everything is a column expression, so texts never leave the JVM. A text is
split at the matches of a pattern; the lengths of the pieces and matches
give the places of the spans, in characters.

Patterns are written so that they never go over the same characters twice:
runs are possessive (``++``) and begin only where a run begins. Where they
can, patterns take a rare character first and then look behind it, as
looking behind every character of a text is what takes longest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table

#: Confidence from which a span counts, and what a word nearby adds to a pattern's own.
LEAST = 0.5
NEARBY = 0.4
#: Characters before a span in which such words are looked for.
REACH = 40
#: Prefix sums of arrays go by blocks of this many items.
BLOCK = 256


@dataclass(frozen=True)
class Pattern:
    """A kind of personal data.

    ``score`` is the confidence in a match that passes ``check``; ``words``
    is a pattern of words that raise it by NEARBY if they stand before the
    match. ``hint`` is a part of every match. ``trace`` is a pattern that is
    found faster than ``pattern`` and in every match that passes ``check``.
    """

    kind: str
    pattern: str
    check: str
    score: float = 1.0
    words: str = ""
    hint: str = ""
    trace: str = ""


NAME = "A-Za-z0-9._%+-"
KEY = "0-9A-Za-z+/_-"
#: Plain forms: every match that passes its check counts.
PLAIN = (
    Pattern(
        "email", rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "any", hint="@",
        trace=r"@[A-Za-z0-9-]++\.[A-Za-z0-9-]",
    ),
    Pattern("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", "ip"),
    Pattern("card", r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])", "card"),
    Pattern("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "phone", hint="+"),
)
#: Further forms, found beside the plain ones.
FURTHER = (
    Pattern("card", r"[0-9](?<![0-9A-Za-z.][0-9])[0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{1,7}(?![0-9A-Za-z])", "card"),
    Pattern(
        "phone", r"(?=[(0-9])(?<![0-9A-Za-z+.-])\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9A-Za-z])", "phone", 0.2,
        r"phone|mobile|cell|call|tel|fax|telefon|handy|téléphone|teléfono|móvil",
    ),
    Pattern("iban", r"[A-Z](?<![0-9A-Za-z][A-Z])[A-Z][0-9]{2}(?:\x20?[0-9A-Z]{4}){2,7}(?:\x20?[0-9A-Z]{1,3})?(?![0-9A-Za-z])", "iban"),
    Pattern(
        "national_id", r"[0-9](?<![0-9A-Za-z-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])", "any", 0.2,
        r"ssn|social\x20security|tax\x20id|national\x20id|steuernummer|nif|dni",
    ),
    Pattern(
        "secret", rf"(?<![{KEY}])[{KEY}]{{20,}}+", "mixed", 0.2,
        r"token|secret|password|passwd|api[_\x20-]?key|private[_\x20-]?key|access[_\x20-]?key|bearer|passwort|contraseña",
        # A digit among 20 such characters has 10 of them behind or before it.
        trace=rf"[0-9](?:[{KEY}]{{10}}|(?<=[{KEY}]{{10}}[0-9]))",
    ),
)
KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "secret")
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _mod_97(value: Column) -> Column:
    """Whether an account number without spaces leaves 1 when divided by 97, its letters counting 10 to 35."""
    turned = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        digit = F.conv(char, 36, 10).cast("int")
        return (rest * F.when(digit > 9, 100).otherwise(10) + digit) % 97

    return F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), add) == 1


def _passes(check: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if check == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}\z")
    if check == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if check == "phone":
        return F.length(digits).between(9, 15)
    if check == "iban":
        value = F.replace(match, F.lit(" "), F.lit(""))
        return F.length(value).between(15, 34) & _mod_97(value)
    if check == "mixed":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def sums_before(values: Column) -> Column:
    """For each item of an array of numbers, the sum of the items before it.

    Goes by blocks, as every step of a running sum copies the array so far.
    """

    def upto(items: Column, start: Column) -> Column:
        first = F.struct(F.array().cast("array<bigint>").alias("sums"), start.alias("sum"))
        step = lambda all_, x: F.struct(F.array_append(all_["sums"], all_["sum"]).alias("sums"), (all_["sum"] + x).alias("sum"))
        return F.aggregate(items, first, step, lambda all_: all_["sums"])

    zero = F.lit(0).cast("bigint")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(values, i * BLOCK + 1, BLOCK),
    )
    totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, b: a + b))
    whole = F.flatten(F.zip_with(blocks, upto(totals, zero), upto))
    return F.when(F.size(values) == 0, F.array().cast("array<bigint>")).otherwise(whole)


def _matches(text: Column, pattern: Pattern) -> Column:
    """All matches in order, as (before, match): the text since the last match, and the match.

    The last pair holds the text after the last match, and no match. Texts
    in which no match can pass its check have no pairs: most have none of a
    kind, and are neither searched to the end twice nor copied.
    """
    found = F.regexp_extract_all(text, F.lit(pattern.pattern), F.lit(0))
    pairs = F.zip_with(F.split(text, pattern.pattern, -1), found, lambda before, match: F.struct(before.alias("before"), match.alias("match")))
    possible = text.rlike(pattern.trace or pattern.pattern)
    if pattern.hint:
        possible = F.contains(text, F.lit(pattern.hint)) & possible
    return F.when(possible, pairs).otherwise(F.array().cast("array<struct<before:string,match:string>>"))


def _spans(pairs: Column, befores: Column, pattern: Pattern) -> Column:
    """Spans (kind, start, end, score) of the matches that pass their check and are likely enough."""

    def span(pair: Column, passed: Column) -> Column:
        score = F.lit(pattern.score)
        if pattern.words:
            near = F.right(pair["before"], F.lit(REACH)).rlike(rf"(?i)(?<!\p{{L}})(?:{pattern.words})")
            score = score + F.when(near, NEARBY).otherwise(0.0)
        start = passed + F.length(pair["before"])
        likely = F.when(pair["match"].isNotNull() & _passes(pattern.check, pair["match"]), score).otherwise(0.0)
        return F.struct(
            F.lit(pattern.kind).alias("kind"), start.alias("start"), (start + F.length(pair["match"])).alias("end"), likely.alias("score")
        )

    return F.filter(F.zip_with(pairs, befores, span), lambda s: s["score"] >= LEAST)


def find_personal_data(
    df: DataFrame, text: str = "text", result: str = "personal", plain: tuple[Pattern, ...] = PLAIN,
    further: tuple[Pattern, ...] = FURTHER,
) -> DataFrame:
    """Add a struct column ``result`` with the arrays ``plain`` and ``spans`` of (kind, start, end, score).

    Places count characters from 0, ends are exclusive. ``plain`` holds the
    matches of the plain patterns, leftmost first and without overlaps
    within a kind. ``spans`` adds those of the further patterns, unless a
    plain span of the kind overlaps them, by kind and start. Null and empty
    texts have no spans; repeated rows are judged alike; other columns stay,
    and one named ``result`` is replaced.
    """
    own = df.drop(result).columns
    # Rows of one-item arrays keep Spark from repeating a step for each use of its result.
    staged = df.drop(result).select(F.struct("*").alias("_row"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    patterns = [*plain, *further]
    pairs = F.struct(*[_matches(F.col("_text"), p).alias(f"m{i}") for i, p in enumerate(patterns)])
    staged = staged.select("_row", F.inline(F.array(pairs)))

    def lengths(name: str) -> Column:
        return F.transform(name, lambda pair: (F.length(pair["before"]) + F.coalesce(F.length(pair["match"]), F.lit(0))).cast("bigint"))

    names = [f"m{i}" for i in range(len(patterns))]
    staged = staged.select("_row", *names, F.inline(F.array(F.struct(*[lengths(n).alias(f"n{n}") for n in names]))))
    staged = staged.select("_row", *names, F.inline(F.array(F.struct(*[sums_before(F.col(f"n{n}")).alias(f"s{n}") for n in names]))))
    found = [_spans(F.col(n), F.col(f"s{n}"), p) for n, p in zip(names, patterns, strict=True)]
    staged = staged.select("_row", F.inline(F.array(F.struct(*[f.alias(n) for f, n in zip(found, names, strict=True)]))))
    plain_names, further_names = names[: len(plain)], names[len(plain) :]

    def added(name: str, kind: str) -> Column:
        rivals = [n for n, p in zip(plain_names, plain, strict=True) if p.kind == kind]
        if not rivals:
            return F.col(name)
        clash = lambda s: reduce(
            lambda a, b: a | b,
            [F.exists(n, lambda other: (other["start"] < s["end"]) & (s["start"] < other["end"])) for n in rivals],
        )
        return F.filter(name, lambda s: ~clash(s))

    def by_start(kind: str) -> Column:
        parts = [F.col(n) for n, p in zip(plain_names, plain, strict=True) if p.kind == kind]
        parts += [added(n, kind) for n, p in zip(further_names, further, strict=True) if p.kind == kind]
        keyed = F.transform(F.concat(*parts), lambda s: F.struct(s["start"].alias("at"), s.alias("span")))
        return F.transform(F.array_sort(keyed), lambda s: s["span"])

    kinds = list(dict.fromkeys(p.kind for p in patterns))
    everything = F.struct(
        F.concat(*[F.col(n) for n in plain_names]).alias("plain"), F.concat(*[by_start(k) for k in kinds]).alias("spans")
    )
    return staged.select(*[F.col("_row")[c].alias(c) for c in own], everything.alias(result))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the plain kinds, a digest of their places, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    plain = F.col("personal")["plain"]

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id", *[count(p.kind) for p in PLAIN], F.sha2(spans_text(plain), 256).alias("base_sha256"), spans_text(F.col("personal")["spans"]).alias("spans")
    )
