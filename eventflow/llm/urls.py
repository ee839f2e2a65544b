"""URL filters: listed rules first, a small classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path. It learns from a small table of labelled URLs; that table, not the
pages, sets the cost of training.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lengths of the character n-grams.
GRAMS = (3, 4, 5)
FEATURES = 1 << 16
#: Weight of the penalty on large coefficients.
PENALTY = 0.003
#: (verdict, host and path): holds for the host and its subdomains where the path begins so.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z) and path; both empty if the URL is null or has no ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """Struct (verdict, rule) of the longest rule that fits, or null."""
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict: string, rule: string>")


def _grams(text: Column, mark: str) -> Column:
    """All n-grams of a text between two end marks, told apart from those of other parts by ``mark``."""
    framed = F.concat(F.lit("^"), text, F.lit("$"))
    return F.flatten(F.array(*[
        F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1))),
            lambda at, n=n: F.concat(F.lit(mark), framed.substr(at, F.lit(n))),
        )
        for n in GRAMS
    ]))


def _with_grams(urls: DataFrame, url: str) -> DataFrame:
    host, path = url_parts(F.col(url))
    return urls.withColumn("_grams", F.concat(_grams(host, "h"), _grams(path, "p")))


def fit_url_model(labelled: DataFrame, url: str = "url", label: str = "blocked") -> PipelineModel:
    """Fit the classifier on a small table of URLs labelled 1 (block) or 0 (allow); null labels are left out."""
    rows = _with_grams(labelled.where(F.col(label).isNotNull()), url).select("_grams", F.col(label).cast("double").alias("_label"))
    hashing = HashingTF(inputCol="_grams", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_probability", predictionCol="_blocked",
        rawPredictionCol="_raw", regParam=PENALTY,
    )
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def judge_urls(df: DataFrame, model: PipelineModel, url: str = "url", rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to every row.

    The longest rule that fits decides; the model decides where none does,
    also for null and malformed URLs, whose host and path are empty. Columns
    with these names are replaced; all other columns stay.
    """
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    staged = df.select(F.struct(*kept).alias("_row"), F.col(url).alias("_url"))
    judged = model.transform(_with_grams(staged, "_url"))
    host, path = url_parts(F.col("_url"))
    found = matching_rule(host, path, rules)
    guess = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.select(
        *[F.col("_row")[c].alias(c) for c in kept], host.alias("host"), path.alias("path"), found["rule"].alias("rule"), F.coalesce(found["verdict"], guess).alias("verdict")
    )
