"""Quality rules from how well public vocabularies fit a text.

A tokeniser vocabulary learnt on ordinary writing spells ordinary writing
with few tokens. Texts full of symbols, capitals or foreign bytes need more
tokens for the same characters, fall back to single bytes, or use the same
few tokens again and again. Bands per language say which values are normal.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.text import WORD, WordTokens, text_udf
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

VOCABULARY = "piece_bpe_32k.model"
#: This vocabulary is quick, and its memory of words adds to that of the other one in the same worker.
CACHED_WORDS = 200_000
SYMBOLS = "#*$%&|<>"
WINDOW = 5


@dataclass(frozen=True)
class Band:
    """Values a language's ordinary texts have; outside them a text is rejected.

    ``entropy`` is the least number of bits per token at 128 tokens. Texts
    show more of their vocabulary as they grow, so the bound rises by
    ENTROPY_RISE with each doubling, up to ENTROPY_SPAN in all.
    """

    chars_per_token: tuple[float, float]
    byte_share: float
    entropy: float


#: Latin-script languages; anything else gets DEFAULT_BAND.
BANDS: dict[str, Band] = {
    "en": Band((1.1, 12.0), 0.10, 5.45),
    "de": Band((1.1, 12.0), 0.10, 5.35),
    "fr": Band((1.1, 12.0), 0.10, 5.35),
    "es": Band((1.1, 12.0), 0.10, 5.35),
}
DEFAULT_BAND = Band((0.3, 12.0), 0.90, 4.0)
ENTROPY_RISE, ENTROPY_SPAN = 0.3, 0.95
#: Shorter texts are too short for their entropy to say much.
ENTROPY_TOKENS = 100


def repeated_words(words: list[str], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that the text holds twice or more."""
    windows = list(zip(*(words[i:] for i in range(window)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    covered, end = 0, 0
    for start, run in enumerate(windows):
        if often[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def base_measures(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text."""
    words = WORD.findall(text)
    seen: set[str] = set()
    copies = 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    symbols = sum(text.count(c) for c in SYMBOLS)
    return len(words), sum(map(len, words)), symbols, copies, repeated_words(words)


def fertility_measures(ids: np.ndarray, n_chars: int, is_byte: np.ndarray) -> tuple[float, float, float]:
    """Characters per token, share of byte-fallback tokens, and token entropy in bits."""
    if not len(ids):
        return 0.0, 0.0, 0.0
    shares = np.unique(ids, return_counts=True)[1] / len(ids)
    return n_chars / len(ids), float(is_byte[ids].mean()), abs(float((shares * np.log2(shares)).sum()))


@lru_cache(maxsize=2)
def piece_tokens(vocabulary: str | None = None) -> tuple[WordTokens, np.ndarray]:
    """Tokens by a vocabulary with byte fallback, and which of its ids are bytes; shared by a worker's tasks."""
    import sentencepiece

    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)
    is_byte = np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])
    return WordTokens(lambda words: pieces.encode(words, num_threads=1), limit=CACHED_WORDS), is_byte


def measure_texts(spark: SparkSession, text: Column, vocabulary: str | None = None) -> Column:
    """Struct of all measures of a text column (null: as the empty text)."""
    ship_package(spark)

    def make():
        tokens, is_byte = piece_tokens(vocabulary)

        def each(value: str) -> tuple:
            base = base_measures(value)
            ids = np.frombuffer(tokens.ids(value), "<u4")
            return base + (len(ids), *fertility_measures(ids, base[1], is_byte))

        return each

    return text_udf(
        make,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double",
    )(text)


def _limit(lang: Column, bands: Mapping[str, Band], default: Band, value) -> Column:
    if not bands:
        return F.lit(value(default))
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(value(b)))) for k, b in bands.items()))
    return F.coalesce(F.try_element_at(table, F.coalesce(lang, F.lit(""))), F.lit(float(value(default))))


def quality_rules(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    bands: Mapping[str, Band] | None = None,
    default: Band = DEFAULT_BAND,
    vocabulary: str | None = None,
    result: str = "quality",
) -> DataFrame:
    """Add a struct column ``result`` with all measures, ``base_failed`` and ``kept``.

    A text fails the base rules with under 10 words or when over a fifth of
    its words lie in repeated five-word windows; a text that passes them is
    kept if its vocabulary measures lie inside its language's band. Null and
    empty texts have zero words and fail; an unknown or null language gets
    the default band; repeated rows are judged alike; other columns stay.
    """
    bands = BANDS if bands is None else bands
    measured = df.withColumn(result, measure_texts(df.sparkSession, F.col(text), vocabulary))
    m = F.col(result)
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    language = F.col(lang)
    doublings = F.log2(F.greatest(m["n_tokens"], F.lit(1)) / 128)
    rise = F.least(ENTROPY_RISE * doublings, F.lit(ENTROPY_SPAN))
    least = _limit(language, bands, default, lambda b: b.entropy) + rise
    fits = (
        m["chars_per_token"].between(
            _limit(language, bands, default, lambda b: b.chars_per_token[0]),
            _limit(language, bands, default, lambda b: b.chars_per_token[1]),
        )
        & (m["byte_share"] <= _limit(language, bands, default, lambda b: b.byte_share))
        & ((m["n_tokens"] < ENTROPY_TOKENS) | (m["token_entropy"] >= least))
    )
    return measured.withColumn(
        result, m.withField("base_failed", failed).withField("kept", ~failed & fits)
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    judged = quality_rules(read_table(spark, root, "documents"))
    order = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    rest = ["n_tokens", "chars_per_token", "byte_share", "token_entropy"]
    return judged.select("doc_id", *[F.col("quality")[c].alias(c) for c in order + rest])
