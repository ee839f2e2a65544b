"""Words, cached tokenisation and row numbering shared by the text operators."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import Measure, running

#: A word is a run of anything but space, tab, newline, vertical tab, form feed and return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)

#: Words whose tokens a Python worker remembers before it drops the rarer ones (about 160 MB).
CACHED_WORDS = 800_000
#: File of the vocabulary that counts and cuts training text.
WORD_VOCABULARY = "word_bpe_49k.json"
#: Marks that end a word and are tokenised by themselves if a letter or digit comes before them.
MARKS = ".,;:!?%$#*&|"


class WordTokens:
    """Token ids of whole texts, tokenised word by word with a bounded memory of words.

    ``encode`` turns a list of words into one list of ids per word. The
    vocabularies used here never join characters across white space, so the
    ids of a text are those of its words in order, and frequent words are
    tokenised once instead of once per use. With ``marks``, a word and the
    marks at its end are remembered apart, and ASCII words in lower case.

    Words are kept as UTF-8: ``bytes.split`` cuts at exactly the white space
    that ends a ``WORD`` and is faster than the expression.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], marks: str = "", limit: int = CACHED_WORDS):
        self.encode = encode
        self.marks = marks.encode()
        self.limit = limit
        self.known: dict[bytes, bytes] = {}

    def _parts(self, word: bytes) -> tuple[bytes, ...]:
        stem = word.rstrip(self.marks)
        if not self.marks or not stem:
            return (word,)
        plain = stem.isascii()
        if not (stem[-1:] if plain else stem.decode()[-1]).isalnum():
            return (word,)
        small = stem.lower() if plain else stem
        return (small, word[len(stem) :]) if len(stem) < len(word) else (small,)

    def _learn(self, words: Iterable[bytes]) -> None:
        parts = {word: self._parts(word) for word in words}
        new = list({part for own in parts.values() for part in own if part not in self.known})
        for part, ids in zip(new, self.encode([part.decode() for part in new]), strict=True):
            self.known[part] = array("I", ids).tobytes()
        for word, own in parts.items():
            self.known[word] = b"".join([self.known[part] for part in own])

    def ids(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers in the machine's order, which is little-endian on all that Spark runs on."""
        words = text.encode().split()
        try:
            return b"".join([self.known[word] for word in words])
        except KeyError:
            distinct = set(words)
            if len(self.known) + len(distinct) > self.limit:
                # Words met first are mostly common ones, so a quarter of those stays.
                self.known = dict(islice(self.known.items(), self.limit // 4))
            self._learn(distinct.difference(self.known))
            return b"".join([self.known[word] for word in words])


@lru_cache(maxsize=2)
def word_tokens(vocabulary: str | None = None) -> WordTokens:
    """Tokens by the word vocabulary (a path, or its file in TOKENIZER_DIR), shared by all tasks of a Python worker."""
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY))
    tokenizer.encode_special_tokens = True
    return WordTokens(lambda words: [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)], MARKS)


def text_udf(make: Callable[[], Callable[[str], tuple]], schema: str):
    """A column function that computes a struct from each text.

    ``make`` runs once per task and returns the function of one text; null
    texts reach it as the empty string. Only the text column travels to
    Python, the row's other columns stay in the JVM.
    """
    fields = [part.strip().split(" ") for part in schema.split(",")]
    kinds = {
        "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
        "boolean": pa.bool_(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
        "array<int>": pa.list_(pa.int32()),
    }

    @F.arrow_udf(returnType=f"struct<{', '.join(f'{n}: {k}' for n, k in fields)}>")
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = make()
        for texts in batches:
            rows = [each(t.as_py() or "") for t in texts]
            columns = list(zip(*rows, strict=True)) or [()] * len(fields)
            yield pa.StructArray.from_arrays(
                [pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields, strict=True)],
                names=[n for n, _ in fields],
            )

    return apply


def place_rows(
    df: DataFrame, keys: list[str], order: list[Column], amounts: dict[str, Column], salts: int = 1024
) -> DataFrame:
    """Add one column per amount: how much of it the key's rows before this one hold.

    An amount of 1 numbers the rows from 0. A key's rows follow each other
    in an arbitrary but repeatable order: they are dealt over ``salts``
    ordered groups by a hash of ``order``, so a key that holds most rows is
    still handled by many tasks. Equal rows get different places; null keys
    are a key of their own.
    """
    named = {f"_order{i}": c for i, c in enumerate(order)}
    staged = df.withColumns(
        {"_key": F.struct(*keys) if keys else F.lit(0), "_salt": F.pmod(F.xxhash64(*order), F.lit(salts)), **named}
    )
    measures = [Measure(f"_upto_{name}", "sum", amount) for name, amount in amounts.items()]
    placed = running(staged, ["_key"], ["_salt", *named], "_salt", measures)
    before = [(F.col(f"_upto_{name}") - amount).alias(name) for name, amount in amounts.items()]
    return placed.select(*df.columns, *before)


def word_count(text: Column) -> Column:
    """Number of words of a text (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")
