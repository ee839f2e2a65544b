"""Main text of web pages by wrappers inferred from each host's pages.

Pages of a host come from the same templates. Their token streams are
aligned one after the other; where they differ, the difference becomes a
repeated group, an optional group or a text slot. The result is a regular
expression without unions that matches all of the host's pages: a wrapper.
Text that is the same on all pages belongs to the template, text in slots
to the page. Elements whose names or classes say that they hold menus,
adverts, comments and the like are left out beforehand.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.text import text_udf
from eventflow.llm.urls import url_parts
from eventflow.session import ship_package
from eventflow.sources.tables import read_table

#: Elements inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(("article", "main"))
NOISE = frozenset(
    "aside button dialog footer form head header iframe menu nav noscript object option select style script svg template "
    "textarea title".split()
)
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "header masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies respond share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that say how noise is laid out, as in "ad-slot" or "share-buttons".
FILL_NAMES = frozenset(
    "area bar block body box btn button buttons container content form group icons inner item items link links list main "
    "post posts section slot top unit wrap wrapper".split()
)
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
NOISE_ROLES = frozenset("banner complementary contentinfo form menu navigation search".split())
#: Elements that may lay out a whole page, whatever their class or id says.
LAYOUT = frozenset(("div", "form", "section"))
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|template)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.I | re.S,
)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
#: Tokens in a group that may repeat.
LONGEST_GROUP = 12


def _names_noise(value: str) -> bool:
    """Whether one of the class names as a whole means noise: "ad-slot" does, "ad-hoc" does not."""
    for name in value.lower().split():
        words = set(re.findall("[a-z]+", name))
        if not NOISE_NAMES.isdisjoint(words) and words <= NOISE_NAMES | FILL_NAMES:
            return True
    return False


def _noise(name: str, attributes: str, in_article: bool) -> int:
    """2 if an element is noise, 1 if it is unless it lays out the page's article, else 0."""
    if name in ARTICLE or name in ("html", "body"):
        return 0
    if name in NOISE and name not in LAYOUT and not (name == "header" and in_article):
        return 2
    found = int(name in NOISE and name in LAYOUT)
    for key, value in ATTRIBUTE.findall(attributes):
        words = re.findall("[a-z]+", value.lower())
        key = key.lower()
        if key == "hidden" and not value or key == "aria-hidden" and words == ["true"]:
            return 2
        if key == "role" and not NOISE_ROLES.isdisjoint(words):
            return 2
        if key not in ("class", "id") or in_article and name in HEADINGS:
            continue
        if _names_noise(value.strip("\"'")) if in_article else not NOISE_NAMES.isdisjoint(words):
            found = max(found, 1 if name in LAYOUT else 2)
    return found


def page_tokens(html: str) -> tuple[list[str], list[str]]:
    """Tokens of a page and the texts that they stand for.

    Tokens are tags of blocks, ``#`` for a text inside an article, and
    ``@`` with a hash for one outside. Texts in noise are left out. A div,
    section or form around the page's first article lays out the page: its
    articles count, whatever its name, and only its other texts are noise.
    """
    import xxhash

    tokens: list[str] = []
    texts: list[str] = []
    line: list[str] = []
    open_: list[tuple[str, bool, bool]] = []
    kinds: list[int] = []
    noise = article = met = False

    def flush() -> None:
        text = " ".join(unescape("".join(line)).split())
        line.clear()
        if text:
            tokens.append("#" if article else f"@{xxhash.xxh32_hexdigest(text.encode())}")
            texts.append(text)

    for match in TOKEN.finditer(html):
        if match["text"]:
            if not noise:
                line.append(match["text"])
            continue
        name = (match["name"] or "").lower()
        if not name or name in INLINE:
            if name in INLINE and not match["end"] and not noise and _noise(name, match["rest"], article):
                name = f"inline {name}"
            elif not (match["end"] and open_ and open_[-1][0] == f"inline {name}"):
                continue
            else:
                name = f"inline {name}"
        elif not noise:
            flush()
        if match["end"]:
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if at is not None:
                closes = not noise or not open_[at][1]
                _, noise, article = open_[at]
                del open_[at:], kinds[at:]
                if closes and not noise and name not in ("p", "li"):
                    tokens.append(f"</{name}>")
        elif name not in VOID and not match["rest"].endswith("/"):
            open_.append((name, noise, article))
            kinds.append(_noise(name.removeprefix("inline "), match["rest"], article))
            noise = noise or kinds[-1] > 0
            if name in ARTICLE:
                if max(kinds) < (1 if met else 2):
                    kinds = [0] * len(kinds)
                    noise = False
                met = met or not noise
                article = True
            if not noise:
                tokens.append(f"<{name}>")
    if not noise:
        flush()
    return tokens, texts


def fold(items: list) -> list:
    """Replace runs of the same group of items by one repeated group: ``["+", group]``."""
    for size in range(1, LONGEST_GROUP + 1):
        out, at = [], 0
        while at < len(items):
            group, end = items[at : at + size], at + size
            while len(group) == size and items[end : end + size] == group:
                end += size
            if end > at + size:
                out.append(group[0] if size == 1 and isinstance(group[0], list) and group[0][0] == "+" else ["+", group])
                at = end
            else:
                out.append(items[at])
                at += 1
        items = out
    return items


def align(one: list, other: list) -> list:
    """Least general wrapper of two: equal items stay, others become slots, repeated or optional groups."""
    left, right = [json.dumps(i) for i in one], [json.dumps(i) for i in other]
    out: list = []
    for what, a, b, c, d in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        mine, yours = one[a:b], other[c:d]
        if what == "equal":
            out += mine
        elif len(mine) == len(yours) and all(_is_slot(x) and _is_slot(y) for x, y in zip(mine, yours, strict=True)):
            out += ["@"] * len(mine)
        else:
            out += _resolve(mine, yours)
    return out


def _is_slot(item) -> bool:
    return isinstance(item, str) and item[0] == "@"


def _resolve(mine: list, yours: list) -> list:
    for one, other in ((mine, yours), (yours, mine)):
        if len(one) == 1 and isinstance(one[0], list):
            kind, group = one[0]
            if other == group or (kind == "?" and not other):
                return one
            if len(other) == 1 and isinstance(other[0], list) and other[0][0] == kind == "+":
                return [["+", align(group, other[0][1])]]
    return [["?", _slots(part)] for part in (mine, yours) if part]


def _slots(items: list) -> list:
    """The items with a slot for every text: only text that all pages share belongs to the template."""
    return ["@" if _is_slot(i) else [i[0], _slots(i[1])] if isinstance(i, list) else i for i in items]


def expression(wrapper: list) -> str:
    """The wrapper as a regular expression over tokens; slots are captured as ``slot``."""
    out = []
    for item in wrapper:
        if isinstance(item, list):
            out.append(f"(?:{expression(item[1])}){item[0]}")
        elif item in ("#", "@"):
            out.append("(?P<slot>#)" if item == "#" else "(?P<slot>@[0-9a-f]{8})")
        else:
            out.append(re.escape(item))
    return "".join(out)


def infer_wrapper(pages: Iterable[list]) -> list:
    """One wrapper for folded pages or for wrappers of some of them, in the order given."""
    wrapper = None
    for page in pages:
        wrapper = page if wrapper is None or wrapper == page else fold(align(wrapper, page))
    return wrapper or []


@lru_cache(maxsize=16)
def _steps(wrapper: str) -> list[str | tuple[int, int]]:
    """A wrapper's items in a row; a pair stands for a choice of two places to go on, the preferred one first."""
    steps: list = []

    def add(items: list) -> None:
        for item in items:
            at = len(steps)
            if isinstance(item, str):
                steps.append(item)
            elif item[0] == "?":
                steps.append(None)
                add(item[1])
                steps[at] = (at + 1, len(steps))
            else:
                add(item[1])
                steps.append((at, len(steps) + 1))

    add(json.loads(wrapper))
    return steps


def slot_places(wrapper: str, tokens: list[str]) -> set[int] | None:
    """Places of the tokens that fill slots of the wrapper (JSON), or None if it doesn't match.

    Finds what ``expression`` would capture, but follows all ways to match
    side by side: the time is at most that of one look at each step for each token.
    """
    steps = _steps(wrapper)

    def reach(ways: Iterable[tuple[int, tuple | None]]) -> list[tuple[int, tuple | None]]:
        seen: set[int] = set()
        out = []
        for way in ways:
            ahead = [way]
            while ahead:
                at, found = ahead.pop()
                if at in seen:
                    continue
                seen.add(at)
                if at < len(steps) and isinstance(steps[at], tuple):
                    ahead += [(steps[at][1], found), (steps[at][0], found)]
                else:
                    out.append((at, found))
        return out

    ways = reach([(0, None)])
    for place, token in enumerate(tokens):
        kind = token[0] if token[0] in "#@" else ""
        ways = reach([
            (at + 1, (place, found) if steps[at] == kind else found)
            for at, found in ways
            if at < len(steps) and steps[at] in (token, kind)
        ])
    for at, found in ways:
        if at == len(steps):
            places = set()
            while found:
                place, found = found
                places.add(place)
            return places
    return None


def main_text(html: str, wrapper: str | None, n_shapes: int | None) -> str:
    """Text of the page's slots. With nothing to compare a page to, all its text outside noise counts."""
    tokens, texts = page_tokens(html)
    if wrapper and (n_shapes or 0) > 1 and any(t[0] == "@" for t in tokens):
        found = slot_places(wrapper, tokens)
        if found is not None:
            places = [i for i, t in enumerate(tokens) if t[0] in "#@"]
            texts = [text for place, text in zip(places, texts, strict=True) if place in found]
    return " ".join(texts)


def host_wrappers(pages: DataFrame, html: str, host: Column, salts: int = 64) -> DataFrame:
    """(host, wrapper, n_shapes): a wrapper for each host, as JSON, and from how many different pages.

    Equal folded pages count once. A host's pages are first dealt over
    ``salts`` groups, each of which makes a wrapper of its own; these are
    aligned in turn, as pages are.
    """
    ship_package(pages.sparkSession)
    shape = text_udf(lambda: lambda value: (json.dumps(fold(page_tokens(value)[0])),), "shape string")(F.col(html))["shape"]
    shapes = pages.select(host.alias("host"), shape.alias("shape")).groupBy("host", "shape").agg(F.lit(1).cast("bigint").alias("n"))

    def merge(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table.column("shape").to_pylist(), table.column("n").to_pylist(), strict=True))
        wrapper = json.dumps(infer_wrapper(json.loads(s) for s, _ in rows))
        return pa.table({"host": table.column("host")[:1], "shape": pa.array([wrapper]), "n": pa.array([sum(n for _, n in rows)], pa.int64())})

    salted = shapes.withColumn("salt", F.pmod(F.xxhash64("shape"), F.lit(salts)))
    partial = salted.groupBy("host", "salt").applyInArrow(merge, "host string, shape string, n bigint")
    whole = partial.groupBy("host").applyInArrow(merge, "host string, shape string, n bigint")
    return whole.select("host", F.col("shape").alias("wrapper"), F.col("n").alias("n_shapes"))


def extract_main_text(pages: DataFrame, html: str = "html", url: str = "url", result: str = "text") -> DataFrame:
    """Add ``result``: the page's main text, blocks joined by one space.

    Character references are decoded, white space within a block becomes one
    space, and nothing else is changed. Null and empty pages give empty
    texts; pages without a host share one wrapper. Repeated rows and other
    columns stay.
    """
    pages = pages.drop(result)
    wrappers = host_wrappers(pages, html, url_parts(F.col(url))[0]).withColumnRenamed("host", "_host")
    joined = pages.withColumn("_host", url_parts(F.col(url))[0]).join(wrappers, "_host", "left")

    @F.arrow_udf(returnType="string")
    def extract(page: pa.Array, wrapper: pa.Array, n_shapes: pa.Array) -> pa.Array:
        rows = zip(*(c.to_pylist() for c in (page, wrapper, n_shapes)), strict=True)
        return pa.array([main_text(p or "", w, n) for p, w, n in rows], pa.string())

    return joined.withColumn(result, extract(F.col(html), F.col("wrapper"), F.col("n_shapes"))).select(*pages.columns, result)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    found = extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
