"""Main text of web pages by maximum-scoring subsequence.

A page is read as a row of words and tags.  Words score positive and tags negative,
each tag by its name; the weights come from pages that mark their article, by how
often a token occurs inside and outside of it.  One scan finds the contiguous region
with the greatest sum.  If the page marks articles, the region's ends then move to
those of the article that it covers most.  Scripts, menus, forms, adverts, comments
and the like count as absent wherever they are.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.llm.words import slices

# Elements that run within a line of text; all others begin a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby
s samp small span strike strong sub sup time tt u var wbr""".split())
# Elements that hold a page's or an article's main text.
MAIN = frozenset(["article", "main"])
# Elements whose text is never main text.
ASIDE = frozenset("""aside button datalist dialog fieldset footer head iframe legend menu nav noframes noscript object
option select svg template textarea title""".split())
# Elements that are left out unless they hold a main heading or an article.
WRAPPERS = frozenset(["form", "header"])
# Words in a class, id or role that tell of the same.
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disclaimer disqus footer form masthead menu modal nav navbar
navigation newsletter notice notices notification popup promo promotion related replies reply search share sharing
sidebar social sponsor sponsored subscribe toolbar widget""".split())
# Where an element that was never closed ends at the latest.
LANDMARKS = MAIN | {"aside", "body", "footer", "header", "html", "nav", "section"}

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(script|style)\b[^>]*>.*?(?:</\1\b[^>]*>|\Z)
  | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*(?:"|\Z)|=\s*'[^']*(?:'|\Z)|=|[^>=])*+)(?:>|\Z)
  | <[!?/][^>]*(?:>|\Z)
""", re.I | re.S | re.X)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NOT_ASIDE = re.compile(r"(?:has|no|with|without)[-_]")
_WORDS = re.compile(r"[a-z]+")


@dataclass
class Page:
    """Tags of a page in order (an end tag's name begins with a slash, comments and
    scripts are "!", and the first is empty), the text after each, whether that place is left out, and the (first, last)
    tags of each article."""

    tags: list[str]
    texts: list[str]
    left_out: list[bool]
    articles: list[tuple[int, int]]


def _is_aside(name: str, attributes: str) -> bool:
    """Whether a class, id or role names something other than main text."""
    if not attributes or name in ("html", "body"):
        return False
    names = [n for found in _NAMED.findall(attributes) for n in "".join(found).lower().split()
             if not _NOT_ASIDE.match(n)]
    if name in MAIN:
        return not ASIDE_WORDS.isdisjoint(names)
    return any(not ASIDE_WORDS.isdisjoint(_WORDS.findall(n)) for n in names)


def read_page(html: str) -> Page:
    """Split a page into tags and texts, in time proportional to its length."""
    tags, texts, attributes, at = [""], [], [""], 0
    for found in _MARKUP.finditer(html):
        _, slash, name, rest = found.groups()
        if name is None:
            slash, name, rest = "", "!", ""
        texts.append(unescape(html[at:found.start()]))
        tags.append(slash + name.lower())
        attributes.append(rest)
        at = found.end()
    texts.append(unescape(html[at:]))

    ends, opened = {}, defaultdict(list)
    for i, tag in enumerate(tags):
        if tag.startswith("/"):
            if opened[tag[1:]]:
                ends[opened[tag[1:]].pop()] = i
        elif tag and tag != "!":
            opened[tag].append(i)
    last = len(tags)
    hints = [_is_aside(tag, rest) for tag, rest in zip(tags, attributes, strict=True)]
    starts = [i for i, tag in enumerate(tags) if tag in MAIN and not hints[i]]
    kept = [i for i, tag in enumerate(tags) if tag == "h1" or tag in MAIN and not hints[i]]

    def holds_main(i: int) -> bool:
        place = bisect_left(kept, i + 1)
        return place < len(kept) and kept[place] < ends.get(i, i)

    left_out, until = [False] * last, 0
    for i, tag in enumerate(tags):
        if i >= until and (tag in ASIDE or ((hints[i] or tag in WRAPPERS) and not holds_main(i))):
            until = ends.get(i) or next((j for j in range(i + 1, last) if tags[j] == tag
                                         or tags[j].removeprefix("/") in LANDMARKS), last)
        left_out[i] = i < until
    articles = [(i, ends.get(i, last)) for i in starts if not left_out[i]]
    return Page(tags, texts, left_out, articles)


def count_tokens(page: Page) -> Counter[tuple[str, bool]]:
    """How often words (named "") and tags occur inside and outside of a page's
    articles; nothing for a page that marks none."""
    counts: Counter[tuple[str, bool]] = Counter()
    until = -1
    begins = dict(page.articles)
    if begins:
        for i, (tag, text) in enumerate(zip(page.tags, page.texts, strict=True)):
            if tag and tag != "!":
                counts[_token(tag), i < until and not page.left_out[i]] += 1
            until = max(until, begins.get(i, -1))
            counts["", i < until and not page.left_out[i]] += len(text.split())
    return counts


def _token(tag: str) -> str:
    """The name under which a tag is weighed; those of no known kind share one."""
    name = tag.removeprefix("/")
    return name if name in _WEIGHED else "other"


_WEIGHED = INLINE | MAIN | ASIDE | WRAPPERS | LANDMARKS | frozenset("""address blockquote br caption center dd details
div dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr img input li link meta ol p pre source summary table tbody td tfoot th
thead tr ul video""".split())


def token_weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds of each token being in an article, against those of any token: above
    zero for words (named "") and below for tags, whatever the counts say."""
    inside = sum(n for (_, side), n in counts.items() if side)
    share = (inside + 1) / (sum(counts.values()) + 2)
    odds = lambda token: math.log((counts.get((token, True), 0) + share) / (counts.get((token, False), 0) + 1 - share)
                                  * (1 - share) / share)
    return {"": max(odds(""), 0.1)} | {tag: min(odds(tag), -0.001) for tag in sorted(_WEIGHED | {"other"})}


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Weights from all pages that mark an article.  Without any, words and tags get
    the smallest weights of their sign."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter[tuple[str, bool]] = Counter()
        for part in slices(batches, "html"):
            for html in part["html"]:
                total.update(count_tokens(read_page(html)))
        yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["token", "inside", "n"])

    rows = (pages.where("html is not null").select("html")
            .mapInPandas(count, "token string, inside boolean, n long")
            .groupBy("token", "inside").agg(F.sum("n").alias("n")).collect())
    return token_weights({(r["token"], r["inside"]): r["n"] for r in rows})


def best_region(page: Page, weights: dict[str, float]) -> tuple[int, int]:
    """The range of places whose words and tags have the greatest sum; the first of
    equals, and an empty one without words."""
    best, region, score, start = 0.0, (0, 0), 0.0, 0
    for i, (tag, text) in enumerate(zip(page.tags, page.texts, strict=True)):
        if page.left_out[i]:
            continue
        if tag and tag != "!":
            score += weights[_token(tag)]
        if score <= 0:
            score, start = 0.0, i
        score += weights[""] * len(text.split())
        if score > best:
            best, region = score, (start, i + 1)
    return region


def _words_within(page: Page, first: int, last: int) -> int:
    return sum(len(text.split()) for text, out in zip(page.texts[first:last], page.left_out[first:last]) if not out)


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The main text of a page: blocks joined by one space, white space within them
    reduced to one, character references decoded.  Empty if there is none."""
    page = read_page(html or "")
    first, last = best_region(page, weights)
    if page.articles and last:
        shared = [(_words_within(page, max(a, first), min(b, last)), a - b, a, b) for a, b in page.articles]
        words, _, a, b = max(shared)
        if words:
            first, last = a, b
    pieces = []
    for i in range(first, last):
        if page.tags[i].removeprefix("/") not in INLINE and page.tags[i] != "!":
            pieces.append(" ")
        if not page.left_out[i]:
            pieces.append(page.texts[i])
    return " ".join("".join(pieces).split())


def extract(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Rows of page_id, url, text and n_chars (code points) for each row of ``pages``.

    A null html gives an empty text.  Repeated rows each get a row, page_id and url are
    passed on as they are, and other columns are ignored.
    """
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in slices(batches, "html"):
            yield part.assign(text=[main_text(html, weights) for html in part["html"]]).drop(columns="html")

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select(F.col("page_id").cast("string"), "url", "html")
    return (rows.mapInPandas(texts, "page_id string, url string, text string")
            .select(F.col("page_id").cast(kind), "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, with weights learned from all pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return extract(pages, learn_weights(pages))
