"""Main text of web pages: the contiguous stretch of a page that scores highest.

A page is read as a sequence of words and tags. Words score positive and tags
negative, so the best stretch is the one with many words and few tags that mark a
border; one linear scan finds it. The weights come from labelled pages: those whose
author wrapped the article in an ``article`` or ``main`` element. Tags that occur
inside such articles (paragraphs, headings, line breaks) cost next to nothing, tags
that part them from the rest cost much. Words of page furniture (menus, adverts,
notices) score below zero: they never start or widen a stretch, and where the best
stretch runs across them they are left out of its text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from html import unescape
from typing import Any, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled pages that the weights are taken from.
LABELLED_SAMPLE = 500
WORD_SCORE = 1.0
FURNITURE_SCORE = -0.1
LEAST_TAG_COST, MOST_TAG_COST = 0.01, 8.0
#: Words outside articles that a kind of element needs, net of those inside, to count as furniture.
FURNITURE_ODDS = 10

#: Elements that wrap a page's article.
ARTICLES = frozenset({"article", "main"})
#: Elements that never hold an article's text.
FURNITURE_TAGS = frozenset({
    "aside", "button", "canvas", "datalist", "dialog", "footer", "form", "head", "header", "iframe", "input", "map",
    "menu", "nav", "noscript", "object", "select", "svg", "template"})
#: Words of class, id or role attributes that mark page furniture.
FURNITURE_WORDS = frozenset({
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "dialog", "footer", "header", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar",
    "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"})
#: Elements whose content is plain text up to their end tag, and no text of the page.
RAW = frozenset({"iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp"})
VOID = frozenset({"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track",
                  "wbr"})
#: Elements that run within a line: a word goes on across their tags.
INLINE = frozenset({
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"})

_TAG = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"  # comment
    r"|<(?:[!?]|/(?![a-zA-Z]))[^>]*(?:>|\Z)"  # declaration
    r"""|<(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+)(?:>|\Z)""", re.S)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")


class PageWeights(NamedTuple):
    """Cost of each tag, and the attribute words that mark page furniture."""

    tag_costs: dict[str, float]
    furniture: frozenset[str]


UNTRAINED = PageWeights({}, FURNITURE_WORDS)


class Run(NamedTuple):
    """A text, the state of the element around it, and the tag that follows it with that element's state."""

    text: str
    state: Any
    tag: str
    tag_state: Any


def read_page(html: str, root: Any, enter: Callable[[Any, str, frozenset[str]], Any]) -> Iterator[Run]:
    """The page's texts and tags in order, each with the state of its element.

    ``enter`` gives an element's state from its parent's state, its name and the words of
    its class, id and role. Tags may be missing or cross each other: an end tag closes
    the elements opened since its start tag, and one without a start tag closes nothing.
    """
    place, open_elements, names = 0, [("", root)], Counter()
    while tag := _TAG.search(html, place):
        text, place = html[place:tag.start()], tag.end()
        name, state = (tag["name"] or "").lower(), open_elements[-1][1]
        if not name:
            yield Run(text, state, "", state)
        elif tag["end"]:
            own = state
            if names[name]:
                closed = ""
                while closed != name:
                    closed, own = open_elements.pop()
                    names[closed] -= 1
            yield Run(text, state, name, own)
        else:
            marks = _MARKS.findall(tag["rest"]) if "=" in tag["rest"] else ()
            own = enter(state, name, frozenset(_WORDS.findall(" ".join(map("".join, marks)).lower())))
            yield Run(text, state, name, own)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(html, place)
                place = end.start() if end else len(html)
            elif name not in VOID:
                open_elements.append((name, own))
                names[name] += 1
    yield Run(html[place:], open_elements[-1][1], "", open_elements[-1][1])


def _is_furniture(parent: bool, name: str, words: frozenset[str], in_article: bool, known: frozenset[str]) -> bool:
    if name in ARTICLES:
        return not known.isdisjoint(words)
    heading = in_article and name == "header"  # an article's own header holds its title
    return parent or (name in FURNITURE_TAGS and not heading) or not known.isdisjoint(words)


def count_labels(html: str) -> Counter:
    """How often tags and attribute words occur inside and outside the article, page furniture aside."""
    found: Counter = Counter()

    def enter(parent, name, words):
        furniture, inside, _ = parent
        return (_is_furniture(furniture, name, words, inside, FURNITURE_WORDS), inside or name in ARTICLES,
                words if name not in ARTICLES else frozenset())

    for run in read_page(html, (False, False, frozenset()), enter):
        furniture, inside, words = run.state
        if not furniture and words:
            n = len(run.text.split())
            found.update({("word", w, inside): n for w in words})
        furniture, inside, _ = run.tag_state
        if run.tag and not furniture:
            found["tag", run.tag, inside and run.tag not in ARTICLES] += 1
    return found


def weights_from_counts(counts: dict[tuple[str, str, bool], int]) -> PageWeights:
    """A tag costs the logarithm of how much more often it is outside articles than inside."""
    costs, furniture = {}, set(FURNITURE_WORDS)
    for kind, name, _ in counts:
        inside, outside = (counts.get((kind, name, side), 0) + 1 for side in (True, False))
        if kind == "tag":
            costs[name] = min(MOST_TAG_COST, max(LEAST_TAG_COST, math.log(outside / inside)))
        elif outside > FURNITURE_ODDS * inside:
            furniture.add(name)
    return PageWeights(costs, frozenset(furniture))


def train_page_weights(pages: DataFrame, html_col: str = "html", sample: int = LABELLED_SAMPLE) -> PageWeights:
    """Weights from about ``sample`` different pages with an ``article`` or ``main`` element.

    Takes the pages whose hash lies in a range wide enough for that many; copies of a
    page count once. Only counts of tags and attribute words reach the driver. Without
    such pages all tags cost alike and the built-in marks of page furniture hold.
    """

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total = sum(map(count_labels, batch["html"]), Counter())
            yield pd.DataFrame([(*key, n) for key, n in total.items()], columns=["kind", "name", "inside", "n"])

    html = F.col(html_col)
    labelled = pages.where(html.rlike(r"(?i)<(article|main)[\s>]")).select(html.alias("html"), F.xxhash64(html).alias("hash"))
    different = labelled.agg(F.approx_count_distinct("hash")).first()[0]
    range_end = int((min(1.0, sample / max(different, 1)) - 0.5) * ((1 << 64) - 2048))
    chosen = labelled.where(F.col("hash") <= range_end).groupBy("hash").agg(F.first("html").alias("html"))
    found = (chosen.select("html").mapInPandas(counts, "kind string, name string, inside boolean, n long")
             .groupBy("kind", "name", "inside").agg(F.sum("n").alias("n")).collect())
    return weights_from_counts({(r["kind"], r["name"], r["inside"]): r["n"] for r in found})


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end (exclusive) of the contiguous stretch with the largest sum; empty if no score is positive."""
    if not len(scores) or scores.max() <= 0:
        return 0, 0
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = sums[1:] - np.minimum.accumulate(sums[:-1])
    end = int(gains.argmax()) + 1
    return int(sums[:end].argmin()), end


def main_text(html: str | None, weights: PageWeights = UNTRAINED) -> str:
    """The page's article: its blocks in order, parted by one space, with character references decoded.

    White space within a block becomes one space. Empty for a null page or one without text.
    """

    def enter(parent, name, words):
        furniture, in_article = parent
        return _is_furniture(furniture, name, words, in_article, weights.furniture), in_article or name in ARTICLES

    scores, texts = [], []
    for run in read_page(html or "", (False, False), enter):
        counts = not run.state[0]
        scores += [len(run.text.split()) * (WORD_SCORE if counts else FURNITURE_SCORE),
                   FURNITURE_SCORE if run.tag_state[0] else -weights.tag_costs.get(run.tag, LEAST_TAG_COST)]
        texts += [unescape(run.text) if counts else " ", "" if run.tag in INLINE or not run.tag else " "]
    start, end = best_stretch(np.array(scores))
    return " ".join("".join(texts[start:end]).split())


def extracted_text(html: Column, weights: PageWeights) -> Column:
    """String column: the main text of each page."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, weights) for page in pages], dtype=object)

    return extract(html)
