"""The main text of web pages, as a maximum-scoring subsequence.

A page is a sequence of words and tags. Words score positive where articles
have their words, tags negative, and the stretch with the highest total is the
article. One linear scan finds it.

The scores come from pages that mark their article themselves (``article`` or
``main``): for words by the element they stand in, for tags by name, the log of
how much more often they occur inside than outside. They apply to all pages.
Parts that are never text (menus, side columns, notices, adverts, forms, reader
comments, scripts) are known by element, class or id; their words count against
a stretch and are left out of the text.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripgraph.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|textarea|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[/!?a-z][^>]*(?:>|\Z)|([^<]++|<)", re.S | re.I)
NAMED = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Elements that hold no article text.
ASIDE = {"nav", "footer", "aside", "form", "menu", "button", "select", "dialog", "head"}
#: Words in classes and ids of such parts.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie",
    "cookies", "disqus", "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "popup",
    "promo", "promoted", "related", "replies", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe",
    "toolbar", "widget",
}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HOLDERS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "td", "th", "dd", "dt", "blockquote", "pre", "figcaption", "div", "section", "a"}
#: Scores before any page is seen: (inside, outside) counts.
WORD_PRIOR, TAG_PRIOR = (3.0, 1.0), (1.0, 1.5)
#: What a stretch pays for each word and tag of a part that is left out: an article may go on behind a short notice.
CROSSED = -0.2


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    return name not in ("body", "html", "article", "main") and any(
        part in ASIDE_NAMES for found in NAMED.findall(attributes) for part in re.split(r"[^a-z]+", "".join(found).lower()))


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, text, aside, marked) for each text and tag.

    ``kind`` is ``tag:name``, or ``in:element`` for a text; ``aside`` tells that
    it lies in a part that holds no article text, ``marked`` that it lies in an
    element that marks the article.
    """
    open_: list[tuple[str, bool, bool]] = [("", False, False)]
    for match in TOKEN.finditer(page):
        _, closing, name, attributes, text = match.groups()
        _, aside, marked = open_[-1]
        if text:
            holder = next((n for n, *_ in reversed(open_) if n in HOLDERS), "div")
            yield f"in:{holder}", text, aside, marked
        elif name:
            name = name.lower()
            if closing:
                at = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == name), 0)
                if at:
                    del open_[at:]
            elif name in ("article", "main", "body"):  # what was left open before it has ended
                open_.append((name, name == "article" and aside and marked, marked or name != "body"))
            elif name not in VOID and not attributes.endswith("/"):
                if name in ("p", "li") and open_[-1][0] == name:
                    open_.pop()
                open_.append((name, open_[-1][1] or _is_aside(name, attributes, marked), open_[-1][2]))
            yield f"tag:{name}", "", aside or open_[-1][1], marked


def counts(page: str | None) -> Counter:
    """(kind, inside the article) -> words or tags, of a page that marks its article; nothing of others."""
    seen = Counter()
    for kind, text, aside, marked in tokens(page or ""):
        known = kind if kind.startswith("in:") or kind[4:] in INLINE | HOLDERS | ASIDE else "tag:other"
        seen[known, marked and not aside] += len(text.split()) if text else kind.startswith("tag:")
    return seen if any(inside for _, inside in seen) else Counter()


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """The text of the best stretch of ``page``: blocks joined by line ends, white space within a block as one blank."""
    best, total, start, stretch = 0.0, 0.0, 0, (0, 0)
    seen = list(tokens(page or ""))
    for k, (kind, text, aside, _) in enumerate(seen):
        if text:
            words = len(text.split())
            score = CROSSED * words if aside else words * max(0.1, scores.get(kind, 1.0))
        else:
            score = CROSSED if aside else min(-0.01, scores.get(kind, scores.get("tag:other", -0.2)))
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, stretch = total, (start, k + 1)
    blocks, block = [], []
    for kind, text, aside, _ in seen[slice(*stretch)]:
        if text and not aside:
            block.append(text)
        elif kind == "tag:br":
            block.append(" ")
        elif not text and kind[4:] not in INLINE:
            blocks.append("".join(block))
            block = []
    blocks.append("".join(block))
    clean = (" ".join(html.unescape(b).split()) for b in blocks)
    return "\n".join(b for b in clean if b)


def learned_scores(pages: DataFrame) -> dict[str, float]:
    """Scores by kind from all ``pages`` (html) that mark their article; there are as many kinds as element names listed here."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                total.update(counts(page))
        kinds = list(total)
        yield pa.record_batch({"kind": pa.array([k for k, _ in kinds], pa.string()), "inside": pa.array([i for _, i in kinds], pa.bool_()),
                               "n": pa.array([total[k] for k in kinds], pa.int64())})

    seen = {(kind, inside): n for kind, inside, n in pages.select("html").mapInArrow(count, "kind string, inside boolean, n long")
            .groupBy("kind", "inside").agg(F.sum("n")).collect()}
    scores = {}
    for kind in {k for k, _ in seen}:
        inside, outside = WORD_PRIOR if kind.startswith("in:") else TAG_PRIOR
        score = math.log((seen.get((kind, True), 0) + inside) / (seen.get((kind, False), 0) + outside))
        scores[kind] = max(-3.0, min(3.0, score))
    return scores


def with_main_text(pages: DataFrame, name: str = "text") -> DataFrame:
    """``pages`` (html, ...) with its main text as column ``name``; empty for a null page or one without text."""
    scores = learned_scores(pages)

    @F.arrow_udf(StringType())
    def extract(rows: pa.Array) -> pa.Array:
        return pa.array([main_text(page, scores) for page in rows.to_pylist()], pa.string())

    return pages.withColumn(name, extract("html"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored page: its main text and that text's length."""
    return (with_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")))
