"""Main text of web pages from text-to-tag ratios.

The standard library's parser streams a page's events.  They are folded into lines, one for
each block of text.  A line's ratio is its text outside links over the tags around it.  Ratios
are smoothed with a Gaussian, so a short paragraph between long ones stays above the threshold,
which is their standard deviation.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import slices
from ledgerline.sources.tables import read_table

# elements that never hold an article's own text
ASIDE_TAGS = {
    "head", "script", "style", "noscript", "template", "nav", "header", "footer", "aside", "form",
    "button", "select", "textarea", "iframe", "svg", "canvas", "object", "dialog", "menu",
}
# what a class, id or role calls such an element
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
    "comment", "comments", "complementary", "consent", "contentinfo", "cookie", "cookies",
    "disqus", "footer", "header", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "promoted", "related", "replies", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "widget",
}
# words that say how an element is laid out, not what it is: an "ad-box" is an ad
LAYOUT_NAMES = {
    "area", "bar", "block", "bottom", "box", "buttons", "container", "content", "form", "group",
    "holder", "icons", "inner", "item", "items", "left", "links", "list", "outer", "panel", "right",
    "row", "section", "slot", "text", "thread", "top", "unit", "wrap", "wrapper",
}
ARTICLE_TAGS = {"article", "main"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
    "track", "wbr",
}
BLOCK_TAGS = ASIDE_TAGS | ARTICLE_TAGS | {
    "address", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "html", "li",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr",
    "ul",
}
CELL_TAGS = {"td", "th"}
ROW_GROUP_TAGS = {"tbody", "tfoot", "thead"}
# blocks that may stand inside a paragraph or only inside a table
KEEP_PARAGRAPH = {
    "head", "script", "style", "noscript", "template", "button", "select", "textarea", "iframe",
    "svg", "canvas", "object", "html", "body", "caption", "tr", *CELL_TAGS, *ROW_GROUP_TAGS,
}
PARAGRAPH_LIMITS = {"table", "caption", "button", "object", "template", *CELL_TAGS}
ITEM_LIMITS = BLOCK_TAGS - {"address", "div", "p"}
# start tags that close open elements without an end tag, and where the search for those stops
IMPLIED_ENDS = {
    "li": ({"li"}, ITEM_LIMITS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, ITEM_LIMITS)),
    **dict.fromkeys(CELL_TAGS, (CELL_TAGS | {"caption"}, {"table"})),
    "tr": (CELL_TAGS | {"caption", "tr"}, {"table"}),
    **dict.fromkeys(ROW_GROUP_TAGS, (CELL_TAGS | ROW_GROUP_TAGS | {"caption", "tr"}, {"table"})),
}
NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SMOOTHING = np.exp(-0.5 * (np.arange(-3, 4) / 1.5) ** 2)


def names_of(tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
    """What an element is called: the last word of each class, id and role.

    A "share-price" is a price and "userComments" are comments.  Words for the layout are passed
    over.  A heading's id only repeats its text.
    """
    names = set()
    for kind, value in attrs:
        if value and (kind in ("class", "role") or kind == "id" and tag not in HEADINGS):
            for name in value.split():
                words = [w.lower() for w in NAME_PARTS.findall(name)]
                while len(words) > 1 and words[-1] in LAYOUT_NAMES:
                    words.pop()
                names.update(words[-1:])
    return names


class PageLines(HTMLParser):
    """Collects ``lines``: text, text outside links, tags, article number and whether aside.

    Marks inside an article belong to it; text outside all articles has number 0.  Articles that
    only a class or id calls "main" have negative numbers; those around a marked article are
    ``confirmed``.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, bool]] = []
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]
        self._held: Counter[str] = Counter()  # open elements by tag
        self._articles = self._tags = self._linked = 0
        self.confirmed: set[int] = set()
        self._text: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag in IMPLIED_ENDS:
                self._close_open(*IMPLIED_ENDS[tag])
            if tag not in KEEP_PARAGRAPH:
                self._close_open({"p"}, PARAGRAPH_LIMITS)
        elif tag in ("br", "img"):
            self._text.append(" ")
        self._tags += 1
        if tag in VOID_TAGS:
            return
        _, article, aside = self._open[-1]
        names = names_of(tag, attrs)
        if tag in ARTICLE_TAGS or ("role", "main") in attrs:
            if article < 0:
                self.confirmed.add(article)
            elif not article:
                self._articles += 1
                article = self._articles
        elif not article and "main" in names and tag != "body":
            self._articles += 1
            article = -self._articles
        aside = aside or tag in ASIDE_TAGS or (tag not in ("html", "body", *ARTICLE_TAGS)
                                               and not names.isdisjoint(ASIDE_NAMES)
                                               or "comment" in names)
        self._held[tag] += 1
        self._open.append((tag, article, aside))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # a slash closes nothing in HTML
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] == tag:
                self._close_from(depth)
                return
            if self._open[depth][0] in ("table", "body") and tag not in ("table", "body", "html"):
                return

    def _close_open(self, tags: set[str], limits: set[str]) -> None:
        """Close the outermost open element of ``tags`` that no element of ``limits`` holds off."""
        if not any(self._held[t] for t in tags):
            return
        found = 0
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth][0] in tags:
                found = depth
            elif self._open[depth][0] in limits:
                break
        if found:
            self._close_from(found)

    def _close_from(self, depth: int) -> None:
        self._held.subtract([t for t, _, _ in self._open[depth:]])
        del self._open[depth:]

    def handle_data(self, data: str) -> None:
        self._text.append(data)
        if self._held["a"]:
            self._linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # sections that are not CDATA are comments in HTML
        return self.parse_bogus_comment(i)

    def _end_line(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            _, article, aside = self._open[-1]
            self.lines.append((text, max(len(text) - self._linked, 0), self._tags, article, aside))
            self._tags = 0
        self._text, self._linked = [], 0

    def close(self) -> None:
        super().close()
        self._end_line()


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by line breaks.

    White space inside a block becomes one space.  A region is what lies between more than two
    lines of links in a row; it also ends with an article that the page marks.  Each region that
    reaches the threshold, as a whole or in one of its lines, is taken whole.  Text outside the
    marked articles is left out, unless they are marked by a class or id alone and hold the
    smaller part of the text.
    """
    page = PageLines()
    page.feed(html or "")
    page.close()
    # an aside inside the text neither parts it nor lowers the ratios around it
    lines = [x for x in page.lines if not x[4]]
    if not lines:
        return ""
    own = np.array([x[1] for x in lines], float)
    tags = np.array([max(x[2], 1) for x in lines])
    ratio = own / tags
    weight = np.convolve(np.ones(len(lines)), SMOOTHING, "full")[3:-3]
    smooth = np.convolve(ratio, SMOOTHING, "full")[3:-3] / weight
    article = np.array([-x[3] if x[3] in page.confirmed else x[3] for x in lines])
    if article.max() <= 0 and own[article < 0].sum() < own[article == 0].sum():
        article[:] = 0
    elif article.max() > 0:
        article = np.maximum(article, 0)
    article = np.abs(article)
    inside = (article > 0) | (not article.any())
    # a line of links alone is never content, however close it stands to the text
    own_text = inside & ((ratio > 0) | (ratio[inside].max() == 0))
    least = min(smooth.std(), smooth[own_text].max())
    content = own_text & (smooth >= least)
    at = np.flatnonzero(own_text)
    parted = (np.diff(np.cumsum(~own_text)[at]) > 2) | (np.diff(article[at]) != 0)
    keep = np.zeros(len(lines), bool)
    for region in np.split(at, np.flatnonzero(parted) + 1):
        begin, end = region[0], region[-1] + 1
        # tags opened before the first line's own stand around the region, not in it
        inner = tags[begin + 1:end].sum() + 1
        keep[begin:end] = content[begin:end].any() or own[begin:end].sum() >= least * inner
    return "\n".join(x[0] for x, k in zip(lines, keep, strict=True) if k)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, _, _ in slices(batches, "html"):
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:2],
             pa.array([main_text(h) for h in batch.column("html").to_pylist()], pa.string())],
            names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  A null,
    empty or textless page has an empty text.  Repeated rows are returned as often as they come.
    """
    return (pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
            .mapInArrow(_texts, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every fetched web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
