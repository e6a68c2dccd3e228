"""Main text of web pages.

The standard library's parser turns a page into a stream of events, from which
text blocks are built, one line each. A line with much text per tag is likely
to be content; the ratios are smoothed along the page, so that a short line
between long ones counts with them, and the regions of the page that hold the
lines above the threshold are returned whole.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that start and end a block of text.
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset "
             "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol "
             "optgroup option p pre search section summary table tbody tfoot thead tr ul".split())
# Elements whose text is never part of an article.
SKIPPED = set("applet aside audio button canvas datalist dialog footer form frameset head iframe map math menu "
              "nav noembed noframes noscript object script select style svg template textarea title "
              "video".split())
# Words in an element's class, id or role that mark it as something beside the article.
ASIDE_WORDS = set("ad ads adv advert adverts advertisement advertisements banner breadcrumb breadcrumbs comment "
                  "comments complementary contentinfo cookie cookies consent disqus footer masthead menu modal nav "
                  "navbar navigation newsletter notice pagination popup promo promoted related respond search share "
                  "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Class, id or role of the readers' comments below an article, which are often article elements too.
COMMENTS = {"comment", "comments"}
# Elements that bound a region of the page.
REGIONS = set("article body div main section td".split())
# Width of the smoothing, in lines.
SIGMA = 1.0


class Line(NamedTuple):
    text: str
    tags: int
    region: int
    in_article: bool
    # Whether an element marked as something beside the article holds the line.
    marked: bool = False


class Block(NamedTuple):
    """A line as it is read: each part of its text with the innermost marked element around it."""
    parts: list[tuple[int, str]]
    tags: int
    region: int
    in_article: bool


class LineParser(HTMLParser):
    """Collects the text lines of a page, without those of skipped elements.

    An element marked by its class, id or role is skipped too, unless it turns
    out to hold an article: then the words describe the layout around it. If
    nothing else has text, marked elements count like all others.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.blocks: list[Block] = []
        self.stack: list[tuple[str, bool, int, bool, int]] = []
        self.depth: Counter[str] = Counter()
        self.parts: list[tuple[int, str]] = []
        self.tags = self.regions = 0
        # The marked element around each marked element, and those that hold an article; 0 is the page.
        self.around = [0]
        self.holders = {0}
        self.article_seen = False

    def inside(self) -> tuple[bool, int, bool, int]:
        """Whether the place is skipped, its region, whether an article or main element holds it, its marked element."""
        return self.stack[-1][1:] if self.stack else (False, 0, False, 0)

    def end_line(self) -> None:
        if self.parts:
            _, region, in_article, _ = self.inside()
            self.blocks.append(Block(self.parts, self.tags, region, in_article))
            self.tags = 0
        self.parts = []

    def lines_within(self, shown: set[int]) -> list[Line]:
        """The lines of text that stand directly in these marked elements; tags of the others count with the next line."""
        lines, tags = [], 0
        for block in self.blocks:
            tags += block.tags
            parts = [(mark, part) for mark, part in block.parts if mark in shown]
            text = " ".join("".join(part for _, part in parts).split())
            if text:
                lines.append(Line(text, tags, block.region, block.in_article, any(mark for mark, _ in parts)))
                tags = 0
        return lines

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in BLOCKS:
            if self.stack and self.stack[-1][0] == "p":
                self.handle_endtag("p")
            self.end_line()
        elif tag in ("br", "td", "th"):
            self.parts.append((self.inside()[3], " "))
        if tag in VOID:
            return
        skipped, region, in_article, mark = self.inside()
        words = {word for name, value in attrs if name in ("class", "id", "role") and value
                 for word in re.split(r"[^a-z0-9]+", value.lower())}
        # A header inside an article holds the article's own heading.
        names = {name for key, value in attrs if key in ("class", "id", "role") and value
                 for name in value.lower().split()}
        skipped = skipped or tag in SKIPPED or (tag == "header" and not in_article) or (
            tag not in ("html", "body", "main") and self.article_seen and not COMMENTS.isdisjoint(names))
        if tag in ("article", "main"):
            holder = mark
            while not skipped and holder not in self.holders:
                self.holders.add(holder)
                holder = self.around[holder]
            self.article_seen = self.article_seen or (tag == "article" and not skipped)
        elif tag not in ("html", "body") and not ASIDE_WORDS.isdisjoint(words):
            self.around.append(mark)
            mark = len(self.around) - 1
        if tag in ("article", "main") and not in_article:
            in_article = True
            self.regions = region = self.regions + 1
        elif tag in REGIONS and not in_article:
            self.regions = region = self.regions + 1
        self.stack.append((tag, skipped, region, in_article, mark))
        self.depth[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        # A slash does not close an element in HTML.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if tag in BLOCKS:
            self.end_line()
        if self.depth[tag]:
            while True:
                closed = self.stack.pop()[0]
                self.depth[closed] -= 1
                if closed == tag:
                    break

    def handle_data(self, data: str) -> None:
        skipped, _, _, mark = self.inside()
        if not skipped:
            self.parts.append((mark, data))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """HTML has no marked sections: like browsers, skip to the next ``>``."""
        return self.parse_bogus_comment(i, 0)

    def close(self) -> None:
        super().close()
        self.end_line()
        self.lines = self.lines_within(self.holders) or self.lines_within(set(range(len(self.around))))


def content_lines(lines: list[Line]) -> list[Line]:
    """The lines of the regions that hold smoothed text-to-tag ratios above the threshold."""
    # An article in a marked element may be a teaser: it does not rule out the text around it.
    if any(line.in_article and not line.marked for line in lines):
        lines = [line for line in lines if line.in_article]
    if not lines:
        return []
    ratios = np.array([len(line.text) / max(1, line.tags) for line in lines])
    reach = int(3 * SIGMA)
    weights = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SIGMA) ** 2)
    smooth = np.convolve(ratios, weights, mode="full")[reach:reach + len(ratios)]
    smooth /= np.convolve(np.ones(len(ratios)), weights, mode="full")[reach:reach + len(ratios)]
    # Ratios split into two clusters at their standard deviation; the highest is always content.
    threshold = min(smooth.std(), smooth.max())
    regions = {line.region for line, ratio in zip(lines, smooth) if ratio >= threshold}
    return [line for line in lines if line.region in regions]


def main_text(html: str | None) -> str:
    """The page's main text, one block per line; empty for a null or textless page.

    Character references are decoded and white space inside a block becomes
    one space. Broken markup is read as far as the parser can follow it.
    """
    parser = LineParser()
    parser.feed(html or "")
    parser.close()
    return "\n".join(line.text for line in content_lines(parser.lines))


def main_text_column(html: Column) -> Column:
    """``main_text`` of a string column."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield batch.map(main_text, na_action=None).astype(object)

    return extract(F.coalesce(html, F.lit("")))
