"""Extract the main text of web pages.

The standard library's parser streams a page's events into blocks, the texts
between block-level tags.  Elements without running text, such as scripts, styles
and the controls of forms, are left out as they stream by.  So are the likely
surroundings of the main text: menus, page headers, footers, sidebars, forms, and
elements whose role, class or id says that they are adverts, notices or reader
comments.

Such a name can also stand on a wrapper of the whole page, as in a form around the
body or ``class="has-sidebar"``.  An element that holds the page's main element, its
chief article or most of its text is therefore read like any other.  Text in links
and in reader comments does not count for this.

The other blocks are judged together.  A block's text-to-tag ratio is its number
of characters for each tag in it.  The ratios are smoothed over neighbouring
blocks with a Gaussian kernel, and blocks above a threshold, a share of the
ratios' standard deviation both before and after, form clusters of content.  A region of the page, an
article or else the nearest enclosing container, is kept whole when a cluster
touches it, so short paragraphs and headings in it stay.  A page without any such
region keeps all of its blocks.

Null and empty pages give an empty text.  Rows are handled one by one.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from reelhouse.llm.batches import add_columns, read_corpus, texts

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
CLOSED_BY_THEMSELVES = set("p li dt dd tr td th option".split())
# Elements without running text.
TEXTLESS = set("script style noscript template title button select textarea iframe svg canvas object".split())
# Elements that can stand inside a line of text.
IN_LINES = INLINE | TEXTLESS | set("audio input math meter output picture progress rb rp rt rtc ruby video".split())
# An open item or cell belongs to the innermost of these.
SCOPES = TEXTLESS | set("table ul ol dl menu".split())
# Elements whose class and id tell what they hold; in others, names speak of style or are targets of links.
NAMED = set("aside div dl figure header li ol section table tbody td th tr ul".split())
# Elements that surround the main text.
LEFT_OUT = set("nav footer aside form dialog menu".split())
LEFT_OUT_ROLES = set("navigation banner contentinfo complementary search alert alertdialog dialog menu menubar toolbar".split())
# Words of class and id attributes that mark adverts, notices, menus and comments.
LEFT_OUT_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disclaimer disqus footer masthead menu modal nav navbar navigation newsletter notice notices popup promo promotion "
    "related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Labels of reader comments; class="comments-open" only says that there can be some.
COMMENTS = re.compile(r"(?:^|\s)(?:comments?|reply|replies|disqus)(?![a-z]|[-_](?:open|closed|on|off)\b)")
CONTAINERS = set("body div section td".split())
# Open elements to look through for an item or cell that a new one ends.
DEPTH = 8


class Span(NamedTuple):
    """An element: its place among the start tags, those up to its end, and its characters outside links."""

    tag: str
    first: int
    last: int
    chars: int

    def holds(self, other: Span) -> bool:
        return self.first <= other.first and other.last <= self.last


class Blocks(HTMLParser):
    """Collects a page's blocks: text, number of tags, and region.

    ``wrappers`` are the places among the start tags of elements to read whatever their names say.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.started = self.chars = self.uncounted = 0
        self.starts: list[tuple[int, int, bool, bool]] = []
        self.surroundings: list[Span] = []
        self.bodies: list[Span] = []
        self.open: list[str] = []
        self.open_tags: Counter[str] = Counter()
        self.regions = [0]
        self.articles = 0
        self.count = 0
        self.skipped_from: int | None = None
        self.parts: list[str] = []
        self.tags = 1
        self.blocks: list[tuple[str, int, int]] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, self.regions[-1]))
        self.parts, self.tags = [], 1

    def left_out(self, tag: str, values: dict[str, str]) -> bool:
        names = set(re.split(r"[^a-z]+", values.get("class", "")))
        # The id of a section is often the heading's text, as in id="related-work", so it counts as a whole.
        names |= {values.get("id", "")} if tag == "section" else set(re.split(r"[^a-z]+", values.get("id", "")))
        return (
            tag in LEFT_OUT
            or tag == "header" and not self.articles
            or "hidden" in values
            or values.get("role") in LEFT_OUT_ROLES
            or tag in NAMED and not names.isdisjoint(LEFT_OUT_NAMES)
            or tag == "article" and not names.isdisjoint({"comment", "comments", "reply"})
        )

    def ends(self, tag: str) -> bool:
        """Whether a ``tag`` is open that a new element ends, as a new cell ends the one before it."""
        for last in reversed(self.open[-DEPTH:]):
            if last == tag:
                return True
            if last in SCOPES:
                return False
        return False

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Passes over ``<![...``, which browsers read as a comment when it is broken."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_LINES:
            if tag in CLOSED_BY_THEMSELVES and self.ends(tag):
                self.close_to(tag)
            elif self.ends("p"):
                self.close_to("p")
            if self.skipped_from is None:
                self.end_block()
        self.tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in VOID:
            return
        values = {name: (value or "").lower() for name, value in attrs}
        left_out = tag not in TEXTLESS and self.left_out(tag, values)
        uncounted = tag in TEXTLESS or tag == "a" or left_out and any(COMMENTS.search(values.get(name, "")) for name in ("class", "id"))
        self.started += 1
        self.starts.append((self.started, self.chars, left_out, uncounted))
        self.uncounted += uncounted
        if self.skipped_from is None and (tag in TEXTLESS or left_out and self.started not in self.wrappers):
            self.skipped_from = len(self.open)
        if tag in ("article", "main"):
            self.articles += 1
        if tag in ("article", "main") and self.articles == 1 or tag in CONTAINERS and not self.articles:
            self.count += 1
            self.regions.append(self.count)
        else:
            self.regions.append(self.regions[-1])
        self.open.append(tag)
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        if self.open_tags[tag]:
            self.close_to(tag)

    def close_to(self, tag: str) -> None:
        """Closes the innermost open ``tag`` and all that is open in it."""
        while self.open:
            last = self.open.pop()
            self.open_tags[last] -= 1
            first, before, left_out, uncounted = self.starts.pop()
            self.uncounted -= uncounted
            span = Span(last, first, self.started, self.chars - before)
            if left_out:
                self.surroundings.append(span)
            if last in ("article", "main") and span.chars:
                self.bodies.append(span)
            if self.skipped_from is None and last not in IN_LINES:
                self.end_block()
            self.regions.pop()
            self.articles -= last in ("article", "main")
            if self.skipped_from == len(self.open):
                self.skipped_from = None
            if last == tag:
                break

    def handle_data(self, data: str) -> None:
        if not self.uncounted:
            self.chars += len("".join(data.split()))
        if self.skipped_from is None:
            self.parts.append(data)

    def finish(self) -> None:
        self.close()
        self.end_block()
        while self.open:
            self.close_to(self.open[-1])

    def misnamed(self) -> frozenset[int]:
        """Places of the elements that hold the main text although their names speak against it."""
        mains = [body for body in self.bodies if body.tag == "main"]
        chief = max((body for body in self.bodies if body.tag == "article"), key=lambda body: body.chars, default=None)
        found = set()
        for span in self.surroundings:
            outside = self.chars - span.chars
            if (
                any(span.holds(main) for main in mains)
                or chief and span.holds(chief) and (span.tag == "form" or chief.chars > outside)
                or span.chars > outside and all(span.holds(body) for body in mains or [chief] if body)
            ):
                found.add(span.first)
        return frozenset(found)


def smoothed(ratios: np.ndarray, sigma: float = 1.0) -> np.ndarray:
    """``ratios`` under a Gaussian kernel; blocks beyond the page's ends do not count."""
    radius = int(3 * sigma)
    kernel = np.exp(-np.arange(-radius, radius + 1) ** 2 / (2 * sigma**2))
    total = np.convolve(ratios, kernel)[radius : radius + len(ratios)]
    return total / np.convolve(np.ones(len(ratios)), kernel)[radius : radius + len(ratios)]


def main_text(html: str, sigma: float = 1.0, share: float = 0.5) -> str:
    """The blocks of the page's content regions, one on each line."""
    parser = Blocks()
    parser.feed(html)
    parser.finish()
    if wrappers := parser.misnamed():
        parser = Blocks(wrappers)
        parser.feed(html)
        parser.finish()
    if not parser.blocks:
        return ""
    ratios = np.array([len(text) / tags for text, tags, _ in parser.blocks])
    content = np.minimum(ratios, smoothed(ratios, sigma)) >= share * ratios.std()
    regions = {region for (_, _, region), inside in zip(parser.blocks, content) if inside}
    return "\n".join(text for text, _, region in parser.blocks if region in regions or not regions)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` plus ``name``, the main text of each whole page."""
    return add_columns(
        pages, html, f"`{name}` string", lambda: lambda batch: [[main_text(page.decode()) for page in texts(batch, html)]]
    )


def main_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = with_main_text(read_corpus(spark, folder, "pages").select("page_id", "url", "html"))
    return found.selectExpr("page_id", "url", "text", "cast(length(text) AS bigint) AS n_chars")
