"""Main text of web pages, from parser events and text-to-tag ratios.

The standard library's parser streams a page's events into lines, one per block
of text, each with its ratio of text to tags. Ratios are smoothed with a
Gaussian, and lines above a threshold form the clusters of running text. They
point out the element that holds the article; its lines are the result, short
ones included, without the parts that are never article text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog embed fieldset footer form head header iframe input menu nav noscript object script select style svg template textarea title video".split()
)
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of class and id names that mark menus, notices, adverts and reader comments.
NAMES = frozenset(
    """ad ads adbox adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies
    disqus dropdown footer gdpr header masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination
    popup promo promotion related replies reply respond share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget widgets""".split()
)
# Elements that can hold an article.
HOLDERS = frozenset("article body div html main section table tbody td tr".split())
# Blocks that end where the next one of their kind, or their parent, goes on.
SELF_CLOSING = {"p": frozenset("p".split()), "li": frozenset("li p".split()), "td": frozenset("td th p".split()), "tr": frozenset("tr td th p".split())}

#: Standard deviation of the Gaussian, in lines, and where it is cut off.
SIGMA, RADIUS = 1.0, 3
#: The share of running text that the article's element must hold: of several <article> or <main> elements, and of others.
HELD, HELD_UNNAMED = 0.7, 0.9


@dataclass
class Line:
    holder: int
    text: str
    tags: int


@dataclass
class Holder:
    parent: int
    kind: str
    depth: int


@dataclass
class Element:
    tag: str
    holder: int
    skipped: bool


@dataclass
class _Page(HTMLParser):
    """Collects the lines of a page and the elements that hold them.

    With ``wrapped``, forms and elements named like a menu or a notice are read too, except inside
    an article: they may hold the whole page.
    """

    wrapped: bool = False
    lines: list[Line] = field(default_factory=list)
    holders: list[Holder] = field(default_factory=lambda: [Holder(-1, "html", 0)])

    def __post_init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Element("", 0, False)]
        self.parts: list[str] = []
        self.tags = 1

    def _end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(self.open[-1].holder, text, self.tags))
            self.tags = 1
        self.parts = []

    def _close(self, at: int) -> None:
        self._end_line()
        del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                self.parts.append(" " if tag == "br" else "")
                return
        else:
            self._end_line()
            for kind in SELF_CLOSING.get(tag, ("p",) if tag not in VOID else ()):
                if self.open[-1].tag == kind:
                    self._close(len(self.open) - 1)
        if tag in VOID:
            return
        top = self.open[-1]
        holder = top.holder
        if tag in HOLDERS:
            holder = len(self.holders)
            self.holders.append(Holder(top.holder, tag, self.holders[top.holder].depth + 1))
        nested = self.holders[top.holder].kind == "article" or (self.wrapped and any(e.tag == "article" for e in self.open))
        self.open.append(Element(tag, holder, top.skipped or self._is_skipped(tag, attrs, nested)))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """A marked section is a comment that ends at the next ``>``, whatever it says."""
        return self.rawdata.find(">", i) + 1 or -1

    def _is_skipped(self, tag: str, attrs: list[tuple[str, str | None]], nested: bool) -> bool:
        if self.wrapped and not nested and (tag == "form" or tag not in SKIPPED):
            return False
        if tag in SKIPPED:
            return True
        if tag in ("html", "body", "main") or (tag == "article" and not nested):
            return False
        given = dict(attrs)
        if "hidden" in given or (given.get("role") or "").lower() in ROLES:
            return True
        names = f"{given.get('class') or ''} {given.get('id') or ''}"
        return not NAMES.isdisjoint(re.split(r"[^a-z]+", names.lower()))

    def handle_endtag(self, tag: str) -> None:
        self.tags += 1
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                if tag in INLINE:
                    del self.open[at:]
                else:
                    self._close(at)
                return
            if tag in INLINE and self.open[at].tag not in INLINE:
                return  # inline elements don't end the blocks around them

    def handle_data(self, data: str) -> None:
        if not self.open[-1].skipped:
            self.parts.append(data)

    def finish(self) -> None:
        self.close()
        self._end_line()


def smoothed(values: np.ndarray) -> np.ndarray:
    """Gaussian smoothing over neighbouring lines; the ends repeat."""
    steps = np.arange(-RADIUS, RADIUS + 1)
    weights = np.exp(-(steps**2) / (2 * SIGMA**2))
    return np.convolve(np.pad(values, RADIUS, "edge"), weights / weights.sum(), "valid")


def main_text(html: str | None) -> str:
    """The article's lines, joined by newlines; empty for null, empty or textless pages.

    If nothing is left without menus, notices and forms, one of them was a wrapper around the page, and it is read again with them.
    """
    return _article(html or "", False) or _article(html or "", True)


def _article(html: str, wrapped: bool) -> str:
    page = _Page(wrapped=wrapped)
    page.feed(html)
    page.finish()
    if not page.lines:
        return ""
    ratios = smoothed(np.array([len(line.text) / line.tags for line in page.lines]))
    running = ratios >= ratios.std()
    held = np.zeros(len(page.holders))
    for line, is_running in zip(page.lines, running, strict=True):
        held[line.holder] += len(line.text) * is_running
    for i in range(len(held) - 1, 0, -1):  # parents come before what they hold
        held[page.holders[i].parent] += held[i]
    named = [i for i, h in enumerate(page.holders) if h.kind in ("article", "main")]
    pool = named or range(len(held))
    enough = (HELD if named else HELD_UNNAMED) * max(held[i] for i in pool)
    chosen = max((i for i in pool if held[i] >= enough), key=lambda i: page.holders[i].depth)
    inside = []
    for i, holder in enumerate(page.holders):
        inside.append(i == chosen or (i > 0 and inside[holder.parent]))
    return "\n".join(line.text for line in page.lines if inside[line.holder])


def extract_text(html: Column) -> Column:
    """Main text of each page as a column."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return extract(html)
