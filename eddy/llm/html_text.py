"""Main text of raw web pages by tree scoring.

Each text block earns points for its length and commas, less its share of link
text, and passes them to the containers around it: all to the nearest, half to
the next, and so on. The container with most points holds the article; it is
kept whole, with siblings that score well. Menus, headers, footers, side bars,
notices, adverts, forms and reader comments never count and are never kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eddy.sources.tables import load

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>", re.S
)
_ATTRIBUTE = re.compile(r"([\w-]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[a-z0-9]+")

# Elements whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp", "noembed", "noframes"}
# Elements inside a line of text; all others begin a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter "
    "picture progress q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr link meta "
    "base area col embed param track".split()
)
VOID = {"hr"}
CONTAINERS = {"article", "main", "section", "div", "body", "td", "center", "#page"}
ARTICLES = ("article", "main")
# An opening tag on the left ends an open element on the right.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"}, "body": {"head"},
}
LIMITS = {"ul", "ol", "dl", "table", "select", "#page"}

BOILERPLATE_TAGS = set(
    "nav header footer aside form button select fieldset menu dialog head svg canvas audio video object map".split()
)
BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alertdialog alert form menu menubar toolbar".split()
)
# Words of class and id attributes that mark an element as not part of the article.
BOILERPLATE_WORDS = set(
    "ad ads adv advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner sidebar "
    "menu nav navbar navigation breadcrumb breadcrumbs header masthead footer cookie cookies consent gdpr notice "
    "notices popup modal overlay newsletter subscribe subscription signup login share sharing social related "
    "recommended recommendations comment comments commentlist disqus respond replies widget toolbar pagination "
    "pager copyright".split()
)
# Elements of the article itself: their names say what they are about.
PROSE = set("h1 h2 h3 h4 h5 h6 p pre blockquote figure figcaption li dt dd".split())
LAYOUT_WORDS = {"has", "with", "no", "without"}


def _is_boilerplate(tag: str, attributes: str, by_name: bool) -> bool:
    if tag in BOILERPLATE_TAGS:
        return True
    if not attributes or attributes.isspace():
        return False
    named = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
    if "hidden" in named or named.get("aria-hidden") == "true":
        return True
    if "display:none" in named.get("style", "").replace(" ", "").lower():
        return True
    if named.get("role", "").lower() in BOILERPLATE_ROLES:
        return True
    if not by_name or tag in ARTICLES or tag in PROSE or tag == "body":
        return False
    words = set(_WORD.findall(f"{named.get('class', '')} {named.get('id', '')}".lower()))
    return bool(words & BOILERPLATE_WORDS) and not words & LAYOUT_WORDS


class _Page:
    """Elements of a page as parallel lists, and its text blocks in order."""

    def __init__(self, html: str, by_name: bool):
        self.tag, self.parent, self.dropped = ["#page"], [-1], [False]
        self.container = [0]  # the element itself or the nearest container around it
        self.blocks: list[tuple[int, str, int]] = []
        self._parts: list[tuple[str, bool]] = []
        self._read(html, by_name)

    def _end_block(self, element: int) -> None:
        if self._parts:
            if not self.dropped[element]:
                text = _SPACE.sub(" ", unescape("".join(p for p, _ in self._parts))).strip()
                if text:
                    linked = sum(len(p) for p, link in self._parts if link)
                    self.blocks.append((element, text, linked))
            self._parts = []

    def _read(self, html: str, by_name: bool) -> None:
        stack, in_link, at = [0], False, 0
        depth = Counter()  # open elements by tag
        lower = None
        while m := _TAG.search(html, at):
            if m.start() > at:
                self._parts.append((html[at:m.start()], in_link))
            at = m.end()
            if m[2] is None:
                continue
            tag, closing = m[2].lower(), bool(m[1])
            if tag in RAW:
                if not closing:
                    lower = html.lower() if lower is None else lower
                    end = lower.find(f"</{tag}", at) if len(lower) == len(html) else html.find(f"</{tag}", at)
                    at = len(html) if end < 0 else end
                continue
            if tag in INLINE:
                if tag == "a":
                    in_link = not closing
                elif tag == "br":
                    self._parts.append((" ", in_link))
                continue
            self._end_block(stack[-1])
            if closing:
                while depth[tag]:
                    ended = self.tag[stack.pop()]
                    depth[ended] -= 1
                    if ended == tag:
                        break
                in_link = False
                continue
            self._close_implied(stack, depth, tag)
            if tag in VOID:
                continue
            self.tag.append(tag)
            depth[tag] += 1
            self.container.append(len(self.container) if tag in CONTAINERS else self.container[stack[-1]])
            self.parent.append(stack[-1])
            self.dropped.append(self.dropped[stack[-1]] or _is_boilerplate(tag, m[3], by_name))
            stack.append(len(self.tag) - 1)
        if at < len(html):
            self._parts.append((html[at:], in_link))
        self._end_block(stack[-1])

    def _close_implied(self, stack: list[int], depth: Counter, tag: str) -> None:
        ends = CLOSES.get(tag, set())
        keep = len(stack)
        if self.tag[stack[-1]] == "p":
            keep -= 1
        if any(depth[end] for end in ends):
            for at in range(keep - 1, 0, -1):
                if self.tag[stack[at]] in ends:
                    keep = at
                    if tag != "tr":
                        break
                elif self.tag[stack[at]] in LIMITS:
                    break
        for e in stack[keep:]:
            depth[self.tag[e]] -= 1
        del stack[keep:]

    def ancestors(self, element: int) -> Iterator[int]:
        while element >= 0:
            yield element
            element = self.parent[element]

    def article(self) -> list[str]:
        points: dict[int, float] = {}
        for element, text, linked in self.blocks:
            share = (1 + text.count(",") + len(text) / 100) * max(0.0, 1 - linked / len(text))
            e = self.container[element]
            while share >= 1e-3:
                points[e] = points.get(e, 0.0) + share
                share /= 2
                if not e:
                    break
                e = self.container[self.parent[e]]
        if not points:
            return []
        best = max(points, key=lambda e: (points[e], -e))
        within = list(self.ancestors(best))
        for kind in ARTICLES:
            if named := [e for e in within if self.tag[e] == kind]:
                best = named[0]
                break
        around = self.parent[best]
        kept = {best} | {
            e for e, p in points.items()
            if around > 0 and self.parent[e] == around and self.tag[e] == self.tag[best] and p >= 0.2 * points[best]
        }
        loose = around if self.tag[best] not in ARTICLES and around > 0 else None
        inside = [False] * len(self.tag)
        for e, parent in enumerate(self.parent):
            inside[e] = e in kept or (e > 0 and inside[parent])
        return [
            text for element, text, linked in self.blocks
            # A paragraph of prose beside the best container counts as well.
            if inside[element] or (
                loose is not None and self.parent[element] == loose and self.tag[element] == "p"
                and len(text) > 80 and linked < len(text) / 4
            )
        ]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in order, joined by an empty line.

    Character references are decoded and white space inside a block becomes one
    space. Null, empty and text-free pages give an empty string; text without
    markup is one block. Where class names rule out every block, they are ignored.
    """
    if not html:
        return ""
    blocks = _Page(html, by_name=True).article() or _Page(html, by_name=False).article()
    return "\n\n".join(blocks)


@F.pandas_udf(StringType())
def _main_text(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text, na_action=None)


def with_main_text(pages: DataFrame, html: str = "html", output: str = "text") -> DataFrame:
    """Add the main text of each page as ``output``, in place of a column of that name.

    A row depends on its own page only, so nothing is shuffled: repeated rows stay
    and give equal texts, and an empty table stays empty."""
    return pages.withColumn(output, _main_text(F.col(html)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    pages = load(spark, data_dir, "pages", "page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
