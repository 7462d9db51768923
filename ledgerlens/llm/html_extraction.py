"""The main text of web pages.

The standard library's HTML parser streams a page's tags and text once, and text
is gathered by block element.  For every block the ratio of text to tags is
smoothed over its neighbours with a Gaussian; blocks above a threshold are
content.  The sections around them are returned whole, short paragraphs included:
article elements with content, or on other pages everything from the first to the
last such section under their common ancestor.

Elements for menus, forms, adverts, comments and the like are left out, unless
they hold more content than the rest of the page.  That happens where a menu is
never closed, a form spans the page or an outer element has a misleading name.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = HEADINGS | frozenset("""address article blockquote body caption dd div dl dt fieldset figcaption figure hr html
li main ol p pre section table td th tr ul""".split())
# Elements whose text is no part of any article.
NO_TEXT = frozenset("""button head iframe label legend noscript object script select style svg template textarea
title""".split())
# Elements that authors leave open or wrap around whole pages.
WRAPPERS = frozenset(("form", "header", "menu", "nav"))
ASIDES = WRAPPERS | frozenset(("aside", "dialog", "footer"))
# Elements that can be a whole article.
ARTICLES = frozenset(("article", "main"))
CONTAINERS = ARTICLES | frozenset(("body", "div", "section", "td"))
# Elements that end where one of the named kind begins.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"),
            "tr": ("td", "th", "tr")}
# Characters a tag from which a block is text, however much longer others are.
CLEARLY_TEXT = 100
# Names in class, id or role attributes that mark other than main text.  A name counts as a
# whole: "site-footer" is a footer, but "has-sidebar" and "comments-open" describe a page.
_ASIDE = (r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|menu|"
          r"modal|nav|navbar|navigation|newsletter|notice|popup|promo\w*|related|replies|share|sharing|sidebar|social|"
          r"sponsor\w*|subscribe|toolbar|widget")
_PLACE = "site|page|main|global|top|bottom|left|right|primary|secondary|mobile"
_PART = (r"area|articles|bar|block|body|box|buttons?|container|content|form|icons|inner|items?|links?|list|posts|section|"
         r"signup|slot|text|thread|unit|wrap|wrapper|\d+")
ASIDE_NAMES = re.compile(rf"(?<!\S)(?:(?:{_PLACE}|post|entry|article|reader|user)[_-])*(?:{_ASIDE})"
                         rf"(?:[_-](?:{_ASIDE}|{_PART}))*(?!\S)", re.IGNORECASE)
# Inside an article, a header holds its title.
HEADER_NAMES = re.compile(rf"(?<!\S)(?:(?:{_PLACE})[_-])*header(?:[_-](?:{_ASIDE}|{_PART}))*(?!\S)", re.IGNORECASE)


class _Blocks(HTMLParser):
    """Collects a page's text blocks with the elements that each stands in.

    Asides, articles and containers are numbered as they open; 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int, int]] = []  # element, without text, aside, article, container
        self.asides = [(0, False)]  # the aside around each, and whether it is a wrapper
        self.articles = [0]  # the aside that each article stands in
        self.containers = [(0, False)]  # the container around each, and whether it is an article
        self.blocks: list[tuple[str, int, int, int, int]] = []  # text, tags, aside, article, container
        self.parts: list[str] = []
        self.tags = 0

    def _state(self) -> tuple[bool, int, int, int]:
        return self.open[-1][1:] if self.open else (False, 0, 0, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.tags, *self._state()[1:]))
        self.parts, self.tags = [], 0

    def _is_aside(self, tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
        names = "" if tag in HEADINGS or tag in ("html", "body", "main") else " ".join(
            value for key, value in attrs if value and key in ("class", "id", "role"))
        if tag == "header" or names and HEADER_NAMES.search(names):
            return not in_article
        return tag in ASIDES or bool(names and ASIDE_NAMES.search(names))

    def handle_starttag(self, tag, attrs):
        block = tag in BLOCKS or tag in ASIDES
        if block or tag in NO_TEXT:
            self.end_block()
        while block and self.open and self.open[-1][0] in ("head", "p", *ENDED_BY.get(tag, ())):
            self.open.pop()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        if tag == "hr" or not (block or tag in NO_TEXT):
            return
        no_text, aside, article, container = self._state()
        in_article = self.containers[container][1]
        if block and self._is_aside(tag, attrs, in_article):
            self.asides.append((aside, tag in WRAPPERS))
            aside = len(self.asides) - 1
        if tag in ARTICLES:
            self.articles.append(aside)
            article = len(self.articles) - 1
        if tag in CONTAINERS and not in_article:
            self.containers.append((container, tag in ARTICLES))
            container = len(self.containers) - 1
        self.open.append((tag, no_text or tag in NO_TEXT, aside, article, container))

    def handle_startendtag(self, tag, attrs):
        if tag in BLOCKS:
            self.end_block()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in BLOCKS or tag in ASIDES or tag in NO_TEXT:
            self.end_block()
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    del self.open[i:]
                    break
        self.tags += 1

    def handle_data(self, data):
        if not self._state()[0]:
            self.parts.append(data)


def _smoothed(ratio: np.ndarray) -> np.ndarray:
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
    return np.convolve(np.pad(ratio, 2, mode="edge"), kernel / kernel.sum(), mode="valid")


def _content(blocks: list[tuple[str, int, int, int, int]]) -> np.ndarray:
    """The smoothed ratio of text to tags of each block that is content, 0 for others."""
    ratio = np.minimum([len(text) / max(tags, 1) for text, tags, *_ in blocks], CLEARLY_TEXT)
    smooth = _smoothed(ratio)
    above = smooth >= smooth.std()
    # A menu entry next to a paragraph is lifted by it, but is no text of its own.
    own = above & (ratio >= smooth.std())
    return np.where(own if own.any() else above, smooth, 0)


def _shown(page: _Blocks) -> np.ndarray:
    """For each aside, whether it belongs to the main text after all."""
    content = _content(page.blocks)
    _, _, aside, article, _ = zip(*page.blocks)
    held = np.bincount(aside, weights=content, minlength=len(page.asides))
    # The heaviest text in each aside that could be the page's article.  Single articles count,
    # as many short comments are no article.
    heaviest = np.zeros(len(page.asides))
    for i in np.flatnonzero(content >= CLEARLY_TEXT / 2):
        if page.asides[aside[i]][1]:
            heaviest[aside[i]] = held[aside[i]]
    np.maximum.at(heaviest, page.articles[1:], np.bincount(article, weights=content, minlength=len(page.articles))[1:])
    for i in range(len(page.asides) - 1, 0, -1):
        around = page.asides[i][0]
        heaviest[around] = max(heaviest[around], heaviest[i])
    shown, rest = np.ones(len(page.asides), dtype=bool), held[0]
    for i in range(1, len(page.asides)):
        shown[i] = shown[page.asides[i][0]] and heaviest[i] > rest
        rest += held[i] if shown[i] else 0
    return shown


def _region(content: np.ndarray, holder: list[int], parents: list[int]) -> set[int]:
    """The containers from the first to the last with content, under their common ancestor."""
    places = np.flatnonzero(content)
    # Containers are numbered as they open, so the deepest common one is found by climbing from the last.
    rest = {holder[i] for i in places}
    while len(rest) > 1:
        last = max(rest)
        rest.remove(last)
        rest.add(parents[last])
    top = rest.pop()
    branch = {top: top}  # of each container under top, the child of top that holds it
    for c in range(top + 1, len(parents)):
        if parents[c] in branch:
            branch[c] = c if parents[c] == top else branch[parents[c]]
    reached = {top} | {branch.get(c) for c in holder[places[0]:places[-1] + 1]}
    return {c for c, b in branch.items() if b in reached}


def main_text(html: str) -> str:
    """The main text of one page, one line a block; '' if there is none."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page.end_block()
    shown = _shown(page) if page.blocks else []
    blocks = [block for block in page.blocks if shown[block[2]]]
    if not blocks:
        return ""
    content, holder = _content(blocks), [container for *_, container in blocks]
    chosen = {holder[i] for i in np.flatnonzero(content) if page.containers[holder[i]][1]}
    chosen = chosen or _region(content, holder, [around for around, _ in page.containers])
    return "\n".join(text for text, *_, container in blocks if container in chosen)


def extracted_text(html: Column | str) -> Column:
    """The main text of whole pages of any length; '' for NULL and empty pages."""
    return F.arrow_udf(_extract, "string")(html)


def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())
