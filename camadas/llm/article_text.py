"""The main text of web pages, found by composite text density.

Every element of a page gets a density: its characters per tag, lowered where
many of them belong to links. An element whose children are dense together is
an article; menus and lists of links are not. From the element with the
largest sum, the least density on the way up to the body is the bar that other
blocks must reach to count as part of the text.

Elements that are no article by their nature (scripts, menus, forms, asides)
or by their name (adverts, notices, reader comments) are left out wherever
they stand.
"""

from __future__ import annotations

import html
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, up to their end tag.
RAW = frozenset("script style title textarea iframe noframes xmp".split())
#: Elements that never hold article text.
NEVER = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noframes noscript object script select style svg"
    " template textarea title video".split()
)
#: Elements within a line of text; all others start a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark math meter output progress q rp"
    " rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Open elements that the start of another one closes.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"td", "th", "tr"}, "tbody": {"td", "th", "tr", "thead", "tbody"}, "tfoot": {"td", "th", "tr", "thead", "tbody"},
    "body": {"head"}, "article": {"head"}, "main": {"head"}, "div": {"head"}, "p": {"head"},
}
#: Words in a class or id that mark something beside the article.
BESIDE = frozenset(
    "ad ads adsense advert adverts advertisement alert banner breadcrumb breadcrumbs consent cookie cookies copyright"
    " disclaimer footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager"
    " pagination popup promo recommended related search share sharing sidebar signup social sponsor sponsored subscribe"
    " toolbar widget".split()
)
#: Words in a class or id that mark what readers wrote.
READERS = frozenset("comment comments disqus replies respond".split())
#: Roles of elements beside the article.
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: First words of names that only tell what a page has or lacks ("has-sidebar").
ABOUT = frozenset("has no with without".split())

_TAG = re.compile(r"<(?:(/?)([A-Za-z][^\s/>]*)|(!--)|[!?/])")
_STOP = re.compile(r"""=\s*(["'])|>""")
_COMMENT_END = re.compile("--!?>")
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+)))?""")
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _names(attributes: dict[str, str]) -> set[str]:
    """The words of all class names and of the id, but for names like "has-sidebar"."""
    words: set[str] = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        parts = re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower().replace("-", " ").replace("_", " ").split()
        if parts and parts[0] not in ABOUT:
            words.update(parts)
            if "header" in parts and {"article", "entry", "post", "story"} & set(parts):
                words.discard("header")
    return words


class _Page:
    """The elements of a page, each after its parent, and its pieces of text."""

    def __init__(self, source: str) -> None:
        self.tags, self.parents = ["body"], [0]
        self.links, self.aside, self.readers = [False], [False], [False]
        self.pieces: list[tuple[int, str]] = []
        self.open = [0]
        self.counts: dict[str, int] = {}
        self._parse(source)

    def _parse(self, source: str) -> None:
        at, size = 0, len(source)
        last = {'"': source.rfind('"'), "'": source.rfind("'")}
        while at < size:
            tag = _TAG.search(source, at)
            self._text(source[at : tag.start() if tag else size])
            if not tag:
                return
            at = tag.end()
            if tag[3]:
                end = _COMMENT_END.search(source, at - 2)
                at = end.end() if end else size
                continue
            # A bracket inside a quoted value does not end the tag.
            while (stop := _STOP.search(source, at)) and stop[1]:
                at = source.index(stop[1], stop.end()) + 1 if last[stop[1]] >= stop.end() else stop.end()
            end = stop.start() if stop else size
            at = end + 1
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._close(name)
                continue
            self._start(name, source[tag.end() : end])
            if name in RAW:
                close = re.compile(f"</{name}", re.I).search(source, at)
                at = close.start() if close else size

    def _text(self, text: str) -> None:
        if text:
            self.pieces.append((self.open[-1], html.unescape(text)))

    def _pop(self) -> str:
        name = self.tags[self.open.pop()]
        self.counts[name] -= 1
        return name

    def _start(self, name: str, source: str) -> None:
        if name in ("html", "body"):
            name = "body"
        inline = name in INLINE
        if not inline:
            self.pieces.append((-1, " "))
            if name != "br":
                while self.counts.get("p"):
                    self._pop()
            closes = CLOSES.get(name, ())
            while len(self.open) > 1 and (top := self.tags[self.open[-1]]) in closes:
                self._pop()
        elif name == "a":
            while self.counts.get("a") and self.tags[self.open[-1]] in INLINE:
                self._pop()
        if name == "body":
            return
        parent, node = self.open[-1], len(self.tags)
        attributes = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(source)} if "=" in source or "hidden" in source else {}
        names = _names(attributes) if name not in ("main", "br") else set()
        self.tags.append(name)
        self.parents.append(parent)
        self.links.append(self.links[parent] or name == "a")
        self.readers.append(not READERS.isdisjoint(names))
        self.aside.append(
            name in NEVER or not BESIDE.isdisjoint(names) or attributes.get("role", "").lower() in ROLES
            or "hidden" in attributes or attributes.get("aria-hidden") == "true" or bool(_HIDDEN.search(attributes.get("style", "")))
        )
        if name not in VOID:
            self.open.append(node)
            self.counts[name] = self.counts.get(name, 0) + 1

    def _close(self, name: str) -> None:
        if name not in INLINE:
            self.pieces.append((-1, " "))
        if not self.counts.get(name):
            return
        if name in INLINE:
            # The end of a line's element never closes the block around it.
            while self.tags[self.open[-1]] in INLINE and self._pop() != name:
                pass
        else:
            while self._pop() != name:
                pass


def article_text(source: str | None) -> str:
    """The article of the page ``source``: its blocks joined by one space each."""
    page = _Page(source or "")
    n, parents, tags = len(page.tags), page.parents, page.tags
    chars, linked = [0] * n, [0] * n
    for node, text in page.pieces:
        if node >= 0 and tags[node] not in RAW:
            size = len(text.strip())
            chars[node] += size
            linked[node] += size * page.links[node]
    below, links_below = [1] * n, [int(t == "a") for t in tags]
    named = [t in ("main", "article") and not r for t, r in zip(tags, page.readers, strict=True)]
    holds = named.copy()
    for node in range(n - 1, 0, -1):
        for counts in (chars, linked, below, links_below):
            counts[parents[node]] += counts[node]
        holds[parents[node]] |= holds[node]

    # What is left of the page: a name alone does not remove what holds the article.
    kept = [True] * n
    for node in range(1, n):
        beside = page.aside[node] and (tags[node] in NEVER or not holds[node])
        if tags[node] in ("header", "form") and not holds[node]:
            # A title stands in its article's header; a page may lie in one form.
            up = parents[node]
            while up and not named[up]:
                up = parents[up]
            beside |= not up if tags[node] == "header" else holds[0] or 2 * chars[node] < chars[0]
        kept[node] = kept[parents[node]] and not beside and not page.readers[node]

    share = linked[0] / max(1, chars[0])
    density, sums = [0.0] * n, [0.0] * n
    for node in range(n - 1, -1, -1):
        c, lc = chars[node], linked[node]
        if c and kept[node]:
            plain = c / max(1, lc) * below[node] / max(1, links_below[node])
            damping = math.log(math.e + lc * c / max(1, c - lc) + share * c)
            density[node] = c / below[node] * max(0.0, math.log(plain)) / damping
        if node and kept[node]:
            sums[parents[node]] += density[node]

    best = max(range(n), key=lambda i: (sums[i], -i))
    bar, node = density[best], best
    whole = best if named[best] else 0
    while node:
        node = parents[node]
        bar = min(bar, density[node])
        whole = node if named[node] else whole
    taken = [False] * n
    taken[whole or best] = True
    if not whole:
        for node in range(1, n):
            # Blocks beside the best one, as dense as all that leads to it.
            taken[node] |= parents[node] == parents[best] and density[node] >= bar > 0
    for node in range(1, n):
        taken[node] = kept[node] and (taken[node] or taken[parents[node]])
    return " ".join("".join([text for node, text in page.pieces if node < 0 or taken[node]]).split())


def extract_articles(pages: DataFrame, source: str = "html") -> DataFrame:
    """Add ``text``, the article of each page, and ``n_chars``, its code points.

    A null or empty page, and one without an article, has the empty text. Every
    row stays, repeated ones too; columns named text or n_chars are replaced.
    """
    # Pages can be very long: a plain function gets a hundred at a time, an Arrow batch holds thousands.
    @F.udf("string")
    def extract(page):
        return article_text(page)

    return pages.withColumn("text", extract(source)).withColumn("n_chars", F.length("text").cast("bigint"))
