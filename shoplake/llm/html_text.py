"""Main text of web pages by scoring their element tree.

Navigation, notices, comments, forms that don't hold the page and the like are left out first. Every
paragraph then earns points for its length and its commas and passes them to
its parent and, halved, to its grandparent. An element's score is discounted by the
share of its text that is inside links. The best element, or the article that
it lies in, is kept whole, with all that stands beside it and is not mostly links.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Set
from html import unescape

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A tag that is not closed before the next one is text, so no search goes further than it must.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^<>]*+>|<(/?)([A-Za-z][^\s/<>]*+)((?:[^<>"']++|"[^"]*+"|'[^']*+')*+)>""", re.S)
_RAW = {"script", "style", "textarea", "noscript", "iframe", "template", "title", "svg"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
_DROPPED = {"nav", "footer", "aside", "button", "select", "dialog", "menu", "head"}
# A name speaks against an element if it consists of these words, beside words for places and boxes:
# "sidebar" and "cookie-notice" do, "no-sidebar" and "comments-open" do not.
_UNLIKELY = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
             "cookie", "cookies", "consent", "disqus", "footer", "masthead", "menu", "nav", "navbar", "navigation",
             "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "share", "sharing", "sidebar",
             "social", "sponsored", "subscribe", "widget"}
_PLACES = {"area", "bar", "block", "bottom", "box", "button", "buttons", "container", "inner", "item", "items", "left", "links",
           "list", "outer", "post", "posts", "primary", "right", "secondary", "section", "site", "top", "wrap", "wrapper"}
_ARTICLES = {"article", "main"}
# Some sites put the whole page into a form, so what it holds decides.
_DOUBTED = {"form"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NEVER_DOUBTED = {"html", "body", *_ARTICLES}
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
# An opening tag ends the open element of these kinds, unless one of the others stands between.
_ENDS = {"p": ({"p"}, set()), "li": ({"li"}, {"ul", "ol"}), "tr": ({"tr", "td", "th"}, {"table"}),
         "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
         "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"})}
_CLOSE_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4",
            "h5", "h6", "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}


class _Element:
    __slots__ = ("name", "parent", "start", "kept", "removed", "doubted", "linked", "in_article", "prose", "points", "length",
                 "link_length")

    def __init__(self, name: str, parent: _Element | None, start: int = 0, removed: bool = False, doubted: bool = False):
        self.name, self.parent, self.start = name, parent, start
        self.removed = removed or (parent is not None and parent.removed)
        # The nearest element, itself included, that its class, id or role speaks against.
        self.doubted: _Element | None = self if doubted else parent and parent.doubted
        self.linked = name == "a" or (parent is not None and parent.linked)
        self.in_article = name in _ARTICLES or (parent is not None and parent.in_article)
        self.prose, self.points, self.length, self.link_length, self.kept = 0, 0.0, 0, 0, False

    @property
    def dropped(self) -> bool:
        return self.removed or self.doubted is not None


def _has_unlikely_name(attributes: str) -> bool:
    for found in _NAMES.findall(attributes):
        for name in "".join(found).lower().split():
            parts = {part for part in re.split("[-_]+", name) if part}
            if parts & _UNLIKELY and parts <= _UNLIKELY | _PLACES:
                return True
    return False


def _misnamed(root: _Element, doubted: list[_Element], articles: list[_Element]) -> set[int]:
    """Starts of the doubted elements that hold most of the page's text outside links, so it is no side matter.

    If an article lies beside such an element, that is the main text and the
    name is believed: comments may be longer than what they comment on.
    """
    for element in reversed(doubted):
        if element.parent.doubted:
            element.parent.doubted.prose += element.prose
    homes = {article.doubted for article in articles}
    beside: dict[_Element | None, bool] = {None: False}
    for element in doubted:
        above = element.parent.doubted
        beside[element] = beside[above] or above in homes
    return {e.start for e in doubted if 2 * e.prose > root.prose and (e.in_article or not beside[e])}


def _blocks(html: str, trusted: Set[int] = frozenset()) -> tuple[list[tuple[_Element, str]], list[_Element]]:
    """Blocks of text in page order, each with the element that holds it, and all elements, parents first.

    Elements that start at ``trusted`` places are kept whatever their names say.
    """
    here = root = _Element("", None)
    elements = [root]
    doubted: list[_Element] = []
    articles: list[_Element] = []
    blocks: list[tuple[_Element, str]] = []
    held: list[str] = []
    opened: Counter[str] = Counter()
    links, at = 0, 0

    def end_block() -> None:
        nonlocal held, links
        text = " ".join("".join(held).split())
        if text:
            owner = here
            while owner.name in _INLINE and owner.parent is not None:
                owner = owner.parent
            if not owner.dropped:
                owner.length += len(text)
                owner.link_length += min(links, len(text))
                blocks.append((owner, text))
        held, links = [], 0

    def add(text: str) -> None:
        nonlocal links
        if text and not here.removed and not here.linked:
            size = len(text.strip())
            root.prose += size
            if here.doubted:
                here.doubted.prose += size
        if text and not here.dropped:
            held.append(text := unescape(text))
            links += len(text) if here.linked else 0

    def close(names: set[str], barrier: set[str]) -> None:
        nonlocal here
        if not any(opened[name] for name in names):
            return
        found = here
        while found is not root and found.name not in names and found.name not in barrier:
            found = found.parent
        if found.name in names:
            while here is not found.parent:
                opened[here.name] -= 1
                here = here.parent

    while match := _MARKUP.search(html, at):
        add(html[at:match.start()])
        at, (closing, name, attributes) = match.end(), match.groups()
        if name is None:
            continue
        name = name.lower()
        if name not in _INLINE and name != "wbr":
            held.append(" ") if name in ("br", "img") else end_block()
        if closing:
            close({name}, set() if name not in _INLINE else _CLOSE_P)
        elif name in _RAW:
            ending = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
            at = ending.end() if ending else len(html)
        elif name not in _VOID and not attributes.endswith("/"):
            if name in _CLOSE_P:
                close({"p"}, _CLOSE_P)
            elif name in _ENDS:
                close(*_ENDS[name])
            removed = name in _DROPPED or (name == "header" and not here.in_article)
            doubtful = name in _DOUBTED or (bool(attributes) and name not in _NEVER_DOUBTED and _has_unlikely_name(attributes))
            here = _Element(name, here, at, removed, doubtful and at not in trusted)
            opened[name] += 1
            elements.append(here)
            if not here.removed:
                if here.doubted is here:
                    doubted.append(here)
                elif name in _ARTICLES:
                    articles.append(here)
    add(html[at:])
    end_block()
    if not trusted and (misnamed := _misnamed(root, doubted, articles)):
        return _blocks(html, misnamed)
    return blocks, elements


def main_text(html: str) -> str:
    """The main text of a page: its blocks in order, one to a line; empty if it has none."""
    blocks, elements = _blocks(html)
    if not blocks:
        return ""
    scored: dict[_Element, None] = {}
    for owner, text in blocks:
        points = 1 + text.count(",") + min(len(text) / 100, 3)
        holder = owner.parent if owner.name in ("p", "pre", "td", "li", "blockquote", *_HEADINGS) else owner
        for share in (1.0, 0.5):
            if holder is not None and holder.name:
                holder.points += points * share
                scored[holder] = None
                holder = holder.parent
    lengths: dict[_Element, list[int]] = {}
    for element in reversed(elements):
        total = lengths.setdefault(element, [0, 0])
        total[0] += element.length
        total[1] += element.link_length
        if element.parent is not None:
            above = lengths.setdefault(element.parent, [0, 0])
            above[0] += total[0]
            above[1] += total[1]

    def score(element: _Element) -> float:
        length, linked = lengths.get(element, (0, 0))
        return element.points * (1 - linked / length) if length else 0.0

    if not scored:
        return "\n".join(text for _, text in blocks)
    best = above = max(scored, key=score)
    while above is not None:
        if above.name in _ARTICLES:
            best = above
        above = above.parent
    # A wrapper without text of its own stands for what it holds.
    while best.parent.name and lengths[best.parent] == lengths[best]:
        best = best.parent

    def is_text(element: _Element, length: int, linked: int) -> bool:
        return element.name in _HEADINGS or 2 * linked < length

    beside = best.parent
    for element in elements:
        element.kept = element is best or (element.parent is beside and beside is not None and is_text(element, *lengths[element])) or (
            element.parent is not None and element.parent.kept)
    loose = is_text(beside, beside.length, beside.link_length)

    return "\n".join(text for owner, text in blocks if owner.kept or (loose and owner is beside))


@F.pandas_udf(StringType())
def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in pages:
        yield pd.Series([main_text(html) for html in batch], dtype="object")


def extract_main_text(html: Column) -> Column:
    """The main text of each page: empty for a null or empty page or one without text.

    Character references are decoded, white space inside a block is one space
    and blocks are joined by line feeds. Unclosed and misplaced tags are allowed.
    Time grows with the length of a page, however deep its elements are nested.
    """
    return _main_texts(F.coalesce(html, F.lit("")))
