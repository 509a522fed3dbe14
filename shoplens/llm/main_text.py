"""The main text of web pages, found by scoring the tree of their elements.

Each paragraph gives points for its length and commas to the elements around it, the
nearer the more. An element's points are cut by the share of its text that is links. The
element with the most points shows where the article is. If it lies in an article or main
element, that whole element is the container. Siblings of the container belong to it if
they have enough points, or if they hold headings or paragraphs that aren't mostly links.
Elements that never hold an article (menus, forms, comments) are left out before; one that
only its class or id tells of stays if it holds the article or most of the page's text.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
LEFT_OUT = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
#: Parts of class names and ids that tell what an element is for. After "has", "no", "with"
#: and "without" they tell what is inside or beside it.
LEFT_OUT_NAMES = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bno)(?<!\bwith)(?<!\bwithout)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|popup|modal|newsletter|subscribe|signup|menu|nav\w*|breadcrumbs?|"
    r"sidebar|side|widget|related|recommended|share|sharing|social|comments?|commentlist|disqus|replies|reply|respond|footer|header|masthead|pagination|pager|skip)(?:$|[\s_-]|\d)",
    re.I,
)
KEPT = frozenset(("article", "body", "html", "main"))
PARAGRAPHS = frozenset("blockquote dd li p pre td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Lists and tables are parts of an article, never its container.
LISTS = frozenset("dl menu ol table tbody tfoot thead tr ul".split())
NO_CONTAINER = INLINE | PARAGRAPHS | HEADINGS | LISTS
START = {"article": 25.0, "main": 25.0, "section": 3.0, "div": 3.0}
#: Elements whose start ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
ENDS_ITSELF = {"li": {"ul", "ol", "menu"}, "td": {"table", "tr"}, "th": {"table", "tr"}, "tr": {"table"}, "dd": {"dl"}, "dt": {"dl"}, "option": {"select"}}
SIBLING_SHARE = 0.2
#: Headings and paragraphs with a larger share of links are menus.
LINK_SHARE = 0.5
#: A tag at the end of a page that was cut short.
CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")


class Element:
    __slots__ = ("tag", "parent", "parts", "out", "named", "points")

    def __init__(self, tag: str, parent: Element | None, out: bool = False, named: bool = False):
        self.tag, self.parent, self.out, self.named = tag, parent, out, named
        self.parts: list[str | Element] = []
        self.points = START.get(tag, 0.0)


class Tree(HTMLParser):
    """The page's elements; missing end tags are supplied where the next tag shows them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.feed(CUT_TAG.sub("", html))
        self.close()

    def _end(self, tag: str, within: set[str] | frozenset[str] = frozenset()) -> None:
        element = self.at
        while element.parent and element.tag != tag and element.tag not in within:
            element = element.parent
        if element.tag == tag and element.parent:
            self.at = element.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self._end("p", ENDS_PARAGRAPH - {"p"})
        elif tag in ENDS_ITSELF:
            self._end(tag, ENDS_ITSELF[tag])
        if tag in VOID:
            if tag not in INLINE:
                self.at.parts.append(" ")
            return
        values = {k: v or "" for k, v in attrs}
        out = tag in LEFT_OUT or (tag == "header" and not self._inside("article"))
        if tag not in KEPT:
            out = out or values.get("role", "").lower() in ROLES or "hidden" in values
        name = f"{values.get('class', '')} {values.get('id', '')}"
        child = Element(tag, self.at, self.at.out or out, name != " " and bool(LEFT_OUT_NAMES.search(name)))
        self.at.parts.append(child)
        self.at = child

    def _inside(self, tag: str) -> bool:
        element = self.at
        while element and element.tag != tag:
            element = element.parent
        return element is not None

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self._end(tag, ENDS_PARAGRAPH)
        else:
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if not self.at.out:
            self.at.parts.append(data)


def _walk(root: Element) -> list[Element]:
    """All elements that aren't left out, each before those inside it."""
    found, todo = [], [root]
    while todo:
        element = todo.pop()
        found.append(element)
        todo += [x for x in reversed(element.parts) if isinstance(x, Element) and not x.out]
    return found


def _leave_out_by_name(root: Element) -> None:
    """Leave out elements whose names tell of menus, comments and the like.

    One stays if it holds more than half of the text that is left, or an article that lies
    in as few such elements as any article of the page. Text is that of articles and main elements
    if the page has any, else all but links. Inner and later elements are judged first, so
    that a list of comments counts for nothing once each comment is out.
    """
    elements = _walk(root)
    if not any(e.named and e.tag not in KEPT for e in elements):
        return
    within, depth = {None: False}, {None: 0}  # inside an article; how many elements around may go
    for e in elements:
        within[e] = within[e.parent] or (e.tag in ("article", "main") and not e.named)
        depth[e] = depth[e.parent] + (e.named and e.tag not in KEPT)
    marked = any(within.values())
    least = min((depth[e] for e in elements if within[e]), default=0)
    text: dict[Element, int] = {}
    for e in elements:
        counts = within[e] if marked else e.tag != "a"
        text[e] = sum(len(p.strip()) for p in e.parts if isinstance(p, str)) if counts else 0
    left = sum(text.values())
    articles: set[Element] = set()
    for e in reversed(elements):
        inner = [p for p in e.parts if isinstance(p, Element) and not p.out]
        text[e] += sum(text[p] for p in inner)
        if (within[e] and not within[e.parent] and depth[e] == least) or any(p in articles for p in inner):
            articles.add(e)
        if e.named and e.tag not in KEPT and 2 * text[e] <= left and e not in articles:
            e.out = True
            left -= text[e]


def _text(element: Element) -> str:
    """An element's text, with a space wherever a block starts or ends."""
    pieces, todo = [], [element]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif not part.out:
            edge = [] if part.tag in INLINE else [" "]
            todo += [*edge, *reversed(part.parts), *edge]
        elif part.tag not in INLINE:
            pieces.append(" ")
    return "".join(pieces)


def _container(best: Element, sizes: dict[Element, list[int]]) -> Element:
    """The outermost article around an element, else the outermost main element, else the
    element itself with the wrappers that add no text to it."""
    around, element = {}, best
    while element:
        around[element.tag] = element
        element = element.parent
    found = around.get("article") or around.get("main") or best
    while found.parent and sizes[found.parent][0] == sizes[found][0]:
        found = found.parent
    return found


def _holds_prose(element: Element) -> bool:
    return any(e.tag in HEADINGS or e.tag in PARAGRAPHS for e in _walk(element))


def extract(html: str) -> str:
    """The main text with single spaces; empty if the page has none."""
    root = Tree(html).root
    _leave_out_by_name(root)
    elements = _walk(root)
    sizes: dict[Element, list[int]] = {e: [0, 0, 0] for e in elements}  # characters, those in links, commas
    for element in reversed(elements):
        own = sizes[element]
        for part in element.parts:
            if isinstance(part, str):
                own[0] += len(part.strip())
                own[2] += part.count(",")
            elif not part.out:
                own[0], own[1], own[2] = (a + b for a, b in zip(own, sizes[part]))
        if element.tag == "a":
            own[1] = own[0]
    for element in elements:
        size, _, commas = sizes[element]
        if size and (element.tag in PARAGRAPHS or (element.tag in ("div", "section", "article", "body") and any(isinstance(p, str) and p.strip() for p in element.parts))):
            points, above, level = 1 + commas + min(size / 100, 3), element.parent if element.tag in PARAGRAPHS else element, 1
            while above and level <= 5:
                above.points += points / (level if level < 3 else 3 * level)
                above, level = above.parent, level + 1
    scored = {e: e.points * (1 - sizes[e][1] / max(sizes[e][0], 1)) for e in elements if e.tag not in NO_CONTAINER and sizes[e][0]}
    if not scored:
        return " ".join(_text(root).split())
    best = max(scored, key=scored.get)
    container = _container(best, sizes)
    chosen: list[str | Element] = [container]
    if container.parent:
        enough = max(10.0, SIBLING_SHARE * scored[best])

        def belongs(part: str | Element) -> bool:
            if isinstance(part, str) or part.out or part is container:
                return part is container
            size, linked, _ = sizes[part]
            return scored.get(part, 0) >= enough or (linked <= LINK_SHARE * size and _holds_prose(part))

        chosen = [part for part in container.parent.parts if belongs(part)]
    return " ".join(" ".join(map(_text, chosen)).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """``pages`` with the main text in place of the HTML. NULL and empty pages have an empty text."""

    @F.pandas_udf("string")
    def extracted(html: pd.Series) -> pd.Series:
        return html.map(lambda x: extract(x or ""))

    others = [F.col(f"`{c}`") for c in pages.columns if c not in (html_col, text_col)]
    return pages.select(*others, extracted(F.coalesce(F.col(html_col), F.lit(""))).alias(text_col))
