"""Main text of web pages by tree scoring.

Each paragraph gets points for its length and its commas, less the share of its text that lies
in links, and passes them on to its ancestors. The element with the best total holds the article;
it is kept together with those of its siblings that score well too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that end the text block before them and begin a new one.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav
    ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never shown as part of a page's text.
UNREAD = frozenset("""button datalist head iframe math noscript object script select style svg template
    textarea title""".split())
# An opening tag in the first set ends an open element of the second, unless one of the third
# stands between them.
IMPLIED_ENDS = (
    (BLOCKS - {"option", "html", "body"}, {"p"}, {"button", "td", "th", "table", "object"}),
    ({"li"}, {"li"}, {"ul", "ol", "menu"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr"}, {"tr"}, {"table"}),
    ({"option"}, {"option"}, {"select"}),
)
# How sure it is that an element is no part of the article. Names are words of class, id and role.
UNSURE, SURE = 1, 2
FURNITURE = dict.fromkeys(("aside", "dialog", "footer", "menu", "nav"), SURE) | {"form": UNSURE}
DISCUSSION = frozenset("comment comments discussion disqus replies".split())
NAMES = DISCUSSION | frozenset("""ad ads advert advertisement advertising advertorial banner breadcrumb
    breadcrumbs complementary consent contentinfo cookie cookies footer gdpr masthead menu menubar modal nav
    navbar navigation newsletter notice notices pager pagination popup promo promoted promotion related share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
# In names of several words: first words that make the rest a state or topic of the page ("has-sidebar"),
# and last words that stand for a part of what comes first ("comments-list").
STATES = frozenset("category has hide is no show tag topic type with without".split())
PARTS = frozenset("""area bar block body box button buttons container content form inner item items link links
    list panel section slot text title unit wrap wrapper""".split())
ARTICLE_TAGS = frozenset(("article", "main"))
CONTAINERS = ARTICLE_TAGS | {"div", "section"}
SIBLING_SHARE = 0.2  # of the best score, for a sibling to be kept
LINK_SHARE = 0.5  # of the text in links, from which an element counts as a menu


class _Element:
    __slots__ = ("tag", "parent", "block", "unread", "link", "article", "doubt", "closed", "own", "total", "points",
                 "chars", "linked")

    def __init__(self, tag: str, parent: _Element | None, doubt: int = 0) -> None:
        self.tag, self.parent, self.doubt, self.closed = tag, parent, doubt, False
        self.block = self if tag in BLOCKS or not parent else parent.block
        self.unread = tag in UNREAD or bool(parent and parent.unread)
        self.link = tag == "a" or bool(parent and parent.link)
        self.article = tag in ARTICLE_TAGS or bool(parent and parent.article)
        # points of its own paragraphs and of all in it, its score, and the text in it and in its links
        self.own = self.total = self.points = 0.0
        self.chars = self.linked = 0


class _Page(HTMLParser):
    """All elements, parents first, and in page order the text blocks with the element each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("", None)]
        self.open = self.elements[:]
        self.places: dict[str, list[int]] = {}  # of open elements, by tag
        self.blocks: list[tuple[_Element, str, float]] = []
        self.parts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                linked = min(self.linked, len(text))
                points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
                holder = self.open[-1].block
                holder.chars += len(text)
                holder.linked += linked
                self.blocks.append((holder, text, points))
            self.parts, self.linked = [], 0

    def last_place(self, tags: Iterable[str]) -> int:
        return max((self.places[tag][-1] for tag in tags if self.places.get(tag)), default=0)

    def close_to(self, place: int) -> None:
        while len(self.open) > place:
            self.places[self.open.pop().tag].pop()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            for opening, closed, barrier in IMPLIED_ENDS:
                if tag in opening and (place := self.last_place(closed)) > self.last_place(barrier):
                    self.close_to(place)
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            element = _Element(tag, self.open[-1], _doubt(tag, attrs, self.open[-1].article))
            self.places.setdefault(tag, []).append(len(self.open))
            self.open.append(element)
            self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_block()
        if place := self.last_place((tag,)):
            self.open[place].closed = True
            self.close_to(place)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unread:
            self.parts.append(data)
            self.linked += len(data) * self.open[-1].link


def _doubt(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> int:
    """How sure an element's tag and attributes make it that it is page furniture."""
    if tag in ("html", "body"):
        return 0
    found = FURNITURE.get(tag, 0)
    if tag == "header" and not in_article:  # of the site; an article's own header holds its title
        found = SURE
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            found = max(found, UNSURE)
        elif name in ("class", "id", "role") and value:
            for words in (whole.replace("_", "-").strip("-").split("-") for whole in value.lower().split()):
                if words[-1] in NAMES and words[0] not in STATES or words[0] in NAMES and words[-1] in PARTS:
                    found = max(found, SURE if words[0] in DISCUSSION or words[-1] in DISCUSSION else UNSURE)
    return found


def _judge(page: _Page) -> int:
    """Pass doubts on to all that an element holds, and return how much of it a block of the article may have.

    An element that holds over half of the page isn't furniture if that is unsure, or if it was never
    closed, so that all behind it seems to belong to it."""
    for holder, _, points in page.blocks:
        holder.total += points
    for element in reversed(page.elements[1:]):
        element.parent.total += element.total
    for element in page.elements[1:]:
        if element.doubt and element.total > page.elements[0].total / 2 and (
                element.doubt == UNSURE or not element.closed):
            element.doubt = 0
        element.doubt = max(element.doubt, element.parent.doubt)
    held = [sum(points for holder, _, points in page.blocks if holder.doubt == doubt) for doubt in (0, UNSURE, SURE)]
    if 3 * held[0] < held[UNSURE]:
        return UNSURE  # names that most of the text bears say nothing
    return 0 if held[0] else SURE


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if the page has no text."""
    if not html:
        return ""
    end = html.rfind("<")
    if end > html.rfind(">") and re.match("[a-zA-Z/!?]", html[end + 1:end + 2]):
        html = html[:end]  # the page breaks off inside a tag
    page = _Page()
    page.feed(html)
    page.close()
    page.end_block()
    allowed = _judge(page)
    blocks = [block for block in page.blocks if block[0].doubt <= allowed]
    for element in page.elements:
        element.total = 0.0
    for holder, _, points in blocks:
        # a paragraph's points go to the element around it, half of them one level up, and so on
        (holder if holder.tag in CONTAINERS or not holder.parent or holder.tag == "body" else holder.parent).points += points
        holder.total += points
    for element in reversed(page.elements[1:]):
        parent = element.parent
        parent.points += element.points / 2
        parent.total += element.total
        parent.chars += element.chars
        parent.linked += element.linked
    best = max(page.elements, key=lambda element: element.points)
    if best.article:  # the page itself says where the article begins and ends
        while best.tag not in ARTICLE_TAGS:
            best = best.parent
    else:  # or an element around it takes its place, if other parts of that hold much text too
        least, around = SIBLING_SHARE * best.total, best
        while around.parent:
            inner, around = around, around.parent
            if around.total - inner.total >= least:
                best = around
    marked = best.tag in ARTICLE_TAGS

    def beside(element: _Element) -> bool:
        """Whether an element next to the best one belongs to the article."""
        if marked and element.tag not in ARTICLE_TAGS:
            return False
        return element.linked < LINK_SHARE * element.chars and (
            element.points >= SIBLING_SHARE * best.points or element.tag not in CONTAINERS)

    kept: dict[int, bool] = {id(page.elements[0]): best.parent is None}
    for element in page.elements[1:]:
        if element is best:
            kept[id(element)] = True
        elif element.parent is best.parent:
            kept[id(element)] = beside(element)
        elif element.parent is best and not marked and element.tag in (*CONTAINERS, "ul", "ol", "table"):
            kept[id(element)] = not element.chars or element.linked < LINK_SHARE * element.chars  # else a menu
        else:
            kept[id(element)] = kept[id(element.parent)]
    return "\n".join(text for holder, text, _ in blocks if kept[id(holder)])


def extract_main_text(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Add `text`, the main text of each whole page; null and empty pages give an empty text.

    References are decoded and white space inside a block is one space. All rows and columns stay;
    a column named `text` is replaced.
    """
    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(page) for page in batch], dtype=object)

    return pages.withColumn(text, extract(F.col(html)))
