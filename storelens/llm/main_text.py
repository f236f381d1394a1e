"""The main text of web pages, by two passes of rules over their text blocks.

A page is cut into blocks at its block elements. The first pass decides what
each block shows by itself: elements that never hold the article (menus, forms,
asides) and blocks made of links are boilerplate; blocks with enough words, of
which enough are function words as in running text, are text. Short blocks, such
as headings, stay open. In the second pass each of them takes over the label of
the nearest decided block, first within the element that holds both, then on the
page. Inside an article element only text counts as such a neighbour.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.batches import map_slices, read_table

#: Frequent function words of English, French, German, Spanish, Italian and Portuguese.
FUNCTION_WORDS = frozenset(
    """
    the of and to in a is that it for as was with be by on not are this from at or an have
    le la les de des du et un une est en que qui dans pour pas sur au avec il elle ce se
    der die das und ist von zu den mit ein eine nicht auf im dem es sich auch für
    el los las y una por con para del al su lo como más no se
    il di che è per non sono della i gli
    o os e do da em um uma não na
    """.split()
)
#: Share of function words from which a block reads like running text.
TEXT_SHARE = 0.15
#: Words from which a block is judged by its function words.
TEXT_WORDS = 12
#: Words from which a block without links is text whatever its language.
LONG_WORDS = 40
#: Share of linked characters above which a block is a list of links.
LINK_SHARE = 0.5

# Elements whose content is not text that a reader sees.
UNSEEN = frozenset("script style template noscript title svg math iframe object select textarea canvas audio video datalist".split())
# Elements that hold no part of an article.
ASIDE = frozenset("nav aside footer form dialog menu button fieldset".split())
ARTICLE = frozenset(("article", "main"))
# Elements that start and end a block.
BLOCK = ASIDE | ARTICLE | frozenset(
    """
    address blockquote body caption center dd details div dl dt figcaption figure h1 h2 h3 h4 h5 h6 header
    hr html legend li ol p pre section summary table tbody td tfoot th thead tr ul
    """.split()
)
VOID = frozenset(("hr",))
# Words in a class, id or role that tell what an element is there for.
BOILERPLATE_NAMES = frozenset(
    """
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr
    notice alert nav navbar navigation menu breadcrumb breadcrumbs sidebar aside related recommended share sharing social
    footer masthead comment comments disqus replies respond newsletter subscribe subscription signup login popup modal overlay
    toolbar pagination pager skip search contentinfo complementary
    """.split()
)
# A name like "has-sidebar" tells what else is on the page.
OTHER_PARTS = frozenset("has with no without".split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
TEXT_ELEMENTS = HEADINGS | {"p", "pre", "blockquote"}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block:
    """The text between two block boundaries, and what is known of where it stands."""

    __slots__ = ("text", "linked", "element", "aside", "article", "holder")

    def __init__(self, text: str, linked: int, element: str, aside: bool, article: int, holder: int) -> None:
        self.text, self.linked, self.element = text, linked, element
        self.aside, self.article, self.holder = aside, article, holder


class PageBlocks(HTMLParser):
    """Cuts a page into blocks. Elements left open end with the one around them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.articles = self.holders = 0
        # Open block elements: name, whether boilerplate, and the numbers of
        # their article and of the element that holds them beside other blocks.
        self.open: list[tuple[str, bool, int, int]] = [("", False, 0, 0)]
        self.depth: dict[str, int] = {}
        self.unseen: str | None = None
        self.link: int | None = None  # how many elements were open where the link starts

    def cut(self) -> None:
        """End the block here."""
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.linked, *self.open[-1]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.link = len(self.open)
        elif tag == "br":
            self.parts.append(" ")
        elif tag in BLOCK:
            self.cut()
            if self.open[-1][0] == "p" or (tag == "li" and self.open[-1][0] == "li"):
                self.close_element(self.open[-1][0])
            if tag not in VOID:
                _, aside, article, holder = self.open[-1]
                if tag not in TEXT_ELEMENTS:
                    self.holders += 1
                    holder = self.holders
                if tag in ARTICLE:
                    self.articles += 1
                    article = self.articles
                aside = aside or tag in ASIDE or (tag == "header" and not article)
                if not aside and attrs and tag not in ("html", "body"):
                    aside = names_boilerplate(attrs)
                self.open.append((tag, aside, article, holder))
                self.depth[tag] = self.depth.get(tag, 0) + 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in UNSEEN:  # <script/> and the like open nothing in XHTML
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            if tag == self.unseen:
                self.unseen = None
        elif tag == "a":
            self.link = None
        elif tag in BLOCK:
            self.cut()
            self.close_element(tag)

    def close_element(self, tag: str) -> None:
        """Close the innermost open element of that name and all inside it."""
        if self.depth.get(tag):
            closed = None
            while closed != tag:
                closed = self.open.pop()[0]
                self.depth[closed] -= 1
            if self.link is not None and self.link > len(self.open):
                self.link = None

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            if self.link is not None:
                self.linked += len(data)


def names_boilerplate(attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element's attributes say that it is no part of the article."""
    for key, value in attrs:
        if key == "hidden" or (key == "aria-hidden" and value == "true"):
            return True
        if key in ("class", "id", "role") and value:
            for name in value.split():
                words = {word.lower() for word in _NAME.findall(name)}
                if words & BOILERPLATE_NAMES and not words & OTHER_PARTS:
                    return True
    return False


def first_label(block: Block) -> bool | None:
    """Whether a block is text, as far as it shows by itself."""
    if block.aside:
        return False
    if block.linked > LINK_SHARE * len(block.text):
        return None if block.element in HEADINGS else False  # the title may link to the article itself
    words = block.text.lower().split()
    if len(words) < TEXT_WORDS:
        return False if "\N{COPYRIGHT SIGN}" in block.text else None
    known = sum(word.strip(".,;:!?\"'()") in FUNCTION_WORDS for word in words)
    if known >= TEXT_SHARE * len(words) or (len(words) >= LONG_WORDS and not block.linked):
        return True
    return None


def decided(blocks: list[Block]) -> list[bool]:
    """The label of every block. Open ones follow the nearest decided block, of
    two equally near the earlier; where there is none they are text."""
    labels = [first_label(block) for block in blocks]
    # Boilerplate inside an article says nothing about the rest of it.
    telling = [None if block.article and not label else label for block, label in zip(blocks, labels)]
    held = _nearest(telling, [block.holder for block in blocks])
    page = _nearest(labels, [0] * len(blocks))
    out = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        around = (held[i],) if block.article else (held[i], page[i])
        out.append(next((found for found in (label, *around) if found is not None), True))
    return out


def _nearest(labels: list[bool | None], groups: list[int]) -> list[bool | None]:
    """Per block, the label of the nearest decided block of the same group."""
    best: list[tuple[int, bool | None]] = [(len(labels), None)] * len(labels)
    for places in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        last: dict[int, int] = {}
        for i in places:
            if labels[i] is not None:
                last[groups[i]] = i
            at = last.get(groups[i])
            if at is not None and abs(i - at) < best[i][0]:
                best[i] = (abs(i - at), labels[at])
    return [label for _, label in best]


def main_text(html: str | None) -> str:
    """The article of a page, its blocks joined by an empty line."""
    if not html:
        return ""
    page = PageBlocks()
    page.feed(html)
    page.close()
    page.cut()
    return "\n\n".join(block.text for block, keep in zip(page.blocks, decided(page.blocks)) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page.

    Null and empty pages have an empty text. Repeated pages are treated one by
    one, and further columns are ignored.
    """

    def task(slices: Iterator[list[list]]) -> Iterator[tuple]:
        for ids, urls, sources in slices:
            texts = [main_text(html) for html in sources]
            yield ids, urls, texts, [len(text) for text in texts]

    kinds = ", ".join(f"{name} {pages.schema[name].dataType.simpleString()}" for name in ("page_id", "url"))
    return map_slices(pages.select("page_id", "url", "html"), task, f"{kinds}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, folder, "pages"))
