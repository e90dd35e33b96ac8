"""Split an HTML page into text blocks and record the markup context of each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

# HTML tag categories: block-level, void (no end tag), ignored (no readable text), and implicitly
# closed by the next sibling.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Tags, ARIA roles, and words in class names and ids that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget""".split()
)

# Position and structure words, ignored when matching boilerplate names. A name containing any
# other word, such as "side-effects", may describe a topic and is not treated as boilerplate.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons col column container content form global
    inline inner item items left link links list main page panel posts primary reader right
    secondary section site slot text thread top unit user wrap wrapper""".split()
)

# Inside these tags, class names are used for syntax highlighting.
_CODE_TAGS = frozenset("code pre".split())

# Class names and ids commonly used for the article's container.
_ARTICLE_NAME_PATTERN = re.compile(
    r"(article|entry|post|story)([-_]?(body|content|text))?", re.IGNORECASE
)
_MAIN_NAME_PATTERN = re.compile(r"main|content|(main|page)[-_]?content", re.IGNORECASE)


class Region(IntEnum):
    """How strongly the markup indicates that text belongs to the article."""

    PAGE = 0
    MAIN = 1
    ARTICLE = 2


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    ``block`` is the nearest block element, including itself; ``parent`` is the nearest block
    ancestor. ``furniture`` is the nearest element marked as boilerplate, such as a menu or an ad.
    """

    tag: str
    block: Element | None = None
    parent: Element | None = None
    region: Region = Region.PAGE
    furniture: Element | None = None
    header: bool = False
    silent: bool = False
    link: bool = False


@dataclass(slots=True)
class Block:
    """A whitespace-normalised text block and the fraction of its characters inside links."""

    text: str
    link_density: float
    tag: str
    parent: Element | None
    region: Region
    furniture: Element | None


def parse_blocks(html: str) -> list[Block]:
    """Return text blocks in order, with character references decoded. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._open = [Element("")]
        self._open[0].block = self._open[0]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].silent:
            self._end_block()
            enclosing_tag = self._open[-1].block.tag
            if enclosing_tag == "p" or {enclosing_tag, tag} <= _IMPLICITLY_CLOSED_TAGS:
                self.handle_endtag(enclosing_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self._open[-1]
        names, role, hidden = _parse_attributes(attributes)
        if names and any(map(self._open_tags.get, _CODE_TAGS)):
            names = ""
        region, is_boilerplate, is_header, is_ignored = _classify_element(
            tag, names, role, hidden
        )
        element = Element(
            tag,
            parent.block,
            parent.block,
            max(parent.region, region),
            None if tag == "main" else parent.furniture,
            is_header or (parent.header and tag != "main"),
            is_ignored or parent.silent,
            parent.link
            or (tag == "a" and any(name == "href" for name, _ in attributes)),
        )
        if is_boilerplate:
            element.furniture = element
        if tag in _BLOCK_TAGS:
            element.block = element
        elif element.furniture is not parent.furniture:
            self._end_block()
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in _BLOCK_TAGS and not self._open[-1].silent:
                self._end_block()
            return
        while True:
            parent, element = self._open[-2:]
            if not element.silent:
                if (
                    element.block is element
                    or element.furniture is not parent.furniture
                ):
                    self._end_block()
            self._open_tags[self._open.pop().tag] -= 1
            if element.tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.silent:
            self._pieces.append(data)
            if element.link:
                self._linked += len("".join(data.split()))

    def parse_marked_section(self, position: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(position, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        words = "".join(self._pieces).split()
        if words:
            text, element = " ".join(words), self._open[-1]
            tag, region = element.block.tag, element.region
            is_headline = tag == "h1" and region > Region.PAGE
            boilerplate = (
                element if element.header and not is_headline else element.furniture
            )
            density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(
                Block(text, density, tag, element.block.parent, region, boilerplate)
            )
        self._pieces, self._linked = [], 0


def _parse_attributes(
    attributes: list[tuple[str, str | None]],
) -> tuple[str, str, bool]:
    """Return an element's names (class, id and itemprop), ARIA role and hidden flag."""
    if not attributes:
        return "", "", False
    values = {name: value or "" for name, value in attributes}
    names = " ".join(values.get(name, "") for name in ("class", "id", "itemprop"))
    hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return names, values.get("role", "").lower(), hidden


@lru_cache(maxsize=4096)
def _classify_element(
    tag: str, names: str, role: str, hidden: bool
) -> tuple[Region, bool, bool, bool]:
    """Return ``(region, is_boilerplate, is_header, is_ignored)``, excluding inherited state."""
    name_tokens = [] if tag in ("html", "body", "main") else names.split()
    is_article = any(map(_ARTICLE_NAME_PATTERN.fullmatch, name_tokens))
    words = set()
    for name in [] if is_article else name_tokens:
        parts = {
            part.lower() for part in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
        } - _LAYOUT_WORDS
        if parts <= _BOILERPLATE_WORDS:
            words |= parts
    region = Region.PAGE
    if tag == "article" or is_article:
        region = Region.ARTICLE
    elif "main" in (tag, role) or any(map(_MAIN_NAME_PATTERN.fullmatch, name_tokens)):
        region = Region.MAIN
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(words - {"header"})
    )
    return (
        region,
        is_boilerplate,
        tag == "header" or "header" in words,
        hidden or tag in _IGNORED_TAGS,
    )
