"""Split an HTML page into text blocks, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Block-level elements, void elements, and elements whose content is not rendered as page text.
_BLOCK_TAGS = _name_set(
    """address article aside blockquote body caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul"""
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _name_set(
    """audio button canvas datalist iframe noscript object script select style svg
    template textarea title video"""
)

# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": _name_set("li"),
    "dd": _name_set("dd dt"),
    "dt": _name_set("dd dt"),
    "td": _name_set("td th"),
    "th": _name_set("td th"),
    "tr": _name_set("td th tr"),
}

# Keywords in tags, roles, class names and ids that indicate boilerplate or content.
_BOILERPLATE_CUES = _name_set(
    """ad ads adsense advert advertisement advertising alert aside banner
    breadcrumb breadcrumbs byline comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer discussion disqus foot footer form gdpr login masthead menu modal
    nav navbar navigation newsletter notice pager pagination popup promo recommended related replies
    reply share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar
    widget"""
)
_HEADER_CUES = _name_set("head header")
_CONTENT_CUES = _name_set("article content entry main post story")

_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Element:
    """An HTML element with flags derived from its markup.

    ``box`` and ``parent`` are indices into the page's element list. ``box`` is the nearest
    block-level element, which may be this one. ``parent`` is the nearest block-level ancestor.
    """

    tag: str
    classes: str | None = None
    parent: int = 0
    box: int = 0
    is_boilerplate: bool = False
    is_header: bool = False
    is_content: bool = False
    in_link: bool = False
    unseen: bool = False


@dataclass
class Block:
    text: str
    box: int
    link_share: float


def split_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into its elements (root first, parents before children) and text blocks.

    A single ``<br>`` becomes a space, and two in a row end the block.
    """
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.elements, self.blocks = [Element("")], []
        self._open, self._open_tags = [0], Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while (
                open_tag := self._box().tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in _VOID_TAGS:
            self.elements.append(self._new_element(tag, dict(attrs)))
            self._open.append(len(self.elements) - 1)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        """Close elements up to the matching tag. Misnested formatting tags never close a block."""
        closes_blocks = tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS or tag == "a"
        while self._open_tags[tag]:
            innermost_tag = self.elements[self._open[-1]].tag
            if innermost_tag in _BLOCK_TAGS:
                if not closes_blocks:
                    return
                self.end_block()
            self._open.pop()
            self._open_tags[innermost_tag] -= 1
            if innermost_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self.elements[self._open[-1]]
        if not element.unseen:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            self._link_chars += len(data.strip()) if element.in_link else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do. The base class fails on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(text, self._box().box, min(self._link_chars / len(text), 1))
            )
        self._pieces, self._link_chars = [], 0

    def _box(self) -> Element:
        return self.elements[self.elements[self._open[-1]].box]

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        parent = self.elements[self._open[-1]]
        keywords = {tag}
        is_hidden = "hidden" in attributes or bool(
            _HIDING_STYLE.search(attributes.get("style") or "")
        )
        if attributes and tag not in ("html", "body"):
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            keywords.update(word.lower() for word in _NAME_WORD.findall(attribute_text))
        return Element(
            tag,
            attributes.get("class"),
            parent=parent.box,
            box=len(self.elements) if tag in _BLOCK_TAGS else parent.box,
            is_boilerplate=not keywords.isdisjoint(_BOILERPLATE_CUES),
            is_header=not keywords.isdisjoint(_HEADER_CUES),
            is_content=not keywords.isdisjoint(_CONTENT_CUES),
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
            unseen=parent.unseen or is_hidden or tag in _SKIPPED_TAGS,
        )
