"""Parse possibly malformed HTML into an element tree over a flat list of text blocks."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how the parser handles them.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_MARKUP_START = re.compile("<[a-zA-Z/!?]")
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")
# Characters that separate links in menus and breadcrumbs.
_SEPARATORS = "|/>-·•»›–— \t\r\n\xa0"


@dataclass(eq=False)
class Element:
    """An element spanning `blocks[start:end]`. `box` is its nearest block-level element."""

    tag: str
    attributes: dict[str, str | None]
    parent: Element | None
    start: int = 0
    end: int = 0
    depth: int = 0
    is_unseen: bool = False
    link: Element | None = None
    box: Element | None = None

    @property
    def size(self) -> int:
        """The number of text blocks in this element."""
        return self.end - self.start


@dataclass
class Block:
    """A run of whitespace-normalised text, of which about `link_length` characters are link text.

    `is_menu` is true if the block contains multiple links and nothing else but separators.
    """

    text: str
    link_length: int
    is_menu: bool
    owner: Element


class _TreeBuilder(HTMLParser):
    def __init__(self, should_exclude: Callable[[Element], bool]) -> None:
        super().__init__()
        self._is_unwanted = should_exclude
        self._top = Element("body", {}, None)
        self._top.box = self._top
        self.elements, self.blocks = [self._top], []
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._begin_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._top.is_unseen:
            while (
                self._top.box.tag == "p"
                or self._top.box.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(self._top.box)
            self._end_block()
        elif tag == self._top.tag and tag in ("p", *_IMPLIED_END_TAGS):
            self._close(self._top)
        elif tag in ("a", "br"):
            self.handle_endtag(tag)
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            return
        parent, attributes = self._top, dict(attrs)
        element = Element(
            tag, attributes, parent, len(self.blocks), depth=parent.depth + 1
        )
        element.is_unseen = (
            parent.is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        element.is_unseen |= tag not in _BLOCK_TAGS and self._is_unwanted(element)
        element.link = element if tag == "a" and "href" in attributes else parent.link
        element.box = (
            element if tag in _BLOCK_TAGS and not element.is_unseen else parent.box
        )
        self.elements.append(element)
        self._open[tag].append(element)
        self._top = element

    def handle_endtag(self, tag: str) -> None:
        """Close the matching open element.

        Inline end tags other than </a> do not cross block boundaries. An unmatched block-level end
        tag still ends the current text block.
        """
        stack = self._open[tag]
        if stack and (
            tag in _BLOCK_TAGS or tag == "a" or stack[-1].depth > self._top.box.depth
        ):
            self._close(stack[-1])
        elif (tag in _BLOCK_TAGS or tag == "br") and not self._top.is_unseen:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._top.is_unseen:
            self._pieces.append(data)
            if self._top.link is None:
                self._has_prose = self._has_prose or bool(data.strip(_SEPARATORS))
            elif words := data.split():
                self._link_lengths[self._top.link] += len(" ".join(words))

    def close(self) -> None:
        """Finish parsing, dropping any unterminated trailing tag or comment as a browser would."""
        if not _MARKUP_START.match(self.rawdata):
            super().close()
        self._open["body"].append(self.elements[0])
        self._close(self.elements[0])

    def _close(self, element: Element) -> None:
        while self._top is not element.parent:
            if self._top.box is self._top:
                self._end_block()
            self._open[self._top.tag].pop().end = len(self.blocks)
            self._top = self._top.parent

    def _begin_block(self) -> None:
        self._pieces, self._link_lengths, self._has_prose = [], defaultdict(int), False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_length = min(sum(self._link_lengths.values()), len(text))
            is_menu = len(self._link_lengths) > 1 and not self._has_prose
            self.blocks.append(Block(text, link_length, is_menu, self._top.box))
        self._begin_block()


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style") or ""))
    )


def parse_page(
    html: str, should_exclude: Callable[[Element], bool]
) -> tuple[list[Element], list[Block]]:
    """Return the visible block-level elements (root first) and text blocks in document order.

    Inline elements matching the `should_exclude` predicate are omitted from their block's text.
    """
    builder = _TreeBuilder(should_exclude)
    builder.feed(_OVERLONG_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    builder.close()
    block_elements = [element for element in builder.elements if element.box is element]
    for element in block_elements[1:]:
        element.parent = element.parent.box
    return block_elements, builder.blocks
