"""Parse HTML into leaf blocks: the runs of text between block-level tags, each linked to its element in the tree."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Inline elements, void elements (no end tag), and elements whose content is not rendered as text.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span strike strong sub "
    "sup time tt u var".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"

# The open elements that each start tag implicitly closes. Every block-level start tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
    |({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|>.*?(?:</\1\s*>|\Z))
    |(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
    |[!?][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str = ""
    parent: Element | None = field(default=None, repr=False)


@dataclass(slots=True)
class Block:
    """Text with character references decoded and whitespace collapsed. ``linked`` counts its characters inside links."""

    text: str
    linked: int
    element: Element


def parse_leaf_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-empty text blocks and all elements, both in document order. Never fails on malformed markup."""
    builder = _PageBuilder()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_block()
    return builder.blocks, builder.elements


class _PageBuilder:
    def __init__(self) -> None:
        self._element = Element("document")
        self.blocks: list[Block] = []
        self.elements = [self._element]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link, self._linked = False, 0

    def add_text(self, text: str) -> None:
        self._pieces.append(_unescape_html(text))
        if self._in_link:
            self._linked += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(Block(text, self._linked, self._element))
            self._pieces, self._linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in ("br", "hr"):
            self._pieces.append(" ")
        elif tag not in _INLINE_TAGS and tag not in _VOID_TAGS:
            self.end_block()
            while self._element.tag in ("p", "head", *_IMPLIED_END_TAGS.get(tag, ())):
                self._leave()
            self._element = Element(tag, attributes, self._element)
            self.elements.append(self._element)
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif tag not in _INLINE_TAGS:
            self.end_block()
            if self._open_tags[tag]:
                while self._leave() != tag:
                    pass

    def _leave(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._open_tags[closed_element.tag] -= 1
        self._in_link = False
        return closed_element.tag


def _unescape_html(text: str) -> str:
    """Decode character references, or return the text unchanged if a numeric one exceeds Python's int digit limit."""
    try:
        return unescape(text)
    except ValueError:
        return text
