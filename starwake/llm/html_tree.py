"""A lenient HTML parser that produces an element tree and a sequence of text blocks.

Parsing is non-recursive and runs in linear time, even with unclosed or misnested tags.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Element categories from the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe noembed noframes".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is
# open inside it.
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
}

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*+")


class Element:
    """A tree node. `number` is its index in document order, always greater than its parent's."""

    __slots__ = ("tag", "attributes", "parent", "number")

    def __init__(
        self, tag: str, attributes: dict[str, str], parent: Element | None, number: int
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.number = number


class Page(NamedTuple):
    """A parsed page: its elements (root first) and blocks (lists of (text, element) fragments)."""

    elements: list[Element]
    blocks: list[list[tuple[str, Element]]]


def parse(html: str) -> Page:
    """Parse HTML, skipping comments and raw text (e.g. scripts) and decoding character references."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, position):
        builder.text(html[position : markup.start()])
        position = markup.end()
        closing_slash, tag, raw_attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            builder.end(tag)
        elif tag not in RAW_TEXT_TAGS:
            builder.start(tag, raw_attributes)
        elif not raw_attributes.endswith("/"):
            position = _RAW_TEXT_END[tag].search(html, position).end()
    builder.text(html[position:])
    return Page(builder.elements, [block for block in builder.blocks if block])


class _TreeBuilder:
    def __init__(self) -> None:
        self.elements = [Element("body", {}, None, 0)]
        self.blocks: list[list[tuple[str, Element]]] = [[]]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def text(self, data: str) -> None:
        if "&" in data:
            data = unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", data))
        if data:
            self.blocks[-1].append((data, self._open[-1]))

    def start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close(self._innermost("p"))
        if tag in IMPLIED_END_TAGS:
            tags_to_close, scope_tags = IMPLIED_END_TAGS[tag]
            if self._innermost(*tags_to_close) > self._innermost(*scope_tags):
                self._close(self._innermost(*tags_to_close))
        if tag in BLOCK_TAGS or tag == "br":
            self.blocks.append([])
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag not in BLOCK_TAGS and tag != "a" and raw_attributes.endswith("/"):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(raw_attributes)
        }
        self.elements.append(
            Element(tag, attributes, self._open[-1], len(self.elements))
        )
        for category in _tag_categories(tag):
            self._depths[category].append(len(self._open))
        self._open.append(self.elements[-1])

    def end(self, tag: str) -> None:
        depth = (
            self._innermost(*HEADING_TAGS)
            if tag in HEADING_TAGS
            else self._innermost(tag)
        )
        if tag in BLOCK_TAGS or tag == "br":
            self._close(depth)
            self.blocks.append([])
        elif depth > self._innermost(_ANY_BLOCK) or tag not in _FORMATTING_TAGS:
            self._close(depth)

    def _innermost(self, *tags: str) -> int:
        return max((self._depths[tag] or [0])[-1] for tag in tags)

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            for category in _tag_categories(self._open.pop().tag):
                self._depths[category].pop()
                if category == _ANY_BLOCK:
                    self.blocks.append([])


_ANY_BLOCK = ""
# A misnested end tag for one of these elements does not close a block opened inside it.
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)


def _tag_categories(tag: str) -> tuple[str, ...]:
    return (tag, _ANY_BLOCK) if tag in BLOCK_TAGS else (tag,)
