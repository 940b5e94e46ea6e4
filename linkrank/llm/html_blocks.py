"""Parse the visible text of a web page into blocks, each with its enclosing element."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# HTML tag categories: block-level, void (no end tag) and non-rendered (no visible body text).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search"
    " section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg"
    " template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_MARKUP_START = re.compile(r"<[A-Za-z/!?]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element, numbered in document order. ``names`` holds its classes, id and roles."""

    number: int
    tag: str
    names: str
    parent: Element | None = field(repr=False)


class Block(NamedTuple):
    text: str
    link_share: float
    element: Element


class _OpenElement(NamedTuple):
    tag: str
    element: Element
    is_unseen: bool


def parse_blocks(html: str) -> tuple[list[Block], list[Element]]:
    """Return the non-blank blocks and all elements in document order. Tolerates malformed HTML."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    return parser.blocks, parser.elements


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.elements = [Element(0, "html", "", None)]
        self._open = [_OpenElement("", self.elements[0], False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_implied(tag)
        _, element, is_invisible = self._open[-1]
        if is_block and not is_invisible:
            self._end_block()
        if tag in _VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        attributes = {name: value or "" for name, value in attrs}
        is_invisible = (
            is_invisible
            or tag in _NON_RENDERED_TAGS
            or (tag != "body" and _is_hidden(attributes))
        )
        if is_block and not is_invisible:
            names = [
                attributes[name]
                for name in ("class", "id", "role", "itemprop")
                if name in attributes
            ]
            element = Element(len(self.elements), tag, " ".join(names), element)
            self.elements.append(element)
        self._open.append(_OpenElement(tag, element, is_invisible))
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag in HEADING_TAGS and self._open[-1].element.tag in HEADING_TAGS:
            tag = self._open[-1].element.tag
        if not self._open_tags[tag]:
            if tag == "p" and not self._open[-1].is_unseen:
                self._end_block()
            return
        while True:
            if self._open[-1].element is not self._open[-2].element:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            if self._open_tags["a"]:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; some Python versions raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        # Discard a truncated tag or comment at the end of the input so it is not emitted as text.
        if _MARKUP_START.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_density = min(1.0, self._link_chars / len(text))
                self.blocks.append(Block(text, link_density, self._open[-1].element))
            self._pieces, self._link_chars = [], 0

    def _end_implied(self, tag: str) -> None:
        """Close open elements whose end tags are optional before the block-level ``tag``."""
        if self._open[-1].is_unseen and any(
            self._open_tags[name] for name in _NON_RENDERED_TAGS
        ):
            return
        if self._open_tags["p"]:
            self.handle_endtag("p")
        tags_to_close = (
            HEADING_TAGS
            if tag == "p" or tag in HEADING_TAGS
            else _IMPLIED_END_TAGS.get(tag, ())
        )
        while (innermost_tag := self._open[-1].element.tag) in tags_to_close:
            self.handle_endtag(innermost_tag)


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
