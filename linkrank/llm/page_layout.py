"""Identify the main content and boilerplate of a page from its DOM structure."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from operator import attrgetter

from linkrank.llm.html_blocks import HEADING_TAGS, Block, Element

PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote", "li", "dd", "dt"}

# Tags, and keywords in class names, ids and roles, that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense adsbygoogle advert advertisement advertising adverts alert banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog disclaimer discussion disqus foot footer gdpr legal login masthead menu"
    " modal nav navbar navigation newsletter notice outbrain overlay pager pagination paywall"
    " popular popup promo promoted rail recommended related replies reply respond search share"
    " sharing side sidebar signup skip social sponsor sponsored subscribe taboola tags teaser"
    " toolbar topbar trending widget".split()
)
_HEADER_WORDS = frozenset({"head", "header"})
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Headings that typically start a boilerplate section.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?|leave a (?:comment|reply)"
    r"|related(?: \w+)?|most (?:read|popular)|you m(?:ay|ight) also like|newsletter",
    re.IGNORECASE,
)
_MODIFIER = re.compile(r"(?<!\S)(?:tag|category)-\S*|\b(?:has|with|no)[-_]\S*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_TITLE_CHARS = 300
_LEAD_CHARS = 80
_OUTER_SHARE = 0.4
_ARTICLE_WEIGHT = 4
_HINT_WEIGHT = 2
_MAX_HINTS = 2


class PageLayout:
    """The boilerplate and main content elements of a page.

    Attributes:
        furniture: Boilerplate elements, such as those in menus, sidebars, ads and comments.
        main: Elements in the main content container, scored mainly by its non-link text length.
    """

    def __init__(self, blocks: Sequence[Block], elements: Sequence[Element]) -> None:
        self._elements = elements
        self.furniture = self._find_furniture(blocks)
        self.main = self._find_main(
            [b for b in blocks if b.element not in self.furniture]
        )

    def _find_furniture(self, blocks: Sequence[Block]) -> set[Element]:
        text_lengths = self._totals(
            (block.element, _non_link_chars(block)) for block in blocks
        )
        landmark_counts = self._totals(
            (node, 1) for node in self._elements if node.tag in ("h1", "main")
        )
        root = self._elements[0]
        flagged_by_heading = set(_find_boilerplate_by_heading(blocks))
        boilerplate, hints = set(), self._content_hints()
        for element in self._elements:
            words = _words(element.names)
            is_header = element.tag == "header" or not words.isdisjoint(_HEADER_WORDS)
            has_boilerplate_marker = (
                element.tag in _BOILERPLATE_TAGS
                or element in flagged_by_heading
                or not words.isdisjoint(_BOILERPLATE_WORDS)
                or (is_header and not hints[element])
            )
            # A form, or a layout container named after its sidebar, may wrap the whole article.
            is_wrapper = element.tag in ("html", "body", "main") or (
                element.tag in ("article", "div", "form", "section")
                and not is_header
                and 2 * landmark_counts[element] >= landmark_counts[root] > 0
                and 2 * text_lengths[element] > text_lengths[root]
            )
            if element.parent in boilerplate or (
                has_boilerplate_marker and not is_wrapper
            ):
                boilerplate.add(element)
        return boilerplate

    def _find_main(self, blocks: Sequence[Block]) -> set[Element]:
        weights = [
            (
                block.element,
                _non_link_chars(block) + _TITLE_CHARS * (block.element.tag == "h1"),
            )
            for block in blocks
        ]
        # Text counts fully toward its container and partially toward the container's parent.
        # An <article> gets the full weight of all its descendants.
        base_scores: Counter[Element] = Counter()
        for element, weight in weights:
            if element.tag not in PARAGRAPH_TAGS:
                base_scores[element] += weight
            container = element.parent or element
            while container.tag in PARAGRAPH_TAGS or container.tag in (
                "ul",
                "ol",
                "dl",
            ):
                container = container.parent
            base_scores[container] += weight
            base_scores[container.parent or container] += weight * _OUTER_SHARE
        subtree_weights = self._totals(weights)
        hints = self._content_hints()
        hints.update(_find_lead_containers(blocks))

        def score_element(element: Element) -> float:
            if element.tag == "article":
                return (
                    _ARTICLE_WEIGHT
                    * subtree_weights[element]
                    * _HINT_WEIGHT ** (hints[element] - 1)
                )
            return base_scores[element] * _HINT_WEIGHT ** hints[element]

        best = _find_enclosing_article(max(reversed(self._elements), key=score_element))
        # An article may continue in sibling sections, or in siblings with the same tag and names.
        sibling_key = attrgetter("parent", "tag", "names")
        include_siblings = best.tag == "section" or bool(best.names)
        main = {best}
        for element in self._elements:
            if element.parent in main or (
                include_siblings and sibling_key(element) == sibling_key(best)
            ):
                main.add(element)
        return main

    def _content_hints(self) -> Counter[Element]:
        """Count the content markers on each element and its ancestors, up to ``_MAX_HINTS``."""
        hints: Counter[Element] = Counter()
        for element in self._elements:
            hints[element] = min(
                hints[element.parent] + _is_content(element), _MAX_HINTS
            )
        return hints

    def _totals(self, weights: Iterable[tuple[Element, float]]) -> Counter[Element]:
        """Sum the weights over each element's subtree, including the element itself."""
        totals: Counter[Element] = Counter()
        for element, weight in weights:
            totals[element] += weight
        for element in reversed(self._elements):
            if element in totals and element.parent:
                totals[element.parent] += totals[element]
        return totals


def _find_boilerplate_by_heading(blocks: Sequence[Block]) -> Iterator[Element]:
    """Yield containers that start with a boilerplate heading such as "12 comments"."""
    for prev_block, block in zip(blocks, blocks[1:]):
        if block.element.tag in HEADING_TAGS and _BOILERPLATE_HEADING.fullmatch(
            block.text
        ):
            container = block.element.parent
            if container.number > prev_block.element.number:
                yield container


def _find_lead_containers(blocks: Sequence[Block]) -> set[Element]:
    """Return the container of the first sufficiently long paragraph after each ``h1``."""
    containers, follows_title = set(), False
    for block in blocks:
        if block.element.tag == "h1":
            follows_title = True
        elif follows_title and _non_link_chars(block) >= _LEAD_CHARS:
            containers.add(block.element.parent or block.element)
            follows_title = False
    return containers


def _find_enclosing_article(element: Element) -> Element:
    ancestor = element
    while ancestor and ancestor.tag != "article":
        ancestor = ancestor.parent
    return ancestor or element


def _non_link_chars(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _is_content(element: Element) -> bool:
    if element.tag in ("html", "body", "header"):
        return False
    return element.tag in ("article", "main") or bool(
        _words(element.names) & _CONTENT_WORDS
    )


@lru_cache(maxsize=4096)
def _words(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _WORD.findall(_MODIFIER.sub("", names)))
