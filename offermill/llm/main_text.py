"""Main content extraction from web pages by scoring the element tree.

Paragraphs are scored by length and comma count. Scores propagate to ancestors and are discounted
by link density. The highest-scoring container is kept, along with siblings that continue it.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, compress

import pyarrow as pa
from pyspark.sql import DataFrame

from offermill.llm.page_furniture import (
    BOILERPLATE_TITLE_PATTERN,
    SITE_NOTICE_PATTERN,
    CleanedPage,
    is_article,
    has_content_name,
)
from offermill.llm.page_tree import HEADING_TAGS, PARAGRAPH_TAGS, Block, Element
from offermill.llm.texts import with_text_columns

# Lists and similar elements add to their container's score but are not candidates themselves.
_TEXT_TAGS = PARAGRAPH_TAGS | frozenset(
    "blockquote dl figure hgroup ol tbody thead tr ul".split()
)
_MIN_PARAGRAPH_CHARS = 25
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_LINK_LIST_DENSITY = 0.5


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text``, the page's main content, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace is collapsed and blocks are joined by one space in
    document order. Null or empty pages and pages without an article yield an empty string;
    malformed HTML is parsed on a best-effort basis. Ties go to the first container. All rows are
    preserved, including duplicates, and existing ``text`` and ``n_chars`` columns are overwritten.
    """
    return with_text_columns(pages, column, _extract_batch, "text string, n_chars long")


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    return " ".join(block.text for block in _ScoredPage(html).article())


def _extract_batch(pages: pa.StringArray) -> tuple[list[str], list[int]]:
    texts = [extract_page_text(html) for html in pages.to_pylist()]
    return texts, [len(text) for text in texts]


class _ScoredPage(CleanedPage):
    """A page with boilerplate removed and a content score for each text container."""

    def __init__(self, html: str) -> None:
        super().__init__(html)
        self.elements = list(self.in_article)
        block_flags = list(zip(self.blocks, self.is_live))
        self.chars_before = [
            0,
            *accumulate(len(block.text) * is_live for block, is_live in block_flags),
        ]
        self.linked_before = [
            0,
            *accumulate(block.link_chars * is_live for block, is_live in block_flags),
        ]
        self.paragraphs = self._paragraphs()
        self.scores = self._scores()

    def article(self) -> list[Block]:
        """Return the blocks of the best container and related siblings, excluding link lists."""
        if not self.scores:
            return []
        top = max(self.scores, key=self.scores.get)
        best = self._widened(top)
        is_standalone = best.parent is None or is_article(best)
        selected = (
            [best] if is_standalone else self._with_siblings(best, self.scores[top])
        )
        for element in self.elements:
            contains_best = element.start <= best.start and best.end <= element.end
            if not contains_best and self._is_link_list(element):
                self.drop(element)
        ranges = (range(element.start, element.end) for element in selected)
        blocks = [
            self.blocks[i]
            for block_range in ranges
            for i in block_range
            if self.is_live[i]
        ]
        while len(blocks) > 1 and _is_trailing_boilerplate(blocks[-1]):
            blocks.pop()
        return blocks

    def _paragraphs(self) -> dict[Element, list[Block]]:
        """Group blocks by their nearest container. A text-only ``div`` counts as a paragraph."""
        nearest_container: dict[Element, Element] = {}
        for element in self.elements:
            is_text = element.tag in _TEXT_TAGS or (
                element.tag == "div" and not element.children
            )
            nearest_container[element] = (
                nearest_container[element.parent] if is_text else element
            )
        paragraphs = defaultdict(list)
        for block in compress(self.blocks, self.is_live):
            paragraphs[nearest_container[block.element]].append(block)
        return dict(paragraphs)

    def _scores(self) -> dict[Element, float]:
        raw_scores: dict[Element, float] = defaultdict(float)
        for container, blocks in self.paragraphs.items():
            score = sum(map(_score_block, blocks)) * self._emphasis(container)
            for ancestor, weight in zip(
                _iter_self_and_ancestors(container), _ANCESTOR_WEIGHTS
            ):
                raw_scores[ancestor] += weight * score
        return {
            element: score * (1 - self._link_density(element))
            for element, score in raw_scores.items()
            if self._link_density(element) < 0.9
        }

    def _emphasis(self, container: Element) -> float:
        """Return the score multiplier for a container's paragraphs, based on its markup."""
        has_title = any(child.tag == "h1" for child in container.children)
        name_boost = 1.5 if has_content_name(container) else 1
        return (
            name_boost
            * (3 if self.in_article[container] else 1)
            * (2 if has_title else 1)
        )

    def _widened(self, best: Element) -> Element:
        """Return the enclosing article element, or else the outermost wrapper that adds no text."""
        best = next(
            (node for node in _iter_self_and_ancestors(best) if node.tag == "article"),
            best,
        )
        while best.parent and not is_article(best):
            if self._chars(best.parent) > self._chars(best):
                break
            best = best.parent
        return best

    def _with_siblings(self, best: Element, best_score: float) -> list[Element]:
        min_score = max(_SIBLING_SCORE_RATIO * best_score, _MIN_SIBLING_SCORE)
        paragraph_tag = max(
            self.blocks[best.start : best.end], key=_score_block
        ).element.tag

        def is_continuation(sibling: Element) -> bool:
            if sibling is best or not self._chars(sibling):
                return True
            first_block = self.blocks[sibling.start]
            css_class = sibling.attributes.get("class")
            if self._link_density(sibling) > 0.25 and sibling.tag != "h1":
                return False
            if sibling.tag in _TEXT_TAGS:
                return not SITE_NOTICE_PATTERN.match(first_block.text)
            if sibling.start < best.start and first_block.element.tag == "h1":
                return self.blocks[best.start].element.tag != "h1"
            has_same_markup = (
                sibling.tag == best.tag and css_class == best.attributes.get("class")
            )
            if has_same_markup and (css_class or sibling.tag == "section"):
                return True
            return self._prose_score(sibling, paragraph_tag) >= min_score

        return list(filter(is_continuation, best.parent.children))

    def _prose_score(self, element: Element, tag: str) -> float:
        """Sum the scores of an element's own ``tag`` paragraphs, descending through wrappers."""
        while element not in self.paragraphs:
            non_empty_children = [
                child for child in element.children if self._chars(child)
            ]
            if len(non_empty_children) != 1:
                return 0
            element = non_empty_children[0]
        return sum(
            _score_block(block)
            for block in self.paragraphs[element]
            if block.element.tag == tag
        )

    def _is_link_list(self, element: Element) -> bool:
        density = self._link_density(element)
        if element.tag == "p":
            return density > 0.8 and self.blocks[element.start].links > 1
        if element.tag == "table":
            return density > 0.9
        return density > _LINK_LIST_DENSITY and element.tag in (
            "div",
            "ol",
            "section",
            "ul",
        )

    def _chars(self, element: Element) -> int:
        return self.chars_before[element.end] - self.chars_before[element.start]

    def _link_density(self, element: Element) -> float:
        link_chars = self.linked_before[element.end] - self.linked_before[element.start]
        return link_chars and link_chars / self._chars(element)


def _score_block(block: Block) -> float:
    """Score a block as 1, plus 1 per comma and up to 3 for length, discounting link text."""
    commas = sum(map(block.text.count, ",，、،"))
    score = 1 + commas + min(len(block.text) / 100, 3)
    non_link_chars = len(block.text) - block.link_chars
    return score * non_link_chars / max(len(block.text), _MIN_PARAGRAPH_CHARS)


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent


def _is_trailing_boilerplate(block: Block) -> bool:
    """Return whether a trailing block is a boilerplate heading, bare links or a site notice."""
    element = block.element
    if element.tag in PARAGRAPH_TAGS:
        return element.tag in HEADING_TAGS and bool(
            BOILERPLATE_TITLE_PATTERN.fullmatch(block.text)
        )
    if block.links > 1 and block.link_chars > 0.8 * len(block.text):
        return True
    is_top_level = element.parent is None or element.parent.parent is None
    return (
        is_top_level
        and not is_article(element)
        and bool(SITE_NOTICE_PATTERN.match(block.text))
    )
