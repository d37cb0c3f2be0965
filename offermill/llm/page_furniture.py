"""Detect the boilerplate around an article: menus, notices, adverts, forms and comments."""

import re
from collections.abc import Iterable
from itertools import accumulate

from offermill.llm.page_tree import HEADING_TAGS, Block, Element, PageTree

# Tags, roles, words in class names and section titles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search toolbar".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle adslot advert advertisement advertising adverts promo promoted sponsor "
    "sponsored".split()
)
_COMMENT_WORDS = frozenset(
    "comment commentlist comments disqus replies reply respond".split()
)
_SITE_WORDS = frozenset(
    "aside banner breadcrumb breadcrumbs consent cookie cookies copyright foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice overlay pager pagination paywall "
    "popup rail recommended related share sharing side sidebar signup social subscribe tags "
    "toolbar topbar trending widget".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | _COMMENT_WORDS | _SITE_WORDS
BOILERPLATE_TITLE_PATTERN = re.compile(
    r"(\d+ )?((reader |user )?comments?|responses|replies|kommentare|commentaires|comentarios"
    r"|leave a (comment|reply)|related (articles|posts|stories)|advertisement|sponsored)"
    r"( ?\(\d+\))?:?",
    re.IGNORECASE,
)
SITE_NOTICE_PATTERN = re.compile(
    r"©|copyright\b|all rights reserved|(we use|this (web)?site uses) cookies",
    re.IGNORECASE,
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Class names like these describe a state or a topic, as in "has-sidebar" and "comments-open".
_MODIFIER_PREFIXES = ("category-", "has-", "is-", "no-", "tag-", "with-")
_MODIFIER_SUFFIXES = ("-closed", "-disabled", "-enabled", "-open")
# Generated names such as "c3ad9f" mix digits and letters and carry no meaning.
_GENERATED_NAME_PATTERN = re.compile(
    "(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z][A-Za-z0-9]*"
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# A handle, verb, date or time distinguishes a comment byline from a subheading.
_COMMENT_BYLINE_PATTERN = re.compile(
    r"^@|\b(ago|said|says|writes|wrote)\b|\d[:/-]\d\d|, \d"
)

_POST_SIBLING_TAGS = HEADING_TAGS | {"form"}
_ANCHORED_TAGS = HEADING_TAGS | {"section"}
_LONG_PARAGRAPH_CHARS = 80
_BYLINE_CHARS = 50


class CleanedPage:
    """A page's text ``blocks``, with ``is_live`` flagging those that are not boilerplate.

    ``in_article`` maps each remaining element, parents first, to whether the markup declares it
    part of the main content.
    """

    def __init__(self, html: str) -> None:
        tree = PageTree(
            html,
            lambda attributes: bool(_extract_name_words(attributes) & _ADVERT_WORDS),
        )
        elements, self.blocks = tree.elements, tree.blocks
        self.is_live = [True] * len(self.blocks)
        self._around_title = _with_ancestors(
            element for element in elements if element.tag == "h1"
        )
        self._around_content = _with_ancestors(
            filter(_has_only_content_words, elements)
        )
        self._long_before = [0, *accumulate(map(_is_long_paragraph, self.blocks))]
        long_paragraphs = [
            block.element for block in self.blocks if _is_long_paragraph(block)
        ]
        self._prose_holders = {
            paragraph.parent for paragraph in long_paragraphs if paragraph.tag == "p"
        }
        self._nested_articles = _nested_articles(elements, long_paragraphs)
        self.in_article = self._clear(elements)

    def drop(self, element: Element) -> None:
        """Set ``is_live`` to False for all blocks of an element."""
        self.is_live[element.start : element.end] = [False] * (
            element.end - element.start
        )

    def _clear(self, elements: list[Element]) -> dict[Element, bool]:
        main_containers = _with_ancestors(filter(_is_main, elements))
        in_article = {elements[0]: False}
        after_title = False
        for element in elements[1:]:
            if element.parent not in in_article or element.start == element.end:
                continue
            parent_in_article = in_article[element.parent]
            attributes = element.attributes
            words = (
                self._words_in_article(element)
                if parent_in_article
                else _extract_name_words(attributes)
            )
            follows_text = after_title or self._long_before[element.start]
            if element not in main_containers and (
                (follows_text and self._is_discussion(element, words))
                or self._is_furniture(element, words, parent_in_article)
            ):
                self.drop(element)
            else:
                in_article[element] = parent_in_article or is_article(element)
                after_title |= element.tag == "h1"
        return in_article

    def _words_in_article(self, element: Element) -> set[str]:
        """Return the class and id words, ignoring a heading anchor id such as "side-effects"."""
        attributes = element.attributes
        first_block = self.blocks[element.start]
        if (
            "id" in attributes
            and element.tag in _ANCHORED_TAGS
            and first_block.element.tag in HEADING_TAGS
        ):
            id_words = _words(attributes["id"] or "")
            if (
                id_words == _words(first_block.text)
                and not id_words <= _BOILERPLATE_WORDS
            ):
                return _extract_name_words(attributes | {"id": None})
        return _extract_name_words(attributes)

    def _is_discussion(self, element: Element, words: set[str]) -> bool:
        """Return whether the element is marked as comments or lists similar posts with bylines."""
        if element in self._around_title:
            return False
        if words & _COMMENT_WORDS or element in self._nested_articles:
            return True
        posts = [
            child for child in element.children if child.tag not in _POST_SIBLING_TAGS
        ]
        if (
            len(posts) < 2
            or len({(post.tag, post.attributes.get("class")) for post in posts}) > 1
        ):
            return False
        in_body_text = (
            element.parent in self._prose_holders or element.parent.tag == "article"
        )
        return all(self._has_byline(post, in_body_text) for post in posts)

    def _has_byline(self, post: Element, in_body_text: bool) -> bool:
        """Return whether the post starts with a byline.

        Within body text, list items and sections with a subheading count as article content
        unless their first line matches the comment byline pattern.
        """
        if post.tag not in ("article", "div", "li") or post.end - post.start < 2:
            return False
        first_block = self.blocks[post.start]
        line = first_block.text
        tag = first_block.element.tag
        if (
            len(line) >= _BYLINE_CHARS
            or tag in ("h1", "h2", "h3")
            or line.endswith((".", "?"))
        ):
            return False
        may_be_content = in_body_text and (post.tag == "li" or tag in HEADING_TAGS)
        return not may_be_content or bool(_COMMENT_BYLINE_PATTERN.search(line))

    def _is_furniture(
        self, element: Element, words: set[str], in_article: bool
    ) -> bool:
        if (
            element.tag in _BOILERPLATE_TAGS
            or element.attributes.get("role") in _BOILERPLATE_ROLES
        ):
            return True
        if self._has_furniture_title(element):
            return True
        # An article's header contains its title; any other header is site boilerplate.
        is_site_header = "header" in (element.tag, *words) and not (
            in_article or words & _CONTENT_WORDS
        )
        has_boilerplate_hint = (
            element.tag == "form" or is_site_header or bool(words & _BOILERPLATE_WORDS)
        )
        return has_boilerplate_hint and not self._is_wrapper(element)

    def _is_wrapper(self, element: Element) -> bool:
        """Return whether the element wraps the page content, overriding form and name hints."""
        n_paragraphs = self._long_before[element.end] - self._long_before[element.start]
        if element.end - element.start == len(self.blocks) and n_paragraphs > 1:
            return True
        return (
            element in self._around_content and 2 * n_paragraphs > self._long_before[-1]
        )

    def _has_furniture_title(self, element: Element) -> bool:
        first_block = self.blocks[element.start]
        return (
            element.tag in ("div", "section")
            and element in (first_block.element, first_block.element.parent)
            and (
                first_block.element.tag in HEADING_TAGS
                or element.end - element.start <= 2
            )
            and bool(BOILERPLATE_TITLE_PATTERN.fullmatch(first_block.text))
        )


def is_article(element: Element) -> bool:
    """Return whether the markup declares the element to be an article or the main content."""
    return element.tag == "article" or _is_main(element)


def has_content_name(element: Element) -> bool:
    """Return whether the element's class or id contains a word such as "post" or "story"."""
    return bool(_extract_name_words(element.attributes) & _CONTENT_WORDS)


def _nested_articles(
    elements: list[Element], long_paragraphs: list[Element]
) -> set[Element]:
    """Return articles nested in one with its own body text, the HTML convention for comments."""
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in elements:
        nearest_article[element] = (
            element if element.tag == "article" else nearest_article[element.parent]
        )
    articles_with_text = {
        nearest_article[paragraph] for paragraph in long_paragraphs
    } - {None}
    return {
        node
        for node in elements
        if node.tag == "article" and nearest_article[node.parent] in articles_with_text
    }


def _is_long_paragraph(block: Block) -> bool:
    return len(block.text) - block.link_chars >= _LONG_PARAGRAPH_CHARS


def _has_only_content_words(element: Element) -> bool:
    if element.tag in ("article", "h1"):
        return True
    words = _extract_name_words(element.attributes)
    return bool(words) and words <= _CONTENT_WORDS


def _is_main(element: Element) -> bool:
    return (
        "main" in (element.tag, element.attributes.get("role"))
        or element.attributes.get("itemprop") == "articleBody"
    )


def _extract_name_words(attributes: dict[str, str | None]) -> set[str]:
    if "class" not in attributes and "id" not in attributes:
        return set()
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    return _words(" ".join(name for name in names if not _is_modifier(name)))


def _is_modifier(name: str) -> bool:
    return name.startswith(_MODIFIER_PREFIXES) or name.endswith(_MODIFIER_SUFFIXES)


def _words(text: str) -> set[str]:
    return {
        word.lower()
        for word in _NAME_WORD_PATTERN.findall(_GENERATED_NAME_PATTERN.sub("", text))
    }


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited: set[Element] = set()
    for element in elements:
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
