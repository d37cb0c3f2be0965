"""Parse a web page into a tree of elements over a flat list of text blocks.

Each element stores the range of blocks it covers, so neither parsing nor scoring needs recursion,
regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "p pre li dt dd figcaption caption address summary".split()
)

# Elements that start a new block of text.
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "hgroup legend main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
# Void elements (no end tag), and elements represented by the root of the tree.
_UNTRACKED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Form controls, and elements whose content is not rendered as text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noembed noframes noscript object script select "
    "style svg template textarea title video".split()
)
# Maps a start tag to (open tags it implicitly closes, scope tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "a": ({"a"}, set()),
}
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """An HTML element that covers the blocks from ``start`` to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    attributes: dict[str, str | None]
    start: int
    end: int = 0
    children: list["Element"] = field(default_factory=list)


@dataclass
class Block:
    """A run of text between block boundaries, with whitespace collapsed."""

    text: str
    link_chars: int
    links: int
    element: Element


@dataclass
class _OpenTag:
    tag: str
    element: Element
    unseen: bool
    linked: bool


class PageTree(HTMLParser):
    """HTML parser that collects block ``elements`` (parents first) and ``blocks`` (in page order).

    Tolerates any malformed markup. Text is skipped in scripts, hidden elements and inline elements
    for which ``skip_inline(attributes)`` returns True.
    """

    def __init__(self, html: str, skip_inline: Callable[[dict], bool]) -> None:
        super().__init__()
        self.elements = [Element("body", None, {}, 0)]
        self.blocks: list[Block] = []
        self._skip_inline = skip_inline
        self._open = [_OpenTag("body", self.elements[0], unseen=False, linked=False)]
        self._open_depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = self._links = 0
        self.feed(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", html))
        # Any unparsed input is either text or a tag truncated at the end of the page.
        if not re.match("<[a-zA-Z/!?]", self.rawdata):
            self.close()
        self._end_block()
        for open_tag in self._open:
            open_tag.element.end = len(self.blocks)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _UNTRACKED_TAGS:
            if tag == "br":
                self._pieces.append(" ")
            elif tag == "hr":
                self._end_block()
            elif tag == "body":
                self.handle_endtag("title")
                self.handle_endtag("noscript")
            return
        is_block = tag in _BLOCK_TAGS
        if is_block and (self._open[-1].tag == "p" or not self._open[-1].unseen):
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_implied(*_IMPLIED_END_TAGS[tag])
        parent, attributes = self._open[-1], dict(attrs)
        skip_text = parent.unseen or tag in _NON_CONTENT_TAGS
        if attributes and not skip_text:
            skip_text = _is_hidden(attributes) or (
                not is_block and self._skip_inline(attributes)
            )
        element = parent.element
        if is_block and not skip_text:
            self._end_block()
            element = Element(tag, parent.element, attributes, len(self.blocks))
            parent.element.children.append(element)
            self.elements.append(element)
        is_link = tag == "a" and "href" in attributes
        self._links += is_link
        self._open.append(_OpenTag(tag, element, skip_text, parent.linked or is_link))
        self._open_depths[tag].append(len(self._open))

    def handle_endtag(self, tag: str) -> None:
        if self._is_misnested(tag):
            return
        closed_tag = None
        while closed_tag != tag and self._open_depths[tag]:
            innermost = self._open[-1]
            if innermost.element is not self._open[-2].element:
                self._end_block()
                innermost.element.end = len(self.blocks)
            closed_tag = self._open.pop().tag
            self._open_depths[closed_tag].pop()
        if closed_tag is None and tag == "p":
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        context = self._open[-1]
        if not context.unseen:
            self._pieces.append(data)
            if context.linked:
                self._link_chars += len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the base class rejects unknown ones."""
        return self.parse_bogus_comment(i, report)

    def _is_misnested(self, tag: str) -> bool:
        """Return whether a formatting tag closes inside a later block, which must stay open."""
        if tag in _BLOCK_TAGS or tag == "a" or not self._open_depths[tag]:
            return False
        open_tag = self._open[self._open_depths[tag][-1] - 1]
        return not open_tag.unseen and open_tag.element is not self._open[-1].element

    def _end_implied(self, tags_to_close: set[str], scope_tags: set[str]) -> None:
        innermost = max(
            tags_to_close | scope_tags, key=lambda tag: self._open_depths[tag][-1:]
        )
        if innermost in tags_to_close:
            self.handle_endtag(innermost)

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(
                Block(text, link_chars, self._links, self._open[-1].element)
            )
        self._pieces.clear()
        self._link_chars = self._links = 0


def _is_hidden(attributes: dict[str, str | None]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )
