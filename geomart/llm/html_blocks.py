"""Segment a web page into text blocks, each with its position in the DOM tree."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr picture q "
    "rb rt ruby s samp script small source span strike strong style sub sup svg time tt u var wbr".split()
)
NON_RENDERED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object rp script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "body": {"head"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An element, indexed in document order. ``box`` is the index of its nearest block-level ancestor-or-self."""

    number: int
    parent: int
    box: int
    depth: int
    tag: str
    attributes: dict[str, str | None]
    unseen: bool
    in_link: bool


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between two line breaks in the rendered page, with its innermost enclosing element."""

    text: str
    link_share: float
    element: int


@dataclass(frozen=True)
class Page:
    """A parsed page: elements in pre-order, starting with a synthetic root, and text blocks in document order."""

    elements: list[Element]
    blocks: list[Block]

    def totals(self, block_values: Iterable[float]) -> list[float]:
        """Return, for each element, the sum of ``block_values`` over all blocks in its subtree."""
        sums = [0] * len(self.elements)
        for block, value in zip(self.blocks, block_values):
            sums[block.element] += value
        for element in reversed(self.elements[1:]):
            sums[element.parent] += sums[element.number]
        return sums

    def within(self, element_mask: Iterable[bool]) -> list[bool]:
        """Return, for each block, whether it is inside any element selected by ``element_mask``."""
        is_inside = list(element_mask)
        for element in self.elements[1:]:
            is_inside[element.number] |= is_inside[element.parent]
        return [is_inside[block.element] for block in self.blocks]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page([Element(0, 0, 0, 0, "", {}, False, False)], [])
        self.open = self.page.elements[:]
        self.open_tags = Counter()
        self.parts: list[tuple[str, Element]] = []

    def end_block(self) -> None:
        parts, self.parts = self.parts, []
        if parts and (text := " ".join("".join(part for part, _ in parts).split())):
            link_chars = sum(
                len(part.strip()) for part, element in parts if element.in_link
            )
            container_ids = {
                element.number for part, element in parts if not part.isspace()
            }
            container_id = (
                container_ids.pop() if len(container_ids) == 1 else parts[0][1].box
            )
            self.page.blocks.append(
                Block(text, min(link_chars / len(text), 1.0), container_id)
            )

    def _close(self, tag: str) -> None:
        while True:
            closed = self.open.pop()
            self.open_tags[closed.tag] -= 1
            if closed.box == closed.number:
                self.end_block()
            if closed.tag == tag:
                return

    def _stays_unseen(self, tag: str) -> bool:
        """Return whether a start tag is nested inside a hidden element rather than implicitly closing it."""
        current = self.open[-1]
        if not current.unseen or tag == current.tag:
            return False
        box = self.page.elements[current.box]
        return not (box.unseen and box.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        inline = (
            tag in INLINE_TAGS or tag in NON_RENDERED_TAGS or self._stays_unseen(tag)
        )
        if not inline:
            self.end_block()
        if tag in VOID_TAGS:
            return
        while not inline and (box := self.page.elements[self.open[-1].box].tag) in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self._close(box)
        parent = self.open[-1]
        index = len(self.page.elements)
        attributes = dict(attrs)
        hidden_by_attr = (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "") is not None
        )
        hidden = parent.unseen or hidden_by_attr or tag in NON_RENDERED_TAGS
        in_link = parent.in_link or tag == "a" and "href" in attributes
        box = parent.box if inline else index
        self.open.append(
            Element(
                index,
                parent.number,
                box,
                parent.depth + 1,
                tag,
                attributes,
                hidden,
                in_link,
            )
        )
        self.open_tags[tag] += 1
        self.page.elements.append(self.open[-1])

    def handle_endtag(self, tag: str) -> None:
        if self.open_tags[tag]:
            self._close(tag)
        elif tag in ("p", "br"):
            self.end_block()

    def handle_data(self, data: str) -> None:
        if not self.open[-1].unseen:
            self.parts.append((data, self.open[-1]))

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do. Some versions of the base class raise on it."""
        return self.parse_bogus_comment(i)


def parse_page(html: str) -> Page:
    """Parse arbitrary HTML into visible text blocks, decoding character references and collapsing whitespace.

    Missing end tags are inferred and unmatched ones are ignored. Parsing is iterative, so nesting depth is unlimited.
    An unterminated tag or comment consumes the rest of the page, as in a browser. The parser is deliberately not
    closed, since that would rescan for the terminator from every character.
    """
    parser = _BlockParser()
    parser.feed(re.sub(r"&#0*(\d{0,8})\d*", _truncate_char_reference, html) + "\n")
    parser.end_block()
    return parser.page


def _truncate_char_reference(match: re.Match) -> str:
    """Truncate a numeric reference to avoid Python's int parsing limit. Eight digits already exceed Unicode's range."""
    return match[0] if len(match[0]) < 12 else f"&#{match[1] or 0}"
