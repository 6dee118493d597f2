"""Parse an HTML page into a sequence of visible text blocks (DOM leaves), each linked to its enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Tags that end the current text block and start a new one.
BLOCK_TAGS = tuple(
    """html body main article section div center header footer nav aside menu dialog form fieldset legend address
    h1 h2 h3 h4 h5 h6 hgroup p pre blockquote ul ol li dl dt dd table caption thead tbody tfoot tr td th
    figure figcaption details summary""".split()
)

# Raw text elements are closed only by their own end tag, skipped ones hold no readable text, and void ones are empty.
_RAW_TEXT_TAGS = frozenset(
    "script style title noscript template iframe textarea".split()
)
_SKIPPED_TAGS = _RAW_TEXT_TAGS | frozenset("svg object canvas select button".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"tr", "td", "th"}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. `names` holds the words in its class, id and role attributes."""

    number: int
    parent: "Element | None"
    tag: str
    names: tuple[str, ...] = ()


class TextBlock(NamedTuple):
    """A run of text with entities decoded and whitespace collapsed. `link_chars` counts the characters in links."""

    text: str
    element: Element
    link_chars: int


class Page(NamedTuple):
    """A page's elements and text blocks in document order. The root comes first and parents precede their children."""

    elements: list[Element]
    blocks: list[TextBlock]


def parse_html(html: str) -> Page:
    """Parse any string as HTML. Missing end tags are inferred, unmatched ones are ignored, and `<br>` ends a block."""
    parser = _BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.page


@lru_cache(4096)
def _tokenize_names(names: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORD_PATTERN.findall(names))


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._element = Element(0, None, "html")
        self.page = Page([self._element], [])
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._unread: str | None = None
        self._open_unread: Counter[str] = Counter()
        self._hidden: Element | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = dict(attrs)
        is_hidden = attrs and (
            "hidden" in attributes
            or _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        if self._unread:
            self._open_unread[tag] += 1
        elif tag in BLOCK_TAGS:
            self.end_block()
            while (
                self._element.tag == "p"
                or self._element.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._close()
            self._start(
                tag,
                _tokenize_names(
                    " ".join(
                        attributes.get(name) or "" for name in ("class", "id", "role")
                    )
                ),
            )
            if is_hidden and not self._hidden and tag not in ("html", "body"):
                self._hidden = self._element
        elif tag in ("br", "hr"):
            self.end_block()
        elif tag in _SKIPPED_TAGS or is_hidden and tag not in _VOID_TAGS:
            self._unread, self._open_unread = tag, Counter([tag])
        elif tag == "a":
            self._in_link = "href" in attributes

    def handle_endtag(self, tag: str) -> None:
        if self._unread and self._ends_within_unread(tag):
            return
        if tag == "a":
            self._in_link = False
        elif tag in BLOCK_TAGS:
            self.end_block()
            while self._open[tag] and self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._unread and not self._hidden:
            self._pieces.append(data)
            self._link_chars += self._in_link and len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        # Browsers treat `<![...>` sections as comments; the base class raises an error for most of them.
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.page.blocks.append(
                TextBlock(text, self._element, min(self._link_chars, len(text)))
            )
        self._pieces.clear()
        self._link_chars = 0

    def _ends_within_unread(self, tag: str) -> bool:
        """Handle an end tag inside a skipped element and return whether it was consumed.

        As in a browser, the end tag of an enclosing block closes both that block and the skipped element.
        """
        closes_ancestor = (
            not self._open_unread[tag]
            and self._open[tag]
            and self._unread not in _RAW_TEXT_TAGS
        )
        self._open_unread[tag] = max(self._open_unread[tag] - 1, 0)
        if closes_ancestor or not self._open_unread[self._unread]:
            self._unread = None
        return not closes_ancestor

    def _start(self, tag: str, names: tuple[str, ...]) -> None:
        self._element = Element(len(self.page.elements), self._element, tag, names)
        self.page.elements.append(self._element)
        self._open[tag] += 1

    def _close(self) -> str:
        closed_element, self._element = self._element, self._element.parent
        self._open[closed_element.tag] -= 1
        self._in_link = False
        if closed_element is self._hidden:
            self._hidden = None
        return closed_element.tag
