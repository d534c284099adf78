"""Parse HTML into blocks of visible text, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Block-level elements, which delimit text blocks.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, which never have an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose contents are parsed as markup but excluded from the page text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
# Raw text elements, whose contents are skipped without parsing up to the end tag.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
          (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class TextBlock:
    """Whitespace-normalised text with its enclosing tag and number of link characters."""

    text: str
    tag: str
    link_chars: int


@dataclass(slots=True)
class Element:
    """An HTML element spanning the blocks from ``start`` (inclusive) to ``stop`` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    block_tag: str
    silent: bool
    start: int
    stop: int = 0


def parse_html_blocks(html: str) -> tuple[list[TextBlock], list[Element]]:
    """Return the text blocks in document order and the non-empty block elements in post-order."""
    parser, position = _ParserState(), 0
    while match := _MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.add_text(html[position : match.start()])
        position = match.end()
        tag = (match["tag"] or "").lower()
        if match["end"]:
            parser.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            if not match["attributes"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            parser.open(tag, match["attributes"])
    parser.add_text(html[position:])
    parser.close("")
    return parser.blocks, parser.elements


class _ParserState:
    """Tracks the stack of open elements and the current text block during parsing."""

    def __init__(self) -> None:
        self.blocks: list[TextBlock] = []
        self.elements: list[Element] = []
        self._open = [Element("", {}, "", False, 0)]
        self._open_tags = Counter([""])
        self._parts: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._after_break = False

    def add_text(self, text: str) -> None:
        if self._open[-1].silent:
            return
        text = unescape(text)
        self._parts.append(text)
        self._after_break &= text.isspace()
        if self._in_link:
            self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag == "br":
            self._break_line()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].block_tag == implied_end_tag:
                    self.close(implied_end_tag)
        if tag in _VOID_TAGS or tag in _NON_TEXT_TAGS and attribute_text.endswith("/"):
            return
        matches = _ATTRIBUTE_PATTERN.findall(attribute_text)
        attributes = {name.lower(): "".join(value) for name, *value in matches}
        parent = self._open[-1]
        skip_text = (
            parent.silent
            or tag in _NON_TEXT_TAGS
            or bool(matches)
            and _is_hidden(attributes)
        )
        block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
        self._open.append(
            Element(tag, attributes, block_tag, skip_text, len(self.blocks))
        )
        self._open_tags[tag] += 1
        if tag == "a":
            self._in_link = "href" in attributes

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` and its descendants. An unmatched tag closes no element."""
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            element = self._open[-1]
            if element.block_tag == element.tag:
                self._end_block()
                element.stop = len(self.blocks)
                if element.stop > element.start:
                    self.elements.append(element)
            self._in_link &= element.tag != "a"
            self._open_tags[self._open.pop().tag] -= 1

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            self.blocks.append(
                TextBlock(text, self._open[-1].block_tag, self._link_chars)
            )
        self._parts, self._link_chars = [], 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
