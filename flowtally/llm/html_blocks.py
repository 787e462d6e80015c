"""Parse HTML into leaf blocks (runs of text between block elements) with their ancestors."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML element categories: block-level elements, void elements, and non-prose elements to skip.
BLOCK_TAGS = _names("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav
    ol p pre section summary table tbody td tfoot th thead tr ul""")
_VOID_TAGS = _names(
    "area base br col embed hr img input link meta param source track wbr"
)
_SKIPPED_TAGS = _names(
    "audio button canvas iframe noscript object select svg template video"
)

# Elements with optional end tags. Each maps to the open elements it implicitly closes and the
# scope boundaries that stop the search for them.
_IMPLIED_END_TAGS = {
    "li": (_names("li"), _names("ul ol menu")),
    "dd": (_names("dd dt"), _names("dl")),
    "dt": (_names("dd dt"), _names("dl")),
    "td": (_names("td th"), _names("tr table")),
    "th": (_names("td th"), _names("tr table")),
    "tr": (_names("tr"), _names("table")),
}

# Unclosed markup matches to the end of the page, so no part of a page is scanned twice.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Python refuses to parse integers with thousands of digits, and no code point is that large anyway.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True, slots=True, eq=False)
class Element:
    """An HTML element. `names` holds the tokens of its `class`, `role` and `id` attributes."""

    tag: str = ""
    names: tuple[str, ...] = ()
    parent: "Element | None" = None
    is_link: bool = False
    is_unread: bool = False


class Block(NamedTuple):
    """A text block. `element` is the innermost element containing its longest text node."""

    text: str
    element: Element
    link_share: float


def _parse_attributes(attributes: str) -> tuple[tuple[str, ...], bool]:
    """Return an element's `class`, `role` and `id` tokens, and whether it is hidden."""
    attrs = {name.lower(): value for name, value in _ATTRIBUTE.findall(attributes)}
    names = " ".join(filter(None, map(attrs.get, ("class", "role", "id"))))
    is_hidden = "hidden" in attrs or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    return tuple(map(str.lower, _NAME_WORD.findall(names))), is_hidden


class _BlockReader:
    """Tracks open elements as a browser would, tolerating missing and unmatched end tags."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [Element()]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._run: list[tuple[str, Element]] = []

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            self._close(self._innermost(["p"]))
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if tags_to_close and self._innermost(tags_to_close) > self._innermost(
                scope_tags
            ):
                self._close(self._innermost(tags_to_close))
        if tag == "br":
            self.add_text(" ")
        if tag in _VOID_TAGS or tag in _SKIPPED_TAGS and attributes.endswith("/"):
            return
        (names, is_hidden), parent = _parse_attributes(attributes), self._open[-1]
        is_skipped = tag in _SKIPPED_TAGS or is_hidden or parent.is_unread
        self._depths[tag].append(len(self._open))
        self._open.append(
            Element(tag, names, parent, tag == "a" or parent.is_link, is_skipped)
        )

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(self._innermost([tag]))

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.is_unread:
            self._run.append(
                (unescape(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", raw_text)), element)
            )

    def end_block(self) -> None:
        text_nodes, self._run = self._run, []
        if visible := [
            (len(data), element) for data, element in text_nodes if data.strip()
        ]:
            text = " ".join("".join(data for data, _ in text_nodes).split())
            link_chars = sum(size for size, element in visible if element.is_link)
            _, element = max(visible, key=lambda node: node[0])
            self.blocks.append(
                Block(text, element, link_chars / sum(size for size, _ in visible))
            )

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element with one of these tags, or 0 if none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _close(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            self._depths[self._open.pop().tag].pop()


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return visible blocks in document order, with entities decoded and whitespace collapsed."""
    reader, position = _BlockReader(), 0
    for markup in _MARKUP.finditer(html):
        reader.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["end"]:
            reader.end_tag(markup["tag"].lower())
        elif markup["tag"]:
            reader.start_tag(markup["tag"].lower(), markup["attributes"])
    reader.add_text(html[position:])
    reader.end_block()
    return reader.blocks
