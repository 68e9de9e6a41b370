"""Parse HTML into visible text blocks, each with its position in the element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td tfoot th
    thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object option script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes, and the scope boundaries that stop it from closing them.
_IMPLIED_ENDS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element(NamedTuple):
    """An HTML element. ``parent`` indexes ``Page.elements``. ``names`` holds the class, id, role and itemprop values."""

    tag: str
    parent: int
    names: str


class Block(NamedTuple):
    """A text block. ``element`` is its innermost enclosing element, and ``steps`` its tree distance from the previous block."""

    text: str
    element: int
    link_share: float
    steps: int


class Page(HTMLParser):
    """Parses any markup into ``title``, ``elements`` and ``blocks``, in document order. Element 0 is the document root."""

    def __init__(self, html: str):
        super().__init__()
        self.title = ""
        self.elements = [Element("", 0, "")]
        self.blocks: list[Block] = []
        self._open = [0]
        self._depths: defaultdict[str, list[int]] = defaultdict(list)
        self._unread_from = 0
        self._pieces: list[str] = []
        self._owner = self._owner_depth = self._previous_depth = self._shallowest = (
            self._fork
        ) = 0
        self._characters = self._link_characters = 0
        # Browsers treat marked sections as comments. Some HTMLParser versions raise on them or on overlong numeric references.
        self.feed(
            _OVERLONG_REFERENCE.sub("�", html.removeprefix("﻿").replace("<![", "<!-["))
        )
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if (
                tag != "br"
                and self._depths["p"]
                and self._depths["p"][-1] >= self._unread_from
            ):
                self._close_from(self._depths["p"][-1])
            if not self._unread_from:
                self._end_block()
        if tag in _IMPLIED_ENDS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_ENDS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _VOID_TAGS:
            return
        names, skip_content = "", tag in _SKIPPED_TAGS
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop"):
                names += f" {value or ''}"
            elif name == "hidden" or (name, value) == ("aria-hidden", "true"):
                skip_content = True
            elif name == "style" and _HIDING_STYLE.search(value or ""):
                skip_content = True
        # Never skip <html> or <body>: pages that hide them reveal them with a script.
        if skip_content and not self._unread_from and tag not in ("html", "body"):
            self._unread_from = len(self._open)
        self._depths[tag].append(len(self._open))
        self.elements.append(Element(tag, self._open[-1], names))
        self._open.append(len(self.elements) - 1)

    def handle_endtag(self, tag: str) -> None:
        if self._depths[tag]:
            self._close_from(self._depths[tag][-1])
        elif tag in ("p", "br") and not self._unread_from:
            self._end_block()

    def handle_data(self, data: str) -> None:
        if self._unread_from:
            if self._depths["title"] and not self.title:
                self.title = " ".join(data.split())
            return
        self._pieces.append(data)
        if not (num_chars := len(data.strip())):
            return
        depth = len(self._open) - 1
        if not self._characters:
            self._fork, self._owner_depth = self._shallowest, depth
        else:
            self._owner_depth = min(self._owner_depth, self._shallowest)
        self._owner, self._shallowest = self._open[self._owner_depth], depth
        self._characters += num_chars
        if self._depths["a"]:
            self._link_characters += num_chars

    def _innermost(self, tags: tuple[str, ...]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag = self.elements[self._open.pop()].tag
            self._depths[tag].pop()
            if len(self._open) == self._unread_from:
                self._unread_from = 0
            elif tag in BLOCK_TAGS and not self._unread_from:
                self._end_block()
        self._shallowest = min(self._shallowest, depth - 1)

    def _end_block(self) -> None:
        if self._characters:
            text = " ".join("".join(self._pieces).split())
            depths = (self._previous_depth, self._owner_depth)
            tree_distance = sum(depths) - 2 * min(self._fork, *depths)
            self.blocks.append(
                Block(
                    text,
                    self._owner,
                    self._link_characters / self._characters,
                    tree_distance,
                )
            )
            self._previous_depth, self._characters, self._link_characters = (
                self._owner_depth,
                0,
                0,
            )
        self._pieces.clear()
