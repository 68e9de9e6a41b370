"""Detect the regions of a web page from its markup and text distribution."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from itertools import compress

from hexloom.llm.html_blocks import BLOCK_TAGS, HEADINGS, Block, Element, Page

# Tags, and keywords in class names, ids and roles, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert advertisement advertising adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr header
    legal login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    promoted recommended related replies reply respond responses search share sharing sidebar signup social sponsor
    sponsored subscribe teaser toolbar topbar trending widget widgets""".split()
)
_HEADER_NAMES = frozenset("banner header masthead topbar".split())
_ARTICLE_TAGS = frozenset(["article", "main"])
_ARTICLE_NAMES = frozenset("article content entry main post story".split())
_STATE_PREFIXES = ("has-", "no-", "with-", "is-", "tag-", "category-")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_APPENDIX_HEADING = re.compile(
    r"(\d+ |reader )?(comments?|responses?|replies)( \(\d+\))?|leave a (reply|comment)|share this.*"
    r"|related( articles| posts| stories)?|you (may|might) also like|advertisement|sponsored"
)

_PAGE_TAGS = frozenset(["", "html", "body"])
_CONTAINER_TAGS = _PAGE_TAGS | frozenset(
    "article center div form main section td".split()
)
_LEAD_CHARACTERS = 80
_HINT_FACTOR = 5


class Layout:
    """Page region flags for each element, plus the index of the ``headline`` block, if any."""

    def __init__(self, page: Page):
        self.title = page.title
        self.elements = page.elements
        self.blocks = page.blocks
        self.paragraph = self._nearest(BLOCK_TAGS)
        self.prose = [len(block.text) * (1 - block.link_share) for block in self.blocks]
        name_words = [
            _name_words(element.names) if element.names else ()
            for element in self.elements
        ]
        self.in_furniture = self._inherited(self._furniture(name_words))
        self.in_article_markup = self._inherited(
            self._marked(name_words, _ARTICLE_TAGS, _ARTICLE_NAMES)
        )
        core_indices = self._core()
        self.in_core = self._inherited(
            [index in core_indices for index in range(len(self.elements))]
        )
        self.headline = self._headline()

    def _marked(
        self, name_words: list, tags: frozenset[str], names: frozenset[str]
    ) -> list[bool]:
        return [
            element.tag in tags or not names.isdisjoint(words)
            for element, words in zip(self.elements, name_words)
        ]

    def _furniture(self, name_words: list) -> list[bool]:
        """Flag elements with boilerplate markup, and everything after a heading such as "Comments" within its parent.

        Wrappers that contain the main heading or landmark and most of the unflagged text are exempt.
        """
        flags = self._marked(name_words, _BOILERPLATE_TAGS, _BOILERPLATE_NAMES)
        text_lengths = [0.0] * len(flags)
        appendix_starts = {}
        for block, length in zip(self.blocks, self.prose):
            text_lengths[block.element] += length
            tag, parent, _ = self._paragraph_of(block)
            if (
                tag in HEADINGS
                and tag != "h1"
                and _APPENDIX_HEADING.fullmatch(block.text.lower())
            ):
                appendix_starts.setdefault(parent, self.paragraph[block.element])
        has_h1_or_main = [element.tag in ("h1", "main") for element in self.elements]
        for index in range(len(flags) - 1, 0, -1):
            tag, parent, _ = self.elements[index]
            flags[index] = tag not in _PAGE_TAGS and (
                flags[index] or index >= appendix_starts.get(parent, len(flags))
            )
            if has_h1_or_main[index] or not flags[index]:
                text_lengths[parent] += text_lengths[index]
                has_h1_or_main[parent] |= has_h1_or_main[index]
        for index in compress(range(len(flags)), has_h1_or_main):
            if text_lengths[index] > 0.6 * text_lengths[0] and _HEADER_NAMES.isdisjoint(
                [self.elements[index].tag, *name_words[index]]
            ):
                flags[index] = False
        return flags

    def _core(self) -> set[int]:
        """Find the main content: the containers with the most text in close descendants, or their enclosing article.

        Matching siblings, such as an article's sections, are scored as a group. Article markup and the lead paragraph
        after a headline boost the score, so that long comments don't outrank a short article.
        """
        nearest_container = self._nearest(_CONTAINER_TAGS)
        block_lengths = defaultdict(list)
        lead_containers = set()
        after_headline = False
        for block, length in zip(self.blocks, self.prose):
            tag = self._paragraph_of(block).tag
            if self._may_be_headline(block):
                after_headline = True
            elif (
                length and tag not in HEADINGS and not self.in_furniture[block.element]
            ):
                block_lengths[nearest_container[block.element]].append(length)
                if after_headline and block.link_share < 0.5:
                    lead_containers.add(nearest_container[block.element])
                    after_headline = length < _LEAD_CHARACTERS and not (
                        tag == "p" and block.text.endswith(".")
                    )
        sibling_groups = defaultdict(list)
        for container, lengths in block_lengths.items():
            element = self.elements[container]
            is_groupable = (
                element.names or element.tag == "section" or len(lengths) == 1
            )
            sibling_groups[
                element if is_groupable and element.tag != "article" else container
            ].append(container)
        scores: Counter[tuple[int, ...]] = Counter()
        for containers in sibling_groups.values():
            length = sum(sum(block_lengths[container]) for container in containers)
            scores[tuple(containers)] += length * (
                1 if lead_containers.isdisjoint(containers) else _HINT_FACTOR
            )
            ancestor = containers[0]
            for weight in (0.6, 0.3):
                ancestor = nearest_container[self.elements[ancestor].parent]
                scores[ancestor,] += weight * length
        boosted = {
            group: score * _HINT_FACTOR ** self.in_article_markup[group[0]]
            for group, score in scores.items()
        }
        nearest_article = self._nearest({"article"})
        return {
            nearest_article[container] or container
            for container in max(boosted, key=boosted.get, default=())
        }

    def _headline(self) -> int | None:
        """Return the index of the first headline candidate in the main content, or else the last one before it."""
        candidates = [
            index
            for index, block in enumerate(self.blocks)
            if self._may_be_headline(block)
        ]
        core_candidates = [
            index for index in candidates if self.in_core[self.blocks[index].element]
        ]
        core_start = next(
            (
                index
                for index, block in enumerate(self.blocks)
                if self.in_core[block.element]
            ),
            math.inf,
        )
        return (
            core_candidates[0]
            if core_candidates
            else max(
                (index for index in candidates if index < core_start), default=None
            )
        )

    def _may_be_headline(self, block: Block) -> bool:
        """Check for an ``h1`` or a heading found in the page title. Boilerplate and links also need article markup."""
        tag = self._paragraph_of(block).tag
        if tag != "h1" and not (tag in HEADINGS and block.text in self.title):
            return False
        return self.in_article_markup[block.element] or not (
            self.in_furniture[block.element] or block.link_share
        )

    def _paragraph_of(self, block: Block) -> Element:
        return self.elements[self.paragraph[block.element]]

    def _inherited(self, flags: list[bool]) -> list[bool]:
        for index, element in enumerate(self.elements):
            flags[index] |= flags[element.parent]
        return flags

    def _nearest(self, tags: frozenset[str] | set[str]) -> list[int]:
        """Return the index of each element's nearest ancestor-or-self with a tag in ``tags``, or 0 if there is none."""
        nearest = [0] * len(self.elements)
        for index, element in enumerate(self.elements):
            nearest[index] = index if element.tag in tags else nearest[element.parent]
        return nearest


def _name_words(names: str) -> list[str]:
    """Split class names and ids into lowercase words, skipping state modifiers such as ``has-sidebar``."""
    filtered_names = (
        name for name in names.split() if not name.startswith(_STATE_PREFIXES)
    )
    return [
        word.lower() for name in filtered_names for word in _NAME_WORD.findall(name)
    ]
