"""Parse HTML pages into flat arrays of nodes: block-level elements and their text blocks.

Any string is accepted. Unclosed elements end with their parent, and unmatched end tags are ignored.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np

# The tags and id, class or role keywords that trigger each hint. "furniture" denotes boilerplate.
TAG_HINTS = {
    "main": "article main",
    "page_main": "body main",
    "furniture": "nav aside footer form dialog menu search fieldset",
    "header": "header hgroup",
    "control": "button select option label svg template object audio video canvas head",
    "paragraph": "p blockquote pre figcaption",
    "title": "h1",
    "heading": "h1 h2 h3 h4 h5 h6",
    "item": "li dt dd td th",
}
WORD_HINTS = {
    "main_word": "article body content entry main post story text",
    "furniture_word": (
        "ad ads adsbygoogle advert advertisement advertising alert banner breadcrumb breadcrumbs "
        "comment comments complementary consent contentinfo cookie cookies copyright dialog "
        "discussion foot footer gdpr hidden login masthead menu modal nav navbar navigation "
        "newsletter notice pager pagination popup promo related replies reply respond search share "
        "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
    ),
    "header_word": "head header",
}
HINTS = [*TAG_HINTS, *WORD_HINTS]

# Tags that do not end a text block, void tags, and the open tags that a start tag implicitly closes.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em embed font i img input ins kbd link "
    "mark meta nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u "
    "var wbr".split()
)
_VOID_TAGS = frozenset("area base col hr param track".split())
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_AUTO_CLOSED_TAGS = ("p", "head")

# Every branch also accepts end of input, so it cannot fail once started and matching stays linear.
_MARKUP_RE = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe) (?=[\s/>])
             (?: [^<>]*/> | .*? (?:</\1\s*>|\Z) )
           | (/?) ([a-z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*) (?:>|\Z)
           | [!?/] [^>]* (?:>|\Z) )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HINT_ATTRIBUTE_RE = re.compile(
    r"""(?i)\s(?:id|class|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# A name such as "has-sidebar" describes the surrounding layout, so it is kept as a single token.
_ATTRIBUTE_WORD_RE = re.compile(
    r"\b(?:has|no|with|tag|category)[-_]\S+|[A-Z]?[a-z]+|[A-Z]+"
)
_HIDDEN_RE = re.compile(r"(?i)\shidden(?:[\s=/]|$)|display:\s*none")
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


def _bits(hints: dict[str, str]) -> dict[str, int]:
    bitmasks = Counter()
    for hint, words in hints.items():
        bitmasks.update(dict.fromkeys(words.split(), 1 << HINTS.index(hint)))
    return dict(bitmasks)


_TAG_BITS = _bits(TAG_HINTS)
_WORD_BITS = _bits(WORD_HINTS)


class Nodes:
    """DOM nodes of several pages in preorder, so a subtree spans from a node up to its ``end``.

    Each page has a root, which is its own ``parent``. Text blocks are leaves that inherit their
    element's ``hints``, and are the only nodes with non-empty ``texts``.
    """

    def __init__(self, pages: Iterable[str]) -> None:
        self.texts, self._rows = [], []
        for page in pages:
            self._add_page(page)
        columns = np.array(self._rows, np.int64).reshape(-1, 6).T
        self.parent, self.end, self.depth, self.hints, self.length, self.link_length = (
            columns
        )
        self.roots = np.flatnonzero(self.depth == 0)
        self.root = np.repeat(self.roots, self.end[self.roots] - self.roots)

    def hinted(self, hint: str) -> np.ndarray:
        """Return a boolean mask of the nodes that have ``hint``."""
        return self.hints >> HINTS.index(hint) & 1 == 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def joined(self, mask: np.ndarray) -> list[str]:
        """Join each page's text blocks selected by ``mask``, separated by blank lines."""
        blocks = np.flatnonzero(mask & (self.length > 0))
        by_page = np.split(blocks, np.searchsorted(blocks, self.roots))[1:]
        return [
            "\n\n".join([self.texts[block] for block in page_blocks])
            for page_blocks in by_page
        ]

    def _add_page(self, page: str) -> None:
        rows, texts = self._rows, self.texts
        stack, open_tags = [("", len(rows))], Counter()
        rows.append([len(rows), 0, 0, 0, 0, 0])
        texts.append("")
        text_buffer, link_lengths, in_link = [], [], False

        def add_node(text: str, hints: int, link_length: int) -> None:
            rows.append(
                [stack[-1][1], len(rows) + 1, len(stack), hints, len(text), link_length]
            )
            texts.append(text)

        def flush_text_block() -> None:
            if text := " ".join("".join(text_buffer).split()):
                add_node(text, rows[stack[-1][1]][3], min(sum(link_lengths), len(text)))
            del text_buffer[:], link_lengths[:]

        def close_element() -> str:
            tag, node = stack.pop()
            open_tags[tag] -= 1
            rows[node][1] = len(rows)
            return tag

        tokens = iter([*_MARKUP_RE.split(page), None, None, None, None])
        for text, _, closing, tag, attributes in zip(*[tokens] * 5):
            if text:
                text_buffer.append(_unescape_html(text))
                link_lengths.append(in_link * len(text_buffer[-1]))
            if not tag:
                continue
            tag = tag.lower()
            if tag == "br":
                text_buffer.append(" ")
            elif tag in _INLINE_TAGS:
                in_link = (
                    not closing and "href" in attributes.lower()
                    if tag == "a"
                    else in_link
                )
            elif not closing:
                flush_text_block()
                while stack[-1][0] in _AUTO_CLOSED_TAGS or stack[-1][
                    0
                ] in _IMPLIED_END_TAGS.get(tag, ()):
                    close_element()
                if tag not in _VOID_TAGS and not attributes.endswith("/"):
                    add_node(
                        "", _TAG_BITS.get(tag, 0) | _extract_word_hints(attributes), 0
                    )
                    stack.append((tag, len(rows) - 1))
                    open_tags[tag] += 1
            elif open_tags[tag]:
                flush_text_block()
                in_link = False
                while close_element() != tag:
                    pass
        flush_text_block()
        while stack:
            close_element()


def _unescape_html(text: str) -> str:
    return html.unescape(_OVERLONG_CHARREF_RE.sub("�", text)) if "&" in text else text


def _extract_word_hints(attributes: str) -> int:
    if not attributes:
        return 0
    words = _ATTRIBUTE_WORD_RE.findall(" ".join(_HINT_ATTRIBUTE_RE.findall(attributes)))
    if _HIDDEN_RE.search(attributes):
        words.append("hidden")
    return sum({_WORD_BITS.get(word.lower(), 0) for word in words})
