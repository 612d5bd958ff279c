"""A lenient, non-recursive parser for the block structure of HTML pages."""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape

import numpy as np

from barloom.llm.extraction.markup import (
    CONTENT_HINT,
    GROUP_BY_TAG,
    INLINE_GROUP,
    HIDDEN_HINT,
    extract_hints,
)

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
# Eight digits already exceed the Unicode range, and int() rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"(?<=&#)0*([0-9]{8})[0-9]*")
# Void elements and document-level wrappers.
_SKIPPED_TAGS = frozenset(
    "area base body col embed head html img input link meta source track wbr".split()
)
_LINE_BREAK_TAGS = frozenset(("br", "hr"))
# Opening one of these tags implicitly closes the listed elements, whose end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
    "button": (),
    "label": (),
    "select": (),
}


class DomForest:
    """The DOM nodes of a batch of pages in document order, as arrays with one entry per node.

    There is a node for each page root, block element, inline element with boilerplate hints, and
    run of visible text. ``end`` is the exclusive end index of a node's subtree. ``chars``,
    ``link_chars`` and ``inline_tags`` are set only on text nodes. ``suspect`` and ``article`` point
    to the nearest ancestor-or-self with a boilerplate hint or a content hint respectively, falling
    back to the root.
    """

    def __init__(self, pages: Iterable[str | None]):
        parser = _DomParser()
        self.roots = np.array([parser.read(page or "") for page in pages])
        self.texts = parser.texts
        self.end = np.array(parser.ends)
        (
            self.parent,
            self.depth,
            self.group,
            self.hints,
            self.suspect,
            self.article,
            self.chars,
            self.link_chars,
            self.inline_tags,
        ) = np.array(parser.nodes).T
        self.root = np.repeat(self.roots, self.end[self.roots] - self.roots)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-node ``values`` over each node's subtree."""
        prefix_sums = np.cumulative_sum(values, include_initial=True)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def page_texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return each page's text selected by ``keep_mask``, with whitespace collapsed."""
        parts = [
            text if keep else text and " "
            for text, keep in zip(self.texts, keep_mask.tolist())
        ]
        return [
            " ".join("".join(parts[root : self.end[root]]).split())
            for root in self.roots
        ]


class _DomParser:
    def __init__(self):
        self.nodes: list[tuple[int, ...]] = []
        self.ends: list[int] = []
        self.texts: list[str] = []

    def read(self, page: str) -> int:
        """Parse a page, append its nodes and return the index of its root."""
        root = self._add(
            (
                len(self.nodes),
                0,
                INLINE_GROUP,
                0,
                len(self.nodes),
                len(self.nodes),
                0,
                0,
                0,
            )
        )
        # Stack of open elements: (tag, node receiving the content, enclosing block tag, is hidden).
        self._stack = [("", root, "", False)]
        self._open: Counter[str] = Counter()
        self._run, self._link_chars, self._inline_tags = [], 0, 0
        parts = _MARKUP_PATTERN.split(page)
        self._text(parts[0])
        for closing, tag, attributes, text in zip(*(parts[n::5] for n in range(2, 6))):
            if tag:
                self._tag(tag.lower(), attributes, closing)
            if text:
                self._text(text)
        self._end_run(" ")
        for _, node, _, _ in self._stack:
            self.ends[node] = len(self.nodes)
        return root

    def _tag(self, tag: str, attributes: str, closing: str) -> None:
        if tag in _LINE_BREAK_TAGS:
            self._run.append(" ")
        elif closing and self._open[tag]:
            self._close(tag)
        elif closing and tag in GROUP_BY_TAG:
            self._run.append(" ")
        elif (
            not closing
            and tag not in _SKIPPED_TAGS
            and not (tag == "svg" and attributes[-1:] == "/")
        ):
            self._start(tag, extract_hints(tag, attributes))

    def _start(self, tag: str, hints: int) -> None:
        group = GROUP_BY_TAG.get(tag, INLINE_GROUP)
        while group != INLINE_GROUP and self._stack[-1][2] in _IMPLIED_END_TAGS.get(
            tag, ("p",)
        ):
            self._close(self._stack[-1][2])
        _, node, block_tag, is_hidden = self._stack[-1]
        if group != INLINE_GROUP or hints & ~(CONTENT_HINT | HIDDEN_HINT):
            self._end_run("" if group == INLINE_GROUP else " ")
            _, depth, _, _, boilerplate_node, content_node, *_ = self.nodes[node]
            boilerplate_node = (
                len(self.nodes) if hints > CONTENT_HINT else boilerplate_node
            )
            content_node = len(self.nodes) if hints & CONTENT_HINT else content_node
            node = self._add(
                (node, depth + 1, group, hints, boilerplate_node, content_node, 0, 0, 0)
            )
        else:
            self._inline_tags += 1
        block_tag = block_tag if group == INLINE_GROUP else tag
        self._stack.append((tag, node, block_tag, is_hidden or hints >= HIDDEN_HINT))
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        """Close the innermost element with this tag and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag, node, _, _ = self._stack[-1]
            if node != self._stack[-2][1]:
                self._end_run(" " if closed_tag in GROUP_BY_TAG else "")
                self.ends[node] = len(self.nodes)
            self._stack.pop()
            self._open[closed_tag] -= 1

    def _text(self, text: str) -> None:
        if not self._stack[-1][3]:
            text = unescape(
                _LONG_CHAR_REF_PATTERN.sub(r"\1", text) if "&#" in text else text
            )
            self._run.append(text)
            if self._open["a"]:
                self._link_chars += len(text.strip())

    def _end_run(self, separator: str) -> None:
        """Flush the buffered text to a text node and start the next run with ``separator``."""
        text = "".join(self._run)
        if chars := len(text.strip()):
            parent = self._stack[-1][1]
            _, depth, group, _, boilerplate_node, content_node, *_ = self.nodes[parent]
            counts = (chars, self._link_chars, self._inline_tags)
            self._add(
                (parent, depth + 1, group, 0, boilerplate_node, content_node, *counts),
                text,
            )
        self._run = [" " if text and not chars else separator]
        self._link_chars = self._inline_tags = 0

    def _add(self, node: tuple[int, ...], text: str = "") -> int:
        self.nodes.append(node)
        self.texts.append(text)
        self.ends.append(len(self.nodes))
        return len(self.nodes) - 1
