"""Lenient HTML parsing into a flattened DOM tree.

Nodes are block elements, form controls, and inline elements that have name features or are hidden. They are
numbered in document order, so the subtree of node ``i`` is the range ``[i, end[i])`` and subtree sums can be
computed from prefix sums.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cache
from html import unescape
from itertools import groupby
from typing import NamedTuple

import numpy as np

from ratewise.llm.kernels.arrays import lengths_to_offsets, offsets_to_parent_indices
from ratewise.llm.kernels.names import (
    CONTENT_CUE,
    NAME_SOURCES,
    RELEVANT_ATTRIBUTE_PATTERN,
    NameFeatures,
    naming_of,
)

# Elements whose content is never rendered as text. Raw tags end at their first end tag; opaque tags can nest.
RAW_TAGS = "script|style|title|noscript|noframes|textarea|iframe"
OPAQUE_TAGS = frozenset("audio canvas datalist svg template video".split())

MARKUP_PATTERN = re.compile(
    rf"""([^<]+)
    | <!--.*?(?:-->|\Z)
    | <({RAW_TAGS})(?=[\s>])(?![^<>]*/>).*?(?:</\2\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)
    | (<)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Elements that always become nodes, grouped by kind. The last two kinds do not start a new text block.
TAG_KINDS = {
    "container": "address center details div",
    "section": "section",
    "paragraph": "p",
    "exhibit": "blockquote caption figcaption figure pre summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table",
    "cell": "tbody td tfoot th thead tr",
    "article": "article",
    "main": "main",
    "header": "header",
    "footer": "footer",
    "furniture": "aside dialog menu nav",
    "form": "fieldset form",
    "control": "button label select",
    "inline": "",
}
KINDS = list(TAG_KINDS)
TAG_TO_KIND = {
    tag: KINDS.index(kind) for kind, tags in TAG_KINDS.items() for tag in tags.split()
}
CONTROL, INLINE = KINDS.index("control"), KINDS.index("inline")

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
PAGE_TAGS = frozenset(("body", "head", "html"))

# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLICITLY_CLOSED_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

EMPTY_NAME_FEATURES = NameFeatures()


class TextFragment(NamedTuple):
    """Text between two tags. Consecutive fragments with the same ``block`` form one line."""

    node: int
    block: int
    in_link: bool
    text: str


def join_fragments(fragments: Iterable[TextFragment]) -> str:
    return " ".join("".join(fragment.text for fragment in fragments).split())


class DomForest:
    """The DOM trees of a batch of pages. The root of page ``p`` is ``roots[p]``, which is its own parent.

    ``piece`` holds the index of the text fragment at which each node starts, counted across all pages.
    """

    def __init__(self, pages: Iterable[str]):
        self._nodes: list[list[int]] = []
        self._naming_of = cache(naming_of)
        self.namings = []
        self._n_blocks = 0
        self._n_pieces = 0
        self.pieces = [list(self._parse(html)) for html in pages]
        columns = np.array(self._nodes, np.int64).reshape(-1, 8).T
        (
            self.parent,
            self.kind,
            self.depth,
            self.end,
            self.n_tags,
            self.n_inputs,
            self.piece,
            self.in_code,
        ) = columns
        self.cues = (
            np.array([features.cues for features in self.namings], np.int64)
            .reshape(-1, len(NAME_SOURCES))
            .T
        )
        self.is_hidden = np.array(
            [features.is_hidden for features in self.namings], bool
        )
        self.node = np.arange(len(self.parent))
        self.roots = np.flatnonzero(self.depth == 0)
        self.root = self.roots[
            offsets_to_parent_indices(np.append(self.roots, len(self.node)))
        ]

    def _parse(self, html: str) -> Iterator[TextFragment]:
        """Yield a page's text fragments and append its nodes.

        Each node is ``[parent, kind, depth, end, n_tags, n_inputs, piece, in_code]``.
        """
        nodes, block, open_counts, n_opaque = self._nodes, self._n_blocks, Counter(), 0
        # One entry per open element: its tag, then the index and tag of its own or nearest enclosing node.
        stack = [("", len(nodes), "")]
        nodes.append([len(nodes), 0, 0, 0, 1, 0, self._n_pieces, 0])
        self.namings.append(EMPTY_NAME_FEATURES)

        def close_element(tag: str) -> bool:
            nonlocal n_opaque
            ends_block, closed_tag = False, None
            while closed_tag != tag:
                closed_tag, node, _ = stack.pop()
                open_counts[closed_tag] -= 1
                n_opaque -= closed_tag in OPAQUE_TAGS
                if not stack or stack[-1][1] != node:
                    nodes[node][3] = len(nodes)
                    ends_block |= nodes[node][1] < CONTROL
            return ends_block

        for text, _, slash, tag, attributes, literal_bracket in MARKUP_PATTERN.findall(
            html
        ):
            tag = tag.lower()
            if slash:
                block += (
                    close_element(tag) if open_counts[tag] > 0 else tag in ("p", "br")
                )
            elif n_opaque or tag in OPAQUE_TAGS:
                if tag and not attributes.endswith("/"):
                    stack.append((tag, *stack[-1][1:]))
                    open_counts[tag] += 1
                    n_opaque += tag in OPAQUE_TAGS
            elif text or literal_bracket:
                self._n_pieces += 1
                yield TextFragment(
                    stack[-1][1],
                    block,
                    open_counts["a"] > 0,
                    unescape(text or literal_bracket),
                )
            elif tag in VOID_TAGS:
                block += tag in ("br", "hr")
                nodes[stack[-1][1]][5 if tag == "input" else 4] += 1
            elif tag and tag not in PAGE_TAGS:
                kind, attribute_match = TAG_TO_KIND.get(
                    tag, INLINE
                ), RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
                name_features = (
                    self._naming_of(attributes, kind == INLINE)
                    if attribute_match
                    else EMPTY_NAME_FEATURES
                )
                if kind < CONTROL:
                    block += 1
                    while stack[-1][2] == "p" or stack[-1][
                        2
                    ] in IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                        close_element(stack[-1][2])
                _, parent, parent_tag = stack[-1]
                open_counts[tag] += 1
                if kind != INLINE or name_features != EMPTY_NAME_FEATURES:
                    stack.append(
                        (tag, len(nodes), tag if kind < CONTROL else parent_tag)
                    )
                    is_input, in_code = (
                        tag in ("button", "select"),
                        open_counts["code"] + open_counts["pre"] > 0,
                    )
                    nodes.append(
                        [
                            parent,
                            kind,
                            nodes[parent][2] + 1,
                            0,
                            1,
                            is_input,
                            self._n_pieces,
                            in_code,
                        ]
                    )
                    self.namings.append(name_features)
                else:
                    stack.append((tag, parent, parent_tag))
                    nodes[parent][4] += 1
        close_element("")
        self._n_blocks = block + 1

    def in_subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def on_path(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node and its ancestors."""
        deltas = np.append(values.astype(np.int64), 0)
        np.subtract.at(deltas, self.end, deltas[:-1].copy())
        return np.cumsum(deltas[:-1])

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed names of all nodes as a flat array, with per-node offsets."""
        keys = np.array(
            [key for features in self.namings for key in features.keys], np.int32
        )
        return keys, lengths_to_offsets(
            [len(features.keys) for features in self.namings]
        )

    def texts(self, keep_mask: np.ndarray) -> list[str]:
        """Return each page's text, one line per block, using only the nodes selected by ``keep_mask``."""
        is_kept = keep_mask.tolist()
        kept_fragments = (
            (fragment for fragment in page if is_kept[fragment.node])
            for page in self.pieces
        )
        pages = (
            groupby(fragments, lambda fragment: fragment.block)
            for fragments in kept_fragments
        )
        return [
            "\n".join(
                filter(None, (join_fragments(fragments) for _, fragments in blocks))
            )
            for blocks in pages
        ]

    def _readings(self, block: list[TextFragment]) -> Iterator[list[TextFragment]]:
        """Yield the subsets of a block's fragments that extraction might keep.

        In order: the whole block, its visible non-control fragments, and those without one or all inline nodes.
        """
        yield block
        visible = [
            fragment
            for fragment in block
            if self.kind[fragment.node] != CONTROL and not self.is_hidden[fragment.node]
        ]
        yield visible
        for node in sorted(
            {
                fragment.node
                for fragment in visible
                if self.kind[fragment.node] == INLINE
            }
        ):
            yield [
                fragment
                for fragment in visible
                if not node <= fragment.node < self.end[node]
            ]
        yield [fragment for fragment in visible if self.kind[fragment.node] != INLINE]

    def holding(self, texts: Iterable[str]) -> np.ndarray:
        """Return a mask of nodes whose subtree contains part of a line from their page's entry in ``texts``."""
        has_match = np.zeros(len(self.node), bool)
        for page, text in zip(self.pieces, texts):
            lines = set(text.split("\n"))
            for _, fragments in groupby(page, lambda fragment: fragment.block):
                matched = next(
                    (
                        candidate
                        for candidate in self._readings(list(fragments))
                        if join_fragments(candidate) in lines
                    ),
                    [],
                )
                has_match[
                    [fragment.node for fragment in matched if fragment.text.strip()]
                ] = True
        return self.in_subtree(has_match) > 0

    def is_a(self, *kinds: str) -> np.ndarray:
        return np.isin(self.kind, [KINDS.index(kind) for kind in kinds])

    def is_set_apart(self) -> np.ndarray:
        """Return a mask of nodes whose tag or style suggests boilerplate, regardless of their name cues."""
        return self.is_hidden | self.is_a(
            "header", "footer", "furniture", "form", "control"
        )

    def is_flagged(self) -> np.ndarray:
        return self.is_set_apart() | (self.cues > CONTENT_CUE).any(axis=0)
