"""Hand-crafted DOM node features, used by the boosted trees alongside the learned name weights."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratewise.llm.kernels.arrays import lengths_to_offsets
from ratewise.llm.kernels.dom import CONTROL, KINDS, DomForest, join_fragments
from ratewise.llm.kernels.names import (
    CLASS_SOURCE_INDEX,
    CONTENT_CUE,
    TOKEN_TO_CUE,
    CUES,
    NON_BOILERPLATE_CUES,
    NAME_SOURCES,
    tokens_of,
)


class _TextStats:
    """Per-node character counts: direct text (``own``), subtree text (``chars``), non-link subtree text (``prose``)."""

    def __init__(self, forest: DomForest):
        self.forest = forest
        self.pieces = [fragment for page in forest.pieces for fragment in page]
        n_nodes = len(forest.node)
        owner, block, in_link, texts = zip(*self.pieces) if self.pieces else ((),) * 4
        self.owner = np.array(owner, np.int64)
        self.block = np.array(block, np.int64)
        self.lengths = pc.utf8_length(
            pc.utf8_trim_whitespace(pa.array(texts, pa.large_string()))
        ).to_numpy()
        self.own = np.bincount(self.owner, self.lengths, n_nodes).astype(np.int64)
        self.own_prose = np.bincount(
            self.owner, self.lengths * ~np.array(in_link, bool), n_nodes
        ).astype(np.int64)
        self.own_links = np.bincount(
            self.owner, (self.lengths > 0) & np.array(in_link, bool), n_nodes
        ).astype(np.int64)
        self.chars, self.prose = forest.in_subtree(self.own), forest.in_subtree(
            self.own_prose
        )
        non_empty = np.flatnonzero(self.lengths)
        # Index of each node's first non-empty fragment. An empty sentinel in its own block follows the last fragment.
        self.first = np.append(non_empty, len(self.lengths))[
            np.searchsorted(non_empty, forest.piece)
        ]
        self.first_owner, block = (
            np.append(self.owner, 0)[self.first],
            np.append(self.block, 1 << 62)[self.first],
        )
        self.line_start, self.line_stop = np.searchsorted(
            self.block, [block, block + 1]
        )
        self.cues = np.bitwise_or.reduce(forest.cues)

    def among_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.forest.parent, values * (self.forest.depth > 0), len(values)
        )

    def first_words(self, node: int) -> set[str]:
        return set(
            tokens_of(
                join_fragments(self.pieces[self.first[node] : self.line_stop[node]])
            )
        )


def _exclusive_prefix_sum(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return lengths_to_offsets(values)[:-1] - lengths_to_offsets(values)[starts]


def _name_features(forest: DomForest, stats: _TextStats) -> dict[str, np.ndarray]:
    """Compute name features. A name repeated in the node's first line indicates its topic, regardless of its cues."""
    text_overlap, n_non_cue_tokens, n_boilerplate_tokens = np.full(
        (3, len(forest.node)), -1.0
    )
    for node, name_features in enumerate(forest.namings):
        if names := name_features.suspects:
            n_non_cue_tokens[node] = min(
                sum(token not in TOKEN_TO_CUE for token in name) for name in names
            )
            n_boilerplate_tokens[node] = sum(
                TOKEN_TO_CUE.get(token, 0) > NON_BOILERPLATE_CUES
                for token in frozenset.union(*names)
            )
            if forest.kind[node] < CONTROL:
                line_tokens = stats.first_words(node)
                text_overlap[node] = min(
                    len(name & line_tokens) / len(name) for name in names
                )
    return {
        **{f"named_{cue}": stats.cues >> bit & 1 for bit, cue in enumerate(CUES)},
        **{
            f"{source}_furniture": cues > NON_BOILERPLATE_CUES
            for source, cues in zip(NAME_SOURCES, forest.cues)
        },
        "furniture_tokens": n_boilerplate_tokens,
        "other_tokens_beside_them": n_non_cue_tokens,
        "name_spelt_in_text": text_overlap,
        "hidden": forest.is_hidden,
        "set_apart": forest.is_set_apart(),
    }


def _subtree_features(forest: DomForest, stats: _TextStats) -> dict[str, np.ndarray]:
    in_heading = forest.on_path(forest.is_a("title", "heading"))
    is_paragraph = forest.is_a("paragraph")
    return {
        **{f"is_{kind}": forest.kind == kind_id for kind_id, kind in enumerate(KINDS)},
        "chars": stats.chars,
        "own_share": stats.own / (stats.chars + 1),
        "text_density": stats.chars / forest.in_subtree(forest.n_tags),
        "link_density": (stats.chars - stats.prose) / np.maximum(stats.chars, 1),
        "links": forest.in_subtree(stats.own_links),
        "inputs": forest.in_subtree(forest.n_inputs),
        "paragraphs": forest.in_subtree(is_paragraph),
        "paragraph_children": stats.among_children(is_paragraph),
        "share_in_paragraph_children": stats.among_children(stats.chars * is_paragraph)
        / (stats.chars + 1),
        "container_children": stats.among_children(
            forest.is_a("container", "item", "article")
        ),
        "opens_with_heading": in_heading[stats.first_owner] > 0,
    }


def _position_features(forest: DomForest, stats: _TextStats) -> dict[str, np.ndarray]:
    parent, root = forest.parent, forest.root
    is_flagged = forest.is_set_apart() | (
        forest.cues[CLASS_SOURCE_INDEX] > NON_BOILERPLATE_CUES
    )
    n_flagged_on_path = forest.on_path(is_flagged)
    is_title = forest.is_a("title")
    is_landmark = forest.is_a("article", "main")
    unflagged_prose = forest.in_subtree(stats.own_prose * (n_flagged_on_path == 0))
    n_titles, n_landmarks, n_articles = map(
        forest.in_subtree, (is_title, is_landmark, forest.is_a("article"))
    )
    return {
        "depth": forest.depth,
        "flagged_ancestors": n_flagged_on_path - is_flagged,
        "share_of_page": stats.prose / (stats.prose[root] + 1),
        "share_of_plain": unflagged_prose / (unflagged_prose[root] + 1),
        "titles": n_titles,
        "titles_elsewhere": n_titles[root] - n_titles,
        "titles_before": _exclusive_prefix_sum(is_title, root),
        "titles_in_parent": n_titles[parent] - n_titles,
        "landmarks": n_landmarks,
        "landmarks_in_parent": n_landmarks[parent] - is_landmark[parent] - n_landmarks,
        "articles_elsewhere": n_articles[root] - n_articles,
        "in_article": forest.on_path(forest.is_a("article"))[parent],
        "in_named_content": forest.on_path(stats.cues == CONTENT_CUE)[parent],
        "in_exhibit": forest.on_path(forest.is_a("exhibit"))[parent],
        "in_code": forest.in_code,
        "parent_named_content": stats.cues[parent] == CONTENT_CUE,
        "parent_kind": forest.kind[parent],
    }


def _sibling_features(forest: DomForest, stats: _TextStats) -> dict[str, np.ndarray]:
    parent = forest.parent
    n_content_names = forest.in_subtree(stats.cues == CONTENT_CUE)
    char_offsets = lengths_to_offsets(stats.lengths)
    _, sibling_group, group_sizes = np.unique(
        parent * len(KINDS) + forest.kind, return_inverse=True, return_counts=True
    )
    return {
        "content_names": n_content_names,
        "content_names_in_parent": stats.among_children(n_content_names)[parent]
        - n_content_names,
        "siblings": stats.among_children(stats.chars > 0)[parent],
        "siblings_of_kind": group_sizes[sibling_group],
        "paragraph_siblings": stats.among_children(forest.is_a("paragraph"))[parent],
        "title_siblings": stats.among_children(forest.is_a("title"))[parent],
        "share_of_parent": stats.prose / (stats.prose[parent] + 1),
        "position_in_parent": _exclusive_prefix_sum(stats.own, parent)
        / (stats.chars[parent] + 1),
        "line_before": char_offsets[stats.first] - char_offsets[stats.line_start],
        "line_after": (
            char_offsets[stats.line_stop] - char_offsets[stats.first] - stats.chars
        ).clip(0),
    }


def node_features(forest: DomForest) -> dict[str, np.ndarray]:
    stats = _TextStats(forest)
    return (
        _name_features(forest, stats)
        | _subtree_features(forest, stats)
        | _position_features(forest, stats)
        | _sibling_features(forest, stats)
    )
