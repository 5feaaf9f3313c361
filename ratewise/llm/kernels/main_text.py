"""Build training examples from pages, fit a DOM node classifier, and extract main text from its scores."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ratewise.llm.kernels.arrays import (
    make_list_array,
    lengths_to_offsets,
    make_struct_array,
)
from ratewise.llm.kernels.boosting import BoostedTrees
from ratewise.llm.kernels.dom import DomForest
from ratewise.llm.kernels.names import (
    N_LEARNED_FEATURES,
    fit_key_weights,
    learned_features,
)
from ratewise.llm.kernels.node_features import node_features

# Log probabilities are summed as fixed-point integers, so a page's result is independent of the rest of its batch.
LOG_SCALE = 1 << 20
NUM_FOLDS = 4


def _to_feature_matrix(features: dict[str, np.ndarray]) -> np.ndarray:
    return np.stack(list(features.values()), axis=1, dtype=np.float32)


def declared_texts(pages: pa.Array) -> pa.Array:
    """Return the text of each page's only article if no boilerplate is in or encloses it, otherwise an empty string."""
    forest = DomForest(pages.to_pylist())
    is_article = forest.is_a("article")
    is_flagged = forest.is_flagged()
    has_single_article = forest.in_subtree(is_article)[forest.root] == 1
    is_clean_article = (
        is_article
        & has_single_article
        & (forest.on_path(is_flagged) + forest.in_subtree(is_flagged) == 0)
    )
    return pa.array(forest.texts(forest.on_path(is_clean_article) > 0), pa.string())


def examples(pages: pa.Array, texts: pa.Array) -> pa.Array:
    """Return, per page, the features, hashed names and label of each node that has text and whose parent is kept."""
    forest = DomForest(pages.to_pylist())
    features = node_features(forest)
    labels = forest.holding(texts.to_pylist())
    labels[forest.roots] = True
    selected = np.flatnonzero(
        labels[forest.parent] & (forest.depth > 0) & (features["chars"] > 0)
    )
    rows = make_list_array(
        _to_feature_matrix(features)[selected].ravel(),
        np.arange(len(selected) + 1) * len(features),
    )
    nodes = make_struct_array(
        features=rows,
        keys=make_list_array(*forest.keys()).take(selected),
        kept=labels[selected],
    )
    return make_list_array(
        nodes, np.searchsorted(selected, np.append(forest.roots, len(labels)))
    )


def decode(forest: DomForest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of nodes to keep, given each node's log odds of being kept conditional on its parent being kept.

    A node's marginal probability is the product along its path from the root. It never increases with depth, so
    thresholding at 0.5 minimises the expected number of errors and never keeps a descendant of a dropped node.
    """
    neg_log_prob = np.rint(
        np.logaddexp(0, -log_odds) * (forest.depth > 0) * LOG_SCALE
    ).astype(np.int64)
    return forest.on_path(neg_log_prob) < np.log(2) * LOG_SCALE


@dataclass(frozen=True)
class NodeModel:
    """Learned weights for hashed names, and boosted trees that combine them with a node's other features."""

    key_weights: np.ndarray
    trees: BoostedTrees

    @classmethod
    def fit(cls, nodes: pa.Table, trees: int, depth: int, rate: float) -> "NodeModel":
        """Fit the model. The trees train on out-of-fold name weights, split by ``page``, so they handle unseen names."""
        key_lists = nodes["keys"].combine_chunks()
        labels = nodes["kept"].to_numpy()
        fold = nodes["page"].to_numpy() % NUM_FOLDS
        keys = key_lists.flatten().to_numpy(), lengths_to_offsets(
            key_lists.value_lengths()
        )
        n_features = len(nodes["features"][0])
        rows = np.empty((len(nodes), n_features + N_LEARNED_FEATURES), np.float32)
        chunks = [
            chunk.flatten().to_numpy().reshape(-1, n_features)
            for chunk in nodes["features"].chunks
        ]
        np.concatenate(chunks, out=rows[:, :n_features])
        for held_out in (fold == fold_id for fold_id in range(NUM_FOLDS)):
            held_out_lists = key_lists.filter(held_out)
            weights = fit_key_weights(*keys, labels, ~held_out)
            held_out_keys = held_out_lists.flatten().to_numpy(), lengths_to_offsets(
                held_out_lists.value_lengths()
            )
            rows[held_out, n_features:] = learned_features(weights, *held_out_keys)
        return cls(
            fit_key_weights(*keys, labels, fold >= 0),
            BoostedTrees.fit(rows, labels, trees, depth, rate),
        )

    def extract(self, pages: pa.Array) -> pa.Array:
        forest = DomForest(pages.to_pylist())
        rows = np.hstack(
            [
                _to_feature_matrix(node_features(forest)),
                learned_features(self.key_weights, *forest.keys()),
            ]
        )
        return pa.array(
            forest.texts(decode(forest, self.trees.log_odds(rows))), pa.string()
        )
