"""Top-k retrieval from one item block for a group of users; see ``operators.factor_retrieval``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ratewise.kernels.factors import as_matrix

# Number of scores computed at a time.
SCORES_PER_LEAF = 1 << 16

SCORE_SCHEMA = pa.schema(
    {"user_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
)


def _select_candidate_items(
    users: np.ndarray, items: np.ndarray, top_n: int, threshold: float
) -> np.ndarray:
    """Return a mask of items that can exceed ``threshold`` and rank in the ``top_n`` within the users' bounding box."""
    low, high = users.min(axis=0), users.max(axis=0)
    center = (low + high) / 2
    radius = (high - low) / 2
    center_scores = np.einsum("if,f->i", items, center)
    tolerance = 1e-9 * (1 + np.abs(center_scores).max())
    is_candidate = (
        center_scores + np.einsum("if,f->i", np.abs(items), radius) + tolerance
        > threshold
    )
    if top_n < len(items):
        # Ranking depends only on score differences, and bounds relative to the top item are tight for items near it.
        margin = np.einsum(
            "if,f->i", np.abs(items - items[center_scores.argmax()]), radius
        )
        is_candidate &= (
            center_scores + margin + tolerance
            >= np.partition(center_scores - margin, -top_n)[-top_n]
        )
    return is_candidate


def leaves(
    users: np.ndarray, items: np.ndarray, top_n: np.ndarray, thresholds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bisect users in factor space until each leaf has few candidate items; yield its user and item indices."""
    # Bucket users by top_n, since one user with many seen items would weaken pruning for all the others.
    buckets = np.log2(top_n / top_n.min()) // 2
    stack = [
        (np.flatnonzero(buckets == bucket), np.arange(len(items)))
        for bucket in np.unique(buckets)
    ]
    while stack:
        rows, columns = stack.pop()
        node_users = users[rows]
        columns = columns[
            _select_candidate_items(
                node_users,
                items.take(columns, axis=0),
                top_n[rows].max(),
                thresholds[rows].min(),
            )
        ]
        if len(rows) > 1 and len(rows) * len(columns) > SCORES_PER_LEAF:
            halves = np.array_split(
                rows[np.argsort(node_users[:, np.ptp(node_users, axis=0).argmax()])], 2
            )
            stack += [(half, columns) for half in halves]
        elif len(columns):
            yield rows, columns


def top_k_unseen_items(user_queries: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Return each user's top ``k`` items by dot product that score above ``to_beat`` and are not in ``seen``.

    ``block`` is a single row whose ``members`` column holds the items as ``(item_id, vector)``, sorted by id.
    Ties are broken by the smaller item id.
    """
    if not len(user_queries):
        return SCORE_SCHEMA.empty_table()
    [users] = user_queries.combine_chunks().to_batches()
    items = block["members"].combine_chunks().flatten()
    user_id, item_id, thresholds = (
        col.to_numpy()
        for col in (users["user_id"], items.field("item_id"), users["to_beat"])
    )
    user_factors = as_matrix(users["vector"])
    item_factors = as_matrix(items.field("vector"))
    top_n = k + users["seen"].value_lengths().fill_null(0).to_numpy()
    top_items = np.zeros((len(users), k), np.int64)
    top_scores = np.full((len(users), k), -np.inf)
    for rows, columns in leaves(user_factors, item_factors, top_n, thresholds):
        scores = np.einsum(
            "uf,fi->ui", user_factors[rows], item_factors[columns].T.copy()
        )
        candidate_ids = item_id[columns]
        seen = users["seen"].take(rows)
        row_idx = np.arange(len(rows))
        seen_rows = seen.value_parent_indices().to_numpy()
        seen_ids = seen.flatten().to_numpy()
        col_idx = np.searchsorted(candidate_ids, seen_ids) % len(candidate_ids)
        is_candidate = candidate_ids[col_idx] == seen_ids
        scores[seen_rows[is_candidate], col_idx[is_candidate]] = -np.inf
        for rank in range(min(k, len(candidate_ids))):
            col_idx = scores.argmax(axis=1)
            top_items[rows, rank], top_scores[rows, rank] = (
                candidate_ids[col_idx],
                scores[row_idx, col_idx],
            )
            scores[row_idx, col_idx] = -np.inf
    top_k = pa.table(
        [np.repeat(user_id, k), top_items.ravel(), top_scores.ravel()],
        schema=SCORE_SCHEMA,
    )
    return top_k.filter((top_scores > thresholds[:, None]).ravel())
