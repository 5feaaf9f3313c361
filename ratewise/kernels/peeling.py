"""K-core peeling on a bounded subgraph of the user-item graph."""

import numpy as np
import pyarrow as pa


def cascade_removals(edges: pa.Table, k: int) -> pa.Table:
    """Iteratively remove nodes whose degree falls below ``k`` and return them as ``(is_item, id)``.

    ``edges`` has the columns ``(user_id, item_id, n_items, n_users)``.
    """
    user_ids, user_idx = np.unique(edges["user_id"].to_numpy(), return_inverse=True)
    item_ids, item_idx = np.unique(edges["item_id"].to_numpy(), return_inverse=True)
    endpoints = np.append(user_idx, item_idx + len(user_ids))
    slack = np.empty(len(user_ids) + len(item_ids), np.int64)
    slack[endpoints] = np.append(edges["n_items"], edges["n_users"]) - k
    neighbors = np.roll(endpoints, len(edges))[np.argsort(endpoints)]
    offsets = np.append(0, np.cumsum(np.bincount(endpoints)))

    removed = np.flatnonzero(slack < 0).tolist()
    slack = slack.tolist()
    for node in removed:
        for neighbor in neighbors[offsets[node] : offsets[node + 1]].tolist():
            slack[neighbor] -= 1
            if slack[neighbor] == -1:
                removed.append(neighbor)
    nodes = np.array(removed, np.int64)
    return pa.table(
        {"is_item": nodes >= len(user_ids), "id": np.append(user_ids, item_ids)[nodes]}
    )
