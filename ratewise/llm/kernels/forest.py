"""Connected components of a bounded batch of edges, using vectorised union-find."""

import numpy as np
import pyarrow as pa


def union_components(root: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return each node's ``root`` after adding ``edges``, alternating union by smallest root with path compression."""
    edges = root[edges]
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        edges = root[edges]
    return root


def smallest_connected(edges: pa.Table) -> pa.Table:
    """Return ``(node, label)`` for every node in the ``(a, b)`` edges, labelled with the smallest node in its component."""
    nodes, endpoints = np.unique(
        np.stack([edges["a"].to_numpy(), edges["b"].to_numpy()]), return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "label": nodes[
                union_components(np.arange(len(nodes)), endpoints.reshape(2, -1))
            ],
        }
    )
