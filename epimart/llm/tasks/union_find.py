"""Vectorized union-find over edge lists."""

import numpy as np
import pyarrow as pa


def find_roots(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct nodes and the smallest node in each one's connected component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def build_star_edges(src: np.ndarray, dst: np.ndarray) -> dict[str, np.ndarray]:
    """Return a minimal edge list with the same components, linking each ``node`` to its ``root``."""
    nodes, roots = find_roots(src, dst)
    return {"node": nodes[nodes != roots], "root": roots[nodes != roots]}


def contract(links: pa.Table) -> pa.Table:
    """Apply :func:`build_star_edges` to one task's edges between ``node`` and ``root``."""
    return pa.table(
        build_star_edges(links["node"].to_numpy(), links["root"].to_numpy())
    )
