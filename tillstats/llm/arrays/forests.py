"""Disjoint-set (union-find) forests stored as parent arrays."""

import numpy as np


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping. A root is its own parent."""
    roots = parents.copy()
    active = np.flatnonzero(roots[roots] != roots)
    while len(active):
        roots[active] = roots[roots[active]]
        active = active[roots[roots[active]] != roots[active]]
    return roots


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rewrite each connected component as a star, with an edge to its smallest node from each of the others."""
    nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_idx.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        roots = find_roots(roots)
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[is_non_root], nodes[roots[is_non_root]]
