"""Burkhard-Keller trees (BK-trees) for Hamming distance search over 64-bit values.

A tree is stored as two arrays: its distinct values, root first, and each value's parent index. Each
child is keyed by its distance to its parent, and its whole subtree is at that distance from the
parent.
"""

import numpy as np

BITS = 64


def build_tree(values: np.ndarray) -> list[int]:
    """Insert the unsigned values in order and return their parent indices (0 for the root)."""
    int_values = values.tolist()
    children: dict[tuple[int, int], int] = {}
    parents = [0] * len(int_values)
    for new_node in range(1, len(int_values)):
        node = 0
        while node != new_node:
            parents[new_node] = node
            node = children.setdefault(
                (node, (int_values[node] ^ int_values[new_node]).bit_count()), new_node
            )
    return parents


def search_tree(
    values: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and value indices of all pairs within `radius` of each other.

    All queries traverse the tree together, breadth first. By the triangle inequality, a query at
    distance d from a node can only match in the subtrees keyed d - radius to d + radius.
    """
    # Offset the keys by the radius so that every key range stays within bounds.
    children = np.zeros((len(values), BITS + 2 * radius + 1), np.int32)
    keys = np.bitwise_count(values ^ values[parents]).astype(int)
    children[parents, keys + radius] = np.arange(len(values))
    children_in_range = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )

    query_idx = np.arange(len(queries))
    node_idx = np.zeros(len(queries), np.int32)
    matched_queries = [query_idx[:0]]
    matched_nodes = [node_idx[:0]]
    while len(query_idx):
        distance = np.bitwise_count(queries[query_idx] ^ values[node_idx])
        matched_queries.append(query_idx[distance <= radius])
        matched_nodes.append(node_idx[distance <= radius])
        candidates = children_in_range[node_idx, distance]
        rows, cols = np.nonzero(candidates)
        query_idx = query_idx[rows]
        node_idx = candidates[rows, cols]
    return np.concatenate(matched_queries), np.concatenate(matched_nodes)
