"""Hash-consed segment trees of counts, with memoized sums over pairs of trees."""

from collections.abc import Callable

import numpy as np


class CountForest:
    """Segment trees over the same positions. Tree `owners[i]` stores `counts[i]` at `positions[i]`.

    Each level is hash-consed: a leaf is keyed by its count and an internal node by its two children, so
    identical subtrees share one node, both within and across trees. Node 0 of every level is the
    all-zero subtree, so construction only processes the supplied counts.
    """

    def __init__(
        self,
        num_trees: int,
        owners: np.ndarray,
        positions: np.ndarray,
        counts: np.ndarray,
    ):
        height = int(positions.max(initial=0)).bit_length()
        packed_positions = owners.astype(np.int64) << height | positions
        order = packed_positions.argsort()
        packed_positions = packed_positions[order]
        self.leaves, nodes = _intern_keys(counts[order])
        self.levels = []
        for _ in range(height):
            is_first_child = np.diff(packed_positions >> 1, prepend=-1) != 0
            children = np.zeros((is_first_child.sum(), 2), np.int32)
            children[is_first_child.cumsum() - 1, packed_positions & 1] = nodes
            unique_keys, nodes = _intern_keys(children.view(np.int64)[:, 0])
            self.levels.append(unique_keys.view(np.int32).reshape(-1, 2))
            packed_positions = packed_positions[is_first_child] >> 1
        self.roots = np.zeros(num_trees, np.int32)
        self.roots[packed_positions] = nodes

    def total(
        self,
        tree_a: int,
        tree_b: int,
        cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> int:
        """Sum `cost_fn` over the two trees' leaves at every position. `cost_fn` receives indices into `leaves`.

        Both trees are traversed together, one level at a time. The cost of each distinct node pair is
        computed once per level and reused for all its other occurrences.
        """

        def compute_costs(level: int, pairs: np.ndarray) -> np.ndarray:
            keys, inverse = np.unique(pairs.view(np.int64)[:, 0], return_inverse=True)
            nodes_a, nodes_b = keys.view(np.int32).reshape(-1, 2).T
            if level == 0:
                return cost_fn(nodes_a, nodes_b)[inverse]
            children = self.levels[level - 1]
            child_costs = compute_costs(
                level - 1,
                np.column_stack([children[nodes_a].ravel(), children[nodes_b].ravel()]),
            )
            return (child_costs[::2] + child_costs[1::2])[inverse]

        return int(compute_costs(len(self.levels), self.roots[[[tree_a, tree_b]]])[0])


def _intern_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, with 0 first, and the index of each input key among them."""
    unique_keys, inverse = np.unique(np.append(keys, 0), return_inverse=True)
    return unique_keys, inverse[:-1]
