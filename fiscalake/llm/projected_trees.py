"""Approximate nearest neighbour search using k-d trees over Gaussian projections and a chi-square stopping test.

Gaussian projections are 2-stable: the squared distance between two projected points, divided by their true
squared distance, is chi-square distributed. A search can therefore terminate early once all unvisited points
are so far away in projected space that they are unlikely to be closer than the neighbours already verified.
See Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries" (VLDB 2015).
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import sqrt
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa

NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

_LEAF_POINTS = 64

# Floating-point tolerance for distances and scores of unit-length vectors.
_TOLERANCE = 1e-9


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the Wilson-Hilferty approximation, accurate to within 1% for six or more degrees of freedom."""
    variance = 2 / (9 * dof)
    return (
        dof * (1 - variance + NormalDist().inv_cdf(probability) * sqrt(variance)) ** 3
    )


class Projection:
    """A random projection of queries, and of vectors with norm at most `radius`, into a low-dimensional space.

    An extra coordinate maps all vectors onto the same sphere, which reduces maximum inner product search
    to nearest neighbour search.
    """

    def __init__(
        self,
        dimensions: int,
        radius: float,
        projections: int,
        confidence: float,
        seed: int,
    ):
        self.radius = radius
        self._stop_ratio = chi_square_quantile(confidence, projections)
        self._directions = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, projections)
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.radius
        return (
            np.column_stack(
                [scaled, np.sqrt((1 - np.square(scaled).sum(axis=1)).clip(0))]
            )
            @ self._directions
        )

    def centres(self, queries: np.ndarray) -> np.ndarray:
        return (
            queries
            / np.linalg.norm(queries, axis=1, keepdims=True)
            @ self._directions[:-1]
        )

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return each projected query's squared search radius, beyond which a point is unlikely to match its score."""
        return (
            self._stop_ratio
            * (2 - 2 * scores / np.linalg.norm(queries, axis=1) / self.radius)
            + _TOLERANCE
        )


@dataclass
class Cell:
    """A node in the tree's upper levels.

    Leaves are identified by `number`. Internal nodes route points above `cut` to their second child.
    """

    number: int | None = None
    axis: int = 0
    cut: float = 0.0
    halves: tuple[Cell, ...] = ()
    box: np.ndarray | None = None

    @classmethod
    def fit(cls, sample: np.ndarray, leaf_size: float, leaf_ids: Iterator[int]) -> Cell:
        """Recursively split the widest axis at the largest gap near its median, which tends to keep clusters intact."""
        if len(sample) > max(leaf_size, 1):
            axis = int(np.ptp(sample, axis=0).argmax())
            values = np.unique(sample[:, axis])
            if (
                len(
                    iqr_values := values[
                        len(values) // 4 : len(values) - len(values) // 4
                    ]
                )
                > 1
            ):
                threshold = iqr_values[np.diff(iqr_values).argmax() :][:2].mean()
                if (is_above := sample[:, axis] > threshold).any():
                    children = (
                        cls.fit(sample[mask], leaf_size, leaf_ids)
                        for mask in (~is_above, is_above)
                    )
                    return cls(None, axis, threshold, tuple(children))
        return cls(next(leaf_ids))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id of the leaf that contains each point."""
        leaf_ids = np.full(len(points), self.number or 0)
        is_above = points[:, self.axis] > self.cut
        for child, mask in zip(self.halves, (~is_above, is_above)):
            if mask.any():
                leaf_ids[mask] = child.locate(points[mask])
        return leaf_ids

    def bound(self, boxes: Mapping[int, np.ndarray]) -> np.ndarray | None:
        """Set each leaf's bounding box from `boxes`, propagate the bounds upwards, and return this node's box."""
        bounds = [
            box for child in self.halves if (box := child.bound(boxes)) is not None
        ]
        self.box = (
            np.array([np.min(bounds, (0, 1)), np.max(bounds, (0, 1))])
            if bounds
            else boxes.get(self.number)
        )
        return self.box

    def in_reach(
        self, centres: np.ndarray, sq_radii: np.ndarray, rows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (leaf id, matching rows) for each leaf within the search radius of any of `centres[rows]`."""
        if self.box is not None and len(
            rows := rows[_distance_to_box(centres[rows], self.box) <= sq_radii[rows]]
        ):
            if not self.halves:
                yield self.number, rows
            for child in self.halves:
                yield from child.in_reach(centres, sq_radii, rows)


class ProjectedTree:
    """The tree's lower levels, built over the vectors of a single task."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projection: Projection):
        points = projection.points(vectors)
        self.projection = projection
        self.verified = 0
        self.leaves = [
            _Leaf(ids[idx], vectors[idx], points[idx])
            for idx in _split_into_leaves(points, np.arange(len(points)))
        ]

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray | float,
    ) -> pa.Table:
        """Return up to `k` approximate nearest neighbours for each query.

        Leaves are visited nearest first, twice as many per step, until the query's stopping test passes.
        `min_scores` gives the lowest useful score for each query. Queries that visit the same leaf in the same
        step are verified against it as one batch.
        """
        centres = self.projection.centres(queries)
        tolerance = _TOLERANCE * self.projection.radius
        tolerance *= np.linalg.norm(queries, axis=1)
        leaf_distances = np.array(
            [_distance_to_box(centres, leaf.points) for leaf in self.leaves]
        )
        steps = np.log2(1 + leaf_distances.argsort(axis=0).argsort(axis=0)).astype(int)
        top_scores = np.full((len(queries), k), -np.inf)
        top_ids = np.zeros((len(queries), k), np.int64)
        for step in range(steps.max() + 1):
            thresholds = np.maximum(top_scores[:, -1], min_scores)
            sq_radii = self.projection.reach(queries, thresholds)
            visit_mask = (steps == step) & (leaf_distances <= sq_radii)
            candidates = []
            if not visit_mask.any():
                break
            for leaf_idx in np.flatnonzero(visit_mask.any(axis=1)):
                leaf, active = self.leaves[leaf_idx], np.flatnonzero(
                    visit_mask[leaf_idx]
                )
                active = active[
                    leaf.distance_to_points(centres[active]) <= sq_radii[active]
                ]
                self.verified += len(active) * len(leaf.ids)
                active_idx, scores, ids = leaf.scoring(
                    queries[active], thresholds[active] - tolerance[active]
                )
                rows = active[active_idx]
                kth_best = top_scores[active[active_idx], -1]
                is_better = (
                    (scores > kth_best)
                    | (scores == kth_best) & (ids < top_ids[rows, -1])
                ) & (ids != query_ids[rows])
                candidates.append((rows[is_better], scores[is_better], ids[is_better]))
            _merge_top_k(top_scores, top_ids, *map(np.concatenate, zip(*candidates)))
        rows, ranks = np.nonzero(top_scores > -np.inf)
        return pa.table(
            [query_ids[rows], top_ids[rows, ranks], top_scores[rows, ranks]],
            schema=NEIGHBOURS_SCHEMA,
        )


class _Leaf(NamedTuple):
    """A leaf's vectors and their projected `points`. Distances are squared and measured in projected space."""

    ids: np.ndarray
    vectors: np.ndarray
    points: np.ndarray

    def distance_to_points(self, centres: np.ndarray) -> np.ndarray:
        partial_distances = (
            np.square(self.points).sum(axis=1, keepdims=True)
            - 2 * self.points @ centres.T
        )
        return partial_distances.min(axis=0) + np.square(centres).sum(axis=1)

    def scoring(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and vector id of each pair that meets the query's minimum score."""
        rows, columns = np.nonzero(queries @ self.vectors.T >= min_scores[:, None])
        # Recompute the scores per pair: a matrix product may round identical vectors differently and break ties.
        return (
            rows,
            np.einsum("pd,pd->p", queries[rows], self.vectors[columns]),
            self.ids[columns],
        )


def _distance_to_box(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.square(
        centres - centres.clip(points.min(axis=0), points.max(axis=0))
    ).sum(axis=1)


def _split_into_leaves(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    """Recursively split at the median of the widest axis and return each leaf's point indices."""
    if len(indices) <= _LEAF_POINTS:
        return [indices]
    split_axis = np.ptp(points[indices], axis=0).argmax()
    lower, upper = np.array_split(
        indices[points[indices, split_axis].argsort(kind="stable")], 2
    )
    return _split_into_leaves(points, lower) + _split_into_leaves(points, upper)


def _merge_top_k(
    top_scores: np.ndarray,
    top_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
    ids: np.ndarray,
) -> None:
    """Merge new candidates into the sorted rows of `top_scores` and `top_ids`, in place."""
    updated_rows = np.unique(rows)
    k = top_scores.shape[1]
    rows = np.append(np.repeat(updated_rows, k), rows)
    scores = np.append(top_scores[updated_rows], scores)
    ids = np.append(top_ids[updated_rows], ids)
    order = np.lexsort((ids, -scores, rows))
    top_indices = order[rows[order].searchsorted(updated_rows)[:, None] + np.arange(k)]
    top_scores[updated_rows], top_ids[updated_rows] = (
        scores[top_indices],
        ids[top_indices],
    )
