"""Compute min-hashes for all passages of a text at once, and find the ranges where enough of them match.

In the Cartesian tree of a text's token hashes, a node holds the minimum hash of its subtree's span. Every
passage within that span that includes the node has that hash as its min-hash, so one "compact window"
represents all of them. See Peng, Wang and Deng, "Near-Duplicate Sequence Search at Scale" (SIGMOD 2023).
"""

from typing import NamedTuple

import numpy as np

from fiscalake.llm.words import Ragged, mix_hash64, concat_ranges


class Windows(NamedTuple):
    """Compact windows: passages starting at tokens `first` through `last` get their min-hash from token `centre`."""

    centre: np.ndarray
    first: np.ndarray
    last: np.ndarray


def compact_windows(tokens: Ragged, length: int, seed: int) -> Windows:
    """Compute the compact windows for all passages of `length` tokens under one hash function.

    Adjacent windows with the same token are merged. Otherwise a frequently repeated word would
    produce one window per occurrence.
    """
    starts = concat_ranges(tokens.bounds[:-1], np.maximum(tokens.sizes - length + 1, 0))
    keys = mix_hash64(tokens.values, seed) << np.uint64(32) | np.arange(
        len(tokens.values), dtype=np.uint64
    )

    # Build only the top of the tree: nodes whose span fits a passage, about 2 per `length` tokens.
    minima = _sliding_minima(keys, length)[starts]
    nodes = minima[np.diff(minima, prepend=~minima[:1]) != 0]
    centres = nodes.astype(np.uint32).astype(np.int64)
    left_ancestors, right_ancestors = _find_bounding_ancestors(nodes.tolist())

    text_idx = tokens.bounds.searchsorted(centres, "right") - 1
    left = np.maximum(
        np.append(centres, -1)[left_ancestors] + 1, tokens.bounds[text_idx]
    )
    right = np.minimum(
        np.append(centres, len(keys))[right_ancestors], tokens.bounds[text_idx + 1]
    )
    first = np.maximum(left, centres - length + 1)
    last = np.minimum(centres, right - length)

    is_boundary = np.ones(len(centres) + 1, bool)
    is_boundary[1:-1] = (np.diff(tokens.values[centres]) != 0) | (
        np.diff(text_idx) != 0
    )
    return Windows(
        centres[is_boundary[:-1]], first[is_boundary[:-1]], last[is_boundary[1:]]
    )


def _sliding_minima(keys: np.ndarray, length: int) -> np.ndarray:
    width = 1
    while width < length:
        step = min(width, length - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys


def _find_bounding_ancestors(keys: list[int]) -> tuple[list[int], list[int]]:
    """Return the Cartesian tree ancestors bounding each node's span (-1 if none), using a monotonic stack."""
    left_ancestors = []
    right_ancestors = [-1] * len(keys)
    stack = []
    for node, key in enumerate(keys):
        while stack and keys[stack[-1]] > key:
            right_ancestors[stack.pop()] = node
        left_ancestors.append(stack[-1] if stack else -1)
        stack.append(node)
    return left_ancestors, right_ancestors


def find_overlapping_ranges(
    intervals: list[tuple[int, int, int]], min_overlaps: int
) -> list[tuple[int, int]]:
    """Return the text ranges whose passages fall in at least `min_overlaps` of the intervals.

    Each interval is (first passage offset, last passage offset, last passage end). The result is a
    sorted list of (begin, end) pairs, with overlapping ranges merged.
    """
    if len(intervals) < min_overlaps:
        return []
    first_offsets, last_offsets, ends = map(sorted, zip(*intervals))
    ranges = []
    for first, last, end in zip(first_offsets[min_overlaps - 1 :], last_offsets, ends):
        if first <= last:
            begin = ranges.pop()[0] if ranges and first < ranges[-1][1] else first
            ranges.append((begin, end))
    return ranges
