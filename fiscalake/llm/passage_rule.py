"""Near-duplicate criteria for passages, and pairwise verification of text segments."""

from dataclasses import dataclass
from math import ceil

import numpy as np

from fiscalake.llm.words import sliding_window_hashes


@dataclass(frozen=True)
class PassageRule:
    """Passages of `words` words are duplicates if their n-gram (token) sets meet the Jaccard `similarity` threshold.

    A duplicate must also begin and end with a token from its source, so that adjacent new text is not removed.
    Passages are compared if at least `agreeing` of their `hashes` MinHash values match. The defaults give 95%
    recall for single passages right at the threshold, and higher recall for longer or more similar ones.
    """

    words: int = 50
    n: int = 5
    similarity: float = 0.75
    hashes: int = 4
    agreeing: int = 2

    def __post_init__(self):
        if not (
            0 < self.n < self.words
            and 0 < self.agreeing <= self.hashes
            and 0 < self.similarity <= 1
        ):
            raise ValueError(f"{self} is out of range")

    @property
    def tokens(self) -> int:
        return self.words - self.n + 1

    @property
    def shared_tokens(self) -> int:
        """Minimum number of a passage's tokens that a source must contain."""
        return ceil(2 * self.tokens * self.similarity / (1 + self.similarity))

    def feasible(self, in_source: np.ndarray) -> np.ndarray:
        """Return a mask of candidate passages, given the token mask `in_source`. Extra axes index multiple sources."""
        meets_threshold = sliding_sums(in_source, self.tokens) >= self.shared_tokens
        return (
            meets_threshold
            & in_source[: len(meets_threshold)]
            & in_source[self.tokens - 1 :]
        )

    def uncut(self, covered: np.ndarray) -> np.ndarray:
        """Return a mask of passages with at least one word that is not `covered`."""
        return sliding_sums(covered, self.words) < self.words


def compare_stretches(
    words: np.ndarray, source: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: the `words` in passages duplicated from `source`, and the tokens that occur in `source`."""
    if np.array_equal(words, source):
        return np.ones(len(words), bool), np.ones(len(words) - rule.n + 1, bool)
    tokens = sliding_window_hashes(words, rule.n)
    source_tokens = sliding_window_hashes(source, rule.n)
    order = source_tokens.argsort()
    lower, upper = (
        source_tokens[order].searchsorted(tokens, side) for side in ("left", "right")
    )
    starts = np.flatnonzero(rule.feasible(upper > lower))
    covered = np.zeros(len(words), bool)
    passage_hashes = sliding_window_hashes(source, rule.words) if len(starts) else None

    def is_duplicate(start: int) -> bool:
        positions = np.minimum(
            order[lower[start] : upper[start]], len(passage_hashes) - 1
        )
        source_starts = dict(
            zip(passage_hashes[positions].tolist(), positions.tolist())
        ).values()
        token_set = set(tokens[start : start + rule.tokens].tolist())
        source_sets = (
            set(source_tokens[offset : offset + rule.tokens].tolist())
            for offset in source_starts
        )
        return any(
            len(token_set & source_set) >= rule.similarity * len(token_set | source_set)
            for source_set in source_sets
        )

    # Greedy cover: of the passages containing the next uncovered word, try the one that extends furthest first.
    cursor, covered_end = 0, 0
    while cursor < len(starts):
        next_cursor = starts.searchsorted(max(covered_end, starts[cursor]), "right")
        if (
            start := next(
                filter(is_duplicate, starts[cursor:next_cursor][::-1].tolist()), None
            )
        ) is not None:
            covered_end = start + rule.words
            covered[start:covered_end] = True
        cursor = next_cursor
    return covered, upper > lower


def sliding_sums(flags: np.ndarray, window_size: int) -> np.ndarray:
    """Count the set flags in each sliding window of `window_size` rows."""
    prefix_sums = np.zeros((len(flags) + 1, *flags.shape[1:]), np.int32)
    np.cumsum(flags, axis=0, out=prefix_sums[1:])
    return prefix_sums[window_size:] - prefix_sums[:-window_size]
