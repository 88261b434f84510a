"""Detect periodic runs, which are common in generated and scraped text, and collapse each to a single period.

A run is a maximal sequence of words that is at least twice as long as its smallest period. Each task builds
suffix automata over its texts. All substrings in a state share the end position of their last occurrence,
and states with the same position form paths in the suffix link tree, which a link-cut tree maintains as its
preferred paths. Each new word updates the path from its state to the root in amortised logarithmic time.
Every preferred path visited gives the distance to a suffix's previous occurrence. A suffix at least as long
as that distance completes a square (tandem repeat), and squares with the same start and period form a run.
"""

from collections.abc import Hashable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.llm.corpus import prepare_texts
from fiscalake.llm.words import (
    SMALL_CHUNK_BYTES,
    Ragged,
    split_batches,
    sliding_window_hashes,
    split_words,
)

MIN_LENGTH = 12


class Run(NamedTuple):
    """A sequence of `length` words that begins at word index `start` and repeats every `period` words."""

    start: int
    length: int
    period: int


_RUNS_TYPE = pa.list_(pa.struct(dict.fromkeys(Run._fields, pa.int64())))
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "runs": _RUNS_TYPE,
        "text": pa.string(),
    }
)


def collapse_periodic_runs(
    documents: DataFrame, min_length: int = MIN_LENGTH
) -> DataFrame:
    """Return each document's `n_words`, `runs` of at least `min_length` words, and `text` with repeats removed.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Runs may overlap and are sorted
    by start, then period. A word and its preceding whitespace are removed if the word falls in any run after
    that run's first period; the rest of the text is unchanged. Only the ids are shuffled.

    Null text is treated as empty and has no runs. See `prepare_texts` for the handling of null ids, duplicate
    ids and extra columns. Each text is loaded in full regardless of length, and needs about 400 bytes per word
    of its longest run.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, SMALL_CHUNK_BYTES):
            words, texts = (
                split_words(chunk["text"]),
                chunk["text"].cast(pa.large_binary()).to_pylist(),
            )
            runs = [[] for _ in texts]
            for row, ranges in _find_candidate_ranges(words.hashes, min_length):
                doc_slice = slice(*words.hashes.bounds[row : row + 2])
                tokens = texts[row].split()
                for start, end in ranges:
                    range_runs = find_runs(tokens[start:end], min_length)
                    runs[row] += [
                        run._replace(start=start + run.start) for run in range_runs
                    ]
                texts[row] = _remove_repeats(
                    texts[row], words.ends[doc_slice], runs[row]
                )
            yield pa.record_batch(
                [chunk["doc_id"], words.hashes.sizes, runs, texts], _RESULT_SCHEMA
            )

    return prepare_texts(documents).mapInArrow(
        collapse_partition, from_arrow_schema(_RESULT_SCHEMA)
    )


def find_runs(words: Sequence[Hashable], min_length: int = 2) -> list[Run]:
    """Return all runs of at least `min_length` words, sorted by start, then period."""
    run_ends = {}
    for end, period, match_length in _find_primitive_squares(words):
        if period + match_length >= min_length:
            run_ends[end - period - match_length, period] = end
    return [
        Run(start, end - start, period)
        for (start, period), end in sorted(run_ends.items())
    ]


def _find_candidate_ranges(
    word_hashes: Ragged, min_length: int
) -> Iterator[tuple[int, list[list[int]]]]:
    """Yield the row index and candidate word ranges of each text that may contain runs.

    A run without its last period equals the run without its first. These two parts cover the run, and each is
    at least half its length. Every word of a run therefore belongs to an n-gram of half the minimum length
    that occurs at least twice in the text, so the automaton can skip all other words without missing a run.
    """
    n = (min_length + 1) // 2
    all_ngrams = sliding_window_hashes(word_hashes.values, n)
    for row in np.flatnonzero(word_hashes.sizes >= min_length).tolist():
        ngrams = all_ngrams[
            word_hashes.bounds[row] : word_hashes.bounds[row + 1] - n + 1
        ]
        sorted_ngrams = np.sort(ngrams)
        duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
        if len(duplicates):
            positions = np.flatnonzero(
                duplicates.take(duplicates.searchsorted(ngrams), mode="clip") == ngrams
            )
            gaps = np.flatnonzero(np.diff(positions) > n)
            ranges = np.column_stack(
                [positions[np.append(0, gaps + 1)], positions[np.append(gaps, -1)] + n]
            )
            yield row, ranges[ranges[:, 1] - ranges[:, 0] >= min_length].tolist()


def _build_suffix_automaton(
    words: Sequence[Hashable],
) -> tuple[list[int], list[int], list[int]]:
    """Return each state's maximum length and suffix link, and each prefix's state. State 1 is the root; 0 is null."""
    lengths = [0, 0]
    links = [0, 0]
    transitions = [{}, {}]
    prefix_states = [1]
    for word in words:
        state, new_state = prefix_states[-1], len(links)
        lengths.append(len(prefix_states))
        links.append(1)
        transitions.append({})
        prefix_states.append(new_state)
        while (
            state
            and (target := transitions[state].setdefault(word, new_state)) == new_state
        ):
            state = links[state]
        if state and lengths[target] == lengths[state] + 1:
            links[new_state] = target
        elif state:
            lengths.append(lengths[state] + 1)
            links.append(links[target])
            transitions.append(transitions[target].copy())
            links[target] = links[new_state] = clone = new_state + 1
            while transitions[state].get(word) == target:
                transitions[state][word] = clone
                state = links[state]
    return lengths, links, prefix_states[1:]


def _find_primitive_squares(
    words: Sequence[Hashable],
) -> Iterator[tuple[int, int, int]]:
    """Yield the end position, period and match length of each primitive square.

    The match length is the number of consecutive words up to the end that equal the word one period earlier.
    """
    lengths, links, prefix_states = _build_suffix_automaton(words)
    occurrence_tree = _LastOccurrenceTree(links)
    for end, state in enumerate(prefix_states, 1):
        for deepest_state, previous_end in occurrence_tree.recolour(state, end):
            if end - previous_end <= lengths[deepest_state]:
                yield end, end - previous_end, lengths[deepest_state]


class _LastOccurrenceTree:
    """A link-cut tree in which each preferred path is a splay tree whose root stores the path's last end position."""

    def __init__(self, links: list[int]):
        self._parent = list(links)
        self._shallower, self._deeper, self._end = ([0] * len(links) for _ in range(3))

    def recolour(self, state: int, end: int) -> list[tuple[int, int]]:
        """Set the last end position of `state` and its ancestors to `end`.

        Return a (deepest state, previous end) pair for each end position that was overwritten.
        """
        visited, child, ends = [], 0, self._end
        while state:
            if previous_end := ends[self._splay(state)]:
                visited.append((state, previous_end))
            ends[self._deeper[state]] = previous_end
            self._deeper[state] = child
            child, state = state, self._parent[state]
        ends[child] = end
        return visited

    def _splay(self, node: int) -> int:
        """Move `node` to the root of its splay tree and return the previous root."""
        parents = self._parent
        left = self._shallower
        right = self._deeper
        root = node
        while (is_left_child := left[parent := parents[node]] == node) or right[
            parent
        ] == node:
            root, grandparent = parent, parents[parent]
            if left[grandparent] == parent or right[grandparent] == parent:
                root = grandparent
                self._rotate(
                    parent if (left[grandparent] == parent) == is_left_child else node
                )
            self._rotate(node)
        return root

    def _rotate(self, node: int) -> None:
        parents = self._parent
        outer = self._shallower
        inner = self._deeper
        parent = parents[node]
        if inner[parent] == node:
            outer, inner = inner, outer
        grandparent = parents[node] = parents[parent]
        if outer[grandparent] == parent:
            outer[grandparent] = node
        elif inner[grandparent] == parent:
            inner[grandparent] = node
        outer[parent] = subtree = inner[node]
        parents[subtree] = inner[node] = parent
        parents[parent] = node


def _remove_repeats(text: bytes, word_ends: np.ndarray, runs: Sequence[Run]) -> bytes:
    segments, offset = [], 0
    for begin, end in sorted(
        (run.start + run.period - 1, run.start + run.length - 1) for run in runs
    ):
        segments.append(text[offset : word_ends[begin]])
        offset = max(offset, word_ends[end])
    return b"".join([*segments, text[offset:]])
