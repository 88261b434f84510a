"""Gap-weighted subsequence kernel for words, and its Nystroem approximation.

Word similarity is based on shared character subsequences, each down-weighted by the length of its gaps.
Inserting a character therefore lowers the weights of a word's subsequences without removing any. See Lodhi
et al., "Text Classification using String Kernels" (JMLR 2002).
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fiscalake.llm.words import sizes_to_offsets

# Subsequence length, and the decay factor per skipped character.
ORDER, DECAY = 3, 0.6

# Characters are encoded in 7 bits: 0 marks word boundaries, 1-26 are a-z, and all others share the remaining codes.
_BITS = 7
_BATCH_SIZE = 1024


class Expansion(NamedTuple):
    """Linear functions of a word's subsequences. `table` has a row of coefficients per subsequence in `codes`."""

    codes: np.ndarray
    table: np.ndarray

    def evaluate(self, words: pa.Array) -> np.ndarray:
        """Return one row of function values per word, normalised by the word's kernel norm."""
        code_to_row = np.zeros(1 << _BITS * ORDER, np.int32)
        code_to_row[self.codes] = np.arange(1, len(self.codes) + 1)
        table = np.vstack([np.zeros((1, self.table.shape[1]), np.float32), self.table])
        result = np.zeros((len(words), table.shape[1]), np.float32)
        for indices, char_ids in _batch_by_length(
            words, max(1, 16 * _BATCH_SIZE // (15 + table.shape[1]))
        ):
            codes, weights = _encode_subsequences(char_ids)
            sums = weights @ table.take(code_to_row.take(codes), axis=0).reshape(
                len(weights), -1
            )
            result[indices] = (
                sums.reshape(len(indices), -1) / _kernel_norms(char_ids)[:, None]
            )
        return result


def build_landmark_expansion(landmarks: pa.Array) -> Expansion:
    """Build an expansion that computes the normalised kernel between a word and each of the `landmarks`."""
    codes, columns, values = [], [], []
    for indices, char_ids in _batch_by_length(landmarks, _BATCH_SIZE):
        batch_codes, weights = _encode_subsequences(char_ids)
        codes.append(batch_codes.ravel())
        columns.append(np.tile(indices, len(weights)))
        values.append(np.outer(weights, 1 / _kernel_norms(char_ids)).ravel())
    unique_codes, rows = np.unique(np.concatenate(codes), return_inverse=True)
    table = np.zeros((len(unique_codes), len(landmarks)), np.float32)
    np.add.at(table, (rows, np.concatenate(columns)), np.concatenate(values))
    return Expansion(unique_codes, table)


def nystroem_map(kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark similarities to feature vectors, given the landmarks' kernel matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.astype(np.float64))
    is_significant = eigenvalues > 1e-4
    return eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])


def _batch_by_length(
    words: pa.Array, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, character ids) for batches of equal-length words.

    The character id matrix has one column per word, padded with a boundary marker at each end.
    """
    code_points = np.frombuffer(
        "".join(words.to_pylist()).encode("utf-32-le"), np.int32
    )
    flat_ids = np.where(
        (code_points >= ord("a")) & (code_points <= ord("z")),
        code_points - ord("a") + 1,
        27 + code_points % 101,
    )
    lengths = pc.utf8_length(words).to_numpy()
    starts = sizes_to_offsets(lengths)
    for length in np.unique(lengths[lengths > 0]):
        bucket = np.flatnonzero(lengths == length)
        for indices in np.split(bucket, range(batch_size, len(bucket), batch_size)):
            char_ids = np.zeros((length + 2, len(indices)), np.int32)
            char_ids[1:-1] = flat_ids[starts[indices] + np.arange(length)[:, None]]
            yield indices, char_ids


def _encode_subsequences(char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of subsequence codes and a decay weight for each combination of positions."""
    positions = np.array(list(combinations(range(len(char_ids)), ORDER)))
    codes = sum((char_ids << _BITS * i)[positions[:, i]] for i in range(ORDER))
    return codes, (DECAY ** (positions[:, -1] - positions[:, 0] + 1 - ORDER)).astype(
        np.float32
    )


def _kernel_norms(char_ids: np.ndarray) -> np.ndarray:
    """Compute sqrt(K(w, w)) for each word w, using the kernel's recurrence over subsequence lengths."""
    distance = np.subtract.outer(*[np.arange(len(char_ids))] * 2)
    decay_matrix = np.tril(DECAY ** np.abs(distance - 1), -1).astype(np.float32)
    char_matches = suffix_kernel = (char_ids[:, None] == char_ids).astype(np.float32)
    for _ in range(ORDER - 1):
        suffix_kernel = char_matches * (
            decay_matrix @ np.tensordot(decay_matrix, suffix_kernel, 1)
        )
    return np.sqrt(suffix_kernel.sum(axis=(0, 1)))
