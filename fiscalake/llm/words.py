"""Vectorised hashing of words and word n-grams for a batch of texts within a task.

Words are split on ASCII whitespace, and only the ASCII letters A to Z are lowercased.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fiscalake.llm.memo import remembering

# Texts are processed in chunks of about this size to bound Python worker memory. Use the smaller size for
# operations that need a lot of memory per word and do not benefit from large batches.
CHUNK_BYTES = 2 << 20
SMALL_CHUNK_BYTES = 512 << 10

_WORD_BYTE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array with one row per text, stored flat: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row (text) index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> "Ragged":
        return cls(
            list_array.flatten().to_numpy(),
            sizes_to_offsets(pc.list_value_length(list_array).to_numpy()),
        )

    def rows(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    def hashed_into(self, num_buckets: int) -> "Ragged":
        """Map each hash to a bucket index in `[0, num_buckets)`."""
        return Ragged(
            ((self.values >> 32) * num_buckets >> 32).astype(np.int32), self.bounds
        )

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        values = self.values.copy()
        for row in Ragged(values, self.bounds).rows():
            row.sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.bounds] = True
        unique_indices = np.flatnonzero(is_first[:-1])
        return Ragged(values[unique_indices], unique_indices.searchsorted(self.bounds))


class TokenizedTexts(NamedTuple):
    """Word hashes, with each word's start and end byte offsets within its text."""

    hashes: Ragged
    begins: np.ndarray
    ends: np.ndarray


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges, where range i has `sizes[i]` elements starting at `starts[i]`."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - step * bounds[:-1], sizes) + np.arange(
        0, step * bounds[-1], step
    )


def concat_per_text(parts: Sequence[Ragged]) -> Ragged:
    """Concatenate each text's values across all `parts`."""
    bounds = sum(part.bounds for part in parts)
    values = np.empty(bounds[-1], parts[0].values.dtype)
    write_offsets = bounds[:-1]
    for part in parts:
        values[concat_ranges(write_offsets, part.sizes)] = part.values
        write_offsets = write_offsets + part.sizes
    return Ragged(values, bounds)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer, a seed-dependent pseudorandom permutation of the unsigned 64-bit integers."""
    values = values + np.uint64((seed + 1) * int(_GOLDEN) % 2**64)
    for shift, multiplier in ((30, _FIRST), (27, _SECOND)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def chunk_slices(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that divide a column into chunks of about `size` bytes, without splitting any text."""
    chunk_ids = (
        sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1] // size
    )
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks with about `size` bytes of `text` each."""
    return (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in chunk_slices(batch["text"], size)
    )


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of at most `size` rows."""
    while batch_rows := list(islice(rows, size)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch_rows, pa.struct(schema)))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split strings or UTF-8 bytes into words and hash each word."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    offsets = sizes_to_offsets(np.array([len(text) + 1 for text in encoded_texts])) + 1
    buffer = b" ".join([b"", *encoded_texts, b" " * 8]).lower()
    in_word = np.frombuffer(buffer.translate(_WORD_BYTE_MASK), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    # Read each word in 8-byte blocks, hashing each block with its distance from the end of the word.
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(starts, block_counts, 8)
    remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).view(np.uint64)
    blocks = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))[block_offsets]
    blocks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = np.diff(
        np.cumsum(mix_hash64(blocks + remaining_bytes * _GOLDEN))[
            np.cumsum(block_counts) - 1
        ],
        prepend=np.uint64(0),
    )

    words = Ragged(hashes, starts.searchsorted(offsets))
    text_starts = np.repeat(offsets[:-1], words.sizes)
    return TokenizedTexts(words, starts - text_starts, ends - text_starts)


@remembering
def _hash_multipliers(width: int) -> np.ndarray:
    return mix_hash64(np.arange(width, dtype=np.uint64)) | np.uint64(1)


def sliding_window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one combined hash for each window of `width` consecutive hashes."""
    if len(hashes) < width:
        return hashes[:0]
    return np.correlate(hashes, _hash_multipliers(width))


def hash_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash each text's n-grams in order. A text with at least one word but fewer than `n` yields a single hash."""
    sizes = words.sizes
    starts = words.bounds[:-1] + (n - 1) * np.arange(len(sizes))
    padded = np.zeros(len(words.values) + (n - 1) * len(sizes), np.uint64)
    padded[concat_ranges(starts, sizes)] = words.values
    counts = np.maximum(sizes - n + 1, np.minimum(sizes, 1))
    return Ragged(
        sliding_window_hashes(padded, n)[concat_ranges(starts, counts)],
        sizes_to_offsets(counts),
    )
