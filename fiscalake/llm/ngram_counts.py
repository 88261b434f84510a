"""Compute the document frequency of each word n-gram in a corpus, shuffling only a few bytes per n-gram.

One row per n-gram would shuffle several times the corpus size. Instead, each chunk of texts pre-aggregates its
n-grams and emits one row of packed arrays per hash range. The number of ranges scales with the corpus, and an
n-gram is emitted once per chunk regardless of its frequency, so every range stays small.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.llm.words import (
    Ragged,
    split_batches,
    mix_hash64,
    hash_ngrams,
    split_words,
)
from fiscalake.scratch import materialize

# Target number of n-grams per hash range.
RANGE_NGRAMS = 1 << 20


class NgramCounts(NamedTuple):
    """N-gram counts for a corpus. `shared` holds the `key` and `frequency` of n-grams found in multiple documents.
    `unshared` holds the `doc_id` of each document with n-grams unique to it, and their count `n_unshared`.

    A key is a hash truncated to its range prefix plus 32 bits. About one n-gram in four thousand collides
    with another, so `frequency` can be overestimated and `n_unshared` underestimated, but never the reverse.
    """

    shared: DataFrame
    unshared: DataFrame
    dropped_bits: int

    def key_of(self, ngram_hash: Column) -> Column:
        return F.shiftrightunsigned(ngram_hash, self.dropped_bits)


def ngram_sets(texts: pa.Array, n: int) -> Ragged:
    """Return the sorted, distinct n-gram hashes of each text."""
    return hash_ngrams(split_words(texts).hashes, n).distinct()


def count_ngrams(
    texts: DataFrame, n: int, total_ngrams: int, ngrams_per_range: int = RANGE_NGRAMS
) -> NgramCounts:
    """Count the n-grams in `texts`. `total_ngrams` estimates the sum of the per-document distinct n-gram counts."""
    range_bits = min((total_ngrams // ngrams_per_range).bit_length(), 30)
    dropped_bits = 32 - range_bits

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            ngrams = ngram_sets(chunk["text"], n)
            keys, counts, indices = _sum_by_key(
                ngrams.values >> np.uint64(dropped_bits),
                np.ones(len(ngrams.values), np.int32),
            )
            doc_indices = ngrams.owners[indices]
            # Sort by document within each range so that repeated ids compress well in the shuffle.
            order = np.argsort(keys >> 32 << 32 | doc_indices.view(np.uint64))
            keys = keys[order]
            doc_ids = chunk["doc_id"].to_numpy()[doc_indices[order]]
            yield _pack(
                keys >> 32,
                keys=keys.astype(np.uint32),
                counts=counts[order].astype(np.int32),
                owners=doc_ids,
            )

    def aggregate_range(table: pa.Table) -> pa.Table:
        keys, counts, indices = _sum_by_key(
            _unpack(table, "keys", np.uint32), _unpack(table, "counts", np.int32)
        )
        shared_keys = table["part"][0].as_py() << 32 | keys[counts > 1].astype(np.int64)
        doc_ids, n_unshared = np.unique(
            _unpack(table, "owners", np.int64)[indices[counts == 1]], return_counts=True
        )
        # Route per-document counts to negative partition ids, keeping adjacent document ids together.
        partition_ids = -1 - (
            mix_hash64(doc_ids.view(np.uint64) >> 8) % (1 << range_bits)
        ).view(np.int64)
        order = np.argsort(partition_ids, kind="stable")
        doc_counts = _pack_deltas(
            partition_ids[order], doc_ids[order], n_unshared[order]
        )
        return pa.Table.from_batches(
            [
                _pack_deltas(shared_keys >> 32, shared_keys, counts[counts > 1]),
                doc_counts,
            ]
        )

    def merge_partial_counts(table: pa.Table) -> pa.Table:
        keys = np.concatenate(
            [
                np.frombuffer(deltas, np.int64).cumsum()
                for deltas in table["steps"].to_pylist()
            ]
        )
        keys, counts, _ = _sum_by_key(keys, _unpack(table, "counts", np.int64))
        return pa.table(
            {
                "is_document": np.full(len(keys), table["part"][0].as_py() < 0),
                "key": keys,
                "n": counts,
            }
        )

    counts_df = (
        texts.mapInArrow(
            pre_aggregate, "part long, keys binary, counts binary, owners binary"
        )
        .groupBy("part")
        .applyInArrow(aggregate_range, "part long, steps binary, counts binary")
        .groupBy("part")
        .applyInArrow(merge_partial_counts, "is_document boolean, key long, n long")
    )
    counts_df = materialize(counts_df, "ngram-counts")
    return NgramCounts(
        counts_df.where("NOT is_document").selectExpr("key", "n AS frequency"),
        counts_df.where("is_document").selectExpr("key AS doc_id", "n AS n_unshared"),
        dropped_bits,
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and the input index of one occurrence of each."""
    order = np.argsort(keys)
    keys = keys[order]
    run_starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    return (
        keys[run_starts],
        np.add.reduceat(counts[order], run_starts, dtype=np.int64),
        order[run_starts],
    )


def _pack(partition_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each column's values as binary, with one row per run of equal `partition_ids`."""
    run_starts = np.flatnonzero(np.diff(partition_ids, prepend=~partition_ids[:1]))
    packed = {"part": pa.array(partition_ids[run_starts], pa.int64())}
    for name, values in columns.items():
        offsets = (np.append(run_starts, len(partition_ids)) * values.itemsize).astype(
            np.int32
        )
        packed[name] = pa.Array.from_buffers(
            pa.binary(), len(run_starts), [None, *map(pa.py_buffer, (offsets, values))]
        )
    return pa.record_batch(packed)


def _pack_deltas(
    partition_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Delta-encode and pack each partition's sorted keys. Deltas compress much better than raw keys."""
    deltas = keys.copy()
    deltas[1:] -= np.where(np.diff(partition_ids) == 0, keys[:-1], 0)
    return _pack(partition_ids, steps=deltas, counts=counts)


def _unpack(table: pa.Table, column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype)
