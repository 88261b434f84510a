"""Utilities for document spans (UTF-8 byte ranges) and for finding hashes shared across documents."""

from collections.abc import Iterable, Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.llm.words import SMALL_CHUNK_BYTES, split_batches, split_words
from fiscalake.scratch import materialize


class TextSegment(NamedTuple):
    """A row whose `text` starts at byte `begin` of a document, with each word's hash and document byte offsets."""

    row: dict
    hashes: np.ndarray
    begins: np.ndarray
    ends: np.ndarray

    def spans(
        self, word_mask: np.ndarray, word_offset: int = 0
    ) -> list[tuple[int, int]]:
        """Return the byte range of each run of words selected by `word_mask`, which starts at `word_offset`."""
        edges = word_offset + np.flatnonzero(
            np.diff(np.concatenate(([False], word_mask, [False])))
        )
        return list(
            zip(self.begins[edges[::2]].tolist(), self.ends[edges[1::2] - 1].tolist())
        )


def read_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[TextSegment]:
    """Tokenize a task's batches and yield one `TextSegment` per row."""
    for chunk in split_batches(batches, SMALL_CHUNK_BYTES):
        (hashes, bounds), begins, ends = split_words(chunk["text"])
        for row, (start, end) in zip(chunk.to_pylist(), pairwise(bounds.tolist())):
            yield TextSegment(
                row,
                hashes[start:end],
                *(offsets[start:end] + row["begin"] for offsets in (begins, ends)),
            )


def bytes_between(text: Column, begin: Column, end: Column) -> Column:
    """Return the bytes of `text` in the zero-based range [`begin`, `end`)."""
    return F.substring(text.cast("binary"), begin + 1, end - begin)


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans (`begin`, `end`) per `doc_id`, keeping the minimum `source_id`."""
    doc_window = Window.partitionBy("doc_id").orderBy("begin", "end")
    previous_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("apart", F.col("begin") > previous_max_end)
        .withColumn("island", F.count_if("apart").over(doc_window))
        .groupBy("doc_id", "island")
        .agg(
            F.min("begin").alias("begin"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
        .drop("island")
    )


def occurrence_batch(
    keys: np.ndarray, doc_ids: np.ndarray, offsets: Mapping[str, np.ndarray]
) -> pa.RecordBatch:
    """Build a batch of one chunk's `key` occurrences, as input for `store_recurring_occurrences`.

    `lane` is a salt that prevents skew: it is 0 for a key's first row in the chunk and a chunk-specific value
    for the rest. Even a hot key covering a third of the corpus sends only one row per chunk to the shared task.
    """
    order = keys.argsort()
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    salts = np.zeros(len(keys), np.int64)
    is_duplicate = np.zeros(len(keys), bool)
    salts[order[duplicate_indices + 1]] = doc_ids[:1] << 1 | 1
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True
    columns = {
        "key": keys.view(np.int64),
        "doc_id": doc_ids,
        "lane": salts,
        "recurs": is_duplicate,
    }
    return pa.record_batch(
        columns | {name: values.astype(np.int32) for name, values in offsets.items()}
    )


def occurrence_schema(*offset_columns: str) -> str:
    """Return the DDL schema of an `occurrence_batch` with the given offset columns."""
    return ", ".join(
        [
            "key long, doc_id long, lane long, recurs boolean",
            *(f"{name} int" for name in offset_columns),
        ]
    )


def store_recurring_occurrences(occurrences: DataFrame, label: str) -> DataFrame:
    """Materialize occurrences of duplicate keys, so the many unique keys are computed and shuffled only once."""
    salted_key_count = F.count("*").over(Window.partitionBy("key", "lane"))
    flagged = occurrences.withColumn("recurs", F.col("recurs") | (salted_key_count > 1))
    return materialize(flagged.where("recurs").drop("lane", "recurs"), label)
