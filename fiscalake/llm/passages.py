"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Tokens are word n-grams. For each of a few hash functions, a text's passages are grouped into compact windows
that share a MinHash signature. An interval join over windows with recurring signatures gives the regions where
enough hashes recur; only those regions can contain a duplicate or its source.

Each region is first verified against the first occurrences of its signatures, wherever enough of its windows
point to the same document. This keeps the number of comparisons linear in the number of copies, not quadratic.
The first occurrences may not be a passage's source, for example when it is made up of common lines. Passages
left unresolved fall back to the exact search across all regions in `open_passages`.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.llm.compact_windows import compact_windows, find_overlapping_ranges
from fiscalake.llm.corpus import lookup, deduplicate_by_key, prepare_texts
from fiscalake.llm.open_passages import EXPLAINED, UNCUT, match_unresolved_passages
from fiscalake.llm.passage_rule import PassageRule, compare_stretches
from fiscalake.llm.stretches import (
    TextSegment,
    bytes_between,
    merge_spans,
    occurrence_batch,
    occurrence_schema,
    read_segments,
    store_recurring_occurrences,
)
from fiscalake.llm.words import split_batches, rows_to_batches, hash_ngrams, split_words
from fiscalake.scratch import materialize

# A segment of document `holder` to compare with the range from `at` to `until` in a document's `region`.
# The row where `holder` equals `doc_id` represents the region itself.
_SEGMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "region": pa.int32(), "holder": pa.int64()}
    | dict.fromkeys(("begin", "end", "at", "until"), pa.int32())
)
_SPAN_TYPE = pa.struct(
    {"begin": pa.int32(), "end": pa.int32(), "source_id": pa.int64()}
)
_REGIONS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "region": pa.int32(),
        "spans": pa.list_(_SPAN_TYPE),
        "text": pa.binary(),
        "marks": pa.binary(),
    }
)


def find_repeated_passages(
    documents: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return spans duplicated from a document with a lower id: `doc_id`, `begin`, `end` and a verified `source_id`.

    Spans are disjoint UTF-8 byte ranges aligned to word boundaries. After they are removed, no sequence of
    `rule.words` words remains intact in two documents. First occurrences, duplicates within a single
    document, and documents shorter than a passage are not reported. See `prepare_texts` for the handling of
    null texts, null or duplicate ids, and extra columns.
    """
    texts = prepare_texts(documents)
    windows = store_recurring_occurrences(
        _compute_window_signatures(texts, rule), "shared-windows"
    )
    first_occurrences = (
        windows.groupBy("key")
        .agg(
            F.min(F.struct("doc_id", "first", "end")).alias("source"),
            F.max("doc_id").alias("latest"),
        )
        .where("latest > source.doc_id")
    )
    matches = (
        windows.join(materialize(first_occurrences, "first-holders"), "key")
        .groupBy("doc_id")
        .agg(
            F.expr(
                "collect_list(array(source.doc_id, first, last, end, source.first, source.end)) AS matches"
            )
        )
    )
    segments = (
        texts.withColumnRenamed("doc_id", "holder")
        .join(lookup(_build_candidate_segments(matches, rule), "stretches"), "holder")
        .withColumn("text", bytes_between(F.col("text"), F.col("begin"), F.col("end")))
    )
    regions = materialize(_verify_regions(segments, rule), "regions")
    fallback_spans = match_unresolved_passages(
        regions.drop("spans").dropna(subset="text"), rule
    )
    return merge_spans(
        regions.select("doc_id", F.inline("spans")).unionByName(fallback_spans)
    )


def cut_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove disjoint `spans`, returning the original `document` struct, the remaining `text` and the sorted `spans`.

    Whitespace on both sides of a span is preserved. Text without spans, including null text, is unchanged.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(begin, end, source_id))) AS spans")
    )
    unique_docs = deduplicate_by_key(documents).select(
        "doc_id", F.struct("*").alias("document")
    )
    text = F.col("document.text")
    retained_fragments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.begin", F.octet_length(text)),
        lambda begin, end: bytes_between(text, begin, end).cast("string"),
    )
    return unique_docs.join(
        lookup(spans_by_doc, "spans", 40 * F.size("spans")), "doc_id", "left"
    ).select(
        "document",
        F.coalesce(F.array_join(retained_fragments, ""), text).alias("text"),
        F.coalesce("spans", F.array()).alias("spans"),
    )


def _compute_window_signatures(texts: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each window's signature (`key`), the start offsets of its `first` and `last` passages, and its `end`."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            words = split_words(chunk["text"])
            tokens = hash_ngrams(words.hashes, rule.n)
            for seed in range(rule.hashes):
                minhash_idx, first, last = compact_windows(tokens, rule.tokens, seed)
                row_idx = tokens.bounds.searchsorted(minhash_idx, "right") - 1
                word_offset = (words.hashes.bounds - tokens.bounds)[row_idx]
                offsets = {
                    "first": words.begins[first + word_offset],
                    "last": words.begins[last + word_offset],
                    "end": words.ends[last + word_offset + rule.words - 1],
                }
                yield occurrence_batch(
                    tokens.values[minhash_idx] ^ seed,
                    chunk["doc_id"].to_numpy()[row_idx],
                    offsets,
                )

    return texts.mapInArrow(
        compute_signatures, occurrence_schema("first", "last", "end")
    )


def _build_candidate_segments(matches: DataFrame, rule: PassageRule) -> DataFrame:
    """Interval-join each document's windows and return its regions and their candidate source segments."""

    def iter_segments(doc_id: int, doc_matches: np.ndarray) -> Iterator[tuple]:
        for begin, end in find_overlapping_ranges(
            doc_matches[:, 1:4].tolist(), rule.agreeing
        ):
            yield doc_id, begin, doc_id, begin, end, begin, end
            matches_by_source = defaultdict(list)
            for match in doc_matches[
                (doc_matches[:, 2] >= begin)
                & (doc_matches[:, 1] < end)
                & (doc_matches[:, 0] != doc_id)
            ].tolist():
                matches_by_source[match[0]].append(match)
            for source_id, source_matches in matches_by_source.items():
                for overlap_begin, overlap_end in find_overlapping_ranges(
                    [match[1:4] for match in source_matches], rule.agreeing
                ):
                    begins, ends = zip(
                        *(
                            match[4:]
                            for match in source_matches
                            if match[2] >= overlap_begin and match[1] < overlap_end
                        )
                    )
                    yield doc_id, begin, source_id, min(begins), max(
                        ends
                    ), overlap_begin, overlap_end

    def build_segment_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_matches = (
                batch["matches"].flatten().flatten().to_numpy().reshape(-1, 6)
            )
            matches_by_doc = np.split(
                flat_matches, np.cumsum(batch["matches"].value_lengths())[:-1]
            )
            rows = (
                row
                for document in zip(batch["doc_id"].to_pylist(), matches_by_doc)
                for row in iter_segments(*document)
            )
            yield from rows_to_batches(rows, _SEGMENTS_SCHEMA)

    return matches.where(F.size("matches") >= rule.agreeing).mapInArrow(
        build_segment_batches, from_arrow_schema(_SEGMENTS_SCHEMA)
    )


def _verify_regions(segments: DataFrame, rule: PassageRule) -> DataFrame:
    """Return each region's verified `spans`, plus its `text` and token flags (`marks`) unless it is an exact copy."""

    def verify_region(region: TextSegment, sources: Iterator[TextSegment]) -> tuple:
        spans, is_exact_copy = [], False
        duplicate_mask = np.zeros(len(region.hashes), bool)
        flags = np.zeros(len(region.hashes) - rule.n + 1, np.uint8)
        for source in sources:
            begin, end = region.begins.searchsorted(
                [source.row["at"], source.row["until"]]
            )
            covered, in_source = compare_stretches(
                region.hashes[begin:end], source.hashes, rule
            )
            flags[begin : begin + len(in_source)][in_source] = EXPLAINED
            if covered.any():
                duplicate_mask[begin:end] |= covered
                spans += [
                    (*span, source.row["holder"])
                    for span in region.spans(covered, begin)
                ]
                is_exact_copy = (
                    is_exact_copy or region.hashes.tobytes() in source.hashes.tobytes()
                )
        flags[np.flatnonzero(rule.uncut(duplicate_mask))] |= UNCUT
        text_and_flags = (
            (None, None) if is_exact_copy else (region.row["text"], flags.tobytes())
        )
        return region.row["doc_id"], region.row["region"], spans, *text_and_flags

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        regions = groupby(
            read_segments(batches),
            lambda segment: (segment.row["doc_id"], segment.row["region"]),
        )
        return rows_to_batches(
            (verify_region(next(group), group) for _, group in regions),
            _REGIONS_SCHEMA,
            size=500,
        )

    # Sort each region before its sources, which have lower ids. A region has fewer sources than windows.
    sorted_segments = segments.repartition("doc_id", "region").sortWithinPartitions(
        "doc_id", "region", F.desc("holder")
    )
    return sorted_segments.mapInArrow(
        verify_partition, from_arrow_schema(_REGIONS_SCHEMA)
    )
