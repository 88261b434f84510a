"""Exact fallback search for passages whose source is not the first occurrence of their signatures.

A source must contain a passage's first and last tokens and all but a few of the others. A passage with more
tokens than that missing from all earlier regions has no source, which prunes nearly all unresolved passages.
The rest probe an inverted index with their rarest tokens, at least one of which every source must contain.

Probe-posting pairs are never shuffled. Each segment is sent once to the bucket for its tokens, where a task
checks a probe against all postings at once and verifies only the few candidates with enough token overlap.
Large buckets are split across a grid of tasks to limit skew.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.llm.corpus import lookup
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
from fiscalake.llm.words import (
    SMALL_CHUNK_BYTES,
    TokenizedTexts,
    split_batches,
    rows_to_batches,
    mix_hash64,
    hash_ngrams,
    concat_ranges,
    sliding_window_hashes,
    split_words,
)
from fiscalake.operators.ranking import top_n_per_group
from fiscalake.operators.totals import group_for_lookup
from fiscalake.scratch import materialize

# Token bit flags: it occurs in a segment of an earlier document; the passage starting at it is not fully covered.
EXPLAINED, UNCUT = 1, 2

# Search this many of a token's earliest postings first, since they resolve most of a large near-duplicate cluster.
FIRST_HOLDERS = 64

# Target number of probes, and of postings, per cell of a bucket's grid.
CELL_ROWS = 96

# Tokens first seen in the same byte range of this size share a bucket, as they tend to occur in the same segments.
_BUCKET_BYTES = 1024

# Sentinel frequency for EXPLAINED tokens, which are not counted.
_UNCOUNTED = 1 << 30

_KEYED_SCHEMA = "key long, doc_id long, region int, begin int, end int"
_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "begin": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
    }
)
_CELL_KEYS = ["bucket", "lane", "block"]


def match_unresolved_passages(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Return spans covering every unresolved passage in `regions` that duplicates one in an earlier document's regions.

    Each region has a `doc_id`, a starting byte offset `region`, its `text`, and one flag byte per token in `marks`.
    """
    probes = materialize(_build_probes(regions, rule), "probes")
    token_probes, passage_probes = (
        probes.where(F.col("is_whole") == flag).drop("is_whole")
        for flag in (False, True)
    )
    probe_keys = lookup(token_probes.select("key").distinct(), "probe-tokens")
    postings = materialize(
        _build_postings(regions, rule).join(probe_keys, "key", "left_semi"), "holders"
    )

    # Identical passages also match on their whole-passage hash, so only the first can remain unresolved.
    earliest = top_n_per_group(
        postings.union(passage_probes), ["key"], ["doc_id", "begin"], FIRST_HOLDERS
    ).drop("place")
    spans = materialize(
        merge_spans(
            _search_postings(
                token_probes.union(passage_probes), earliest, regions, rule
            )
        ),
        "near-repeats",
    )

    hot_keys = postings.groupBy("key").count().where(F.col("count") > FIRST_HOLDERS)
    is_covered = F.expr(
        "probe.doc_id = cut.doc_id AND cut.begin <= probe.begin AND probe.end <= cut.end"
    )
    unresolved = (
        token_probes.join(hot_keys, "key", "left_semi")
        .alias("probe")
        .join(spans.alias("cut"), is_covered, "left_anti")
    )
    unresolved = materialize(unresolved, "probes")
    if unresolved.isEmpty():
        return spans
    return spans.union(
        _search_postings(
            unresolved,
            postings.join(group_for_lookup(unresolved, ["key"]), "key"),
            regions,
            rule,
        )
    )


class _Tokens(NamedTuple):
    """Tokens in a chunk of regions, with row index (`owner`), position in the row (`place`) and first `word` index."""

    values: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    word: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch, words: TokenizedTexts, n: int) -> "_Tokens":
        tokens = hash_ngrams(words.hashes, n)
        row_idx = tokens.owners
        flags = np.frombuffer(b"".join(chunk["marks"].to_pylist()), np.uint8)
        positions = np.arange(len(row_idx)) - tokens.bounds[row_idx]
        return cls(
            tokens.values.view(np.int64),
            row_idx,
            positions,
            words.hashes.bounds[row_idx] + positions,
            flags,
        )


def _build_keyed_columns(
    chunk: pa.RecordBatch,
    keys: np.ndarray,
    row_idx: np.ndarray,
    begins: np.ndarray,
    ends: np.ndarray,
) -> dict:
    region = chunk["region"].to_numpy()[row_idx]
    offsets = {
        "region": region,
        "begin": (region + begins).astype(np.int32),
        "end": (region + ends).astype(np.int32),
    }
    return {"key": keys, "doc_id": chunk["doc_id"].take(row_idx)} | offsets


def _with_previously_seen_tokens(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Add `known`: the `place` and `frequency` of each region's non-EXPLAINED tokens seen in an earlier document.

    A token is never EXPLAINED in the first document that contains it, so EXPLAINED tokens can skip the shuffle.
    """

    def extract_unmatched_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            tokens = _Tokens.of(chunk, split_words(chunk["text"]), rule.n)
            unmatched = np.flatnonzero(tokens.marks & EXPLAINED == 0)
            doc_ids, region = (
                chunk[name].to_numpy()[tokens.owner[unmatched]]
                for name in ("doc_id", "region")
            )
            yield occurrence_batch(
                tokens.values[unmatched],
                doc_ids,
                {"region": region, "place": tokens.place[unmatched]},
            )

    shared_tokens = store_recurring_occurrences(
        regions.mapInArrow(
            extract_unmatched_tokens, occurrence_schema("region", "place")
        ),
        "shared-tokens",
    )
    token_stats = group_for_lookup(
        shared_tokens,
        ["key"],
        F.min("doc_id").alias("earliest"),
        F.count("*").alias("frequency"),
    )
    seen_tokens = (
        shared_tokens.join(token_stats, "key")
        .where("doc_id > earliest")
        .groupBy("doc_id", "region")
        .agg(F.collect_list(F.struct("place", "frequency")).alias("known"))
    )
    return regions.join(
        lookup(seen_tokens, "known-tokens", 32 * F.size("known")),
        ["doc_id", "region"],
        "left",
    )


def _build_probes(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Build probes, each with a `key` to look up sources for the unresolved passages from `begin` to `end`."""
    prefix_length = rule.tokens - rule.shared_tokens + 1

    def build_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"])
        tokens = _Tokens.of(chunk, words, rule.n)
        seen_tokens = chunk["known"].flatten()
        frequency = np.where(tokens.marks & EXPLAINED, _UNCOUNTED, 0)
        row_starts = np.repeat(
            np.flatnonzero(tokens.place == 0),
            pc.list_value_length(chunk["known"]).fill_null(0),
        )
        frequency[row_starts + seen_tokens.field("place").to_numpy()] = np.minimum(
            seen_tokens.field("frequency"), _UNCOUNTED
        )
        starts = np.flatnonzero(rule.feasible(frequency > 0))
        starts = starts[tokens.marks[starts] & UNCUT > 0]

        # Break ties by hash so that overlapping passages, and those in other documents, select the same tokens.
        sort_keys = sliding_window_view(
            frequency << 32 | tokens.values & 0xFFFFFFFF, rule.tokens
        )[starts]
        selected = (
            starts[:, None]
            + sort_keys.argpartition(prefix_length - 1, axis=1)[:, :prefix_length]
        )
        rarer_endpoint = np.where(
            sort_keys[:, 0] < sort_keys[:, -1], starts, starts + rule.tokens - 1
        )
        use_endpoint = 2 * frequency[rarer_endpoint] < frequency[selected].max(axis=1)
        selected[use_endpoint] = rarer_endpoint[use_endpoint, None]
        frequent_starts = starts[frequency[selected].min(axis=1) > FIRST_HOLDERS]

        # Emit one probe per selected token, spanning all passages that selected it.
        is_seen = frequency[selected] > 0
        positions, inverse = np.unique(selected[is_seen], return_inverse=True)
        first = positions.copy()
        last = np.zeros_like(positions)
        np.minimum.at(first, inverse, np.repeat(starts, is_seen.sum(axis=1)))
        np.maximum.at(last, inverse, np.repeat(starts, is_seen.sum(axis=1)))

        passage_hashes = sliding_window_hashes(words.hashes.values, rule.words)[
            tokens.word[frequent_starts]
        ].view(np.int64)
        keys = np.append(tokens.values[positions], passage_hashes)
        first = np.append(first, frequent_starts)
        last = np.append(last, frequent_starts)
        begins = words.begins[tokens.word[first]]
        ends = words.ends[tokens.word[last] + rule.words - 1]
        is_whole = np.arange(len(keys)) >= len(positions)
        return pa.record_batch(
            _build_keyed_columns(chunk, keys, tokens.owner[first], begins, ends)
            | {"is_whole": is_whole}
        )

    return _with_previously_seen_tokens(regions, rule).mapInArrow(
        lambda batches: map(build_batch, split_batches(batches, SMALL_CHUNK_BYTES)),
        f"{_KEYED_SCHEMA}, is_whole boolean",
    )


def _build_postings(regions: DataFrame, rule: PassageRule) -> DataFrame:
    """Build postings for every token (`key`) in each region. `begin` and `end` bound the passages containing it.

    Nearby occurrences of a token share a row; otherwise highly repetitive text would emit one row per word.
    """

    def build_batch(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = split_words(chunk["text"])
        tokens = _Tokens.of(chunk, words, rule.n)
        bounds = words.hashes.bounds
        position_hash = mix_hash64(
            (tokens.owner << 32 | tokens.place // (4 * rule.words)).view(np.uint64)
        ).view(np.int64)
        _, first, inverse = np.unique(
            tokens.values ^ position_hash, return_index=True, return_inverse=True
        )
        row_idx, last = tokens.owner[first], first.copy()
        np.maximum.at(last, inverse, np.arange(len(inverse)))
        begins = words.begins[
            np.maximum(tokens.word[first] - rule.words, bounds[row_idx])
        ]
        ends = words.ends[
            np.minimum(tokens.word[last] + rule.words + rule.n, bounds[row_idx + 1]) - 1
        ]
        return pa.record_batch(
            _build_keyed_columns(chunk, tokens.values[first], row_idx, begins, ends)
        )

    return regions.mapInArrow(
        lambda batches: map(build_batch, split_batches(batches, SMALL_CHUNK_BYTES)),
        _KEYED_SCHEMA,
    )


def _search_postings(
    probes: DataFrame, postings: DataFrame, regions: DataFrame, rule: PassageRule
) -> DataFrame:
    """Match `probes` by key against `postings` from earlier documents and return the verified spans."""
    combined = probes.withColumn("is_probe", F.lit(True)).unionByName(
        postings.withColumn("is_probe", F.lit(False))
    )
    key_stats = group_for_lookup(
        combined,
        ["key"],
        F.expr("min(struct(doc_id, begin)) FILTER (WHERE NOT is_probe) AS origin"),
        F.expr("max(doc_id) FILTER (WHERE is_probe) AS last_probe"),
    )
    bucket = F.expr(
        f"xxhash64(origin.doc_id, origin.begin div {_BUCKET_BYTES}) AS bucket"
    )
    bucket_members = materialize(
        combined.join(key_stats, "key")
        .where("IF(is_probe, doc_id > origin.doc_id, doc_id < last_probe)")
        .select("*", bucket, F.expr(f"begin div {2 * _BUCKET_BYTES} AS part"))
        .groupBy("bucket", "is_probe", "doc_id", "region", "part")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end")),
        "members",
    )
    grid_sizes = group_for_lookup(
        bucket_members,
        ["bucket"],
        F.expr(f"1 + count_if(is_probe) div {CELL_ROWS} AS lanes"),
        F.expr(f"1 + count_if(NOT is_probe) div {CELL_ROWS} AS blocks"),
    )
    cells = (
        bucket_members.join(grid_sizes, "bucket")
        .withColumn(
            "own", F.expr("pmod(xxhash64(doc_id, begin), IF(is_probe, lanes, blocks))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, IF(is_probe, blocks, lanes) - 1))")
        )
        .withColumns(
            {
                "lane": F.expr("IF(is_probe, own, other)"),
                "block": F.expr("IF(is_probe, other, own)"),
            }
        )
        .select(*_CELL_KEYS, "is_probe", "doc_id", "region", "begin", "end")
    )
    text = bytes_between(
        F.col("text"), F.col("begin") - F.col("region"), F.col("end") - F.col("region")
    )
    segments = (
        regions.drop("marks")
        .join(lookup(cells, "stretches"), ["doc_id", "region"])
        .withColumn("text", text)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grouped = groupby(
            read_segments(batches), lambda segment: itemgetter(*_CELL_KEYS)(segment.row)
        )
        return rows_to_batches(
            (span for _, cell in grouped for span in _search_cell(list(cell), rule)),
            _SPANS_SCHEMA,
        )

    # Set the partition count explicitly: near-duplicates compress so well that AQE would coalesce them into a few tasks.
    num_partitions = int(regions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_segments = segments.repartition(
        num_partitions, *_CELL_KEYS
    ).sortWithinPartitions(*_CELL_KEYS, "doc_id", "begin")
    return sorted_segments.mapInArrow(
        search_partition, from_arrow_schema(_SPANS_SCHEMA)
    )


def _search_cell(cell: list[TextSegment], rule: PassageRule) -> Iterator[tuple]:
    """Verify each probe against candidate postings, earliest first, until none can extend its coverage."""
    postings = [segment for segment in cell if not segment.row["is_probe"]]
    if not postings:
        return
    token_sets = [
        np.unique(sliding_window_hashes(posting.hashes, rule.n)) for posting in postings
    ]
    index = np.concatenate(token_sets)
    posting_ids = np.repeat(np.arange(len(token_sets)), list(map(len, token_sets)))
    order = index.argsort()
    doc_ids = np.array([posting.row["doc_id"] for posting in postings])
    index = index[order]
    posting_ids = posting_ids[order]

    for probe in (segment for segment in cell if segment.row["is_probe"]):
        tokens = sliding_window_hashes(probe.hashes, rule.n)
        duplicate_mask = np.zeros(len(probe.hashes), bool)
        lower = index.searchsorted(tokens)
        counts = index.searchsorted(tokens, "right") - lower
        has_token = np.zeros((len(tokens), len(postings)), bool)
        has_token[
            np.repeat(np.arange(len(tokens)), counts),
            posting_ids[concat_ranges(lower, counts)],
        ] = True
        candidates = np.flatnonzero(
            (doc_ids < probe.row["doc_id"])
            & (has_token.sum(axis=0) >= rule.shared_tokens)
        )
        feasible = rule.feasible(has_token[:, candidates])
        while (can_extend := feasible.any(axis=0)).any():
            source, feasible[:, can_extend.argmax()] = (
                postings[candidates[can_extend.argmax()]],
                False,
            )
            covered, _ = compare_stretches(probe.hashes, source.hashes, rule)
            duplicate_mask |= covered
            feasible &= rule.uncut(duplicate_mask)[:, None]
            yield from (
                (probe.row["doc_id"], *span, source.row["doc_id"])
                for span in probe.spans(covered)
            )
