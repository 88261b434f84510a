"""Measure vocabulary divergence between the sources of a language, and find each source's distinctive terms.

Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. A language's vocabulary is
the terms that meet a minimum document frequency. Each gets a smoothed relative frequency in parts per billion,
both per source and for the language as a whole. All arithmetic uses integers, so results are exact.

Distances are computed with hash-consed segment trees over term ids. A language's terms are hashed into shards and
its sources into bands, and each task compares the trees of two bands over one shard. The numbers of shards and
bands scale with the data, so task size is independent of both vocabulary size and the number of sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fiscalake.llm.corpus import lookup
from fiscalake.llm.count_trees import CountForest
from fiscalake.llm.words import split_batches
from fiscalake.operators.ranking import top_n_per_group
from fiscalake.scratch import materialize

FIXED_POINT_SCALE = 10**9

# Approximate number of terms per shard and sources per band. These control task size and do not affect results.
SHARD_TERMS, BAND_SOURCES = 512, 32

# Number of partial count rows a task buffers before aggregating and emitting them.
_PARTIAL_ROWS = 1 << 20

# Translation table that lowercases A to Z and maps non-letter ASCII bytes to spaces.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()

_GROUP_KEYS = ["lang", "source"]
_PARTIAL_DISTANCE_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "source": pa.string(),
        "other": pa.string(),
        "distance": pa.int64(),
    }
)


@dataclass(frozen=True)
class TermProfiles:
    """Term counts for a corpus, materialized once and reused across comparisons.

    Attributes:
        groups: One row per `lang` and `source`, with its `total` count of vocabulary terms and the language's
            `vocabulary` size, `lang_total`, and numbers of `shards` and `bands`.
        counts: The `count` of each vocabulary `term` in each group that contains it, with the term's `lang_count`
            and its id, which consists of a `shard` and a `position` within that shard.
        smoothing: The additive smoothing constant applied to every count.
    """

    groups: DataFrame
    counts: DataFrame
    smoothing: int

    def source_distances(self) -> DataFrame:
        """Return the L1 `distance` between relative term frequencies for each `lang`, `source` and `other` source.

        The distance is 0 for a language with an empty vocabulary. A language with a single source produces no rows.
        """
        group_shards = self.groups.select(
            *_GROUP_KEYS, F.explode(_index_range("shards")).alias("shard")
        )
        band, other_band = F.col("band"), F.col("partner")
        tiles = (
            self.counts.select(*_GROUP_KEYS, "shard", "position", "count")
            .unionByName(group_shards, allowMissingColumns=True)
            .join(
                self.groups.select(*_GROUP_KEYS, "total", "vocabulary", "bands"),
                _GROUP_KEYS,
            )
            .withColumn("band", F.pmod(F.xxhash64("source"), "bands"))
            .withColumn("partner", F.explode(_index_range("bands")))
            .withColumns(
                {"low": F.least(band, other_band), "high": F.greatest(band, other_band)}
            )
            .drop("partner", "bands")
        )
        smoothing = self.smoothing
        symmetric_pairs = "inline(array(struct(source, other), struct(other AS source, source AS other)))"
        return (
            tiles.groupBy("lang", "shard", "low", "high")
            .applyInArrow(
                lambda tile: _compare_trees(tile, smoothing),
                from_arrow_schema(_PARTIAL_DISTANCE_SCHEMA),
            )
            .groupBy(*_GROUP_KEYS, "other")
            .agg(F.sum("distance").alias("distance"))
            .selectExpr("lang", symmetric_pairs, "distance")
        )

    def distinctive_terms(self, top_n: int) -> DataFrame:
        """Return each group's `top_n` terms by `excess` relative frequency over the language's, with a 1-based `place`.

        Only terms that occur in the group and have a positive excess qualify. Ties are broken by term, ascending.
        """
        excess = self._share("count", "total") - self._share("lang_count", "lang_total")
        excess_df = self.counts.join(self.groups, _GROUP_KEYS).select(
            *_GROUP_KEYS, "term", excess.alias("excess")
        )
        return top_n_per_group(
            excess_df.where("excess > 0"),
            _GROUP_KEYS,
            [F.desc("excess"), "term"],
            top_n,
        )

    def _share(self, count: str, total: str) -> Column:
        # Use a decimal: scaling a common word's count by a billion overflows a long in a large corpus.
        scaled = (
            f"CAST({count} + {self.smoothing} AS DECIMAL(20)) * {FIXED_POINT_SCALE}"
        )
        return F.expr(f"1 + {scaled} div ({total} + {self.smoothing} * vocabulary)")


def profile_sources(
    documents: DataFrame, min_documents: int = 30, smoothing: int = 5
) -> TermProfiles:
    """Count the terms in `text` per `lang` and `source`, treating nulls in all three columns as empty strings.

    Every row is a document, so duplicate rows each count and no id is needed. Texts are not truncated, and other
    columns are ignored. A group with no vocabulary terms still gets a profile; empty input produces no profiles.
    """
    if smoothing < 1:
        raise ValueError(
            "without smoothing, a source that holds no kept term would have no shares"
        )
    term_counts = materialize(_count_terms(documents), "term-counts")
    vocabulary = materialize(
        term_counts.where("term IS NOT NULL")
        .groupBy("lang", "term")
        .agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents)
        .drop("documents"),
        "vocabulary",
    )
    num_shards = F.ceil(F.count("*") / SHARD_TERMS).alias("shards")
    lang_stats = vocabulary.groupBy("lang").agg(
        F.count("*").alias("vocabulary"),
        F.sum("lang_count").alias("lang_total"),
        num_shards,
    )
    lang_stats = lookup(lang_stats, "languages", F.octet_length("lang"))

    # Order terms by frequency so the many rare terms are adjacent and form identical, shareable subtrees.
    frequency_window = Window.partitionBy("lang", "shard").orderBy(
        F.desc("lang_count"), "term"
    )
    term_ids = (
        vocabulary.join(lang_stats, "lang")
        .withColumn("shard", F.pmod(F.xxhash64("term"), "shards"))
        .select(
            "lang",
            "term",
            "lang_count",
            "shard",
            (F.row_number().over(frequency_window) - 1).alias("position"),
        )
    )
    term_ids = lookup(
        term_ids, "term-ids", F.octet_length("term") + F.octet_length("lang")
    )
    counts = materialize(
        term_counts.drop("documents").join(term_ids, ["lang", "term"]), "kept-counts"
    )

    totals = (
        counts.unionByName(term_counts.where("term IS NULL"), allowMissingColumns=True)
        .groupBy(*_GROUP_KEYS)
        .agg(F.sum("count").alias("total"))
    )
    band_counts = totals.groupBy("lang").agg(
        F.ceil(F.count("*") / BAND_SOURCES).alias("bands")
    )
    groups = (
        totals.join(band_counts, "lang")
        .join(lang_stats, "lang", "left")
        .fillna({"vocabulary": 0, "shards": 1})
    )
    return TermProfiles(
        lookup(groups, "groups", F.octet_length(F.concat(*_GROUP_KEYS))),
        counts,
        smoothing,
    )


def _count_terms(documents: DataFrame) -> DataFrame:
    """Count occurrences (`count`) and `documents` per group and term. Every group also gets a null term with count 0."""
    df = documents.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    partial_counts = df.mapInArrow(
        _count_partition_terms,
        "lang string, source string, term string, count long, documents long",
    )
    return partial_counts.groupBy(*_GROUP_KEYS, "term").agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        groups = pa.Table.from_batches(partial_counts).group_by(
            [*_GROUP_KEYS, "term"], use_threads=False
        )
        sums = groups.aggregate([("count", "sum"), ("documents", "sum")])
        return sums.rename_columns(partial_counts[0].schema.names).to_batches(1 << 16)

    buffer = []
    for chunk in split_batches(batches):
        buffer.append(_count_chunk_terms(chunk))
        if sum(map(len, buffer)) >= _PARTIAL_ROWS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _count_chunk_terms(chunk: pa.RecordBatch) -> pa.RecordBatch:
    # The leading space gives every text an empty term, which becomes its group's null term.
    normalized = [
        b" " + text.translate(_TERM_BYTES)
        for text in chunk["text"].cast(pa.large_binary()).to_pylist()
    ]
    tokens = pc.ascii_split_whitespace(
        pa.array(normalized, pa.binary()).view(pa.string())
    )
    terms = tokens.flatten().dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).to_numpy()
    num_terms = len(terms.dictionary)
    doc_term_keys, counts = np.unique(
        doc_indices * num_terms + terms.indices.to_numpy(), return_counts=True
    )

    first_rows = {}
    groups = zip(*(chunk[name].to_pylist() for name in _GROUP_KEYS))
    group_ids = np.array(
        [first_rows.setdefault(group, row_idx) for row_idx, group in enumerate(groups)]
    )
    group_term_keys, inverse = np.unique(
        group_ids[doc_term_keys // num_terms] * num_terms + doc_term_keys % num_terms,
        return_inverse=True,
    )
    term = terms.dictionary.take(group_term_keys % num_terms)
    is_term = pc.not_equal(term, "")
    columns = {
        name: chunk[name].take(group_term_keys // num_terms) for name in _GROUP_KEYS
    } | {"term": pc.if_else(is_term, term, None)}
    total = pc.if_else(is_term, np.bincount(inverse, counts).astype(np.int64), 0)
    return pa.record_batch(
        columns | {"count": total, "documents": np.bincount(inverse)}
    )


def _index_range(limit_col: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(limit_col) - 1)


def _compare_trees(tile: pa.Table, smoothing: int) -> pa.Table:
    """Compute one shard's partial distances for source pairs across two bands, or within a single band.

    Every term absent from both sources contributes the same difference. Shard 0 adds that baseline for the whole
    vocabulary, and every shard adds its terms' deltas from the baseline, so unused positions contribute nothing.
    """
    first_row = tile.slice(0, 1).to_pylist()[0]
    sources = tile.filter(pc.is_null(tile["position"]))
    term_counts = tile.drop_null()
    source_indices = pc.index_in(
        term_counts["source"], sources["source"].combine_chunks()
    )
    forest = CountForest(
        len(sources),
        *(
            column.to_numpy()
            for column in (
                source_indices,
                term_counts["position"],
                term_counts["count"],
            )
        ),
    )

    smoothed = (forest.leaves.astype(object) + smoothing) * FIXED_POINT_SCALE
    totals = (
        total + smoothing * max(first_row["vocabulary"], 1)
        for total in sources["total"].to_pylist()
    )
    frequencies = [
        np.minimum(smoothed // total, FIXED_POINT_SCALE).astype(np.int64)
        for total in totals
    ]

    names = sources["source"].to_pylist()
    bands = sources["band"].to_pylist()
    rows = []
    for i, j in combinations(sorted(range(len(names)), key=names.__getitem__), 2):
        if {bands[i], bands[j]} == {first_row["low"], first_row["high"]}:
            p, q = frequencies[i], frequencies[j]
            absent_term_diff = abs(int(p[0] - q[0]))
            delta = forest.total(
                i,
                j,
                lambda leaves_a, leaves_b: np.abs(p[leaves_a] - q[leaves_b])
                - absent_term_diff,
            )
            baseline = (
                absent_term_diff * first_row["vocabulary"]
                if first_row["shard"] == 0
                else 0
            )
            rows.append((first_row["lang"], names[i], names[j], delta + baseline))
    return pa.Table.from_struct_array(
        pa.array(rows, pa.struct(_PARTIAL_DISTANCE_SCHEMA))
    )
