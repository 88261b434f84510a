"""Exact near-duplicate clustering using a prefix-filtered Jaccard similarity join on word n-grams.

When all sets use the same global order, rarest n-gram first, two similar sets must share an n-gram in
their short prefixes. Candidate pairs are pruned by length, positional and suffix filters, then verified.
See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (WWW 2008).

A naive self-join on prefixes is quadratic in the cluster size. To avoid that, exact duplicates are
excluded from the join, and each remaining document is first compared with one representative candidate.
Tokens that are still skewed get further single-candidate passes. The full join then only pairs
documents that are still in different clusters, since no other pair can change the result.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalake.llm.corpus import filter_by_doc_ids, lookup, prepare_texts
from fiscalake.llm.ngram_counts import NgramCounts, count_ngrams, ngram_sets
from fiscalake.llm.words import Ragged, split_batches
from fiscalake.operators.fanout import spread_join
from fiscalake.operators.graph import connected_components
from fiscalake.operators.totals import group_for_lookup, union_by_name
from fiscalake.scratch import materialize, materialize_with_metrics

# Maximum recursion depth of the suffix filter.
_SUFFIX_DEPTH = 2

# A token is skewed if the full join would generate more than this many pairs per document containing it.
_SKEW_PAIR_THRESHOLD = 32

# Number of most skewed tokens whose pairs are distributed across multiple tasks.
_SPREAD_TOKENS = 500


def near_duplicate_groups(
    documents: DataFrame, n: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Return each document's `n_shingles` and `component_id`, the minimum id in its connected component.

    A document is represented by its distinct n-grams; one with fewer than `n` words forms a single n-gram.
    Two documents are connected if their Jaccard similarity is at least `threshold`, using exact arithmetic.
    A document without words has an empty set and no edges. N-grams are compared by hash.
    Null texts, null or duplicate ids and extra columns are handled as in `prepare_texts`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = prepare_texts(documents)
    summaries, metrics = materialize_with_metrics(
        _summarise_shingle_sets(texts, n), "set-digests", total=F.sum("size")
    )
    canonical_docs = group_for_lookup(
        summaries.where("size > 0"),
        ["digest", "size"],
        F.min("doc_id").alias("original"),
    )
    counts = count_ngrams(texts, n, metrics["total"] or 0)

    # A document cannot match any other if all n-grams in its prefix are unique to it.
    joinable_docs = (
        canonical_docs.withColumnRenamed("original", "doc_id")
        .join(counts.unshared, "doc_id", "left")
        .where(F.coalesce("n_unshared", F.lit(0)) < _prefix_length(min_similarity))
    )
    clusters = _cluster_similar_sets(
        materialize(
            _build_sorted_token_sets(
                filter_by_doc_ids(texts, joinable_docs), counts, n
            ),
            "sets",
        ),
        min_similarity,
    )
    clustered_docs = canonical_docs.join(
        clusters.toDF("original", "group"), "original", "left"
    )
    return summaries.join(clustered_docs, ["digest", "size"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(group, original, doc_id) AS component_id",
    )


def _summarise_shingle_sets(texts: DataFrame, n: int) -> DataFrame:
    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = ngram_sets(chunk["text"], n)
            digests = [
                hashlib.sha256(shingles).digest()[:16]
                for shingles in shingle_sets.rows()
            ]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": shingle_sets.sizes,
                    "digest": digests,
                }
            )

    return texts.mapInArrow(summarise_batches, "doc_id long, size long, digest binary")


def _build_sorted_token_sets(
    texts: DataFrame, counts: NgramCounts, n: int
) -> DataFrame:
    """Return each document's set `size` and its shared n-grams as sorted `tokens`.

    Unshared n-grams are omitted but would sort first. A token packs the n-gram's log-scaled frequency
    into its high bits and its hash into the rest.
    """

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            shingle_sets = ngram_sets(chunk["text"], n)
            doc_ids, sizes = (
                np.repeat(column, shingle_sets.sizes)
                for column in (chunk["doc_id"].to_numpy(), shingle_sets.sizes)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "size": sizes,
                    "ngram": shingle_sets.values.view(np.int64),
                }
            )

    token = F.shiftleft(F.floor(8 * F.log2("frequency")), 54).bitwiseOR(
        F.shiftrightunsigned("ngram", 10)
    )
    return (
        texts.mapInArrow(explode_ngrams, "doc_id long, size long, ngram long")
        .join(counts.shared, counts.key_of(F.col("ngram")) == F.col("key"))
        .groupBy("doc_id", "size")
        .agg(F.sort_array(F.collect_list(token)).alias("tokens"))
    )


def _prefix_length(threshold: Fraction) -> Column:
    return F.expr(
        f"size * {threshold.denominator - threshold.numerator} DIV {threshold.denominator} + 1"
    )


def _meets_threshold(overlap, size, other_size, threshold: Fraction):
    """Check whether sets with these sizes and overlap meet the Jaccard threshold. Accepts scalars or Columns."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= (size + other_size) * threshold.numerator
    )


def _passes_candidate_filters(
    posting: Column, other: Column, threshold: Fraction
) -> Column:
    """Apply the length and positional filters. A similar pair always passes at its first shared token."""
    passes_length_filter = _meets_threshold(
        F.least(posting["size"], other["size"]),
        posting["size"],
        other["size"],
        threshold,
    )
    return passes_length_filter & _meets_threshold(
        F.least(posting["left"], other["left"]),
        posting["size"],
        other["size"],
        threshold,
    )


def _cluster_similar_sets(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `doc_id` in `token_sets` with the minimum id of its cluster as `root`."""
    prefixes = materialize(_extract_prefixes(token_sets, threshold), "prefixes")
    verified_dfs = []

    def merge_clusters(roots: DataFrame, pairs: DataFrame) -> DataFrame:
        """Verify the `pairs` not yet checked and merge the clusters connected by similar pairs."""
        pairs = pairs.withColumn("pair", F.sort_array(F.array("doc_id", "partner")))
        unverified_pairs = (
            pairs.join(
                union_by_name(verified_dfs).where("NOT similar"), "pair", "left_anti"
            )
            if verified_dfs
            else pairs
        )
        verified_dfs.append(
            materialize(_verify_pairs(unverified_pairs, token_sets, threshold), "pairs")
        )
        components = connected_components(
            verified_dfs[-1].where("similar"), [], "root", "other_root"
        ).toDF("root", "least")
        updated_roots = roots.join(components, "root", "left").selectExpr(
            "doc_id", "coalesce(least, root) AS root"
        )
        return lookup(updated_roots, "roots")

    singletons = prefixes.withColumn("root", F.col("doc_id"))
    roots = merge_clusters(
        singletons.select("doc_id", "root"),
        _select_single_candidates(_build_postings(singletons), threshold),
    )
    postings = _build_postings(prefixes.join(roots, "doc_id"))
    prev_skewed_pair_count = float("inf")
    while True:
        active_postings, skewed_pair_count = _find_cross_group_postings(
            postings, threshold
        )
        if skewed_pair_count:
            active_postings, skewed_pair_count = _find_cross_group_postings(
                active_postings, threshold
            )
        # Repeat single-candidate passes while each one removes over 25% of the full join's skewed pairs.
        if not 0 < skewed_pair_count < 0.75 * prev_skewed_pair_count:
            return merge_clusters(
                roots,
                _generate_candidate_pairs(
                    active_postings, threshold, spread=skewed_pair_count > 0
                ),
            )
        skewed_postings = active_postings.where("crowded").withColumn(
            "oddness", F.xxhash64("doc_id", F.lit(len(verified_dfs)))
        )
        roots = merge_clusters(
            roots, _select_single_candidates(skewed_postings, threshold)
        )
        postings = active_postings.drop("root").join(roots, "doc_id")
        prev_skewed_pair_count = skewed_pair_count


def _extract_prefixes(token_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Extract the shared tokens in each set's prefix. `oddness` is lower for sets with more frequent n-grams."""
    shared_prefix_length = F.greatest(
        _prefix_length(threshold) - F.col("size") + F.size("tokens"), F.lit(0)
    )
    log_frequency_sum = F.aggregate(
        "tokens",
        F.lit(0).cast("long"),
        lambda acc, token: acc + F.shiftright(token, 54),
    )
    return token_sets.select(
        "doc_id",
        "size",
        (-log_frequency_sum / F.col("size")).alias("oddness"),
        F.size("tokens").alias("n_shared"),
        F.slice("tokens", 1, shared_prefix_length.cast("int")).alias("prefix"),
    )


def _build_postings(prefixes: DataFrame) -> DataFrame:
    """Explode prefixes to one row per token. `left` counts the set's remaining tokens, including this one."""
    return prefixes.select(
        "*", F.posexplode("prefix").alias("place", "token")
    ).selectExpr(
        "token", "oddness", "doc_id", "root", "size", "bigint(n_shared - place) AS left"
    )


def _select_single_candidates(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Select at most one cross-cluster `partner` per document: the lowest-`oddness` pivot of its prefix tokens."""
    posting = F.struct("oddness", "doc_id", "root", "size", "left")
    pivot = F.col("pivot")
    pivots = group_for_lookup(
        postings,
        ["token"],
        F.min(posting).alias("pivot"),
        F.count("*").alias("holders"),
    )
    return (
        postings.join(pivots.where("holders > 1"), "token")
        .where(
            (F.col("root") != pivot.root)
            & _passes_candidate_filters(posting, pivot, threshold)
        )
        .groupBy("doc_id", "root")
        .agg(
            F.min(
                F.struct("pivot.oddness", "pivot.doc_id", "pivot.root", "token")
            ).alias("best")
        )
        .selectExpr(
            "doc_id",
            "best.doc_id AS partner",
            "root",
            "best.root AS other_root",
            "best.token",
        )
    )


def _find_cross_group_postings(
    postings: DataFrame, threshold: Fraction
) -> tuple[DataFrame, float]:
    """Return the postings that could connect two clusters, and the estimated pair count of skewed (`crowded`) tokens.

    `outside` flags postings that are not in their token's largest cluster. `early` flags those whose token
    occurs early enough for the set to be the smaller one of a similar pair. Postings that cannot match even
    the smallest early set are dropped but still counted, so a second pass clears most of the apparent skew.
    """
    is_early = _meets_threshold(F.col("left"), F.col("size"), F.col("size"), threshold)
    postings = postings.select(
        "token", "doc_id", "root", "size", "left", is_early.alias("early")
    )
    cluster_aggs = map(
        F.expr,
        [
            "sum(1D) AS n",
            "count_if(early) AS n_early",
            "min(IF(early, size, NULL)) AS smallest",
        ],
    )
    cluster_stats = postings.groupBy("token", "root").agg(*cluster_aggs)
    token_aggs = map(
        F.expr,
        [
            "sum(n) AS n",
            "sum(n_early) AS n_early",
            "max(struct(n, n_early, root)) AS largest",
        ],
    )
    token_stats = group_for_lookup(
        cluster_stats, ["token"], *token_aggs, F.min("smallest").alias("smallest")
    ).selectExpr(
        "token",
        "smallest",
        "largest.root AS largest",
        "(n * n_early - largest.n * largest.n_early) / n AS pairs",
    )
    active_postings = (
        postings.join(token_stats.where("pairs > 0"), "token")
        .where(
            _meets_threshold(F.col("left"), F.col("size"), F.col("smallest"), threshold)
        )
        .withColumns(
            {
                "outside": F.col("root") != F.col("largest"),
                "crowded": F.col("pairs") > _SKEW_PAIR_THRESHOLD,
            }
        )
    )
    active_postings, metrics = materialize_with_metrics(
        active_postings, "holders", crowds=F.expr("sum(IF(crowded, pairs, 0))")
    )
    return active_postings, metrics["crowds"] or 0


def _generate_candidate_pairs(
    postings: DataFrame, threshold: Fraction, spread: bool
) -> DataFrame:
    """Generate the distinct pairs with different `root`s that share a prefix token and pass the filters.

    Early postings outside a token's largest cluster are joined to all of its postings; those inside are
    joined only to the ones outside. This avoids a self-join of that cluster, which may be much of the corpus.
    """
    posting = F.struct("size", "doc_id", "root", "left")
    smaller_sets = postings.where("early").select(
        "token", F.col("outside").alias("meets_all"), posting.alias("one")
    )
    larger_sets = union_by_name(
        df.select(
            "token", F.lit(matches_all).alias("meets_all"), posting.alias("other")
        )
        for matches_all, df in ((True, postings), (False, postings.where("outside")))
    )
    skewed_tokens = (
        postings.where("crowded")
        .groupBy("token")
        .agg(F.sqrt(F.sum("pairs")).alias("side"))
    )
    hot_keys = (
        skewed_tokens.orderBy(F.desc("side")).take(_SPREAD_TOKENS) if spread else []
    )
    smaller = F.col("one")
    larger = F.col("other")
    hot_key_sizes = {
        token: (rows_per_side, rows_per_side) for token, rows_per_side in hot_keys
    }
    return (
        spread_join(
            smaller_sets,
            larger_sets,
            ["token", "meets_all"],
            F.col("token"),
            hot_key_sizes,
        )
        .where(
            (smaller < larger)
            & (smaller.root != larger.root)
            & _passes_candidate_filters(smaller, larger, threshold)
        )
        .groupBy(
            "one.doc_id",
            larger.doc_id.alias("partner"),
            "one.root",
            larger.root.alias("other_root"),
        )
        .agg(F.min("token").alias("token"))
    )


def _verify_pairs(
    pairs: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify each (`doc_id`, `partner`) pair, replacing the `token` it was joined on with a `similar` flag."""
    passthrough_columns = [name for name in pairs.columns if name != "token"]

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            array_columns = (
                Ragged.from_arrow(batch[name]).rows()
                for name in ("tokens", "other_tokens")
            )
            scalar_columns = (
                batch[name].to_pylist() for name in ("size", "other_size", "token")
            )
            is_similar = [
                _is_similar(*pair, threshold)
                for pair in zip(*array_columns, *scalar_columns)
            ]
            yield batch.select(passthrough_columns).append_column(
                "similar", pa.array(is_similar, pa.bool_())
            )

    # Shuffle only the token sets referenced by a candidate pair.
    pairs = lookup(pairs, "candidates")
    partner_sets = token_sets.toDF("partner", "other_size", "other_tokens").join(
        pairs, "partner", "left_semi"
    )
    pairs_with_tokens = token_sets.join(pairs, "doc_id").join(partner_sets, "partner")
    return pairs_with_tokens.mapInArrow(
        verify_batches,
        pairs.select(
            *passthrough_columns, F.lit(None).cast("boolean").alias("similar")
        ).schema,
    )


def _is_similar(
    left: np.ndarray,
    right: np.ndarray,
    left_size: int,
    right_size: int,
    join_token: int,
    threshold: Fraction,
) -> bool:
    left_split = left.searchsorted(join_token, "right")
    right_split = right.searchsorted(join_token, "right")
    prefix_overlap = _intersection_size(left[:left_split], right[:right_split])
    left_suffix = left[left_split:]
    right_suffix = right[right_split:]
    if not _meets_threshold(
        prefix_overlap + overlap_upper_bound(left_suffix, right_suffix, _SUFFIX_DEPTH),
        left_size,
        right_size,
        threshold,
    ):
        return False
    return _meets_threshold(
        prefix_overlap + _intersection_size(left_suffix, right_suffix),
        left_size,
        right_size,
        threshold,
    )


def overlap_upper_bound(left: np.ndarray, right: np.ndarray, depth: int) -> int:
    """Return an upper bound on the overlap of two sorted sets by splitting both at a pivot (the suffix filter)."""
    if not depth or not len(left) or not len(right):
        return min(len(left), len(right))
    mid = len(left) // 2
    pivot_start, pivot_end = (
        int(right.searchsorted(left[mid], side)) for side in ("left", "right")
    )
    head_bound = overlap_upper_bound(left[:mid], right[:pivot_start], depth - 1)
    return (
        head_bound
        + pivot_end
        - pivot_start
        + overlap_upper_bound(left[mid + 1 :], right[pivot_end:], depth - 1)
    )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return len(np.intersect1d(left, right, assume_unique=True))
