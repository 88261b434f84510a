"""Tests comparing source divergence with reference implementations on synthetic texts and the documents table."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fiscalake.llm import divergence
from fiscalake.llm.count_trees import CountForest
from fiscalake.llm.divergence import TermProfiles, profile_sources
from fiscalake.llm.queries import source_divergence
from tests.helpers import assert_df_equal, to_multiset, run_duckdb, create_df, settings
from tests.llm.texts import ascii_lower, generate_words, with_clashing_columns

SCHEMA = "lang string, source string, text string"


def smoothed_term_shares(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
    total = sum(counts[term] + 5 for term in vocabulary)
    return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}


def reference_divergence_report(
    rows: list[tuple], min_documents: int, top_terms: int
) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_shares, source_shares = smoothed_term_shares(
            sum(sources.values(), Counter()), vocabulary
        ), {s: smoothed_term_shares(c, vocabulary) for s, c in sources.items()}
        for source, p in source_shares.items():
            pairs = [
                (-sum(abs(p[t] - q[t]) for t in vocabulary), other)
                for other, q in source_shares.items()
                if other != source
            ]
            terms = [
                (lang_shares[t] - p[t], t)
                for t in vocabulary
                if sources[source][t] and p[t] > lang_shares[t]
            ]
            for part, items in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                report += [
                    (lang, source, part, item, -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return report


def make_edge_case_corpus() -> list[tuple]:
    rng = random.Random(1)
    vocabulary = [
        *generate_words(150, 1),
        "Über",
        "über",
        "ÜBER",
        "日本語",
        "\U0001f600",
        "～",
    ]
    weights = [1 / rank for rank in range(len(vocabulary), 0, -1)]

    def generate_text() -> str:
        return "".join(
            word + rng.choice(" ,1_\n")
            for word in rng.choices(vocabulary, weights, k=40)
        )

    sources = ["hot"] * 4 + [None, "", *"abcdefg"]
    rows = [
        (rng.choice(["en", "en", "de", None]), rng.choice(sources), generate_text())
        for _ in range(150)
    ]
    duplicate_rows = [
        ("en", name, rows[0][2]) for name in ("twin", "twin too", "twin too", "twin")
    ]
    no_term_rows = [
        ("en", "null", None),
        ("en", "digits", "123"),
        ("xx", "a", "once"),
        ("xx", "b", ""),
        ("yy", "a", ""),
    ]
    return [
        *rows,
        *duplicate_rows,
        *no_term_rows,
        ("de", "long", "über " * 300_000 + vocabulary[-1]),
    ]


@pytest.mark.parametrize(
    "terms, sources, broadcast_bytes", [(1 << 14, 32, 1 << 25), (7, 3, -1)]
)
def test_report_is_independent_of_sharding(
    spark, tmp_path, monkeypatch, terms, sources, broadcast_bytes
):
    monkeypatch.setattr(divergence, "SHARD_TERMS", terms)
    monkeypatch.setattr(divergence, "BAND_SOURCES", sources)
    monkeypatch.setattr("fiscalake.llm.corpus.BROADCAST_BYTES", broadcast_bytes)
    rows = make_edge_case_corpus()
    with_clashing_columns(create_df(spark, SCHEMA, *rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        report_df = source_divergence(
            spark, str(tmp_path), min_documents=3, top_terms=10
        )
        assert to_multiset(report_df) == to_multiset(
            reference_divergence_report(rows, 3, 10)
        )


def test_query_matches_reference_sql(spark, data_dir):
    assert_df_equal(
        source_divergence(spark, data_dir),
        run_duckdb(data_dir, "FROM source_divergence"),
    )


def test_empty_input_returns_empty_report(spark):
    profiles = profile_sources(create_df(spark, SCHEMA))
    assert (
        profiles.source_distances().count()
        == profiles.distinctive_terms(5).count()
        == 0
    )


def test_large_term_counts_do_not_overflow(spark):
    counts = {
        "a": Counter(the=7 * 10**12, of=10**12 + 1),
        "b": Counter(the=10**12, of=2 * 10**12),
    }
    lang_counts = counts["a"] + counts["b"]
    vocabulary = ["the", "of"]
    groups_df = create_df(
        spark,
        "lang string, source string, total long, vocabulary long, lang_total long, shards long, bands long",
        *(
            ("en", source, source_counts.total(), 2, lang_counts.total(), 1, 1)
            for source, source_counts in counts.items()
        ),
    )
    term_counts_df = create_df(
        spark,
        "lang string, source string, term string, count long, lang_count long, shard long, position int",
        *(
            ("en", source, t, source_counts[t], lang_counts[t], 0, i)
            for source, source_counts in counts.items()
            for i, t in enumerate(vocabulary)
        ),
    )
    profiles, (p, q, lang_shares) = TermProfiles(groups_df, term_counts_df, 5), (
        smoothed_term_shares(c, vocabulary) for c in (*counts.values(), lang_counts)
    )
    assert {row.distance for row in profiles.source_distances().collect()} == {
        sum(abs(p[t] - q[t]) for t in vocabulary)
    }
    excess = {row.term: row.excess for row in profiles.distinctive_terms(5).collect()}
    assert excess == {
        "the": p["the"] - lang_shares["the"],
        "of": q["of"] - lang_shares["of"],
    }


def test_count_forest_deduplicates_subtrees_and_evaluates_each_pair_once():
    matrix = np.array(
        [[3, 0, 1, 1] * 256, [3, 0, 1, 1] * 256, [2, 2, 0, 1] * 256, [0] * 1024]
    )
    forest = CountForest(4, *matrix.nonzero(), matrix[matrix > 0])
    evaluated_pairs = []

    def compute_distance(left, right):
        evaluated_pairs.extend(
            zip(forest.leaves[left].tolist(), forest.leaves[right].tolist())
        )
        return np.abs(forest.leaves[left] - forest.leaves[right])

    assert forest.roots[0] == forest.roots[1] and forest.roots[3] == 0
    assert max(map(len, forest.levels)) <= 5
    assert forest.total(0, 2, compute_distance) == np.abs(matrix[0] - matrix[2]).sum()
    assert sorted(evaluated_pairs) == [(0, 2), (1, 0), (1, 1), (3, 2)]
