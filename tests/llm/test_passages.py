import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fiscalake.llm import corpus, open_passages, passages
from fiscalake.llm.compact_windows import compact_windows, find_overlapping_ranges
from fiscalake.llm.passage_rule import PassageRule, compare_stretches
from fiscalake.llm.passages import cut_spans, find_repeated_passages
from fiscalake.llm.queries import repeated_passages
from fiscalake.llm.words import Ragged, sizes_to_offsets, mix_hash64, split_words
from tests.llm.texts import documents, replace_words, prose, to_ngrams, words_of


def remove_repeated_passages(
    spark, *texts, also=(), rule=PassageRule()
) -> list[str | None]:
    docs_df = documents(spark, *texts, also=also)
    return [
        row.text
        for row in cut_spans(docs_df, find_repeated_passages(docs_df, rule))
        .sort("document.doc_id")
        .collect()
    ]


def find_shared_ngrams(texts, n: int) -> set[tuple]:
    """Return the word n-grams that appear in more than one text."""
    doc_freqs = Counter(
        ngram for text in texts for ngram in set(to_ngrams(words_of(text), n))
    )
    return {ngram for ngram, count in doc_freqs.items() if count > 1}


@given(
    st.lists(st.lists(st.integers(0, 9), max_size=30), max_size=4), st.integers(1, 7)
)
def test_each_passage_maps_to_one_window_with_its_min_hash(texts, length):
    tokens = Ragged(
        np.array(sum(texts, []), np.uint64),
        sizes_to_offsets(np.array([len(text) for text in texts])),
    )
    hashes = mix_hash64(tokens.values, 3).astype(np.uint32)
    starts = [
        pos
        for begin, end in zip(tokens.bounds, tokens.bounds[1:])
        for pos in range(begin, end - length + 1)
    ]
    windows = zip(*compact_windows(tokens, length, 3))
    actual = [
        (pos, hashes[centre])
        for centre, first, last in windows
        for pos in range(first, last + 1)
    ]
    assert actual == [(pos, hashes[pos : pos + length].min()) for pos in starts]


def test_single_repeated_word_produces_one_window():
    windows = compact_windows(
        Ragged(np.ones(1_000, np.uint64), np.array([0, 1_000])), 46, 0
    )
    assert list(zip(*windows)) == [(0, 0, 954)]


@given(
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 6)), max_size=12),
    st.integers(1, 3),
)
def test_interval_join_covers_passages_meeting_overlap_threshold(
    interval_specs, min_overlaps
):
    intervals = [
        (first, first + width, first + width + 3) for first, width in interval_specs
    ]
    starts = [
        pos
        for pos in range(50)
        if sum(first <= pos <= last for first, last, _ in intervals) >= min_overlaps
    ]
    actual = [
        pos
        for begin, end in find_overlapping_ranges(intervals, min_overlaps)
        for pos in range(begin, end)
    ]
    assert actual == sorted({pos + offset for pos in starts for offset in range(3)})


def test_deduplicates_passages_and_preserves_clean_documents(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    deduped = dict(
        repeated_passages(spark, data_dir).select("doc_id", "text").collect()
    )
    assert find_shared_ngrams(table["text"], 50) and not find_shared_ngrams(
        deduped.values(), 50
    )
    seen_shingles = set()
    for doc_id, text in zip(table["doc_id"], table["text"]):
        shingles = to_ngrams(words_of(text), 5)
        if sum(shingle in seen_shingles for shingle in shingles) < 40:
            assert deduped[doc_id] == text
        seen_shingles.update(shingles)


def test_removes_only_later_occurrences_of_long_passages(spark):
    passage = prose(50, "passage")
    short_passage = prose(49, "short")
    texts = [
        f"{prose(70, 0)} {passage} {prose(9, 1)} {short_passage} {prose(9, 2)} {passage}",
        f"añejo {short_passage}\n{prose(30, 3)}",
        f"ñandú\t{passage.replace('a', 'A').replace(' ', '  ')}\nfin {prose(60, 4)} {passage} más",
        passage,
    ]
    assert remove_repeated_passages(spark, *texts) == [
        texts[0],
        texts[1],
        f"ñandú\t\nfin {prose(60, 4)}  más",
        "",
    ]


def test_removes_near_duplicates_and_keeps_loosely_similar_passages(spark):
    originals = [prose(80, seed) for seed in range(40)]
    templates = [
        f"{prose(20, seed + 100)} {{}} {prose(20, seed + 200)}" for seed in range(40)
    ]
    near_duplicates = [
        template.format(replace_words(text, 40))
        for template, text in zip(templates, originals)
    ]
    loosely_similar = [
        replace_words(text, *range(5, 80, 12), tag="y") for text in originals
    ]
    deduped = remove_repeated_passages(
        spark, *originals, *near_duplicates, *loosely_similar
    )
    assert deduped[:40] == originals and deduped[80:] == loosely_similar
    assert (
        sum(
            text == template.format("")
            for template, text in zip(templates, deduped[40:80])
        )
        >= 36
    )


def test_detects_duplicate_passage_composed_of_common_lines(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    lines = [prose(12, seed) for seed in range(60)]
    pairs = [" ".join(pair) for pair in zip(lines, lines[1:])]
    composites = [" ".join(lines[i : i + 5]) for i in range(0, 60, 5)]
    assert remove_repeated_passages(spark, *pairs, *composites, *composites) == [
        *pairs,
        *composites,
        *[""] * 12,
    ]


def find_texts_with_near_duplicate_passages(texts) -> set[int]:
    """Return the indices of texts containing a near-duplicate of a passage from an earlier text.

    The near-duplicate's first and last shingles must both appear in the earlier passage.
    """
    passages_by_doc = [to_ngrams(to_ngrams(words_of(text), 5), 46) for text in texts]
    seen_passages, matched_ids = [], set()
    for doc_id, doc_passages in enumerate(passages_by_doc):
        for shingles in doc_passages:
            candidates = (
                other
                for other in seen_passages
                if shingles[0] in other and shingles[-1] in other
            )
            if any(
                len(other.intersection(shingles)) >= 0.75 * len(other.union(shingles))
                for other in candidates
            ):
                matched_ids.add(doc_id)
        seen_passages += map(set, doc_passages)
    return matched_ids


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_near_duplicates_when_earlier_documents_share_lines(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    sources = [prose(50, seed) for seed in range(40)]
    lines = [
        " ".join(text.split()[start : start + 20])
        for text in sources[:20]
        for start in (0, 15, 30)
    ]
    padded = [
        f"{prose(16, f'before{i}')} {line} {prose(16, f'after{i}')}"
        for i, line in enumerate(lines * 3)
    ]
    variants = [replace_words(text, 10, 38, tag="y") for text in sources[20:]]
    texts = [
        *padded,
        *variants,
        *sources,
        *(replace_words(text, 24) for text in sources),
    ]
    expected_ids = find_texts_with_near_duplicate_passages(texts)
    deduped = remove_repeated_passages(spark, *texts)
    changed_ids = {
        doc_id for doc_id, text in enumerate(texts) if deduped[doc_id] != text
    }
    assert len(expected_ids) == 40 and changed_ids <= expected_ids
    assert len(changed_ids) >= 0.95 * len(expected_ids)
    assert {deduped[doc_id] for doc_id in changed_ids} == {""}


def test_matches_all_pairs_comparison_with_high_frequency_tokens(spark, monkeypatch):
    monkeypatch.setattr(open_passages, "FIRST_HOLDERS", 2)
    monkeypatch.setattr(open_passages, "CELL_ROWS", 8)
    rng = random.Random(2)
    lines = [prose(12, seed) for seed in range(6)]
    composites = [" ".join(rng.sample(lines, 6)) for _ in range(60)]
    texts = composites + [
        replace_words(prose(150, "base"), *rng.sample(range(0, 150, 9), 6))
        for _ in range(60)
    ]
    hashes = list(split_words(pa.array(texts)).hashes.rows())
    expected = []
    for doc_id, (text, doc_hashes) in enumerate(zip(texts, hashes)):
        match_counts = sum(
            (
                compare_stretches(doc_hashes, other, PassageRule())[0]
                for other in hashes[:doc_id]
            ),
            doc_hashes * 0,
        )
        expected.append(
            [word for word, count in zip(text.split(), match_counts) if not count]
        )
    assert [
        text.split()
        for text in remove_repeated_passages(
            spark, *texts, rule=PassageRule(hashes=8, agreeing=1)
        )
    ] == expected


def test_shared_lines_require_at_most_two_comparisons_per_document(spark, monkeypatch):
    comparison_count = spark.sparkContext.accumulator(0)
    for module in (passages, open_passages):
        monkeypatch.setattr(
            module,
            "compare_stretches",
            lambda *args: comparison_count.add(1) or compare_stretches(*args),
        )
    rng = random.Random(3)
    lines = [prose(12, seed) for seed in range(40)]
    for size in (200, 800):
        find_repeated_passages(
            documents(spark, *(" ".join(rng.sample(lines, 8)) for _ in range(size)))
        ).collect()
        assert 0 < comparison_count.value <= 2 * size
        comparison_count.value = 0


def test_compares_passage_at_every_occurrence_of_its_prefix():
    passage = mix_hash64(np.arange(50, dtype=np.uint64))
    source = np.concatenate([passage[:8], mix_hash64(passage), passage])
    near_duplicate = passage.copy()
    near_duplicate[24] = 0
    assert compare_stretches(near_duplicate, source, PassageRule())[0].all()


def test_removes_all_exact_duplicates_with_small_vocabulary(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    deduped = remove_repeated_passages(
        spark, *texts, rule=PassageRule(words=12, n=3, similarity=1.0)
    )
    assert find_shared_ngrams(texts, 12)
    assert not find_shared_ngrams(
        [text.replace("  ", f" cut{i} ") for i, text in enumerate(deduped)], 12
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(60_000, 1)
    passage = prose(60, 2)
    texts = [
        None,
        "",
        "short",
        "la " * 5_000,
        f"{long_text} {passage}",
        f"{prose(60_000, 3)} {passage}",
        "la " * 70,
        long_text,
    ]
    deduped = remove_repeated_passages(
        spark, *texts, also=((4, texts[4]), (2, "less"), (None, passage))
    )
    assert deduped == [*texts[:5], f"{prose(60_000, 3)} ", " ", ""]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(spark) == []


def test_rejects_unsatisfiable_rule():
    with pytest.raises(ValueError, match="out of range"):
        PassageRule(hashes=2, agreeing=3)
