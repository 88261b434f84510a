import random
import re

import pyarrow.parquet as pq

from fiscalake.llm import corpus
from fiscalake.llm.license_texts import KEY_PHRASES, NAMES, NOTICES
from fiscalake.llm.licenses import find_licenses, known_licenses
from fiscalake.llm.queries import license_scan
from tests.helpers import to_multiset, create_df
from tests.llm.texts import (
    ascii_lower,
    documents,
    replace_words,
    capture_query_plans,
    prose,
    to_ngrams,
)


def reference_key_phrase_stats(doc_id: int, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    phrases = [(label, phrase.split()) for label, phrase in KEY_PHRASES]
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in phrases
        if words[i : i + len(phrase)] == phrase
    ]
    first, last = (matches[0][0], matches[-1][0]) if matches else (None, None)
    return (
        doc_id,
        len(words),
        len(matches),
        first,
        last,
        ",".join(sorted({label for _, label in matches})),
    )


def test_key_phrase_scan_matches_brute_force_without_python_udfs(
    spark, data_dir, monkeypatch
):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    results, plans = capture_query_plans(
        monkeypatch, lambda: license_scan(spark, data_dir)
    )
    results = {row.doc_id: row for row in results.collect()}
    for row in rows:
        assert results[row["doc_id"]][:6] == reference_key_phrase_stats(
            row["doc_id"], row["text"]
        )
        assert ("apache" in results[row["doc_id"]].labels) == (
            "the apache license" in row["text"].lower()
        )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_handles_edge_case_rows(spark, tmp_path):
    texts = [
        None,
        "",
        "cc",
        "CC_BY cc\0by cc cc by-nc",
        "all rights reservedé",
        "all\xa0rights reserved",
    ]
    texts += [
        f"{prose(80_000, 1)} GNU General\nPublic License; ALL RIGHTS RESERVED",
        "all rİghts reserved",
    ]
    texts += ["cc by " * 9_000]
    documents(spark, *texts, also=((3, texts[3]), (None, "cc by"))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = license_scan(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row[:6] for row in results] == [
        reference_key_phrase_stats(*row) for row in enumerate(texts)
    ]
    assert [row[6:] for row in results[2:4]] == [("", 0.0), ("cc-by,cc-by-nc", 1.0)]


def test_merges_neighbouring_diagonals_and_verifies_spans(spark, monkeypatch):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", 0)
    notice = prose(42, "notice")
    words = notice.split()
    shifted = " ".join([*words[:14], "new", *words[14:27], *words[29:]])
    fragmented = f"{' '.join(words[:21])} {prose(30, 1)} {' '.join(words[21:])}"
    texts = [
        f"a b {shifted} c",
        fragmented,
        replace_words(notice, *range(0, 42, 5)),
        f"{notice} {notice}",
        "la " * 40,
    ]
    templates = [
        ("own", notice),
        ("own", notice),
        ("none", None),
        ("none", "..."),
        ("song", "la " * 3 + prose(9, 2)),
    ]
    matches_df = find_licenses(
        documents(spark, *texts),
        create_df(spark, "label string, template string", *templates),
    )
    assert to_multiset(matches_df.drop("template")) == to_multiset(
        [(0, "own", 2, 42, 34 / 40), (3, "own", 0, 41, 1), (3, "own", 42, 83, 1)]
    )


def test_label_requires_matching_license_name_and_version(spark, tmp_path):
    # The Acme Private Agreement is fictional.
    cases = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Licensed under the Apache License, Version 1.1": "apache-1.1",
        "This Source Code Form is subject to the terms of the Acme Private Agreement": "",
        NOTICES[0][2].replace("the Apache License", "the Acme License"): "",
        NOTICES[1][2].replace("are permitted", "are not permitted"): "",
        NOTICES[2][2].replace(
            "the copyright holder", "Acme and Sons Limited"
        ): "bsd-3-clause",
    }
    builtin_cases = [(text, label) for label, *_, text in (*NAMES, *NOTICES)]
    documents(spark, *cases, *dict(builtin_cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = license_scan(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.labels for row in results[: len(cases)]] == list(cases.values())
    for row, (_, label) in zip(results[len(cases) :], builtin_cases, strict=True):
        assert set(row.labels.split(",")) == {label, row.base_labels or label}


def reference_matching_spans(
    words: list[str], template_words: list[str]
) -> list[tuple]:
    trigrams, bands = to_ngrams(template_words, 3), []
    votes = [
        (pos - template_pos, pos)
        for pos, gram in enumerate(to_ngrams(words, 3))
        for template_pos, template_gram in enumerate(trigrams)
        if template_gram == gram
    ]
    for diagonal, pos in sorted(votes):
        if not bands or diagonal - bands[-1][-1][0] > int(0.2 * len(trigrams)):
            bands.append([])
        bands[-1].append((diagonal, pos))
    candidates = [
        [pos for _, pos in band]
        for band in bands
        if len(band) / len(set(trigrams)) >= 0.6
    ]
    spans = [
        (
            min(positions),
            max(positions) + 2,
            set(to_ngrams(words[min(positions) : max(positions) + 3], 3))
            & set(trigrams),
        )
        for positions in candidates
    ]
    return [
        (first, last, score)
        for first, last, matched in spans
        if (score := len(matched) / len(set(trigrams))) >= 0.6
    ]


def test_spans_match_reference_diagonal_voting(spark):
    rng = random.Random(1)
    templates = {f"t{i}": rng.choices("abcdef", k=rng.randint(3, 40)) for i in range(8)}

    def add_noise(words: list[str]) -> list[str]:
        return [
            token
            for word in words
            for token in rng.choices([[word], [], [word, "x"], ["y"]], [40, 1, 1, 1])[0]
        ]

    texts = [
        [
            w
            for words in rng.choices(list(templates.values()), k=3)
            for w in add_noise(words)
        ]
        for _ in range(60)
    ]
    templates_df = create_df(
        spark,
        "label string, template string",
        *((label, " ".join(t)) for label, t in templates.items()),
    )
    expected = [
        (doc_id, label, *span)
        for doc_id, words in enumerate(texts)
        for label, template_words in templates.items()
        for span in reference_matching_spans(words, template_words)
    ]
    matches_df = find_licenses(documents(spark, *map(" ".join, texts)), templates_df)
    assert len(expected) > 100 and to_multiset(
        matches_df.drop("template")
    ) == to_multiset(expected)


def test_empty_documents_or_templates_return_no_matches(spark):
    assert find_licenses(documents(spark), known_licenses(spark)).collect() == []
    assert (
        find_licenses(
            documents(spark, "cc by"), known_licenses(spark).limit(0)
        ).collect()
        == []
    )
