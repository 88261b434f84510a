"""Tests comparing periodic run detection with a brute-force reference on synthetic repetitive texts."""

import random
import re
from itertools import groupby, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fiscalake.llm.periodic_runs import collapse_periodic_runs, find_runs
from tests.llm.texts import documents, generate_words, prose


def reference_periodic_runs(words, min_length: int) -> list[tuple]:
    runs = []
    for period in range(1, len(words) // 2 + 1):
        for is_equal, positions in groupby(
            range(len(words) - period), lambda i: words[i] == words[i + period]
        ):
            start, *rest = positions
            segment = words[start : start + 1 + len(rest) + period]
            if is_equal and len(segment) >= max(min_length, 2 * period):
                if not any(
                    segment[shift:] == segment[:-shift] for shift in range(1, period)
                ):
                    runs.append((start, len(segment), period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def reference_retained_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def exact_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_nested_repeats_text(seed: int) -> str:
    rng, words = random.Random(seed), []
    vocabulary = generate_words(rng.choice([2, 3, 40]), seed) + ["Same", "same"]
    while len(words) < 150:
        words += rng.choices(vocabulary, k=rng.randint(1, 9))
        period = rng.randint(1, min(len(words), 25))
        words += (words[-period:] * 40)[: rng.randint(0, 30)]
    return "".join(word + rng.choice([" ", " ", "\n", "\t \r"]) for word in words)


def test_runs_match_reference_for_all_short_binary_texts():
    for words in (
        letters for size in range(12) for letters in product("ab", repeat=size)
    ):
        assert find_runs(words) == reference_periodic_runs(words, 2)


@settings(deadline=None, database=None, max_examples=300)
@given(st.text("abc", max_size=80), st.integers(2, 12))
def test_runs_match_reference_for_arbitrary_text(words, min_length):
    assert find_runs(words, min_length) == reference_periodic_runs(words, min_length)


def test_runs_match_reference_for_run_dense_fibonacci_word():
    previous, current = "a", "ab"
    while len(current) < 600:
        previous, current = current, current + previous
    assert find_runs(current) == reference_periodic_runs(current, 2)


@pytest.mark.parametrize("min_length", [2, 7, 12])
def test_collapse_removes_exactly_the_repeated_periods(spark, min_length):
    texts = [make_nested_repeats_text(seed) for seed in range(150)]
    rows = (
        collapse_periodic_runs(documents(spark, *texts), min_length)
        .orderBy("doc_id")
        .collect()
    )
    assert len(rows) == len(texts)
    for row, words in zip(rows, map(exact_words, texts)):
        expected = reference_periodic_runs(words, min_length)
        assert (row.n_words, list(map(tuple, row.runs))) == (len(words), expected)
        assert exact_words(row.text) == reference_retained_words(words, expected)


def test_preserves_whitespace_and_case_and_handles_edge_case_rows(spark):
    clean_text = f" {prose(40, 1)}\n\n"
    mixed_case = "Ha " * 6 + "ha " * 6
    texts = [
        None,
        "",
        " \n",
        clean_text,
        "Title\n\n" + "buy now " * 6 + "\tend",
        "ha " * 11,
        mixed_case,
        "ha " * 12,
    ]
    collapsed_df = collapse_periodic_runs(
        documents(spark, *texts, also=[(None, "no id"), (7, "a"), (7, texts[7])])
    )
    assert [
        (row.text, len(row.runs)) for row in collapsed_df.orderBy("doc_id").collect()
    ] == [
        *((text, 0) for text in ["", "", " \n", clean_text]),
        ("Title\n\nbuy now \tend", 1),
        ("ha " * 11, 0),
        (mixed_case, 0),
        ("ha ", 1),
    ]
    assert collapse_periodic_runs(documents(spark)).count() == 0


def test_processes_long_texts_without_truncation(spark):
    passage = prose(60_000, "half")
    collapsed_df = collapse_periodic_runs(
        documents(spark, f"start {passage} {passage} end", "ha " * 200_000 + "end")
    )
    assert [
        (list(map(tuple, row.runs)), row.text)
        for row in collapsed_df.orderBy("doc_id").collect()
    ] == [
        ([(1, 120_000, 60_000)], f"start {passage} end"),
        ([(0, 200_000, 1)], "ha end"),
    ]
