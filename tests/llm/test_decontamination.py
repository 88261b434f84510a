"""Tests for contamination detection, using synthetic benchmark questions and variants."""

import random
import re

import pyarrow.parquet as pq
import pytest

from fiscalake.llm import corpus
from fiscalake.llm.decontamination import NUMBER_WORDS, UNITS, find_contamination
from fiscalake.llm.queries import benchmark_contamination
from tests.helpers import to_multiset, create_df
from tests.llm.texts import documents, capture_query_plans, prose, with_clashing_columns

QUESTION_TEMPLATE = "{a} walks {x} {u} to the market and {b} walks {y} {u}. How much further than {b} does {a} walk in the end?"
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(a="Ana", b="Luis", x=7, y=3, u="km")


def benchmark(spark, *items):
    return with_clashing_columns(create_df(spark, "item_id long, text string", *items))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_detects_restated_questions_and_ignores_lookalikes(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(corpus, "BROADCAST_BYTES", broadcast_bytes)
    restated = QUESTION_TEMPLATE.format(
        a="Émile", b="Omar", x="1,200.5", y="twelve", u="miles"
    )
    verbatim = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower().replace(" ", " \n "),
        BENCHMARK_ITEM.replace("How", "so how"),
        BENCHMARK_ITEM[:-21],
    ]
    clean_texts = [
        restated.replace("than Omar does Émile", "than Zoe does Ivan"),
        restated.replace("Omar", "Émile"),
        "Ana walks 7 km to the market and buys bread there, as she has done for years.",
        "Ana 7 km Luis 3 km " * 9,
    ]
    texts = [
        f"{prose(9, i)} {text} {prose(9, i + 50)}"
        for i, text in enumerate([restated, *verbatim, *clean_texts])
    ]
    matches_df = find_contamination(
        documents(spark, *texts), benchmark(spark, (4, BENCHMARK_ITEM))
    )
    assert to_multiset(
        matches_df.select("doc_id", "item_id", "first_word", "reparameterised")
    ) == to_multiset([(doc_id, 4, 9, doc_id == 0) for doc_id in range(6)])


def test_detects_number_heavy_questions_and_ignores_numeric_tables(spark):
    numbers = "12, 15, 18, 22, 25, 31, 34, 40, 41, 47, 52, 58"
    other_numbers = " ".join(map(str, range(60, 72)))
    mean_item = f"Find the mean of {numbers}"
    sum_item = "add 1 2 3 4 5 6 7 to 8 9 10 11 12 13 14 and 15 16 17 18 19 20 21"
    leaks = [
        mean_item,
        mean_item.upper(),
        f"Find the mean of {other_numbers}",
        sum_item,
        numbers,
    ]
    clean_texts = [
        numbers[:-12],
        f"{other_numbers} {other_numbers}",
        "Find the mean of" + " 5" * 12,
    ]
    texts = [
        f"{prose(9, i)} {text} {prose(9, i + 50)}"
        for i, text in enumerate([*leaks, *clean_texts])
    ]
    matches_df = find_contamination(
        documents(spark, *texts), benchmark(spark, (1, mean_item), (2, sum_item))
    )
    full_matches = [(doc_id, 1, 16, 1.0, 9, doc_id == 2) for doc_id in range(3)]
    assert to_multiset(matches_df) == to_multiset(
        [*full_matches, (3, 2, 24, 1.0, 9, False), (4, 1, 12, 0.75, 9, False)]
    )


def test_detects_leaks_across_item_types_and_quoting_styles(spark):
    river_item = (
        "which river flows for 700 km through paris before it reaches rouen and the sea"
    )
    recipe_template = (
        "a baker needs {} cups of flour for each cake that she bakes today"
    )
    items = [
        "What is 1234 * 5678 + 91 - 23 * 45?",
        "小明有三个苹果，他吃了一个，还剩几个？",
        river_item,
        recipe_template.format(2),
        "Yes.",
    ]
    leaks = [
        (0, "Compute: what is 1234*5678+91-23*45", False),
        (1, f"请回答{items[1]}谢谢", False),
        (2, river_item.title(), False),
        (2, river_item.replace("paris", "Paris").replace("rouen", "Rouen"), False),
        (2, river_item.replace("700 km", "12 miles").title(), True),
        *(
            (3, recipe_template.format(amount), True)
            for amount in ("twenty five", "1/2", "3 hundred")
        ),
        (4, "yes", False),
        (
            5,
            "Question: "
            + QUESTION_TEMPLATE.format(
                a="Mary Ann", b="Jean-Luc", x=1, y="two", u="feet"
            ),
            True,
        ),
        (5, f"Question: {BENCHMARK_ITEM}", False),
    ]
    clean_texts = [
        "What is 11 * 22 + 33 - 44 * 55?",
        "小明有三个朋友",
        "yes, and more",
        river_item.replace("paris", "lyon"),
    ]
    texts = [text for _, text, _ in leaks] + clean_texts
    matches_df = find_contamination(
        documents(spark, *texts), benchmark(spark, *enumerate([*items, BENCHMARK_ITEM]))
    )
    expected = [
        (doc_id, item_id, 1.0, reparameterised)
        for doc_id, (item_id, _, reparameterised) in enumerate(leaks)
    ]
    assert to_multiset(
        matches_df.select("doc_id", "item_id", "coverage", "reparameterised")
    ) == to_multiset(expected)


def test_recall_against_brute_force_template_matching(spark):
    rng = random.Random(1)
    slot_values = {
        "name": ["Ana", "Omar", "Mary Ann", "Jean-Luc", "Zoë", "Li Wei"],
        "number": ["7", "12", "1,200.5", "3/4", "twenty five", "nine", "2 million"],
        "unit": ["km", "miles", "kg", "hours", "euros"],
    }
    number_words = "|".join(NUMBER_WORDS)
    patterns = {
        "name": r"[A-Z]\w+(?:[ -][A-Z]\w+)*",
        "number": rf"(?:[\d.,/]+|{number_words})(?: (?:{number_words}))*",
    }
    patterns["unit"] = "|".join(map(re.escape, UNITS))

    def make_template(seed: int) -> list[str]:
        parts = [
            [*prose(rng.randint(1, 4), f"{seed} {i}").split(), ""]
            for i in range(rng.randint(2, 9))
        ]
        return [
            word or f"{rng.choice(list(slot_values))}{rng.randrange(2)}"
            for part in parts
            for word in part
        ]

    def fill_template(words: list[str]) -> str:
        bindings = {
            f"{kind}{i}": value
            for kind in slot_values
            for i, value in enumerate(rng.sample(slot_values[kind], 2))
        }
        return " ".join(bindings.get(word, word) for word in words)

    def compile_template(words: list[str]) -> re.Pattern:
        slots = [(i, word) for i, word in enumerate(words) if word[:-1] in slot_values]
        groups = {
            i: (
                f"(?P={slot})"
                if slot in words[:i]
                else f"(?P<{slot}>{patterns[slot[:-1]]})"
            )
            for i, slot in slots
        }
        return re.compile(" ".join(groups.get(i, word) for i, word in enumerate(words)))

    templates = [make_template(seed) for seed in range(60)]
    texts = [
        f"{prose(5, i)} {fill_template(templates[i % 60])} {prose(5, -i)}"
        for i in range(1, 241)
    ]
    expected = {
        (doc_id, item_id)
        for item_id in range(40)
        for doc_id, text in enumerate(texts)
        if compile_template(templates[item_id]).search(text)
    }
    actual = find_contamination(
        documents(spark, *texts),
        benchmark(spark, *enumerate(map(fill_template, templates[:40]))),
    )
    actual = set(to_multiset(actual.select("doc_id", "item_id")))
    assert (
        len(expected) == 160
        and actual <= expected
        and len(actual) >= 0.9 * len(expected)
    )


def test_flags_exactly_the_contaminated_documents_without_python_udfs(
    spark, data_dir, monkeypatch
):
    items = pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    expected = [
        (
            row["doc_id"],
            ",".join(
                str(item["item_id"]) for item in items if item["text"] in row["text"]
            ),
        )
        for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]
    result_df, plans = capture_query_plans(
        monkeypatch, lambda: benchmark_contamination(spark, data_dir)
    )
    assert to_multiset(
        result_df.select("doc_id", "items", "contaminated")
    ) == to_multiset([(*row, bool(row[1])) for row in expected])
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_handles_edge_case_documents_and_items(spark):
    short_item = "what is the capital of Peru"
    items_df = benchmark(
        spark,
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, short_item),
        (2, None),
        (3, ""),
        (5, "1 2 3 4 5 6 7 8 9"),
    )
    texts = [
        None,
        "",
        "1 2 3 4 5 6 7 8 9",
        f"{prose(80_000, 1)} {BENCHMARK_ITEM} {BENCHMARK_ITEM}",
        f"so {short_item}?",
        short_item[:-4] + "Chile",
    ]
    matches_df = find_contamination(
        documents(spark, *texts, also=((4, texts[4]), (None, BENCHMARK_ITEM))), items_df
    )
    short_matches = [
        (2, 5, 9, 1.0, 0, False),
        (4, None, 6, 1.0, 1, False),
        (5, None, 6, 1.0, 0, True),
    ]
    assert to_multiset(matches_df) == to_multiset(
        [(3, 1, 23, 1.0, 80_000, False), *short_matches]
    )


def test_empty_documents_or_items_return_no_matches(spark):
    assert (
        find_contamination(
            documents(spark), benchmark(spark, (1, BENCHMARK_ITEM))
        ).collect()
        == []
    )
    assert (
        find_contamination(documents(spark, BENCHMARK_ITEM), benchmark(spark)).collect()
        == []
    )
