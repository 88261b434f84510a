"""Tests for the pipeline stages on a small corpus with injected synthetic cases."""

from collections import Counter
from functools import partial

import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, run
from fiscalake.llm.queries import TOKEN_CACHE_CONF, read_table
from fiscalake.scratch import materialize
from fiscalake.session import run_concurrently
from tests.helpers import to_multiset, create_df, settings
from tests.llm.texts import replace_words, prose, with_clashing_columns


@pytest.fixture(scope="module")
def folder(test_data) -> str:
    return str(test_data / "sf0.001")


def test_each_stage_removes_only_its_targeted_cases(spark, folder):
    high_quality_ids = {
        row["doc_id"]
        for row in pq.read_table(f"{folder}/labels.parquet").to_pylist()
        if row["quality"]
    }
    corpus = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    words = max(
        (row["text"] for row in corpus if row["doc_id"] in high_quality_ids), key=len
    ).split()[::-1]
    clean_text, passage, text_a, text_b, text_c = (
        " ".join(words[i : i + 120]) for i in range(0, 600, 120)
    )
    benchmark_item = pq.read_table(f"{folder}/benchmark.parquet")["text"][-1].as_py()
    injected_texts = {
        1000: clean_text,
        1001: text_c.upper(),
        1002: clean_text,
        1003: replace_words(clean_text, 60),
        1004: f"{text_a} {passage}",
        1005: f"{passage} {text_b}",
        1006: passage,
        1007: f"{text_c} {benchmark_item}",
    }
    rows = [
        (doc_id, text, None, None, len(text))
        for doc_id, text in [
            *injected_texts.items(),
            (1000, clean_text),
            (None, text_c),
        ]
    ]
    base_df = read_table(spark, folder, "documents")
    docs_df = with_clashing_columns(
        base_df.union(
            create_df(spark, base_df.schema, *rows, (900, None, None, None, None))
        )
    )

    retained_by_stage = []
    for name, stage in STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, folder), name)
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.where("text IS NULL").isEmpty()
        )
        retained_by_stage.append(
            sorted(
                row.doc_id - 1000 for row in docs_df.where("doc_id >= 1000").collect()
            )
        )
    assert retained_by_stage == [
        [0, 2, 3, 4, 5, 6, 7],
        [0, 4, 5, 6, 7],
        [0, 4, 5, 7],
        [0, 4, 5],
    ]
    retained_docs = {row.doc_id: row for row in docs_df.collect()}
    assert [retained_docs[doc_id].text for doc_id in (1000, 1004, 1005)] == [
        clean_text,
        injected_texts[1004],
        f" {text_b}",
    ]
    assert all(
        row.n_chars == len(row.text) and row.spans == "kept"
        for row in retained_docs.values()
        if row.text
    )
    assert {
        row.doc_id for row in STAGES[-1][1](spark, docs_df, folder).collect()
    } == retained_docs.keys()


def test_downstream_stages_handle_null_blank_long_and_duplicate_rows(
    spark, folder, warehouse
):
    long_text = prose(60_000, 1)
    rows = [
        (1, None, "a"),
        (2, "", "a"),
        (3, " ", "a"),
        (4, long_text, "a"),
        (5, "tied", "a"),
        (5, "tied", "b"),
    ]
    docs_df = create_df(spark, "doc_id long, text string, source string", *rows)
    for result_df in run_concurrently(
        spark, [partial(stage, spark, docs_df, folder) for _, stage in STAGES[1:-1]]
    ):
        assert to_multiset(result_df) == to_multiset([*rows[:4], rows[5]])
    with settings(spark, {TOKEN_CACHE_CONF: f"{warehouse.path}/cache"}):
        chunks_per_doc = Counter(
            row.doc_id for row in STAGES[-1][1](spark, docs_df, folder).collect()
        )
    assert chunks_per_doc.pop(4) > 60_000 / 4_096 and chunks_per_doc == dict.fromkeys(
        [1, 2, 3, 5], 1
    )
    assert warehouse.read("cache").count() == 4


def test_empty_input_returns_no_rows(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert run(spark, str(tmp_path)).collect() == []
