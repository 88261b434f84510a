import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalake.llm.queries import token_counts
from fiscalake.llm.token_counts import Tokenizer, count_tokens
from tests.helpers import to_multiset
from tests.llm.texts import documents, prose


@pytest.fixture(scope="module")
def pieces() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def plain_count(pieces):
    model = sentencepiece.SentencePieceProcessor(model_proto=pieces.content)
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def counter(pieces):
    return pieces.counter()


@settings(database=None, deadline=None, max_examples=2_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *" " * 6,
                *"▁\n\t\r\0.,=-7añ漢😀\xa0",
                "the",
                "<s>",
                "</s>",
                "<0x41>",
                " " * 17,
            ]
        )
    )
)
def test_per_word_token_count_matches_full_text_encoding(counter, plain_count, parts):
    assert counter(["".join(parts)]) == [plain_count("".join(parts))]


def test_corpus_token_counts_match_sentencepiece(spark, data_dir, plain_count):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    counts = [
        (row["doc_id"], len(row["text"].encode()), plain_count(row["text"]))
        for row in rows
    ]
    assert to_multiset(token_counts(spark, data_dir)) == to_multiset(
        [(*row, row[2] > 4096) for row in counts]
    )


def test_count_tokens_handles_edge_cases(spark, warehouse, pieces, plain_count):
    texts = [None, "", " ", "año", "año", prose(60_000, 1), "x" * 50_000]
    docs_df = documents(spark, *texts, also=((3, "a"), (4, "año"), (None, "b")))
    result_df = count_tokens(docs_df, pieces, warehouse.table("c"))
    assert to_multiset(result_df) == to_multiset(
        [
            (i, len((text or "").encode()), plain_count(text))
            for i, text in enumerate(texts)
        ]
    )
    assert (
        count_tokens(documents(spark), pieces, warehouse.table("new")).collect() == []
    )


def test_reuses_cache_hits_and_encodes_only_distinct_misses(spark, warehouse, pieces):
    cache = warehouse.table("cache")
    count_tokens(documents(spark, "one", "two", "one"), pieces, cache)
    assert cache.read().count() == 2
    cache.replace(cache.read().withColumn("n_tokens", F.lit(99).cast("long")))
    result_df = count_tokens(
        documents(spark, "ONE", "three", "Three"), pieces, cache, normalise=F.lower
    )
    assert to_multiset(result_df.select("doc_id", "n_tokens")) == to_multiset(
        [(0, 99), (1, 1), (2, 1)]
    )
    count_tokens(documents(spark, "two", "three"), pieces, cache)
    assert (cache.read_last_load().count(), cache.read().count()) == (1, 3)


def test_duplicate_cache_entries_do_not_duplicate_documents(spark, warehouse, pieces):
    cache = warehouse.table("cache")
    expected = to_multiset(count_tokens(documents(spark, "one", "two"), pieces, cache))
    cache.append(cache.read())
    assert (
        to_multiset(count_tokens(documents(spark, "one", "two"), pieces, cache))
        == expected
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_shared_cache_isolates_counts_by_tokenizer(spark, warehouse, pieces, name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    text = f"{prose(200, 1)} <|endoftext|>"
    count_tokens(documents(spark, text), pieces, warehouse.table("cache"))
    rows = count_tokens(
        documents(spark, text), Tokenizer.from_file(path), warehouse.table("cache")
    ).collect()
    expected = len(
        tokenizers.Tokenizer.from_file(str(path)).encode(text, add_special_tokens=False)
    )
    assert [row.n_tokens for row in rows] == [expected]
