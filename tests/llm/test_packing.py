from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fiscalake.llm.packing import bucket_bounds, pack_batches
from fiscalake.llm.queries import token_counts, training_batches
from tests.helpers import to_multiset, create_df
from tests.llm.texts import with_clashing_columns


def lengths(spark, *rows):
    return with_clashing_columns(create_df(spark, "doc_id long, n_tokens int", *rows))


def assert_valid_batches(rows, token_budget: int) -> None:
    batches = defaultdict(list)
    partial_batch_counts = Counter()
    for row in rows:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (padded_length,) = {row.padded_length for row in batch}
        assert (
            max(row.n_tokens for row in batch) <= padded_length
            and padded_length * len(batch) <= token_budget
        )
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        partial_batch_counts[padded_length] += (
            padded_length * (len(batch) + 1) <= token_budget
        )
    assert max(partial_batch_counts.values()) <= 1


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 50), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_bounds_minimise_padding(histogram, max_buckets):
    def count_padded_tokens(bounds):
        return sum(
            count * min(bound for bound in bounds if bound >= length)
            for length, count in histogram.items()
        )

    candidates = combinations(histogram, min(max_buckets, len(histogram)) - 1)
    bounds = bucket_bounds(histogram, max_buckets)
    assert len(bounds) <= max_buckets and count_padded_tokens(bounds) == min(
        count_padded_tokens([*candidate, max(histogram)]) for candidate in candidates
    )


def test_assigns_every_token_to_exactly_one_batch(spark, data_dir):
    rows = training_batches(spark, data_dir).sort("token_start").collect()
    tokens_per_doc = Counter()
    for row in rows:
        assert row.token_start == tokens_per_doc[row.doc_id]
        tokens_per_doc[row.doc_id] += row.n_tokens
    assert tokens_per_doc == dict(
        token_counts(spark, data_dir).select("doc_id", "n_tokens").collect()
    )
    assert_valid_batches(rows, 65_536)
    assert sum(row.padded_length for row in rows) < 1.1 * tokens_per_doc.total()


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    lengths_df = spark.range(9_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 17, 1 + id % 200) AS n_tokens"
    )
    packed_rows = pack_batches(lengths_df, 128, 4, 1_000).collect()
    assert_valid_batches(packed_rows, 1_000)
    assert to_multiset(packed_rows) == to_multiset(
        pack_batches(lengths_df.repartition(3), 128, 4, 1_000)
    )


def test_handles_edge_case_inputs(spark):
    lengths_df = lengths(
        spark, (1, None), (2, 0), (3, -4), (4, 8), (4, 3), (4, 8), (5, 17), (None, 5)
    )
    assert to_multiset(
        pack_batches(lengths_df, 8, 3, 16).drop("batch_id", "slot")
    ) == to_multiset(
        [(doc_id, 0, 0, None, None) for doc_id in (1, 2, 3)]
        + [(4, 0, 8, 1, 8), (5, 0, 8, 1, 8), (5, 8, 8, 1, 8), (5, 16, 1, 0, 1)]
    )
    assert pack_batches(lengths(spark)).collect() == []
    with pytest.raises(ValueError, match="must hold"):
        pack_batches(lengths_df, 8, 3, 7)
