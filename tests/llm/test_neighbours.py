import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from fiscalake.llm.neighbours import nearest_neighbours
from fiscalake.llm.projected_trees import ProjectedTree, Projection, chi_square_quantile
from fiscalake.llm.queries import embedding_neighbours
from tests.helpers import to_multiset, create_df, get_plan_metrics
from tests.llm.texts import with_clashing_columns


def vectors(spark, *rows):
    return with_clashing_columns(
        create_df(spark, "vec_id long, embedding array<double>", *rows)
    )


def compute_recall(
    neighbours_df, matrix: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that scores are exact and ranks are ordered. Vector IDs are matrix row indices."""
    rows = neighbours_df.sort("query_id", "rank").collect()
    hits = 0
    assert [(row.query_id, row.rank) for row in rows] == [
        (query_id, rank + 1) for query_id in query_ids for rank in range(k)
    ]
    for query_id, offset in zip(query_ids, range(0, len(rows), k)):
        top_k, scores = rows[offset : offset + k], matrix @ matrix[query_id]
        assert [row.score for row in top_k] == pytest.approx(
            [scores[row.vec_id] for row in top_k], rel=1e-12
        )
        assert top_k == sorted(top_k, key=lambda row: (-row.score, row.vec_id))
        scores[query_id] = -math.inf
        hits += len({row.vec_id for row in top_k} & set(np.argsort(-scores)[:k]))
    return hits / len(rows)


def test_recall_on_embeddings_table(spark, large_dir):
    table = pq.read_table(f"{large_dir}/embeddings.parquet").sort_by("vec_id")
    matrix = np.array(table["embedding"].to_pylist())
    assert (
        compute_recall(
            embedding_neighbours(spark, large_dir),
            matrix,
            range(0, len(matrix), 20),
            20,
        )
        >= 0.95
    )


def test_recall_over_many_shards_and_blocks_with_unequal_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3_000, 24)) * rng.lognormal(0, 0.5, (3_000, 1))
    vectors_df = vectors(spark, *enumerate(matrix.tolist()))
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 20 = 0"),
        k=10,
        shard_rows=700,
        block_rows=40,
    )
    assert compute_recall(neighbours_df, matrix, range(0, 3_000, 20), 10) >= 0.95


def test_early_termination_skips_most_vectors_in_clustered_shard():
    rng = np.random.default_rng(2)
    matrix = np.repeat(
        rng.standard_normal((100, 64)), 50, axis=0
    ) + 0.2 * rng.standard_normal((5_000, 64))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    tree = ProjectedTree(np.arange(5_000), matrix, Projection(64, 1.0, 12, 0.97, 0))
    results = tree.search(
        np.arange(0, 5_000, 50), matrix[::50], 10, -math.inf
    ).to_pylist()
    assert len(results) == 1_000 and all(
        row["query_id"] // 50 == row["vec_id"] // 50 for row in results
    )
    assert tree.verified < 0.05 * 100 * 5_000


def test_shuffle_size_scales_near_linearly_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    shuffle_records = []
    for size in (2_000, 8_000):
        matrix = np.repeat(rng.standard_normal((size // 100, 32)), 100, axis=0)
        matrix += 0.1 * rng.standard_normal(matrix.shape)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        vectors_df = vectors(spark, *enumerate(matrix.tolist()))
        neighbours_df = nearest_neighbours(
            vectors_df,
            vectors_df.where("vec_id % 5 = 0"),
            k=5,
            shard_rows=200,
            block_rows=200,
        )
        actual = to_multiset(neighbours_df.select("query_id", "vec_id"))
        expected = {
            (query_id, vec_id)
            for query_id in range(0, size, 5)
            for vec_id in np.argsort(-matrix @ matrix[query_id])[1:6]
        }
        assert actual.total() == len(expected) and len(
            expected & actual.keys()
        ) >= 0.95 * len(expected)
        shuffle_records.append(
            sum(get_plan_metrics(neighbours_df, "Exchange", "shuffleRecordsWritten"))
        )
    assert shuffle_records[1] <= 6 * shuffle_records[0]


def test_chi_square_quantile_matches_tabulated_value():
    assert chi_square_quantile(0.95, 12) == pytest.approx(21.026, rel=0.002)


def test_breaks_ties_by_id_and_skips_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    vectors_df = vectors(
        spark,
        *enumerate(invalid_vectors),
        *((vec_id, [3.0, 4.0]) for vec_id in [*range(309, 9, -1), 11, None]),
        *((400, [1.0, 2.0, 3.0]), (401, [-1.0, 0.0, 0.0]), (402, [5.0])),
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id < 12 OR vec_id IN (400, 402)"),
        k=2,
        shard_rows=200,
    )
    assert to_multiset(neighbours_df) == to_multiset(
        [
            (10, 1, 11, 25),
            (10, 2, 12, 25),
            (11, 1, 10, 25),
            (11, 2, 12, 25),
            (400, 1, 401, -1),
        ]
    )


def test_empty_vectors_or_queries_return_no_neighbours(spark):
    vectors_df = vectors(spark, (1, [1.0]))
    empty_df = vectors(spark)
    assert (
        nearest_neighbours(empty_df, vectors_df).collect()
        == nearest_neighbours(vectors_df, empty_df).collect()
        == []
    )
