"""Tests for the quality and toxicity classifiers. The low-quality texts and insults are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalake.llm import queries
from fiscalake.llm.learning import fit_linear_svm, labelled_texts
from fiscalake.llm.quality import fit_quality, indicators
from fiscalake.llm.string_kernel import (
    DECAY,
    ORDER,
    nystroem_map,
    build_landmark_expansion,
)
from tests.helpers import create_df
from tests.llm.texts import documents, prose

INSULTS = ["nincompoop", "blockhead", "dimwit", "buffoon"]

# (query, label column, held-out fold, number of folds, decision threshold)
QUERIES = [(queries.quality_scores, "quality", 1, 3, 0.5)]


def examples(spark, negatives, positives):
    labels = [
        (i, int(i >= len(negatives))) for i in range(len(negatives) + len(positives))
    ]
    dirty_labels = [*labels[:1], (0, None), (1, 7), (None, 1), (10**9, 1)]
    return labelled_texts(
        documents(spark, *negatives, *positives),
        create_df(spark, "doc_id long, mark int", *labels, *dirty_labels),
        "mark",
    )


def apply_to_texts(spark, function, *texts) -> list:
    results = (
        documents(spark, *texts).select("doc_id", function(F.col("text"))).collect()
    )
    return [result for _, result in sorted(results)]


@pytest.mark.parametrize("query, label, fold, folds, cut", QUERIES)
def test_held_out_accuracy(spark, large_dir, query, label, fold, folds, cut):
    rows = (
        query(spark, large_dir)
        .join(queries.read_table(spark, large_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_table(spark, large_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= cut)
    recalls = [
        mean(
            row.predicted == value
            for row in rows
            if row.held_out and row[label] == value
        )
        for value in (0, 1)
    ]
    assert min(recalls) >= (0.99 if label == "quality" else 0.92)


@pytest.mark.parametrize("query, label, fold, folds, cut", QUERIES)
def test_scores_are_invariant_to_held_out_labels_extra_columns_duplicates_and_partitioning(
    spark, test_data, tmp_path, query, label, fold, folds, cut
):
    folder = str(test_data / "sf0.001")
    flipped = F.expr(
        f"IF(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    queries.read_table(spark, folder, "labels").withColumn(
        label, flipped
    ).write.parquet(f"{tmp_path}/labels.parquet")
    texts_df = queries.read_table(spark, folder, "documents").select("doc_id", "text")
    texts_df.union(texts_df.where("doc_id < 9")).repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    before, after = (
        dict(query(spark, path).select("doc_id", "score").collect())
        for path in (folder, str(tmp_path))
    )
    assert before == pytest.approx(after, abs=1e-4)


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    points = rng.standard_normal((80, 3))
    labels = (points @ [2, -1, 0] + rng.standard_normal(80) > 0.5).astype(int)
    costs = rng.uniform(0.5, 2, 80)

    def loss(model):
        return model @ model / 2 + costs @ np.maximum(
            0, 1 - (2 * labels - 1) * (points @ model[:3] + model[3])
        )

    solution = np.append(
        *fit_linear_svm(
            [(slice(None), point) for point in points], labels, costs, 3, 1e-7, 100_000
        )
    )
    assert all(
        loss(solution) <= loss(solution + step) + 1e-6
        for step in 0.01 * rng.standard_normal((500, 4))
    )


def test_quality_generalizes_to_unseen_words_and_edge_cases(spark):
    def corrupt_text(text):
        return [
            text.upper(),
            text.replace(" ", " | "),
            " ".join(word for word in text.split() for _ in range(6)),
        ]

    negatives = [
        variant for seed in range(20) for variant in corrupt_text(prose(40, seed))
    ]
    model = fit_quality(
        examples(
            spark, negatives, [None, *(prose(40, seed + 100) for seed in range(60))]
        ),
        sample_rows=50,
    )
    scores = apply_to_texts(
        spark,
        model.score,
        *corrupt_text(prose(300, "new")),
        prose(9, "new"),
        prose(80_000, 1),
        None,
        "",
        " ",
    )
    assert [score >= 0.5 for score in scores[:5]] == [False, False, False, True, True]
    assert 0 <= scores[5] == scores[6] == scores[7] <= 1
    assert apply_to_texts(spark, model.score) == []


def test_quality_ratios_and_scores_match_reference_implementation(spark):
    class_texts = [prose(9, seed % 7).upper() for seed in range(20)], [
        prose(12, seed % 5) for seed in range(30)
    ]
    model = fit_quality(examples(spark, *class_texts))
    eval_texts = [
        class_texts[0][0],
        class_texts[1][0],
        f"{class_texts[0][1]} {class_texts[1][2]}",
    ]

    def get_features(text: str) -> list[int]:
        return indicators(pa.array([text]), len(model.ratios)).values.tolist()

    neg_counts, pos_counts = (
        Counter(f for text in texts for f in get_features(text))
        for texts in class_texts
    )
    prior = 2 / (neg_counts.total() + pos_counts.total())
    frequent_features = (
        f for f, count in (neg_counts + pos_counts).items() if count >= 3
    )
    ratios = {
        f: np.log(
            (pos_counts[f] / pos_counts.total() + prior)
            / (neg_counts[f] / neg_counts.total() + prior)
        )
        for f in frequent_features
    }
    assert {f: model.ratios[f] for f in np.flatnonzero(model.ratios)} == pytest.approx(
        ratios, abs=1e-5
    )
    for text, score in zip(eval_texts, apply_to_texts(spark, model.score, *eval_texts)):
        scaled = np.array([ratios.get(f, 0) for f in get_features(text)])
        margin = (
            scaled @ model.weights[get_features(text)] / max(np.linalg.norm(scaled), 1)
            + model.bias
        )
        assert score == pytest.approx(1 / (1 + np.exp(-4 * margin)), abs=1e-5)


def test_quality_handles_empty_and_single_class_training_sets(spark):
    models = [
        fit_quality(examples(spark, *class_texts))
        for class_texts in (([], []), (["a b"], []), ([], ["a b"]))
    ]
    empty_score, negative_score, positive_score = (
        apply_to_texts(spark, model.score, "c d")[0] for model in models
    )
    assert negative_score < empty_score == 0.5 < positive_score


def unit_vector(word: str) -> dict[str, float]:
    padded, weights = f" {word} ", Counter()
    for indices in combinations(range(len(padded)), ORDER):
        weights["".join(padded[i] for i in indices)] += DECAY ** (
            indices[-1] - indices[0] + 1
        )
    return {
        subseq: weight / np.linalg.norm(list(weights.values()))
        for subseq, weight in weights.items()
    }


@settings(database=None, deadline=None)
@given(st.lists(st.text("abcñ", min_size=1, max_size=9), min_size=1, max_size=5))
def test_kernel_matches_definition_and_nystroem_is_exact_on_landmarks(words):
    vectors = [unit_vector(word) for word in words]
    expected = np.array(
        [
            [sum(a[subseq] * b[subseq] for subseq in a.keys() & b) for b in vectors]
            for a in vectors
        ]
    )
    kernel = build_landmark_expansion(pa.array(words)).evaluate(pa.array(words))
    features = kernel @ nystroem_map(kernel)
    assert kernel == pytest.approx(
        expected, abs=1e-5
    ) and features @ features.T == pytest.approx(expected, abs=1e-3)
