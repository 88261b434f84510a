"""Training utilities for the quality and toxicity classifiers: labelling, per-class counts and a linear SVM solver."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.llm.corpus import (
    filter_by_doc_ids,
    bitmap_position,
    lookup,
    prepare_texts,
)
from fiscalake.llm.words import CHUNK_BYTES, Ragged, split_batches
from fiscalake.scratch import materialize

# Maps margins of -1 and 1 to scores of 0.02 and 0.98.
_SIGMOID_SLOPE = 4.0

# A training example as (feature indices, feature values).
Example = tuple[np.ndarray | slice, np.ndarray]


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label_column: str
) -> DataFrame:
    """Return the `doc_id`, `text` and `label` of each document whose `label_column` in `labels` is 0 or 1.

    Nulls and other values are ignored. If labels conflict, 1 takes precedence. Null texts, null or duplicate
    ids and extra columns are handled as in `prepare_texts`.
    """
    block, bit_mask = bitmap_position(F.col("doc_id"))
    label_bitmaps = (
        labels.where(F.col(label_column).isin(0, 1))
        .groupBy(block.alias("block"))
        .agg(
            F.bit_or(bit_mask).alias("known"),
            F.bit_or(F.when(F.col(label_column) == 1, bit_mask).otherwise(0)).alias(
                "ones"
            ),
        )
    )
    is_labelled, is_positive = (
        bit_mask.bitwiseAND(F.col(bitmap_column)) != 0
        for bitmap_column in ("known", "ones")
    )
    labelled = prepare_texts(documents).join(
        lookup(label_bitmaps, "labels"), (block == F.col("block")) & is_labelled
    )
    return labelled.select("doc_id", "text", is_positive.cast("int").alias("label"))


def bounded_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Return a deterministic pseudo-random sample of `examples`, capped at `max_rows` and `max_bytes` per label."""
    sizes = examples.select(
        "doc_id",
        "label",
        F.xxhash64("doc_id").alias("lot"),
        F.octet_length("text").alias("size"),
    )
    sizes = materialize(sizes.where(F.col("size") <= max_bytes), "example-sizes")
    negatives, positives = (
        sizes.where(F.col("label") == label).orderBy("lot").limit(max_rows)
        for label in (0, 1)
    )
    sample = negatives.union(positives).withColumn(
        "so_far", F.sum("size").over(Window.partitionBy("label").orderBy("lot"))
    )
    return filter_by_doc_ids(examples, sample.where(F.col("so_far") <= max_bytes))


def count_by_class(
    examples: DataFrame,
    extract_features: Callable[[pa.Array], Ragged],
    dimensions: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Count feature occurrences per label across all `examples`. Each task emits only its pre-aggregated counts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * dimensions, np.int32)
        for chunk in split_batches(batches, chunk_bytes):
            features = extract_features(chunk["text"])
            labels = np.repeat(chunk["label"].to_numpy(), features.sizes)
            np.add.at(counts, labels * dimensions + features.values, np.int32(1))
        nonzero_indices = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch({"cell": nonzero_indices, "n": counts[nonzero_indices]})

    partial_counts = examples.select("text", "label").mapInArrow(
        count_partition, "cell int, n int"
    )
    totals = (
        partial_counts.groupBy("cell")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros(2 * dimensions, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(2, dimensions)


def fit_linear_svm(
    examples: Sequence[Example],
    labels: np.ndarray,
    costs: np.ndarray,
    dimensions: int,
    tolerance: float = 0.05,
    max_passes: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit a linear support vector machine by dual coordinate descent and return its weights and bias.

    Minimises half the squared norm of the weights and bias, plus the cost-weighted hinge loss. See Hsieh
    et al., "A Dual Coordinate Descent Method for Large-scale Linear SVM" (ICML 2008).
    """
    weights, bias = np.zeros(dimensions), 0.0
    signs = (2.0 * labels - 1).tolist()
    upper_bounds = costs.tolist()
    duals = [0.0] * len(examples)
    hessian_diagonal = [float(values @ values) + 1 for _, values in examples]
    permute = np.random.default_rng(0).permutation
    active_set = range(len(examples))
    for _ in range(max_passes):
        max_violation, updated_indices = 0.0, []
        for i in permute(active_set).tolist():
            feature_indices, values = examples[i]
            gradient = signs[i] * (float(weights[feature_indices] @ values) + bias) - 1
            new_dual = min(
                max(duals[i] - gradient / hessian_diagonal[i], 0.0), upper_bounds[i]
            )
            if new_dual != duals[i]:
                step, duals[i], max_violation = (
                    signs[i] * (new_dual - duals[i]),
                    new_dual,
                    max(max_violation, abs(gradient)),
                )
                weights[feature_indices] += step * values
                bias += step
                updated_indices.append(i)
        if max_violation < tolerance and len(active_set) == len(examples):
            break
        # Shrinking heuristic: skip examples whose dual variable stays at a bound until the rest converge.
        active_set = (
            updated_indices if max_violation >= tolerance else range(len(examples))
        )
    return weights, bias


def margin_to_score(margins: np.ndarray) -> np.ndarray:
    """Map margins to [0, 1] with a sigmoid, giving 0.5 at the decision boundary. For ranking; not calibrated."""
    return 0.5 + 0.5 * np.tanh(_SIGMOID_SLOPE / 2 * margins.astype(np.float64))
