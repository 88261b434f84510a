"""Text quality classifier: a linear SVM on n-gram features with naive Bayes weights (NBSVM).

Each n-gram is a binary feature, scaled by its log-count ratio between high- and low-quality texts. See Wang
and Manning, "Baselines and Bigrams" (ACL 2012). Word n-grams are supplemented with word shape n-grams, which
generalise to low-quality text whose vocabulary does not appear in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.llm.learning import (
    bounded_sample,
    count_by_class,
    fit_linear_svm,
    margin_to_score,
)
from fiscalake.llm.words import (
    SMALL_CHUNK_BYTES,
    Ragged,
    TokenizedTexts,
    sizes_to_offsets,
    chunk_slices,
    split_batches,
    mix_hash64,
    hash_ngrams,
    concat_per_text,
    split_words,
)

_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3, 4)

# Byte classes used in word shapes. All remaining ASCII bytes share one additional class.
_BYTE_CLASSES = [
    *(chars.encode() for chars in (ascii_lowercase, ascii_uppercase, digits, ".,;:!?")),
    bytes(range(128, 256)),
]
_BYTE_CLASS_LOOKUP = np.array(
    [
        next((i for i, chars in enumerate(_BYTE_CLASSES, 1) if byte in chars), 0)
        for byte in range(256)
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with a log-count ratio and a weight per hashed n-gram, plus a bias term."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed margin from the decision boundary. Positive means high quality."""
        features = indicators(texts, len(self.ratios))
        contributions = (
            _normalise_ratios(features, self.ratios) * self.weights[features.values]
        )
        return np.bincount(features.owners, contributions, len(texts)) + self.bias

    def score(self, text: Column) -> Column:
        """Score text from 0 to 1, where 0.5 or more means high quality. Null and empty texts use only the bias."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(vars(self))

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            slices = chunk_slices(texts, SMALL_CHUNK_BYTES)
            margins = [
                QualityModel(**broadcast_model.value).margins(texts[chunk_slice])
                for chunk_slice in slices
            ]
            return pa.array(margin_to_score(np.concatenate([[], *margins])))

        return quality(text)


def fit_quality(
    examples: DataFrame,
    dimensions: int = 1 << 20,
    min_documents: int = 3,
    cost: float = 10.0,
    sample_rows: int = 5_000,
    sample_bytes: int = 16 << 20,
) -> QualityModel:
    """Fit the classifier on the output of `labelled_texts`, where label 1 means high quality.

    Ratios are computed over all examples, and are zero for n-grams in fewer than `min_documents` documents.
    Weights are fitted on a deterministic pseudo-random sample of at most `sample_rows` texts and `sample_bytes`
    per label. With no examples every text scores 0.5; with a single class every text is assigned that class.
    """
    extract_features = partial(indicators, dimensions=dimensions)
    counts = count_by_class(examples, extract_features, dimensions, SMALL_CHUNK_BYTES)
    ratios = np.where(
        counts.sum(axis=0) >= min_documents, log_count_ratios(counts), np.float32(0)
    )

    def featurise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, SMALL_CHUNK_BYTES):
            features = pa.array(
                [row.tobytes() for row in extract_features(chunk["text"]).rows()],
                pa.binary(),
            )
            yield chunk.select(["doc_id", "label"]).append_column("found", features)

    sample = bounded_sample(examples, sample_rows, sample_bytes)
    sample = sorted(
        sample.mapInArrow(
            featurise_partition, "doc_id long, label int, found binary"
        ).collect()
    )
    feature_rows = (np.frombuffer(example.found, np.int32) for example in sample)
    vectors = [
        (row, _normalise_ratios(Ragged(row, np.array([0, len(row)])), ratios))
        for row in feature_rows
    ]
    labels = np.array([example.label for example in sample])
    weights, bias = fit_linear_svm(
        vectors, labels, np.full(len(vectors), cost), dimensions
    )
    return QualityModel(ratios, weights.astype(np.float32), bias)


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's relative frequency in class 1 to that in class 0.

    Smoothing splits two pseudo-counts in proportion to class size, so an unseen feature favours neither class.
    """
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1], np.float32)
    negative_freqs, positive_freqs = counts / totals + 2 / totals.sum()
    return np.log(positive_freqs / negative_freqs)


def indicators(texts: pa.Array, dimensions: int) -> Ragged:
    """Return the distinct hashed feature indices of each text's word and word shape n-grams."""
    words = split_words(texts)
    shapes = Ragged(mix_hash64(_word_shape_features(texts, words)), words.hashes.bounds)
    ngrams = [hash_ngrams(words.hashes, n) for n in _WORD_NGRAMS] + [
        hash_ngrams(shapes, n) for n in _SHAPE_NGRAMS
    ]
    return concat_per_text(ngrams).hashed_into(dimensions).distinct()


def _word_shape_features(texts: pa.Array, words: TokenizedTexts) -> np.ndarray:
    """Encode the classes of each word's first and last byte, and whether it repeats the previous word."""
    encoded_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    raw = np.frombuffer(b"".join(encoded_texts), np.uint8)
    text_indices = words.hashes.owners
    offsets = sizes_to_offsets(np.array([len(text) for text in encoded_texts]))[
        text_indices
    ]
    shapes = (
        16 * _BYTE_CLASS_LOOKUP[raw[offsets + words.begins]]
        + 2 * _BYTE_CLASS_LOOKUP[raw[offsets + words.ends - 1]]
    )
    shapes[1:] += (np.diff(words.hashes.values) == 0) & (np.diff(text_indices) == 0)
    return shapes.view(np.uint64)


def _normalise_ratios(features: Ragged, ratios: np.ndarray) -> np.ndarray:
    """Scale each text's ratios to an L2 norm of at most 1, so long and short texts share a decision boundary."""
    values = ratios[features.values]
    norms = np.sqrt(
        np.bincount(features.owners, values * values, len(features.sizes)),
        dtype=np.float32,
    )
    return values / np.repeat(np.maximum(norms, 1), features.sizes)
