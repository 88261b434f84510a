"""Predict a certificate phase's expense class from its free-text description, `glosa`."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.functions.codes import expense_class, year_number
from fiscalake.functions.sketches import group_by_salted
from fiscalake.operators.totals import group_for_lookup
from fiscalake.plans.dimensions import active_classifiers
from fiscalake.scratch import materialize_with_metrics
from fiscalake.staging.tables import KEYS

# Terms are hashed into this many features, which fixes the size of the model.
NUM_FEATURES = 1 << 16

_PHASE_KEY = KEYS["certificado_fase"]


def labelled_descriptions(
    certificado_fase: DataFrame, certificado_meta: DataFrame, clasificador: DataFrame
) -> DataFrame:
    """Return the distinct descriptions of phases whose lines all share one class, labelled as `actual_class`."""
    line_class = expense_class("cod_clasif")
    phase_classes = group_for_lookup(
        certificado_meta.join(active_classifiers(clasificador), "id_clasificador"),
        _PHASE_KEY,
        F.when(F.min(line_class) == F.max(line_class), F.min(line_class)).alias(
            "actual_class"
        ),
    )
    return (
        certificado_fase.select(*_PHASE_KEY, "glosa")
        .dropna()
        .distinct()
        .join(phase_classes.dropna(), _PHASE_KEY)
    )


def with_terms(descriptions: DataFrame) -> DataFrame:
    """Add `terms`: the case-folded unigrams and bigrams of the full description."""
    words = F.regexp_extract_all(
        F.lower(F.upper(F.lower("glosa"))), F.lit(r"\p{L}+"), 0
    )
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda word, next_word: F.concat_ws(" ", word, next_word)
    )
    return (
        descriptions.withColumn("words", words)
        .withColumn("terms", F.concat("words", bigrams))
        .drop("words")
    )


def fit_classifier(train_df: DataFrame, classes: list[str]) -> PipelineModel:
    """Fit naive Bayes on `terms` and `actual_class` in one pass. The returned model adds `predicted_class`."""
    label_indexer = StringIndexerModel.from_labels(
        classes, inputCol="actual_class", outputCol="label"
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    # Naive Bayes only sums feature vectors per class, so examples can be pre-aggregated into weighted means.
    mean_features = group_by_salted(
        hashing_tf.transform(label_indexer.transform(train_df)), "label"
    ).agg(
        Summarizer.mean(F.col("features")).alias("features"),
        F.count("*").alias("examples"),
    )
    nb_model = NaiveBayes(
        smoothing=0.1, weightCol="examples", probabilityCol="", rawPredictionCol=""
    ).fit(mean_features)
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=classes
    )
    return PipelineModel([hashing_tf, nb_model, label_converter])


def predict_expense_class(
    certificado_fase: DataFrame,
    certificado_meta: DataFrame,
    clasificador: DataFrame,
    year: int,
) -> DataFrame:
    """Train on descriptions from before `year`, and return those from `year` with a `predicted_class`."""
    is_training = year_number() < year
    examples, metrics = materialize_with_metrics(
        labelled_descriptions(certificado_fase, certificado_meta, clasificador),
        "descriptions",
        classes=F.collect_set(F.when(is_training, F.col("actual_class"))),
    )
    if not metrics["classes"]:
        return examples.limit(0).withColumn("predicted_class", F.col("actual_class"))
    model = fit_classifier(
        with_terms(examples.where(is_training)), sorted(metrics["classes"])
    )
    test_df = with_terms(examples.where(year_number() == year))
    return model.transform(test_df).select(*examples.columns, "predicted_class")
