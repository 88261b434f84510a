"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes a session, the previous stage's output, and the directory containing `labels` and
`benchmark`. All stages except the last preserve the input columns. As in the operators, rows with a
null id are dropped, and rows are deduplicated by id, keeping the greatest text and breaking ties on the
other columns. Every stage processes texts without truncation and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.llm.corpus import deduplicate_by_key, without
from fiscalake.llm.decontamination import find_contamination
from fiscalake.llm.jaccard import near_duplicate_groups
from fiscalake.llm.packing import pack_batches
from fiscalake.llm.passages import cut_spans, find_repeated_passages
from fiscalake.llm.queries import (
    CONTEXT_TOKENS,
    GOOD_SCORE,
    get_token_lengths,
    train_quality_model,
    read_table,
)
from fiscalake.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold or have null or blank text."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    docs = deduplicate_by_key(docs)
    text = F.coalesce("text", F.lit(""))
    return without(
        docs, docs.where(~text.rlike(r"\S") | (model.score(text) < GOOD_SCORE))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group; null and blank texts are all kept."""
    return without(
        deduplicate_by_key(docs),
        near_duplicate_groups(docs).where("doc_id <> component_id"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, update `n_chars`, and drop documents that become blank.

    Texts that are null, blank or shorter than a passage are left unchanged.
    """
    has_repeats = F.size("spans") > 0
    trimmed_df = cut_spans(docs, find_repeated_passages(docs)).where(
        ~has_repeats | F.col("text").rlike(r"\S")
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField(
            "n_chars", F.when(has_repeats, n_chars).otherwise(F.col("document.n_chars"))
        )
    return trimmed_df.select(document.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item; null and blank texts never count as contaminated."""
    return without(
        deduplicate_by_key(docs),
        find_contamination(docs, read_table(spark, sf_dir, "benchmark")),
    )


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count the tokens in the remaining documents and pack them all into batches.

    Texts longer than the context window are split, and a text with no tokens yields one row with no batch.
    Token counts are cached in the directory given by the session config `spark.fiscalake.tokenCache`, if set.
    """
    return pack_batches(get_token_lengths(docs), CONTEXT_TOKENS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
