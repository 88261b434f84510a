"""Queries that run the corpus operators with production parameters on a folder of Parquet tables."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalake.llm.corpus import literal_table, prepare_texts
from fiscalake.llm.decontamination import find_contamination
from fiscalake.llm.divergence import profile_sources
from fiscalake.llm.jaccard import near_duplicate_groups
from fiscalake.llm.learning import labelled_texts
from fiscalake.llm.license_texts import KEY_PHRASES
from fiscalake.llm.licenses import (
    count_words,
    find_licenses,
    is_outermost,
    known_licenses,
)
from fiscalake.llm.neighbours import nearest_neighbours
from fiscalake.llm.packing import pack_batches
from fiscalake.llm.passages import cut_spans, find_repeated_passages
from fiscalake.llm.quality import QualityModel, fit_quality
from fiscalake.llm.token_counts import Tokenizer, count_tokens
from fiscalake.llm.url_filter import ALLOW, BLOCK, LISTED_RULES_SCHEMA, filter_urls
from fiscalake.llm.wrappers import extract_main_text, induce_wrappers
from fiscalake.scratch import materialize, create_scratch_dir
from fiscalake.sinks.table import Table

CONTEXT_TOKENS = 4096

# Spark config key for the persistent token count cache directory.
TOKEN_CACHE_CONF = "spark.fiscalake.tokenCache"

# Minimum scores for classifying a document as high quality and as toxic, respectively.
GOOD_SCORE, TOXIC_SCORE = 0.5, 0.3

# Manually curated URL rules, as (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark`, `pages` or `embeddings` table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_token_lengths(
    documents: DataFrame,
    vocab_path: str | PathLike | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Count tokens using a vocabulary file, caching the results in the `cache` directory.

    `cache` defaults to the session's `TOKEN_CACHE_CONF` setting. If neither is set, a temporary cache is
    created for the lifetime of the application.
    """
    spark = documents.sparkSession
    cache_table = Table(
        spark,
        cache
        or spark.conf.get(TOKEN_CACHE_CONF, None)
        or create_scratch_dir(spark, "token-cache"),
    )
    return count_tokens(documents, Tokenizer.from_file(vocab_path), cache_table)


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier on labelled documents, excluding the holdout set."""
    return fit_quality(
        labelled_texts(documents, labels.where(~_is_quality_holdout()), "quality")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that leak benchmark items, either verbatim or with different numbers, names and units."""
    documents = read_table(spark, folder, "documents")
    contamination = (
        find_contamination(documents, read_table(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count("*").alias("n_items"),
            F.max("coverage").alias("coverage"),
            F.bool_or("reparameterised").alias("reparameterised"),
            _collect_sorted_csv(F.col("item_id")).alias("items"),
        )
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "coverage": 0.0,
        "reparameterised": False,
        "items": "",
    }
    return (
        documents.select("doc_id")
        .dropna()
        .distinct()
        .join(contamination, "doc_id", "left")
        .fillna(defaults)
    )


def token_counts(
    spark: SparkSession,
    folder: str,
    vocab_path: str | PathLike | None = None,
    cache: str | None = None,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = get_token_lengths(
        read_table(spark, folder, "documents"), vocab_path, cache
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to rules mined from their verdicts."""
    return filter_urls(
        read_table(spark, folder, "pages"),
        literal_table(spark, LISTED_RULES_SCHEMA, URL_RULES),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. One third of the documents is held out to evaluate the classifier."""
    documents = read_table(spark, folder, "documents")
    score = train_quality_model(documents, read_table(spark, folder, "labels")).score(
        F.col("text")
    )
    scored = prepare_texts(documents).select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using 5-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all vectors, of each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def training_batches(
    spark: SparkSession, folder: str, cache: str | None = None
) -> DataFrame:
    """Truncate each document to the context length and batch it with sequences of similar length."""
    return pack_batches(
        get_token_lengths(read_table(spark, folder, "documents"), cache=cache),
        CONTEXT_TOKENS,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate text by removing passages of 50 or more words that appear in an earlier document."""
    texts = prepare_texts(read_table(spark, folder, "documents"))
    return cut_spans(texts, find_repeated_passages(texts)).select(
        "document.doc_id",
        F.size("spans").alias("n_spans"),
        (F.octet_length("document.text") - F.octet_length("text")).alias(
            "removed_bytes"
        ),
        F.to_json("spans").alias("spans"),
        "text",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence labels and best score. The `base` columns cover key phrase matches only."""
    documents = read_table(spark, folder, "documents")
    is_key_phrase = F.col("template").isin([phrase for _, phrase in KEY_PHRASES])
    key_phrase_start = F.when(is_key_phrase, F.col("first_word").cast("long"))
    matches = (
        find_licenses(documents, known_licenses(spark))
        .withColumn("counts", is_key_phrase | is_outermost())
        .where("counts")
        .groupBy("doc_id")
        .agg(
            F.count(key_phrase_start).alias("n_base"),
            F.min(key_phrase_start).alias("first_word"),
            F.max(key_phrase_start).alias("last_word"),
            _collect_sorted_csv(F.when(is_key_phrase, F.col("label"))).alias(
                "base_labels"
            ),
            _collect_sorted_csv(F.col("label")).alias("labels"),
            F.max("score").alias("score"),
        )
    )
    word_counts = prepare_texts(documents).select(
        "doc_id", count_words(F.col("text")).cast("long").alias("n_words")
    )
    return word_counts.join(matches, "doc_id", "left").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )


def source_divergence(
    spark: SparkSession, folder: str, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its most distinctive terms."""
    profiles = profile_sources(read_table(spark, folder, "documents"), min_documents)
    distance_window = Window.partitionBy("lang", "source").orderBy(
        F.desc("distance"), "other"
    )
    pairs = profiles.source_distances().withColumn(
        "place", F.row_number().over(distance_window)
    )
    terms = profiles.distinctive_terms(top_terms)
    report = pairs.withColumn("part", F.lit("pair")).union(
        terms.withColumn("part", F.lit("term"))
    )
    return report.selectExpr(
        "lang", "source", "part", "other AS item", "distance AS value", "place AS rank"
    )


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text using the wrapper induced from all pages on the same host."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, induce_wrappers(pages)).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _is_quality_holdout() -> Column:
    return _in_fold(1, of=3)


def _collect_sorted_csv(values: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_set(values)).cast("array<string>"), ",")
