"""Licence notice detection by diagonal voting, using only built-in Spark functions.

When a text quotes a template, their shared k-grams all have the same offset from their template position,
so they lie on one diagonal. A word insertion or deletion shifts later k-grams to an adjacent diagonal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fiscalake.llm.corpus import literal_table, lookup, prepare_texts
from fiscalake.llm.license_texts import KEY_PHRASES, NAMES, NOTICES
from fiscalake.llm.rolling import (
    ascii_lower,
    rolling_hashes,
    collect_widths,
    with_column_evaluated_once,
    explode_word_ngrams,
)

# A word is a sequence of ASCII alphanumeric or non-ASCII characters. Separators are listed individually
# because Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD = f"[^{_SEPARATORS}]+"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Build a templates DataFrame from `KEY_PHRASES`, `NAMES` and `NOTICES`."""
    exact_templates = [(label, name, name) for label, name in (*KEY_PHRASES, *NAMES)]
    return literal_table(
        spark,
        "label string, required string, template string",
        [*exact_templates, *NOTICES],
    )


def is_outermost() -> Column:
    """Check that a matched span is not contained in a longer one. One licence name is often a prefix of another."""
    extent = F.struct("last_word", (-F.col("first_word")).alias("start"))
    return extent == F.max(extent).over(
        Window.partitionBy("doc_id").orderBy("first_word")
    )


def count_words(text: Column) -> Column:
    """Count the words in a text, using the same word pattern as `find_licenses`."""
    return F.regexp_count(text, F.lit(_WORD))


def find_licenses(
    documents: DataFrame,
    templates: DataFrame,
    k: int = 3,
    min_score: float = 0.6,
    max_gap_ratio: float = 0.2,
) -> DataFrame:
    """Return one row for each document span that matches one of the `templates` (`label`, `template`).

    Each row has `doc_id`, `label`, `template`, the span's zero-based `first_word` and `last_word`, and its
    `score`: the fraction of the template's k-grams found in the span, which must be at least `min_score`.
    Diagonals are merged if they are at most `max_gap_ratio` times the template's length apart. Templates of
    up to `k` words must match exactly. ASCII case and ASCII punctuation are ignored.

    Different licences share most of their wording, so if `templates` has a `required` column, a span must also
    contain that exact phrase, typically the licence's name and version or a distinguishing clause.

    Documents and templates without words never match, and templates are deduplicated. Null texts,
    null or duplicate ids and extra columns in `documents` are handled as in `prepare_texts`.
    """
    texts = prepare_texts(documents)
    required_expr = (
        "coalesce(required, '')" if "required" in templates.columns else "''"
    )
    distinct_templates = templates.groupBy("label", "template").agg(
        F.expr(f"max({required_expr}) AS required")
    )
    patterns = (
        with_column_evaluated_once(
            distinct_templates, "wanted", _tokenize(F.col("template"))
        )
        .where(F.size("wanted") > 0)
        .withColumns(
            {
                "pattern": F.xxhash64("label", "template"),
                "width": F.least(F.size("wanted"), F.lit(k)),
            }
        )
    )
    patterns = lookup(patterns, "templates", 5 * F.octet_length("template"))
    spans = _find_candidate_spans(texts, patterns, min_score, max_gap_ratio)
    return _verify_spans(texts, patterns, spans).where(F.col("score") >= min_score)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(_WORD), 0)


def _hash_words(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _find_candidate_spans(
    texts: DataFrame, patterns: DataFrame, min_score: float, max_gap_ratio: float
) -> DataFrame:
    """Find the spans whose diagonal band has enough votes to reach `min_score`."""
    template_ngrams = (
        with_column_evaluated_once(patterns, "hashes", _hash_words(F.col("wanted")))
        .withColumn("runs", rolling_hashes(F.col("hashes"), F.col("width")))
        .select(
            "pattern",
            "width",
            F.size(F.array_distinct("runs")).alias("n_runs"),
            F.floor(F.size("runs") * max_gap_ratio).alias("slack"),
            F.posexplode("runs").alias("place", "run"),
        )
    )
    diagonals = (
        explode_word_ngrams(
            texts, _hash_words(_tokenize(F.col("text"))), collect_widths(patterns)
        )
        .join(lookup(template_ngrams, "places"), "run")
        .groupBy(
            "doc_id",
            "pattern",
            "n_runs",
            "slack",
            (F.col("position") - F.col("place")).alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.min("position").alias("first_word"),
            F.max(F.col("position") + F.col("width") - 1).alias("last_word"),
        )
    )
    diagonal_window = Window.partitionBy("doc_id", "pattern").orderBy("diagonal")
    return (
        diagonals.withColumn(
            "apart",
            F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
            > F.col("slack"),
        )
        .withColumn("band", F.count_if("apart").over(diagonal_window))
        .groupBy("doc_id", "pattern", "n_runs", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .where(F.col("votes") / F.col("n_runs") >= min_score)
    )


def _verify_spans(texts: DataFrame, patterns: DataFrame, spans: DataFrame) -> DataFrame:
    """Score each span on its actual words, so duplicate k-grams and hash collisions cannot inflate the score."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("pattern", "first_word", "last_word")).alias("spans")
    )
    candidate_docs = texts.join(
        lookup(spans_by_doc, "spans", 40 * F.size("spans")), "doc_id"
    )

    def add_span_words(span: Column) -> Column:
        return span.withField(
            "found",
            F.slice("words", span.first_word + 1, span.last_word - span.first_word + 1),
        )

    def build_ngram_set(words_column: str) -> Column:
        starts = F.sequence(F.lit(1), F.size(words_column) - F.col("width") + 1)
        return F.array_distinct(
            F.transform(
                starts,
                lambda start: F.array_join(
                    F.slice(words_column, start, F.col("width")), " "
                ),
            )
        )

    def join_and_pad(words: Column) -> Column:
        return F.concat_ws(" ", F.lit(""), words, F.lit(""))

    score = F.size(
        F.array_intersect(build_ngram_set("wanted"), build_ngram_set("found"))
    ) / F.size(build_ngram_set("wanted"))
    return (
        with_column_evaluated_once(candidate_docs, "words", _tokenize(F.col("text")))
        .select("doc_id", F.inline(F.transform("spans", add_span_words)))
        .join(patterns, "pattern")
        .where(
            F.contains(
                join_and_pad(F.col("found")), join_and_pad(_tokenize(F.col("required")))
            )
        )
        .select(
            "doc_id",
            "label",
            "template",
            "first_word",
            "last_word",
            score.alias("score"),
        )
    )
