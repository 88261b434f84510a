"""Word n-gram hashing using built-in Spark functions."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    The optimizer may inline a regular column's expression into a filter or lambda, which would re-tokenize
    the entire text for every word. Generator output is never inlined.
    """
    return df.select("*", F.explode_outer(F.array(expr)).alias(name))


def rolling_hashes(hashes: Column, width: Column | int) -> Column:
    """Hash each sliding window of `width` array elements. The result is empty if the array is shorter than `width`."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - width + 1, F.lit(0)))
    return F.transform(
        starts, lambda _, start: F.xxhash64(F.slice(hashes, start + 1, width))
    )


def explode_word_ngrams(
    texts: DataFrame, word_hashes: Column, widths: Sequence[int]
) -> DataFrame:
    """Return the `doc_id`, `position` and hash (`run`) of every word n-gram for each of the given `widths`."""
    ngrams = F.array(
        *(rolling_hashes(F.col("hashes"), width) for width in widths)
    ).cast("array<array<bigint>>")
    return (
        with_column_evaluated_once(texts, "hashes", word_hashes)
        .select("doc_id", F.explode_outer(ngrams).alias("runs"))
        .select("doc_id", F.posexplode_outer("runs").alias("position", "run"))
    )


def collect_widths(patterns: DataFrame) -> list[int]:
    """Collect the sorted distinct `width` values. The caller's window size bounds them, so the result is small."""
    return sorted(row.width for row in patterns.select("width").distinct().collect())
