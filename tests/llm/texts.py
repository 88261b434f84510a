"""Synthetic text generators and pure-Python reference implementations for the operator tests."""

import random
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.helpers import create_df, plan

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names the operators use internally, added to test inputs to detect name collisions.
CLASHING_COLUMNS = "label score size words hashes spans document digest count key row rule host tokens total".split()


def generate_words(count: int, seed: int | str) -> list[str]:
    """Generate random words. In practice, different seeds share no word sequences."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghinoprstuñ", k=rng.randint(4, 11)))
        for _ in range(count)
    ]


def prose(count: int, seed: int | str) -> str:
    return " ".join(generate_words(count, seed))


def replace_words(text: str, *positions: int, tag: str = "x") -> str:
    """Replace the word at each given position with `tag` followed by that position."""
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def to_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CLASHING_COLUMNS))


def documents(spark: SparkSession, *texts: str | None, also: tuple = ()) -> DataFrame:
    """Build a DataFrame of `texts` with IDs from 0, plus the (doc_id, text) rows in `also`.

    Includes `CLASHING_COLUMNS` to check that operators handle column name collisions.
    """
    return with_clashing_columns(
        create_df(spark, "doc_id long, text string", *enumerate(texts), *also)
    )


def capture_query_plans(
    monkeypatch, query: Callable[[], DataFrame]
) -> tuple[DataFrame, str]:
    """Run `query` and return its result, along with the plans of all intermediate Parquet writes and the result."""
    plans = []
    original_write = DataFrameWriter.parquet
    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            lambda self, path: plans.append(plan(self._df))
            or original_write(self, path),
        )
        result_df = query()
    return result_df, "\n".join([*plans, plan(result_df)])
