"""Helpers for joining small results back to a corpus while avoiding a shuffle of the texts where possible."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.scratch import materialize_with_metrics

# The broadcast size limit, and the estimated hash table footprint of a row with a few numeric columns.
BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64


def lookup(rows: DataFrame, label: str, extra_bytes: Column | int = 0) -> DataFrame:
    """Materialize `rows` for a broadcast join if their measured size allows it, or a shuffle join otherwise.

    `extra_bytes` is the per-row size of string and array columns.
    """
    materialized_df, metrics = materialize_with_metrics(
        rows, label, size=F.sum(F.lit(_ROW_BYTES) + extra_bytes)
    )
    return (
        F.broadcast(materialized_df)
        if (metrics["size"] or 0) <= BROADCAST_BYTES
        else materialized_df
    )


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null `key`, and keep the row with the greatest `value` for each key.

    Ties are broken by the other columns serialized as JSON. Only the keys and the rows with duplicate keys are shuffled.
    """
    rows = rows.where(F.col(key).isNotNull())
    duplicate_keys = rows.groupBy(key).count().where("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return rows
    duplicate_keys = lookup(duplicate_keys, "repeated-ids")
    max_row = F.max_by(F.struct("*"), F.struct(value, F.to_json(F.struct("*")))).alias(
        "row"
    )
    deduplicated_df = (
        rows.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(max_row)
        .select("row.*")
    )
    return (
        rows.limit(0)
        .unionByName(rows.join(duplicate_keys, key, "left_anti"))
        .unionByName(deduplicated_df)
    )


def prepare_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, with one row per document.

    Null text becomes an empty string and rows with a null id are dropped. Duplicate ids keep the greatest text.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    return deduplicate_by_key(texts)


def filter_by_doc_ids(documents: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is in `included_ids`."""
    return _join_id_set(documents, included_ids, "left_semi")


def without(documents: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the rows of `documents` whose `doc_id` is not in `excluded_ids`."""
    return _join_id_set(documents, excluded_ids, "left_anti")


def bitmap_position(doc_id: Column) -> tuple[Column, Column]:
    """Return an id's block index and bit mask in a bitmap with 64 consecutive ids per block.

    Storing an id set as one bitmap per block is exact and needs up to 64 times fewer rows. The set can
    therefore be broadcast, avoiding a shuffle of the texts, for a corpus up to 64 times larger.
    """
    doc_id = doc_id.cast("long")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), doc_id.bitwiseAND(63).cast("int")
    )
    return F.shiftright(doc_id, 6), mask


def _join_id_set(documents: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    block, mask = bitmap_position(F.col("doc_id"))
    bitmaps = lookup(
        ids_df.groupBy(block.alias("block")).agg(F.bit_or(mask).alias("bits")), "ids"
    )
    block, mask = bitmap_position(documents["doc_id"])
    return documents.join(
        bitmaps,
        (block == bitmaps["block"]) & (mask.bitwiseAND(bitmaps["bits"]) != 0),
        how,
    )


def literal_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so no Python worker is needed to produce it."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(f"array<struct<{schema}>>"))
    )
