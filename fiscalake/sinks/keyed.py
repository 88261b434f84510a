"""Upsert into a table by rewriting only the partitions that contain the affected keys."""

from collections.abc import Sequence
from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalake.sinks.table import Table

# The partition column of a keyed table.
KEY_RANGE = "_range"

# The number of consecutive document numbers per partition within a year.
KEY_RANGE_SIZE = 100_000


def document_key_range(year_col: str, number_col: str) -> Column:
    """Return a document's key range. Numbers are sequential, so new documents fall into few partitions."""
    return F.concat_ws(
        "-", year_col, F.expr(f"try_cast({number_col} AS BIGINT) div {KEY_RANGE_SIZE}")
    )


class KeyedTable:
    """A table partitioned by `key_range`, a non-empty string that is derived from the keys and must never change.

    Keys may be null and need not be unique. Updates are copy-on-write: readers see plain rows, and the cost of
    an upsert is proportional to the size of the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        keys: Sequence[str],
        key_range: Column,
    ):
        self._table = Table(spark, path, partition_by=[KEY_RANGE])
        self._keys = list(keys)
        self._key_range = key_range.cast("string").alias(KEY_RANGE)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return self._table.exists()

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        return self._table.has_batch(batch_id)

    def read(self) -> DataFrame:
        """Return the current rows without the partition column."""
        return self._table.read().drop(KEY_RANGE)

    def upsert(
        self, rows: DataFrame, batch_id: int, touched: DataFrame | None = None
    ) -> None:
        """Replace all rows for the keys in `touched` (by default, the keys in `rows`). A replayed batch is a no-op."""
        if self.has_batch(batch_id):
            return
        touched, rows = (rows if touched is None else touched).select(
            *self._keys
        ), rows.select("*", self._key_range)
        if not self.exists():
            self._table.append(rows.hint("rebalance", KEY_RANGE), batch_id)
            return
        key_ranges = [
            value for (value,) in touched.select(self._key_range).distinct().collect()
        ]
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_touched_{key}")) for key in self._keys
        ]
        affected_keys_df = touched.distinct().toDF(
            *(f"_touched_{key}" for key in self._keys)
        )
        unchanged_df = self._table.read_partitions(key_ranges).join(
            affected_keys_df, join_condition, "left_anti"
        )
        self._table.replace_partitions(
            unchanged_df.unionByName(rows).hint("rebalance", KEY_RANGE),
            key_ranges,
            batch_id,
        )
