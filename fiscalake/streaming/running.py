"""Helpers to start streaming queries and maintain keyed tables by upsert or per-key recomputation."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fiscalake.operators.totals import group_for_lookup
from fiscalake.paths import SharedPath
from fiscalake.session import TUNING, defaults, is_local
from fiscalake.sinks.keyed import KEY_RANGE, KeyedTable, document_key_range
from fiscalake.sinks.table import Table

# State without a watermark outgrows the heap, so use the RocksDB state store unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = Lock()

# Approximate number of key ranges per micro-batch to push down as filters to the history scan.
_NUM_KEY_RANGES = 16


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a reader for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_live_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the output table at `location` as of its last micro-batch. Safe from any application at any time."""
    table = Table(spark, f"{location}/table")
    return (
        table.read().drop(KEY_RANGE)
        if table.exists()
        else spark.read.parquet(str(table.path))
    )


def _state_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return the config that sets the number of state partitions from the core count.

    State partitions are fixed on the first run and Spark never coalesces them. A cluster may still be
    scaling up at that point, so it gets at least the session's configured number of shuffle partitions.
    """
    conf_key = "spark.sql.shuffle.partitions"
    cores = spark.sparkContext.defaultParallelism
    return {
        conf_key: str(
            cores if is_local(spark) else max(cores, int(spark.conf.get(conf_key)))
        )
    }


def _start_stream(
    spark: SparkSession, writer: DataStreamWriter, location: str, every: str | None
) -> StreamingQuery:
    """Start a query with `every` as its trigger interval, or with the `availableNow` trigger if unset."""
    stream_dir = SharedPath(spark, location)
    if (stream_dir / "table").exists() and not (stream_dir / "checkpoint").exists():
        # Batch IDs would restart at 0, and the table would skip the new batches as replays.
        raise FileNotFoundError(
            f"{stream_dir} holds a table without its checkpoint; start in a new location"
        )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query copies the session config when it starts.
    with _STREAM_START_LOCK, defaults(
        spark, TUNING | _STATE_STORE_CONF | _state_partition_conf(spark)
    ):
        return writer.trigger(**trigger).start(
            checkpointLocation=str(stream_dir / "checkpoint")
        )


def _empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in df.schema)
    )


def append_stream(
    stream_df: DataFrame, location: str, every: str | None = None
) -> LiveTable:
    """Append a stream to a Parquet table. Spark's file sink logs committed files, so writes are exactly-once."""
    spark = stream_df.sparkSession
    table_path = f"{location}/table"
    query = _start_stream(
        spark,
        stream_df.writeStream.format("parquet").option("path", table_path),
        location,
        every,
    )
    return LiveTable(
        query, lambda: spark.read.schema(stream_df.schema).parquet(table_path)
    )


def upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    key_range: Column,
    location: str,
    every: str | None = None,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> LiveTable:
    """Upsert a streaming aggregate by key, rewriting only the key ranges that each micro-batch changed.

    `transform` maps updated groups to output rows. Groups that it filters out are deleted from the table.
    """
    table = KeyedTable(agg_df.sparkSession, f"{location}/table", keys, key_range)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            # Evaluating the batch commits the streaming state, so it must run even on a replay.
            batch_df.persist().count()
            table.upsert(transform(batch_df), batch_id, touched=batch_df)
        finally:
            batch_df.unpersist()

    writer = agg_df.writeStream.outputMode("update").foreachBatch(process_batch)
    query = _start_stream(agg_df.sparkSession, writer, location, every)
    return LiveTable(
        query,
        lambda: table.read() if table.exists() else transform(_empty_like(agg_df)),
    )


def recompute_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    location: str,
    every: str | None = None,
    history_layout: Sequence[str] = (),
) -> LiveTable:
    """Maintain the result of `transform` over all rows received, recomputing only the keys with new rows.

    Use this when a new row can update or retract earlier results. `transform` must process each key
    independently. `keys` must start with a year, end with a document number, and contain no null values.

    Input rows are appended to a history table partitioned by year and then by `history_layout`. The work
    then runs as batch joins and aggregations, which spread a hot key over many tasks where a state store
    would use one. History files are sorted by document number, so a batch can skip most unrelated rows.
    """
    spark = stream_df.sparkSession
    history = Table(
        spark, f"{location}/history", partition_by=[keys[0], *history_layout]
    )
    table = KeyedTable(
        spark, f"{location}/table", keys, document_key_range(keys[0], keys[-1])
    )

    def sort_by_key(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(keys[0], *history_layout, keys[-1])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        history.append(sort_by_key(batch_df), batch_id)
        affected_keys_df = history.read_last_load().select(*keys)
        table.upsert(
            transform(filter_by_keys(history.read(), affected_keys_df)),
            batch_id,
            affected_keys_df,
        )

    query = _start_stream(
        spark, stream_df.writeStream.foreachBatch(process_batch), location, every
    )
    return LiveTable(
        query,
        lambda: table.read() if table.exists() else transform(_empty_like(stream_df)),
    )


def filter_by_keys(history_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in `keys_df`, pruning partitions and Parquet pages outside the key ranges."""
    partition_col = keys_df.columns[0]
    sort_col = keys_df.columns[-1]
    lookup_df = group_for_lookup(keys_df, keys_df.columns)
    ranges_df = (
        lookup_df.repartitionByRange(_NUM_KEY_RANGES, partition_col, sort_col)
        .groupBy(F.spark_partition_id(), partition_col)
        .agg(F.min(sort_col), F.max(sort_col))
    )
    predicates = [
        (F.col(partition_col) == value) & F.col(sort_col).between(*bounds)
        for _, value, *bounds in ranges_df.collect()
    ]
    return history_df.where(reduce(or_, predicates, F.lit(False))).join(
        lookup_df, keys_df.columns, "left_semi"
    )
