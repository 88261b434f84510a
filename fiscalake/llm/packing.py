"""Build training batches that minimize padding for a given number of length buckets."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalake.llm.corpus import literal_table, deduplicate_by_key
from fiscalake.scratch import materialize

# Shards per bucket when assigning row numbers, so that no single task sorts a whole bucket.
_SHARDS = 4096


def pack_batches(
    lengths: DataFrame,
    max_length: int = 4096,
    num_buckets: int = 16,
    batch_tokens: int = 65_536,
) -> DataFrame:
    """Assign every token in `lengths` (`doc_id`, `n_tokens`) to a batch of at most `batch_tokens` tokens.

    Documents are split into sequences of at most `max_length`, so nothing is truncated. Each sequence is padded
    to its bucket's upper bound, which `bucket_bounds` computes from the length histogram. A batch holds sequences
    from one bucket in a deterministic pseudo-random order, and only a bucket's last batch can be partial.

    Returns one row per sequence: `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length`, `batch_id` and
    its `slot` in the batch. A document with a null, zero or negative count gets one row with 0 tokens and a null
    bucket and batch. Rows are deduplicated by `doc_id`, keeping the largest count.
    """
    if not 0 < max_length <= batch_tokens or num_buckets < 1:
        raise ValueError(
            "a batch must hold a sequence of max_length, and there must be a bucket"
        )
    counts = lengths.select(
        "doc_id", F.greatest(F.col("n_tokens").cast("long"), F.lit(0)).alias("total")
    )
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("total") - 1, F.lit(0)), F.lit(max_length)
    )
    sequences = (
        deduplicate_by_key(materialize(counts, "lengths"), value="total")
        .select("doc_id", "total", F.explode(starts).alias("token_start"))
        .withColumn(
            "n_tokens",
            F.least(F.col("total") - F.col("token_start"), F.lit(max_length)),
        )
        .drop("total")
    )
    non_empty = sequences.where("n_tokens > 0")
    histogram = dict(non_empty.groupBy("n_tokens").count().collect())
    bucket_layout = literal_table(
        lengths.sparkSession,
        "bucket int, shortest long, padded_length long, batch_size long, first_batch long",
        _layout(histogram, bucket_bounds(histogram, num_buckets), batch_tokens),
    )
    bucket_lookup = bucket_layout.withColumn(
        "n_tokens", F.explode(F.sequence("shortest", "padded_length"))
    )
    batched = _number_within_buckets(
        non_empty.join(F.broadcast(bucket_lookup), "n_tokens")
    ).selectExpr(
        *sequences.columns,
        "bucket",
        "padded_length",
        "first_batch + number DIV batch_size AS batch_id",
        "int(number % batch_size) AS slot",
    )
    return batched.unionByName(
        sequences.where("n_tokens = 0"), allowMissingColumns=True
    )


def bucket_bounds(histogram: Mapping[int, int], num_buckets: int) -> list[int]:
    """Return at most `num_buckets` bucket upper bounds that minimize padding for a length histogram."""
    lengths = sorted(histogram)
    cumulative_counts = np.cumsum(
        [0, *(histogram[length] for length in lengths)], dtype=float
    )
    # cost[j] is the minimum padded size of the j shortest lengths, using the buckets added so far.
    cost = np.array([0, *[np.inf] * len(lengths)])
    split_table = np.zeros((min(num_buckets, len(lengths)), len(cost)), int)
    for splits in split_table:
        prev_cost = cost.copy()
        for end, length in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:end]
                + (cumulative_counts[end] - cumulative_counts[:end]) * length
            )
            splits[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[splits[end]]
    bounds, end = [], len(lengths)
    for splits in split_table[::-1]:
        if end:
            bounds.append(lengths[end - 1])
            end = splits[end]
    return bounds[::-1]


def _layout(
    histogram: Mapping[int, int], bounds: list[int], batch_tokens: int
) -> Iterator[tuple]:
    bucket_sizes = Counter()
    for length, count in histogram.items():
        bucket_sizes[bisect_left(bounds, length)] += count
    min_length, first_batch = 1, 0
    for bucket, bound in enumerate(bounds):
        batch_size = batch_tokens // bound
        yield bucket, min_length, bound, batch_size, first_batch
        min_length = bound + 1
        first_batch = first_batch + -(-bucket_sizes[bucket] // batch_size)


def _number_within_buckets(sequences: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based `number` per bucket: the row's index in its shard plus the shard's offset."""
    sharded = sequences.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "token_start"), F.lit(_SHARDS))
    )
    shard_offset = F.sum("count").over(
        Window.partitionBy("bucket").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("bucket", "shard")
        .count()
        .select("bucket", "shard", shard_offset.alias("before"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("bucket", "shard").orderBy("doc_id", "token_start")
    )
    return sharded.join(F.broadcast(offsets), ["bucket", "shard"]).withColumn(
        "number", F.col("before") + row_number - 1
    )
