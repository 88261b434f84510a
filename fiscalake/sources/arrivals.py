"""Streaming file source that monitors a directory for new files."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Approximate size limit per micro-batch, so that a stream processes a backlog incrementally.
BYTES_PER_TRIGGER = 64 << 30


def arriving_files(spark: SparkSession, schema: StructType | str) -> DataStreamReader:
    """Return a stream reader that processes each new file once, regardless of its modification time.

    With the default `maxFileAge`, Spark silently skips files over a week older than the latest one it has seen.
    """
    return spark.readStream.schema(schema).options(
        maxBytesPerTrigger=BYTES_PER_TRIGGER, maxFileAge="36500d"
    )
