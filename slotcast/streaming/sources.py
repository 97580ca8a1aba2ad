"""Streaming Parquet sources for the live feed and its outcomes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.sql import nan_to_null
from slotcast.schema import FEED_SCHEMA, OUTCOME_SCHEMA
from slotcast.session import apply_defaults

MESSAGE_ID = "message_id"

# Ordering columns: the message that sorts last is the slot's current one.
RECENCY_COLUMNS = ("sent_at", MESSAGE_ID)

FILES_PER_BATCH = 1000


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    return _read_stream(spark, path, FEED_SCHEMA, files_per_batch)


def read_outcomes(
    spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    return _read_stream(spark, path, OUTCOME_SCHEMA, files_per_batch)


def _read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    # Use a glob pattern, which can also match a single file; a plain path must be a directory.
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = (
        apply_defaults(spark)
        .readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    return nan_to_null(reader.parquet(f"{parent}{separator}{{{name}}}"))


def deduplicate_messages(feed: DataFrame) -> DataFrame:
    """Keep only the first delivery of each message, no matter how late a duplicate arrives.

    A streaming ``dropDuplicates`` shuffles every row, so each Arrow batch is deduplicated before the
    shuffle. This prevents a heavily redelivered message from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[MESSAGE_ID], return_index=True)[1])

    return feed.mapInArrow(deduplicate_batches, feed.schema).dropDuplicates(
        [MESSAGE_ID]
    )
