"""Assign zero-based ranks within each group without shuffling the whole group to a single task.

Rows are sharded by hash. Cumulative shard sizes give each shard's starting rank, and a window function numbers the
rows within the shard. Ranks follow hash order, which is arbitrary but deterministic across clusters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, shiftright

from slotcast.session import parallelism


def hash_shard(df: DataFrame, hash_col: Column) -> Column:
    """Derive a shard id from the high bits of a 64-bit hash, using enough bits for the session's parallelism."""
    return shiftright(hash_col, 64 - parallelism(df.sparkSession).bit_length())


def compute_shard_offsets(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``count`` and ``first_rank`` of each group and ``shard``."""
    cumulative_window = Window.partitionBy(*keys).orderBy("shard")
    counts = df.groupBy(*keys, "shard").count()
    return counts.withColumn(
        "first_rank", F.sum("count").over(cumulative_window) - col("count")
    )


def with_rank(
    df: DataFrame, shard_offsets: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``rank`` and any extra ``shard_offsets`` columns. ``df`` must have a ``draw`` hash and its ``shard``."""
    shard_keys = [*keys, "shard"]
    rank_in_shard = (
        row_number().over(Window.partitionBy(*shard_keys).orderBy("draw")) - 1
    )
    ranked = df.join(shard_offsets.drop("count"), shard_keys).withColumn(
        "rank", col("first_rank") + rank_in_shard
    )
    return ranked.drop("draw", "shard", "first_rank")
