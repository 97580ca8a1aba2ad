"""Tree aggregation of array-valued summaries, such as histograms, for which SQL aggregates are too slow."""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id

from slotcast.session import parallelism, with_prefetch

_PARTIALS = "key string, summary binary"
_FAN_IN = 64
_HELD_BYTES = 64 * 2**20

Summaries = Iterable[tuple[Hashable, Any]]


def reduce_summaries(
    df: DataFrame,
    summarise: Callable[[pa.RecordBatch], Summaries],
    merge: Callable[[Any, Any], Any],
    finish: Callable[[Any, Any], Any] = lambda key, summary: summary,
    max_partitions: int | None = None,
    growing_bytes: Callable[[Any], int] | None = None,
) -> dict:
    """Map each record batch to (key, summary) pairs, merge them by key, and return the finalised result per key.

    Summaries are combined map-side, then shuffled by key through enough salted levels that no task receives more
    than ``_FAN_IN`` partial summaries per key. The depth depends on ``max_partitions``, an upper bound on the number
    of partitions in ``df``, which is looked up if omitted. Only the output of ``finish`` is collected to the driver;
    key cardinality must be bounded by a schema or a model, not by the data.

    For summaries that grow with the input, ``growing_bytes`` returns their size. Each task then flushes its buffer
    whenever it exceeds ``_HELD_BYTES``, and reducer input is sorted by key so that keys can be finalised one at a time.
    """
    merge_by_key = partial(
        _merged, merge=merge, growing_bytes=growing_bytes, limit=_HELD_BYTES
    )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            _serialize_summaries,
            merge_by_key(
                pair for batch in filter(len, batches) for pair in summarise(batch)
            ),
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_serialize_summaries, merge_by_key(_deserialize_summaries(batches)))

    def finalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for totals in merge_by_key(_deserialize_summaries(batches)):
            yield _serialize_summaries(
                {key: finish(key, total) for key, total in totals.items()}
            )

    def apply_reducer(shuffled_df: DataFrame, reducer: Callable) -> DataFrame:
        return (
            shuffled_df.sortWithinPartitions("key") if growing_bytes else shuffled_df
        ).mapInArrow(reducer, _PARTIALS)

    partials_df = df.mapInArrow(
        with_prefetch(summarise_partition) if growing_bytes else summarise_partition,
        _PARTIALS,
    )
    min_reducers = parallelism(df.sparkSession)
    n_groups = max_partitions or max(df.select().rdd.getNumPartitions(), min_reducers)
    group_index = spark_partition_id()
    while n_groups > _FAN_IN:
        # Assign each key's salt groups to consecutive partitions, starting at an offset given by the key's hash.
        n_groups = math.ceil(n_groups / _FAN_IN)
        n_reducers = max(n_groups, min_reducers)
        key_offset = pmod(F.hash("key"), n_reducers)
        partials_df = partials_df.withColumn(
            "task", (key_offset + group_index % n_groups) % n_reducers
        )
        partials_df = apply_reducer(
            partials_df.repartitionById(n_reducers, "task"), merge_partition
        )
        group_index = pmod(spark_partition_id() - key_offset, n_reducers)
    results_df = apply_reducer(partials_df.repartition("key"), finalise_partition)
    return dict(pickle.loads(row.summary) for row in results_df.collect())


def reduce_pairs(
    pairs_rdd: RDD,
    merge: Callable[[Any, Any], Any],
    finish: Callable[[Any, Any], Any] = lambda key, summary: summary,
    n_reducers: int = 1,
    growing_bytes: Callable[[Any], int] | None = None,
) -> dict:
    """Reduce an RDD of (key, summary) pairs like ``reduce_summaries``, finalising the keys in ``n_reducers`` tasks.

    The RDD API avoids query planning overhead, which suits an aggregation that runs thousands of times.
    """
    fan_in, limit = _FAN_IN, _HELD_BYTES

    def merge_partition(summaries: Summaries) -> Summaries:
        return (
            pair
            for totals in _merged(summaries, merge, growing_bytes, limit)
            for pair in totals.items()
        )

    def merge_and_salt(partition_id: int, summaries: Summaries) -> Summaries:
        return (
            ((key, partition_id), total) for key, total in merge_partition(summaries)
        )

    def coarsen_salt(summaries: Summaries) -> Summaries:
        return (((key, salt // fan_in), total) for (key, salt), total in summaries)

    def finalise_partition(summaries: Summaries) -> Summaries:
        return ((key, finish(key, total)) for (key, _), total in summaries)

    partials_rdd = pairs_rdd.mapPartitionsWithIndex(merge_and_salt)
    # Even a single task may flush a growing summary in several parts, so force at least one merge level.
    n_groups = max(pairs_rdd.getNumPartitions(), 2 if growing_bytes else 1)
    while n_groups > 1:
        n_groups = math.ceil(n_groups / fan_in)
        partials_rdd = partials_rdd.mapPartitions(coarsen_salt)
        if growing_bytes:
            partials_rdd = partials_rdd.repartitionAndSortWithinPartitions(
                max(n_groups, n_reducers), keyfunc=repr
            )
        else:
            partials_rdd = partials_rdd.partitionBy(max(n_groups, n_reducers))
        partials_rdd = partials_rdd.mapPartitions(merge_partition)
    return partials_rdd.mapPartitions(finalise_partition).collectAsMap()


def _merged(
    summaries: Summaries, merge: Callable, growing_bytes: Callable | None, limit: int
) -> Iterator[dict]:
    size_of = growing_bytes or (lambda summary: 0)
    totals, buffered_bytes, previous_key = {}, 0, None
    for key, summary in summaries:
        if buffered_bytes > limit and key != previous_key:
            yield totals
            totals, buffered_bytes = {}, 0
        if key in totals:
            buffered_bytes = buffered_bytes - size_of(totals[key])
            summary = merge(totals[key], summary)
        totals[key], buffered_bytes, previous_key = (
            summary,
            buffered_bytes + size_of(summary),
            key,
        )
    yield totals


def _serialize_summaries(summaries: dict) -> pa.RecordBatch:
    keys = pa.array([repr(key) for key in summaries], pa.string())
    payloads = pa.array([pickle.dumps(pair) for pair in summaries.items()], pa.binary())
    return pa.record_batch([keys, payloads], names=["key", "summary"])


def _deserialize_summaries(batches: Iterator[pa.RecordBatch]) -> Summaries:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["summary"]
    )
