"""Labelled rows, binned and serialized into cached blocks that are reused by every boosting pass."""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
)

from slotcast.functions.sql import quote, with_columns
from slotcast.learning.binning import Binning
from slotcast.operators.folds import fold_or_default_expr
from slotcast.operators.lookup import create_local_table
from slotcast.operators.matrix import Matrix
from slotcast.session import parallelism, with_prefetch
from slotcast.storage import get_folder_sizes, scratch_folder

BLOCK_COLUMN = "block"

# Building histograms is 40% faster on 60,000 rows at a time than on a single Arrow batch of 10,000.
_ROWS_PER_BLOCK = 60_000
# Each block produces its own histograms in every pass, so a task's smaller remainder is merged into the previous block.
_REMAINDER_ROWS_THRESHOLD = 20_000
# Blocks are megabytes in size and readers buffer a whole row group, so Parquet must flush a row group after each block.
_LARGE_CELL_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(2**16),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
# Rebalance blocks only if there are at least this many bytes per core and skew slows a pass by more than this ratio.
_MANY_BYTES_PER_CORE = 8 * 2**20
_MAX_SKEW_RATIO = 1.2
# A serialized block starts with a header that holds the length of its pickled section.
_HEADER_BYTES = 8


class Block(NamedTuple):
    """A batch of thousands of rows: a features-by-rows bin matrix, plus each row's target, fold and ID hash."""

    bins: np.ndarray
    target: np.ndarray
    fold: np.ndarray
    row_hash: np.ndarray

    def held_out(self, fold: int | None) -> np.ndarray:
        return np.zeros(len(self.fold), bool) if fold is None else self.fold == fold


def read_block(serialized: bytes | pa.Buffer) -> Block:
    buffer = memoryview(serialized).cast("B")
    offset = _HEADER_BYTES + int.from_bytes(buffer[:_HEADER_BYTES])
    dtypes, is_flag, target, *other_fields = pickle.loads(buffer[_HEADER_BYTES:offset])
    bins = np.empty((len(dtypes), len(target)), np.result_type(np.uint8, *set(dtypes)))
    for index, dtype in enumerate(dtypes):
        values = np.frombuffer(
            buffer,
            dtype,
            math.ceil(len(target) / 8) if is_flag[index] else len(target),
            offset,
        )
        bins[index] = (
            np.unpackbits(values, count=len(target)) if is_flag[index] else values
        )
        offset += values.nbytes
    return Block(bins, target, *other_fields)


def read_blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    return (read_block(serialized.as_buffer()) for serialized in batch[BLOCK_COLUMN])


def _pack_block(fields: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Serialize a block, sorted by fold. Each feature uses its smallest dtype, and binary features are bit-packed.

    The features are appended as raw bytes after the pickled section, so reading them needs no intermediate copy.
    """
    block = Block(*fields)
    fold_order = np.argsort(block.fold, kind="stable")
    bins, *other_fields = (field.take(fold_order, axis=-1) for field in block)
    max_bins = bins.max(axis=1)
    features = [
        (
            np.packbits(values)
            if max_bin <= 1
            else values.astype(np.min_scalar_type(max_bin))
        )
        for values, max_bin in zip(bins, max_bins)
    ]
    pickled = pickle.dumps(
        ([values.dtype for values in features], max_bins <= 1, *other_fields),
        protocol=5,
    )
    return pa.record_batch(
        [[b"".join([len(pickled).to_bytes(_HEADER_BYTES), pickled, *features])]],
        names=[BLOCK_COLUMN],
    )


@dataclass(frozen=True)
class TrainingSet:
    """The serialized ``blocks``, plus a ``labels`` DataFrame with the target and fold columns of the same rows."""

    blocks: DataFrame
    binning: Binning
    labels: DataFrame

    def each_block(self) -> RDD:
        return self.blocks.rdd.map(lambda row: read_block(row[BLOCK_COLUMN]))

    def evict(self) -> None:
        """Evict the blocks from the cache. They are cached again on the next read."""
        storage_level = self.blocks.rdd.getStorageLevel()
        self.blocks.rdd.unpersist(blocking=True).persist(storage_level)

    @contextmanager
    def narrowed(self, feature_names: Collection[str]) -> Iterator[TrainingSet]:
        """Repack the blocks with only the given features, so that later passes do not read the others."""
        feature_indices = [
            index
            for index, name in enumerate(self.binning.names)
            if name in feature_names
        ]

        def repack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    _pack_block(block._replace(bins=block.bins[feature_indices]))
                    for block in read_blocks(batch)
                )

        repacked_df = self.blocks.mapInArrow(
            with_prefetch(repack_batches), f"{BLOCK_COLUMN} binary"
        )
        with cached_table(repacked_df, even_out=True) as blocks:
            binning = self.binning.select(
                [self.binning.names[index] for index in feature_indices]
            )
            yield TrainingSet(blocks, binning, self.labels)


@contextmanager
def training_set(
    inputs: Matrix, key: str, target: str, n_bins: int, categorical: Iterable[str] = ()
) -> Iterator[TrainingSet]:
    """Bin the rows with a non-null target and cache them for the duration of the context.

    The matrix's DataFrame must contain the ``key`` and ``target`` columns, plus ``FOLD`` if a fold is to be held out.
    """
    fold_expr = fold_or_default_expr(inputs.frame)
    column_exprs = {
        "_target": f"double({quote(target)})",
        "_fold": f"smallint({fold_expr})",
        "_hash": f"xxhash64({quote(key)})",
    }
    labelled = inputs.transform(
        lambda df: with_columns(df, column_exprs).dropna(subset="_target")
    )
    binning = Binning.fit(labelled, n_bins, categorical)
    read_features = labelled.read
    to_bins = binning.with_arrays().apply

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in filter(len, batches):
            buffered.append(
                [
                    to_bins(read_features(batch)),
                    *(batch[name].to_numpy().copy() for name in column_exprs),
                ]
            )
            cumulative_rows = np.cumsum([len(fields[-1]) for fields in buffered])
            if cumulative_rows[-1] >= _ROWS_PER_BLOCK + _REMAINDER_ROWS_THRESHOLD:
                n_batches = cumulative_rows.searchsorted(_ROWS_PER_BLOCK) + 1
                yield _pack_block(map(np.hstack, zip(*buffered[:n_batches])))
                del buffered[:n_batches]
        if buffered:
            yield _pack_block(map(np.hstack, zip(*buffered)))

    packed_df = labelled.frame.select(*column_exprs, *labelled.payload).mapInArrow(
        with_prefetch(pack_batches), f"{BLOCK_COLUMN} binary"
    )
    with cached_table(packed_df, even_out=True) as blocks:
        yield TrainingSet(blocks, binning, labelled.frame.select("_target", "_fold"))


@contextmanager
def cached_table(blocks: DataFrame, even_out: bool = False) -> Iterator[DataFrame]:
    """Cache blocks in a few large partitions, backed by a Parquet table from which lost partitions are recovered.

    The table's ``rdd`` is cached because it gives a task one block at a time, whereas an Arrow batch would hold many.
    Both cache and table are removed on exit. ``even_out`` rebalances large, skewed partitions, which costs a shuffle.
    """
    spark = blocks.sparkSession
    with scratch_folder(spark) as scratch_dir:
        blocks.write.options(**_LARGE_CELL_PARQUET_OPTIONS).parquet(
            f"{scratch_dir}/blocks"
        )
        table_df = (
            spark.read.schema(blocks.schema)
            .parquet(f"{scratch_dir}/blocks")
            .coalesce(parallelism(spark))
        )
        n_cores = spark.sparkContext.defaultParallelism
        if (
            even_out
            and get_folder_sizes(spark, scratch_dir)["blocks"]
            >= n_cores * _MANY_BYTES_PER_CORE
        ):
            table_df = _rebalance_blocks(table_df, n_cores)
        cached_rdd = table_df.rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield table_df
        finally:
            cached_rdd.unpersist()


def _rebalance_blocks(blocks: DataFrame, n_cores: int) -> DataFrame:
    """Repartition blocks evenly by size across cores, unless skew is low. Every pass waits for its slowest task."""
    indexed_df = blocks.withColumn("_number", monotonically_increasing_id())
    block_sizes = indexed_df.select(
        octet_length(BLOCK_COLUMN), "_number", spark_partition_id()
    ).collect()
    partition_bytes = Counter()
    core_bytes = np.zeros(n_cores, np.int64)
    assignments = []
    for size, block_id, partition_id in sorted(block_sizes, reverse=True):
        least_loaded_core = int(core_bytes.argmin())
        partition_bytes[partition_id] += size
        core_bytes[least_loaded_core] += size
        assignments.append((block_id, least_loaded_core))
    if (
        math.ceil(len(partition_bytes) / n_cores)
        * max(partition_bytes.values(), default=0)
        <= _MAX_SKEW_RATIO * core_bytes.max()
    ):
        return blocks
    assignments = broadcast(
        create_local_table(blocks.sparkSession, assignments, "_number long, _core int")
    )
    assigned_df = indexed_df.join(assignments, "_number", "left").fillna(0, "_core")
    return assigned_df.repartitionById(n_cores, "_core").select(*blocks.columns)
