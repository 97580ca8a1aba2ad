"""Pack many numeric columns into one column for vectorised processing.

Spark plans, compiles and converts a row of several hundred columns three to five times more slowly
than a row with one array of the same values. Operators that apply the same logic to every column therefore
use a ``Matrix``, whose rows are passed to tasks as 2D NumPy arrays (blocks) with NaN for missing values.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from slotcast.functions.sql import double_array, quote, string_array
from slotcast.session import with_prefetch

VALUES = "_values"

_FLAGS = "_flags"
# Blocks are transposed in tiles that fit in the CPU cache.
_STRIP_COLUMNS = 32
_TILE_ROWS = 512

Blocks = Iterator[tuple[np.ndarray, pa.RecordBatch]]


def to_block(arrays: pa.ListArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length arrays to a block of shape (rows, columns)."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), len(arrays[0]))
    )


def to_arrays(block: np.ndarray, dtype: pa.DataType | None = None) -> pa.ListArray:
    """Convert a block to an Arrow list column, replacing NaN with null."""
    offsets = np.arange(len(block) + 1, dtype=np.int32) * block.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(block.ravel(), dtype, from_pandas=True)
    )


def to_bytes(block: np.ndarray) -> pa.BinaryArray:
    """Serialise each row of a block into an Arrow binary column, which Spark stores without decoding."""
    offsets = (
        np.arange(len(block) + 1, dtype=np.int32) * block.shape[1] * block.itemsize
    )
    return pa.Array.from_buffers(
        pa.binary(),
        len(block),
        [None, pa.py_buffer(offsets), pa.py_buffer(block.ravel())],
    )


def from_bytes(rows: pa.BinaryArray, dtype: type = np.float64) -> np.ndarray:
    """Return a read-only block view of a non-empty column produced by ``to_bytes``."""
    rows = rows.cast(pa.large_binary())
    _, offsets, data = rows.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [rows.offset, rows.offset + len(rows)]
    ]
    return np.frombuffer(data[start:end], dtype).reshape(len(rows), -1)


def iter_columns(block: np.ndarray, positions: Iterable[int]) -> Iterator[np.ndarray]:
    """Yield contiguous column copies. Adjacent columns are copied together, so ``positions`` should be sorted."""
    for strip_index, strip_positions in groupby(
        positions, lambda position: position // _STRIP_COLUMNS
    ):
        strip = block[
            :, strip_index * _STRIP_COLUMNS : (strip_index + 1) * _STRIP_COLUMNS
        ]
        columns = np.empty(strip.shape[::-1], block.dtype)
        for start in range(0, len(block), _TILE_ROWS):
            columns[:, start : start + _TILE_ROWS] = strip[start : start + _TILE_ROWS].T
        yield from (columns[position % _STRIP_COLUMNS] for position in strip_positions)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack a (rows, bits) block into a (words, rows) array of 64-bit words, least significant bit first."""
    packed = np.packbits(bits, axis=1, bitorder="little")
    return (
        np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))))
        .view("<i8")
        .T
    )


def _read_values(batch: pa.RecordBatch) -> np.ndarray:
    return to_block(batch[VALUES])


@dataclass(frozen=True)
class Matrix:
    """Named numeric columns stored in the ``payload`` columns of ``frame``, and decoded by ``read``.

    Other columns of the frame, such as ids and folds, remain regular columns. Views like ``select``
    only change ``read``, so they run inside the next task rather than as a separate stage.
    """

    frame: DataFrame
    names: tuple[str, ...]
    payload: tuple[str, ...] = (VALUES,)
    read: Callable[[pa.RecordBatch], np.ndarray] = _read_values

    @classmethod
    def pack(
        cls, df: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
    ) -> Matrix:
        return cls(
            df.selectExpr(*map(quote, keep), f"{double_array(names)} AS {VALUES}"),
            tuple(names),
        )

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Matrix:
        """Apply a DataFrame transformation, such as a filter, join or checkpoint. It must keep the payload columns."""
        return replace(self, frame=step(self.frame))

    def where(self, condition: str) -> Matrix:
        return self.transform(lambda df: df.where(condition))

    def select(self, names: Sequence[str]) -> Matrix:
        if tuple(names) == self.names:
            return self
        read = self.read
        positions = [self.names.index(name) for name in names]
        return replace(
            self, names=tuple(names), read=lambda batch: read(batch)[:, positions]
        )

    def name_at(self, position: str) -> str:
        """Return SQL for the name of the column at a zero-based position."""
        return f"{string_array(self.names)}[{position}]"

    def map_blocks(
        self,
        func: Callable[[np.ndarray, pa.RecordBatch], Sequence],
        outputs: Mapping[str, pa.DataType],
        keep: Sequence[str] = (),
        using: Sequence[str] = (),
        preprocess: Callable[[Blocks], Blocks] = iter,
    ) -> DataFrame:
        """Compute the ``outputs`` columns by applying ``func`` to each block and its source batch.

        The batch contains the ``keep`` and ``using`` columns. ``keep`` columns are passed through, so if there are
        any, ``func`` must return one value per row. ``preprocess`` can re-encode and merge a task's blocks first.
        """
        read = self.read
        output_schema = pa.schema(outputs)

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block, batch in preprocess(
                (read(batch), batch) for batch in filter(len, batches)
            ):
                results = zip(func(block, batch), output_schema.types, strict=True)
                columns = [
                    pa.array(values, dtype, from_pandas=True)
                    for values, dtype in results
                ]
                yield pa.record_batch(
                    [*(batch[name] for name in keep), *columns],
                    names=[*keep, *output_schema.names],
                )

        input_df = self.frame.selectExpr(
            *map(quote, dict.fromkeys([*keep, *using, *self.payload]))
        )
        schema = StructType(
            [
                *(input_df.schema[name] for name in keep),
                *from_arrow_schema(output_schema),
            ]
        )
        return input_df.mapInArrow(with_prefetch(process_batches), schema)

    def to_array(self, name: str, keep: Sequence[str]) -> DataFrame:
        """Return the matrix as a single array column."""
        return self.map_blocks(
            lambda block, _: [to_arrays(block)], {name: pa.list_(pa.float64())}, keep
        )

    def to_columns(
        self,
        keep: Sequence[str],
        types: Mapping[str, pa.DataType] | None = None,
        flags: Collection[str] = (),
    ) -> DataFrame:
        """Unpack the matrix into regular columns, typed as double unless overridden in ``types``.

        ``flags`` columns contain only 0 and 1. They are sent to Spark bit-packed and unpacked there as byte columns.
        """
        positions_by_type: dict[pa.DataType, list[int]] = {}
        select_exprs, flag_positions = [], []
        for position, name in enumerate(self.names):
            if name in flags:
                select_exprs.append(
                    f"getbit({_FLAGS}_{len(flag_positions) // 64}, {len(flag_positions) % 64}) AS {quote(name)}"
                )
                flag_positions.append(position)
                continue
            dtype = (types or {}).get(name, pa.float64())
            positions = positions_by_type.setdefault(dtype, [])
            select_exprs.append(
                f"{VALUES}_{list(positions_by_type).index(dtype)}[{len(positions)}] AS {quote(name)}"
            )
            positions.append(position)

        def split_by_type(block: np.ndarray, _: pa.RecordBatch) -> list[pa.Array]:
            values = [
                to_arrays(block.take(positions, axis=1), dtype)
                for dtype, positions in positions_by_type.items()
            ]
            return [
                *values,
                *(
                    _pack_bits((block != 0).take(flag_positions, axis=1))
                    if flag_positions
                    else ()
                ),
            ]

        # Spark builds a row faster from one array per type than from hundreds of Arrow columns.
        array_fields = {
            f"{VALUES}_{index}": pa.list_(dtype)
            for index, dtype in enumerate(positions_by_type)
        }
        flag_fields = {
            f"{_FLAGS}_{start // 64}": pa.int64()
            for start in range(0, len(flag_positions), 64)
        }
        return self.map_blocks(
            split_by_type, array_fields | flag_fields, keep
        ).selectExpr(*map(quote, keep), *select_exprs)

    def partial_value_counts(self) -> DataFrame:
        """Return each column's per-block value counts as (position, value, n). Missing values are counted as null."""

        def count_values(block: np.ndarray, _: pa.RecordBatch) -> list[np.ndarray]:
            values, counts = zip(
                *(np.unique(column + 0.0, return_counts=True) for column in block.T)
            )
            positions = np.repeat(
                np.arange(len(values)), [len(column_values) for column_values in values]
            )
            return [positions, np.concatenate(values), np.concatenate(counts)]

        return self.map_blocks(
            count_values,
            {"position": pa.int32(), "value": pa.float64(), "n": pa.int64()},
        )
