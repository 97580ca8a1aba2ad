"""Forward-fill and backfill nulls in many columns within each series.

Each task processes complete series. A long series is split into chunks of bounded length, and a second
pass fills the leading nulls of each chunk from the first and last values of the other chunks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from slotcast.functions.sql import listed, quote
from slotcast.operators.lookup import lookup_join
from slotcast.operators.matrix import (
    VALUES,
    Matrix,
    from_bytes,
    to_arrays,
    to_block,
    to_bytes,
)
from slotcast.operators.panel import ALL_ROWS, EARLIER_ROWS, Panel
from slotcast.operators.segments import IS_OWN_ROW, SEGMENT, target_segment_rows
from slotcast.session import with_prefetch
from slotcast.storage import checkpoint

NULL_MASK = "_gaps"

_FILLED = "_filled"
_CHUNK = "_piece"
_SEGMENTS_PER_CHUNK = 8


def fill_within_series(
    panel: Panel, values_expr: str, names: Sequence[str], keep: Sequence[str]
) -> Matrix:
    """Forward-fill nulls within each series, then backfill any leading nulls.

    ``values_expr`` is a SQL expression for an array of the named columns. The result's frame has the ``keep``
    columns and ``NULL_MASK``, which ``get_original_null_mask`` decodes to show which values were null.
    """
    sorted_df = _sort_within_series(panel, values_expr, keep)
    passthrough = [name for name in sorted_df.columns if name not in (VALUES, "_opens")]
    schema = (
        StructType([sorted_df.schema[name] for name in passthrough])
        .add(NULL_MASK, "binary")
        .add(_FILLED, "binary")
    )
    if _CHUNK in passthrough:
        schema.add("_first", ArrayType(DoubleType())).add(
            "_last", ArrayType(DoubleType())
        )

    def fill_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_series(batches):
            block = np.require(to_block(batch[VALUES]), requirements="W")
            is_start = np.asarray(batch["_opens"])
            null_mask = np.isnan(block)
            leading_nulls = _fill_null_runs(block, null_mask, is_start)
            boundaries = (
                _reset_leading_nulls(block, leading_nulls, is_start, batch[_CHUNK])
                if _CHUNK in passthrough
                else []
            )
            new_columns = [
                to_bytes(np.packbits(null_mask, axis=1)),
                to_bytes(block),
                *boundaries,
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough), *new_columns],
                names=schema.names,
            )

    filled = as_filled_matrix(
        sorted_df.mapInArrow(with_prefetch(fill_batches), schema), names
    )
    return _fill_across_chunks(filled, keep) if _CHUNK in passthrough else filled


def as_filled_matrix(df: DataFrame, names: Sequence[str]) -> Matrix:
    """Wrap the DataFrame of a ``fill_within_series`` result in a ``Matrix``."""
    return Matrix(
        df, tuple(names), (_FILLED,), lambda batch: from_bytes(batch[_FILLED])
    )


def get_original_null_mask(batch: pa.RecordBatch, n_columns: int) -> np.ndarray:
    """For a batch of filled rows, return a block with 1 where a value was null and 0 elsewhere."""
    return np.unpackbits(
        from_bytes(batch[NULL_MASK], np.uint8), axis=1, count=n_columns
    )


def _sort_within_series(
    panel: Panel, values_expr: str, keep: Sequence[str]
) -> DataFrame:
    """Sort each series, add ``_CHUNK`` to long ones, and flag the first row of each series or chunk in ``_opens``."""
    chunk_size = _SEGMENTS_PER_CHUNK * target_segment_rows(panel.frame.sparkSession)
    row_index = f"(row_number() {panel.over()} - 1)"
    segment = SEGMENT if panel.segmented else "0"
    marker_exprs = {"_opens": f"{row_index} % {chunk_size} = 0"}
    if panel.segmented or panel.longest > chunk_size:
        is_long = f"{segment} != 0 OR count(*) {panel.over(ALL_ROWS)} > {chunk_size}"
        series_key = f"struct({listed(panel.keys) or 'true'})"
        chunk_id = f"named_struct('series', {series_key}, 'segment', {segment}, 'number', {row_index} DIV {chunk_size})"
        marker_exprs[_CHUNK] = f"if({is_long}, {chunk_id}, NULL)"
    return (
        (panel.frame.where(IS_OWN_ROW) if panel.segmented else panel.frame)
        .selectExpr(
            "*",
            f"{values_expr} AS {VALUES}",
            *(f"{expr} AS {name}" for name, expr in marker_exprs.items()),
        )
        .sortWithinPartitions(*panel.partition, *panel.order)
        .selectExpr(*map(quote, keep), VALUES, *marker_exprs)
    )


def _align_batches_to_series(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no series, or chunk of a long series, spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        starts = np.flatnonzero(batch["_opens"])
        if len(starts) and (pending or starts[-1]):
            yield pa.concat_batches([*pending, batch.slice(0, starts[-1])])
            pending, batch = [], batch.slice(starts[-1])
        pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def _fill_null_runs(
    block: np.ndarray, null_mask: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Forward-fill each run of nulls in place, or backfill it if it starts a series or chunk.

    Returns the row and column indices of the cells in those leading runs.
    """
    columns, rows = np.divmod(np.flatnonzero(null_mask.T), len(null_mask))
    is_run_start = is_start[rows] | ~null_mask[rows - 1, columns]
    is_end = np.roll(is_start, -1)
    run_starts = rows[is_run_start]
    run_ends = rows[np.roll(is_run_start, -1)]
    source_rows = np.where(
        is_start[run_starts],
        np.where(is_end[run_ends], run_ends, run_ends + 1),
        run_starts - 1,
    )
    block[rows, columns] = np.repeat(
        block[source_rows, columns[is_run_start]], run_ends - run_starts + 1
    )
    return np.stack([rows, columns])[
        :, np.repeat(is_start[run_starts], run_ends - run_starts + 1)
    ]


def _reset_leading_nulls(
    block: np.ndarray,
    leading_nulls: np.ndarray,
    is_start: np.ndarray,
    chunk_ids: pa.Array,
) -> list[pa.Array]:
    """Reset each chunk's ``leading_nulls`` to NaN in place, and return the chunk's first and last values.

    Both returned columns hold an array on the chunk's first row and null on all other rows.
    """
    in_chunk = np.asarray(chunk_ids.is_valid())
    is_first = is_start & in_chunk
    is_last = np.roll(is_start, -1) & in_chunk
    chunk_indices = pa.array(np.cumsum(is_first) - 1, mask=~is_first)
    boundaries = [
        to_arrays(block[row_mask]).take(chunk_indices)
        for row_mask in (is_first, is_last)
    ]
    rows, columns = leading_nulls[:, in_chunk[leading_nulls[0]]]
    block[rows, columns] = np.nan
    return boundaries


def _fill_across_chunks(filled: Matrix, keep: Sequence[str]) -> Matrix:
    """Fill each chunk's leading nulls with the last non-null value of earlier chunks, or else the series' first."""
    checkpointed_df = checkpoint(filled.frame)
    window_spec = f"PARTITION BY {_CHUNK}.series, position ORDER BY {_CHUNK}"
    previous_value = f"last(edge._last, true) OVER ({window_spec} {EARLIER_ROWS})"
    first_value = f"first(edge._first, true) OVER ({window_spec} {ALL_ROWS})"
    fill_values_df = (
        checkpointed_df.selectExpr(
            _CHUNK, "posexplode(arrays_zip(_first, _last)) AS (position, edge)"
        )
        .selectExpr(
            _CHUNK,
            f"struct(position, coalesce({previous_value}, {first_value}) AS value) AS cell",
        )
        .groupBy(_CHUNK)
        .agg(F.expr("sort_array(collect_list(cell)).value AS _opening"))
    )

    def fill_leading_nulls(block: np.ndarray, batch: pa.RecordBatch) -> list[pa.Array]:
        return [to_bytes(np.where(np.isnan(block), to_block(batch["_opening"]), block))]

    chunked = replace(
        filled,
        frame=lookup_join(
            checkpointed_df.where(f"{_CHUNK} IS NOT NULL"), fill_values_df, _CHUNK
        ),
    )
    filled_chunks_df = chunked.map_blocks(
        fill_leading_nulls,
        {_FILLED: pa.binary()},
        [*keep, NULL_MASK],
        using=["_opening"],
    )
    return replace(
        filled,
        frame=checkpointed_df.where(f"{_CHUNK} IS NULL")
        .select(*filled_chunks_df.columns)
        .union(filled_chunks_df),
    )
