"""Split long series into segments of consecutive rows, so that no series has to fit in one task.

Segment boundaries are chosen from a sample of the sort keys, as in a range partitioner. They affect only
how rows are partitioned, never the results.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, lit, to_json

from slotcast.functions.sql import listed, quote

SEGMENT = "_segment"
IS_OWN_ROW = "_own"

SEGMENT_ROWS_SETTING = "spark.slotcast.minSegmentRows"
DEFAULT_SEGMENT_ROWS = 4096

# Beyond this many segments, the segment size grows with the table to keep the boundary array bounded.
_MAX_SEGMENTS = 32768
_SAMPLES_PER_SEGMENT = 128
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class _SegmentBoundaries(NamedTuple):
    """The sorted boundaries as a constant array, their count, and the key hashes of the series that are split."""

    array: Column
    size: int
    series_hashes: list[int]


def target_segment_rows(spark: SparkSession, total_rows: int = 0) -> int:
    """Return the target number of rows per segment for a table with ``total_rows`` rows."""
    min_rows = int(spark.conf.get(SEGMENT_ROWS_SETTING, str(DEFAULT_SEGMENT_ROWS)))
    return max(min_rows, math.ceil(total_rows / _MAX_SEGMENTS))


def split_long_series(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    segment_rows: int,
) -> DataFrame | None:
    """Split series into segments of about ``segment_rows`` rows, adding ``SEGMENT`` and ``IS_OWN_ROW``.

    Returns None if no series is split.

    ``SEGMENT`` is 0 for an unsplit series. Any other value identifies one segment of one series, and
    increases along that series. Each segment also receives copies of at least the ``lookback`` preceding
    rows, as history for its first rows; ``IS_OWN_ROW`` is false for these overlap rows.
    """
    boundaries = _choose_boundaries(df, keys, order_by, lookback, segment_rows)
    if boundaries is None:
        return None
    series_key = _series_key_expr(keys)
    sort_key = f"struct({listed(order_by)})"
    # Binary search for the number of boundaries at or before each row. Rows of unsplit series skip the search.
    strides = ", ".join(
        str(2**power) for power in reversed(range(boundaries.size.bit_length()))
    )
    step_expr = f"if(get(_cuts, n + stride - 1).at <= struct({listed([*keys, *order_by])}), n + stride, n)"
    search_expr = f"aggregate(array({strides}), 0, (n, stride) -> {step_expr})"
    may_be_split = (
        f"hash({series_key}) IN ({', '.join(map(str, boundaries.series_hashes))})"
    )
    follows_boundary = f"get(_cuts, _passed - 1).series = {series_key}"
    precedes_boundary = f"get(_cuts, _passed).series = {series_key}"
    return (
        df.withColumn("_cuts", boundaries.array)
        .selectExpr("*", f"if({may_be_split}, {search_expr}, NULL) AS _passed")
        .selectExpr(
            "*",
            f"CASE WHEN {follows_boundary} THEN _passed WHEN {precedes_boundary} THEN -1 - _passed ELSE 0 END AS _home",
            f"{precedes_boundary} AND get(_cuts, _passed).history_from <= {sort_key} AS _shared",
        )
        .selectExpr(
            "*",
            f"explode_outer(if(_shared, array(_home, _passed + 1), array(_home))) AS {SEGMENT}",
        )
        .selectExpr("*", f"{SEGMENT} = _home AS {IS_OWN_ROW}")
        .drop("_cuts", "_passed", "_home", "_shared")
    )


def _choose_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    segment_rows: int,
) -> _SegmentBoundaries | None:
    """Choose the start row (``at``) and overlap start (``history_from``) of each segment after a series' first."""
    # Going back ``lookback`` sampled rows from a boundary covers at least ``lookback`` rows of the full series.
    samples_per_segment = min(segment_rows, max(_SAMPLES_PER_SEGMENT, 8 * lookback))
    window = f"OVER (PARTITION BY {_series_key_expr(keys)} ORDER BY {listed(order_by)})"
    boundaries_df = (
        df.select(*map(quote, [*keys, *order_by]))
        .sample(samples_per_segment / segment_rows, seed=0)
        .selectExpr(
            f"struct({listed([*keys, *order_by])}) AS at",
            f"{_series_key_expr(keys)} AS series",
            f"lag(struct({listed(order_by)}), {lookback}) {window} AS history_from",
            f"row_number() {window} AS place",
        )
        .where(f"place % {samples_per_segment} = 0")
        .selectExpr(
            "sort_array(collect_list(struct(at, series, history_from))) AS cuts"
        )
    )
    hashes_expr = expr("array_distinct(transform(cuts, cut -> hash(cut.series)))")
    boundaries_json, size, series_hashes = boundaries_df.select(
        to_json("cuts", _MICROSECOND_TIMESTAMP_OPTIONS), F.size("cuts"), hashes_expr
    ).first()
    array = from_json(
        lit(boundaries_json),
        boundaries_df.schema["cuts"].dataType,
        _MICROSECOND_TIMESTAMP_OPTIONS,
    )
    return _SegmentBoundaries(array, size, series_hashes) if size else None


def _series_key_expr(keys: Sequence[str]) -> str:
    return f"struct({listed(keys)})" if keys else "true"
