"""Distributed exact quantiles that never collect a whole column or group on one node.

``column_quantiles`` handles many columns of one table, and ``group_quantiles`` one column across any number
of groups. Both are deterministic regardless of row order or partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotcast.functions.sql import number, quote
from slotcast.operators.matrix import Matrix, iter_columns
from slotcast.operators.panel import Panel, series_sum, running_sum
from slotcast.operators.summaries import Summaries, reduce_summaries

# The first pass bins doubles by sign, exponent and the top eight mantissa bits; each later pass uses more bits.
_FIRST_PASS_IGNORED_BITS = 44
_BITS_PER_PASS = 16
# Key of the caller's extra summary; histogram keys start at 0.
_NEEDS_REFINEMENT = -1


class _Histogram(NamedTuple):
    """The minimum value, maximum value and row count of each non-empty bin."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray


class _CandidateRange(NamedTuple):
    """A range of a column's values that remains to be searched, and the bin resolution for the next pass."""

    column: int
    low: float = -math.inf
    high: float = math.inf
    rows_below: int = 0
    ignored_bits: int = _FIRST_PASS_IGNORED_BITS


def column_quantiles(
    matrix: Matrix, probabilities: Sequence[float], rank_error: float = 0.0
) -> np.ndarray:
    """Return a (columns, probabilities) array of quantiles, with NaN for columns that have no values.

    Each pass builds a bounded histogram, and the next refines only the bins that contain a target
    rank. Two passes are typical and four always suffice. Exact quantiles interpolate between
    adjacent values. With a ``rank_error``, a value whose rank is off by at most that fraction of the rows
    is accepted, which usually avoids the second pass; probabilities 0 and 1 stay exact.
    """
    return quantiles_and_summary(matrix, probabilities, rank_error)[0]


def quantiles_and_summary(
    matrix: Matrix,
    probabilities: Sequence[float],
    rank_error: float = 0.0,
    summarise: Callable[[np.ndarray, pa.RecordBatch], Any] | None = None,
    merge: Callable[[Any, Any], Any] | None = None,
) -> tuple[np.ndarray, Any]:
    """Like ``column_quantiles``, but also compute an extra summary in the first pass (None for empty input)."""
    read = matrix.read
    payload_df = matrix.frame.select(*matrix.payload)
    pending: dict[_CandidateRange, list[int] | None] = {
        _CandidateRange(column): None for column in range(len(matrix.names))
    }
    non_null_counts: dict[int, int] = {}
    values_by_rank: dict[tuple[int, int], float] = {}

    def build_histograms(batch: pa.RecordBatch) -> Summaries:
        block = read(batch)
        if summarise:
            yield _NEEDS_REFINEMENT, (None, summarise(block, batch))
        for index, (candidate, values) in enumerate(
            zip(
                candidates,
                iter_columns(block, (candidate.column for candidate in candidates)),
            )
        ):
            values = values[(values >= candidate.low) & (values <= candidate.high)]
            if len(values):
                yield index, (
                    candidate.ignored_bits,
                    _build_histogram(values, candidate.ignored_bits),
                )

    def merge_summaries(left: tuple, right: tuple) -> tuple:
        return (
            (None, merge(left[1], right[1])) if left[0] is None else _merge(left, right)
        )

    def find_rank_bins(
        index: int, summary: tuple[int, tuple]
    ) -> tuple[int, list[tuple]]:
        if index == _NEEDS_REFINEMENT:
            return summary[1]
        candidate = candidates[index]
        histogram = _Histogram(*summary[1])
        cumulative_counts = candidate.rows_below + np.cumsum(histogram.rows)
        ranks = pending[candidate] or _ranks(int(cumulative_counts[-1]), probabilities)
        bins = np.searchsorted(cumulative_counts, ranks, side="right")
        bin_stats = (
            histogram.low[bins],
            histogram.high[bins],
            cumulative_counts[bins] - histogram.rows[bins],
            histogram.rows[bins],
        )
        return int(cumulative_counts[-1]), list(
            zip(ranks, *(array.tolist() for array in bin_stats))
        )

    extra_summary = None
    while pending:
        candidates, next_pending = sorted(pending), {}
        # After the first pass a bin may hold a single value, so histogram size grows with the row count.
        results = reduce_summaries(
            payload_df,
            build_histograms,
            merge_summaries,
            find_rank_bins,
            growing_bytes=_histogram_bytes if non_null_counts else None,
        )
        extra_summary, summarise = results.pop(_NEEDS_REFINEMENT, extra_summary), None
        for index, (n_values, rank_bins) in results.items():
            candidate = candidates[index]
            tolerance = rank_error * non_null_counts.setdefault(
                candidate.column, n_values
            )
            for rank, low, high, rows_below, bin_rows in rank_bins:
                if (
                    low == high
                    or rank in (rows_below, rows_below + bin_rows - 1)
                    or bin_rows <= tolerance
                ):
                    values_by_rank[candidate.column, rank] = (
                        low if 2 * (rank - rows_below) < bin_rows else high
                    )
                else:
                    ignored_bits = (
                        0
                        if bin_rows <= 2**_BITS_PER_PASS
                        else max(0, candidate.ignored_bits - _BITS_PER_PASS)
                    )
                    next_pending.setdefault(
                        _CandidateRange(
                            candidate.column, low, high, rows_below, ignored_bits
                        ),
                        [],
                    ).append(rank)
        pending = next_pending

    quantiles = np.full((len(matrix.names), len(probabilities)), np.nan)
    for column, n_values in non_null_counts.items():
        for index, probability in enumerate(probabilities):
            position = probability * (n_values - 1)
            lower = values_by_rank[column, math.floor(position)]
            upper = values_by_rank[column, math.ceil(position)]
            weight = position % 1
            quantiles[column, index] = (
                lower if lower == upper else (1 - weight) * lower + weight * upper
            )
    return quantiles, extra_summary


def _ranks(n_values: int, probabilities: Sequence[float]) -> list[int]:
    return sorted(
        {
            round_fn(p * (n_values - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        }
    )


def _histogram_bytes(summary: tuple[int, tuple]) -> int:
    return sum(array.nbytes for array in summary[1])


def _build_histogram(values: np.ndarray, ignored_bits: int) -> tuple[np.ndarray, ...]:
    """Build a histogram that bins values by bit prefix, ignoring the lowest ``ignored_bits`` bits."""
    values = values + 0.0
    values.sort()
    prefixes = values.view(np.int64) >> ignored_bits
    edges = np.flatnonzero(
        np.concatenate([[True], prefixes[1:] != prefixes[:-1], [True]])
    )
    return values[edges[:-1]], values[edges[1:] - 1], np.diff(edges)


def _coarsen_histogram(
    histogram: _Histogram, ignored_bits: int
) -> tuple[np.ndarray, ...]:
    """Merge sorted bins that share a bit prefix, ignoring the lowest ``ignored_bits`` bits."""
    prefixes = histogram.low.view(np.int64) >> ignored_bits
    starts = np.flatnonzero(np.r_[True, prefixes[1:] != prefixes[:-1]])
    return (
        histogram.low[starts],
        np.maximum.reduceat(histogram.high, starts),
        np.add.reduceat(histogram.rows, starts),
    )


def _merge(left: tuple[int, tuple], right: tuple[int, tuple]) -> tuple[int, tuple]:
    arrays = [np.concatenate(pair) for pair in zip(left[1], right[1])]
    order = np.argsort(arrays[0], kind="stable")
    return left[0], _coarsen_histogram(
        _Histogram(*(array[order] for array in arrays)), left[0]
    )


@dataclass(frozen=True)
class Quantile:
    """A quantile to compute over the rows that match a condition.

    An interpolated median of an even count is the mean of the two middle values. Without interpolation,
    the quantile is the value at one-based position ceil(probability * count).
    """

    probability: float = 0.5
    where: str = "true"
    interpolated: bool = True


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Return the named quantiles of ``value_expr``, with one row per group that has a non-null value.

    Duplicate values are pre-aggregated before the shuffle, and the cumulative counts of a large group are
    computed in segments.
    """
    conditions = list(dict.fromkeys(quantile.where for quantile in quantiles.values()))
    counts_df = (
        df.selectExpr("*", f"{value_expr} AS _value")
        .where("_value IS NOT NULL")
        .groupBy(*keys, "_value")
        .agg(
            *(
                expr(f"count_if({condition}) AS _n{index}")
                for index, condition in enumerate(conditions)
            )
        )
    )
    running_aggs = {}
    for index in range(len(conditions)):
        running_aggs |= {
            f"_seen{index}": running_sum(f"_n{index}"),
            f"_size{index}": series_sum(f"_n{index}"),
        }
    ranked_df = (
        Panel.stored(counts_df, keys, ["_value"]).with_running(running_aggs).rows
    )
    quantile_exprs = [
        _quantile_expr(quantile, conditions.index(quantile.where))
        + f" AS {quote(name)}"
        for name, quantile in quantiles.items()
    ]
    return ranked_df.groupBy(*keys).agg(*map(expr, quantile_exprs))


def _quantile_expr(quantile: Quantile, condition_index: int) -> str:
    def value_at(rank: str) -> str:
        return f"min(if(_n{condition_index} > 0 AND _seen{condition_index} >= {rank}, _value, NULL))"

    probability = number(quantile.probability)
    if not quantile.interpolated:
        return value_at(f"ceil({probability} * _size{condition_index})")
    position = f"({probability} * (_size{condition_index} - 1))"
    lower = value_at(f"floor({position}) + 1")
    upper = value_at(f"ceil({position}) + 1")
    weight = f"max({position} % 1)"
    return (
        f"if({lower} = {upper}, {lower}, (1 - {weight}) * {lower} + {weight} * {upper})"
    )
