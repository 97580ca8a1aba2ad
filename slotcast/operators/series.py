"""Row index, lag, rolling and cumulative features for each series. Missing source columns are skipped."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

from slotcast.functions.sql import clip_lower, quote, sample_stddev
from slotcast.operators.panel import (
    Panel,
    running_first,
    running_last,
    preceding_sum,
    running_sum,
)

_ROLLING_AGGREGATES = {"mean": "avg", "max": "max", "std": "stddev_samp"}


def with_index(panel: Panel, output_col: str) -> Panel:
    """Add a 0-based row index within each series."""
    indexed = panel.with_running({"_rows_so_far": running_sum("1L")}).with_columns(
        {output_col: "_rows_so_far - 1"}
    )
    return indexed.transform(lambda df: df.drop("_rows_so_far"))


def with_running_total(panel: Panel, column: str, output_col: str) -> Panel:
    """Add the running total as ``output_col`` and the previous row's total as ``{output_col}_lag1``.

    The total is null where the value is null. The lagged total defaults to 0 instead of null.
    """
    if not panel.present([column]):
        return panel
    value = quote(column)
    lag_col = f"{output_col}_lag1"
    with_totals = panel.with_running(
        {output_col: running_sum(value), lag_col: preceding_sum(value)}
    )
    return with_totals.with_columns(
        {
            output_col: f"nvl2({value}, {quote(output_col)}, NULL)",
            lag_col: f"nvl2({panel.lag(value)}, {quote(lag_col)}, 0)",
        }
    )


def lag_exprs(panel: Panel, columns: Sequence[str], max_lag: int = 2) -> dict[str, str]:
    """Return SQL for each column's lags up to ``max_lag`` and its first difference. Nulls are not skipped."""
    features = {}
    for column in panel.present(columns):
        value = quote(column)
        features |= {
            f"{column}_lag{offset}": panel.lag(value, offset)
            for offset in range(1, max_lag + 1)
        }
        features[f"{column}_diff1"] = f"{value} - {panel.lag(value)}"
    return features


def rolling_stat_exprs(
    panel: Panel, columns: Sequence[str], spans: Sequence[int]
) -> dict[str, str]:
    """Return SQL for the rolling mean, maximum and sample standard deviation per span, excluding the current row."""
    return {
        f"{column}_roll{span}_{suffix}": panel.recent(
            f"{agg_func}({quote(column)})", span
        )
        for column in panel.present(columns)
        for span in spans
        for suffix, agg_func in _ROLLING_AGGREGATES.items()
    }


def velocity(panel: Panel, column: str) -> str:
    """Return SQL for the difference from the previous row, or 0 if either value is null."""
    return f"coalesce({quote(column)} - {panel.lag(quote(column))}, 0)"


def relative_change(panel: Panel, column: str) -> str:
    """Return SQL for the difference from the previous row, divided by ``abs(previous) + 1``."""
    previous = panel.lag(quote(column))
    return f"({quote(column)} - {previous}) / (abs({previous}) + 1)"


def recent_mean(panel: Panel, column: str, span: int) -> str:
    return panel.recent(f"avg({quote(column)})", span)


def recent_spread(panel: Panel, column: str, span: int) -> str:
    """Return SQL for the sample standard deviation of the previous ``span`` rows, or 0 with fewer than two values."""
    return f"coalesce({panel.recent(f'stddev_samp({quote(column)})', span)}, 0)"


def with_running_stats(panel: Panel, columns: Sequence[str]) -> Panel:
    """Add the last value, running mean and running sample standard deviation up to each row, ignoring nulls.

    Values are shifted by the series' first value before squaring. This keeps the standard deviation numerically
    stable for values far from zero and exactly 0 for constant ones, and lets segments be merged by addition.
    """
    columns = panel.present(columns)
    first_values = {
        f"_first_{index}": running_first(quote(column))
        for index, column in enumerate(columns)
    }
    sums, last_values, features = {}, {}, {}
    for index, column in enumerate(columns):
        value = quote(column)
        shifted = f"({quote(column)} - _first_{index})"
        count, total, shifted_sum, shifted_sum_sq = (
            f"_{stat}_{index}" for stat in ("count", "total", "offsets", "squares")
        )
        sums |= {
            count: running_sum(f"nvl2({value}, 1L, NULL)"),
            total: running_sum(value),
            shifted_sum: running_sum(shifted),
            shifted_sum_sq: running_sum(f"{shifted} * {shifted}"),
        }
        last_values[f"{column}_last"] = running_last(value)
        centred_sum_sq = clip_lower(
            f"({shifted_sum_sq} - {shifted_sum} * {shifted_sum} / {count})", 0
        )
        features[f"{column}_running_mean"] = f"{total} / {count}"
        features[f"{column}_running_std"] = (
            f"sqrt(try_divide({centred_sum_sq}, {count} - 1))"
        )
    with_stats = (
        panel.with_running(first_values)
        .with_running(sums | last_values)
        .with_columns(features)
    )
    return with_stats.transform(lambda df: df.drop(*first_values, *sums))


def stat_aggregates(columns: Sequence[str], label: str) -> list[Column]:
    """Return mean and sample standard deviation aggregates, named ``COLUMN_LABEL_mean`` and ``COLUMN_LABEL_std``."""
    return [
        expr(f"{agg_expr} AS {quote(f'{column}_{label}_{suffix}')}")
        for column in columns
        for suffix, agg_expr in (
            ("mean", f"avg({quote(column)})"),
            ("std", sample_stddev(quote(column))),
        )
    ]
