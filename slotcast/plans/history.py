"""Warehouse time-series features, computed within each scenario."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from slotcast.functions.sql import quote, with_columns
from slotcast.operators import series
from slotcast.operators.panel import Panel
from slotcast.schema import CONGESTION, ID, INFLOW, SCENARIO, SPLIT, TIME_COLUMNS

TIME_INDEX = "time_idx"
CUMULATIVE_INFLOW = "cumulative_inflow"
VELOCITY = "congestion_velocity"
PERSISTENCE = "congestion_persistence"
HALF_HOUR_MEAN = "congestion_30m_mean"
INFLOW_GRADIENT = "order_inflow_gradient"
RELATIVE_CONGESTION = "congestion_vs_scenario_mean"

ROLLING_SPANS = (3, 4, 5)
LOOKBACK_ROWS = max(ROLLING_SPANS)

# Feature name -> (operator, source column, optional window size in slots).
_SHORT_TERM_FEATURES = {
    VELOCITY: (series.velocity, CONGESTION),
    PERSISTENCE: (series.recent_spread, CONGESTION, 3),
    HALF_HOUR_MEAN: (series.recent_mean, CONGESTION, 2),
    INFLOW_GRADIENT: (series.relative_change, INFLOW),
}


def scenario_panel(slots: DataFrame, reach: int = LOOKBACK_ROWS) -> Panel:
    """Partition slots by split and scenario, ordered by time. Without a scenario column, each slot is its own series."""
    partition_cols = [
        name
        for name in (SPLIT, SCENARIO if SCENARIO in slots.columns else ID)
        if name in slots.columns
    ]
    time_exprs = {
        "_time": quote(name) for name in reversed(TIME_COLUMNS) if name in slots.columns
    }
    return Panel.of(
        with_columns(slots, time_exprs), partition_cols, [*time_exprs, ID], reach
    )


def with_history(
    panel: Panel,
    named: Collection[str] = (),
    lagged: Sequence[str] = (),
    rolled: Sequence[str] = (),
    spans: Sequence[int] = ROLLING_SPANS,
) -> Panel:
    """Add the features listed in ``named``, lags of the ``lagged`` columns and rolling statistics of ``rolled``."""
    if TIME_INDEX in named:
        panel = series.with_index(panel, TIME_INDEX)
    if CUMULATIVE_INFLOW in named:
        panel = series.with_running_total(panel, INFLOW, CUMULATIVE_INFLOW)
    short_term_exprs = {
        name: operator(panel, column, *span)
        for name, (operator, column, *span) in _SHORT_TERM_FEATURES.items()
        if name in named and panel.present([column])
    }
    return panel.with_columns(
        short_term_exprs
        | series.lag_exprs(panel, lagged)
        | series.rolling_stat_exprs(panel, rolled, spans)
    )


def scenario_stats(
    slots: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the mean and sample standard deviation of each column, grouped by ``keys``."""
    return slots.groupBy(*keys).agg(*series.stat_aggregates(columns, label="scenario"))


def relative_congestion_expr(scenario_mean_col: str) -> str:
    """Return a SQL expression for the ratio of a slot's congestion to its scenario mean."""
    return f"try_divide({CONGESTION}, {scenario_mean_col} + 1e-6)"
