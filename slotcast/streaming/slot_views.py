"""Materialized view definitions: time series features, scenario statistics, site windows and forecast errors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from slotcast.functions.sql import number
from slotcast.learning.ensemble import PREDICTION
from slotcast.operators.panel import Panel
from slotcast.operators.retractable import RetractableMax, RetractableMoments
from slotcast.plans import history
from slotcast.schema import (
    CONGESTION,
    FEED_SCHEMA,
    ID,
    INFLOW,
    LAGGED_SIGNALS,
    LAYOUT,
    SCENARIO,
    SIGNALS,
    TARGET,
)
from slotcast.streaming.sources import RECENCY_COLUMNS
from slotcast.streaming.stores import Totals, View

SLOT_TIME = "slot_ts"

# A non-null constant, so its count equals the number of slots.
_SLOT_COUNT_MEASURE = {"slot": "0"}
_SITES_PER_PERIOD = 2**24


def _filter_timed_slots(slots: DataFrame) -> DataFrame:
    return slots.where(f"{SCENARIO} IS NOT NULL AND {SLOT_TIME} IS NOT NULL")


def _build_live_panel(slots: DataFrame) -> Panel:
    return Panel.stored(
        slots.drop(*RECENCY_COLUMNS), [SCENARIO], [SLOT_TIME, ID], history.LOOKBACK_ROWS
    )


def _compute_lag_features(slots: DataFrame) -> DataFrame:
    return history.with_history(
        _build_live_panel(slots), [history.TIME_INDEX], LAGGED_SIGNALS
    ).rows.drop(*LAGGED_SIGNALS)


def _compute_series_features(slots: DataFrame) -> DataFrame:
    feature_cols = [history.TIME_INDEX, history.CUMULATIVE_INFLOW, history.VELOCITY]
    features_df = history.with_history(
        _build_live_panel(slots), feature_cols, [CONGESTION], [CONGESTION], spans=[3]
    ).rows
    rolling_cols = [
        f"{CONGESTION}_roll3_{statistic}" for statistic in ("mean", "max", "std")
    ]
    return features_df.select(
        ID,
        SCENARIO,
        *feature_cols[:2],
        f"{CONGESTION}_lag1",
        history.VELOCITY,
        *rolling_cols,
    )


def _assign_sliding_windows(slots: DataFrame) -> DataFrame:
    valid_df = slots.where(f"{LAYOUT} IS NOT NULL AND {SLOT_TIME} IS NOT NULL")
    return valid_df.withColumn(
        "window_start", window(SLOT_TIME, "30 minutes", "15 minutes").start
    )


def _assign_daily_windows(slots: DataFrame) -> DataFrame:
    valid_df = slots.where(f"{LAYOUT} IS NOT NULL AND {SLOT_TIME} IS NOT NULL")
    return valid_df.withColumn("day_start", window(SLOT_TIME, "1 day").start)


def _time_site_locality_sql(start_col: str) -> str:
    return f"unix_seconds({start_col}) DIV 900 * {_SITES_PER_PERIOD} + pmod({LAYOUT}, {_SITES_PER_PERIOD})"


def build_forecast_error_totals(baseline: float) -> Totals:
    """Define forecast error metrics per site and UTC day against a constant baseline. Slots may be unlabelled."""
    metric_exprs = {
        "mean_delay": TARGET,
        "bias": f"{PREDICTION} - {TARGET}",
        "mae": f"abs({PREDICTION} - {TARGET})",
        "baseline_mae": f"abs({number(baseline)} - {TARGET})",
    }
    moments = RetractableMoments(_SLOT_COUNT_MEASURE | metric_exprs)
    return Totals(
        columns=[LAYOUT, SLOT_TIME, TARGET, PREDICTION],
        groups=[LAYOUT, "day_start"],
        assign=_assign_daily_windows,
        locality=_time_site_locality_sql("day_start"),
        source_schema=f"{FEED_SCHEMA}, {TARGET} double, {PREDICTION} double",
        moments=moments,
        results={
            "n_slots": moments.count("slot"),
            "n_labelled": moments.count("mean_delay"),
            **{name: moments.mean(name) for name in metric_exprs},
            "degraded": f"({moments.mean('mae')} > {moments.mean('baseline_mae')}) IS TRUE",
        },
    )


LAG_FEATURES = View(
    columns=[SCENARIO, SLOT_TIME, *LAGGED_SIGNALS],
    groups=[SCENARIO],
    keys=[ID],
    assign=_filter_timed_slots,
    compute=_compute_lag_features,
)
SERIES_FEATURES = View(
    columns=[SCENARIO, SLOT_TIME, INFLOW, CONGESTION],
    groups=[SCENARIO],
    keys=[ID],
    assign=_filter_timed_slots,
    compute=_compute_series_features,
)

_SIGNAL_MOMENTS = RetractableMoments(
    _SLOT_COUNT_MEASURE | {name: name for name in SIGNALS}, spread=True
)
SCENARIO_STATS = Totals(
    columns=[SCENARIO, SLOT_TIME, *SIGNALS],
    groups=[SCENARIO],
    assign=lambda slots: slots.dropna(subset=SCENARIO),
    moments=_SIGNAL_MOMENTS,
    maximum=RetractableMax(SLOT_TIME),
    results={
        "n_slots": _SIGNAL_MOMENTS.count("slot"),
        "last_slot_ts": RetractableMax.VALUE,
    }
    | {
        f"{name}_scenario_{suffix}": statistic(name)
        for name in SIGNALS
        for suffix, statistic in (
            ("mean", _SIGNAL_MOMENTS.mean),
            ("std", _SIGNAL_MOMENTS.deviation),
        )
    },
)

_LOAD_MOMENTS = RetractableMoments(
    _SLOT_COUNT_MEASURE | {INFLOW: INFLOW, CONGESTION: CONGESTION}
)
LAYOUT_WINDOWS = Totals(
    columns=[LAYOUT, SLOT_TIME, INFLOW, CONGESTION],
    groups=[LAYOUT, "window_start"],
    assign=_assign_sliding_windows,
    locality=_time_site_locality_sql("window_start"),
    moments=_LOAD_MOMENTS,
    maximum=RetractableMax(CONGESTION),
    results={
        "n_slots": _LOAD_MOMENTS.count("slot"),
        "total_inflow": _LOAD_MOMENTS.total(INFLOW),
        "mean_congestion": _LOAD_MOMENTS.mean(CONGESTION),
        "max_congestion": RetractableMax.VALUE,
    },
)
