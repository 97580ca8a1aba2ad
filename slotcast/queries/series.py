"""Time-series features per scenario. Train and test slots form separate series, even if they share a scenario."""

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.autoregression import LOOKBACK_ROWS, Autoregression
from slotcast.operators.lookup import lookup_join
from slotcast.operators.panel import preceding_sum
from slotcast.operators.series import with_running_stats
from slotcast.plans import history
from slotcast.schema import ID, INFLOW, LAGGED_SIGNALS, LAYOUT, SCENARIO, SIGNALS, SPLIT
from slotcast.sources.tables import Warehouse


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's time index within its scenario, cumulative order inflow and change in congestion."""
    return _history(
        spark,
        data_dir,
        named=[history.TIME_INDEX, history.CUMULATIVE_INFLOW, history.VELOCITY],
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag-1 and lag-2 values and the first difference of four signals."""
    return _history(spark, data_dir, lagged=LAGGED_SIGNALS)


def rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling mean, max and standard deviation of five signals over the previous 3, 4 and 5 slots."""
    return _history(spark, data_dir, rolled=SIGNALS)


def short_term_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recent congestion level and persistence, and the relative change in order inflow."""
    return _history(
        spark,
        data_dir,
        named=[history.PERSISTENCE, history.HALF_HOUR_MEAN, history.INFLOW_GRADIENT],
    )


def causal_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forward fills, running totals and running statistics with no lookahead, as live forecasting requires."""
    panel = history.scenario_panel(Warehouse(spark, data_dir).slots, reach=0)
    df = (
        with_running_stats(panel, SIGNALS)
        .with_running({"inflow_before": preceding_sum(INFLOW)})
        .rows
    )
    running_cols = [
        f"{signal}_{stat}"
        for signal in SIGNALS
        for stat in ("last", "running_mean", "running_std")
    ]
    return df.selectExpr(
        SPLIT, ID, *running_cols, "coalesce(inflow_before, 0) AS inflow_before"
    )


def autoregressive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four signals 15 and 30 minutes ahead with a per-layout autoregression on their first differences."""
    tables = Warehouse(spark, data_dir)
    model = Autoregression.fit(
        history.scenario_panel(tables.train, LOOKBACK_ROWS), LAYOUT, LAGGED_SIGNALS
    )
    forecasts = model.forecast(
        history.scenario_panel(tables.slots, LOOKBACK_ROWS), [SPLIT, ID], scope="layout"
    )
    aliases = {
        "coef_1": "coef_1",
        "coef_2": "coef_2",
        "next_1": "forecast_15m",
        "next_2": "forecast_30m",
    }
    rounded_exprs = (
        f"round({column}, 9) AS {alias}" for column, alias in aliases.items()
    )
    return forecasts.selectExpr(
        SPLIT, ID, "feature", "fit_scope", "n_fitted", *rounded_exprs
    )


def scenario_stats_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join per-scenario training means and standard deviations to both splits; unseen scenarios get nulls."""
    tables = Warehouse(spark, data_dir)
    train_stats = history.scenario_stats(tables.train, [SCENARIO], SIGNALS)
    return _select_added_columns(
        lookup_join(tables.slots, train_stats, SCENARIO), tables.slots
    )


def scenario_stats_own(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario means and standard deviations within each split, so unseen scenarios also get values."""
    slots = Warehouse(spark, data_dir).slots
    keys = [SPLIT, SCENARIO]
    return _select_added_columns(
        lookup_join(slots, history.scenario_stats(slots, keys, SIGNALS), keys), slots
    )


def _history(spark: SparkSession, data_dir: str, **features) -> DataFrame:
    slots = Warehouse(spark, data_dir).slots
    return _select_added_columns(
        history.with_history(history.scenario_panel(slots), **features).rows, slots
    )


def _select_added_columns(df: DataFrame, slots: DataFrame) -> DataFrame:
    input_cols = set(slots.columns)
    return df.select(
        SPLIT,
        ID,
        *(
            name
            for name in df.columns
            if name not in input_cols and not name.startswith("_")
        ),
    )
