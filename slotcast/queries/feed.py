"""Tables maintained from the live feed. Each query processes all available data and returns its table.

Pass the ``output_dir`` of a previous run to resume from it and read only new data.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from slotcast.learning.settings import QUICK_SETTINGS, Settings
from slotcast.sources.tables import Warehouse
from slotcast.storage import new_temp_path
from slotcast.streaming import jobs, slot_views
from slotcast.streaming.daily_refresh import refresh_by_day
from slotcast.streaming.feed_model import backtest
from slotcast.streaming.sources import read_feed, read_outcomes

BACKTEST_CUTOFF = datetime(2025, 3, 10, tzinfo=timezone.utc)


def stream_slot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest message for each slot, handling duplicates, late arrivals and corrections."""
    job_dir = output_dir or new_temp_path(spark, "stream_slot_upsert")
    return jobs.maintain_current_slots(_load_feed(spark, data_dir), job_dir).catch_up()


def stream_enriched_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enrich each message with load features derived from its readings and layout."""
    job_dir = output_dir or new_temp_path(spark, "stream_enriched_features")
    return jobs.enrich_messages(
        _load_feed(spark, data_dir), Warehouse(spark, data_dir).layouts, job_dir
    ).catch_up()


def stream_series_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain lag, rolling and cumulative features per scenario, updating them when an earlier slot arrives late."""
    job_dir = output_dir or new_temp_path(spark, "stream_series_features")
    return jobs.maintain_view(
        _load_feed(spark, data_dir), slot_views.SERIES_FEATURES, job_dir
    ).catch_up()


def stream_scenario_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-scenario means and standard deviations, retracting readings superseded by corrections."""
    job_dir = output_dir or new_temp_path(spark, "stream_scenario_stats")
    return jobs.maintain_view(
        _load_feed(spark, data_dir), slot_views.SCENARIO_STATS, job_dir
    ).catch_up()


def stream_layout_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate inflow and congestion per layout over 30-minute event-time windows that slide every 15 minutes."""
    job_dir = output_dir or new_temp_path(spark, "stream_layout_windows")
    return jobs.maintain_view(
        _load_feed(spark, data_dir), slot_views.LAYOUT_WINDOWS, job_dir
    ).catch_up()


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the feed's hourly missing-value rates with those of the training data."""
    job_dir = output_dir or new_temp_path(spark, "stream_missing_monitor")
    return jobs.monitor_missing_rates(
        _load_feed(spark, data_dir), Warehouse(spark, data_dir).train, job_dir
    ).catch_up()


def stream_label_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join live slots to their later observed delays to build a training table incrementally."""
    job_dir = output_dir or new_temp_path(spark, "stream_label_join")
    outcomes_df = read_outcomes(
        spark, Warehouse(spark, data_dir).path("delay_outcomes")
    )
    return jobs.maintain_labelled_slots(
        _load_feed(spark, data_dir), outcomes_df, job_dir
    ).catch_up()


def stream_delay_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Predict each message's delay with a model trained on the stored slots. The default settings train quickly."""
    job_dir = output_dir or new_temp_path(spark, "stream_delay_scoring")
    return jobs.score_messages(
        _load_feed(spark, data_dir), Warehouse(spark, data_dir).train, settings, job_dir
    ).catch_up()


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Track live forecast error per layout and day, flagging where it is worse than the training-median baseline."""
    tables = Warehouse(spark, data_dir)
    job_dir = output_dir or new_temp_path(spark, "stream_forecast_monitor")
    outcomes_df = read_outcomes(spark, tables.path("delay_outcomes"))
    return jobs.monitor_forecasts(
        _load_feed(spark, data_dir), outcomes_df, tables.train, settings, job_dir
    ).catch_up()


def incremental_feature_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh lag features for the current slots with a batch job that merges the feed one day at a time."""
    job_dir = output_dir or new_temp_path(spark, "incremental_feature_refresh")
    return refresh_by_day(
        Warehouse(spark, data_dir).table("slot_feed"), slot_views.LAG_FEATURES, job_dir
    )


def feed_retrain_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = BACKTEST_CUTOFF,
    settings: Settings = QUICK_SETTINGS,
) -> DataFrame:
    """Train on slots whose outcomes were known by ``cutoff`` and predict the slots after it."""
    tables = Warehouse(spark, data_dir)
    return backtest(
        tables.table("slot_feed"), tables.table("delay_outcomes"), cutoff, settings
    )


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, Warehouse(spark, data_dir).path("slot_feed"))
