"""Streaming jobs over the slot feed.

No job sets a watermark, so late messages are never dropped. Each job stores its checkpoint and
output table in one directory and resumes from there on restart.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, max_by, struct, window
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from slotcast.functions.catalogue import FORMULAS
from slotcast.learning.settings import Settings
from slotcast.operators.lookup import lookup_join
from slotcast.operators.profiling import missing_counts
from slotcast.schema import FEED_MEASURES, ID, LAYOUT, TARGET
from slotcast.storage import checkpoint
from slotcast.streaming.feed_model import FeedModel
from slotcast.streaming.slot_views import SLOT_TIME, build_forecast_error_totals
from slotcast.streaming.sources import MESSAGE_ID, RECENCY_COLUMNS, deduplicate_messages
from slotcast.streaming.stores import Grouping
from slotcast.streaming.upsert_table import UpsertTable

LOAD_FORMULAS = (
    "charger_load",
    "inflow_per_station",
    "robot_active_per_area",
    "battery_stress",
    "saturation_index",
)


@dataclass(frozen=True)
class StreamJob:
    """A configured stream writer and a ``read`` function that returns its output table."""

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query with a processing-time trigger. It runs until stopped."""
        return self.writer.trigger(processingTime=interval).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()


def maintain_current_slots(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest message and the distinct message count for each slot."""
    value_cols = [name for name in feed.columns if name != ID]
    latest_message = max_by(struct(*value_cols), struct(*RECENCY_COLUMNS)).alias(
        "message"
    )
    slots = (
        deduplicate_messages(feed)
        .groupBy(ID)
        .agg(latest_message, count("*").alias("n_messages"))
    )
    return _create_upsert_job(
        slots.select(ID, "message.*", "n_messages"), [ID], ID, folder
    )


def maintain_labelled_slots(
    feed: DataFrame, outcomes: DataFrame, folder: str
) -> StreamJob:
    """Maintain each slot's latest message joined with its latest outcome."""
    return _create_upsert_job(_stream_labelled_slots(feed, outcomes), [ID], ID, folder)


def _stream_labelled_slots(feed: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return a stream of slots whose latest message or outcome may have changed.

    A stream-stream join would match every message with every outcome and keep them all in state. Aggregating
    the union of both streams keeps only one of each per slot, regardless of arrival order.
    """
    value_cols = [name for name in feed.columns if name not in (ID, *RECENCY_COLUMNS)]
    messages = feed.select(ID, struct(*RECENCY_COLUMNS, *value_cols).alias("message"))
    labels = outcomes.where(f"{TARGET} IS NOT NULL").select(
        ID, struct("observed_at", TARGET).alias("outcome")
    )
    joined_df = (
        messages.unionByName(labels, allowMissingColumns=True)
        .groupBy(ID)
        .agg(F.max("message").alias("message"), F.max("outcome").alias("outcome"))
        .where("message IS NOT NULL")
    )
    return joined_df.select(ID, "message.*", "outcome.*").drop("sent_at")


def maintain_view(feed: DataFrame, view: Grouping, folder: str) -> StreamJob:
    """Incrementally update a ``View`` or ``Totals`` table over the current slots on every micro-batch."""
    store = view.store(feed.sparkSession, folder)
    writer = _create_stream_writer(
        feed.select(ID, *RECENCY_COLUMNS, *view.columns), folder
    )
    return StreamJob(
        writer.foreachBatch(lambda batch_df, _: store.apply(batch_df)), store.read
    )


def enrich_messages(
    feed: DataFrame,
    layouts: DataFrame,
    folder: str,
    formulas: Collection[str] = LOAD_FORMULAS,
) -> StreamJob:
    """Append deduplicated messages with features derived from their readings and layout."""
    joined_df = lookup_join(
        deduplicate_messages(feed),
        layouts.selectExpr("*", "true AS layout_listed"),
        LAYOUT,
    )
    enriched_df = FORMULAS.derive(joined_df.fillna(False, "layout_listed"), formulas)
    derived_cols = [name for name in formulas if name in enriched_df.columns]
    return _create_append_job(
        enriched_df.select(MESSAGE_ID, ID, LAYOUT, "layout_listed", *derived_cols),
        folder,
    )


def score_messages(
    feed: DataFrame, train_df: DataFrame, settings: Settings, folder: str
) -> StreamJob:
    """Append one forecast per message. The model is trained only once, so forecasts are stable across restarts."""
    messages = deduplicate_messages(feed.select(MESSAGE_ID, ID, *FEED_MEASURES))
    return _create_append_job(
        _load_or_train_model(train_df, settings, folder).predict(
            messages, keep=[MESSAGE_ID, ID]
        ),
        folder,
    )


def monitor_forecasts(
    feed: DataFrame,
    outcomes: DataFrame,
    train_df: DataFrame,
    settings: Settings,
    folder: str,
) -> StreamJob:
    """Update daily per-site error metrics for the ``score_messages`` forecasts as outcomes arrive."""
    model = _load_or_train_model(train_df, settings, folder)
    store = build_forecast_error_totals(model.median_delay).store(
        feed.sparkSession, folder
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The streaming state already holds each slot's latest message and outcome, so later batches take precedence.
        scored_df = checkpoint(
            model.predict(batch_df, keep=[ID, LAYOUT, SLOT_TIME, TARGET])
        )
        store.apply(
            scored_df.selectExpr(
                "*", "timestamp_seconds(0) AS sent_at", f"{batch_id}L AS {MESSAGE_ID}"
            )
        )

    writer = _create_stream_writer(
        _stream_labelled_slots(feed, outcomes), folder
    ).outputMode("update")
    return StreamJob(writer.foreachBatch(process_batch), store.read)


def monitor_missing_rates(
    feed: DataFrame, train_df: DataFrame, folder: str
) -> StreamJob:
    """Track each feature's missing rate per UTC hour alongside its missing rate in the training data.

    ``unflagged_gap`` marks nulls in a feature that had none in training, so models have no missing indicator for it.
    """
    train_missing_df = missing_counts(train_df, FEED_MEASURES).toDF(
        "feature", "train_missing", "train_missing_pct"
    )
    null_counts_sql = ", ".join(
        f"'{name}', count_if({name} IS NULL)" for name in FEED_MEASURES
    )
    hourly_df = (
        deduplicate_messages(feed.select(*RECENCY_COLUMNS, *FEED_MEASURES))
        .groupBy(window("sent_at", "1 hour").start.alias("hour_start"))
        .agg(count("*").alias("n_messages"), expr(f"map({null_counts_sql}) AS gaps"))
        .selectExpr("hour_start", "n_messages", "explode(gaps) AS (feature, n_missing)")
    )
    missing_rates_df = lookup_join(hourly_df, train_missing_df, "feature").selectExpr(
        "hour_start",
        "feature",
        "n_messages",
        "n_missing",
        "100D * n_missing / n_messages AS missing_pct",
        "train_missing_pct",
        "n_missing > 0 AND train_missing = 0 AS unflagged_gap",
    )
    return _create_upsert_job(
        missing_rates_df, ["hour_start", "feature"], "unix_seconds(hour_start)", folder
    )


def _load_or_train_model(
    train_df: DataFrame, settings: Settings, folder: str
) -> FeedModel:
    spark = train_df.sparkSession
    path = f"{folder}/model.json"
    model = FeedModel.load(spark, path)
    if model is None:
        model = FeedModel.fit(train_df, FEED_MEASURES, settings)
        model.save(spark, path)
    return model


def _create_stream_writer(df: DataFrame, folder: str) -> DataStreamWriter:
    return df.writeStream.option("checkpointLocation", f"{folder}/checkpoint")


def _create_upsert_job(
    df: DataFrame, keys: list[str], partition_expr: str, folder: str
) -> StreamJob:
    table = UpsertTable(
        df.sparkSession, f"{folder}/table", keys, df.schema, partition_expr
    )
    return StreamJob(
        _create_stream_writer(df, folder)
        .outputMode("update")
        .foreachBatch(table.commit),
        table.read,
    )


def _create_append_job(df: DataFrame, folder: str) -> StreamJob:
    writer = (
        _create_stream_writer(df, folder)
        .format("parquet")
        .option("path", f"{folder}/table")
    )
    return StreamJob(
        writer,
        lambda: df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table"),
    )
