"""Training and backtesting for a delay model whose only features are a single message's readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from slotcast.learning.ensemble import Ensemble
from slotcast.learning.settings import FitSpec, Settings
from slotcast.operators.matrix import Matrix
from slotcast.operators.quantiles import column_quantiles
from slotcast.schema import FEED_READINGS, ID, TARGET
from slotcast.storage import checkpoint, checkpoint_with_metric, read_json, write_json
from slotcast.streaming.sources import RECENCY_COLUMNS


@dataclass(frozen=True)
class FeedModel:
    medians: dict[str, float]
    median_delay: float
    ensemble: Ensemble

    @classmethod
    def fit(
        cls, slots: DataFrame, feature_cols: Sequence[str], settings: Settings
    ) -> FeedModel:
        """Train on the labelled slots, imputing missing features with their medians over all slots."""
        *feature_medians, median_delay = column_quantiles(
            Matrix.pack(slots, [*feature_cols, TARGET]), [0.5]
        )[:, 0].tolist()
        medians = {
            name: median
            for name, median in zip(feature_cols, feature_medians)
            if not np.isnan(median)
        }
        features = Matrix.pack(slots.fillna(medians), feature_cols, keep=[ID, TARGET])
        return cls(
            medians,
            float(np.nan_to_num(median_delay)),
            Ensemble.fit(features, ID, TARGET, [FitSpec(settings)]),
        )

    def predict(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Predict the delay for each row of a batch or streaming DataFrame."""
        return self.ensemble.predict(
            Matrix.pack(df.fillna(self.medians), self.ensemble.binning.names, keep),
            keep,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(spark, path, vars(self) | {"ensemble": self.ensemble.to_document()})

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeedModel | None:
        """Load the model saved at ``path``, or return None if there is none."""
        document = read_json(spark, path)
        return document and cls(
            document["medians"],
            document["median_delay"],
            Ensemble.from_document(document["ensemble"]),
        )


def current_slots(feed: DataFrame) -> DataFrame:
    """Return the latest message for each slot."""
    return (
        feed.groupBy(ID)
        .agg(max_by(struct(*feed.columns), struct(*RECENCY_COLUMNS)).alias("slot"))
        .select("slot.*")
    )


def get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest non-null delay for each slot, breaking ties by the largest delay."""
    labelled_df = outcomes.where(f"{TARGET} IS NOT NULL")
    return (
        labelled_df.groupBy(ID)
        .agg(F.max(struct("observed_at", TARGET)).alias("outcome"))
        .select(ID, "outcome.*")
    )


def backtest(
    feed: DataFrame, outcomes: DataFrame, cutoff: datetime, settings: Settings
) -> DataFrame:
    """Train on slots whose outcomes were observed before ``cutoff``, and forecast all slots at or after it."""
    slots = checkpoint(current_slots(feed).select(ID, "slot_ts", *FEED_READINGS))
    labels = get_latest_outcomes(outcomes.where(col("observed_at") < cutoff))
    train_df, n_fitted = checkpoint_with_metric(
        slots.where(col("slot_ts") < cutoff).join(labels, ID)
    )
    test_df = slots.where(col("slot_ts") >= cutoff).selectExpr(
        "*", f"{n_fitted}L AS n_fitted"
    )
    return FeedModel.fit(train_df, FEED_READINGS, settings).predict(
        test_df, keep=[ID, "slot_ts", "n_fitted"]
    )
