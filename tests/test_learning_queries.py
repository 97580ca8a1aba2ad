"""Tests that the ML queries meet their holdout accuracy thresholds on the sample tables."""

import json

import numpy as np
import pandas as pd
import pytest

from slotcast.queries import feed, feed_sql
from slotcast.schema import MEASURES, TARGET
from tests.support import read_pandas, run_sql, to_pandas


@pytest.fixture(scope="module")
def delay(data_dir) -> pd.Series:
    return read_pandas(data_dir, "train_slots").set_index("id")[TARGET].sort_index()


def _folds(statement: str, data_dir: str) -> np.ndarray:
    return run_sql(statement, data_dir).sort_by("id")["fold"].to_numpy()


def _relative_pinball_loss(
    y_pred: pd.Series, y_true: pd.Series, quantile: float = 0.5
) -> float:
    """Return the pinball loss divided by that of the best constant prediction."""

    def pinball_loss(residuals: pd.Series) -> float:
        return np.maximum(quantile * residuals, (quantile - 1) * residuals).mean()

    assert (y_pred >= 0).all()
    y_true = y_true.reindex(y_pred.index)
    return pinball_loss(y_true - y_pred) / pinball_loss(
        y_true - y_true.quantile(quantile)
    )


def _coverage(y_pred: pd.Series, y_true: pd.Series) -> float:
    return ((y_true - y_pred).dropna() <= 0).mean()


def test_feed_forecasts_outperform_constant_baseline(spark, data_dir):
    labelled = (
        run_sql(feed_sql.STREAM_LABEL_JOIN, data_dir)
        .to_pandas()
        .set_index("id")
        .sort_index()
    )
    scored = to_pandas(feed.stream_delay_scoring(spark, data_dir), "message_id")
    assert set(scored.index) == set(read_pandas(data_dir, "slot_feed").message_id)
    assert (
        _relative_pinball_loss(scored.groupby("id").prediction.last(), labelled[TARGET])
        < 0.8
    )

    backtest = to_pandas(feed.feed_retrain_backtest(spark, data_dir), "id")
    outcomes = read_pandas(data_dir, "delay_outcomes").dropna()
    observed_before_cutoff = labelled.index.isin(
        outcomes.id[outcomes.observed_at < feed.BACKTEST_CUTOFF]
    )
    assert set(backtest.n_fitted) == {
        (observed_before_cutoff & (labelled.slot_ts < feed.BACKTEST_CUTOFF)).sum()
    }
    assert backtest.index.equals(
        labelled.index[labelled.slot_ts >= feed.BACKTEST_CUTOFF]
    )
    assert _relative_pinball_loss(backtest.prediction, labelled[TARGET]) < 0.8
