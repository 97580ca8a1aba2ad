"""Baseline forecasts that require no trained model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.learning.ensemble import PREDICTION, mean_absolute_errors
from slotcast.operators.folds import FOLD, dealt_folds, packed_folds
from slotcast.operators.lookup import lookup_join
from slotcast.plans.baselines import (
    layout_mean_errors,
    layout_median_cross_validation,
    layout_median_forecast,
)
from slotcast.queries.encodings import slots_with_folds
from slotcast.schema import ID, IS_TRAIN, LAYOUT, SCENARIO, SLOT_KEYS, SPLIT, TARGET
from slotcast.session import run_concurrently
from slotcast.sources.submissions import (
    add_timestamp_suffix,
    verify_submission,
    write_submission,
)
from slotcast.sources.tables import Warehouse
from slotcast.storage import new_temp_path, write_json

_FOLD_SCHEMES = {"scenario": (dealt_folds, SCENARIO), "layout": (packed_folds, LAYOUT)}


def baseline_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and verify the fallback submission, which predicts the layout's median delay for each test slot."""
    tables = Warehouse(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "baseline_submission")
    predictions_df = layout_median_forecast(
        tables.train.select(LAYOUT, TARGET), tables.test.select(ID, LAYOUT)
    )
    submission_df = write_submission(
        predictions_df,
        PREDICTION,
        f"{output_dir}/{add_timestamp_suffix('submission_baseline')}.csv",
    )
    verify_submission(submission_df, tables.test)
    return submission_df


def layout_median_cv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate log-scale per-layout medians and write the out-of-fold MAE as a benchmark for models."""
    slots_df = slots_with_folds(Warehouse(spark, data_dir))
    output_dir = output_dir or new_temp_path(spark, "layout_median")
    predictions_df = layout_median_cross_validation(slots_df.where(IS_TRAIN), slots_df)
    [mae] = mean_absolute_errors(predictions_df, TARGET)
    write_json(spark, f"{output_dir}/report.json", {"out_of_fold_mae": mae})
    return predictions_df.select(SPLIT, ID, FOLD, PREDICTION)


def fold_scheme_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of the layout-mean baseline with folds grouped by scenario and by layout."""
    train_df = Warehouse(spark, data_dir).train.select(*SLOT_KEYS, TARGET)

    def evaluate_scheme(scheme: str) -> DataFrame:
        make_folds, group_col = _FOLD_SCHEMES[scheme]
        train_with_folds_df = lookup_join(
            train_df, make_folds(train_df, group_col), group_col
        )
        return layout_mean_errors(train_with_folds_df).selectExpr(
            f"'{scheme}' AS scheme", "*"
        )

    scenario_errors_df, layout_errors_df = run_concurrently(
        spark, [partial(evaluate_scheme, scheme) for scheme in _FOLD_SCHEMES]
    )
    return scenario_errors_df.union(layout_errors_df)
