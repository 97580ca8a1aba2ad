"""Hyperparameter search with cross-validation. All trials share the same training passes over the data."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame

from slotcast.functions.sql import number_array
from slotcast.learning.ensemble import PREDICTION, Ensemble, mean_absolute_errors
from slotcast.learning.settings import Settings, make_fold_fits
from slotcast.operators.folds import FOLD
from slotcast.operators.lookup import create_local_table
from slotcast.plans.forecast import build_inputs_with_folds
from slotcast.plans.recipes import ForecastRecipe
from slotcast.schema import ID, IS_TEST, SPLIT, TARGET
from slotcast.sources.submissions import add_timestamp_suffix, write_submission
from slotcast.sources.tables import Warehouse
from slotcast.storage import scratch_folder, write_table

# Hyperparameters reported in the trials table, mapped to their Spark SQL types.
_REPORTED_PARAM_TYPES = {
    "learning_rate": "double",
    "depth": "int",
    "input_share": "double",
    "row_share": "double",
    "min_leaf_rows": "int",
    "quantile": "double",
    "max_rounds": "int",
    "patience": "int",
}


def build_param_grid(base: Settings, **param_values: Sequence) -> list[Settings]:
    """Return a copy of ``base`` for each combination of parameter values. The last parameter varies fastest."""
    return [
        replace(base, **dict(zip(param_values, values)))
        for values in product(*param_values.values())
    ]


def run_search(
    recipe: ForecastRecipe,
    trials: Sequence[Settings],
    tables: Warehouse,
    output_dir: str,
) -> DataFrame:
    """Cross-validate each trial on the recipe's features and folds. Write the ``trials`` table and the best submission.

    Returns one prediction per trial and slot, with the trial's out-of-fold MAE. The earliest trial wins ties.
    """
    if (
        len(set(trials)) < len(trials)
        or len({settings.bins for settings in trials}) != 1
    ):
        raise ValueError(
            "trials must differ from each other, but share their number of bins"
        )
    trial_columns = {
        settings: f"trial_{trial_idx}" for trial_idx, settings in enumerate(trials)
    }
    with scratch_folder(tables.spark) as scratch_dir:
        source_dfs = tables.train, tables.test, tables.layouts_if_any
        feature_model, inputs_df = build_inputs_with_folds(
            recipe.features, recipe.fold_group, *source_dfs, scratch_dir
        )
        fits = [fit for settings in trials for fit in make_fold_fits(settings)]
        ensemble = Ensemble.fit(inputs_df, ID, TARGET, fits, feature_model.categorical)
        predictions_df = ensemble.predict(
            inputs_df,
            [SPLIT, ID, FOLD, TARGET],
            lambda fit: trial_columns[fit.settings],
        )
        predictions_df = write_table(predictions_df, f"{output_dir}/predictions")

    trial_maes = mean_absolute_errors(
        predictions_df, TARGET, list(trial_columns.values())
    )
    best_idx = min(range(len(trials)), key=lambda trial_idx: trial_maes[trial_idx] or 0)
    best_rounds = {
        settings: [
            len(model.trees)
            for model in ensemble.models
            if model.fit.settings == settings
        ]
        for settings in trials
    }
    summary_rows = [
        (
            trial_idx,
            *(getattr(settings, param) for param in _REPORTED_PARAM_TYPES),
            best_rounds[settings],
            trial_maes[trial_idx],
            trial_idx == best_idx,
        )
        for trial_idx, settings in enumerate(trials)
    ]
    params_ddl = ", ".join(
        f"{param} {data_type}" for param, data_type in _REPORTED_PARAM_TYPES.items()
    )
    schema = f"trial int, {params_ddl}, best_rounds array<int>, trial_mae double, is_best boolean"
    write_table(
        create_local_table(tables.spark, summary_rows, schema), f"{output_dir}/trials"
    )
    write_submission(
        predictions_df.where(IS_TEST),
        f"trial_{best_idx}",
        f"{output_dir}/{add_timestamp_suffix('submission_tuned')}.csv",
    )

    unpivoted_df = predictions_df.selectExpr(
        "*",
        f"posexplode(array({', '.join(trial_columns.values())})) AS (trial, {PREDICTION})",
    )
    metric_exprs = (
        f"{number_array(trial_maes)}[trial] AS trial_mae",
        f"trial = {best_idx} AS is_best",
    )
    return unpivoted_df.selectExpr("trial", SPLIT, ID, FOLD, PREDICTION, *metric_exprs)
