"""End-to-end forecast job: build features, cross-validate, select features, retrain and write the submission."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame

from slotcast.functions.sql import string_array
from slotcast.learning.boosting import boost
from slotcast.learning.ensemble import PREDICTION, Ensemble, mean_absolute_errors
from slotcast.learning.permutation import permutation_scores
from slotcast.learning.resume import boost_resumably
from slotcast.learning.settings import make_fold_fits
from slotcast.learning.training_set import training_set
from slotcast.operators import selection
from slotcast.operators.folds import FOLD, packed_folds
from slotcast.operators.lookup import lookup_join
from slotcast.operators.matrix import Matrix
from slotcast.operators.selection import RANK
from slotcast.plans.feature_table import FeatureModel, fit_features, with_hashed_folds
from slotcast.plans.importance_report import SECTIONS
from slotcast.plans.recipes import (
    FILLED_MEASURES,
    FeatureRecipe,
    ForecastRecipe,
    FeatureSelection,
)
from slotcast.plans.serving import Forecaster
from slotcast.schema import ID, IS_TEST, LAYOUT, SCENARIO, SPLIT, TARGET, TRAIN
from slotcast.sources.score_files import write_feature_lists, write_score_files
from slotcast.sources.submissions import add_timestamp_suffix, write_submission
from slotcast.sources.tables import with_split
from slotcast.storage import exists, scratch_folder, write_json, write_table

log = logging.getLogger(__name__)

PERMUTATION_CANDIDATES = 220


@dataclass(frozen=True)
class Forecast:
    """The result of a run: a prediction for every slot (out-of-fold for training slots) and the run's metrics.

    ``ranking`` ranks the features by importance in the initial models, and ``kept`` marks those selected.
    Early stopping and feature selection both use held-out rows, so the out-of-fold error is slightly optimistic.
    """

    predictions: DataFrame
    ranking: DataFrame
    report: dict


def run_forecast(
    recipe: ForecastRecipe,
    train: DataFrame,
    test: DataFrame,
    layouts: DataFrame | None,
    output_dir: str,
    save_model: bool = False,
    resumable: bool = False,
) -> Forecast:
    """Run a recipe and write its predictions, submission, importance files and report to ``output_dir``.

    Outputs are named by version, so several versions can share a directory. A ``resumable`` run also checkpoints
    its models there during training, so an interrupted run can resume from them.
    """
    with scratch_folder(train.sparkSession) as work_dir:
        feature_model, inputs = build_inputs_with_folds(
            recipe.features, recipe.fold_group, train, test, layouts, work_dir
        )
        return forecast_from_inputs(
            recipe, feature_model, inputs, test, output_dir, save_model, resumable
        )


def forecast_from_inputs(
    recipe: ForecastRecipe,
    feature_model: FeatureModel,
    inputs: Matrix,
    test: DataFrame,
    output_dir: str,
    save_model: bool = False,
    resumable: bool = False,
) -> Forecast:
    """Train, select features, predict and write outputs, given the result of ``build_inputs_with_folds``."""
    spark = test.sparkSession
    train_models = (
        partial(boost_resumably, folder=f"{output_dir}/fits") if resumable else boost
    )
    fits = make_fold_fits(recipe.settings, recipe.seeds)
    with training_set(
        inputs, ID, TARGET, recipe.settings.bins, feature_model.categorical
    ) as dataset:
        ensemble = Ensemble(dataset.binning, train_models(dataset, fits))
        trained_models = list(ensemble.models)
        importance = _ranked_importance(ensemble, recipe, inputs)
        selected_features = _select_inputs(
            recipe, ensemble, importance, inputs, output_dir
        )
        if len(selected_features) < len(inputs.names):
            with dataset.narrowed(selected_features) as pruned_dataset:
                ensemble = Ensemble(
                    pruned_dataset.binning, train_models(pruned_dataset, fits)
                )
            trained_models += ensemble.models
    predictions = ensemble.predict(inputs, [SPLIT, ID, FOLD, TARGET])
    predictions = write_table(predictions, f"{output_dir}/predictions_{recipe.name}")

    ranking = importance.selectExpr(
        "*", f"array_contains({string_array(selected_features)}, feature) AS kept"
    )
    # Top-N selection reports the initial ranking, which explains the selection. Flag pruning reports the final one.
    if recipe.selection is FeatureSelection.USED_FLAGS:
        importance = _ranked_importance(ensemble, recipe, inputs)
    _write_importance(importance, recipe, output_dir)
    submission_name = (
        add_timestamp_suffix(f"submission_{recipe.name}")
        if recipe.keeps_submissions
        else "submission"
    )
    write_submission(
        predictions.where(IS_TEST), PREDICTION, f"{output_dir}/{submission_name}.csv"
    )
    if save_model:
        Forecaster(feature_model, ensemble).save(spark, f"{output_dir}/model")

    report = {
        "recipe": recipe.name,
        "settings": asdict(recipe.settings),
        "out_of_fold_mae": mean_absolute_errors(predictions, TARGET)[0],
        "inputs_kept": len(selected_features),
        "inputs_dropped": len(inputs.names) - len(selected_features),
        "trees_per_model": [len(model.trees) for model in ensemble.models],
        "models_at_round_limit": sum(
            len(model.errors) > recipe.settings.max_rounds for model in trained_models
        ),
        "text_categories": feature_model.count_texts(),
        "target_encoded_by": feature_model.encoder and feature_model.encoder.key,
        "unfitted_test_keys": feature_model.count_unfitted(test),
        "submission": f"{submission_name}.csv",
        "dropped": sorted(set(inputs.names) - set(selected_features)),
    }
    if n_unfitted := report["unfitted_test_keys"]:
        key = feature_model.encoder.key
        mean = feature_model.encoder.prior
        log.warning(
            "%d test values of %s have no fitted encoding and get the overall mean, %s",
            n_unfitted,
            key,
            mean,
        )
    if recipe.watchlist:
        report["watchlist"] = [
            row.asDict()
            for row in selection.filter_watchlist(
                importance, recipe.watchlist
            ).collect()
        ]
    write_json(spark, f"{output_dir}/report_{recipe.name}.json", report)
    log.info(
        "finished forecast %s with an out-of-fold error of %s",
        recipe.name,
        report["out_of_fold_mae"],
    )
    return Forecast(predictions.drop(TARGET), ranking, report)


def build_inputs_with_folds(
    recipe: FeatureRecipe,
    fold_group: str,
    train: DataFrame,
    test: DataFrame | None,
    layouts: DataFrame | None,
    work_dir: str,
) -> tuple[FeatureModel, Matrix]:
    """Fit features and assign the training rows to cross-validation folds grouped by layout or by scenario."""
    by_layout = fold_group == LAYOUT and LAYOUT in train.columns
    feature_model, inputs = fit_features(
        recipe, train, test, layouts, work_dir, with_folds=not by_layout
    )
    if by_layout and recipe.fold_seed is not None:
        inputs = inputs.transform(
            lambda df: with_hashed_folds(df, LAYOUT, recipe.fold_seed)
        )
    elif by_layout:
        folds = with_split(packed_folds(train, LAYOUT), TRAIN)
        inputs = inputs.transform(lambda df: lookup_join(df, folds, [SPLIT, LAYOUT]))
    return feature_model, inputs


@contextmanager
def filled_measures(
    train: DataFrame, test: DataFrame | None = None, fold_group: str = SCENARIO
) -> Iterator[Matrix]:
    """Yield the imputed raw numeric features with fold assignments. The matrix is only valid inside the context."""
    with scratch_folder(train.sparkSession) as work_dir:
        _, inputs = build_inputs_with_folds(
            FILLED_MEASURES, fold_group, train, test, None, work_dir
        )
        yield inputs


def _ranked_importance(
    ensemble: Ensemble, recipe: ForecastRecipe, inputs: Matrix
) -> DataFrame:
    per_fit_scores = ensemble.importance(inputs.frame.sparkSession).withColumnRenamed(
        recipe.importance, "score"
    )
    return selection.rank_features(selection.average_scores(per_fit_scores))


def _select_inputs(
    recipe: ForecastRecipe,
    ensemble: Ensemble,
    importance: DataFrame,
    inputs: Matrix,
    output_dir: str,
) -> Sequence[str]:
    match recipe.selection:
        case FeatureSelection.USED_FLAGS:
            return _collect_feature_names(
                selection.mark_used_flags(importance).where("kept")
            )
        case FeatureSelection.TOP:
            return _collect_feature_names(
                selection.mark_top_features(importance).where("kept")
            )
        case FeatureSelection.PERMUTATION:
            first_fold = Ensemble(ensemble.binning, ensemble.models[:1])
            candidates = _collect_feature_names(
                _ranked_importance(first_fold, recipe, inputs).where(
                    f"{RANK} <= {PERMUTATION_CANDIDATES}"
                )
            )
            holdout = inputs.where(f"{FOLD} = {first_fold.models[0].fit.holdout}")
            scores = permutation_scores(
                first_fold.models[0],
                first_fold.binning,
                holdout,
                ID,
                TARGET,
                candidates,
            )
            ranked_df = selection.rank_features(scores)
            write_score_files(
                ranked_df,
                RANK,
                f"{output_dir}/permutation_importance_{recipe.name}.csv",
                "mae_increase",
            )
            selected_df = selection.select_with_fallback(ranked_df, importance)
            write_feature_lists(
                selected_df,
                "list_rank",
                f"{output_dir}/selected_features_{recipe.name}.txt",
            )
            return _collect_feature_names(selected_df)
    return inputs.names


def _collect_feature_names(scores: DataFrame) -> list[str]:
    return sorted(row.feature for row in scores.select("feature").collect())


def _write_importance(
    ranked_df: DataFrame, recipe: ForecastRecipe, output_dir: str
) -> None:
    """Overwrite the feature importance file. Existing section reports are preserved as a historical record."""
    write_score_files(
        ranked_df,
        RANK,
        f"{output_dir}/feature_importance_{recipe.name}.csv",
        "importance",
    )
    for section in recipe.report_sections:
        path = f"{output_dir}/feature_importance_{section}.csv"
        if not exists(ranked_df.sparkSession, path):
            write_score_files(
                ranked_df.where(SECTIONS[section]), RANK, path, "importance"
            )
