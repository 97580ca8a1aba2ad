"""Prediction, error metrics and feature importance for an ensemble of models that share one binning."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.sql import quote
from slotcast.learning.binning import Binning
from slotcast.learning.boosting import boost
from slotcast.learning.model import Model
from slotcast.learning.settings import FitSpec
from slotcast.learning.training_set import training_set
from slotcast.operators.folds import FOLD
from slotcast.operators.lookup import create_local_table
from slotcast.operators.matrix import Blocks, Matrix

PREDICTION = "prediction"

# Combine Arrow batches for prediction: one batch has so few rows per fold that per-tree call overhead would dominate.
_PREDICT_BATCH_ROWS = 50_000


@dataclass(frozen=True)
class Ensemble:
    binning: Binning
    models: Sequence[Model]

    @classmethod
    def fit(
        cls,
        inputs: Matrix,
        key_col: str,
        target_col: str,
        fits: Sequence[FitSpec],
        categorical: Iterable[str] = (),
    ) -> Ensemble:
        """Train all models together on the labelled rows of ``inputs``, using the largest bin count in ``fits``."""
        with training_set(
            inputs,
            key_col,
            target_col,
            max(fit.settings.bins for fit in fits),
            categorical,
        ) as data:
            return cls(data.binning, boost(data, fits))

    def predict(
        self,
        inputs: Matrix,
        keep: Sequence[str],
        output_col_fn: Callable[[FitSpec], str] = lambda fit: PREDICTION,
    ) -> DataFrame:
        """Average the models' predictions after inverse-transforming each to the original target scale.

        If the DataFrame has a ``FOLD`` column, rows with a fold get out-of-fold predictions, using only the models
        that held out that fold. Models are grouped by ``output_col_fn``, and each group is averaged separately.
        """
        binning = self.binning.with_arrays()
        models_by_col = {}
        for model in self.models:
            models_by_col.setdefault(output_col_fn(model.fit), []).append(model)
        used_features = {
            int(index)
            for model in self.models
            for tree in model.trees
            for index in tree.used_inputs
        }
        holdouts = {model.fit.holdout for model in self.models}
        fold_cols = [FOLD] if FOLD in inputs.frame.columns else []

        def bin_and_rebatch(blocks: Blocks) -> Blocks:
            bins, batches = [], []
            for block, batch in blocks:
                bins.append(binning.apply(block, used_features))
                # Copy these columns, since a view would keep the whole batch in memory.
                batches.append(
                    batch.select(list(dict.fromkeys([*keep, *fold_cols]))).take(
                        np.arange(len(batch))
                    )
                )
                if sum(chunk.shape[1] for chunk in bins) >= _PREDICT_BATCH_ROWS:
                    yield np.hstack(bins), pa.concat_batches(batches)
                    bins, batches = [], []
            if bins:
                yield np.hstack(bins), pa.concat_batches(batches)

        def predict_batch(
            bins: np.ndarray, batch: pa.RecordBatch
        ) -> Iterable[np.ndarray]:
            folds = (
                batch[FOLD].to_numpy(zero_copy_only=False)
                if fold_cols
                else np.full(bins.shape[1], np.nan)
            )
            fold_rows = {
                fold: np.flatnonzero(np.isnan(folds) | (folds == fold))
                for fold in holdouts
            }
            fold_bins = {
                fold: bins.take(idx, axis=1) if len(idx) < len(folds) else bins
                for fold, idx in fold_rows.items()
            }
            for models in models_by_col.values():
                total, n_models = np.zeros((2, len(folds)))
                for model in models:
                    total[fold_rows[model.fit.holdout]] += model.predict(
                        fold_bins[model.fit.holdout]
                    )
                    n_models[fold_rows[model.fit.holdout]] += 1
                yield total / np.where(n_models > 0, n_models, np.nan)

        output_types = dict.fromkeys(models_by_col, pa.float64())
        return inputs.select(binning.names).map_blocks(
            predict_batch, output_types, keep, fold_cols, bin_and_rebatch
        )

    def importance(self, spark: SparkSession) -> DataFrame:
        """Return the split count (``splits``) and fraction of total gain (``gain_share``) per model and feature.

        A model is identified by its seed (``model_no``) and its held-out ``fold``.
        """
        rows = []
        for model in self.models:
            splits, gains = np.zeros((2, len(self.binning.names)))
            for tree in model.trees:
                np.add.at(splits, tree.used_inputs, 1)
                np.add.at(gains, tree.inputs, tree.gains)
            fit, gain_shares = model.fit, gains / (gains.sum() or 1)
            rows += [
                (fit.settings.seed, fit.holdout, name, split_count, gain_share)
                for name, split_count, gain_share in zip(
                    self.binning.names, splits, gain_shares
                )
            ]
        return create_local_table(
            spark,
            rows,
            "model_no int, fold int, feature string, splits double, gain_share double",
        )

    def to_document(self) -> dict:
        return {
            "binning": asdict(self.binning),
            "models": [model.to_document() for model in self.models],
        }

    @classmethod
    def from_document(cls, document: dict) -> Ensemble:
        return cls(
            Binning(**document["binning"]),
            [Model.from_document(model_doc) for model_doc in document["models"]],
        )


def mean_absolute_errors(
    df: DataFrame, target_col: str, prediction_cols: Sequence[str] = (PREDICTION,)
) -> list[float | None]:
    """Return the mean absolute error of each prediction column over all rows with a non-null target."""
    return list(
        df.selectExpr(
            *(
                f"avg(abs({quote(target_col)} - {quote(name)}))"
                for name in prediction_cols
            )
        ).first()
    )
