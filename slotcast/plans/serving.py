"""Save and load trained forecast models, and score raw slots without the training table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession

from slotcast.functions.target import TargetScale
from slotcast.learning.ensemble import PREDICTION, Ensemble
from slotcast.mllib.vectors import FEATURES, to_vectors
from slotcast.plans.feature_table import FeatureModel
from slotcast.schema import SLOT_KEYS, SPLIT, TARGET
from slotcast.session import run_concurrently
from slotcast.sources.submissions import add_timestamp_suffix, write_submission
from slotcast.storage import exists, read_json, write_json


@dataclass(frozen=True)
class Forecaster:
    features: FeatureModel
    ensemble: Ensemble

    def predict(self, slots: DataFrame) -> DataFrame:
        """Return each slot's prediction in minutes, with its keys and any target. Scenarios are scored independently."""
        return self.ensemble.predict(
            self.features.transform(slots), _key_and_target_columns(slots)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        self.features.save(spark, folder)
        write_json(spark, f"{folder}/ensemble.json", self.ensemble.to_document())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Forecaster:
        document = read_json(spark, f"{folder}/ensemble.json")
        if document is None:
            raise FileNotFoundError(f"no saved model in {folder}")
        return cls(FeatureModel.load(spark, folder), Ensemble.from_document(document))


@dataclass(frozen=True)
class FoldForecaster:
    """Like ``Forecaster``, with one MLlib model per fold. ``codes`` holds the levels of each categorical feature."""

    features: FeatureModel
    codes: Mapping[str, Sequence[float]]
    models: Sequence[Transformer]
    scale: TargetScale

    def predict(self, slots: DataFrame) -> DataFrame:
        """Average the fold models' predictions for each slot. The models are chained, so features are built once."""
        passthrough_cols = _key_and_target_columns(slots)
        scored_df = to_vectors(
            self.features.transform(slots), passthrough_cols, self.codes
        ).selectExpr("*", "0D AS _total")
        for model in self.models:
            total_expr = f"_total + {self.scale.inverse_sql(PREDICTION)} AS _total"
            scored_df = model.transform(scored_df).selectExpr(
                *passthrough_cols, FEATURES, total_expr
            )
        return scored_df.selectExpr(
            *passthrough_cols, f"_total / {len(self.models)} AS {PREDICTION}"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the fold models to new subdirectories so none is overwritten, and write the manifest last."""
        run_dir = add_timestamp_suffix("folds")
        paths = [f"{run_dir}/{fold}" for fold in range(len(self.models))]
        save_tasks = (
            partial(PipelineModel([model]).save, f"{folder}/{path}")
            for model, path in zip(self.models, paths)
        )
        run_concurrently(
            spark, [partial(self.features.save, spark, folder), *save_tasks]
        )
        write_json(
            spark,
            f"{folder}/folds.json",
            {"codes": self.codes, "models": paths, "scale": self.scale},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FoldForecaster:
        manifest = read_json(spark, f"{folder}/folds.json")
        if manifest is None:
            raise FileNotFoundError(f"no saved model in {folder}")
        models = run_concurrently(
            spark,
            [
                partial(PipelineModel.load, f"{folder}/{path}")
                for path in manifest["models"]
            ],
        )
        return cls(
            FeatureModel.load(spark, folder),
            manifest["codes"],
            models,
            TargetScale(manifest["scale"]),
        )


def score_slots(model_dir: str, slots: DataFrame, submission_path: str) -> DataFrame:
    """Score raw slots with a saved ``Forecaster`` or ``FoldForecaster``, then write and return the submission."""
    forecaster_cls = (
        FoldForecaster
        if exists(slots.sparkSession, f"{model_dir}/folds.json")
        else Forecaster
    )
    return write_submission(
        forecaster_cls.load(slots.sparkSession, model_dir).predict(slots),
        PREDICTION,
        submission_path,
    )


def _key_and_target_columns(slots: DataFrame) -> list[str]:
    return [name for name in (SPLIT, *SLOT_KEYS, TARGET) if name in slots.columns]
