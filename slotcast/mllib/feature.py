"""The feature recipes as an MLlib pipeline stage."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from slotcast.functions.sql import nan_to_null
from slotcast.learning.binning import get_category_codes
from slotcast.mllib.vectors import to_vectors
from slotcast.operators.folds import FOLD
from slotcast.plans.feature_table import FeatureModel, fit_features
from slotcast.plans.recipes import FORECASTS
from slotcast.schema import SLOT_KEYS, SPLIT, TARGET, TRAIN
from slotcast.sources.tables import read_table, with_split
from slotcast.storage import scratch_folder


class SlotFeatures(
    Estimator, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the feature recipe of a forecast version on raw training slots.

    Versions 2 to 4 use target encoding. Rows that still have a target are treated as training rows, and those from
    a scenario seen during fitting are encoded out-of-fold, which prevents target leakage into later stages.
    """

    version = Param(
        Params._dummy(),
        "version",
        f"one of {', '.join(FORECASTS)}",
        TypeConverters.toString,
    )
    layoutPath = Param(
        Params._dummy(),
        "layoutPath",
        "location of the layout table",
        TypeConverters.toString,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(version="v10", layoutPath=None)
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> SlotFeaturesModel:
        spark = dataset.sparkSession
        path = self.getOrDefault(self.layoutPath)
        recipe = FORECASTS[self.getOrDefault(self.version)].features
        layouts_df = read_table(spark, path) if path else None
        with scratch_folder(spark) as scratch_dir:
            state, inputs = fit_features(
                recipe,
                nan_to_null(dataset.drop(SPLIT, FOLD)),
                None,
                layouts_df,
                scratch_dir,
            )
            codes = get_category_codes(inputs, state.categorical)
        return self._copyValues(SlotFeaturesModel(state)._set(codes=codes))


class SlotFeaturesModel(
    Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Replaces raw slot measures with a feature vector, preserving the key, split, fold and target columns.

    With target encoding, the output fold is the one held out when encoding that row.
    """

    codes = Param(Params._dummy(), "codes", "the known values of each category")

    def __init__(self, state: FeatureModel | None = None) -> None:
        super().__init__()
        self.state = state

    def _transform(self, dataset: DataFrame) -> DataFrame:
        keep_cols = [
            name
            for name in (SPLIT, *SLOT_KEYS, FOLD, TARGET)
            if name in dataset.columns
        ]
        if (
            self.state.encoder
            and TARGET in dataset.columns
            and SPLIT not in dataset.columns
        ):
            dataset = with_split(dataset, TRAIN)
        return to_vectors(
            self.state.transform(dataset),
            keep_cols,
            self.getOrDefault(self.codes),
            self.getFeaturesCol(),
        )

    def write(self) -> DefaultParamsWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StateReader(cls)


class _StateWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.state.save(self.sparkSession, f"{path}/state")


class _StateReader(DefaultParamsReader):
    def load(self, path: str) -> SlotFeaturesModel:
        model = super().load(path)
        model.state = FeatureModel.load(self.sparkSession, f"{path}/state")
        return model
