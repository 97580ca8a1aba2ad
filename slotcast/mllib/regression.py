"""The library's gradient-boosted trees as an MLlib regressor."""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasLabelCol,
    HasMaxIter,
    HasPredictionCol,
    HasSeed,
    HasStepSize,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, struct

from slotcast.functions.target import TargetScale
from slotcast.learning.ensemble import Ensemble
from slotcast.learning.settings import FitSpec, Settings
from slotcast.mllib.vectors import get_categorical_indices, from_vectors
from slotcast.operators.folds import FOLD
from slotcast.operators.matrix import to_block
from slotcast.operators.panel import with_row_index
from slotcast.storage import checkpoint

# Maps each Param to its ``Settings`` field. Param names follow ``GBTRegressor`` where it has an equivalent.
_PARAM_TO_SETTING = {
    "quantile": "quantile",
    "stepSize": "learning_rate",
    "maxDepth": "depth",
    "minInstancesPerNode": "min_leaf_rows",
    "maxIter": "max_rounds",
    "patience": "patience",
    "inputShare": "input_share",
    "subsamplingRate": "row_share",
    "seed": "seed",
}


class QuantileBoosting(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
    HasMaxIter,
    HasStepSize,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Gradient-boosted trees for quantile regression on a non-negative label. Unlabelled rows are ignored.

    Rows flagged by ``validationIndicatorCol`` are held out from training and used for early stopping. Row sampling
    and tie-breaking are keyed on ``idCol``, so the model is independent of partitioning. If ``idCol`` is unset,
    row IDs are derived from a content hash, which requires a shuffle.
    """

    quantile = Param(
        Params._dummy(), "quantile", "quantile to predict", TypeConverters.toFloat
    )
    idCol = Param(
        Params._dummy(),
        "idCol",
        "column that identifies a row",
        TypeConverters.toString,
    )
    logLabel = Param(
        Params._dummy(),
        "logLabel",
        "whether to fit ln(1 + label)",
        TypeConverters.toBoolean,
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "levels of each tree", TypeConverters.toInt
    )
    minInstancesPerNode = Param(
        Params._dummy(),
        "minInstancesPerNode",
        "fewest rows of a leaf",
        TypeConverters.toInt,
    )
    patience = Param(
        Params._dummy(),
        "patience",
        "trees without a validation gain to allow",
        TypeConverters.toInt,
    )
    inputShare = Param(
        Params._dummy(),
        "inputShare",
        "share of the inputs per tree",
        TypeConverters.toFloat,
    )
    subsamplingRate = Param(
        Params._dummy(),
        "subsamplingRate",
        "share of the rows per tree",
        TypeConverters.toFloat,
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        defaults = Settings(patience=150)
        self._setDefault(
            logLabel=False,
            **{
                param: getattr(defaults, field)
                for param, field in _PARAM_TO_SETTING.items()
            },
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> QuantileBoostingModel:
        settings = Settings(
            scale=(
                TargetScale.LOG if self.getOrDefault(self.logLabel) else TargetScale.RAW
            ),
            **{
                field: self.getOrDefault(param)
                for param, field in _PARAM_TO_SETTING.items()
            },
        )
        features_col = self.getFeaturesCol()
        label_col = self.getLabelCol()
        has_validation_col = self.isDefined(self.validationIndicatorCol)
        is_holdout = (
            dataset[self.getValidationIndicatorCol()]
            if has_validation_col
            else lit(False)
        )
        df = dataset.withColumn(FOLD, is_holdout.cast("int"))
        if self.isDefined(self.idCol):
            df = df.select(
                features_col,
                label_col,
                FOLD,
                df[self.getOrDefault(self.idCol)].alias("_row"),
            )
        else:
            df = _with_content_row_id(df.select(features_col, label_col, FOLD))
        inputs = from_vectors(df, features_col)
        categorical_features = [
            inputs.names[index]
            for index in get_categorical_indices(dataset, features_col)
        ]
        ensemble = Ensemble.fit(
            inputs,
            "_row",
            label_col,
            [FitSpec(settings, holdout=1)],
            categorical_features,
        )
        return self._copyValues(
            QuantileBoostingModel()._set(document=ensemble.to_document())
        )


def _with_content_row_id(df: DataFrame) -> DataFrame:
    """Add ``_row``, a unique ID made of the row's content hash and its index among duplicates.

    Duplicate rows are interchangeable, so the order in which they are numbered does not affect the result.
    """
    hashed_df = df.selectExpr("*", "xxhash64(*) AS _content")
    indexed_df = with_row_index(
        hashed_df, ["_content"], ["monotonically_increasing_id()"], "_copy"
    )
    return checkpoint(indexed_df.withColumn("_row", struct("_content", "_copy")))


class QuantileBoostingModel(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Appends a non-negative prediction, on the original label scale, to a batch or streaming DataFrame."""

    document = Param(Params._dummy(), "document", "the bins and trees")

    @property
    def ensemble(self) -> Ensemble:
        return Ensemble.from_document(self.getOrDefault(self.document))

    @property
    def splitCounts(self) -> np.ndarray:
        """The number of splits on each feature, in feature vector order."""
        ensemble = self.ensemble
        feature_indices = [
            index for tree in ensemble.models[0].trees for index in tree.used_inputs
        ]
        return np.bincount(
            np.array(feature_indices, np.int64), minlength=len(ensemble.binning.names)
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ensemble = self.ensemble
        binning, [model] = ensemble.binning, ensemble.models

        @arrow_udf("double")
        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(model.predict(binning.apply(to_block(vectors))))

        return dataset.withColumn(
            self.getPredictionCol(),
            predict(vector_to_array(dataset[self.getFeaturesCol()])),
        )
