"""Explain each slot's forecast with per-feature Shapley values."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from slotcast.functions.sql import number
from slotcast.learning.boosting import boost
from slotcast.learning.ensemble import PREDICTION
from slotcast.learning.settings import FitSpec, Settings
from slotcast.learning.shapley import ShapleyExplainer
from slotcast.learning.training_set import training_set
from slotcast.operators.matrix import to_arrays
from slotcast.operators.selection import RANK, rank_features
from slotcast.plans.forecast import filled_measures
from slotcast.schema import ID, SPLIT, TARGET
from slotcast.sources.score_files import write_score_files
from slotcast.storage import write_table


def run_explanations(
    train_df: DataFrame, test_df: DataFrame, settings: Settings, output_dir: str
) -> DataFrame:
    """Fit one model on the imputed measures, then write each slot's Shapley values and a feature ranking.

    Shapley values are ordered by feature name. Features are ranked by mean absolute contribution.
    """
    with filled_measures(train_df, test_df) as measures:
        features = measures.select(sorted(measures.names))
        with training_set(features, ID, TARGET, settings.bins) as train_set:
            binning = train_set.binning
            explainer = ShapleyExplainer.fit(
                *boost(train_set, [FitSpec(settings)]), train_set
            )

        def explain_block(block: np.ndarray, _: pa.RecordBatch) -> list:
            bins = binning.apply(block)
            shap_values = explainer.contributions(bins)
            return [
                explainer.model.score(bins),
                to_arrays(shap_values.T),
                np.abs(shap_values).argmax(axis=0),
            ]

        output_types = {
            "log_prediction": pa.float64(),
            "contributions": pa.list_(pa.float64()),
            "top": pa.int32(),
        }
        explanations_df = features.map_blocks(
            explain_block, output_types, [SPLIT, ID]
        ).selectExpr(
            SPLIT,
            ID,
            f"{settings.scale.inverse_sql('log_prediction')} AS {PREDICTION}",
            "log_prediction",
            f"{number(explainer.base_value)} AS base_value",
            "contributions",
            f"{features.name_at('top')} AS top_feature",
        )
        explanations_df = write_table(
            explanations_df, f"{output_dir}/contributions", dictionaries=False
        )
    importance_df = (
        explanations_df.selectExpr("posexplode(contributions)")
        .groupBy("pos")
        .agg(avg(F.abs("col")).alias("score"))
    )
    ranked_df = rank_features(
        importance_df.selectExpr(f"{features.name_at('pos')} AS feature", "score")
    )
    write_score_files(
        ranked_df, RANK, f"{output_dir}/mean_contribution.csv", "mean_abs_contribution"
    )
    return explanations_df
