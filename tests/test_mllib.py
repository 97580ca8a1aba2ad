"""Tests for using slotcast features and tree models in MLlib pipelines, and MLlib estimators in slotcast."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from slotcast.learning.binning import get_category_codes
from slotcast.learning.settings import Settings
from slotcast.mllib.feature import SlotFeatures, SlotFeaturesModel
from slotcast.mllib.regression import QuantileBoosting
from slotcast.mllib.vectors import get_categorical_indices, from_vectors, to_vectors
from slotcast.operators.lookup import create_local_table
from slotcast.operators.matrix import Matrix
from slotcast.schema import TARGET
from tests.support import assert_same_rows, to_pandas

FEW_TREES_SETTINGS = Settings(learning_rate=0.5, depth=3, max_rounds=6, bins=32)


@pytest.fixture(scope="module")
def rows(spark) -> DataFrame:
    """Return rows where non-null labels are twice ``signal`` and ``stepped`` is higher for every third ``kind``."""
    return spark.range(900, numPartitions=2).selectExpr(
        "id",
        "if(id < 800, int(id % 5), NULL) AS fold",
        "pmod(hash(id, 1), 1000) / 100 AS signal",
        "pmod(hash(id, 2), 12) - 1 AS kind",
        "double(NULL) AS empty",
        "if(id % 50 = 0, NULL, 2 * signal) AS label",
        "if(pmod(kind, 3) = 1, 9D, 1D) AS stepped",
    )


def _make_vectors(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    passthrough_cols = ["id", "fold", "signal", "label", "stepped"]
    inputs = Matrix.pack(df, feature_cols, passthrough_cols)
    return to_vectors(inputs, passthrough_cols, get_category_codes(inputs, ["kind"]))


def test_vectors_keep_feature_names_and_reindex_categories(spark):
    data = [(1, 0.5, -1.0), (2, None, 7.0), (3, 2.0, 3.5), (4, 2.0, None)]
    df = create_local_table(spark, data, "id int, x double, k double")
    vectors_df = to_vectors(
        Matrix.pack(df, ["x", "k"], ["id"]), ["id"], {"k": [-1.0, 0.0, 7.0]}
    )
    assert [list(row.features) for row in sorted(vectors_df.collect())] == [
        [0.5, 1],
        [0, 3],
        [2, 0],
        [2, 0],
    ]
    assert (from_vectors(vectors_df).names, get_categorical_indices(vectors_df)) == (
        ("x", "k"),
        [1],
    )


def test_both_estimators_separate_unordered_categories_in_one_split(rows):
    vectors_df = _make_vectors(rows, ["signal", "kind", "empty"])
    stump = DecisionTreeRegressor(labelCol="stepped", maxDepth=1).fit(vectors_df)
    assert stump.transform(vectors_df).where("prediction != stepped").isEmpty()

    stages = StringIndexer(inputCol="kind", outputCol="code"), VectorAssembler(
        inputCols=["code"], outputCol="inputs"
    )
    booster = QuantileBoosting(
        featuresCol="inputs", labelCol="stepped", maxDepth=1, maxIter=1, stepSize=1.0
    )
    actual = to_pandas(
        Pipeline(stages=[*stages, booster])
        .fit(rows)
        .transform(rows)
        .select("stepped", "prediction")
    )
    np.testing.assert_allclose(actual.prediction, actual.stepped, rtol=0.03)


def test_validation_rows_are_excluded_from_training_and_trigger_early_stopping(rows):
    inverted_df = rows.withColumn(
        "label", (rows.id >= 600).cast("int") * (20 - 2 * rows.label) + rows.label
    )
    vectors_df = _make_vectors(inverted_df, ["signal"]).selectExpr(
        "*", "id >= 600 AS validating"
    )
    booster = QuantileBoosting(
        validationIndicatorCol="validating", maxDepth=1, patience=2
    )
    [model] = booster.fit(vectors_df).ensemble.models
    assert (len(model.trees), len(model.errors)) == (0, 3)


@pytest.mark.parametrize("identity", [{}, {"idCol": "id"}])
def test_row_subsampling_does_not_depend_on_partitioning(rows, identity):
    booster = QuantileBoosting(
        subsamplingRate=0.5, maxDepth=1, maxIter=2, stepSize=0.5, **identity
    )
    first, second = (
        booster.fit(_make_vectors(df, ["signal"])).ensemble
        for df in (rows, rows.repartition(5))
    )
    assert first.to_document() == second.to_document()


def test_target_encoding_does_not_leak_training_labels(spark, tmp_path):
    slots_df = spark.range(50).selectExpr(
        "id", "id % 5 AS scenario_id", "1 AS layout_id", f"id % 5 * 10D AS {TARGET}"
    )
    SlotFeatures(version="v2").fit(slots_df).save(str(tmp_path / "stage"))
    stage = SlotFeaturesModel.load(str(tmp_path / "stage"))
    encoded = {
        row.scenario_id: row.features[0] for row in stage.transform(slots_df).collect()
    }
    assert encoded == {scenario: (100 - 10 * scenario) / 4 for scenario in range(5)}
    assert {
        row.features[0] for row in stage.transform(slots_df.drop(TARGET)).collect()
    } == {20}


def test_reloaded_pipeline_reproduces_predictions_on_raw_slots(
    spark, tiny_dir, tmp_path
):
    train, test = (
        spark.read.parquet(f"{tiny_dir}/{name}_slots.parquet")
        for name in ("train", "test")
    )
    feature_stage = SlotFeatures(
        version="v10", layoutPath=f"{tiny_dir}/layout_info.parquet"
    )
    booster = QuantileBoosting(
        labelCol=TARGET, logLabel=True, maxIter=3, maxDepth=2, stepSize=0.5
    )
    model = Pipeline(stages=[feature_stage, booster]).fit(train)
    model.save(str(tmp_path / "model"))
    forecasts = model.transform(test).select("id", "prediction").toArrow()
    assert len(forecasts) == test.count() and len(forecasts["prediction"].unique()) > 3
    assert_same_rows(
        PipelineModel.load(str(tmp_path / "model"))
        .transform(test)
        .select("id", "prediction"),
        forecasts,
    )
