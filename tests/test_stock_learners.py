"""Tests for split counts, feature selection, early stopping and end-to-end jobs with built-in MLlib regressors."""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame

from slotcast import cli
from slotcast.learning.stopping import find_best_round
from slotcast.mllib.regression import QuantileBoosting
from slotcast.mllib.trees import parse_trees, count_splits
from slotcast.mllib.vectors import to_vectors
from slotcast.operators.matrix import Matrix
from slotcast.schema import TARGET
from slotcast.storage import checkpoint
from tests.support import read_pandas, to_pandas

INPUTS = ("step", "kind", "noise", "planted_is_missing", "idle_is_missing")


@pytest.fixture(scope="module")
def vectors(spark) -> DataFrame:
    """Return feature vectors whose label depends on ``step``, ``kind`` and ``planted_is_missing``.

    The ``noisy`` column is the label plus high-variance noise.
    """
    df = spark.range(1200, numPartitions=2).selectExpr(
        "id",
        "int(id % 5) AS fold",
        "pmod(hash(id, 1), 4) AS step",
        "pmod(hash(id, 2), 3) AS kind",
        "pmod(hash(id, 3), 100) AS noise",
        "pmod(hash(id, 4), 2) AS planted_is_missing",
        "int(id = 7) AS idle_is_missing",
        "step * 100D + if(step = 0 AND kind = 1, 30, 0) AS stepped",
        "stepped + 60 * planted_is_missing AS label",
        "label + pmod(hash(id, 5), 600) AS noisy",
    )
    passthrough_cols = ["id", "fold", "stepped", "label", "noisy"]
    return checkpoint(
        to_vectors(
            Matrix.pack(df, INPUTS, passthrough_cols),
            passthrough_cols,
            {"kind": [0, 1, 2]},
        )
    )


def _baseline_mae(delay: pd.Series) -> float:
    return (delay - delay.median()).abs().mean()


def test_split_counts_match_hand_computed_tree(vectors):
    # Three splits separate the four step values, and a fourth isolates kind = 1 within step = 0.
    tree = DecisionTreeRegressor(labelCol="stepped", maxDepth=5).fit(vectors)
    assert count_splits(PipelineModel([tree])).tolist() == [3, 1, 0, 0, 0]
    [root] = parse_trees(tree)
    assert (
        root.threshold,
        root.left.threshold,
        root.right.threshold,
        root.left.left.position,
    ) == (1.5, 0.5, 2.5, 1)
    boosted_model = QuantileBoosting(
        labelCol="stepped", idCol="id", maxDepth=1, maxIter=2
    ).fit(vectors)
    assert count_splits(boosted_model).tolist() == [2, 0, 0, 0, 0]
    with pytest.raises(TypeError, match="not made of MLlib trees"):
        count_splits(VectorSlicer())


def test_parsed_trees_reproduce_forest_predictions(vectors):
    forest = RandomForestRegressor(
        labelCol="noisy", numTrees=5, maxDepth=6, seed=1
    ).fit(vectors)
    rows = forest.transform(vectors).collect()
    features = np.array([row.features.toArray() for row in rows])
    tree_predictions = [root.predict(features) for root in parse_trees(forest)]
    np.testing.assert_allclose(
        np.mean(tree_predictions, axis=0), [row.prediction for row in rows]
    )
    assert 2 * count_splits(forest).sum() + 5 == forest.totalNumNodes


@given(st.lists(st.integers(0, 6), min_size=1), st.integers(1, 4))
def test_early_stopping_matches_counting_rounds_without_improvement(errors, patience):
    best_round = stalled_rounds = 0
    for round_index, error in enumerate(errors[1:], 1):
        if stalled_rounds < patience:
            best_round, stalled_rounds = (
                (round_index, 0)
                if error < errors[best_round]
                else (best_round, stalled_rounds + 1)
            )
    assert find_best_round(errors, patience) == (best_round, stalled_rounds == patience)


def test_cli_accepts_saved_regressor(spark, planted_dir, tmp_path, capsys):
    DecisionTreeRegressor(maxDepth=4, maxBins=8).save(str(tmp_path / "tree"))
    options = f"--regressor {tmp_path}/tree --features v2 --rules top --importance gain"
    cli.main(f"learner {options} --data {planted_dir} --output {tmp_path}/run".split())
    report = json.loads(capsys.readouterr().out)
    delay = read_pandas(planted_dir, "train_slots")[TARGET]
    assert (report["regressor"], report["settings"]) == (
        "DecisionTreeRegressor",
        {"maxDepth": 4, "maxBins": 8},
    )
    assert report["selectors"]["top"]["out_of_fold_mae"] < 0.3 * _baseline_mae(delay)
