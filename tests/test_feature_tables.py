"""Tests that feature tables match their separately tested component queries, joined and imputed with pandas."""

from functools import cache

import numpy as np
import pandas as pd
import pytest

from slotcast.operators.lookup import create_local_table
from slotcast.plans import recipes
from slotcast.plans.feature_table import FeatureModel, fit_features
from slotcast.queries import (
    encodings,
    encodings_sql,
    features,
    formulas_sql,
    layouts,
    series_sql,
)
from slotcast.queries.common_sql import SLOTS
from slotcast.schema import IS_TEST, MEASURES, SLOT_KEYS, TARGET
from slotcast.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    physical_plan,
    run_sql,
    settings_changed,
    to_pandas,
    read_output_lines,
)

KEY = ["split", "id"]
EXACT_FEATURE_QUERIES = (
    f"WITH {SLOTS} SELECT * EXCLUDE (layout_id) FROM slots",
    formulas_sql.LAYOUT_ENRICH,
    formulas_sql.EFFICIENCY_FEATURES,
    formulas_sql.INTERACTION_FEATURES,
    formulas_sql.WORKFORCE_FEATURES,
    formulas_sql.INFRASTRUCTURE_FEATURES,
    formulas_sql.CYCLIC_HOUR_FEATURES,
    formulas_sql.MECHANICS_FEATURES,
    formulas_sql.RATIO_FEATURES,
    series_sql.TIME_FEATURES,
    series_sql.LAG_FEATURES,
    series_sql.ROLLING_FEATURES,
    series_sql.SHORT_TERM_FEATURES,
    series_sql.SCENARIO_STATS_FITTED,
    f"SELECT split, id, layout_id_target_enc FROM ({encodings_sql.LAYOUT_TARGET_ENCODING})",
)


@cache
def _load_unimputed_inputs(spark, folder: str) -> pd.DataFrame:
    sql_results = [
        run_sql(statement, folder).to_pandas().set_index(KEY)
        for statement in EXACT_FEATURE_QUERIES
    ]
    fitted_queries = [
        layouts.weighted_layout_groups,
        layouts.layout_pca_raw,
        layouts.layout_pca_derived,
        encodings.cluster_target_encoding,
    ]
    joined = pd.concat(
        [
            *sql_results,
            *(
                to_pandas(query(spark, folder).drop("layout_id"), KEY)
                for query in fitted_queries
            ),
        ],
        axis=1,
    )
    k15_ids = to_pandas(
        layouts.layout_clusters(spark, folder).where("k = 15"), "layout_id"
    ).layout_cluster_id
    return joined.assign(
        of_fifteen=joined.layout_id.map(k15_ids).where(joined.layout_cluster_id.notna())
    ).sort_index()


def _assert_matches_feature_queries(
    spark, query, folder: str, output_dir, n_inputs: int
) -> None:
    result = to_pandas(query(spark, folder, str(output_dir)), KEY)
    feature_names = read_output_lines(output_dir / "inputs")
    input_cols = [name for name in feature_names if not name.endswith("_is_missing")]
    assert len(input_cols) == n_inputs

    unimputed = _load_unimputed_inputs(spark, folder)
    if query in (features.features_v5, features.features_v7):
        unimputed = unimputed.assign(layout_cluster_id=unimputed.of_fifteen)
    by_scenario = unimputed.groupby(["split", "scenario_id"])[input_cols]
    filled = by_scenario.ffill().fillna(by_scenario.bfill())
    null_mask = unimputed[input_cols].isna()
    missing_flags = null_mask.loc[:, null_mask.loc["train"].any()].add_suffix(
        "_is_missing"
    )
    expected = filled.fillna(
        filled.loc["train"].dropna(axis=1, how="all").median()
    ).join(missing_flags)
    assert feature_names == expected.columns.tolist()

    for split, target_cols in (("train", [TARGET]), ("test", [])):
        written = pd.read_parquet(output_dir / split).sort_values("id")
        assert written.columns.tolist() == [*SLOT_KEYS, *target_cols, *feature_names]
        actual_values = written[feature_names].astype(float)
        expected_values = expected.loc[split].astype(float)
        np.testing.assert_allclose(actual_values, expected_values, rtol=1e-9, atol=1e-9)
    np.testing.assert_array_equal(result.flags_set, missing_flags.sum(axis=1))
    np.testing.assert_allclose(np.stack(result.measures), expected[list(MEASURES)])
    scalar_cols = result.columns.intersection(input_cols)
    np.testing.assert_allclose(
        result[scalar_cols], expected[scalar_cols], rtol=1e-9, atol=1e-9
    )
    series_tags = ("_lag", "_diff", "_roll", "_scenario_")
    series_cols = sorted(
        name
        for name in set(input_cols) - set(scalar_cols)
        if any(tag in name for tag in series_tags)
    )
    layout_cols = sorted(set(input_cols) - {*scalar_cols, *MEASURES, *series_cols})
    np.testing.assert_allclose(
        np.stack(result.series_inputs), expected[series_cols], rtol=1e-9, atol=1e-9
    )
    np.testing.assert_allclose(np.stack(result.layout_inputs), expected[layout_cols])


@pytest.mark.parametrize(
    ("query", "n_inputs"),
    [
        (features.features_v2, 175),
        (features.features_v3, 195),
        (features.features_v5, 208),
    ],
)
def test_recipes_on_edge_case_rows(spark, odd_dir, tmp_path, query, n_inputs):
    _assert_matches_feature_queries(spark, query, odd_dir, tmp_path, n_inputs)


@pytest.mark.parametrize(
    ("query", "n_inputs"),
    [
        (features.features_v4, 202),
        (features.features_v7, 215),
        (features.features_v10, 204),
    ],
)
def test_recipes_on_chunked_series(
    spark, odd_dir, tmp_path, as_if_large, query, n_inputs
):
    _assert_matches_feature_queries(spark, query, odd_dir, tmp_path, n_inputs)


def test_medians_are_computed_from_training_rows_after_series_fill(spark, tmp_path):
    schema = f"id long, scenario_id long, x double, full double, {TARGET} double"
    readings = [(1, 1), (1, None), (1, None), (2, 9), (3, None)]
    train_rows = [(n, scenario, x, 5, 0) for n, (scenario, x) in enumerate(readings)]
    test_rows = [(0, 1, None, None, 0), (1, 4, 100, 7, 0)]
    tables = create_local_table(spark, train_rows, schema), create_local_table(
        spark, test_rows, schema
    )
    _, inputs = fit_features(recipes.FeatureRecipe(), *tables, None, str(tmp_path))
    assert inputs.names == ("x", "full", "x_is_missing")
    actual = to_pandas(inputs.to_columns(KEY), KEY)
    assert actual.x["train"].tolist() == [1, 1, 1, 9, 1]
    assert actual.loc["test"].values.tolist() == [[1, 5, 1], [100, 7, 0]]


@pytest.mark.parametrize(
    "recipe", [recipes.FEATURES_V2, recipes.FEATURES_V4, recipes.FEATURES_V7]
)
@pytest.mark.parametrize("keys", [("id", "scenario_id"), ("id", "layout_id")])
def test_features_without_their_source_columns_are_skipped(
    spark, odd_dir, tmp_path, recipe, keys
):
    tables = Warehouse(spark, odd_dir)
    train_df = tables.train.select(*keys, "battery_mean", "robot_idle", TARGET)
    test_df = tables.test.select(*keys, "battery_mean")
    layouts_df = tables.layouts.select("layout_id", "ceiling_height_m")
    _, inputs = fit_features(
        recipe, train_df, test_df, layouts_df, str(tmp_path), with_folds=True
    )
    assert ("battery_mean_lag1" in inputs.names) == ("scenario_id" in keys)
    assert ("ceiling_height_m" in inputs.names) == ("layout_id" in keys)
    assert not {
        "robot_idle",
        "battery_stress",
        "layout_cluster_id",
        "fold",
        TARGET,
        *keys,
    } & set(inputs.names)
    assert to_pandas(inputs.to_columns([])).notna().all(axis=None)


def test_reloaded_feature_model_reproduces_test_features(spark, odd_dir, tmp_path):
    tables = Warehouse(spark, odd_dir)
    model, inputs = fit_features(
        recipes.FEATURES_V3, tables.train, tables.test, tables.layouts, str(tmp_path)
    )
    model.save(spark, str(tmp_path / "model"))
    actual = FeatureModel.load(spark, str(tmp_path / "model")).transform(tables.test)
    assert_same_rows(
        actual.to_array("inputs", KEY), inputs.where(IS_TEST).to_array("inputs", KEY)
    )


def test_wide_rows_are_shuffled_once_even_if_scenario_stats_are_not_broadcast(
    spark, tiny_dir, tmp_path
):
    tables = Warehouse(spark, tiny_dir)
    model, _ = fit_features(
        recipes.FEATURES_V10, tables.train, None, tables.layouts, str(tmp_path)
    )
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(model.transform(tables.slots).frame)
    plan_above_slot_scan = plan[: plan.index("FileScan")]
    assert (
        "SortMergeJoin" in plan_above_slot_scan
        and plan_above_slot_scan.count("Exchange") == 1
    )
