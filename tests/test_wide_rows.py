import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from slotcast.operators import panel
from slotcast.operators.lookup import create_local_table
from slotcast.operators.matrix import Matrix, iter_columns
from slotcast.plans.feature_table import fit_features, write_feature_tables
from slotcast.plans.recipes import FeatureRecipe
from slotcast.schema import TARGET
from slotcast.sources.tables import union_splits
from tests.support import assert_same_rows, physical_plan, settings_changed

RECIPE = FeatureRecipe(lagged=("x",), summarised=("x",))


@pytest.fixture(scope="module")
def slots(spark) -> DataFrame:
    columns = (
        "id DIV 10 AS scenario_id",
        "if(id % 7 = 0, NULL, double(id % 13)) AS x",
        f"id / 9 AS {TARGET}",
    )
    return spark.range(400).selectExpr("id", *columns)


def test_map_in_arrow_outputs_one_array_per_data_type(spark):
    rows = [(1, 0.5, 1, None, 7, 0), (2, None, 0, -2.5, None, 1)]
    df = create_local_table(
        spark,
        rows,
        "id long, `a.b` double, flag tinyint, c double, whole long, other tinyint",
    )
    arrow_types = {"flag": pa.int8(), "other": pa.int8(), "whole": pa.int64()}
    actual_df = Matrix.pack(df, df.columns[1:], ["id"]).to_columns(["id"], arrow_types)
    assert_same_rows(actual_df, df)
    [arrow_node] = [
        line for line in physical_plan(actual_df).splitlines() if "MapInArrow" in line
    ]
    assert arrow_node.rpartition("[")[2].count("#") == 4


def test_wide_rows_are_sorted_once_and_partitions_scale_with_row_count(
    spark, slots, tmp_path, monkeypatch
):
    model, features = fit_features(RECIPE, slots, slots, None, str(tmp_path))
    # Partitioning the output by split would require an extra sort.
    assert not any("split=" in file for file in features.frame.inputFiles())
    monkeypatch.setattr(panel, "_ROWS_PER_TASK", 25)
    with settings_changed(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        filled_df = model.derive(union_splits(slots, slots)).frame
        assert (
            sum(
                "Sort [" in line and " id#" in line
                for line in physical_plan(filled_df).splitlines()
            )
            == 1
        )
        assert physical_plan(filled_df).partition("Range (")[0].count("Exchange") == 1
        assert filled_df.rdd.getNumPartitions() >= 800 / 25
        assert_same_rows(filled_df, features.frame)


def test_filled_rows_and_feature_tables_use_zstd_compression(slots, tmp_path):
    write_feature_tables(
        *fit_features(RECIPE, slots, slots, None, str(tmp_path)), str(tmp_path)
    )
    for name, n_rows in (("series_filled", 800), ("train", 400), ("test", 400)):
        file_metadata = [
            pq.read_metadata(file) for file in (tmp_path / name).glob("part-*")
        ]
        assert {
            metadata.row_group(0).column(0).compression
            for metadata in file_metadata
            if metadata.num_rows
        } == {"ZSTD"}
        assert len(pq.read_table(tmp_path / name)) == n_rows
    assert pq.read_table(tmp_path / "train")["x_is_missing"].to_numpy().sum() == len(
        range(0, 400, 7)
    )


def test_history_features_stay_packed_in_one_column_through_joins(slots, tmp_path):
    model, _ = fit_features(RECIPE, slots, None, None, str(tmp_path))
    features = model.transform(slots)
    post_join_plan, join, _ = physical_plan(features.frame).partition("Join")
    assert join and "x_lag1" not in post_join_plan
    row = features.to_columns(["id"]).where("id = 33").first()
    assert (row.x, row.x_lag1, row.x_lag2, row.x_diff1, row.x_scenario_mean) == (
        7,
        6,
        5,
        1,
        7,
    )


@pytest.mark.parametrize("positions", [range(70), [69, 3, 3, 40], []])
def test_iter_columns_transposes_wide_block_in_chunks(positions):
    block = np.random.default_rng(1).random((1100, 70))
    columns = list(iter_columns(block, positions))
    np.testing.assert_equal(columns, [block[:, position] for position in positions])
    assert all(
        column.flags.c_contiguous and column.base.nbytes < block.nbytes / 2
        for column in columns
    )


def test_large_table_shuffles_each_measure_once(slots, tmp_path, monkeypatch):
    model, features = fit_features(RECIPE, slots, None, None, str(tmp_path))
    monkeypatch.setattr(panel, "_ROWS_PER_TASK", 300)
    filled_df = model.derive(union_splits(slots, None)).frame
    post_shuffle_plan, pre_shuffle_plan = (
        physical_plan(filled_df).partition("Range (")[0].split("Exchange")
    )
    assert (
        "AS _own_inputs" in post_shuffle_plan and "_own_inputs" not in pre_shuffle_plan
    )
    assert_same_rows(filled_df, features.frame)


def test_train_only_input_is_shuffled_once_into_bounded_partitions(
    slots, tmp_path, monkeypatch
):
    model, features = fit_features(RECIPE, slots, None, None, str(tmp_path))
    monkeypatch.setattr(panel, "_ROWS_PER_TASK", 10)
    for test_df in (None, slots.limit(0)):
        filled_df = model.derive(union_splits(slots, test_df)).frame
        assert physical_plan(filled_df).partition("Range (")[0].count("Exchange") == 1
        assert filled_df.rdd.getNumPartitions() >= 400 / 10
        assert_same_rows(filled_df, features.frame)


@pytest.mark.parametrize("n_rows", [1, 50])
def test_map_in_arrow_outputs_flags_as_bitmasks(spark, n_rows):
    flags = [f"flag_{i}" for i in range(130)]
    bits = np.random.default_rng(2).integers(0, 2, (n_rows, len(flags))).tolist()
    schema = f"id long, x double, {', '.join(f'{flag} tinyint' for flag in flags)}"
    df = create_local_table(
        spark, [(i, i / 3, *row_bits) for i, row_bits in enumerate(bits)], schema
    )
    actual_df = Matrix.pack(df, df.columns[1:], ["id"]).to_columns(["id"], flags=flags)
    assert actual_df.dtypes == df.dtypes and sorted(actual_df.collect()) == sorted(
        df.collect()
    )
    [arrow_node] = [
        line for line in physical_plan(actual_df).splitlines() if "MapInArrow" in line
    ]
    assert arrow_node.rpartition("[")[2].count("#") == 2 + 3
