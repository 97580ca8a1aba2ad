from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from slotcast.operators.encoding import TargetEncoder, with_label_codes
from slotcast.operators.folds import dealt_folds, hashed_fold_expr, packed_folds
from slotcast.operators.lookup import create_local_table
from slotcast.plans.feature_table import FeatureModel, fit_features
from slotcast.plans.forecast import build_inputs_with_folds
from slotcast.plans.recipes import FEATURES_V2, FEATURES_V3, FEATURES_V4
from slotcast.queries.encodings import stable_group_folds
from slotcast.schema import TARGET
from slotcast.sources.tables import Warehouse
from tests.support import physical_plan, to_pandas

SLOT_SCHEMA = f"id long, layout_id long, scenario_id long, {TARGET} double"


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from([1, 1, 2, 3, 3, 7, 40]), max_size=120))
@example([200] + [3] * 300 + [2] * 7)
def test_packed_folds_match_sequential_greedy_assignment(spark, sizes):
    fold_sizes, expected = [0] * 5, {}
    for group in sorted(range(len(sizes)), key=lambda group: -sizes[group]):
        expected[group] = fold_sizes.index(min(fold_sizes))
        fold_sizes[expected[group]] += sizes[group]
    df = create_local_table(
        spark,
        [(group,) for group, size in enumerate(sizes) for _ in range(size)],
        "site long",
    )
    assert dict(packed_folds(df, "site").collect()) == expected


def test_round_robin_folds_start_with_the_largest_group(spark):
    df = create_local_table(spark, "cbbaddd", "run string")
    assert dict(dealt_folds(df, "run", n_folds=3).collect()) == {
        "d": 0,
        "b": 1,
        "a": 2,
        "c": 0,
    }


@pytest.mark.parametrize("spacing", [1, 5, 2**32])
def test_hashed_folds_are_balanced_and_independent_for_evenly_spaced_keys(
    spark, spacing
):
    seeds, n_groups = (42, 10, 2026), 250_000
    groups_df = spark.range(n_groups).selectExpr(f"id * {spacing} AS run")
    folds = to_pandas(
        groups_df.selectExpr(
            *(f"{hashed_fold_expr('run', seed)} AS s{seed}" for seed in seeds)
        )
    )
    counts = [count for name in folds for count in np.bincount(folds[name])]
    counts += [
        (folds[first] == folds[second]).sum()
        for first, second in combinations(folds, 2)
    ]
    assert len(counts) == 18
    np.testing.assert_allclose(counts, n_groups / 5, atol=2 * n_groups**0.5)


def test_hashed_folds_avoid_a_shuffle_and_depend_only_on_the_key(spark, data_dir):
    df = stable_group_folds(spark, data_dir)
    actual = to_pandas(df, ["seed", "split", "id"])
    assert (
        "Exchange" not in physical_plan(df)
        and len(actual) == 3 * Warehouse(spark, data_dir).slots.count()
    )
    assert (actual.groupby(["seed", "scenario_id"]).fold.nunique() == 1).all()
    sample = actual.loc[10].groupby("scenario_id").fold.first()[::7]
    str_keys_df = create_local_table(spark, zip(sample.index.astype(str)), "run string")
    assert (
        to_pandas(
            str_keys_df.selectExpr(f"{hashed_fold_expr('run', 10)} AS fold")
        ).fold.tolist()
        == sample.tolist()
    )


@pytest.mark.parametrize("group", ["scenario_id", "layout_id"])
def test_fold_seed_enables_hashed_folds_for_validation_and_target_encoding(
    spark, tmp_path, group
):
    df = create_local_table(
        spark, [(n, n % 7, n // 3, float(n)) for n in range(90)], SLOT_SCHEMA
    )
    recipe = replace(FEATURES_V2, fold_seed=3)
    model, inputs = build_inputs_with_folds(recipe, group, df, df, None, str(tmp_path))
    fold_exprs = (
        f"{hashed_fold_expr(group, 3)} AS held_out",
        f"{hashed_fold_expr('scenario_id', 3)} AS left_out",
    )
    actual = to_pandas(
        inputs.to_columns(["split", *df.columns, "fold"]).selectExpr("*", *fold_exprs),
        ["split", "id"],
    )
    train = actual.loc["train"]
    assert (
        model.folds is None
        and actual.fold["test"].isna().all()
        and (train.fold == train.held_out).all()
    )
    oof_masks = [
        (train.layout_id == row.layout_id) & (train.left_out != row.left_out)
        for row in train.itertuples()
    ]
    np.testing.assert_allclose(
        train.layout_id_target_enc, [train[TARGET][mask].mean() for mask in oof_masks]
    )


@pytest.mark.parametrize(
    ("recipe", "sites"), [(FEATURES_V3, None), (FEATURES_V4, [(1, 9.0)])]
)
def test_smoothed_encoding_falls_back_to_layout_id_without_clusters(
    spark, tmp_path, caplog, recipe, sites
):
    train_df = create_local_table(
        spark, [(1, 1, 1, 2.0), (2, 1, 2, 4.0), (3, 2, 3, 12.0)], SLOT_SCHEMA
    )
    test_df = create_local_table(
        spark, [(4, 1, 4, None), (5, 3, 4, None)], SLOT_SCHEMA
    ).drop(TARGET)
    layouts_df = sites and create_local_table(
        spark, sites, "layout_id long, ceiling_height_m double"
    )
    model, inputs = fit_features(recipe, train_df, test_df, layouts_df, str(tmp_path))
    # Smoothing uses the global mean of 6 as a prior with a weight of ten rows.
    expected = [64 / 11, 62 / 11, 6, 66 / 12, 6]
    np.testing.assert_allclose(
        to_pandas(inputs.to_columns(["id"]), "id").layout_cluster_target_enc, expected
    )
    assert (
        "encodes the target by layout_id" in caplog.text
        and model.count_unfitted(test_df) == 1
    )
    model.save(spark, str(tmp_path / "model"))
    transformed_df = (
        FeatureModel.load(spark, str(tmp_path / "model"))
        .transform(test_df)
        .to_columns(["id"])
    )
    np.testing.assert_allclose(
        to_pandas(transformed_df, "id").layout_cluster_target_enc, expected[3:]
    )


def test_layout_table_with_duplicate_keys_is_rejected(spark, tmp_path):
    (tmp_path / "layout_info.csv").write_text(
        "layout_id,robot_total\n1,5\n2,6\n2,6\n,7\n,8\n"
    )
    tables = Warehouse(spark, tmp_path)
    train_df = create_local_table(spark, [(1, 2, 1, 2.0)], SLOT_SCHEMA)
    with pytest.raises(
        ValueError, match=r"one row per layout_id has several for \[2\]"
    ):
        tables.layouts.count()
    with pytest.raises(ValueError, match="one row per layout_id"):
        fit_features(
            FEATURES_V2, train_df, None, tables.table("layout_info"), str(tmp_path)
        )


def test_label_codes_follow_sorted_order(spark):
    df = create_local_table(
        spark, enumerate(["b", "a", None, "b"]), "id long, kind string"
    )
    assert to_pandas(with_label_codes(df, "kind", "code"), "id").code.tolist() == [
        1,
        0,
        -1,
        1,
    ]


@pytest.mark.parametrize(
    ("smoothing", "expected"),
    [
        (0, [4, 2, 6, 3, 3, 12, 6, 6]),
        (10, [64 / 11, 62 / 11, 6, 5.5, 5.5, 72 / 11, 6, 6]),
    ],
)
def test_target_encoding_is_out_of_fold(spark, smoothing, expected):
    train_rows = [
        (0, "a", 0, 2.0),
        (1, "a", 1, 4.0),
        (2, "b", 0, 12.0),
        (3, "a", 2, None),
    ]
    scoring_rows = [
        (4 + n, key, None, None) for n, key in enumerate(["a", "b", "unseen", None])
    ]
    df = create_local_table(
        spark, train_rows + scoring_rows, "id long, key string, fold int, y double"
    )
    encoder = TargetEncoder.fit(df.where("fold IS NOT NULL"), "key", "y")
    np.testing.assert_allclose(
        to_pandas(encoder.encode(df, "code", smoothing), "id").code, expected
    )
    assert encoder.count_unfitted(df.dropna(subset="key")) == 1
