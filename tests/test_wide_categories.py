"""Tests for high-cardinality categorical features (more codes than histogram bins) and string encoding."""

import json
import tracemalloc
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from slotcast.functions.target import TargetScale
from slotcast.learning.binning import Binning
from slotcast.learning.ensemble import Ensemble
from slotcast.learning.model import Model
from slotcast.learning.settings import FitSpec, Settings
from slotcast.learning.training_set import Block
from slotcast.learning.tree import Tree
from slotcast.learning.wide_categories import add_code_counts, best_subset, count_codes
from slotcast.operators import summaries
from slotcast.operators.encoding import (
    NULL_CODE,
    UNSEEN_CODE,
    build_text_vocabulary,
    with_text_codes,
)
from slotcast.operators.lookup import create_local_table
from slotcast.operators.matrix import Matrix
from slotcast.plans.forecast import run_forecast
from slotcast.plans.recipes import FORECASTS
from slotcast.plans.serving import Forecaster
from slotcast.schema import TARGET
from tests.support import to_pandas

STUMP_SETTINGS = Settings(
    scale=TargetScale.RAW,
    learning_rate=1.0,
    depth=1,
    min_leaf_rows=10,
    max_rounds=1,
    bins=32,
)


def _count_category_codes(codes: np.ndarray, labels: np.ndarray):
    return dict(
        count_codes(np.zeros(len(codes), np.uint8), codes.astype(np.uint32), labels)
    )[0]


def test_code_counts_are_sparse_and_additive():
    rng = np.random.default_rng(0)
    codes = rng.choice([*[0, 2**31] * 500, *range(1000, 1300)], 900)
    labels = rng.random(900) < 0.9
    unique_codes, counts = add_code_counts(
        _count_category_codes(codes[:300], labels[:300]),
        _count_category_codes(codes[300:], labels[300:]),
    )
    actual = {
        (code, bool(label)): n
        for code, pair in zip(unique_codes, counts)
        for label, n in enumerate(pair)
        if n
    }
    assert actual == Counter(zip(codes, labels)) and unique_codes.tolist() == sorted(
        set(codes)
    )


def test_split_gain_matches_leave_one_out_target_encoding():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 150, 600)
    labels = rng.random(600) < np.where(codes % 3, 0.2, 0.9)
    loo_labels = [
        np.delete(labels, row)[np.delete(codes, row) == code]
        for row, code in enumerate(codes)
    ]
    prior = 10 * labels.sum() / 600
    loo_rates = np.array(
        [
            (other_labels.sum() + prior) / (len(other_labels) + 10)
            for other_labels in loo_labels
        ]
    )

    def sum_squared_error(mask: np.ndarray) -> float:
        return labels[mask].var() * mask.sum()

    right_masks = [
        loo_rates > threshold
        for threshold in set(loo_rates)
        if 20 <= (loo_rates > threshold).sum() <= 580
    ]
    gains = [
        sum_squared_error(right | ~right)
        - sum_squared_error(right)
        - sum_squared_error(~right)
        for right in right_masks
    ]
    gain, split_codes = best_subset(_count_category_codes(codes, labels), min_rows=20)
    rate_by_code = {
        code: (labels[codes == code].sum() + prior) / ((codes == code).sum() + 10)
        for code in sorted(codes)
    }
    assert gain == pytest.approx(max(gains))
    assert split_codes.tolist() == [
        code
        for code in rate_by_code
        if rate_by_code[code] >= loo_rates[right_masks[np.argmax(gains)]].min()
    ]


def test_unique_id_and_constant_features_have_zero_gain():
    labels = np.random.default_rng(2).random(1000) < 0.5
    assert [
        best_subset(_count_category_codes(codes, labels), 1)[0]
        for codes in (np.arange(1000), np.zeros(1000))
    ] == [0, 0]


def test_deep_tree_count_memory_scales_with_rows_not_leaves_times_codes():
    rng = np.random.default_rng(3)
    n_rows = 50_000
    n_codes = 200_000
    binning = Binning(["x", "tag"], [range(31), range(n_codes)], ["tag"])
    bins = rng.integers(0, binning.widths[:, None], (2, n_rows)).astype(np.uint32)
    block = Block(
        bins, rng.random(n_rows), np.zeros(n_rows), rng.integers(2**63, size=n_rows)
    )
    tree = Tree(0, np.zeros(127, np.int64), rng.integers(1, 32, 127), np.ones(127))
    model = Model(FitSpec(replace(STUMP_SETTINGS, depth=8)), 0.5, 0.01, growing=(tree,))
    counts_by_key = dict(
        model.count(
            block,
            model.score(bins),
            model.candidate_inputs(binning),
            binning.histogram_widths,
        )
    )
    assert counts_by_key.pop(0).shape == (128, 2, 33)
    assert sum(counts.sum() for _, counts in counts_by_key.values()) == n_rows
    assert (
        sum(codes.nbytes + counts.nbytes for codes, counts in counts_by_key.values())
        <= 6 * n_rows
    )


def test_model_is_independent_of_partitioning_and_count_flush_frequency(
    spark, monkeypatch
):
    columns = (
        "id",
        "id % 900 AS tag",
        "id % 13 AS x",
        "pmod(hash(tag), 9) + x + pmod(hash(id), 3) AS y",
    )
    df = spark.range(9000).selectExpr(*columns)
    fit_spec = FitSpec(replace(STUMP_SETTINGS, depth=3, max_rounds=2, row_share=0.8))

    def fit_ensemble(n_partitions: int) -> Ensemble:
        features = Matrix.pack(df.repartition(n_partitions), ["x", "tag"], ["id", "y"])
        return Ensemble.fit(features, "id", "y", [fit_spec], ["tag"])

    baseline = fit_ensemble(1)
    monkeypatch.setattr(summaries, "_HELD_BYTES", 0)
    monkeypatch.setattr(summaries, "_FAN_IN", 3)
    assert fit_ensemble(7).to_document() == baseline.to_document()
    assert set(baseline.models[0].trees[0].used_inputs) == {0, 1}


@pytest.mark.usefixtures("either_size")
def test_strings_are_encoded_by_exact_match(spark):
    strings = ["a", "A", "a ", "", "\xe9", "é", "a" * 5000, "a" * 5000 + "b"]
    df = create_local_table(
        spark, enumerate([*strings, None, "new"]), "id int, x string"
    ).selectExpr("*", "'same' AS y")
    encoded = to_pandas(
        with_text_codes(
            df, build_text_vocabulary(df.where("id < 9"), ["x", "y"]), ["x", "y"]
        ),
        "id",
    )
    assert encoded.x.tolist() == [
        *map(sorted(strings).index, strings),
        NULL_CODE,
        UNSEEN_CODE,
    ] and set(encoded.y) == {0}


def test_forecast_learns_from_string_and_null_categories_but_not_unique_ids(
    spark, tmp_path
):
    key_columns = "id", "1L AS layout_id", "id DIV 10 AS scenario_id"
    string_columns = (
        "get(array('a', 'A', 'a '), int(id % 4)) AS shift",
        "concat('no. ', id) AS serial",
    )
    slots_df = spark.range(2100).selectExpr(
        *key_columns,
        *string_columns,
        f"id % 4 * 10D + pmod(hash(id), 100) / 100 AS {TARGET}",
    )
    recipe = replace(
        FORECASTS["plain"], settings=replace(STUMP_SETTINGS, depth=2, max_rounds=4)
    )
    test_df = slots_df.where("id >= 2000")
    forecast = run_forecast(
        recipe,
        slots_df.where("id < 2000"),
        test_df.drop(TARGET),
        None,
        str(tmp_path),
        save_model=True,
    )
    assert forecast.report["text_categories"] == {"shift": 3, "serial": 2000}
    assert forecast.report["out_of_fold_mae"] < 0.3
    served = to_pandas(
        Forecaster.load(spark, f"{tmp_path}/model").predict(test_df), "id"
    )
    np.testing.assert_allclose(served.prediction, served[TARGET], atol=0.7)
    np.testing.assert_allclose(
        served.prediction, to_pandas(forecast.predictions, "id").prediction[2000:]
    )


def _measure_peak_memory(func, *args) -> int:
    tracemalloc.start()
    try:
        func(*args)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_binning_a_batch_does_not_copy_category_codes():
    binning = Binning(
        ["tag", "none"], [list(range(0, 1_000_000, 2)), []], ["tag", "none"]
    ).with_arrays()
    block = np.array([[-1, 0, 3, 999_998, 2e6, np.nan]] * 2).T
    assert binning.apply(block).tolist() == [[0, 1, 0, 500_000, 0, 0], [0] * 6]
    assert _measure_peak_memory(binning.apply, block) < 100_000


def test_split_search_groups_codes_with_equal_counts():
    codes = np.arange(600_000) // 3
    counts = _count_category_codes(codes, codes % 2 == 0)
    gain, split_codes = best_subset(counts, 1)
    assert gain == 150_000 and split_codes.tolist() == list(
        range(0 if split_codes[0] == 0 else 1, 200_000, 2)
    )
    assert _measure_peak_memory(best_subset, counts, 1) < 50 * 200_000
