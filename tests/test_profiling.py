import numpy as np
import pandas as pd
import pytest

from slotcast.operators.correlation import pairwise_correlations
from slotcast.operators.sampling import sample_keys
from slotcast.queries import gaps, profiles, profiles_sql
from slotcast.schema import MEASURES, TARGET
from tests.support import read_pandas, run_sql, to_pandas


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def _assert_quantile(
    estimate: float, values: pd.Series, probability: float, rank_error: float
) -> None:
    values = values.dropna()
    if values.empty:
        assert np.isnan(estimate)
        return
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_density_is_close_to_the_exact_curve(spark, folder):
    actual = to_pandas(profiles.target_density(spark, folder), "grid_point")
    expected = (
        run_sql(profiles_sql.EXACT_TARGET_DENSITY, folder)
        .to_pandas()
        .set_index("grid_point")
        .sort_index()
    )
    assert actual.shape == expected.shape == (200, 4)
    assert ((actual - expected).abs() <= 1e-5 * expected.max()).all(axis=None)


def test_correlation_is_undefined_when_column_is_constant_on_pairwise_complete_rows(
    spark, as_if_large
):
    df = spark.range(500).selectExpr(
        "if(id % 2 = 0, 0.1D, 1e9 + id) AS x",
        "if(id % 2 = 0, id, NULL) AS y",
        "nvl2(y, NULL, -id) AS z",
    )
    actual = to_pandas(pairwise_correlations(df, ["x"], ["y", "z"]), "column_b")
    np.testing.assert_allclose(actual.correlation, [np.nan, -1])
    assert actual.n_pairs.tolist() == [250, 250]


def test_measure_profile_is_within_error_bounds(spark, folder):
    actual = to_pandas(
        profiles.approx_measure_profile(spark, folder), ["split", "feature"]
    )
    assert len(actual) == 2 * len(MEASURES)
    for split in ("train", "test"):
        for feature, values in read_pandas(folder, f"{split}_slots")[
            list(MEASURES)
        ].items():
            row = actual.loc[split, feature]
            expected = [values.count(), values.isna().sum(), values.min(), values.max()]
            np.testing.assert_array_equal(
                row[["n_values", "n_missing", "minimum", "maximum"]], expected
            )
            assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
            for name, probability in (("p01", 0.01), ("p50", 0.5), ("p99", 0.99)):
                _assert_quantile(row[name], values, probability, 0.001)


def test_delay_quantiles_are_within_error_bounds(spark, folder):
    actual = to_pandas(
        profiles.approx_layout_delay_quantiles(spark, folder), ["scope", "layout_id"]
    )
    train = read_pandas(folder, "train_slots")
    groups = {
        ("layout", key): delays for key, delays in train.groupby("layout_id")[TARGET]
    }
    groups["all", -1] = train[TARGET]
    assert set(actual.index) == set(groups)
    for key, delays in groups.items():
        np.testing.assert_allclose(
            actual.loc[key][:3], [len(delays), delays.count(), delays.mean()]
        )
        for percentile in (50, 55, 90, 99):
            _assert_quantile(
                actual.loc[key][f"p{percentile}"], delays, percentile / 100, 0.002
            )


def test_approx_median_impute_reports_counts_and_writes_imputed_tables(
    spark, folder, tmp_path
):
    report = to_pandas(
        gaps.approx_median_impute(spark, folder, str(tmp_path)), "feature"
    )
    n_series_filled = 0
    for split in ("test", "train"):
        slots = read_pandas(folder, f"{split}_slots").set_index("id").sort_index()
        by_scenario = slots.groupby("scenario_id")[list(MEASURES)]
        filled = by_scenario.ffill().fillna(by_scenario.bfill())
        n_series_filled += filled.count() - slots[list(MEASURES)].count()
        assert report[f"n_{split}_left"].equals(filled.isna().sum())
        written = pd.read_parquet(tmp_path / split).set_index("id").sort_index()
        assert written[list(MEASURES)].equals(filled.fillna(report.fill_value))
    assert report.n_series_filled.equals(n_series_filled)
    for feature, values in filled.items():
        _assert_quantile(report.fill_value[feature], values, 0.5, 0.001)


def test_samples_have_exact_size_and_are_uniform_and_deterministic(spark):
    ids_df = spark.range(60_000)
    sample, resample = (
        to_pandas(sample_keys(df, "id", 5000), "id").index
        for df in (ids_df, ids_df.repartition(3))
    )
    assert len(sample) == 5000 and sample.equals(resample)
    assert np.abs(sample / 60_000 - np.arange(5000) / 5000).max() < 0.03
    assert not sample.equals(
        to_pandas(sample_keys(ids_df, "id", 5000, seed=1), "id").index
    )


def test_capped_sample_keeps_all_rows_of_a_table_below_the_cap(spark, folder):
    actual = to_pandas(profiles.capped_sample(spark, folder))
    train = read_pandas(folder, "train_slots")
    assert actual.groupby("sample_cap").id.nunique().to_dict() == {
        cap: min(cap, len(train)) for cap in (5000, 25000)
    }
    assert len(actual.merge(train, on=["id", "layout_id", "scenario_id"])) == len(
        actual
    )


def test_top_feature_sample_contains_complete_rows_of_most_correlated_features(
    spark, folder
):
    actual = to_pandas(profiles.top_feature_sample(spark, folder))
    top_features = (
        run_sql(profiles_sql.TARGET_CORRELATION, folder)
        .sort_by("corr_rank")["feature"]
        .to_pylist()[:5]
    )
    complete_rows = (
        read_pandas(folder, "train_slots")
        .set_index("id")[[*top_features, TARGET]]
        .dropna()
    )
    assert actual.groupby("corr_rank").feature.first().tolist() == top_features
    pivoted = actual.pivot(index="id", columns="feature", values="reading")[
        top_features
    ]
    pivoted = pivoted.join(actual.groupby("id").target.first())
    assert len(pivoted) == min(5000, len(complete_rows))
    np.testing.assert_array_equal(pivoted, complete_rows.loc[pivoted.index])
