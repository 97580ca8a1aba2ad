import numpy as np
import pyarrow as pa
import pytest

from slotcast.operators import summaries
from slotcast.operators.matrix import Matrix
from slotcast.operators.quantiles import Quantile, column_quantiles, group_quantiles
from tests.support import to_pandas

PROBABILITIES = [0, 0.01, 0.5, 0.55, 1]


def _make_matrix(spark, columns: dict[str, np.ndarray]) -> Matrix:
    return Matrix.pack(spark.createDataFrame(pa.table(columns)), list(columns))


@pytest.mark.parametrize("size", [1, 2, 1001, 1002])
def test_column_quantiles_are_exact(spark, as_if_large, size):
    rng = np.random.default_rng(size)
    columns = {
        "smooth": rng.normal(size=size),
        "tied": rng.choice([-1.0, -0.0, 0.0, 2.5], size),
        "crowded": -1e9 - rng.random(size) * 1e-3,
        "extreme": rng.choice([-1e300, -5e-324, 5e-324, 1e300], size)
        * rng.random(size),
        "gappy": np.where(np.arange(size) % 7 == 0, rng.random(size), np.nan),
    }
    actual = column_quantiles(
        _make_matrix(spark, columns | {"empty": np.full(size, np.nan)}), PROBABILITIES
    )
    np.testing.assert_allclose(
        actual[:-1],
        [np.nanquantile(x, PROBABILITIES) for x in columns.values()],
        rtol=1e-14,
    )
    assert np.isnan(actual[-1]).all()


def test_median_is_exact_for_many_adjacent_floats(spark):
    df = spark.range(200_001).selectExpr("1 + id * pow(2, -52) AS x")
    assert (
        column_quantiles(Matrix.pack(df, ["x"]), [0.5]).item() == 1 + 100_000 * 2**-52
    )


def test_approximate_quantiles_are_within_rank_error(spark):
    values = np.random.default_rng(0).lognormal(size=20_000)
    actual = column_quantiles(
        _make_matrix(spark, {"x": values}), PROBABILITIES, rank_error=0.002
    )[0]
    np.testing.assert_allclose(
        [(values <= estimate).mean() for estimate in actual], PROBABILITIES, atol=0.002
    )
    assert (actual[0], actual[-1]) == (values.min(), values.max())


def test_empty_input_returns_nan_quantiles(spark):
    assert np.isnan(column_quantiles(Matrix.pack(spark.range(0), ["id"]), [0.5])).all()


def test_group_quantiles_are_exact(spark, either_size):
    df = spark.range(200).selectExpr(
        "id", "least(id % 7, 3) AS key", "if(id % 5 = 0, NULL, hash(id) % 40 / 2) AS x"
    )
    quantile_specs = {
        "median": Quantile(),
        "of_even": Quantile(where="id % 2 = 0"),
        "quartile": Quantile(0.25, interpolated=False),
    }
    actual = to_pandas(group_quantiles(df, ["key"], "x", quantile_specs), "key")
    pdf = to_pandas(df).dropna()
    assert actual["median"].equals(pdf.groupby("key").x.median())
    assert actual.of_even.equals(pdf[pdf.id % 2 == 0].groupby("key").x.median())
    assert actual.quartile.equals(
        pdf.groupby("key").x.agg(np.quantile, 0.25, method="inverted_cdf")
    )


def test_task_flushes_partial_summaries_to_bound_memory_for_closely_spaced_values(
    spark, monkeypatch
):
    original_merge = summaries._merged
    max_buffer_bytes = 200_000

    def merge_with_size_check(*args, **kwargs):
        for totals in original_merge(*args, **kwargs):
            assert (
                sum(array.nbytes for _, cells in totals.values() for array in cells)
                < 3 * max_buffer_bytes
            )
            yield totals

    monkeypatch.setattr(summaries, "_HELD_BYTES", max_buffer_bytes)
    monkeypatch.setattr(summaries, "_merged", merge_with_size_check)
    df = spark.range(10_001, numPartitions=1).selectExpr(
        *(f"{1000 + n} + id / 1e5 AS x{n}" for n in range(12))
    )
    actual = column_quantiles(Matrix.pack(df, df.columns), [0.5])
    np.testing.assert_array_equal(actual[:, 0], 1000 + np.arange(12) + 5000 / 1e5)
