"""Tests that jobs return well-formed results for empty or unlabelled tables."""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from slotcast.queries import (
    baselines,
    encodings,
    feed,
    gaps,
    intake,
    layouts,
    profiles,
    scores,
)
from slotcast.schema import MEASURES, TARGET
from tests.odd_warehouse import make_edge_case_tables
from tests.support import to_pandas


def _with_null_column(table: pa.Table, column: str) -> pa.Table:
    return table.set_column(
        table.column_names.index(column),
        column,
        pa.nulls(len(table), table[column].type),
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("empty_warehouse")
    for name, table in make_edge_case_tables().items():
        pq.write_table(table.slice(0, 0), folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def unlabelled_dir(tmp_path_factory) -> str:
    """Write a dataset with three training scenarios with null targets and two layouts with null types."""
    folder = tmp_path_factory.mktemp("unlabelled_warehouse")
    tables = make_edge_case_tables()
    tables["train_slots"] = _with_null_column(
        tables["train_slots"].filter(pc.field("scenario_id").isin([2, 4, 5])), TARGET
    )
    tables["layout_info"] = _with_null_column(
        tables["layout_info"].filter(pc.field("layout_id").isin([2, 3])), "layout_type"
    )
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (profiles.train_test_drift, len(MEASURES)),
        (profiles.approx_layout_delay_quantiles, 1),
        (profiles.correlation_matrix, 35 * 35),
        (intake.slot_table_validation, 12),
        (intake.csv_slot_ingest, 0),
        (gaps.approx_median_impute, len(MEASURES)),
        (encodings.cluster_target_encoding, 0),
        (scores.importance_report, 0),
        (feed.stream_series_features, 0),
        (feed.stream_scenario_stats, 0),
    ],
)
def test_empty_tables_return_expected_row_count(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows


@pytest.mark.parametrize("query", [baselines.layout_median_cv])
def test_predicts_zero_delay_without_labels(spark, unlabelled_dir, query):
    actual = to_pandas(query(spark, unlabelled_dir), ["split", "id"])
    assert set(actual.prediction) == {0}
    assert set(actual.fold["train"]) == {0, 1, 2}


def test_nearest_centroid_is_null_without_layout_types(spark, unlabelled_dir):
    actual = to_pandas(layouts.nearest_centroid(spark, unlabelled_dir))
    assert len(actual) and actual[["nearest_type", "sq_distance"]].isna().all(axis=None)
