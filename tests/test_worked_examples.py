"""Tests for exact queries against hand-computed results on small tables."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotcast.queries import baselines, intake, profiles
from slotcast.schema import MEASURES, TARGET
from tests.support import to_pandas

NAN = float("nan")


def _write_slots(folder, split: str, **columns: list) -> None:
    n_rows = len(next(iter(columns.values())))
    key_columns = {
        name: columns.get(name, list(range(n_rows)))
        for name in ("id", "layout_id", "scenario_id")
    }
    numeric_columns = {
        name: pa.array(columns.get(name, [None] * n_rows), pa.float64())
        for name in (*MEASURES, TARGET)
    }
    pq.write_table(
        pa.table(key_columns | numeric_columns), folder / f"{split}_slots.parquet"
    )


def test_train_test_drift(spark, tmp_path):
    _write_slots(
        tmp_path,
        "train",
        battery_mean=[1, 2, 2, 3, None],
        robot_idle=[5, 5, 6, 6, NAN],
        shift_hour=[1] * 5,
    )
    _write_slots(
        tmp_path, "test", battery_mean=[2, 4, 6, NAN], robot_idle=[6, 5, None, None]
    )
    actual = {
        row[0]: row[1:]
        for row in profiles.train_test_drift(spark, str(tmp_path)).collect()
    }
    # All training values and a third of the test values are <= 3, so the KS statistic is 2/3.
    assert actual["battery_mean"] == pytest.approx((0.2, 0.25, 2, 4, 2 / 3))
    assert actual["robot_idle"] == (0.2, 0.5, 5.5, 5.5, 0)
    assert actual["shift_hour"] == (0, 1, 1, None, None)


def test_critical_state_delay(spark, tmp_path):
    # The quartile boundaries of the six complete rows are their 2nd, 3rd and 5th values: 1, 1, 2 and 20, 20, 30.
    low_battery = [1, 1, 1, 2, 2, 9, 9, NAN]
    congestion = [10, 20, 20, 30, 30, 40, 0, 0]
    delays = {TARGET: [1, 2, 9, 4, 7, -1, None, 5]}
    _write_slots(
        tmp_path,
        "train",
        low_battery_ratio=low_battery,
        congestion_score=congestion,
        **delays,
    )
    actual = sorted(profiles.critical_state_delay(spark, str(tmp_path)).collect())
    assert actual == [(0, 0, 3, 4, 2), (2, 2, 2, 5.5, 5.5), (3, 3, 1, -1, -1)]


def test_fold_scheme_gap(spark, tmp_path):
    delays = {TARGET: [2, 4, None, 9, -1]}
    _write_slots(
        tmp_path,
        "train",
        scenario_id=[7, 7, 7, 5, 6],
        layout_id=[1, 1, 1, 1, 2],
        **delays,
    )
    # With scenario folds, 2 and 4 are predicted as 9, 9 as 3, and -1 as 5 (the mean of the other folds).
    # With layout folds, 2, 4 and 9 are predicted as -1, which is clipped to 0, and -1 as 5.
    assert sorted(baselines.fold_scheme_gap(spark, str(tmp_path)).collect()) == [
        ("layout", 0, 3, 5, 5.25),
        ("layout", 1, 1, 6, 5.25),
        ("scenario", 0, 2, 6, 6),
        ("scenario", 1, 1, 6, 6),
        ("scenario", 2, 1, 6, 6),
    ]


def test_layout_median_cv_predictions_and_report(spark, tmp_path):
    _write_slots(tmp_path, "train", layout_id=[1, 1, 1], **{TARGET: [0, 3, 15]})
    _write_slots(tmp_path, "test", layout_id=[1])
    actual = to_pandas(
        baselines.layout_median_cv(spark, str(tmp_path), str(tmp_path)), ["split", "id"]
    )
    # The median is taken on the log1p scale, so two delays a and b give sqrt((a + 1) * (b + 1)) - 1.
    assert actual.prediction["train"].tolist() == pytest.approx([7, 3, 1])
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "out_of_fold_mae": pytest.approx((7 + 0 + 14) / 3)
    }


def test_csv_schema_inference(spark, tmp_path):
    # Synthetic CSV exports with a repeated header, a row with a missing field and a non-numeric value.
    csv_bodies = [
        "A, b ,c\n1,2,x\nA, b ,c\n3,NA\n-4,,5\n",
        "b,d,a\r\n1.5,null,7\r\n",
        None,
    ]
    pq.write_table(
        pa.table({"file_name": ["1", "2", "3"], "body": csv_bodies}),
        tmp_path / "slot_files.parquet",
    )
    assert sorted(intake.csv_schema_inference(spark, str(tmp_path)).collect()) == [
        ("a", "bigint", 2, 3, 0, 0),
        ("b", "double", 2, 2, 1, 0),
        ("c", "string", 1, 2, 0, 1),
        ("d", "double", 1, 0, 1, 0),
    ]
