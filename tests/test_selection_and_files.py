import pandas as pd
import pytest

from slotcast.operators import selection
from slotcast.operators.lookup import create_local_table
from slotcast.plans.validation import KeyConstraintError, validate_slots
from slotcast.queries import baselines, gaps, intake, scores
from slotcast.schema import TARGET
from slotcast.sources.score_files import write_feature_lists
from slotcast.sources.submissions import verify_submission, write_submission
from slotcast.sources.tables import Warehouse
from tests.support import to_pandas, read_output_lines


def _make_scores(spark, rows):
    return create_local_table(spark, rows, "feature string, score double")


def test_top_n_is_raised_to_minimum_of_fifty(spark):
    ranked = selection.rank_features(
        _make_scores(spark, [(f"f{n}", n) for n in range(60)])
    )
    assert (
        to_pandas(selection.mark_top_features(ranked, top_n=10), "score").kept.tolist()
        == [False] * 10 + [True] * 50
    )


def test_only_low_scoring_missing_flags_are_dropped(spark):
    rows = [
        ("a_is_missing", 9.9),
        ("b_is_missing", 10),
        ("c_is_missing", None),
        ("d", 0),
    ]
    marked = to_pandas(selection.mark_used_flags(_make_scores(spark, rows)), "feature")
    assert marked.kept.tolist() == [False, True, False, True]


def test_selection_is_backfilled_without_duplicates(spark):
    preferred = _make_scores(spark, [("b", -1), ("z", None)])
    fallback = _make_scores(spark, [("b", 9), ("d", 1), ("c", 1), ("a", 0)])
    selected = to_pandas(
        selection.select_with_fallback(preferred, fallback, top_n=4, at_least=3),
        "list_rank",
    )
    assert selected.values.tolist() == [["b", False], ["c", True], ["d", True]]


def test_writes_score_file_and_feature_list_per_run(spark, data_dir, tmp_path):
    averaged = (
        to_pandas(scores.importance_average(spark, data_dir, str(tmp_path)))
        .dropna()
        .sort_values("score_rank")
    )
    for run_id, rows in averaged.groupby("run_id"):
        header, *lines = read_output_lines(
            tmp_path / "feature_importance" / f"run_id={run_id}"
        )
        assert header == ",importance"
        records = [line.split(",") for line in lines]
        assert [(name, float(score)) for name, score in records] == list(
            zip(rows.feature, rows.importance)
        )
    selected = to_pandas(
        scores.select_with_backfill(spark, data_dir, str(tmp_path))
    ).sort_values("list_rank")
    for run_id, rows in selected.groupby("run_id"):
        assert (
            read_output_lines(tmp_path / "selected_features" / f"run_id={run_id}")
            == rows.feature.tolist()
        )


def test_large_feature_list_is_written_in_order(spark, tmp_path):
    features_df = (
        spark.range(35_000).selectExpr("string(id) AS feature", "id").repartition(4)
    )
    write_feature_lists(features_df, "id", str(tmp_path / "list"))
    assert read_output_lines(tmp_path / "list") == [str(n) for n in range(35_000)]


def test_submission_preserves_precision_and_ids_are_verified(spark, tmp_path):
    rows = [(2**63 - 1, 0.1 + 0.2), (-5, 1e-300)]
    forecasts = create_local_table(spark, rows, "id long, delay double")
    submission = write_submission(forecasts, "delay", str(tmp_path / "submission.csv"))
    assert read_output_lines(tmp_path / "submission.csv")[0] == f"ID,{TARGET}"
    assert sorted(submission.collect()) == sorted(rows)
    verify_submission(submission, forecasts)
    for invalid_df in (submission.where("id > 0"), submission.union(submission)):
        with pytest.raises(ValueError, match="ids of the submission"):
            verify_submission(invalid_df, forecasts)


def test_previous_baseline_submissions_are_not_overwritten(spark, tiny_dir, tmp_path):
    for _ in range(2):
        baselines.baseline_submission(spark, tiny_dir, str(tmp_path))
    assert len(list(tmp_path.glob("submission_baseline_*.csv"))) == 2


def test_ingest_is_idempotent_and_quarantines_malformed_lines(spark, odd_dir, tmp_path):
    first_count, second_count = (
        intake.csv_slot_ingest(spark, odd_dir, str(tmp_path)).count() for _ in range(2)
    )
    assert (
        first_count == second_count == pd.read_parquet(tmp_path / "slots").id.nunique()
    )
    quarantine = pd.read_parquet(tmp_path / "quarantine").set_index(
        ["file_name", "line_no"], verify_integrity=True
    )
    assert quarantine.reason.value_counts().to_dict() == {
        "bad_number": 12,
        "bad_key": 8,
        "bad_width": 3,
    }
    assert quarantine.loc["junk.csv", 3].tolist() == ["bad_width", "10,1,1"]


def test_train_and_test_get_same_missing_flag_columns(spark, odd_dir, tmp_path):
    gaps.missing_flags(spark, odd_dir, str(tmp_path))
    train, test = (pd.read_parquet(tmp_path / split) for split in ("train", "test"))
    assert train.columns.drop(TARGET).equals(test.columns)
    assert test.robot_active.isna().any() and "robot_active_is_missing" not in test
    assert (test.battery_mean_is_missing == test.battery_mean.isna()).all()


def test_validation_rejects_key_violations_and_logs_unshared_measures(
    spark, odd_dir, caplog
):
    tables = Warehouse(spark, odd_dir)
    train = tables.train
    test = tables.test
    layouts = tables.layouts
    for invalid_tables in (
        (train.union(train), test, layouts),
        (train, test.replace(1, None, "id"), layouts),
        (train, test, layouts.union(layouts)),
    ):
        with pytest.raises(KeyConstraintError):
            validate_slots(*invalid_tables)
    assert validate_slots(train, test.drop("robot_idle"), layouts).count() == 12
    assert "only one slot table has these measures: robot_idle" in caplog.text
