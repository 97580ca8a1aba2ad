"""End-to-end tests for forecast jobs and the command-line interface."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from slotcast import cli
from slotcast.plans.recipes import FEATURES_V5, FEATURES_V10
from tests.support import read_pandas, read_submission, to_pandas


@pytest.fixture(scope="module")
def output(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("forecasts")
    (folder / "feature_importance_top40.csv").write_text("from an earlier run")
    return folder


def _read_report(folder: Path, version: str) -> dict:
    return json.loads((folder / f"report_{version}.json").read_text())


def test_csv_input_with_string_ids_produces_saved_model_and_reports(
    spark, tiny_dir, tmp_path, capsys
):
    for table, name in (
        ("train_slots", "train"),
        ("test_slots", "test"),
        ("layout_info", "layout_info"),
    ):
        pdf = read_pandas(tiny_dir, table).rename(columns={"id": "ID"})
        keys = pdf.columns.intersection(["ID", "layout_id", "scenario_id"])
        pdf.assign(**{key: "K_" + pdf[key].astype(str) for key in keys}).to_csv(
            tmp_path / f"{name}.csv", index=False
        )
    test = pd.read_csv(tmp_path / "test.csv")
    test[test.scenario_id == test.scenario_id[0]].to_csv(
        tmp_path / "one_scenario.csv", index=False
    )

    run_dir = tmp_path / "run"
    cli.main(
        f"forecast v5 --quick --save-model --data {tmp_path} --output {run_dir}".split()
    )
    submission = read_submission(
        run_dir / json.loads(capsys.readouterr().out)["submission"]
    )
    assert set(submission.index) == set(test.ID)

    cli.main(
        f"score --model {run_dir}/model --slots {tmp_path}/one_scenario.csv --output {tmp_path}/scored".split()
    )
    scored = read_submission(tmp_path / "scored" / "submission.csv")
    np.testing.assert_allclose(scored, submission[scored.index])

    cli.main(
        f"importance --files {run_dir}/feature_importance_v5.csv --output {run_dir}".split()
    )
    section_counts = pd.read_parquet(
        run_dir / "importance_report"
    ).section.value_counts()
    assert section_counts[["top40", "top10", "time"]].tolist() == [40, 10, 3]

    cli.main(
        f"profile --slots {tmp_path}/train.csv --output {tmp_path}/profile".split()
    )
    row_counts = {
        path.name: len(pd.read_parquet(path))
        for path in (tmp_path / "profile").iterdir()
    }
    assert row_counts.pop("sample") > 0
    assert row_counts == {
        "missing": 30,
        "histogram": 60,
        "density": 200,
        "correlation": 20,
        "matrix": 1225,
    }


def test_resumable_forecast_reuses_completed_fits(
    spark, odd_dir, tmp_path, capsys, caplog
):
    options = "--max-rounds 2 --depth 1 --resumable --own-summaries"
    reports = []
    for n_completed in (0, 5):
        cli.main(f"forecast v1 {options} --data {odd_dir} --output {tmp_path}".split())
        reports.append(json.loads(capsys.readouterr().out))
        assert f"{n_completed} of 5 fits are finished already" in caplog.text
    assert reports[0] == reports[1] and max(reports[0]["trees_per_model"]) <= 2


def test_catalogue_describes_every_query(capsys):
    cli.main(["catalogue"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == cli.get_named_queries().keys() and all(
        descriptions.values()
    )


def test_cli_ingests_files_and_runs_named_queries(spark, tiny_dir, tmp_path):
    (tmp_path / "export.csv").write_text("ID,scenario_id,layout_id\n1,2,3\n4,5\n")
    cli.main(f"ingest --files {tmp_path}/*.csv --output {tmp_path}/loaded".split())
    assert pd.read_parquet(tmp_path / "loaded" / "slots").layout_id.tolist() == [3]

    cli.main(f"query target_histogram --data {tiny_dir} --output {tmp_path}".split())
    assert len(pd.read_parquet(tmp_path / "result")) == 60


@pytest.mark.parametrize(
    ("command", "complaint"),
    [
        ("score --model {empty} --slots {data}/test_slots.parquet", "no saved model"),
        ("forecast v1 --data {empty}", "no table at"),
        ("forecast v1 --data {data} --depth 0", "at least 1"),
    ],
)
def test_cli_reports_invalid_input_and_writes_no_output(
    spark, tiny_dir, tmp_path, command, complaint
):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(
            [
                *command.format(data=tiny_dir, empty=tmp_path).split(),
                "--output",
                str(tmp_path),
            ]
        )
    assert not any(tmp_path.iterdir())
