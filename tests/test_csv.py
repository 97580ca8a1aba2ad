"""Tests for CSV ingestion. All files are synthetic, and some are deliberately malformed."""

import pytest

from slotcast.operators.lookup import create_local_table
from slotcast.sources.raw_text import read_raw_files
from slotcast.sources.slot_exports import audit_exports, parse_lines
from slotcast.sources.tables import read_table
from tests.odd_warehouse import SLOT_FILES
from tests.support import assert_same_rows, read_pandas, settings_changed


def test_csv_with_reordered_missing_and_extra_columns_matches_parquet(
    spark, tiny_dir, tmp_path
):
    slots = read_pandas(tiny_dir, "train_slots")
    folder = tmp_path / "slots.csv"
    slots.loc[400:, "battery_mean"] = None
    slots.loc[200:399, "note"] = 'a "quoted", remark'
    folder.mkdir()
    slots[:200].drop(columns="note").rename(columns={"id": "ID"}).to_csv(
        folder / "first.csv", index=False
    )
    slots[200:400][slots.columns[::-1]].to_csv(
        folder / "second [50%].csv", index=False, na_rep="NA"
    )
    slots[400:].drop(columns=["battery_mean", "note"]).to_csv(
        folder / "third.csv", index=False, encoding="utf-8-sig"
    )
    slots.to_parquet(tmp_path / "slots.parquet")
    assert_same_rows(
        read_table(spark, str(folder)), read_table(spark, f"{tmp_path}/slots.parquet")
    )


def test_malformed_values_are_counted_and_malformed_keys_raise(spark, tmp_path, caplog):
    (tmp_path / "cells.csv").write_text(
        "ID,battery_mean,robot_idle\n1,8x,NA\n2,?,3\n3,4,\n"
    )
    assert read_table(spark, f"{tmp_path}/cells.csv").collect() == [
        (1, None, None),
        (2, None, 3),
        (3, 4, None),
    ]
    assert "count as gaps: {'battery_mean': 2}" in caplog.text
    (tmp_path / "keys.csv").write_text("ID\n1\n2\n3x\n")
    with pytest.raises(ValueError, match="{'id': 1}"):
        read_table(spark, f"{tmp_path}/keys.csv")


def test_chunked_read_matches_whole_file_read(spark, tmp_path):
    bodies = {
        name: SLOT_FILES[name] for name in ("plain.csv", "windows.csv", "junk.csv")
    }
    bodies["long.csv"] = "id,layout_id,scenario_id\n" + "".join(
        f"{slot_id},1,1\n" for slot_id in range(9000)
    )
    for name, body in bodies.items():
        (tmp_path / name).write_bytes(body.encode())
    file_rows = [(f"file:{tmp_path}/{name}", body) for name, body in bodies.items()]
    whole_files_df = create_local_table(
        spark, file_rows, "file_name string, body string"
    )
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        chunks_df = read_raw_files(spark, str(tmp_path))
    assert chunks_df.selectExpr("max(length(body))").first()[0] < 3000
    assert_same_rows(parse_lines(chunks_df), parse_lines(whole_files_df))
    assert_same_rows(audit_exports(chunks_df), audit_exports(whole_files_df))
