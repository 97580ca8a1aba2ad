from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from slotcast import storage
from slotcast.operators import summaries
from slotcast.operators.lookup import BROADCAST_LIMIT_SETTING, lookup_join
from slotcast.session import apply_defaults
from tests.support import assert_same_rows, physical_plan, settings_changed, to_pandas


def test_scratch_folder_is_under_checkpoint_dir_and_cleanup_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "kept.txt").touch()
    conf = {
        "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
        storage.CHECKPOINT_DIR_SETTING: str(tmp_path),
    }
    with settings_changed(spark, conf), storage.scratch_folder(spark) as scratch_dir:
        assert Path(scratch_dir).is_relative_to(tmp_path)
        assert (
            storage.write_table(spark.range(3), f"{scratch_dir}/numbers").count() == 3
        )
    assert not Path(scratch_dir).exists() and (tmp_path / "kept.txt").exists()


def test_checkpoint_dir_is_required_on_cluster():
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(yarn_session)


def test_read_json_returns_none_for_truncated_or_missing_file(spark, tmp_path):
    storage.write_json(spark, str(tmp_path / "whole.json"), {"é": [0.1, None]})
    (tmp_path / "cut.json").write_text("[1, 2")
    actual = [
        storage.read_json(spark, str(tmp_path / f"{name}.json"))
        for name in ("whole", "cut", "absent")
    ]
    assert actual == [{"é": [0.1, None]}, None, None]


@pytest.mark.parametrize(
    ("text_length", "join"), [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_join_broadcasts_only_tables_below_size_limit(spark, text_length, join):
    lookup_df = spark.range(10).selectExpr("id", f"repeat('x', {text_length}) AS text")
    with settings_changed(
        spark,
        {BROADCAST_LIMIT_SETTING: "5000", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        assert join in physical_plan(lookup_join(spark.range(20), lookup_df, "id"))


def test_non_broadcast_lookup_join_salts_skewed_key(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "1 AS _salt"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS value")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings_changed(
        spark,
        conf | {BROADCAST_LIMIT_SETTING: "-1", "spark.sql.shuffle.partitions": "20"},
    ):
        joined = lookup_join(df, lookup_df, "key")
        assert_same_rows(joined, df.join(lookup_df, "key", "left"))
        partition_fractions = to_pandas(
            joined.selectExpr("spark_partition_id() AS task", "value")
        ).task.value_counts(normalize=True)
    assert partition_fractions.max() < 0.12


def test_apply_defaults_preserves_user_settings(spark):
    with settings_changed(spark, {"spark.sql.codegen.maxFields": "77"}):
        assert apply_defaults(spark).conf.get("spark.sql.codegen.maxFields") == "77"


@pytest.mark.parametrize("fan_in", [4, 64])
def test_reduce_summaries_aggregates_within_fan_in_limit(spark, monkeypatch, fan_in):
    def merge(left: tuple, right: tuple) -> tuple:
        total, last_task_id, n_merged, max_merged = left
        task_id = TaskContext.get().taskAttemptId()
        n_merged = n_merged + 1 if last_task_id == task_id else 2
        return total + right[0], task_id, n_merged, max(max_merged, right[3], n_merged)

    monkeypatch.setattr(summaries, "_FAN_IN", fan_in)
    actual = summaries.reduce_summaries(
        spark.range(100, numPartitions=50),
        summarise=lambda batch: [
            (value % 2, (value, None, 1, 1)) for value in batch["id"].to_pylist()
        ],
        merge=merge,
        finish=lambda key, summary: (-summary[0], summary[3]),
    )
    assert actual == {0: (-2450, min(fan_in, 50)), 1: (-2500, min(fan_in, 50))}


def test_broadcast_size_estimate_counts_bytes_in_string_arrays(spark):
    def is_broadcast(n_bytes: int) -> bool:
        lookup_df = spark.range(10).selectExpr(
            "id", f"array(array(repeat('x', {n_bytes}), NULL), NULL) AS paths"
        )
        return "BroadcastHashJoin" in physical_plan(
            lookup_join(spark.range(10), lookup_df, "id")
        )

    with settings_changed(
        spark,
        {
            BROADCAST_LIMIT_SETTING: "10000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        assert is_broadcast(100) and not is_broadcast(1000)


def test_path_without_scheme_resolves_to_default_file_system(spark):
    assert storage.qualify_path(spark, "/data/new crawl") == "file:///data/new%20crawl"
    assert storage.qualify_path(spark, "hdfs://nodes/data") == "hdfs://nodes/data"
