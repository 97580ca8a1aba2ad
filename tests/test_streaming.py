"""Tests that streaming job output is independent of batch boundaries, arrival order and restarts."""

import shutil
from pathlib import Path

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slotcast.learning.settings import Settings
from slotcast.operators.lookup import create_local_table
from slotcast.queries import feed, feed_sql
from slotcast.schema import SIGNALS, TARGET
from slotcast.streaming import jobs, slot_views, upsert_table
from slotcast.streaming.sources import read_feed
from slotcast.streaming.upsert_table import RANGE_BYTES_SETTING, UpsertTable
from tests.support import (
    assert_same_rows,
    read_pandas,
    run_sql,
    settings_changed,
    to_pandas,
)

STREAMS = (
    feed.stream_slot_upsert,
    feed.stream_enriched_features,
    feed.stream_series_features,
    feed.stream_scenario_stats,
    feed.stream_layout_windows,
    feed.stream_missing_monitor,
    feed.stream_label_join,
)


class Deliveries:
    """A warehouse directory that receives the edge-case feed and its outcomes in three interleaved batches."""

    def __init__(self, source_dir: str, folder: Path) -> None:
        self.source, self.folder = source_dir, str(folder)
        for table in ("slot_feed", "delay_outcomes"):
            (folder / f"{table}.parquet").mkdir(parents=True)
        for table in ("train_slots", "layout_info"):
            shutil.copy(f"{source_dir}/{table}.parquet", folder)

    def deliver(self, batch_index: int) -> None:
        for table in ("slot_feed", "delay_outcomes"):
            rows = pq.read_table(f"{self.source}/{table}.parquet")
            pq.write_table(
                rows[batch_index::3],
                f"{self.folder}/{table}.parquet/{batch_index}.parquet",
            )


@pytest.fixture
def live(odd_dir, tmp_path) -> Deliveries:
    return Deliveries(odd_dir, tmp_path / "live")


def _fail_once_after_commit(monkeypatch, table_name: str, version: int) -> None:
    original_commit = UpsertTable.commit

    def commit_then_fail(self, changes, commit_version):
        original_commit(self, changes, commit_version)
        if self.path.endswith(table_name) and commit_version == version:
            monkeypatch.setattr(UpsertTable, "commit", original_commit)
            raise InterruptedError

    monkeypatch.setattr(UpsertTable, "commit", commit_then_fail)


@pytest.mark.parametrize("query", STREAMS)
def test_output_matches_batch_sql_after_each_restart(spark, live, tmp_path, query):
    for batch_index in range(3):
        live.deliver(batch_index)
        expected = run_sql(getattr(feed_sql, query.__name__.upper()), live.folder)
        assert_same_rows(query(spark, live.folder, str(tmp_path / "job")), expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (feed.stream_slot_upsert, "table"),
        (feed.stream_layout_windows, "slots"),
        (feed.stream_scenario_stats, "totals"),
        (feed.stream_series_features, "members"),
        (feed.stream_series_features, "table"),
    ],
)
def test_interrupted_batch_is_applied_exactly_once(
    spark, live, tmp_path, monkeypatch, query, table
):
    job_dir = str(tmp_path / "job")
    live.deliver(0)
    query(spark, live.folder, job_dir)
    live.deliver(1)
    _fail_once_after_commit(monkeypatch, table, version=1)
    with pytest.raises(StreamingQueryException):
        query(spark, live.folder, job_dir)
    live.deliver(2)
    assert_same_rows(
        query(spark, live.folder, job_dir),
        run_sql(getattr(feed_sql, query.__name__.upper()), live.folder),
    )


def test_running_stream_processes_one_file_per_batch(spark, live, tmp_path):
    messages = read_feed(spark, f"{live.folder}/slot_feed.parquet", files_per_batch=1)
    job = jobs.maintain_view(messages, slot_views.SCENARIO_STATS, str(tmp_path / "job"))
    assert job.read().isEmpty()
    live.deliver(0)
    live.deliver(1)
    streaming_query = job.start("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert_same_rows(job.read(), run_sql(feed_sql.STREAM_SCENARIO_STATS, live.folder))


def test_scoring_reuses_model_across_restarts(spark, live, odd_dir, tmp_path):
    settings = Settings(learning_rate=0.5, depth=2, min_leaf_rows=5, max_rounds=2)
    for batch_index, run_settings in enumerate([settings, Settings(), Settings()]):
        live.deliver(batch_index)
        scored = feed.stream_delay_scoring(
            spark, live.folder, str(tmp_path / "job"), run_settings
        )
    assert scored.select("prediction").distinct().count() > 1
    assert_same_rows(
        scored, feed.stream_delay_scoring(spark, odd_dir, settings=settings)
    )


def test_forecast_monitor_reflects_corrections_and_revised_outcomes(
    spark, live, odd_dir, tmp_path
):
    settings = Settings(learning_rate=0.5, depth=2, min_leaf_rows=5, max_rounds=2)
    for batch_index in range(3):
        live.deliver(batch_index)
        monitor_df = feed.stream_forecast_monitor(
            spark, live.folder, str(tmp_path / "job"), settings
        )
    scored = to_pandas(feed.stream_delay_scoring(spark, odd_dir, settings=settings))
    slots = run_sql(feed_sql.STREAM_LABEL_JOIN, odd_dir).to_pandas().merge(scored)
    median = read_pandas(odd_dir, "train_slots")[TARGET].median()
    error = slots.prediction - slots[TARGET]
    baseline_error = median - slots[TARGET]
    metrics = slots.assign(bias=error, mae=error.abs(), baseline=baseline_error.abs())[
        [TARGET, "bias", "mae", "baseline"]
    ]
    daily_groups = metrics.groupby([slots.layout_id, slots.slot_ts.dt.floor("D")])
    actual = to_pandas(monitor_df, ["layout_id", "day_start"])
    means = daily_groups.mean()
    assert (
        actual.index.tolist() == means.index.tolist()
        and actual.n_slots.tolist() == daily_groups.size().tolist()
    )
    assert actual.n_labelled.tolist() == daily_groups.mae.count().tolist()
    assert actual.degraded.tolist() == (means.mae > means.baseline).tolist()
    np.testing.assert_allclose(
        actual[["mean_delay", "bias", "mae", "baseline_mae"]], means
    )


def test_daily_refresh_resumes_after_failure_and_applies_late_data(
    spark, live, odd_dir, tmp_path, monkeypatch, caplog
):
    caplog.set_level("INFO", "slotcast")
    messages = pq.read_table(f"{odd_dir}/slot_feed.parquet")
    job_dir = str(tmp_path / "job")
    is_late = pc.equal(messages["sent_at"], pc.min(messages["sent_at"]))
    is_late = pc.and_(is_late, pc.greater(messages["id"], 60))
    pq.write_table(
        messages.filter(pc.invert(is_late)),
        f"{live.folder}/slot_feed.parquet/first.parquet",
    )

    _fail_once_after_commit(monkeypatch, "slots", version=1)
    with pytest.raises(InterruptedError):
        feed.incremental_feature_refresh(spark, live.folder, job_dir)
    feed.incremental_feature_refresh(spark, live.folder, job_dir)
    assert "applied 2 of 3 days" in caplog.text

    pq.write_table(
        messages.filter(is_late), f"{live.folder}/slot_feed.parquet/late.parquet"
    )
    refreshed = feed.incremental_feature_refresh(spark, live.folder, job_dir)
    assert "applied 1 of 3 days" in caplog.text
    assert_same_rows(refreshed, run_sql(feed_sql.INCREMENTAL_FEATURE_REFRESH, odd_dir))


@pytest.mark.parametrize(
    ("view", "scenario", "figures", "expected"),
    [
        (slot_views.SERIES_FEATURES, "id DIV 25", "max(time_idx)", (60_000, 24)),
        (
            slot_views.SCENARIO_STATS,
            "if(id % 3 = 0, 0, id DIV 2500)",
            "sum(n_slots)",
            (24, 60_000),
        ),
        (
            slot_views.build_forecast_error_totals(1.0),
            "0",
            "sum(n_labelled)",
            (2, 60_000),
        ),
    ],
    ids=["more scenarios", "a longer scenario", "a fuller day"],
)
def test_rows_scanned_per_batch_stay_bounded_when_state_grows_tenfold(
    spark, tmp_path, monkeypatch, view, scenario, figures, expected
):
    def make_messages(start: int, end: int, sent_at: int):
        keys = (
            f"id + {sent_at} * 1000000 AS message_id",
            "id",
            "id % 2 AS layout_id",
            f"bigint({scenario}) AS scenario_id",
        )
        timestamps = (
            "timestamp_seconds(id) AS slot_ts",
            f"timestamp_seconds({sent_at}) AS sent_at",
        )
        readings = (
            f"sqrt(id + {sent_at}) AS {name}"
            for name in (*SIGNALS, TARGET, "prediction")
        )
        return spark.range(start, end).selectExpr(*keys, *timestamps, *readings)

    def counting_scan(table, folders):
        files = (
            file
            for name in folders
            for file in Path(table.path, name).glob("*.parquet")
        )
        rows_scanned[-1] += sum(pq.read_metadata(file).num_rows for file in files)
        return original_scan(table, folders)

    view_store = view.store(spark, str(tmp_path))
    original_scan = UpsertTable._scan
    rows_scanned = []
    with settings_changed(spark, {RANGE_BYTES_SETTING: "100000"}):
        for step, (start, end) in enumerate([(0, 6000), (6000, 60_000)]):
            view_store.apply(make_messages(start, end, sent_at=0))
            rows_scanned.append(0)
            with monkeypatch.context() as patch:
                patch.setattr(UpsertTable, "_scan", counting_scan)
                view_store.apply(
                    make_messages(100, 130, sent_at=step + 1).union(
                        make_messages(end - 30, end, sent_at=step + 1)
                    )
                )
    assert rows_scanned[1] < 1.5 * rows_scanned[0]
    assert view_store.read().selectExpr("count(*)", figures).first() == expected


def test_aggregates_handle_retracted_outlier_emptied_group_and_exhausted_max(
    spark, tmp_path
):
    def make_messages(
        ids: range, sent_at: int, scenario_expr: str, time_expr: str, reading_expr: str
    ):
        keys = (
            f"id + {sent_at} * 1000 AS message_id",
            "id",
            f"bigint({scenario_expr}) AS scenario_id",
        )
        timestamps = (
            f"timestamp_seconds({time_expr}) AS slot_ts",
            f"timestamp_seconds({sent_at}) AS sent_at",
        )
        readings = (f"double({reading_expr}) AS {name}" for name in SIGNALS)
        return spark.range(ids.start, ids.stop).selectExpr(
            *keys, *timestamps, *readings
        )

    view_store = slot_views.SCENARIO_STATS.store(spark, str(tmp_path))
    view_store.apply(
        make_messages(range(101), 0, "id DIV 100", "id", "if(id = 60, 1e150, 0.1)")
    )
    view_store.apply(
        make_messages(range(40, 101), 1, "if(id < 80, 0, NULL)", "-id", "0.1")
    )
    stat_exprs = (
        "n_slots",
        "unix_seconds(last_slot_ts)",
        "battery_mean_scenario_mean",
        "battery_mean_scenario_std",
    )
    assert view_store.read().selectExpr(*stat_exprs).collect() == [
        (80, 39, pytest.approx(0.1, rel=1e-15), 0)
    ]
    with pytest.raises(ValueError, match="was not kept from"):
        slot_views.SERIES_FEATURES.store(spark, str(tmp_path)).apply(
            make_messages(range(1), 2, "0", "0", "0")
        )


def test_streaming_forecast_beats_constant_baseline_on_sample_feed(spark, data_dir):
    daily = to_pandas(feed.stream_forecast_monitor(spark, data_dir))
    assert (daily.mae * daily.n_labelled).sum() < 0.7 * (
        daily.baseline_mae * daily.n_labelled
    ).sum()


def test_compaction_is_per_key_range_and_deletes_only_current_run_folders(
    spark, tmp_path, monkeypatch
):
    def make_changes(*keys: int, removed: bool = False):
        rows = [(key, f"v{table.version + 1}", removed) for key in keys]
        return create_local_table(
            spark, rows, "key int, value string, _removed boolean"
        ).coalesce(1)

    def get_input_files(key: int) -> set[str]:
        return set(table.history_of(make_changes(key).select("key")).inputFiles())

    monkeypatch.setattr(upsert_table, "_FOLDERS_PER_RANGE", 2)
    table_args = (
        spark,
        str(tmp_path),
        ["key"],
        create_local_table(spark, [], "key int, value string").schema,
        "key",
    )
    table = UpsertTable(*table_args)
    with settings_changed(spark, {RANGE_BYTES_SETTING: "3000"}):
        table.commit(make_changes(*range(-1000, 1000)), 0)
    untouched_files = get_input_files(999)
    previous_run_files = set(tmp_path.rglob("*.parquet"))

    table = UpsertTable(*table_args)
    for version in range(1, 6):
        table.commit(
            make_changes(-1000, -999, removed=True).union(make_changes(-999)), version
        )
    assert get_input_files(999) == untouched_files and len(get_input_files(-999)) == 1
    assert previous_run_files <= set(tmp_path.rglob("*.parquet"))
    assert {folder.name[0] for folder in tmp_path.iterdir() if folder.is_dir()} == {
        "0",
        "4",
        "5",
    }
    assert table.read().orderBy("key").head(2) == [(-999, "v5"), (-998, "v0")]

    # Simulate a truncated manifest left by an interrupted writer.
    (tmp_path / ".manifest-1.json.crc").unlink()
    (tmp_path / "manifest-1.json").write_text('{"version": 5, "tu')
    assert (table.version, table.read().orderBy("key").first()) == (4, (-999, "v4"))
