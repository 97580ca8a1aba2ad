"""Incrementally refresh a materialized view from a feed table, one UTC day of messages at a time."""

import logging

from pyspark.sql import DataFrame

from slotcast.storage import read_json, scratch_folder, write_json
from slotcast.streaming.stores import Grouping

log = logging.getLogger(__name__)

_DAY_SECONDS = 86_400


def refresh_by_day(feed: DataFrame, view: Grouping, folder: str) -> DataFrame:
    """Apply each day of ``feed`` that is new or has grown since the last run, and return the table.

    Daily counts only read ``sent_at``; full messages are read only for the date range of the pending days.
    A day is marked complete only after the table is updated, so an interrupted run resumes from that day.
    """
    spark = feed.sparkSession
    progress_path = f"{folder}/finished_days.json"
    store = view.store(spark, folder)
    processed_counts = read_json(spark, progress_path) or {}
    messages = feed.selectExpr(
        *store.slots.schema.names,
        f"floor(unix_seconds(sent_at) / {_DAY_SECONDS}) AS day",
    )
    daily_counts = dict(messages.groupBy("day").count().collect())
    pending_days = sorted(
        day
        for day, count in daily_counts.items()
        if processed_counts.get(str(day)) != count
    )
    if pending_days:
        start, end = (
            f"timestamp_seconds({day * _DAY_SECONDS})"
            for day in (pending_days[0], pending_days[-1] + 1)
        )
        pending_df = messages.where(f"sent_at >= {start} AND sent_at < {end}").where(
            messages.day.isin(pending_days)
        )
        with scratch_folder(spark) as staging_dir:
            # Partition the pending messages by day in one pass, so each increment scans only its own partition.
            pending_df.hint("rebalance", "day").write.partitionBy("day").parquet(
                f"{staging_dir}/feed"
            )
            for day in pending_days:
                store.apply(
                    spark.read.schema(store.slots.schema).parquet(
                        f"{staging_dir}/feed/day={day}"
                    )
                )
                processed_counts[str(day)] = daily_counts[day]
                write_json(spark, progress_path, processed_counts)
    log.info("applied %d of %d days", len(pending_days), len(daily_counts))
    return store.read()
