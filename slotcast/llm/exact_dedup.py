"""Exact deduplication by sorting the corpus on content and comparing the full text of adjacent rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
)

from slotcast.llm.rows import (
    blocks,
    row_key,
    small_batches,
    filter_kept_rows,
    text_or_empty,
)
from slotcast.storage import checkpoint

# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_SPLITTER_BYTES = 48


def find_copies(docs: DataFrame) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to a single space.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest ID), ``group_size``, ``kept``,
    ``digest`` (SHA-256 of the normalised UTF-8 bytes) and the row's ``key``. Null and empty texts form one group.
    Exactly one row per group is kept, even among fully duplicated rows; a null ID is kept only if the group has no
    non-null ID. Other columns are ignored.

    Rows are range partitioned on a prefix of the normalised bytes, with the digest and ID as tie-breakers. This keeps
    the sampled range boundaries small and spreads a very large duplicate group over several partitions. Each partition
    is sorted externally, and equality is decided only by comparing adjacent texts in full. The first and last runs of
    the partitions are then compared the same way to merge groups that span a partition boundary.
    """
    content = regexp_replace(text_or_empty(), _IRREGULAR_WHITESPACE_PATTERN, " ").cast(
        "binary"
    )
    normalised_df = docs.select(row_key().alias("key"), content.alias("content"))
    keyed_df = normalised_df.withColumns(
        {
            "lead": substring("content", 1, _SPLITTER_BYTES),
            "digest": unhex(sha2("content", 256)),
        }
    )
    sorted_df = keyed_df.repartitionByRange(
        "lead", "digest", "key"
    ).sortWithinPartitions("lead", "digest", "content", "key")
    key_type = keyed_df.schema["key"].dataType.simpleString()
    compared_df = sorted_df.select(
        "key", "digest", "content", monotonically_increasing_id().alias("place")
    ).mapInArrow(
        _find_duplicate_runs,
        f"key {key_type}, digest binary, place long, run long, first {key_type}, size long, edge binary",
    )
    with small_batches(docs.sparkSession):
        runs_df = checkpoint(compared_df)

    boundary_window = Window.partitionBy("edge")
    merged_runs_df = runs_df.where("edge IS NOT NULL").select(
        "run",
        F.min(struct("first", "run")).over(boundary_window).alias("whole"),
        F.sum("size").over(boundary_window).alias("whole_size"),
    )
    # Safe to broadcast: there are at most two rows per partition.
    return runs_df.join(broadcast(merged_runs_df), "run", "left").select(
        col("key.id").alias("doc_id"),
        coalesce("whole.first", "first")["id"].alias("keep_id"),
        coalesce("whole_size", "size").alias("group_size"),
        (col("place") == coalesce("whole.run", "run")).alias("kept"),
        "digest",
        "key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_copies`` marks as kept, with all columns unchanged."""
    return filter_kept_rows(docs, find_copies(docs), row_key())


def _find_duplicate_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Label each row of a sorted partition with its run of equal texts. The first and last runs store text in ``edge``.

    A run's keys are buffered until it ends. Its texts are not: only the most recent one is retained.
    """
    buffered: list[pa.RecordBatch] = []
    last_text = first_text = None
    for batch in blocks(batches, "content"):
        texts = batch["content"]
        if last_text is None:
            first_text = texts[0].as_py()
        differs_from_prev = pc.not_equal(texts[1:], texts[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.concatenate(
            [[texts[0].as_py() != last_text], differs_from_prev]
        )
        last_text = texts[-1].as_py()
        # ``take`` copies the rows, so the buffer they share with the texts can be freed.
        rows = (
            batch.drop_columns("content")
            .append_column("opens", pa.array(is_run_start))
            .take(np.arange(len(is_run_start)))
        )
        if is_run_start.any():
            last_run_start = int(np.flatnonzero(is_run_start)[-1])
            if buffered or last_run_start:
                yield _build_run_batch(
                    [*buffered, rows.slice(0, last_run_start)], first_text, None
                )
                first_text = None
            buffered, rows = [], rows.slice(last_run_start)
        buffered.append(rows)
    if buffered:
        yield _build_run_batch(buffered, first_text, last_text)


def _build_run_batch(
    batches: list[pa.RecordBatch], first_text: bytes | None, last_text: bytes | None
) -> pa.RecordBatch:
    rows = pa.concat_batches(batches)
    starts = np.flatnonzero(rows["opens"].to_numpy(zero_copy_only=False))
    sizes = np.diff(starts, append=len(rows))
    first_row_indices = np.repeat(starts, sizes)
    boundary_texts = [first_text] + [None] * (len(rows) - 1)
    if last_text is not None:
        boundary_texts[starts[-1]] = last_text
    return pa.record_batch(
        {
            "key": rows["key"],
            "digest": rows["digest"],
            "place": rows["place"],
            "run": rows["place"].take(first_row_indices),
            "first": rows["key"].take(first_row_indices),
            "size": np.repeat(sizes, sizes),
            "edge": pa.array(boundary_texts, rows["digest"].type),
        }
    )
