"""Checkpoints, intermediate tables and small JSON documents in storage shared by all executors."""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from slotcast.functions.sql import quote

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Parquet v2 pages encode integers, such as flags, in a few bits each without dictionary encoding.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="slotcast-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory, so they survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.select("*").checkpoint()


def checkpoint_with_metric(
    rows: DataFrame, metric_sql: str = "count(*)"
) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and compute an aggregate metric in the same job."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, expr(f"{metric_sql} AS measure"))
    )
    return checkpointed_df, observation.get.get("measure") or 0


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/slotcast/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory for a job's intermediate tables and delete it on exit."""
    scratch_dir = new_temp_path(spark, "scratch")
    fs, hadoop_path = _get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield scratch_dir
    finally:
        fs.delete(hadoop_path, True)


class OwnedFolders:
    """Tracks the directories written by a running job, which are the only ones it may delete."""

    def __init__(self) -> None:
        self._paths: set[str] = set()

    def add(self, paths: Iterable[str]) -> None:
        self._paths.update(paths)

    def remove_all_but(self, spark: SparkSession, live_paths: Sequence[str]) -> None:
        """Delete all tracked directories except ``live_paths`` and their direct parents."""
        for path in self._paths - {
            *live_paths,
            *(path.rpartition("/")[0] for path in live_paths),
        }:
            fs, hadoop_path = _get_filesystem_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._paths.remove(path)


def write_table(
    rows: DataFrame,
    path: str,
    dictionaries: bool = True,
    parts: Sequence[str] = (),
    compact: bool = False,
    effort: int = 1,
) -> DataFrame:
    """Overwrite a Parquet table, partitioned by ``parts``, and return a DataFrame that reads it back.

    ``dictionaries`` controls dictionary encoding, which rarely helps computed doubles; wide tables write 40% faster
    without it. ``compact`` enables Zstandard compression at level ``effort``. Packed rows, whose repeated values
    are further apart than in a column, are about 14% smaller at level 3.
    """
    writer = rows.write.option("parquet.enable.dictionary", dictionaries).options(
        **_PARQUET_WRITE_OPTIONS if compact else {}
    )
    writer.option("parquet.compression.codec.zstd.level", effort).parquet(
        path, "overwrite", list(parts) or None
    )
    table_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return table_df.select(*map(quote, rows.columns)) if parts else table_df


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI. Paths without a scheme resolve to the default file system, local or not."""
    if ":/" in path:
        return path
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_folder_sizes(spark: SparkSession, parent_dir: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subdirectory of ``parent_dir``, keyed by name."""
    fs, hadoop_path = _get_filesystem_and_path(spark, parent_dir)
    subdirs = [
        status.getPath()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    ]
    return {
        subdir.getName(): fs.getContentSummary(subdir).getLength() for subdir in subdirs
    }


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document on a single line. The trailing newline marks the write as complete."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{json.dumps(document)}\n".encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON document, or return None if it is missing or only partially written."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return json.loads(content) if content.endswith(b"\n") else None


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
