"""The ``warc`` data source: read and write web archives, plain or gzipped, as DataFrames.

Predicates on header columns are pushed down to the reader, which evaluates them before reading a record's payload.
Paths are opened with ``pyarrow.fs``, so they may be local, ``hdfs://``, ``s3://`` or ``gs://``.
"""

import gzip
import io
import operator
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotcast.llm.rows import BLOCK_BYTES
from slotcast.llm.warc_records import (
    HEADER_COLUMNS,
    HTTP_COLUMNS,
    Record,
    read_records,
    serialise,
)
from slotcast.session import parallelism
from slotcast.storage import qualify_path

COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "long",
    "headers": "map<string, string>",
    "http_status": "int",
    "media_type": "string",
    "payload": "binary",
    "text": "string",
    "file": "string",
}
DEFAULT_FILE_BYTES = 128 * 2**20
_PUSHDOWN_COLUMNS = {*HEADER_COLUMNS, "content_length", *HTTP_COLUMNS}
_ROWS_PER_BATCH = 256
_FILTER_OPERATORS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str | None = None,
) -> DataFrame:
    """Read an archive, or all ``.warc`` and ``.warc.gz`` files under a directory, as one row per record.

    ``where`` may only reference ``columns``, and its header predicates are pushed down. Payloads are read only if
    ``payload`` or ``text`` is selected. Missing headers are null, a directory without archives yields an empty
    DataFrame, and a corrupt file raises an error that includes its path.
    """
    _register_data_source(spark)
    schema = ", ".join(f"`{name}` {COLUMNS[name]}" for name in columns)
    reader = (
        spark.read.format("warc")
        .schema(schema)
        .option("minPartitions", parallelism(spark))
    )
    df = reader.load(qualify_path(spark, path))
    df = df if where is None else df.where(where)
    # Spark reuses one reader per load, so filters pushed down by one query would leak into the next. This
    # non-deterministic filter acts as a pushdown barrier, so ``where`` is the only predicate the reader receives.
    return df.where(spark_partition_id() >= 0)


def write_warc(
    df: DataFrame,
    folder: str,
    compress: bool = True,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> None:
    """Append rows with any subset of ``COLUMNS`` to ``folder`` as archives, rolling files over at ``file_bytes``."""
    _register_data_source(df.sparkSession)
    writer = (
        df.write.format("warc")
        .options(compress=compress, fileBytes=file_bytes)
        .mode("append")
    )
    writer.save(qualify_path(df.sparkSession, folder))


class WarcDataSource(datasource.DataSource):
    """WARC data source. Prefer ``read_warc``: with a direct load, Spark 4.1 reuses pushed filters in later queries."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"`{name}` {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"], schema, int(self.options.get("minPartitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to a folder; write with mode 'append'"
            )
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"],
            compress,
            int(self.options.get("fileBytes", DEFAULT_FILE_BYTES)),
        )


@dataclass
class WarcFileGroup(datasource.InputPartition, datasource.WriterCommitMessage):
    paths: list[str]


class WarcReader(datasource.DataSourceReader):
    def __init__(self, path: str, schema: StructType, min_partitions: int = 1) -> None:
        self.path = _to_absolute_path(path)
        self.schema = schema
        self.min_partitions = min_partitions
        self.header_filters: list[datasource.Filter] = []
        self.http_filters: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            inner = (
                condition.child if isinstance(condition, datasource.Not) else condition
            )
            if len(inner.attribute) == 1 and inner.attribute[0] in _PUSHDOWN_COLUMNS:
                (
                    self.http_filters
                    if inner.attribute[0] in HTTP_COLUMNS
                    else self.header_filters
                ).append(condition)
            else:
                yield condition

    def partitions(self) -> list[WarcFileGroup]:
        """Assign each large file its own partition and bin-pack small files, since gzip is not splittable."""
        filesystem, root = fs.FileSystem.from_uri(self.path)
        files = [filesystem.get_file_info(root)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        target_bytes = min(
            DEFAULT_FILE_BYTES, sum(file.size for file in files) / self.min_partitions
        )
        groups, remaining_bytes = [], -1
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if file.size > remaining_bytes:
                groups.append(WarcFileGroup([]))
                remaining_bytes = target_bytes
            groups[-1].paths.append(file.path)
            remaining_bytes -= file.size
        return groups or [WarcFileGroup([])]

    def read(self, partition: WarcFileGroup) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        buffer, buffer_bytes = [], 0
        for record in chain.from_iterable(map(self._records, partition.paths)):
            buffer.append(record)
            buffer_bytes += len(record.get("payload", b"")) + 1024
            if buffer_bytes >= BLOCK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    def _records(self, path: str) -> Iterator[Record]:
        filesystem, _ = fs.FileSystem.from_uri(self.path)
        predicates = (
            partial(_matches_filters, filters)
            for filters in (self.header_filters, self.http_filters)
        )
        source = (
            filesystem.open_input_stream(path, "gzip")
            if path.endswith(".gz")
            else filesystem.open_input_file(path)
        )
        with io.BufferedReader(source, 2**16) as stream:
            try:
                for record in read_records(stream, *predicates, set(self.schema.names)):
                    yield record | {"file": path}
            except (ValueError, OSError) as error:
                raise ValueError(f"cannot read {path}: {error}") from error


class WarcWriter(datasource.DataSourceArrowWriter):
    """Writes temporary ``.open`` files that readers ignore, and renames those of successful tasks on commit."""

    def __init__(self, path: str, compress: bool, file_bytes: int) -> None:
        self.path = _to_absolute_path(path)
        self.compress = compress
        self.file_bytes = file_bytes

    def write(self, batches: Iterator[pa.RecordBatch]) -> WarcFileGroup:
        filesystem, root = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(root)
        members, temp_paths = self._members(batches), []
        for first_member in members:
            temp_paths.append(
                f"{root}/part-{uuid.uuid4().hex}.warc{'.gz' * self.compress}.open"
            )
            with filesystem.open_output_stream(
                temp_paths[-1], compression=None, buffer_size=2**20
            ) as file:
                bytes_written = file.write(first_member)
                while bytes_written < self.file_bytes and (
                    member := next(members, None)
                ):
                    bytes_written += file.write(member)
        return WarcFileGroup(temp_paths)

    def commit(self, messages: list[WarcFileGroup | None]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self.path)
        filesystem.create_dir(root)
        for path in (path for message in messages if message for path in message.paths):
            filesystem.move(path, path.removesuffix(".open"))

    def abort(self, messages: list[WarcFileGroup | None]) -> None:
        """Delete the temporary files written by the successful tasks of a failed job."""
        filesystem, _ = fs.FileSystem.from_uri(self.path)
        for path in (path for message in messages if message for path in message.paths):
            filesystem.delete_file(path)

    def _members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                for record in map(
                    serialise, batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                ):
                    yield (
                        gzip.compress(record, compresslevel=1, mtime=0)
                        if self.compress
                        else record
                    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def _to_absolute_path(path: str) -> str:
    return path if ":/" in path else os.path.abspath(path)


def _matches_filters(filters: Sequence[datasource.Filter], record: Record) -> bool:
    return all(_evaluate_filter(condition, record) for condition in filters)


def _evaluate_filter(condition: datasource.Filter, record: Record) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where a comparison with null returns None."""
    if isinstance(condition, datasource.Not):
        child_result = _evaluate_filter(condition.child, record)
        return None if child_result is None else not child_result
    value = record.get(condition.attribute[0])
    if isinstance(condition, datasource.IsNull | datasource.IsNotNull):
        return (value is None) == isinstance(condition, datasource.IsNull)
    if isinstance(condition, datasource.EqualNullSafe):
        return value == condition.value
    return (
        None
        if value is None
        else _FILTER_OPERATORS[type(condition)](value, condition.value)
    )
