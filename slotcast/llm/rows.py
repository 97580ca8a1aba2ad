"""Column expressions, row key helpers and Arrow batching utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    lit,
    min_by,
    regexp_extract_all,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
    xxhash64,
)

from slotcast.functions.sql import quote, unique_column_name
from slotcast.operators.lookup import prepare_join_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in array functions."""
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def seeded_id_hashes(seed: int, count: int) -> list[Column]:
    """Return the first ``count`` (at most 8) unsigned 32-bit words of the SHA-256 of ``SEED:ID``.

    A null id is treated as an empty string.
    """
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))), 256
    )
    return [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(count)
    ]


def row_key(id_col: str = "doc_id", *content_cols: str) -> Column:
    """Build a row key that tolerates null or non-unique ids. Keys sort by id, nulls last; duplicate rows share a key."""
    content_hash = xxhash64(*map(text_or_empty, content_cols or ["text"]))
    return struct(
        col(id_col).isNull().alias("unnamed"),
        col(id_col).alias("id"),
        content_hash.alias("content"),
    )


def filter_kept_rows(df: DataFrame, keep_flags: DataFrame, key: Column) -> DataFrame:
    """Filter ``df`` by ``keep_flags``, which has one (key, kept) record per row. Duplicate rows are reduced to one.

    Only rejected or duplicated keys are joined, so the wide rows are not shuffled as long as there are few such keys.
    """
    key_col = unique_column_name(df.columns, "_key")
    kept_col = unique_column_name(df.columns, "_kept")
    by_key = keep_flags.groupBy("key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    affected_keys = by_key.where("n_rows > 1 OR NOT kept").select(
        col("key").alias(key_col), col("kept").alias(kept_col)
    )
    flagged = df.withColumn(key_col, key).join(
        prepare_join_table(affected_keys), key_col, "left"
    )
    row = struct(*map(quote, df.columns))
    deduplicated = (
        flagged.where(kept_col)
        .groupBy(key_col)
        .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
    )
    return (
        flagged.where(col(kept_col).isNull())
        .drop(key_col, kept_col)
        .union(deduplicated.select("row.*"))
    )


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches to about one block for actions run in this context, unless a limit is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(BLOCK_BYTES * 15 // 16))
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_BYTES_CONFIG_KEY)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split Arrow batches at row boundaries into blocks of about ``block_bytes`` of ``column``, which must have no nulls.

    Python workers are reused across tasks, so first release any unused memory left in Arrow's pool by earlier tasks.
    """
    pa.default_memory_pool().release_unused()
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy()
        _, starts, counts = np.unique(
            np.cumsum(lengths) // block_bytes, return_index=True, return_counts=True
        )
        for start, count in zip(starts.tolist(), counts.tolist()):
            yield batch.slice(start, count)


def as_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of an array of non-null texts, along with the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def apply_text_udf(func: Callable[[pa.Array], pa.Array], result_type: str) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of the UTF-8 encoded ``text`` column. Other columns stay in the JVM."""

    @arrow_udf(result_type)
    def apply_blockwise(texts: pa.Array) -> pa.Array:
        text_blocks = blocks([pa.record_batch({"content": texts})], "content")
        return pa.concat_arrays([func(block["content"]) for block in text_blocks])

    return apply_blockwise(text_or_empty().cast("binary"))
