"""Lookup joins that broadcast small tables to avoid a shuffle, and handle key skew for larger ones."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from slotcast.functions.sql import quote, unique_column_name
from slotcast.session import parallelism
from slotcast.storage import checkpoint_with_metric

BROADCAST_LIMIT_SETTING = "spark.slotcast.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 32 * 2**20

_STREAM_SALTS = 64
# Any key outside the 4096 most frequent accounts for less than 1 / 4096 of the rows.
_MAX_HOT_KEYS = 4096
_ROWS_PER_SALT = 128


def prepare_join_table(df: DataFrame) -> DataFrame:
    """Checkpoint a table and add a broadcast hint if its measured size is within the broadcast limit.

    A larger table uses a shuffle join. Because it is materialised, it reaches the join as a plain shuffle
    input, which lets adaptive query execution split skewed partitions.
    """
    checkpointed_df, is_small = _checkpoint_and_check_size(df)
    return broadcast(checkpointed_df) if is_small else checkpointed_df


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Left-join a lookup table that has at most one row per join key. Unmatched rows get nulls.

    A small table is broadcast. A larger one uses a shuffle join with hot keys salted.
    """
    keys = [on] if isinstance(on, str) else list(on)
    checkpointed_df, is_small = _checkpoint_and_check_size(lookup_df)
    if is_small:
        return df.join(broadcast(checkpointed_df), keys, "left")
    if not df.isStreaming:
        return salted_join(df, checkpointed_df, keys, "left")
    # Key frequencies cannot be computed up front for a stream, so salt every key.
    salted_df = df.selectExpr("*", f"pmod(hash(*), {_STREAM_SALTS}) AS _salt")
    replicated_df = checkpointed_df.selectExpr(
        "*", f"explode(sequence(0, {_STREAM_SALTS - 1})) AS _salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts the hot keys in ``df`` and replicates their lookup rows for each salt.

    ``counts`` holds the keys and their ``count`` in ``df``. If omitted, it is computed in one pre-aggregated
    pass over the key columns. Only the ``_MAX_HOT_KEYS`` most frequent keys are broadcast.
    """
    counts = df.groupBy(*keys).count() if counts is None else counts
    n_salts_expr = f"int(least(ceil(count / {_ROWS_PER_SALT}), {4 * parallelism(df.sparkSession)})) AS _ways"
    top_keys_df = (
        counts.where(f"count > {_ROWS_PER_SALT}")
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys_df, n_hot_keys = checkpoint_with_metric(
        top_keys_df.selectExpr(*map(quote, keys), n_salts_expr)
    )
    if not n_hot_keys:
        return df.join(lookup_df, list(keys), how)

    salt_col = unique_column_name([*df.columns, *lookup_df.columns], "_salt")
    hot_keys_df = broadcast(
        hot_keys_df.select(struct(struct(*keys).alias("key"), "_ways").alias(salt_col))
    )
    n_salts = coalesce(col(salt_col)["_ways"], lit(1))
    df, lookup_df = (
        side.join(hot_keys_df, struct(*keys) == col(salt_col)["key"], "left")
        for side in (df, lookup_df)
    )
    hashable_cols = [quote(name) for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = df.withColumn(salt_col, pmod(F.hash(*hashable_cols), n_salts))
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def require_unique_key(lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the lookup table, or raise ``ValueError`` if duplicate non-null keys would cause join fan-out."""
    duplicates_df = lookup_df.dropna(subset=key).groupBy(key).count().where("count > 1")
    if examples := [row[key] for row in duplicates_df.orderBy(key).head(5)]:
        raise ValueError(
            f"a table that must have one row per {key} has several for {examples}"
        )
    return lookup_df


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data. Reading it triggers no Spark job. NaN becomes null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(column, dtype, from_pandas=True)
        for column, dtype in zip(columns, arrow_schema.types, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema))


def _checkpoint_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the checkpointed DataFrame and whether it is small enough to broadcast."""
    checkpointed_df, size_bytes = checkpoint_with_metric(
        df, f"sum({' + '.join(map(_field_size_expr, df.schema))})"
    )
    return checkpointed_df, size_bytes <= int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _field_size_expr(field: StructField) -> str:
    name = quote(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"coalesce(octet_length({name}), 0) + 16L"
    if isinstance(field.dataType, ArrayType):
        element_size = _field_size_expr(
            StructField("element", field.dataType.elementType)
        )
        return f"coalesce(aggregate({name}, 0L, (total, element) -> total + {element_size}), 0) + 16L"
    if isinstance(field.dataType, StructType | MapType):
        return f"coalesce(octet_length(to_json({name})), 0) + 16L"
    return "8L"
