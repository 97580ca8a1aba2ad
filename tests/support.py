"""Test helpers for comparing results."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from slotcast.schema import TARGET


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    """Run a DuckDB statement over a folder of Parquet tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def read_pandas(folder: str | Path, table: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{table}.parquet")


def to_pandas(df: DataFrame, index: str | Sequence[str] | None = None) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf
        if index is None
        else pdf.set_index(index, verify_integrity=True).sort_index()
    )


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types and values match, ignoring row order. Null and NaN are distinct."""
    actual, expected = (
        _sorted(data if isinstance(data, pa.Table) else data.toArrow())
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    for name in actual.column_names:
        actual_col = actual[name].combine_chunks()
        expected_col = expected[name].combine_chunks()
        if pa.types.is_list(actual_col.type):
            actual_col = actual_col.flatten()
            expected_col = expected_col.flatten()
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(expected_col.type)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=tolerance, atol=tolerance, err_msg=name
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"


def _sorted(table: pa.Table) -> pa.Table:
    dtypes = dict(zip(table.column_names, table.schema.types))
    sort_keys = [
        name
        for name, dtype in dtypes.items()
        if not (pa.types.is_floating(dtype) or pa.types.is_list(dtype))
    ]
    return table.sort_by([(name, "ascending") for name in sort_keys])


def read_output_lines(folder: str | Path) -> list[str]:
    """Return the lines of all text part files in a folder, in file name order."""
    return [
        line
        for part in sorted(Path(folder).glob("part-*"))
        for line in part.read_text("utf-8").splitlines()
    ]


def read_submission(folder: Path) -> pd.Series:
    parts = filter(len, map(pd.read_csv, folder.glob("part-*")))
    return pd.concat(parts).set_index("ID", verify_integrity=True)[TARGET].sort_index()


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings_changed(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
