"""Helpers for building Spark SQL expression strings.

Wide projections are built from strings because each ``Column`` operator makes several calls into the
JVM, which adds up to seconds over a few hundred features.
"""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DoubleType, FloatType, NumericType

# Characters that must be escaped in a SQL string literal. A dollar sign could trigger variable substitution.
_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def quote(name: str) -> str:
    """Quote a column name with backticks, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    return ", ".join(map(quote, names))


def unique_column_name(existing_names: Iterable[str], candidate: str) -> str:
    """Append underscores to ``candidate`` until it collides with none of ``existing_names``, ignoring case."""
    lowercase_names = {name.lower() for name in existing_names}
    while candidate.lower() in lowercase_names:
        candidate += "_"
    return candidate


def number(value: float | None) -> str:
    """Format a value as a SQL double literal without losing precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def number_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(number, values))})"


def string_array(values: Iterable[str]) -> str:
    return (
        "CAST(array("
        + ", ".join(f"'{value.translate(_ESCAPES)}'" for value in values)
        + ") AS array<string>)"
    )


def double_array(names: Iterable[str]) -> str:
    """Return an expression that combines numeric or boolean columns into an array of doubles."""
    return (
        "CAST(array("
        + ", ".join(f"double({quote(name)})" for name in names)
        + ") AS array<double>)"
    )


def clip_lower(value: str, lower_bound: float) -> str:
    """Clip a value to a lower bound. Unlike ``greatest``, this preserves nulls."""
    return f"if({value} < {number(lower_bound)}, {number(lower_bound)}, {value})"


def clip_upper(value: str, upper_bound: float) -> str:
    """Clip a value to an upper bound. Unlike ``least``, this preserves nulls."""
    return f"if({value} > {number(upper_bound)}, {number(upper_bound)}, {value})"


def sample_stddev(value: str) -> str:
    """Return a sample standard deviation aggregate that is exactly 0 for equal values, regardless of partitioning."""
    return f"if(count({value}) > 1 AND min({value}) = max({value}), 0D, stddev_samp({value}))"


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    select_exprs = {name: quote(name) for name in df.columns}
    select_exprs.update(
        {name: f"{sql} AS {quote(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*select_exprs.values()) if expressions else df


def nan_to_null(df: DataFrame, subset: Collection[str] | None = None) -> DataFrame:
    """Replace NaN with null in all floating-point columns, or only those in ``subset``, so that aggregates skip it."""
    float_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    ]
    return with_columns(
        df,
        {
            col: f"nanvl({quote(col)}, NULL)"
            for col in float_cols
            if subset is None or col in subset
        },
    )


def get_numeric_columns(df: DataFrame, excluding: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric and boolean columns."""
    excluded = set(excluding)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | BooleanType)
        and field.name not in excluded
    ]
