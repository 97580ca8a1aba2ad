"""Derive columns from user-defined ``Column`` expressions, skipping those whose inputs are not in the schema.

A ``Column`` does not expose its inputs, so missing ones are detected from Spark's unresolved-column errors. This works
for any expression (SQL string, lambda, window function or UDF) and does not trigger a Spark job.
"""

import logging
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from slotcast.functions.sql import nan_to_null, quote

log = logging.getLogger(__name__)

# PySpark logs every analysis error to these loggers, even if the exception is caught.
_ERROR_LOGGER_NAMES = ("DataFrameQueryContextLogger", "SQLQueryContextLogger")


class DerivationResult(NamedTuple):
    """``rows`` includes the derived columns; ``skipped`` maps each skipped formula's name to its missing inputs."""

    rows: DataFrame
    skipped: dict[str, list[str]]


def derive_columns(df: DataFrame, formulas: Mapping[str, Column]) -> DerivationResult:
    """Append each formula whose inputs are existing or derived columns, using one projection per dependency level.

    Formula order only determines output column order. NaN is converted to null in both input and derived columns.
    Formulas with circular dependencies are skipped. Name collisions and all other errors raise an exception.
    """
    lowercase_names = [name.lower() for name in (*df.columns, *formulas)]
    if collisions := [
        name for name in formulas if lowercase_names.count(name.lower()) > 1
    ]:
        raise ValueError(f"formulas need names of their own: {', '.join(collisions)}")
    derived_df, pending = nan_to_null(df), dict(formulas)
    while True:
        missing_inputs = {
            name: find_missing_inputs(derived_df, formula)
            for name, formula in pending.items()
        }
        resolved = {
            name: pending.pop(name)
            for name, missing in missing_inputs.items()
            if not missing
        }
        if not resolved:
            break
        derived_df = nan_to_null(derived_df.withColumns(resolved), resolved)
    skipped = dict(sorted(missing_inputs.items()))
    if skipped:
        log.warning("skipped formulas whose inputs are absent: %s", skipped)
    output_columns = [*df.columns, *(name for name in formulas if name not in skipped)]
    return DerivationResult(derived_df.select(*map(quote, output_columns)), skipped)


def find_missing_inputs(df: DataFrame, formula: Column) -> list[str]:
    """Return the sorted names of the columns that ``formula`` references but ``df`` does not have.

    Each missing column is added as a null placeholder so that analysis can continue to the next one.
    """
    missing: list[str] = []
    while True:
        try:
            with _suppress_error_logs():
                _ = (
                    df.withColumns(dict.fromkeys(missing, lit(None)))
                    .select(formula)
                    .schema
                )
            return sorted(missing)
        except AnalysisException as error:
            name = _parse_unresolved_column(error)
            if name is None and not missing:
                raise
            # A placeholder may have the wrong type, which masks any remaining missing inputs.
            if name is None or name in missing:
                return sorted(missing)
            missing.append(name)


def _parse_unresolved_column(error: AnalysisException) -> str | None:
    if not (error.getCondition() or "").startswith("UNRESOLVED_COLUMN"):
        return None
    return re.match("`((?:[^`]|``)*)`", error.getMessageParameters()["objectName"])[
        1
    ].replace("``", "`")


@contextmanager
def _suppress_error_logs() -> Iterator[None]:
    def drop_record(_: logging.LogRecord) -> bool:
        return False

    loggers = [PySparkLogger.getLogger(name) for name in _ERROR_LOGGER_NAMES]
    for logger in loggers:
        logger.addFilter(drop_record)
    try:
        yield
    finally:
        for logger in loggers:
            logger.removeFilter(drop_record)
