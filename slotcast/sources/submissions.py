"""Write and validate submission files: CSV with one forecast per slot and the header ``ID,<target>``."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from slotcast.schema import ID, TARGET


def add_timestamp_suffix(name: str) -> str:
    """Append the current UTC timestamp to a name so that earlier submissions are not overwritten."""
    return f"{name}_{datetime.now(timezone.utc):%Y%m%d_%H%M%S_%f}"


def write_submission(forecasts: DataFrame, forecast_col: str, path: str) -> DataFrame:
    """Write a forecast column as a directory of CSV part files, then read it back and return it."""
    submission = forecasts.select(ID, col(forecast_col).alias(TARGET))
    submission.toDF(ID.upper(), TARGET).write.csv(path, mode="overwrite", header=True)
    return forecasts.sparkSession.read.csv(path, submission.schema, header=True)


def verify_submission(submission: DataFrame, slots: DataFrame) -> None:
    """Raise ``ValueError`` unless each slot id appears exactly once with a non-null value, and no other id appears."""
    actual = submission.selectExpr(
        ID, "1 AS written", f"int({TARGET} IS NOT NULL) AS filled", "0 AS wanted"
    )
    expected = slots.selectExpr(ID, "0 AS written", "0 AS filled", "1 AS wanted")
    totals = (
        actual.union(expected)
        .groupBy(ID)
        .agg(*(F.sum(name).alias(name) for name in actual.columns[1:]))
    )
    if n_invalid := totals.where("written != 1 OR filled != 1 OR wanted != 1").count():
        raise ValueError(
            f"{n_invalid} ids of the submission are absent, unknown, repeated or without a value"
        )
