"""Impute the nulls left after within-series filling with training medians, and add missing-value flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.functions.sql import quote
from slotcast.operators.fill import NULL_MASK, get_original_null_mask
from slotcast.operators.matrix import Matrix
from slotcast.operators.quantiles import quantiles_and_summary
from slotcast.operators.summaries import Summaries, reduce_summaries

FLAG_SUFFIX = "_is_missing"


def count_nulls(filled: Matrix) -> np.ndarray:
    """Count each column's nulls before and after filling, given a ``fill_within_series`` result."""
    read, n_columns = filled.read, len(filled.names)

    def count_batch_nulls(batch: pa.RecordBatch) -> Summaries:
        null_masks = get_original_null_mask(batch, n_columns), np.isnan(read(batch))
        yield "gaps", np.stack(
            [mask.sum(axis=0, dtype=np.int64) for mask in null_masks]
        )

    totals = reduce_summaries(
        filled.frame.select(NULL_MASK, *filled.payload), count_batch_nulls, np.add
    )
    return totals.get("gaps", np.zeros((2, n_columns), np.int64))


@dataclass(frozen=True)
class Imputer:
    """A fitted median imputer: each column's training median, and the columns that get a missing-value flag."""

    medians: dict[str, float | None]
    flagged: Sequence[str]

    @classmethod
    def fit(
        cls, train: Matrix, add_flags: bool = True, rank_error: float = 0.0
    ) -> Imputer:
        """Fit on training data that has been filled by ``fill_within_series``."""
        n_columns = len(train.names)
        train_with_mask = replace(train, payload=(*train.payload, NULL_MASK))
        medians, had_nulls = quantiles_and_summary(
            train_with_mask,
            [0.5],
            rank_error,
            lambda _, batch: get_original_null_mask(batch, n_columns).any(axis=0),
            np.logical_or,
        )
        flagged = (
            list(compress(train.names, had_nulls))
            if add_flags and had_nulls is not None
            else []
        )
        column_medians = zip(train.names, medians[:, 0].tolist())
        return cls(
            {
                name: None if np.isnan(median) else median
                for name, median in column_medians
            },
            flagged,
        )

    @property
    def flags(self) -> list[str]:
        return [name + FLAG_SUFFIX for name in self.flagged]

    def complete(self, filled: Matrix) -> Matrix:
        """Impute the remaining nulls of a ``fill_within_series`` result with medians, and append the flags."""
        medians = np.array(list(self.medians.values()), dtype=float)
        read_values = filled.select(list(self.medians)).read
        n_columns = len(filled.names)
        flagged_indices = [filled.names.index(name) for name in self.flagged]

        def read_imputed(batch: pa.RecordBatch) -> np.ndarray:
            block = np.hstack(
                [
                    read_values(batch),
                    get_original_null_mask(batch, n_columns).take(
                        flagged_indices, axis=1
                    ),
                ]
            )
            values = block[:, : len(medians)]
            np.copyto(values, medians, where=np.isnan(values))
            return block

        return Matrix(
            filled.frame,
            (*self.medians, *self.flags),
            (*filled.payload, NULL_MASK),
            read_imputed,
        )


def add_missing_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Append a 0/1 missing-value flag for each of the given columns."""
    return df.selectExpr(
        "*",
        *(
            f"tinyint({quote(name)} IS NULL) AS {quote(name + FLAG_SUFFIX)}"
            for name in columns
        ),
    )
