"""Z-score standardisation using the mean and population standard deviation. Nulls are treated as 0."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotcast.functions.sql import double_array, number, number_array, quote


@dataclass(frozen=True)
class Scaler:
    columns: tuple[str, ...]
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        weight: str = "1",
        keep_constants: bool = False,
    ) -> Scaler:
        """Compute each column's mean and standard deviation, weighting rows by the SQL expression ``weight``.

        A constant column maps every value to 0 or, with ``keep_constants``, is centred but not scaled.
        """
        if not columns:
            return cls((), (), ())
        long_df = df.selectExpr(
            f"{weight} AS weight",
            f"posexplode({double_array(columns)}) AS (position, x)",
        )
        long_df = long_df.fillna(0, "x")
        mean_expr = expr("if(min(x) = max(x), min(x), sum(weight * x) / sum(weight))")
        stats = dict(long_df.groupBy("position").agg(mean_expr).collect())
        means = [stats.get(position, 0.0) for position in range(len(columns))]
        stddev_expr = expr(
            f"sqrt(sum(weight * pow(x - {number_array(means)}[position], 2)) / sum(weight))"
        )
        stats = dict(long_df.groupBy("position").agg(stddev_expr).collect())
        stddevs = [
            stats.get(position) or (1.0 if keep_constants else math.inf)
            for position in range(len(columns))
        ]
        return cls(tuple(columns), tuple(means), tuple(stddevs))

    @property
    def scores(self) -> dict[str, str]:
        """SQL expressions for the z-scores, keyed by column name."""
        return {
            name: f"(coalesce(double({quote(name)}), 0D) - {number(mean)}) / {number(stddev)}"
            for name, mean, stddev in zip(self.columns, self.means, self.deviations)
        }

    @property
    def point(self) -> str:
        """SQL expression for the array of all z-scores."""
        return f"array({', '.join(self.scores.values())})"

    @property
    def origin(self) -> np.ndarray:
        """The standardised vector of a row whose columns are all null or 0."""
        return -np.array(self.means) / np.array(self.deviations)
