"""Two-step-ahead forecasts for many time series, using an AR(2) model on first differences fitted per group."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, when

from slotcast.functions.sql import quote, string_array
from slotcast.operators.lookup import lookup_join
from slotcast.operators.panel import Panel
from slotcast.storage import checkpoint

# Number of preceding rows the panel must provide.
LOOKBACK_ROWS = 3

# Terms of the normal equations. d is the current row's first difference, p the previous row's, and y the next row's.
_SUM_TERMS = {
    "n": "1L",
    "dd": "d * d",
    "dp": "d * p",
    "pp": "p * p",
    "dy": "d * y",
    "py": "p * y",
}
# Above this squared cosine similarity, d and p are too collinear to estimate separate coefficients.
_MAX_COLLINEARITY = 0.999


@dataclass(frozen=True)
class Autoregression:
    """Predicts the next difference as ``coef_1`` times the latest difference plus ``coef_2`` times the previous one.

    ``by_group`` and ``pooled`` hold the valid least-squares fits for each ``feature``, per group and over all rows.
    """

    group: str
    columns: Sequence[str]
    by_group: DataFrame
    pooled: DataFrame

    @classmethod
    def fit(
        cls, panel: Panel, group_col: str, columns: Sequence[str], min_rows: int = 30
    ) -> Autoregression:
        """Fit on rows where all three differences are non-null. Missing values are neither imputed nor skipped over.

        Each fit needs only six sums, which are partially aggregated before the shuffle, so skewed groups are safe.
        """
        # A panel only supports lags, so each row supplies the target for the previous row's equation.
        terms = (
            "struct({} AS y, {} AS d, {} AS p)".format(
                *_lagged_diff_exprs(panel, column, 3)
            )
            for column in columns
        )
        df = panel.with_columns(
            {
                "_group": panel.lag(quote(group_col)),
                "_terms": f"array({', '.join(terms)})",
            }
        ).rows
        equations_df = _explode_by_feature(df, columns, ["_group"]).dropna(
            subset=["y", "d", "p"]
        )
        agg_exprs = (
            expr(f"sum({term}) AS {name}") for name, term in _SUM_TERMS.items()
        )
        group_sums_df = checkpoint(
            equations_df.groupBy("_group", "feature").agg(*agg_exprs)
        )
        pooled_sums_df = group_sums_df.groupBy("feature").agg(
            *(F.sum(name).alias(name) for name in _SUM_TERMS)
        )
        return cls(
            group_col,
            columns,
            _solve_normal_equations(group_sums_df, "_own", min_rows),
            _solve_normal_equations(pooled_sums_df, "_pooled", min_rows),
        )

    def forecast(
        self, panel: Panel, keep_cols: Sequence[str], scope: str = "group"
    ) -> DataFrame:
        """Return one row per input row and ``feature``, with its fit and the forecasts ``next_1`` and ``next_2``.

        ``fit_scope`` is ``scope`` if the row's group has a fit, falling back to "pooled" and then to "none", which
        uses zero coefficients. Null differences are treated as 0, and a null value yields null forecasts.
        """

        def build_state_expr(column: str) -> str:
            x, (d, p) = f"double({quote(column)})", _lagged_diff_exprs(panel, column, 2)
            return f"struct({x} AS x, coalesce({d}, 0) AS d, coalesce({p}, 0) AS p)"

        states_expr = f"array({', '.join(map(build_state_expr, self.columns))})"
        keep_expr = f"struct({', '.join(map(quote, keep_cols))})"
        df = panel.with_columns(
            {"_kept": keep_expr, "_group": quote(self.group), "_terms": states_expr}
        ).rows
        long_df = _explode_by_feature(df, self.columns, ["_kept", "_group"])
        joined_df = lookup_join(
            lookup_join(long_df, self.by_group, ["_group", "feature"]),
            self.pooled,
            "feature",
        )
        fit_scope = (
            when(isnotnull("_own"), scope)
            .when(isnotnull("_pooled"), "pooled")
            .otherwise("none")
        )
        fit = expr(
            "coalesce(_own, _pooled, struct(0L AS n_fitted, 0D AS coef_1, 0D AS coef_2))"
        )
        next_diff = "(fit.coef_1 * d + fit.coef_2 * p)"
        forecast_exprs = (
            f"x + {next_diff} AS next_1",
            f"x + {next_diff} + fit.coef_1 * {next_diff} + fit.coef_2 * d AS next_2",
        )
        fitted_df = joined_df.withColumns({"fit_scope": fit_scope, "fit": fit})
        return fitted_df.selectExpr(
            "_kept.*", "feature", "fit_scope", "fit.*", *forecast_exprs
        )


def _lagged_diff_exprs(panel: Panel, column: str, n_diffs: int) -> list[str]:
    """Return SQL expressions for the first differences of ``column`` at lags 0 to ``n_diffs - 1``."""
    values = [
        f"double({quote(column)})",
        *(panel.lag(f"double({quote(column)})", lag + 1) for lag in range(n_diffs)),
    ]
    return [f"{later} - {earlier}" for later, earlier in pairwise(values)]


def _explode_by_feature(
    df: DataFrame, columns: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    exploded_df = df.selectExpr(*keep_cols, "posexplode(_terms) AS (position, terms)")
    return exploded_df.selectExpr(
        *keep_cols, f"{string_array(columns)}[position] AS feature", "terms.*"
    )


def _solve_normal_equations(
    sums_df: DataFrame, output_col: str, min_rows: int
) -> DataFrame:
    """Solve the normal equations by Cramer's rule, dropping fits that have too few rows or are ill-conditioned."""
    solvable_df = sums_df.where(
        f"n >= {min_rows} AND dp * dp < {_MAX_COLLINEARITY}D * dd * pp"
    )
    coef_1, coef_2 = (
        f"try_divide({numerator}, dd * pp - dp * dp)"
        for numerator in ("dy * pp - py * dp", "py * dd - dy * dp")
    )
    fit = expr(f"struct(n AS n_fitted, {coef_1} AS coef_1, {coef_2} AS coef_2)")
    return solvable_df.withColumn(output_col, fit).drop(*_SUM_TERMS)
