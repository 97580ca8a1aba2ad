"""Incremental aggregates that support retraction, at a cost independent of the other rows in a group.

Each aggregate keeps a small state per group. ``merge`` takes changed rows (``SIGN`` is 1 for an insert and -1 for a
retraction) and the current state of their groups, and returns the updated state. Changes are pre-aggregated before
the shuffle, so groups can be arbitrarily large.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    expr,
    row_number,
    sort_array,
    struct,
    when,
)

from slotcast.functions.sql import quote

SIGN = "_sign"

_HALF_BITS = 31
# Terms summed over the high and low halves of the significands.
_TERMS = {
    "high": "high",
    "low": "low",
    "high_high": "high * high",
    "high_low": "high * low",
    "low_low": "low * low",
}


@dataclass(frozen=True)
class RetractableMoments:
    """Retractable count, sum, mean and, if ``spread`` is set, standard deviation of named SQL ``values``.

    Non-finite values are ignored.

    Floating-point subtraction does not exactly undo addition, so a retracted outlier would leave a permanent rounding
    error. Each value is therefore decomposed into an integer significand times a power of two, and significands with
    the same exponent are summed as exact decimals. The state then depends only on the current rows, regardless of
    the history or order of inserts and retractions.
    """

    values: Mapping[str, str]
    spread: bool = False

    def merge(
        self,
        changes_df: DataFrame,
        group_cols: Sequence[str],
        state_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the updated ``moments`` of each changed group, or an empty array for a group with no values."""
        keys = list(map(quote, group_cols))
        terms = list(_TERMS)[: None if self.spread else 2]
        values_sql = ", ".join(f"double({value})" for value in self.values.values())
        # The exponent gives a significand of 55 to 62 bits. It is applied in two halves to avoid overflow.
        terms_df = (
            changes_df.selectExpr(
                *keys, SIGN, f"posexplode(array({values_sql})) AS (position, value)"
            )
            .withColumn(
                "value", expr("if(abs(value) < double('Infinity'), value, NULL)")
            )
            .selectExpr(
                "*", "int(coalesce(floor((log2(abs(value)) - 54) / 8) * 8, 0)) AS power"
            )
            .selectExpr(
                "*", "bigint(value * pow(2, -power / 2) * pow(2, -power / 2)) AS whole"
            )
            .selectExpr(
                "*",
                f"shiftright(whole, {_HALF_BITS}) AS high",
                f"whole & {2**_HALF_BITS - 1} AS low",
            )
            .selectExpr(
                *(*keys, "position", "power", f"bigint(nvl2(value, {SIGN}, 0)) AS n"),
                *(
                    f"CAST({SIGN} * {_TERMS[term]} AS decimal(38, 0)) AS {term}"
                    for term in terms
                ),
            )
        )
        if state_df is not None:
            terms_df = terms_df.union(state_df.selectExpr(*keys, "inline(moments)"))
        sums_df = terms_df.groupBy(*keys, "position", "power").agg(
            *(F.sum(name).alias(name) for name in ("n", *terms))
        )
        moment_struct = when(col("n") != 0, struct("position", "power", "n", *terms))
        return sums_df.groupBy(*keys).agg(
            sort_array(collect_list(moment_struct)).alias("moments")
        )

    def count(self, name: str) -> str:
        """Return SQL for the count. Like the expressions below, it reads the ``moments`` column."""
        return self._sum_of(name, "part.n", "0L")

    def total(self, name: str) -> str:
        return f"if({self.count(name)} > 0, {self._sum_of(name, _PART_TOTAL)}, NULL)"

    def mean(self, name: str) -> str:
        return f"({self.total(name)} / nullif({self.count(name)}, 0))"

    def deviation(self, name: str) -> str:
        """Return SQL for the sample standard deviation: null for fewer than two values, exactly 0 if all are equal."""
        weights = {
            ("high", "high"): 4**_HALF_BITS,
            ("high", "low"): 2 * 2**_HALF_BITS,
            ("low", "low"): 1,
        }
        within_ss = " + ".join(
            f"{weight}D * {_co_moment_expr(*halves)}"
            for halves, weight in weights.items()
        )
        between_ss = f"part.n * pow({_PART_TOTAL} / part.n - {self.mean(name)}, 2)"
        total_ss = self._sum_of(
            name,
            f"{_rescale_expr(_rescale_expr(f'greatest({within_ss}, 0)'))} + {between_ss}",
        )
        return f"if({self.count(name)} > 1, sqrt({total_ss} / ({self.count(name)} - 1)), NULL)"

    def _sum_of(self, name: str, term: str, zero: str = "0D") -> str:
        position = list(self.values).index(name)
        return f"aggregate(moments, {zero}, (total, part) -> if(part.position = {position}, total + {term}, total))"


@dataclass(frozen=True)
class RetractableMax:
    """Retractable maximum of ``column``, backed by a buffer of up to ``reserve`` of the largest distinct values.

    ``leaders`` holds a group's row count for each value above its ``floor``. If all buffered values are retracted
    while lower ones remain, the group is ``EXHAUSTED`` and must be recomputed from its source rows.
    """

    column: str
    reserve: int = 16

    VALUE = "get(leaders, 0).value"
    EXHAUSTED = "size(leaders) = 0 AND floor IS NOT NULL"

    def merge(
        self,
        changes_df: DataFrame,
        group_cols: Sequence[str],
        state_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return the updated ``leaders`` and ``floor`` of each changed group, omitting groups that have neither."""
        keys = list(map(quote, group_cols))
        value_col = quote(self.column)
        entries_df = changes_df.selectExpr(
            *keys, f"{value_col} AS value", f"bigint({SIGN}) AS n", "false AS is_floor"
        )
        if state_df is not None:
            entries_df = entries_df.union(
                state_df.selectExpr(*keys, "inline(leaders)", "false")
            )
            entries_df = entries_df.union(
                state_df.selectExpr(*keys, "floor", "1L", "true")
            )
        counts_df = (
            entries_df.dropna(subset="value")
            .groupBy(*keys, "value", "is_floor")
            .agg(F.sum("n").alias("n"))
        )
        # Spark applies the per-group rank limit before the shuffle.
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc("value"), desc("is_floor"))
        )
        top_df = (
            counts_df.where("n != 0")
            .withColumn("place", rank)
            .where(f"place <= {self.reserve + 1}")
        )
        floor_expr = f"max(if(is_floor OR place > {self.reserve}, value, NULL))"
        sorted_counts_expr = "sort_array(collect_list(struct(value, n)), false)"
        leaders_expr = f"filter({sorted_counts_expr}, leader -> (leader.value <= {floor_expr}) IS NOT TRUE)"
        return top_df.groupBy(*keys).agg(
            expr(leaders_expr).alias("leaders"), expr(floor_expr).alias("floor")
        )


def _rescale_expr(unscaled_expr: str) -> str:
    return f"({unscaled_expr}) * pow(2, part.power / 2) * pow(2, part.power / 2)"


_PART_TOTAL = _rescale_expr(f"double(part.high * {2**_HALF_BITS} + part.low)")


def _co_moment_expr(first_half: str, second_half: str) -> str:
    """Return SQL for the co-moment of two significand halves, using integers to avoid catastrophic cancellation."""
    u = f"part.{first_half}"
    v = f"part.{second_half}"
    n = "part.n"
    exact_term = f"part.{first_half}_{second_half} - ({u} DIV {n}) * {v} - ({v} DIV {n}) * ({u} % {n})"
    return f"(double({exact_term}) - double({u} % {n}) * double({v} % {n}) / {n})"
