"""Window computations that stay parallel when group sizes are heavily skewed.

A ``Panel`` treats a table as a collection of series. When all series are short, its methods are plain window
functions that share one shuffle and one sort. Long series are first split into segments: lag and rolling
features then read replicated lookback rows, and running aggregates are combined with carry-over values
from the series' other segments. The results are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import compress

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotcast.functions.sql import listed, quote, with_columns
from slotcast.operators.lookup import lookup_join
from slotcast.operators.segments import (
    IS_OWN_ROW,
    SEGMENT,
    target_segment_rows,
    split_long_series,
)
from slotcast.session import parallelism
from slotcast.storage import checkpoint_with_metric

EARLIER_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
ROWS_SO_FAR = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
ALL_ROWS = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Number of rows a task can sort in memory, assuming about 100 measure columns.
_ROWS_PER_TASK = 200_000


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, first or last of the non-null values in an unbounded window frame; null if there are none."""

    function: str
    value: str
    frame: str


def running_sum(value: str) -> RunningAggregate:
    return RunningAggregate("sum", value, ROWS_SO_FAR)


def preceding_sum(value: str) -> RunningAggregate:
    return RunningAggregate("sum", value, EARLIER_ROWS)


def series_sum(value: str) -> RunningAggregate:
    return RunningAggregate("sum", value, ALL_ROWS)


def running_last(value: str) -> RunningAggregate:
    return RunningAggregate("last", value, ROWS_SO_FAR)


def running_first(value: str) -> RunningAggregate:
    return RunningAggregate("first", value, ROWS_SO_FAR)


# SQL templates per function: the window function, the equivalent per-segment aggregate, and the
# expression that merges a segment's local result with the carry-over from other segments.
_SEGMENT_RULES = {
    "sum": (
        "sum({})",
        "sum({value})",
        "coalesce({local} + {carried}, {local}, {carried})",
    ),
    "first": (
        "first({}, true)",
        "min_by({value}, nvl2({value}, {position}, NULL))",
        "coalesce({carried}, {local})",
    ),
    "last": (
        "last({}, true)",
        "max_by({value}, nvl2({value}, {position}, NULL))",
        "coalesce({local}, {carried})",
    ),
}


def window(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    """Build a SQL OVER clause."""
    return (
        f"OVER (PARTITION BY {listed(keys) or 'true'} ORDER BY {listed(order)} {frame})"
    )


@dataclass(frozen=True)
class Panel:
    """A table of ordered series, each with at most ``longest`` rows. If ``segmented``, long series are split."""

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    reach: int
    longest: int
    segmented: bool = False
    n_rows: int = 0
    constant_keys: tuple[str, ...] = ()

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 0
    ) -> Panel:
        """Create a panel from ``df`` with one series per value of ``keys``, sorted ascending by ``order``.

        ``order`` must be unique within a series, and ``reach`` is the maximum lookback, in rows, for
        ``lag`` and ``recent``. The keys are scanned once to detect long series.
        """
        lengths_df = df.groupBy(*keys).count()
        is_constant_exprs = (f"min({quote(key)}) = max({quote(key)})" for key in keys)
        size_exprs = "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        n_rows, max_length, *is_constant = lengths_df.selectExpr(
            *size_exprs, *is_constant_exprs
        ).first()
        constant_keys = tuple(compress(keys, is_constant))
        panel = cls(
            df,
            tuple(keys),
            tuple(order),
            reach,
            max_length,
            n_rows=n_rows,
            constant_keys=constant_keys,
        )
        segment_size = max(target_segment_rows(df.sparkSession, n_rows), reach + 1)
        segmented_df = (
            split_long_series(df, keys, order, reach, segment_size)
            if max_length > 2 * segment_size
            else None
        )
        return (
            panel
            if segmented_df is None
            else replace(panel, frame=segmented_df, segmented=True)
        )

    @classmethod
    def stored(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], reach: int = 0
    ) -> Panel:
        """Like ``of``, but checkpoint ``df`` first. Use this when it is expensive to recompute."""
        df, n_rows = checkpoint_with_metric(df)
        if n_rows <= 2 * target_segment_rows(df.sparkSession, n_rows):
            return cls(
                df, tuple(keys), tuple(order), reach, longest=n_rows, n_rows=n_rows
            )
        return cls.of(df, keys, order, reach)

    @property
    def partition(self) -> tuple[str, ...]:
        """The window partition columns."""
        return (*self.keys, SEGMENT) if self.segmented else self.keys

    @property
    def rows(self) -> DataFrame:
        """The original rows with any added columns, excluding replicated lookback rows."""
        return (
            self.frame.where(IS_OWN_ROW).drop(IS_OWN_ROW, SEGMENT)
            if self.segmented
            else self.frame
        )

    def present(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name in self.frame.columns]

    def over(self, frame: str = "") -> str:
        return window(self.partition, self.order, frame)

    def lag(self, value: str, offset: int = 1) -> str:
        """Return SQL for the value ``offset`` rows earlier in the series."""
        self._require_reach(offset)
        return f"lag({value}, {offset}) {self.over()}"

    def recent(self, aggregate: str, window_size: int) -> str:
        """Return SQL for a rolling aggregate over the previous ``window_size`` rows, excluding the current row."""
        self._require_reach(window_size)
        return f"{aggregate} {self.over(f'ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING')}"

    def transform(self, step: Callable[[DataFrame], DataFrame]) -> Panel:
        """Apply a row-wise transformation that preserves every row."""
        return replace(self, frame=step(self.frame))

    def in_bounded_tasks(self) -> Panel:
        """Repartition a panel that is too large for one task, exceeding the session's parallelism if needed."""
        session_parallelism = parallelism(self.frame.sparkSession)
        n_waves = math.ceil(self.n_rows / (session_parallelism * _ROWS_PER_TASK))
        if self.n_rows <= _ROWS_PER_TASK or not self.partition:
            return self
        n_partitions = [n_waves * session_parallelism] if n_waves > 1 else []
        # Spark drops literal keys from windows and joins, so partitioning by one would cause a second shuffle.
        keys = [
            key for key in self.partition if key not in self.constant_keys
        ] or self.partition
        return self.transform(
            lambda frame: frame.repartition(*n_partitions, *map(quote, keys))
        )

    def with_columns(self, expressions: Mapping[str, str]) -> Panel:
        return self.transform(lambda frame: with_columns(frame, expressions))

    def with_running(self, aggregates: Mapping[str, RunningAggregate]) -> Panel:
        """Add aggregates whose window frames begin at the start of the series."""
        local_exprs = {
            name: f"{_SEGMENT_RULES[agg.function][0].format(self._once(agg.value))} {self.over(agg.frame)}"
            for name, agg in aggregates.items()
        }
        if not (self.segmented and aggregates):
            return self.with_columns(local_exprs)
        carry_cols = {name: f"_carried_{name}" for name in aggregates}
        merged_exprs = {
            name: (
                _SEGMENT_RULES[agg.function][2].format(
                    local=local_exprs[name], carried=quote(carry_cols[name])
                )
                if agg.frame != ALL_ROWS
                else f"coalesce({quote(carry_cols[name])}, {local_exprs[name]})"
            )
            for name, agg in aggregates.items()
        }
        carry_df = self._carries(
            {carry_cols[name]: agg for name, agg in aggregates.items()}
        )
        return self.transform(
            lambda frame: with_columns(
                lookup_join(frame, carry_df, SEGMENT), merged_exprs
            ).drop(*carry_cols.values())
        )

    def join_series(self, series_df: DataFrame) -> Panel:
        """Left-join a table with one row per series, reusing the window shuffle.

        The row of a long series is replicated per segment, which salts the join. A panel too large for one task uses a
        shuffle hash join, which preserves its order and avoids a sort. Call ``in_bounded_tasks`` on it first.
        """
        if self.segmented:
            series_df = (
                self.frame.select(*self.partition)
                .distinct()
                .join(series_df, list(self.keys))
            )
        if self.n_rows > _ROWS_PER_TASK:
            series_df = series_df.hint("shuffle_hash")
            if self.constant_keys and set(self.constant_keys) < set(self.partition):
                return self.transform(
                    lambda frame: self._join_by_varying_keys(frame, series_df)
                )
        return self.transform(
            lambda frame: frame.join(series_df, list(self.partition), "left")
        )

    def _join_by_varying_keys(
        self, frame: DataFrame, series_df: DataFrame
    ) -> DataFrame:
        """Join with range predicates on constant keys, since equality would make Spark reshuffle by those keys too."""
        key_aliases = {
            key: f"_series_key_{index}" for index, key in enumerate(self.partition)
        }
        join_conditions = (
            (
                f"{quote(key)} >= {name} AND {quote(key)} <= {name}"
                if key in self.constant_keys
                else f"{quote(key)} = {name}"
            )
            for key, name in key_aliases.items()
        )
        joined_df = frame.join(
            series_df.withColumnsRenamed(key_aliases),
            expr(" AND ".join(join_conditions)),
            "left",
        )
        return joined_df.drop(*key_aliases.values())

    def _carries(self, aggregates: Mapping[str, RunningAggregate]) -> DataFrame:
        """Compute each segment's carry-over: aggregates of its series' earlier segments, or of all for ``ALL_ROWS``."""
        sort_key = f"struct({listed(self.order)})"
        segment_aggs, carry_exprs = [], []
        for name, agg in aggregates.items():
            window_template, agg_template, _ = _SEGMENT_RULES[agg.function]
            segment_window = window(
                self.keys,
                [SEGMENT],
                ALL_ROWS if agg.frame == ALL_ROWS else EARLIER_ROWS,
            )
            segment_aggs.append(
                expr(
                    f"{agg_template.format(value=agg.value, position=sort_key)} AS {quote(name)}"
                )
            )
            carry_exprs.append(
                f"{window_template.format(quote(name))} {segment_window} AS {quote(name)}"
            )
        long_series_df = self.frame.where(f"{IS_OWN_ROW} AND {SEGMENT} != 0")
        return (
            long_series_df.groupBy(*self.partition)
            .agg(*segment_aggs)
            .selectExpr(SEGMENT, *carry_exprs)
        )

    def _once(self, value: str) -> str:
        """Null out a value on replicated lookback rows to avoid double counting across segments."""
        return f"if({IS_OWN_ROW}, {value}, NULL)" if self.segmented else value

    def _require_reach(self, lookback: int) -> None:
        if lookback > self.reach:
            raise ValueError(
                f"looking {lookback} rows back needs a panel with that reach, not {self.reach}"
            )


def with_row_index(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Add a zero-based row index per group, ascending by the ``order`` expressions. Empty ``keys`` means one group."""
    sort_keys = {
        f"_order_{index}": expression for index, expression in enumerate(order)
    }
    panel = Panel.stored(with_columns(df, sort_keys), keys, list(sort_keys))
    numbered_df = panel.with_running({name: running_sum("1L")}).rows
    return with_columns(numbered_df, {name: f"{quote(name)} - 1"}).drop(*sort_keys)
