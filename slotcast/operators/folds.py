"""Group k-fold assignment for cross-validation: hash-based, or balanced and returned as (group, fold) rows."""

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from slotcast.functions.sql import quote
from slotcast.operators.lookup import create_local_table
from slotcast.operators.panel import with_row_index

FOLD = "fold"
N_FOLDS = 5
NO_FOLD = -1


def fold_or_default_expr(rows: DataFrame) -> str:
    """Return SQL for a row's fold, defaulting to ``NO_FOLD`` if the fold column is null or missing."""
    return f"coalesce({FOLD}, {NO_FOLD})" if FOLD in rows.columns else str(NO_FOLD)


def hashed_fold_expr(group: str, seed: int, n_folds: int = N_FOLDS) -> str:
    """Return SQL that assigns a fold by hashing the seed and group key. Best for high-cardinality keys.

    No shuffle is needed, and assignments are stable as the table grows. Folds get roughly equal numbers of groups,
    regardless of group size. The key is hashed as a string, so the type inferred by the reader does not matter.
    """
    return f"int(pmod(xxhash64({int(seed)}L, string({quote(group)})), {n_folds}))"


def dealt_folds(rows: DataFrame, group: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign groups to folds round-robin, largest first, breaking ties by key. Best for many similarly sized groups."""
    ranked_df = with_row_index(
        rows.groupBy(group).count(), [], ["-count", quote(group)], "position"
    )
    return ranked_df.selectExpr(quote(group), f"int(position % {n_folds}) AS {FOLD}")


def packed_folds(rows: DataFrame, group: str, n_folds: int = N_FOLDS) -> DataFrame:
    """Greedily assign each group, largest first, to the fold with the fewest rows. Best for skewed group sizes.

    Ties are broken by key and by lowest fold number. The bin packing is sequential, but it depends only on
    the number of groups of each size, and n rows allow at most sqrt(2n) distinct sizes. Only that
    histogram is collected to the driver, and groups are mapped to their folds with a join.
    """
    group_sizes_df = rows.groupBy(group).count().withColumnRenamed("count", "size")
    ranked_df = with_row_index(group_sizes_df, ["size"], [quote(group)], "position")
    size_counts = ranked_df.groupBy("size").count().collect()
    runs_df = create_local_table(
        rows.sparkSession,
        _packing_runs(size_counts, n_folds),
        "size long, first long, end long, turns array<int>",
    )
    return (
        ranked_df.join(runs_df, "size")
        .where("position >= first AND position < end")
        .selectExpr(
            quote(group), f"turns[int((position - first) % size(turns))] AS {FOLD}"
        )
    )


def _packing_runs(
    size_counts: Iterable[tuple[int, int]], n_folds: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield (size, start, end, fold order) runs of equal-sized groups that are assigned round-robin.

    A run cycles through the folds with the lowest ``load // size``, least loaded first, until they catch
    up with another fold. Each size therefore needs only a few runs, regardless of its number of groups.
    """
    loads = [0] * n_folds
    for size, n_groups in sorted(size_counts, reverse=True):
        n_assigned = 0
        while n_assigned < n_groups:
            min_level = min(loads) // size
            fold_order = sorted(
                (fold for fold in range(n_folds) if loads[fold] // size == min_level),
                key=loads.__getitem__,
            )
            n_rounds = min(
                (
                    load // size - min_level
                    for load in loads
                    if load // size > min_level
                ),
                default=n_groups,
            )
            run_length = min(n_groups - n_assigned, n_rounds * len(fold_order))
            yield size, n_assigned, n_assigned + run_length, fold_order
            for offset, fold in enumerate(fold_order):
                loads[fold] += size * len(range(offset, run_length, len(fold_order)))
            n_assigned += run_length
