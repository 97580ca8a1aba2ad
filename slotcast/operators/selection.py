"""Feature ranking and selection from score tables.

A score table has ``feature`` and ``score`` columns. ``keys`` lists additional columns, such as a run id, that
partition the table into separate rankings; with no keys the ranking is global. Ties are broken by feature name.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, row_number

from slotcast.operators.impute import FLAG_SUFFIX
from slotcast.operators.panel import with_row_index

RANK = "score_rank"


def average_scores(
    fit_scores_df: DataFrame, keys: Sequence[str] = (), decimals: int = 6
) -> DataFrame:
    """Average per-fit scores over ``fold``, then over ``model_no``, and count the scored fits as ``n_fits``.

    Duplicate scores for a feature within one fit are reduced to their maximum. Null scores are ignored.
    """
    return (
        fit_scores_df.groupBy(*keys, "feature", "model_no", "fold")
        .agg(F.max("score").alias("score"))
        .groupBy(*keys, "feature", "model_no")
        .agg(avg("score").alias("score"), count("score").alias("n_fits"))
        .groupBy(*keys, "feature")
        .agg(
            F.round(avg("score"), decimals).alias("score"),
            F.sum("n_fits").cast("int").alias("n_fits"),
        )
    )


def rank_features(scores_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based ``RANK`` column, ordered by descending score with nulls last."""
    ranked_df = with_row_index(
        scores_df, keys, ["score IS NULL", "0 - score", "feature"], RANK
    )
    return ranked_df.withColumn(RANK, expr(f"int({RANK} + 1)"))


def mark_top_features(
    ranked_df: DataFrame, top_n: int = 150, at_least: int = 50
) -> DataFrame:
    """Mark the ``top_n`` highest-ranked features as ``kept``, with a minimum of ``at_least``."""
    return ranked_df.selectExpr("*", f"{RANK} <= {max(top_n, at_least)} AS kept")


def mark_used_flags(scores_df: DataFrame, threshold: float = 10.0) -> DataFrame:
    """Mark all features as ``kept`` except missing-value flags scoring below ``threshold``. Null scores become 0."""
    is_low_score_flag = col("feature").endswith(FLAG_SUFFIX) & (
        col("score") < threshold
    )
    return scores_df.fillna(0.0, "score").withColumn("kept", ~is_low_score_flag)


def select_with_fallback(
    preferred_df: DataFrame,
    fallback_df: DataFrame,
    keys: Sequence[str] = (),
    top_n: int = 110,
    at_least: int = 100,
) -> DataFrame:
    """Select the ``top_n`` features of ``preferred_df``, adding features from ``fallback_df`` to reach ``at_least``.

    Returns the keys, ``feature``, ``topped_up`` and ``list_rank``. Spark applies each rank limit before
    the shuffle, so large score tables are cheap to process.
    """
    window = Window.partitionBy(*keys)

    def select_top_features(
        scores_df: DataFrame, limit: int, is_fallback: bool
    ) -> DataFrame:
        rank = row_number().over(window.orderBy(desc("score"), "feature"))
        top_df = (
            scores_df.dropna(subset="score")
            .withColumn("place", rank)
            .where(f"place <= {limit}")
        )
        return top_df.selectExpr(
            *keys, "feature", f"struct({is_fallback} AS topped_up, place) AS claim"
        )

    return (
        select_top_features(preferred_df, top_n, False)
        .union(select_top_features(fallback_df, at_least, True))
        .groupBy(*keys, "feature")
        .agg(F.min("claim").alias("claim"))
        .select(
            *keys,
            "feature",
            "claim.topped_up",
            row_number().over(window.orderBy("claim")).alias("list_rank"),
        )
        .where(f"NOT topped_up OR list_rank <= {at_least}")
    )


def filter_watchlist(
    ranked_df: DataFrame, watchlist: Sequence[str], top_n: int = 20
) -> DataFrame:
    """Filter to watchlist features with a non-null score, and flag those ranked within ``top_n`` as ``in_top``."""
    matched_df = ranked_df.where(col("feature").isin(list(watchlist))).dropna(
        subset="score"
    )
    return matched_df.selectExpr("*", f"{RANK} <= {top_n} AS in_top")
