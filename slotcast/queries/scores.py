"""Feature ranking and selection based on the scores logged by past training runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from slotcast.operators import selection
from slotcast.operators.lookup import lookup_join
from slotcast.operators.selection import RANK
from slotcast.plans.importance_report import run_importance_report
from slotcast.plans.recipes import WATCHLIST
from slotcast.sources.score_files import write_feature_lists, write_score_files
from slotcast.sources.tables import Warehouse
from slotcast.storage import checkpoint, new_temp_path

RUN = "run_id"
IMPORTANCE = "importance"
PERMUTATION = "mae_increase"

_IMPORTANCE_COLUMNS = (RUN, "feature", f"score AS {IMPORTANCE}")


def importance_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's features by importance, averaged over folds and then models, and write one CSV per run."""
    output_dir = output_dir or new_temp_path(spark, "importance_average")
    ranked = selection.rank_features(_average_run_scores(spark, data_dir), [RUN])
    write_score_files(
        ranked.dropna(subset="score"),
        RANK,
        f"{output_dir}/feature_importance",
        IMPORTANCE,
        [RUN],
    )
    return ranked.selectExpr(
        *_IMPORTANCE_COLUMNS, "n_fits", f"nvl2(score, {RANK}, NULL) AS {RANK}"
    )


def select_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the features each run keeps under top-150 and top-10 selection, with a minimum of 50 features."""
    ranked = selection.rank_features(_average_run_scores(spark, data_dir), [RUN])
    selections = [
        selection.mark_top_features(ranked, top_n).selectExpr(
            f"{top_n} AS top_n", *_IMPORTANCE_COLUMNS, RANK, "kept"
        )
        for top_n in (150, 10)
    ]
    return reduce(DataFrame.union, selections)


def prune_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark the low-importance missing-value flags each run drops, and whether it must retrain as a result."""
    marked_features = checkpoint(
        selection.mark_used_flags(_average_run_scores(spark, data_dir))
    )
    retrain_by_run = marked_features.groupBy(RUN).agg(
        expr("NOT every(kept) AS retrain")
    )
    return lookup_join(marked_features, retrain_by_run, RUN).selectExpr(
        *_IMPORTANCE_COLUMNS, "kept", "retrain"
    )


def select_with_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each run's top 110 features by permutation score, backfill to 100 by importance, and write the lists."""
    output_dir = output_dir or new_temp_path(spark, "select_with_backfill")
    scores = _average_run_scores(spark, data_dir, PERMUTATION), _average_run_scores(
        spark, data_dir
    )
    selected = checkpoint(selection.select_with_fallback(*scores, keys=[RUN]))
    write_feature_lists(selected, "list_rank", f"{output_dir}/selected_features", [RUN])
    metric_expr = f"if(topped_up, '{IMPORTANCE}', '{PERMUTATION}')"
    return selected.selectExpr(
        RUN, "feature", f"{metric_expr} AS chosen_by", "list_rank"
    )


def watchlist_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist (workforce and infrastructure) feature's rank per run, and whether it is in the top 20."""
    ranked = selection.rank_features(_average_run_scores(spark, data_dir), [RUN])
    return selection.filter_watchlist(ranked, WATCHLIST).selectExpr(
        *_IMPORTANCE_COLUMNS, RANK, "in_top"
    )


def importance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each raw score file's top 40 and top 10 features, and those in the layout and time families."""
    input_path = Warehouse(spark, data_dir).path("score_files")
    return run_importance_report(
        spark, input_path, output_dir or new_temp_path(spark, "importance_report")
    )


def _average_run_scores(
    spark: SparkSession, data_dir: str, metric: str = IMPORTANCE
) -> DataFrame:
    return selection.average_scores(
        Warehouse(spark, data_dir).table("fit_scores").where(f"metric = '{metric}'"),
        [RUN],
    )
