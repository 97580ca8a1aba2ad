"""Baseline forecasts from per-layout statistics, used to benchmark the trained models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from slotcast.functions.sql import clip_lower, number, number_array, with_columns
from slotcast.functions.target import TargetScale
from slotcast.learning.ensemble import PREDICTION
from slotcast.operators.encoding import PEER_COUNT, TargetEncoder
from slotcast.operators.folds import FOLD, N_FOLDS
from slotcast.operators.lookup import lookup_join
from slotcast.operators.quantiles import Quantile, group_quantiles
from slotcast.schema import LAYOUT, TARGET
from slotcast.storage import checkpoint


def _layout_medians(
    train_df: DataFrame, value_expr: str, specs: dict[str, Quantile]
) -> tuple[DataFrame, dict[str, str]]:
    """Return a lookup table of per-layout medians, and SQL that falls back to the global median and then to 0."""
    scoped_df = train_df.selectExpr("*", f"explode(array({LAYOUT}, NULL)) AS _scope")
    medians_df = checkpoint(
        group_quantiles(scoped_df, ["_scope"], value_expr, specs).withColumnRenamed(
            "_scope", LAYOUT
        )
    )
    global_medians = medians_df.where(f"{LAYOUT} IS NULL").first() or dict.fromkeys(
        specs
    )
    return medians_df, {
        name: f"coalesce({name}, {number(global_medians[name] or 0)})" for name in specs
    }


def layout_median_forecast(train_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Predict each slot's delay as the median training delay of its layout."""
    medians_df, median_exprs = _layout_medians(
        train_df, TARGET, {"_median": Quantile()}
    )
    return with_columns(
        lookup_join(slots_df, medians_df, LAYOUT),
        {PREDICTION: clip_lower(median_exprs["_median"], 0)},
    ).drop(*median_exprs)


def layout_median_cross_validation(
    train_df: DataFrame, slots_df: DataFrame
) -> DataFrame:
    """Predict each slot from its layout's out-of-fold median, computed on the log scale.

    Both DataFrames must have a ``FOLD`` column. Slots with a null fold get the average prediction across all folds.
    The medians for all folds are computed in one pass over the sorted targets.
    """
    scale = TargetScale.LOG
    oof_specs = {
        f"_median_{fold}": Quantile(where=f"{FOLD} != {fold}")
        for fold in range(N_FOLDS)
    }
    medians_df, median_exprs = _layout_medians(
        train_df, scale.forward_sql(TARGET), oof_specs
    )
    delay_exprs = [
        scale.inverse_sql(median_expr) for median_expr in median_exprs.values()
    ]
    prediction = f"if({FOLD} IS NULL, ({' + '.join(delay_exprs)}) / {N_FOLDS}, array({', '.join(delay_exprs)})[{FOLD}])"
    return with_columns(
        lookup_join(slots_df, medians_df, LAYOUT), {PREDICTION: prediction}
    ).drop(*median_exprs)


def layout_mean_errors(train_df: DataFrame) -> DataFrame:
    """Return the MAE per ``FOLD`` of predicting each row as its layout's out-of-fold mean delay.

    Layouts absent from the other folds fall back to the global out-of-fold mean. ``pooled_mae`` covers all folds.
    """
    labelled_df = train_df.where(f"{TARGET} IS NOT NULL")
    oof_means = labelled_df.selectExpr(
        *(f"avg(if({FOLD} != {fold}, {TARGET}, NULL))" for fold in range(N_FOLDS))
    ).first()
    fallback = f"{number_array(mean or 0 for mean in oof_means)}[{FOLD}]"
    abs_error = (
        f"abs({TARGET} - {clip_lower(f'if({PEER_COUNT} > 0, _mean, {fallback})', 0)})"
    )
    return (
        TargetEncoder.fit(labelled_df, LAYOUT, TARGET)
        .encode(labelled_df, "_mean")
        .groupBy(FOLD)
        .agg(count("*").alias("n_rows"), expr(f"sum({abs_error}) AS error"))
        .selectExpr(
            FOLD,
            "n_rows",
            "error / n_rows AS mae",
            "sum(error) OVER () / sum(n_rows) OVER () AS pooled_mae",
        )
    )
