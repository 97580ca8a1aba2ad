"""Feature tables for each recipe.

Each query writes ``train`` and ``test`` tables with one column per feature and missing-value flag,
plus the ``inputs`` feature list. It returns a compact view with one array each for measures, layout
features and time-series features (sorted by name), the remaining features as columns, and the number
of flags that are set.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.functions import catalogue
from slotcast.functions.sql import double_array, listed, quote
from slotcast.plans import history, recipes
from slotcast.plans.feature_table import fit_features, write_feature_tables
from slotcast.plans.layouts import (
    CLUSTER,
    DERIVED_FACTORS,
    GROUP,
    RAW_FACTORS,
    TYPE_CODE,
)
from slotcast.schema import ID, LAYOUT_ATTRIBUTES, SIGNALS, SPLIT
from slotcast.sources.tables import Warehouse
from slotcast.storage import new_temp_path, scratch_folder

_SERIES_PREFIXES = tuple(
    f"{signal}_{kind}"
    for signal in SIGNALS
    for kind in ("lag", "diff", "roll", "scenario")
)
_TIME_COLUMNS = (
    history.TIME_INDEX,
    history.CUMULATIVE_INFLOW,
    f"{history.CUMULATIVE_INFLOW}_lag1",
)
_FIRST_COLUMNS = ("measures", "layout_inputs", TYPE_CODE, "series_inputs")

# Output column orders. A feature group is packed into an array column only if its name appears in the order.
_BASELINE_COLUMN_ORDER = ("measures", *catalogue.INTERACTION_FORMULAS)
_COLUMN_ORDER = (
    *_FIRST_COLUMNS,
    *catalogue.PATH_FORMULAS,
    *_TIME_COLUMNS,
    *catalogue.INTERACTION_FORMULAS,
    *catalogue.EFFICIENCY_FORMULAS,
    *(GROUP, recipes.FEATURES_V2.encoding.name),
    *(history.PERSISTENCE, CLUSTER, recipes.FEATURES_V3.encoding.name),
    *catalogue.WORKFORCE_FORMULAS,
    *catalogue.INFRASTRUCTURE_FORMULAS,
    *(*catalogue.SITE_LOAD_FORMULAS, history.RELATIVE_CONGESTION),
    *catalogue.CYCLIC_FORMULAS,
    *(history.HALF_HOUR_MEAN, history.INFLOW_GRADIENT),
    *RAW_FACTORS,
)
_FINAL_COLUMN_ORDER = (
    *_FIRST_COLUMNS,
    *catalogue.CAPACITY_FORMULAS,
    *DERIVED_FACTORS,
    *(*_TIME_COLUMNS, history.VELOCITY),
    *(*catalogue.SITE_LOAD_FORMULAS, history.RELATIVE_CONGESTION),
    *catalogue.WORKFORCE_FORMULAS,
    *catalogue.INFRASTRUCTURE_FORMULAS,
    *catalogue.MECHANICS_FORMULAS,
)


def features_v1(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the v1 features: interactions, lags and scenario statistics, without layout data."""
    return _build_feature_tables(
        recipes.FEATURES_V1, spark, data_dir, output_dir, _BASELINE_COLUMN_ORDER
    )


def features_v2(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the v2 features, adding layout attributes and groups, 3- and 4-slot rolling windows and out-of-fold layout encoding."""
    return _build_feature_tables(recipes.FEATURES_V2, spark, data_dir, output_dir)


def features_v3(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the v3 features: time features, congestion persistence, ten layout clusters and their smoothed target encoding."""
    return _build_feature_tables(recipes.FEATURES_V3, spark, data_dir, output_dir)


def features_v4(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the v4 features: v3 plus seven workforce and infrastructure features."""
    return _build_feature_tables(recipes.FEATURES_V4, spark, data_dir, output_dir)


def features_v5(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the features for v5, v6, v8 and v9: ratio and stress features, fifteen clusters, no target encoding."""
    return _build_feature_tables(recipes.FEATURES_V5, spark, data_dir, output_dir)


def features_v7(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the v7 features: v5 plus cyclic hour, short-term dynamics and three principal components of raw layout attributes."""
    return _build_feature_tables(recipes.FEATURES_V7, spark, data_dir, output_dir)


def features_v10(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the final features: layout factors, mechanics, ratios, lags, and rolling and scenario statistics."""
    return _build_feature_tables(
        recipes.FEATURES_V10, spark, data_dir, output_dir, _FINAL_COLUMN_ORDER
    )


def _build_feature_tables(
    recipe: recipes.FeatureRecipe,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    column_order: Sequence[str] = _COLUMN_ORDER,
) -> DataFrame:
    tables = Warehouse(spark, data_dir)
    with scratch_folder(spark) as scratch_dir:
        model, inputs_df = fit_features(
            recipe, tables.train, tables.test, tables.layouts_if_any, scratch_dir
        )
        features_df = write_feature_tables(
            model, inputs_df, output_dir or new_temp_path(spark, "features")
        )

    feature_names = list(model.imputer.medians)
    feature_groups = {
        "measures": model.measures,
        "layout_inputs": [
            name
            for name in feature_names
            if name in (*LAYOUT_ATTRIBUTES, *catalogue.DENSITY_FORMULAS)
        ],
        "series_inputs": [
            name for name in feature_names if name.startswith(_SERIES_PREFIXES)
        ],
    }
    array_groups = {
        group: sorted(columns)
        for group, columns in feature_groups.items()
        if group in column_order
    }
    column_exprs = {
        name: quote(name)
        for name in feature_names
        if not any(name in columns for columns in array_groups.values())
    }
    column_exprs |= {
        group: f"{double_array(columns)} AS {group}"
        for group, columns in array_groups.items()
    }
    ordered_exprs = [
        column_exprs[name]
        for name in dict.fromkeys([*column_order, *column_exprs])
        if name in column_exprs
    ]
    flags_expr = f"CAST(array({listed(model.imputer.flags)}) AS array<tinyint>)"
    return features_df.selectExpr(
        SPLIT, ID, *ordered_exprs, f"size(array_remove({flags_expr}, 0Y)) AS flags_set"
    )
