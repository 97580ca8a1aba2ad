"""Standardisation, clustering and PCA of layout attributes."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.catalogue import DENSITY_FORMULAS, FORMULAS
from slotcast.operators.clustering import compute_centroids, with_nearest_centroid
from slotcast.operators.lookup import lookup_join
from slotcast.operators.scaling import Scaler
from slotcast.plans.layouts import (
    CLUSTER,
    CLUSTER_ATTRIBUTES,
    DERIVED_FACTORS,
    GROUP,
    RAW_FACTORS,
    LayoutClusters,
    enrich_layouts,
    compute_layout_factors,
    fit_layout_scaler,
)
from slotcast.plans.recipes import FEATURES_V2, FEATURES_V3, FEATURES_V5, FEATURES_V10
from slotcast.schema import ID, IS_TEST, IS_TRAIN, LAYOUT, LAYOUT_TYPE, SPLIT
from slotcast.sources.tables import Warehouse


def standardize_layout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return z-scores of seven layout attributes per slot, using the training slots' mean and standard deviation."""
    tables = Warehouse(spark, data_dir)
    _, scaler = fit_layout_scaler(tables.train, tables.layouts)
    attributes = FORMULAS.derive(tables.layouts, DENSITY_FORMULAS).select(
        LAYOUT, *scaler.columns
    )
    z_score_exprs = [f"{expr} AS {name}_z" for name, expr in scaler.scores.items()]
    return lookup_join(tables.slots, attributes, LAYOUT).selectExpr(
        SPLIT, ID, *z_score_exprs
    )


def layout_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster every known layout by physical attributes for k = 10 and k = 15, and count its slots per split."""
    tables = Warehouse(spark, data_dir)
    k_values = (FEATURES_V3.n_clusters, FEATURES_V5.n_clusters)
    predicates = {"n_train_rows": IS_TRAIN, "n_test_rows": IS_TEST}
    counts = tables.slots.groupBy(LAYOUT).agg(
        *(F.expr(f"count_if({predicates[name]}) AS {name}") for name in predicates)
    )
    layouts = tables.layouts.join(counts, LAYOUT, "full").fillna(0, list(predicates))
    models = LayoutClusters.of_sites_for_each(tables.layouts, k_values)
    assignments = [
        layouts.selectExpr("*", f"{k} AS k", f"{model.nearest} AS nearest")
        for k, model in zip(k_values, models)
    ]
    return reduce(DataFrame.union, assignments).selectExpr(
        "k",
        LAYOUT,
        f"nearest.centre AS {CLUSTER}",
        "nearest.distance AS sq_distance",
        *predicates,
    )


def weighted_layout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each slot a group by clustering layout attributes, with layouts weighted by training slot count."""
    tables = Warehouse(spark, data_dir)
    model = LayoutClusters.of_training_rows(
        tables.train, tables.layouts, FEATURES_V2.n_groups
    )
    layouts = _distinct_slot_layouts(
        tables.slots, FORMULAS.derive(tables.layouts, DENSITY_FORMULAS)
    )
    assignments = layouts.selectExpr(LAYOUT, f"{model.nearest} AS nearest")
    layout_groups = assignments.selectExpr(
        LAYOUT, f"nearest.centre AS {GROUP}", "nearest.distance AS sq_distance"
    )
    return _join_to_slots(tables, layout_groups)


def nearest_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each test slot the layout type whose centroid is nearest to the slot's layout."""
    tables = Warehouse(spark, data_dir)
    point_expr = Scaler.fit(tables.layouts, CLUSTER_ATTRIBUTES).point
    points = _distinct_slot_layouts(tables.test, tables.layouts).selectExpr(
        LAYOUT, f"{point_expr} AS point"
    )
    assignments = with_nearest_centroid(
        points, "point", compute_centroids(tables.layouts, LAYOUT_TYPE, point_expr)
    )
    nearest_types = assignments.selectExpr(
        LAYOUT, "nearest.label AS nearest_type", "nearest.distance AS sq_distance"
    )
    return lookup_join(tables.test, nearest_types, LAYOUT).select(
        ID, *nearest_types.columns
    )


def layout_pca_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three principal components of each slot's raw layout attributes."""
    tables = Warehouse(spark, data_dir)
    return _join_to_slots(tables, compute_layout_factors(tables.layouts, RAW_FACTORS))


def layout_pca_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return capacity, complexity and efficiency factors from each slot's raw and derived layout features."""
    tables = Warehouse(spark, data_dir)
    enriched_layouts = enrich_layouts(tables.layouts, FEATURES_V10.layout_formulas)
    return _join_to_slots(
        tables, compute_layout_factors(enriched_layouts, DERIVED_FACTORS)
    )


def _distinct_slot_layouts(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return one row per distinct layout in the slots, with null attributes if it is not in the layout table."""
    return slots.select(LAYOUT).distinct().join(layouts, LAYOUT, "left")


def _join_to_slots(tables: Warehouse, layout_features: DataFrame) -> DataFrame:
    return lookup_join(tables.slots, layout_features, LAYOUT).select(
        SPLIT, ID, *layout_features.columns
    )
