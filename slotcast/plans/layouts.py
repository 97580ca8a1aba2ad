"""Warehouse layout features, computed once per layout rather than once per slot."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from slotcast.functions.catalogue import DENSITY_FORMULAS, FORMULAS
from slotcast.functions.sql import get_numeric_columns, with_columns
from slotcast.operators.clustering import (
    fit_kmeans_centres,
    nearest_centre_expr,
    nearest_centre_index,
)
from slotcast.operators.components import with_principal_components
from slotcast.operators.encoding import NULL_CODE, with_label_codes
from slotcast.operators.lookup import lookup_join
from slotcast.operators.scaling import Scaler
from slotcast.schema import IS_TRAIN, LAYOUT, LAYOUT_TYPE
from slotcast.storage import checkpoint

TYPE_CODE = "layout_type_enc"
CLUSTER = "layout_cluster_id"
GROUP = "layout_group"
TRAIN_ROW_COUNT = "n_train_rows"

# PCA output columns, for the raw attributes alone and for the raw attributes plus derived features.
RAW_FACTORS = ("layout_pca_1", "layout_pca_2", "layout_pca_3")
DERIVED_FACTORS = (
    "layout_pca_capacity",
    "layout_pca_complexity",
    "layout_pca_efficiency",
)

# Attributes used to cluster layouts.
CLUSTER_ATTRIBUTES = (
    "floor_area_sqm",
    "rack_count",
    "obstacle_ratio",
    "aisle_count",
    "aisle_width_avg",
    "layout_compactness",
    "zone_dispersion",
    "intersection_count",
    "one_way_ratio",
    "charger_count",
    "pack_station_count",
    "robot_total",
)

# Attributes used to cluster training rows into layout groups.
GROUP_ATTRIBUTES = (
    "floor_area_per_robot",
    "intersection_density",
    "aisle_compactness",
    "route_constraint",
    "charger_ratio",
    "layout_compactness",
    "zone_dispersion",
)


def enrich_layouts(layouts: DataFrame, formulas: Collection[str]) -> DataFrame:
    """Add the derived columns named in ``formulas`` and replace the layout type with its label encoding."""
    derived_df = FORMULAS.derive(layouts, formulas)
    if LAYOUT_TYPE not in layouts.columns:
        return derived_df
    return with_label_codes(derived_df, LAYOUT_TYPE, TYPE_CODE).drop(LAYOUT_TYPE)


def with_type_code(slots: DataFrame, layouts: DataFrame) -> DataFrame:
    """Add the label-encoded layout type to each slot. Null types and unknown layouts both get ``NULL_CODE``."""
    codes_df = with_label_codes(layouts, LAYOUT_TYPE, TYPE_CODE).select(
        LAYOUT, TYPE_CODE
    )
    return lookup_join(slots, codes_df, LAYOUT).fillna(NULL_CODE, TYPE_CODE)


def with_layouts(
    slots: DataFrame, layouts: DataFrame, defaults: Mapping[str, int | None]
) -> DataFrame:
    """Join per-layout columns to slots. Unknown layouts take their group and cluster from ``defaults``.

    Training rows keep a null cluster instead, so that models are not trained on a guessed cluster.
    """
    fallbacks = {name: str(code) for name, code in defaults.items() if code is not None}
    if CLUSTER in fallbacks:
        fallbacks[CLUSTER] = f"if({IS_TRAIN}, NULL, {fallbacks[CLUSTER]})"
    coalesce_exprs = {
        name: f"coalesce({name}, {fallback})" for name, fallback in fallbacks.items()
    }
    return with_columns(lookup_join(slots, layouts, LAYOUT), coalesce_exprs)


def compute_layout_factors(layouts: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Reduce all numeric layout columns to the principal components named in ``output_cols``."""
    numeric_cols = get_numeric_columns(layouts, excluding=[LAYOUT])
    return with_principal_components(
        checkpoint(layouts.select(LAYOUT, *numeric_cols)), numeric_cols, output_cols
    ).drop(*numeric_cols)


def fit_layout_scaler(train: DataFrame, layouts: DataFrame) -> tuple[DataFrame, Scaler]:
    """Return each training layout's attributes and row count, and a scaler fitted with those counts as weights."""
    derived_df = FORMULAS.derive(
        layouts, [name for name in GROUP_ATTRIBUTES if name in DENSITY_FORMULAS]
    )
    attribute_cols = [name for name in GROUP_ATTRIBUTES if name in derived_df.columns]
    weights_df = (
        train.groupBy(LAYOUT).count().withColumnRenamed("count", TRAIN_ROW_COUNT)
    )
    weighted_df = checkpoint(
        weights_df.join(derived_df.select(LAYOUT, *attribute_cols), LAYOUT, "left")
    )
    return weighted_df, Scaler.fit(
        weighted_df, attribute_cols, TRAIN_ROW_COUNT, keep_constants=True
    )


@dataclass(frozen=True)
class LayoutClusters:
    """K-means centres in standardised feature space, ordered by the smallest layout ID in each cluster."""

    scaler: Scaler
    centres: Sequence[Sequence[float]]

    @classmethod
    def of_sites(cls, layouts: DataFrame, k: int) -> LayoutClusters:
        """Cluster all layouts by their physical attributes, weighting each equally."""
        return cls.of_sites_for_each(layouts, [k])[0]

    @classmethod
    def of_sites_for_each(
        cls, layouts: DataFrame, k_values: Sequence[int]
    ) -> list[LayoutClusters]:
        """Like ``of_sites``, but for several values of k, reusing the scaler and the scaled points."""
        scaler = Scaler.fit(
            layouts, [name for name in CLUSTER_ATTRIBUTES if name in layouts.columns]
        )
        centres_per_k = (
            fit_kmeans_centres(layouts, LAYOUT, scaler.point, k_values)
            if scaler.columns
            else [[] for _ in k_values]
        )
        return [cls(scaler, centres) for centres in centres_per_k]

    @classmethod
    def of_training_rows(
        cls, train: DataFrame, layouts: DataFrame, k: int
    ) -> LayoutClusters:
        """Cluster the training layouts by their attributes, weighting each by its training row count."""
        weighted_df, scaler = fit_layout_scaler(train, layouts)
        return cls(
            scaler,
            (
                fit_kmeans_centres(
                    weighted_df, LAYOUT, scaler.point, [k], TRAIN_ROW_COUNT
                )[0]
                if scaler.columns
                else []
            ),
        )

    @property
    def nearest(self) -> str:
        """SQL expression for a struct of a layout's nearest ``centre`` and its squared ``distance``."""
        return nearest_centre_expr(self.scaler.point, self.centres)

    @property
    def of_unlisted(self) -> int | None:
        """The default cluster for a layout with no known attributes."""
        return nearest_centre_index(self.scaler.origin, self.centres)
