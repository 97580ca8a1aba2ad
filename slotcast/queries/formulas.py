"""Row-level feature queries, one per formula group."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, isnull, lit, try_divide, when

from slotcast.functions import catalogue
from slotcast.functions.catalogue import FORMULAS
from slotcast.functions.column_formulas import derive_columns
from slotcast.functions.sql import quote
from slotcast.operators.lookup import lookup_join
from slotcast.plans.history import RELATIVE_CONGESTION, relative_congestion_expr
from slotcast.plans.layouts import enrich_layouts
from slotcast.schema import CONGESTION, ID, LAYOUT, LAYOUT_TYPE, SCENARIO, SPLIT
from slotcast.sources.tables import Warehouse
from slotcast.streaming.sources import MESSAGE_ID


def layout_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich slots with layout attributes, density and capacity features and type code. Unmatched layouts get nulls."""
    tables = Warehouse(spark, data_dir)
    layouts_df = enrich_layouts(
        tables.layouts,
        [
            *catalogue.DENSITY_FORMULAS,
            *catalogue.CAPACITY_FORMULAS,
            *catalogue.PATH_FORMULAS,
        ],
    )
    return lookup_join(
        tables.slots.select(SPLIT, ID, LAYOUT), layouts_df, LAYOUT
    ).select(SPLIT, ID, *layouts_df.columns)


def efficiency_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each slot's load relative to its layout's chargers, packing stations and floor area."""
    tables = Warehouse(spark, data_dir)
    return _derive_slot_features(
        _join_layouts(tables.slots, tables), catalogue.EFFICIENCY_FORMULAS
    )


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interaction terms between battery, charging, inflow and congestion readings."""
    return _derive_slot_features(
        Warehouse(spark, data_dir).slots, catalogue.INTERACTION_FORMULAS
    )


def workforce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features relating staff count and tenure to robot load and congestion."""
    return _derive_slot_features(
        Warehouse(spark, data_dir).slots, catalogue.WORKFORCE_FORMULAS
    )


def infrastructure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network, noise and vibration stress features and their interaction with congestion."""
    return _derive_slot_features(
        Warehouse(spark, data_dir).slots,
        [*catalogue.INFRASTRUCTURE_FORMULAS, *catalogue.COMPOUND_STRESS_FORMULAS],
    )


def cyclic_hour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the hour of day cyclically so that hours 23 and 0 are adjacent."""
    slots_df = Warehouse(spark, data_dir).slots
    return _derive_slot_features(slots_df, catalogue.cyclic_hour(slots_df.columns))


def mechanics_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute packing saturation, nonlinear growth near full utilisation, aisle stress and travel workload."""
    tables = Warehouse(spark, data_dir)
    return _derive_slot_features(
        _join_layouts(tables.slots, tables), catalogue.MECHANICS_FORMULAS
    )


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load relative to layout size and congestion relative to the scenario mean."""
    tables = Warehouse(spark, data_dir)
    scenario_means_df = tables.slots.groupBy(SPLIT, SCENARIO).agg(
        avg(CONGESTION).alias("scenario_mean")
    )
    slots_df = FORMULAS.derive(
        _join_layouts(tables.slots, tables), catalogue.SITE_LOAD_FORMULAS
    )
    return lookup_join(slots_df, scenario_means_df, [SPLIT, SCENARIO]).selectExpr(
        SPLIT,
        ID,
        *catalogue.SITE_LOAD_FORMULAS,
        f"{relative_congestion_expr('scenario_mean')} AS {RELATIVE_CONGESTION}",
    )


def guarded_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per message, the mechanics, cyclic and workforce features that the narrower feed schema supports."""
    tables = Warehouse(spark, data_dir)
    messages_df = _join_layouts(tables.table("slot_feed"), tables)
    feature_names = [
        *catalogue.MECHANICS_FORMULAS,
        *catalogue.cyclic_hour(messages_df.columns),
        *catalogue.WORKFORCE_FORMULAS,
    ]
    # Saturation has no fallback input columns and is already included in the enriched stream.
    feature_names.remove("saturation_index")
    return _select_derived_features(
        messages_df, feature_names, [MESSAGE_ID, ID]
    ).distinct()


def custom_formula_features(
    spark: SparkSession, data_dir: str, formulas: Mapping[str, Column] | None = None
) -> DataFrame:
    """Evaluate user-defined formulas on each slot and its layout, listing any skipped formulas in ``skipped``.

    Defaults to congestion formulas. The two aisle formulas require ``total_aisle_length``, which most layout tables lack.
    """
    tables, formulas = Warehouse(spark, data_dir), (
        _congestion_formulas() if formulas is None else formulas
    )
    derived_df, skipped_names = derive_columns(
        _join_layouts(tables.slots, tables), formulas
    )
    derived_columns = (quote(name) for name in formulas if name not in skipped_names)
    return derived_df.select(
        SPLIT, ID, *derived_columns, lit(",".join(skipped_names)).alias("skipped")
    )


def _congestion_formulas() -> dict[str, Column]:
    congestion = col(CONGESTION)
    return {
        "load_per_risk": try_divide("jam_load", col("jam_risk") + 1),
        "jam_risk": congestion * (1 + col("low_battery_ratio")),
        "jam_load": col("order_inflow_15m") * congestion / 100,
        "area_stress": when(isnull("area_per_robot"), congestion).otherwise(
            col("area_per_robot") * congestion
        ),
        "area_per_robot": try_divide("floor_area_sqm", col("robot_total") + 1.0),
        "aisle_risk": col("aisle_load") * col("jam_risk"),
        "aisle_load": try_divide("robot_active", col("total_aisle_length") + 0.1),
    }


def _join_layouts(df: DataFrame, tables: Warehouse) -> DataFrame:
    return lookup_join(df, tables.layouts.drop(LAYOUT_TYPE), LAYOUT)


def _derive_slot_features(
    slots_df: DataFrame, feature_names: Collection[str]
) -> DataFrame:
    return _select_derived_features(slots_df, feature_names, [SPLIT, ID])


def _select_derived_features(
    df: DataFrame, feature_names: Collection[str], key_columns: list[str]
) -> DataFrame:
    derived_df = FORMULAS.derive(df, feature_names)
    return derived_df.select(
        *key_columns, *(name for name in feature_names if name in derived_df.columns)
    )
