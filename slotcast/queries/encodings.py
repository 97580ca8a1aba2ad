"""Cross-validation fold assignment and out-of-fold target encoding."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.encoding import PEER_COUNT, TargetEncoder
from slotcast.operators.folds import FOLD, dealt_folds, hashed_fold_expr, packed_folds
from slotcast.operators.lookup import lookup_join
from slotcast.plans.layouts import CLUSTER, LayoutClusters, with_layouts
from slotcast.plans.recipes import ENCODING_SMOOTHING, ENSEMBLE_SEEDS, FEATURES_V3
from slotcast.schema import (
    ID,
    IS_TEST,
    IS_TRAIN,
    LAYOUT,
    SCENARIO,
    SLOT_KEYS,
    SPLIT,
    TARGET,
    TRAIN,
)
from slotcast.sources.tables import Warehouse, with_split
from slotcast.storage import new_temp_path, write_json


def scenario_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training slot's fold, assigning scenarios to five folds round-robin, longest first."""
    train_df = Warehouse(spark, data_dir).train
    return lookup_join(train_df, dealt_folds(train_df, SCENARIO), SCENARIO).select(
        ID, SCENARIO, FOLD
    )


def layout_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training slot's fold, bin-packing layouts into five folds of similar size."""
    train_df = Warehouse(spark, data_dir).train
    return lookup_join(train_df, packed_folds(train_df, LAYOUT), LAYOUT).select(
        ID, LAYOUT, FOLD
    )


def stable_group_folds(
    spark: SparkSession, data_dir: str, seeds: Sequence[int] = ENSEMBLE_SEEDS
) -> DataFrame:
    """Return each slot's fold per seed, hashing its scenario so that assignments stay stable as tables grow."""
    fold_structs = ", ".join(
        f"struct({seed} AS seed, {hashed_fold_expr(SCENARIO, seed)} AS {FOLD})"
        for seed in seeds
    )
    slots_df = Warehouse(spark, data_dir).slots.selectExpr(
        SPLIT, ID, SCENARIO, f"inline(array({fold_structs}))"
    )
    return slots_df.select("seed", SPLIT, ID, SCENARIO, FOLD)


def layout_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each slot's layout as its mean delay, computed out of fold for training slots."""
    slots_df = slots_with_folds(Warehouse(spark, data_dir))
    output_col = "layout_id_target_enc"
    encoder = TargetEncoder.fit(slots_df.where(IS_TRAIN), LAYOUT, TARGET)
    return encoder.encode(slots_df, output_col).select(
        SPLIT, ID, LAYOUT, FOLD, output_col
    )


def smoothed_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each slot's layout out of fold, smoothing layouts with few rows towards the global mean."""
    slots_df = slots_with_folds(Warehouse(spark, data_dir))
    output_col = "target_enc"
    encoder = TargetEncoder.fit(slots_df.where(IS_TRAIN), LAYOUT, TARGET)
    return encoder.encode(slots_df, output_col, ENCODING_SMOOTHING).select(
        SPLIT, ID, LAYOUT, FOLD, PEER_COUNT, output_col
    )


def cluster_target_encoding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply smoothed out-of-fold target encoding to each slot's layout cluster, which also covers unseen layouts.

    Writes a report with the number of test clusters that have no fitted encoding, and their fallback mean.
    """
    output_dir = output_dir or new_temp_path(spark, "cluster_target_encoding")
    tables, (_, output_col, smoothing) = (
        Warehouse(spark, data_dir),
        FEATURES_V3.encoding,
    )
    clusters = LayoutClusters.of_sites(tables.layouts, FEATURES_V3.n_clusters)
    layout_clusters_df = tables.layouts.selectExpr(
        LAYOUT, f"{clusters.nearest}.centre AS {CLUSTER}"
    )
    slots_df = with_layouts(
        slots_with_folds(tables), layout_clusters_df, {CLUSTER: clusters.of_unlisted}
    )
    encoder = TargetEncoder.fit(slots_df.where(IS_TRAIN), CLUSTER, TARGET)
    report = {
        "unfitted_test_clusters": encoder.count_unfitted(slots_df.where(IS_TEST)),
        "fallback_mean": encoder.prior,
    }
    write_json(spark, f"{output_dir}/report.json", report)
    return encoder.encode(slots_df, output_col, smoothing).select(
        SPLIT, ID, LAYOUT, FOLD, CLUSTER, output_col
    )


def slots_with_folds(tables: Warehouse) -> DataFrame:
    """Return the keys and target of all slots, with the scenario fold for training slots."""
    folds_df = with_split(dealt_folds(tables.train, SCENARIO), TRAIN)
    return lookup_join(
        tables.slots.select(SPLIT, *SLOT_KEYS, TARGET), folds_df, [SPLIT, SCENARIO]
    )
