"""Missing-value flags and imputation for the measure columns."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from slotcast.operators.fill import as_filled_matrix
from slotcast.operators.impute import FLAG_SUFFIX, add_missing_flags, count_nulls
from slotcast.operators.lookup import create_local_table
from slotcast.operators.profiling import missing_counts
from slotcast.plans.feature_table import fit_features, write_feature_tables
from slotcast.plans.recipes import FILLED_MEASURES
from slotcast.schema import ID, IS_TEST, IS_TRAIN, MEASURES, SPLIT, TEST, TRAIN
from slotcast.session import run_concurrently
from slotcast.sources.tables import Warehouse, union_splits
from slotcast.storage import new_temp_path, scratch_folder, write_table

MEDIAN_RANK_ERROR = 0.001


def missing_flags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both splits with a flag for each measure that has nulls in training, and return the flags set per slot."""
    tables, output_dir = Warehouse(spark, data_dir), output_dir or new_temp_path(
        spark, "missing_flags"
    )
    measures = [name for name in MEASURES if name in tables.slots.columns]
    null_cols = [
        row.column_name
        for row in missing_counts(tables.train, measures)
        .where("n_missing > 0")
        .collect()
    ]

    def write_split(slots: DataFrame, split: str) -> DataFrame:
        return write_table(
            add_missing_flags(slots, null_cols),
            f"{output_dir}/{split}",
            dictionaries=False,
        )

    train, test = run_concurrently(
        spark,
        [
            partial(write_split, tables.train, TRAIN),
            partial(write_split, tables.test, TEST),
        ],
    )
    flags_sql = ", ".join(
        f"if({flag} = 1, '{flag}', NULL)"
        for flag in sorted(name + FLAG_SUFFIX for name in null_cols)
    )
    summary_exprs = (
        f"{len(null_cols)} AS n_flags",
        "size(names) AS flags_set",
        "array_join(names, ',') AS flag_names",
    )
    return (
        union_splits(train, test)
        .selectExpr(
            SPLIT,
            ID,
            f"array_compact(CAST(array({flags_sql}) AS array<string>)) AS names",
        )
        .selectExpr(SPLIT, ID, *summary_exprs)
    )


def impute_measures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each slot's measures, with nulls imputed from its scenario and then with exact training medians."""
    tables = Warehouse(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "impute_measures")
    _, imputed = fit_features(
        FILLED_MEASURES, tables.train, tables.test, None, output_dir
    )
    return imputed.select(sorted(imputed.names)).to_array("measures", keep=[SPLIT, ID])


def approx_median_impute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both splits imputed with approximate medians, and return each measure's fill value and fill counts."""
    tables = Warehouse(spark, data_dir)
    output_dir = output_dir or new_temp_path(spark, "approx_median_impute")
    recipe = replace(FILLED_MEASURES, median_rank_error=MEDIAN_RANK_ERROR)
    with scratch_folder(spark) as scratch_dir:
        model, imputed = fit_features(
            recipe, tables.train, tables.test, None, scratch_dir
        )
        write_feature_tables(model, imputed, output_dir)
        before_medians = as_filled_matrix(imputed.frame, imputed.names)
        train_nulls, train_remaining = count_nulls(before_medians.where(IS_TRAIN))
        test_nulls, test_remaining = count_nulls(before_medians.where(IS_TEST))
    n_series_filled = train_nulls + test_nulls - train_remaining - test_remaining
    return create_local_table(
        spark,
        zip(
            imputed.names,
            model.imputer.medians.values(),
            n_series_filled,
            train_remaining,
            test_remaining,
        ),
        "feature string, fill_value double, n_series_filled long, n_train_left long, n_test_left long",
    )
