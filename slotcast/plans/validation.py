"""Data quality checks to run on the slot tables before training."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slotcast.functions.sql import double_array
from slotcast.operators.encoding import filter_unseen_keys
from slotcast.operators.lookup import lookup_join, create_local_table
from slotcast.plans.history import scenario_panel
from slotcast.schema import (
    ID,
    IS_TRAIN,
    LAYOUT,
    MEASURES,
    SCENARIO,
    SLOTS_PER_SCENARIO,
    SPLIT,
    TARGET,
    TEST,
    TRAIN,
)
from slotcast.session import run_concurrently
from slotcast.sources.tables import union_splits
from slotcast.storage import checkpoint_with_metric

log = logging.getLogger(__name__)

# Slot-level and scenario-level rules. Each maps to a SQL condition that is true on a violation.
_SLOT_RULES = {
    "unlisted_layout": "listed IS NULL",
    "repeats_previous": "is_repeat",
    "target_missing": f"{IS_TRAIN} AND {TARGET} IS NULL",
    "target_negative": f"{TARGET} < 0",
}
_SCENARIO_RULES = {
    f"not_{SLOTS_PER_SCENARIO}_slots": f"slots.n_rows != {SLOTS_PER_SCENARIO}",
    "several_layouts": "several_layouts",
    "scenario_in_both": "in_both",
}
_TRAIN_ONLY_RULES = ("target_missing", "target_negative")


class KeyConstraintError(ValueError):
    """Raised when a key used by joins and windows has null or duplicate values."""


def require_unique(rows: DataFrame, key: str, table: str) -> None:
    if (
        invalid_key_count := rows.groupBy(key)
        .count()
        .where(f"{key} IS NULL OR count > 1")
        .count()
    ):
        raise KeyConstraintError(
            f"{table} has {invalid_key_count} null or repeated values of {key}"
        )


def validate_slots(
    train_df: DataFrame, test_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Count the slots and scenarios that violate each rule, per split. Raise on null or duplicate keys."""
    spark = train_df.sparkSession
    key_checks = [
        (train_df, ID, "the train table"),
        (test_df, ID, "the test table"),
        (layouts_df, LAYOUT, "the layout table"),
    ]
    run_concurrently(spark, [partial(require_unique, *check) for check in key_checks])
    if mismatched_columns := sorted(
        (set(train_df.columns) ^ set(test_df.columns)) - {TARGET}
    ):
        log.warning(
            "only one slot table has these measures: %s", ", ".join(mismatched_columns)
        )

    violation_exprs = [
        f"named_struct('rule_name', '{rule}', 'slots', {rule})" for rule in _SLOT_RULES
    ] + [
        f"named_struct('rule_name', '{rule}', 'slots', if({condition}, slots, NULL))"
        for rule, condition in _SCENARIO_RULES.items()
    ]
    violations_df = (
        _summarise_scenarios(union_splits(train_df, test_df), layouts_df)
        .selectExpr(SPLIT, f"inline(array({', '.join(violation_exprs)}))")
        .select(SPLIT, "rule_name", "slots.*")
    )
    zero_count_rows = [
        (split, rule, 0)
        for split in (TRAIN, TEST)
        for rule in (*_SLOT_RULES, *_SCENARIO_RULES)
        if split == TRAIN or rule not in _TRAIN_ONLY_RULES
    ]
    zero_counts_df = create_local_table(
        spark, zero_count_rows, f"{SPLIT} string, rule_name string, n_rows long"
    )
    return (
        violations_df.where("n_rows > 0")
        .unionByName(zero_counts_df, allowMissingColumns=True)
        .groupBy(SPLIT, "rule_name")
        .agg(
            *map(
                expr,
                [
                    "sum(n_rows) AS n_rows",
                    "count(first_id) AS n_scenarios",
                    "min(first_id) AS first_id",
                ],
            )
        )
    )


def _summarise_scenarios(slots_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    def build_summary_expr(condition: str) -> str:
        return f"struct(count_if({condition}) AS n_rows, min(if({condition}, {ID}, NULL)) AS first_id)"

    measures_expr = double_array(name for name in MEASURES if name in slots_df.columns)
    panel = scenario_panel(
        slots_df.selectExpr("*", f"{measures_expr} AS measures"), reach=1
    )
    flagged_df = panel.with_columns(
        {"is_repeat": f"measures = {panel.lag('measures')}"}
    ).rows
    return (
        _with_listed_flag(flagged_df, layouts_df)
        .groupBy(SPLIT, SCENARIO)
        .agg(
            expr(f"{build_summary_expr('true')} AS slots"),
            expr(f"min({LAYOUT}) != max({LAYOUT}) AS several_layouts"),
            *(
                expr(f"{build_summary_expr(condition)} AS {rule}")
                for rule, condition in _SLOT_RULES.items()
            ),
        )
        .selectExpr("*", f"count(*) OVER (PARTITION BY {SCENARIO}) > 1 AS in_both")
    )


def audit_unseen_keys(
    train_df: DataFrame, test_df: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Return the layouts and scenarios in ``test_df`` but not in ``train_df``, with affected test row counts."""
    pair_counts_df, total_rows = checkpoint_with_metric(
        test_df.groupBy(LAYOUT, SCENARIO).count(), "sum(count)"
    )
    flagged_df = _with_listed_flag(pair_counts_df, layouts_df)
    agg_exprs = expr("sum(count) AS n_rows"), expr(
        "sum(nvl2(listed, 0, count)) AS n_unlisted_rows"
    )

    def summarise_unseen_keys(key: str) -> DataFrame:
        key_counts_df = flagged_df.groupBy(key).agg(*agg_exprs)
        return filter_unseen_keys(key_counts_df, train_df, key).selectExpr(
            f"'{key}' AS key_name",
            f"{key} AS key_value",
            "n_rows",
            f"n_rows / {total_rows}L AS row_share",
            "n_unlisted_rows",
        )

    return summarise_unseen_keys(LAYOUT).union(summarise_unseen_keys(SCENARIO))


def _with_listed_flag(slots_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    return lookup_join(
        slots_df, layouts_df.selectExpr(LAYOUT, "true AS listed"), LAYOUT
    )
