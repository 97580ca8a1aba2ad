"""Build model features from raw slots according to a recipe.

All state learned from the training data is fitted on narrow aggregates first. The wide rows are then
shuffled once, by scenario, and the joins, feature derivation and null filling all run in that single pass.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg

from slotcast.functions.catalogue import FORMULAS, cyclic_hour
from slotcast.functions.sql import (
    double_array,
    nan_to_null,
    get_numeric_columns,
    with_columns,
)
from slotcast.operators.encoding import (
    PEER_COUNT,
    TargetEncoder,
    build_text_vocabulary,
    with_text_codes,
)
from slotcast.operators.fill import fill_within_series
from slotcast.operators.folds import FOLD, dealt_folds, hashed_fold_expr
from slotcast.operators.impute import Imputer
from slotcast.operators.lookup import (
    lookup_join,
    require_unique_key,
    create_local_table,
)
from slotcast.operators.matrix import Matrix
from slotcast.operators.panel import Panel
from slotcast.operators.series import stat_aggregates
from slotcast.plans import history
from slotcast.plans.layouts import (
    CLUSTER,
    GROUP,
    LayoutClusters,
    enrich_layouts,
    compute_layout_factors,
    with_layouts,
)
from slotcast.plans.recipes import FeatureRecipe
from slotcast.schema import (
    CONGESTION,
    ID,
    IS_TRAIN,
    LAYOUT,
    SCENARIO,
    SLOT_KEYS,
    SPLIT,
    TARGET,
    TEST,
    TRAIN,
)
from slotcast.session import run_concurrently
from slotcast.sources.score_files import write_feature_lists
from slotcast.sources.tables import union_splits, with_split
from slotcast.storage import checkpoint, read_json, write_json, write_table

log = logging.getLogger(__name__)

_INTEGER_INPUT_TYPES = {history.TIME_INDEX: pa.int64(), GROUP: pa.int32()}


@dataclass(frozen=True)
class FeatureModel:
    """The fitted state of a recipe, used to compute the same features for new slots.

    ``measures`` and ``texts`` list the raw numeric and string feature columns. ``layouts`` and ``scenarios``
    are feature lookup tables, and ``unlisted`` holds the default cluster and group for unknown layouts.
    ``folds`` holds the folds used to fit ``encoder``, and ``vocabulary`` maps each training string to its code.
    """

    recipe: FeatureRecipe
    measures: Sequence[str]
    texts: Sequence[str]
    layouts: DataFrame | None = None
    unlisted: dict[str, int] | None = None
    scenarios: DataFrame | None = None
    encoder: TargetEncoder | None = None
    imputer: Imputer | None = None
    folds: DataFrame | None = None
    vocabulary: DataFrame | None = None

    @property
    def categorical(self) -> tuple[str, ...]:
        """Names of the unordered categorical features. May include features the recipe does not produce."""
        return (*self.recipe.categories, *self.texts)

    def transform(self, slots: DataFrame) -> Matrix:
        """Build the feature matrix for scoring. Missing raw feature columns are treated as null.

        Rows whose ``SPLIT`` marks them as training data get out-of-fold target encodings.
        """
        missing_columns = {
            name: "double(NULL)"
            for name in (*self.measures, *self.texts)
            if name not in slots.columns
        }
        slots = with_columns(nan_to_null(slots), missing_columns)
        slots = slots if SPLIT in slots.columns else with_split(slots, TEST)
        if self.encoder and self.recipe.fold_seed is not None:
            slots = with_hashed_folds(
                slots, _fold_group_column(slots), self.recipe.fold_seed
            )
        return self.imputer.complete(
            self.derive(slots if self.folds is None else slots.drop(FOLD), self.folds)
        )

    def count_unfitted(self, test: DataFrame) -> int | None:
        """Count the ``test`` layouts or clusters that fall back to the global mean. Return None without an encoder."""
        if self.encoder is None:
            return None
        keys = with_split(test.select(LAYOUT).distinct(), TEST)
        return self.encoder.count_unfitted(
            with_layouts(keys, self.layouts, self.unlisted) if self.layouts else keys
        )

    def count_texts(self) -> dict[str, int]:
        """Count the distinct non-null training values of each string feature."""
        counts = (
            dict(self.vocabulary.groupBy("_column").count().collect())
            if self.texts
            else {}
        )
        return {
            name: counts.get(position, 0) for position, name in enumerate(self.texts)
        }

    def save(self, spark: SparkSession, folder: str) -> None:
        tables = {
            name: getattr(self, name)
            for name in ("layouts", "scenarios", "folds", "vocabulary")
        }
        tables["peers"] = self.encoder and self.encoder.peers
        tables = {name: table for name, table in tables.items() if table is not None}
        for name, table in tables.items():
            write_table(table, f"{folder}/{name}")
        state = {
            "recipe": asdict(self.recipe),
            "measures": self.measures,
            "texts": self.texts,
            "unlisted": self.unlisted,
            "encoded_key": self.encoder and self.encoder.key,
            "prior": self.encoder and self.encoder.prior,
            "imputer": asdict(self.imputer),
            "tables": list(tables),
        }
        write_json(spark, f"{folder}/features.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureModel:
        state = read_json(spark, f"{folder}/features.json")
        if state is None:
            raise FileNotFoundError(f"no saved features in {folder}")
        recipe = FeatureRecipe.from_document(state["recipe"])
        tables = {
            name: spark.read.parquet(f"{folder}/{name}") for name in state["tables"]
        }
        return cls(
            recipe,
            state["measures"],
            state["texts"],
            tables.get("layouts"),
            state["unlisted"],
            tables.get("scenarios"),
            (
                TargetEncoder(state["encoded_key"], tables["peers"], state["prior"])
                if "peers" in tables
                else None
            ),
            Imputer(**state["imputer"]),
            tables.get("folds"),
            tables.get("vocabulary"),
        )

    def derive(self, slots: DataFrame, folds: DataFrame | None = None) -> Matrix:
        """Compute all features from the unfilled values, then fill nulls within each scenario."""
        recipe = self.recipe
        raw_cols = [*self.measures, *self.texts]
        encoded_df = with_text_codes(slots, self.vocabulary, self.texts)
        panel = history.scenario_panel(
            encoded_df, max([history.LOOKBACK_ROWS, *recipe.spans])
        ).in_bounded_tasks()
        # Pack into an array to keep rows narrow in the window stages. Packing earlier would shuffle some columns twice.
        panel = panel.with_columns({"_own_inputs": double_array(raw_cols)})
        if SCENARIO in slots.columns:
            panel = history.with_history(
                panel, recipe.history, recipe.lagged, recipe.rolled, recipe.spans
            )
        # Joins and projections have a per-column cost on every row, so pack the history features into one array.
        history_cols = self._derived_names(panel, slots)
        panel = panel.with_columns({"_history": double_array(history_cols)})
        panel = self._with_scenario_columns(panel, slots, folds).transform(
            self._with_slot_columns
        )

        passthrough_cols = panel.present([SPLIT, *SLOT_KEYS, TARGET, FOLD])
        derived_cols = self._derived_names(panel, slots)
        col_groups = groupby(derived_cols, history_cols.__contains__)
        arrays = [
            "_own_inputs",
            *(
                "_history" if is_packed else double_array(names)
                for is_packed, names in col_groups
            ),
        ]
        return fill_within_series(
            panel,
            f"concat({', '.join(arrays)})",
            raw_cols + derived_cols,
            passthrough_cols,
        )

    def _derived_names(self, panel: Panel, slots: DataFrame) -> list[str]:
        source_cols = {*slots.columns, SPLIT, *SLOT_KEYS, TARGET, FOLD} - {
            *self.recipe.history
        }
        return [
            name
            for name in panel.frame.columns
            if name not in source_cols and not name.startswith("_")
        ]

    def _with_scenario_columns(
        self, panel: Panel, slots: DataFrame, folds: DataFrame | None
    ) -> Panel:
        """Add the scenario statistics, fold and per-series mean congestion in a single join."""
        recipe = self.recipe
        has_scenarios = SCENARIO in slots.columns
        needs_ratio = (
            has_scenarios
            and history.RELATIVE_CONGESTION in recipe.history
            and CONGESTION in slots.columns
        )
        agg_exprs = [avg(CONGESTION).alias("_own_mean")] if needs_ratio else []
        if has_scenarios and recipe.own_summaries:
            agg_exprs += stat_aggregates(
                panel.present(recipe.summarised), label="scenario"
            )
        if not agg_exprs and self.scenarios is None and folds is None:
            return panel
        lookup_df = (
            slots.groupBy(*panel.keys).agg(*agg_exprs)
            if agg_exprs
            else slots.select(*panel.keys).distinct()
        )
        if self.scenarios is not None:
            lookup_df = lookup_df.join(self.scenarios, SCENARIO, "left")
        if folds is not None:
            lookup_df = lookup_df.join(
                with_split(folds, TRAIN), list(panel.keys), "left"
            )
        ratio_exprs = (
            {history.RELATIVE_CONGESTION: history.relative_congestion_expr("_own_mean")}
            if needs_ratio
            else {}
        )
        return panel.join_series(lookup_df).with_columns(ratio_exprs)

    def _with_slot_columns(self, slots: DataFrame) -> DataFrame:
        recipe = self.recipe
        if self.layouts is not None:
            slots = with_layouts(slots, self.layouts, self.unlisted)
        hour_formulas = cyclic_hour(self.measures) if recipe.cyclic_hour else ()
        slots = FORMULAS.derive(slots, [*recipe.slot_formulas, *hour_formulas])
        if self.encoder is None:
            return slots
        return self.encoder.encode(
            slots, recipe.encoding.name, recipe.encoding.smoothing
        ).drop(PEER_COUNT)


def fit_features(
    recipe: FeatureRecipe,
    train: DataFrame,
    test: DataFrame | None,
    layouts: DataFrame | None,
    work_dir: str,
    with_folds: bool = False,
) -> tuple[FeatureModel, Matrix]:
    """Fit a recipe on ``train`` and return the fitted model and the feature matrix for both splits.

    The matrix includes ``SPLIT``, the slot keys, the target and, if requested or used by the recipe, the scenario
    ``FOLD``. It is materialized in ``work_dir``. Test rows never affect the fitted state or the training rows.
    """
    slots = union_splits(train, test)
    reserved_cols = {SPLIT, *SLOT_KEYS, TARGET, *recipe.history}
    numeric_cols = get_numeric_columns(slots, excluding=reserved_cols)
    text_cols = [
        name
        for name, dtype in slots.dtypes
        if recipe.text_inputs and dtype == "string" and name not in reserved_cols
    ]

    if recipe.fold_seed is not None:
        slots = with_hashed_folds(slots, _fold_group_column(slots), recipe.fold_seed)
    uses_layouts = (
        recipe.layout_formulas and layouts is not None and LAYOUT in slots.columns
    )
    needs_fold_table = (with_folds or recipe.encoding) and recipe.fold_seed is None
    (layout_features, layout_defaults), folds, vocabulary = run_concurrently(
        train.sparkSession,
        [
            lambda: (
                _fit_layouts(recipe, train, layouts) if uses_layouts else (None, None)
            ),
            lambda: (
                dealt_folds(train, _fold_group_column(slots))
                if needs_fold_table
                else None
            ),
            lambda: (
                build_text_vocabulary(slots.where(IS_TRAIN), text_cols)
                if text_cols
                else None
            ),
        ],
    )
    model = FeatureModel(
        recipe,
        numeric_cols,
        text_cols,
        layout_features,
        layout_defaults,
        vocabulary=vocabulary,
    )
    summary_cols = [name for name in recipe.summarised if name in numeric_cols]
    if summary_cols and SCENARIO in slots.columns and not recipe.own_summaries:
        model = replace(
            model, scenarios=history.scenario_stats(train, [SCENARIO], summary_cols)
        )
    if recipe.encoding:
        model = _fit_encoder(model, slots.where(IS_TRAIN), folds)

    materialize = partial(
        write_table,
        path=f"{work_dir}/series_filled",
        dictionaries=False,
        compact=True,
        effort=3,
    )
    filled = model.derive(slots, folds).transform(materialize)
    imputer = Imputer.fit(
        filled.where(IS_TRAIN), recipe.flags, recipe.median_rank_error
    )
    return replace(model, imputer=imputer), imputer.complete(filled)


def with_hashed_folds(slots: DataFrame, group_col: str, seed: int) -> DataFrame:
    """Assign each training row a fold by hashing ``group_col``. Other rows get a null fold."""
    return with_columns(
        slots, {FOLD: f"if({IS_TRAIN}, {hashed_fold_expr(group_col, seed)}, NULL)"}
    )


def _fold_group_column(slots: DataFrame) -> str:
    return SCENARIO if SCENARIO in slots.columns else ID


def _fit_layouts(
    recipe: FeatureRecipe, train: DataFrame, layouts: DataFrame
) -> tuple[DataFrame, dict[str, int]]:
    """Build one lookup table with all per-layout features, so the slots need only one join.

    Also returns the default cluster and group for layouts missing from the table.
    """

    def build_layout_features() -> DataFrame:
        features_df = enriched_df = enrich_layouts(
            require_unique_key(layouts, LAYOUT), recipe.layout_formulas
        )
        for source_df, factor_names in (
            (layouts, recipe.raw_factors),
            (enriched_df, recipe.derived_factors),
        ):
            if factor_names:
                features_df = features_df.join(
                    compute_layout_factors(source_df, factor_names), LAYOUT
                )
        return features_df

    def fit_clusters() -> dict[str, LayoutClusters]:
        fitted = {}
        if recipe.n_clusters:
            fitted[CLUSTER] = LayoutClusters.of_sites(layouts, recipe.n_clusters)
        if recipe.n_groups:
            fitted[GROUP] = LayoutClusters.of_training_rows(
                train, layouts, recipe.n_groups
            )
        return {
            name: clusters
            for name, clusters in fitted.items()
            if clusters.scaler.columns
        }

    lookup_df, clusterings = run_concurrently(
        train.sparkSession, [build_layout_features, fit_clusters]
    )
    lookup_df = with_columns(
        lookup_df,
        {name: f"{clusters.nearest}.centre" for name, clusters in clusterings.items()},
    )
    return checkpoint(lookup_df), {
        name: clusters.of_unlisted for name, clusters in clusterings.items()
    }


def _fit_encoder(
    model: FeatureModel, train: DataFrame, folds: DataFrame | None
) -> FeatureModel:
    """Fit the target encoder on the recipe's key, falling back to the layout ID if that column is unavailable."""
    key, output_col, _ = model.recipe.encoding
    if key not in train.columns:
        if LAYOUT not in train.columns:
            log.warning("skipped %s, as the slots have no %s", output_col, LAYOUT)
            return model
        if model.layouts is not None and key in model.layouts.columns:
            train = lookup_join(train, model.layouts.select(LAYOUT, key), LAYOUT)
        else:
            log.warning(
                "there is no %s, so %s encodes the target by %s",
                key,
                output_col,
                LAYOUT,
            )
            key = LAYOUT
    train_with_folds = (
        train if folds is None else lookup_join(train, folds, _fold_group_column(train))
    )
    return replace(
        model, encoder=TargetEncoder.fit(train_with_folds, key, TARGET), folds=folds
    )


def write_feature_tables(
    model: FeatureModel, inputs: Matrix, output_dir: str
) -> DataFrame:
    """Write the ``train`` and ``test`` tables, one column per feature, and the ordered feature list ``inputs``.

    Returns the union of both tables as read back from storage, with a ``SPLIT`` column.
    """
    spark = inputs.frame.sparkSession
    key_cols = [name for name in SLOT_KEYS if name in inputs.frame.columns]
    dtypes = {
        name: dtype
        for name, dtype in _INTEGER_INPUT_TYPES.items()
        if name not in model.measures
    }
    feature_list_df = create_local_table(
        spark, enumerate(inputs.names), "position int, feature string"
    )

    def write_split(split: str, passthrough_cols: list[str]) -> DataFrame:
        split_df = inputs.where(f"{SPLIT} = '{split}'").to_columns(
            passthrough_cols, dtypes, model.imputer.flags
        )
        return write_table(
            split_df, f"{output_dir}/{split}", dictionaries=False, compact=True
        )

    train, test, _ = run_concurrently(
        spark,
        [
            lambda: write_split(TRAIN, [*key_cols, TARGET]),
            lambda: write_split(TEST, key_cols),
            lambda: write_feature_lists(
                feature_list_df, "position", f"{output_dir}/inputs"
            ),
        ],
    )
    return union_splits(train, test)
