"""Declarative feature and training configuration for each forecast version."""

from dataclasses import dataclass, replace
from enum import Enum
from typing import NamedTuple

from slotcast.functions.catalogue import (
    CAPACITY_FORMULAS,
    DENSITY_FORMULAS,
    EFFICIENCY_FORMULAS,
    INFRASTRUCTURE_FORMULAS,
    INTERACTION_FORMULAS,
    MECHANICS_FORMULAS,
    PATH_FORMULAS,
    SITE_LOAD_FORMULAS,
    WORKFORCE_FORMULAS,
)
from slotcast.functions.target import TargetScale
from slotcast.learning.settings import Settings
from slotcast.plans import history
from slotcast.plans.layouts import (
    CLUSTER,
    DERIVED_FACTORS,
    GROUP,
    RAW_FACTORS,
    TYPE_CODE,
)
from slotcast.schema import LAGGED_SIGNALS, LAYOUT, SCENARIO, SIGNALS

ENSEMBLE_SEEDS = (42, 10, 2026)
ENCODING_SMOOTHING = 10.0

# Workforce and infrastructure features whose importance is tracked in the run report.
WATCHLIST = (
    "human_robot_density",
    "worker_avg_tenure_months",
    "low_tenure_risk",
    "staff_x_low_tenure",
    "network_bottleneck",
    "latency_per_active_robot",
    "floor_vibration_idx",
    "ambient_noise_db",
    "sensor_noise_stress",
    "infra_stability_risk",
)


class TargetEncodingConfig(NamedTuple):
    """Out-of-fold mean target encoding of ``key``. ``smoothing`` is the weight of the global mean, in rows."""

    key: str
    name: str
    smoothing: float = 0.0


@dataclass(frozen=True)
class FeatureRecipe:
    """Features to add to the raw numeric columns. The default recipe only imputes those and flags missing values."""

    # Layout features. The layout table is ignored when there are no layout formulas.
    layout_formulas: tuple[str, ...] = ()
    raw_factors: tuple[str, ...] = ()
    derived_factors: tuple[str, ...] = ()
    n_clusters: int = 0
    n_groups: int = 0
    # Encoded columns that, when present, are treated as unordered categories rather than as numbers.
    categories: tuple[str, ...] = (TYPE_CODE, CLUSTER, GROUP)
    # Slot features.
    slot_formulas: tuple[str, ...] = ()
    cyclic_hour: bool = False
    text_inputs: bool = False
    # Time-series features within each scenario.
    history: tuple[str, ...] = ()
    lagged: tuple[str, ...] = ()
    rolled: tuple[str, ...] = ()
    spans: tuple[int, ...] = ()
    summarised: tuple[str, ...] = ()
    # Compute scenario statistics per split. Otherwise they come from training data and unseen scenarios get medians.
    own_summaries: bool = False
    # Target encoding.
    encoding: TargetEncodingConfig | None = None
    # With a seed, folds are hashed rather than balanced, so assignments stay stable as the tables grow.
    fold_seed: int | None = None
    # Missing values.
    flags: bool = True
    median_rank_error: float = 0.0

    @classmethod
    def from_document(cls, document: dict) -> "FeatureRecipe":
        fields = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in document.items()
        }
        return cls(
            **fields
            | {
                "encoding": fields["encoding"]
                and TargetEncodingConfig(*fields["encoding"])
            }
        )


def _without(names: tuple[str, ...], *excluded: str) -> tuple[str, ...]:
    return tuple(name for name in names if name not in excluded)


_STRESS_FORMULAS = (*WORKFORCE_FORMULAS, *INFRASTRUCTURE_FORMULAS)

FILLED_MEASURES = FeatureRecipe(flags=False)
FEATURES_V1 = FeatureRecipe(
    slot_formulas=_without(
        tuple(INTERACTION_FORMULAS), "battery_stress", "battery_risk"
    ),
    lagged=_without(LAGGED_SIGNALS, "battery_mean"),
    summarised=_without(SIGNALS, "battery_mean"),
)
_BASE_LAYOUT_RECIPE = FeatureRecipe(
    layout_formulas=tuple(DENSITY_FORMULAS),
    slot_formulas=(*INTERACTION_FORMULAS, *EFFICIENCY_FORMULAS),
    lagged=LAGGED_SIGNALS,
    rolled=SIGNALS,
    spans=history.ROLLING_SPANS,
    summarised=SIGNALS,
)
FEATURES_V2 = replace(
    _BASE_LAYOUT_RECIPE,
    spans=(3, 4),
    n_groups=6,
    encoding=TargetEncodingConfig(LAYOUT, "layout_id_target_enc"),
)
FEATURES_V3 = replace(
    _BASE_LAYOUT_RECIPE,
    layout_formulas=(*DENSITY_FORMULAS, *PATH_FORMULAS),
    history=(history.TIME_INDEX, history.CUMULATIVE_INFLOW, history.PERSISTENCE),
    n_clusters=10,
    encoding=TargetEncodingConfig(
        CLUSTER, "layout_cluster_target_enc", ENCODING_SMOOTHING
    ),
)
FEATURES_V4 = replace(
    FEATURES_V3,
    slot_formulas=(
        *FEATURES_V3.slot_formulas,
        *(name for name in _STRESS_FORMULAS if name in WATCHLIST),
    ),
)
FEATURES_V5 = replace(
    FEATURES_V3,
    slot_formulas=(*FEATURES_V3.slot_formulas, *_STRESS_FORMULAS, *SITE_LOAD_FORMULAS),
    history=(*FEATURES_V3.history, history.RELATIVE_CONGESTION),
    n_clusters=15,
    text_inputs=True,
    encoding=None,
)
FEATURES_V7 = replace(
    FEATURES_V5,
    history=(*FEATURES_V5.history, history.HALF_HOUR_MEAN, history.INFLOW_GRADIENT),
    cyclic_hour=True,
    raw_factors=RAW_FACTORS,
)
FEATURES_V10 = replace(
    _BASE_LAYOUT_RECIPE,
    layout_formulas=(*DENSITY_FORMULAS, *CAPACITY_FORMULAS),
    derived_factors=DERIVED_FACTORS,
    categories=(),
    slot_formulas=(
        *SITE_LOAD_FORMULAS,
        *_without(
            _STRESS_FORMULAS,
            "low_tenure_risk",
            "staff_x_low_tenure",
            "latency_per_active_robot",
            "infra_stability_risk",
        ),
        *MECHANICS_FORMULAS,
    ),
    history=(
        history.TIME_INDEX,
        history.CUMULATIVE_INFLOW,
        history.VELOCITY,
        history.RELATIVE_CONGESTION,
    ),
)


class FeatureSelection(Enum):
    """Strategy for selecting the features to retrain on after the initial training pass."""

    NONE = "keep the first models"
    USED_FLAGS = "drop the missing-value flags that are hardly used"
    TOP = "keep the most important inputs"
    PERMUTATION = "keep the inputs whose shuffling hurts most"


@dataclass(frozen=True)
class ForecastRecipe:
    name: str
    features: FeatureRecipe
    settings: Settings
    selection: FeatureSelection = FeatureSelection.NONE
    importance: str = "splits"
    seeds: tuple[int, ...] = (42,)
    fold_group: str = SCENARIO
    watchlist: tuple[str, ...] = ()
    report_sections: tuple[str, ...] = ()
    keeps_submissions: bool = True

    def quick(self) -> "ForecastRecipe":
        return replace(self, settings=self.settings.quick())


_MEDIAN_SETTINGS = Settings(
    learning_rate=0.01, max_rounds=3000, patience=150, input_share=0.85
)
_ABOVE_MEDIAN_SETTINGS = replace(_MEDIAN_SETTINGS, quantile=0.55, input_share=0.7)
# Subsample 90% of the features, since otherwise the seed would have no effect.
_DEEP_SETTINGS = Settings(
    quantile=0.55,
    learning_rate=0.015,
    depth=8,
    max_rounds=3000,
    patience=150,
    input_share=0.9,
)
_DEEP_RAW_SETTINGS = replace(_DEEP_SETTINGS, scale=TargetScale.RAW)
_SHALLOW_RAW_SETTINGS = replace(
    _DEEP_RAW_SETTINGS,
    quantile=0.52,
    depth=6,
    min_leaf_rows=64,
    input_share=1.0,
    row_share=0.8,
)

FORECASTS = {
    recipe.name: recipe
    for recipe in (
        ForecastRecipe(
            "v1",
            FEATURES_V1,
            replace(
                _MEDIAN_SETTINGS, learning_rate=0.03, max_rounds=1500, patience=100
            ),
            keeps_submissions=False,
        ),
        ForecastRecipe(
            "v2",
            FEATURES_V2,
            _MEDIAN_SETTINGS,
            FeatureSelection.USED_FLAGS,
            report_sections=("top40", "layout"),
        ),
        ForecastRecipe(
            "v3", FEATURES_V3, _ABOVE_MEDIAN_SETTINGS, FeatureSelection.USED_FLAGS
        ),
        ForecastRecipe(
            "v4",
            FEATURES_V4,
            _ABOVE_MEDIAN_SETTINGS,
            FeatureSelection.USED_FLAGS,
            watchlist=WATCHLIST,
        ),
        ForecastRecipe("v5", FEATURES_V5, _DEEP_SETTINGS, importance="gain_share"),
        ForecastRecipe(
            "v6", FEATURES_V5, _DEEP_RAW_SETTINGS, FeatureSelection.TOP, "gain_share"
        ),
        ForecastRecipe(
            "v7",
            FEATURES_V7,
            _SHALLOW_RAW_SETTINGS,
            FeatureSelection.PERMUTATION,
            "gain_share",
        ),
        ForecastRecipe(
            "v8",
            FEATURES_V5,
            _DEEP_RAW_SETTINGS,
            FeatureSelection.TOP,
            "gain_share",
            ENSEMBLE_SEEDS,
        ),
        ForecastRecipe(
            "v9",
            FEATURES_V5,
            _DEEP_SETTINGS,
            FeatureSelection.TOP,
            "gain_share",
            ENSEMBLE_SEEDS,
        ),
        ForecastRecipe(
            "v10",
            FEATURES_V10,
            replace(_MEDIAN_SETTINGS, learning_rate=0.02, max_rounds=2000),
            FeatureSelection.TOP,
            seeds=ENSEMBLE_SEEDS,
            fold_group=LAYOUT,
        ),
        # Raw columns only, with all string columns treated as categorical.
        ForecastRecipe(
            "plain",
            replace(FILLED_MEASURES, text_inputs=True),
            _DEEP_SETTINGS,
            importance="gain_share",
        ),
    )
}
