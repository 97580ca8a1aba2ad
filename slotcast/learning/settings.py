"""Training configuration: boosting hyperparameters and each model's holdout fold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from slotcast.functions.target import TargetScale
from slotcast.operators.folds import N_FOLDS

MEDIAN = 0.5
MAX_BINS = 2**16


@dataclass(frozen=True)
class Settings:
    """Hyperparameters for boosted trees with pinball loss at ``quantile``; the median gives absolute loss.

    Each tree samples a fraction ``input_share`` of the features and ``row_share`` of the rows. Numeric features
    are discretized into at most ``bins`` equal-frequency bins; categorical features get one bin per code.
    If ``patience`` is set, boosting stops after that many consecutive trees fail to lower the validation error,
    and the best model is kept. Otherwise, held-out targets are not used.
    """

    quantile: float = MEDIAN
    scale: TargetScale = TargetScale.LOG
    learning_rate: float = 0.02
    depth: int = 7
    min_leaf_rows: int = 40
    max_rounds: int = 2000
    patience: int | None = None
    input_share: float = 1.0
    bins: int = 255
    row_share: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 < self.quantile < 1:
            raise ValueError("the quantile must lie strictly between 0 and 1")
        if not (0 < self.input_share <= 1 and 0 < self.row_share <= 1):
            raise ValueError("shares of inputs and rows must be above 0 and at most 1")
        if self.learning_rate <= 0:
            raise ValueError("the learning rate must be above 0")
        if (
            min(
                self.depth,
                self.min_leaf_rows,
                self.max_rounds,
                1 if self.patience is None else self.patience,
            )
            < 1
        ):
            raise ValueError(
                "depth, leaf size, patience and the number of trees must be at least 1"
            )
        if not 2 <= self.bins <= MAX_BINS:
            raise ValueError(f"the number of bins must lie between 2 and {MAX_BINS}")

    def quick(self) -> Settings:
        """Return faster settings with the same loss: shallow trees, coarse bins and a high learning rate.

        If ``patience`` is set, early stopping still applies. Otherwise, 40 trees are trained.
        """
        stopping_overrides = (
            {"max_rounds": 40} if self.patience is None else {"patience": 5}
        )
        return replace(self, learning_rate=0.3, depth=4, bins=32, **stopping_overrides)


QUICK_SETTINGS = Settings().quick()


@dataclass(frozen=True)
class FitSpec:
    """Specification of one model, trained on all folds except ``holdout``."""

    settings: Settings
    holdout: int | None = None


def make_fold_fits(settings: Settings, seeds: Sequence[int] = ()) -> list[FitSpec]:
    """Return one ``FitSpec`` per seed and fold. Seeds affect only the learner, never the fold assignment."""
    settings_per_seed = [replace(settings, seed=seed) for seed in seeds] or [settings]
    return [
        FitSpec(seed_settings, fold)
        for seed_settings in settings_per_seed
        for fold in range(N_FOLDS)
    ]
