"""Transforms for fitting a non-negative, long-tailed target."""

from enum import Enum

import numpy as np

from slotcast.functions.sql import clip_lower


class TargetScale(str, Enum):
    """Target transform. Both scales clip negative targets and predictions to 0; ``LOG`` also applies ``log1p``."""

    RAW = "raw"
    LOG = "log"

    def forward(self, target: np.ndarray) -> np.ndarray:
        clipped = np.maximum(target, 0.0)
        return np.log1p(clipped) if self == TargetScale.LOG else clipped

    def inverse(self, score: np.ndarray) -> np.ndarray:
        return np.maximum(np.expm1(score) if self == TargetScale.LOG else score, 0.0)

    def forward_sql(self, target: str) -> str:
        clipped = clip_lower(target, 0)
        return f"log1p({clipped})" if self == TargetScale.LOG else clipped

    def inverse_sql(self, score: str) -> str:
        return clip_lower(f"expm1({score})" if self == TargetScale.LOG else score, 0)
