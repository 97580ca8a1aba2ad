"""The early-stopping rule shared by all boosters."""

from collections.abc import Sequence

import numpy as np


def find_best_round(errors: Sequence[float], patience: int) -> tuple[int, bool]:
    """Scan validation errors until ``patience`` consecutive rounds show no improvement.

    Returns the index of the lowest error up to that point (the first on ties) and whether early stopping triggered.
    """
    errors, rounds = np.asarray(errors), np.arange(len(errors))
    improved = errors < np.minimum.accumulate(np.r_[np.inf, errors[:-1]])
    best_rounds = np.maximum.accumulate(np.where(improved, rounds, 0))
    [stop_rounds] = np.nonzero(rounds - best_rounds >= patience)
    return (
        int(best_rounds[stop_rounds[0] if len(stop_rounds) else -1]),
        len(stop_rounds) > 0,
    )
