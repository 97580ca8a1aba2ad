"""Ordinal regression with McCullagh's cumulative-logit model: P(grade > k) = sigmoid(score - threshold[k])."""

from collections import deque
from collections.abc import Callable

import numpy as np

_LBFGS_HISTORY_SIZE = 12


def fit_cumulative_logit(
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    grades: np.ndarray,
    n_features: int,
    l2: float,
    values: np.ndarray | int = 1,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and increasing thresholds that maximise the L2-penalised likelihood.

    The feature matrix is in sparse COO format: example ``row_indices[i]`` has ``values[i]`` for feature
    ``feature_indices[i]``. ``grades`` start at 0, and every grade up to the maximum must occur.
    """
    n_grades = int(grades.max()) + 1

    def compute_thresholds(params: np.ndarray) -> np.ndarray:
        # Gaps are parameterised in log space to keep the thresholds ordered.
        return np.cumsum([params[n_features], *np.exp(params[n_features + 1 :])])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        scores = np.bincount(
            row_indices, weights[feature_indices] * values, len(grades)
        )
        edges = np.concatenate([[-np.inf], compute_thresholds(params), [np.inf]])
        upper = edges[grades + 1] - scores
        lower = edges[grades] - scores
        # Numerically stable form: P(grade) = sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper)).
        losses = (
            np.logaddexp(0, -upper)
            + np.logaddexp(0, lower)
            - np.log(-np.expm1(lower - upper))
        )
        gap_term = 1 / np.expm1(upper - lower)
        grad_upper = -_sigmoid(-upper) - gap_term
        grad_lower = _sigmoid(lower) + gap_term
        grad_edges = np.bincount(grades + 1, grad_upper, n_grades + 1) + np.bincount(
            grades, grad_lower, n_grades + 1
        )
        grad_gaps = np.cumsum(grad_edges[-2:0:-1])[::-1] * [
            1,
            *np.exp(params[n_features + 1 :]),
        ]
        grad_weights = l2 * weights - np.bincount(
            feature_indices, (grad_upper + grad_lower)[row_indices] * values, n_features
        )
        return losses.sum() + l2 * weights @ weights / 2, np.concatenate(
            [grad_weights, grad_gaps]
        )

    cdf = np.cumsum(np.bincount(grades))[:-1] / len(grades)
    logits = np.log(cdf / (1 - cdf))
    solution = _minimize_lbfgs(
        loss_and_gradient,
        np.concatenate([np.zeros(n_features), logits[:1], np.log(np.diff(logits))]),
    )
    return solution[:n_features], compute_thresholds(solution)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` using L-BFGS with backtracking line search, until the loss stops decreasing."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while abs(gradient).max() > 1e-6:
        step = _quasi_newton_step(gradient, history)
        with np.errstate(all="ignore"):
            while (
                not (trial := objective(params + step))[0]
                <= loss + 1e-4 * gradient @ step
            ):
                step /= 2
        if loss - trial[0] <= 1e-12 * loss:
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / np.linalg.norm(gradient)
    step, alphas = -gradient, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ step / (param_delta @ grad_delta))
        step = step - alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    step = step * (param_delta @ grad_delta / (grad_delta @ grad_delta))
    for param_delta, grad_delta in history:
        step = step + param_delta * (
            alphas.pop() - grad_delta @ step / (param_delta @ grad_delta)
        )
    return step
