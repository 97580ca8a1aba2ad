"""Plan sequence packing from a histogram of item lengths, using Gilmore-Gomory column generation.

The linear program has one row per distinct length, so its size depends on the sequence length, not the corpus size.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

_EPSILON = 1e-7
_COLUMNS_PER_PRICING = 128


@dataclass(frozen=True)
class CuttingStockPlan:
    """Packing patterns (the item lengths in a sequence) with their sequence counts, and a lower bound on the total.

    ``relaxed`` is the LP objective before rounding. Its difference from ``lower_bound`` is the achieved optimality gap.
    """

    patterns: list[tuple[tuple[int, ...], int]]
    lower_bound: float
    relaxed: float

    @property
    def n_sequences(self) -> int:
        return sum(count for _, count in self.patterns)


def plan_cuts(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-3
) -> CuttingStockPlan:
    """Pack exactly the items of a {length: count} histogram into a near-minimal number of sequences of ``capacity``.

    Columns are generated until the LP is provably within ``gap`` of its optimum, plus a tolerance of half a sequence.
    Convergence tails off, so a much smaller gap can take minutes. Pattern counts are rounded down, then rounded up
    while items remain, and the few leftover items are packed with first-fit decreasing.
    """
    if not histogram:
        return CuttingStockPlan([], 0.0, 0.0)
    lengths = np.array(sorted(histogram))
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    remaining = np.array([histogram[length] for length in lengths.tolist()])
    basis, lp_solution, lower_bound = _generate_columns(
        lengths, remaining, capacity, gap
    )

    int_solution = np.zeros(len(lp_solution), np.int64)
    for rounded in (np.floor(lp_solution + 1e-3), np.ceil(lp_solution - 1e-3)):
        for row in np.argsort(int_solution - lp_solution, kind="stable").tolist():
            increment = max(
                0,
                min(
                    int(rounded[row]) - int_solution[row],
                    _max_pattern_repeats(basis[row], remaining),
                ),
            )
            int_solution[row] += increment
            remaining = remaining - increment * basis[row]
    selected = [
        *zip(basis, int_solution.tolist()),
        *_first_fit_decreasing(lengths, remaining, capacity),
    ]
    patterns = [
        (tuple(np.repeat(lengths, pattern)[::-1].tolist()), repeats)
        for pattern, repeats in selected
        if repeats
    ]
    return CuttingStockPlan(patterns, lower_bound, float(lp_solution.sum()))


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve the unbounded knapsack by dynamic programming. Row i is the highest-value pattern with ``lengths[i]``."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(lengths)), np.int32)
    for size, n_fitting in enumerate(
        np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    ):
        if n_fitting:
            candidates = prices[:n_fitting] + best_values[size - lengths[:n_fitting]]
            item = candidates.argmax()
            if candidates[item] > 0:
                best_values[size], best_patterns[size] = (
                    candidates[item],
                    best_patterns[size - lengths[item]],
                )
                best_patterns[size, item] += 1
    return best_patterns[capacity - lengths] + np.eye(len(lengths), dtype=np.int32)


def _generate_columns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the revised simplex method. Return the basis patterns, their fractional counts and the best lower bound."""
    # Perturb the demand so that degenerate pivots do not stall the solver.
    demand = counts + np.random.default_rng(0).uniform(1e-6, 1e-5, len(counts))
    basis, inverse = _build_initial_basis(lengths, demand, capacity)
    solution = inverse @ demand
    lower_bound = float(lengths @ counts) / capacity
    while True:
        prices = inverse.sum(axis=0)
        columns = find_best_patterns(lengths, prices, capacity)
        values = columns @ prices
        # Scaling the prices so that no pattern's value exceeds 1 makes them dual feasible.
        lower_bound = max(lower_bound, float(prices @ counts / values.max()))
        if (
            solution.sum() <= lower_bound * (1 + gap) + 0.5
            or values.max() <= 1 + _EPSILON
        ):
            return basis, solution, lower_bound
        columns = columns[
            np.argsort(-values, kind="stable")[:_COLUMNS_PER_PRICING]
        ].astype(float)
        while (values := columns @ prices).max() > 1 + _EPSILON:
            entering = columns[values.argmax()]
            items = np.flatnonzero(entering)
            direction = inverse[:, items] @ entering[items]
            candidate_rows = np.flatnonzero(direction > _EPSILON)
            leaving = candidate_rows[
                (solution[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            pivot_row = inverse[leaving] / direction[leaving]
            step = max(solution[leaving], 0) / direction[leaving]
            affected_rows = np.flatnonzero(abs(direction) > 1e-12)
            inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
            solution -= step * direction
            inverse[leaving], solution[leaving], basis[leaving] = (
                pivot_row,
                step,
                entering,
            )
            prices += (1 - values.max()) * pivot_row


def _build_initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a basis of greedy patterns and its inverse, which maps any demand to fractional pattern counts.

    Each pattern exhausts a length that no later pattern contains, so the inverse can be computed by substitution.
    Do not use LAPACK here: its threaded factorisation can deadlock in a process that has forked, like the Spark driver.
    """
    remaining = demand.copy()
    supply = np.full(len(lengths), capacity)
    size = len(lengths)
    basis = np.zeros((size, size), np.int64)
    inverse = np.zeros((size, size))
    for row in range(size):
        basis[row] = pattern = _build_greedy_pattern(lengths, supply, capacity)
        items = np.flatnonzero(pattern)
        limiting_item = items[(remaining[items] / pattern[items]).argmin()]
        remaining -= pattern * (remaining[limiting_item] / pattern[limiting_item])
        supply[limiting_item] = 0
        previous_rows = np.flatnonzero(basis[:row, limiting_item])
        covered = (
            basis[previous_rows, limiting_item, None] * inverse[previous_rows]
        ).sum(axis=0)
        inverse[row] = ((np.arange(size) == limiting_item) - covered) / pattern[
            limiting_item
        ]
    return basis, inverse


def _first_fit_decreasing(
    lengths: np.ndarray, remaining: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    while remaining.any():
        pattern = _build_greedy_pattern(lengths, remaining, capacity)
        repeats = _max_pattern_repeats(pattern, remaining)
        remaining = remaining - repeats * pattern
        yield pattern, repeats


def _build_greedy_pattern(
    lengths: np.ndarray, supply: np.ndarray, capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(lengths), np.int64)
    while len(candidates := np.flatnonzero((lengths <= capacity) & (pattern < supply))):
        item = candidates[-1]
        pattern[item] = min(supply[item], capacity // lengths[item])
        capacity -= pattern[item] * lengths[item]
    return pattern


def _max_pattern_repeats(pattern: np.ndarray, remaining: np.ndarray) -> int:
    items = np.flatnonzero(pattern)
    return int((remaining[items] // pattern[items]).min())
