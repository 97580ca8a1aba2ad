import json
import math
from dataclasses import replace
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from slotcast.learning.model import Model
from slotcast.learning.settings import MAX_BINS, FitSpec, Settings
from slotcast.learning.shapley import ShapleyExplainer
from slotcast.learning.tree import Tree
from slotcast.schema import MEASURES
from tests.support import to_pandas

STUMP_SETTINGS = Settings(learning_rate=0.5, depth=1, max_rounds=2, patience=1, bins=16)


def test_shapley_values_match_brute_force_over_all_coalitions():
    bins = np.random.default_rng(0).integers(0, 6, (5, 400)).astype(np.uint8)
    thresholds = np.array([3, MAX_BINS, 5, 1, 4, MAX_BINS, 2])
    gains = np.array([1, 1, 1, 1, 1, 0, 1])
    leaves = np.array([3, -1, 4, 1, -5, 0, 2, 6.0])
    tree = Tree(
        0,
        np.array([0, 1, 0, 0, 2, 4, 3]),
        thresholds,
        gains,
        leaves,
        subsets={1: [0, 4]},
    )
    cover = np.bincount(tree.route(bins), minlength=8)

    def expectation(
        row: int,
        coalition: set[int],
        node: int = 0,
        first_leaf: int = 0,
        n_leaves: int = 8,
    ) -> float:
        if n_leaves == 1:
            return leaves[first_leaf]
        weights = cover[first_leaf : first_leaf + n_leaves].reshape(2, -1).sum(axis=1)
        if tree.inputs[node] in coalition:
            weights = np.arange(2) == tree.goes_right(node, bins)[row]
        children = (
            (side, 2 * node + 1 + side, first_leaf + side * n_leaves // 2)
            for side in np.flatnonzero(weights)
        )
        return (
            sum(
                weights[side] * expectation(row, coalition, *child, n_leaves // 2)
                for side, *child in children
            )
            / weights.sum()
        )

    explainer = ShapleyExplainer(
        Model(FitSpec(STUMP_SETTINGS), start=10, unit=1, trees=(tree,)), [cover]
    )
    for row, actual in enumerate(explainer.contributions(bins[:, :20]).T):
        for feature in range(5):
            coalitions = [
                set(subset)
                for size in range(5)
                for subset in combinations({*range(5)} - {feature}, size)
            ]
            marginals = [
                expectation(row, {*subset, feature}) - expectation(row, subset)
                for subset in coalitions
            ]
            weights = [1 / math.comb(4, len(subset)) for subset in coalitions]
            assert actual[feature] == pytest.approx(
                np.average(marginals, weights=weights)
            )
    assert explainer.base_value == pytest.approx(10 + expectation(0, set()))
