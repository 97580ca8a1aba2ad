"""Exact Shapley values for a boosted model. Splits on an absent feature average their branches by training cover.

Each leaf contributes its value times one factor per feature on its path. If the feature is in the coalition, the
factor indicates whether the row follows that feature's splits; if absent, it is the fraction of training rows that do.
The Shapley value of such a product is the integral of a polynomial (Owen, 1972), which Gauss-Legendre quadrature
evaluates exactly with a few points.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from slotcast.learning.model import Model
from slotcast.learning.training_set import Block, TrainingSet
from slotcast.learning.tree import Tree
from slotcast.operators.summaries import Summaries, reduce_pairs


class _LeafPath(NamedTuple):
    """The decision path to a leaf, with precomputed Shapley values.

    ``turns`` lists the splits as (node, branch, feature bit). ``credits`` holds the Shapley value of each feature in
    ``inputs``, indexed by the bitmask of features on which a row deviates from the path.
    """

    turns: list[tuple[int, int, int]]
    inputs: list[int]
    credits: np.ndarray


@dataclass(frozen=True)
class ShapleyExplainer:
    """Explains a model's scores using each tree's cover: the number of training rows in each leaf."""

    model: Model
    covers: Sequence[np.ndarray]

    @classmethod
    def fit(cls, model: Model, data: TrainingSet) -> ShapleyExplainer:
        def count_leaf_rows(block: Block) -> Summaries:
            train_mask = ~block.held_out(model.fit.holdout)
            for tree in model.trees:
                yield tree.number, np.bincount(
                    tree.route(block.bins)[train_mask], minlength=len(tree.leaves)
                )

        covers = reduce_pairs(data.each_block().flatMap(count_leaf_rows), np.add)
        return cls(model, [covers[tree.number] for tree in model.trees])

    @property
    def base_value(self) -> float:
        """The mean score of the training rows."""
        tree_means = (
            np.average(tree.leaves, weights=cover)
            for tree, cover in zip(self.model.trees, self.covers)
        )
        return self.model.start + float(sum(tree_means))

    def contributions(self, bins: np.ndarray) -> np.ndarray:
        """Return each feature's contribution relative to the base value, shaped like ``bins`` (features by rows)."""
        totals = np.zeros(bins.shape)
        for tree, cover in zip(self.model.trees, self.covers):
            goes_right = {
                node: tree.goes_right(node, bins)
                for node in np.flatnonzero(tree.gains > 0).tolist()
            }
            bit_masks = (1 << np.arange(tree.depth)).astype(
                np.min_scalar_type(2**tree.depth)
            )
            for path in _iter_leaf_paths(tree, cover) if goes_right else ():
                mismatches = [
                    (goes_right[node] != bool(branch)) * bit_masks[bit]
                    for node, branch, bit in path.turns
                ]
                mismatch_mask = np.bitwise_or.reduce(mismatches).astype(np.intp)
                for feature_index, shapley_values in zip(path.inputs, path.credits.T):
                    totals[feature_index] += shapley_values.take(mismatch_mask)
        return totals


def _iter_leaf_paths(tree: Tree, cover: np.ndarray) -> Iterator[_LeafPath]:
    node_cover = np.concatenate(
        [cover.reshape(2**depth, -1).sum(axis=1) for depth in range(tree.depth + 1)]
    )
    quadrature_rule = cache(np.polynomial.legendre.leggauss)
    for leaf in np.flatnonzero(cover).tolist():
        node = len(tree.inputs) + leaf
        splits = []
        cover_fractions = {}
        while node:
            parent, branch = divmod(node - 1, 2)
            if tree.gains[parent] > 0:
                feature_index = int(tree.inputs[parent])
                cover_fractions[feature_index] = (
                    cover_fractions.get(feature_index, 1.0)
                    * node_cover[node]
                    / node_cover[parent]
                )
                splits.append(
                    (parent, branch, list(cover_fractions).index(feature_index))
                )
            node = parent
        shapley_values = _compute_shapley_values(
            np.array(list(cover_fractions.values())),
            *quadrature_rule(len(cover_fractions) // 2 + 1),
        )
        yield _LeafPath(
            splits, list(cover_fractions), tree.leaves[leaf] * shapley_values
        )


def _compute_shapley_values(
    cover_fractions: np.ndarray, points: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the Shapley value of each factor in a product, for every bitmask of factors that are 0 when present."""
    deltas = (
        1
        - (
            np.arange(2 ** len(cover_fractions))[:, None]
            >> np.arange(len(cover_fractions))
            & 1
        )
        - cover_fractions
    )
    factors = cover_fractions + (points[:, None, None] + 1) / 2 * deltas
    return deltas * np.tensordot(
        weights / 2, factors.prod(axis=2, keepdims=True) / factors, axes=1
    )
