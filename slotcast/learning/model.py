"""A gradient-boosted tree model, either partially or fully trained."""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator, Mapping
from copy import copy
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import product
from typing import Any

import numpy as np

from slotcast.functions.target import TargetScale
from slotcast.learning.binning import Binning
from slotcast.learning.histograms import BlockCounter
from slotcast.learning.settings import FitSpec, Settings
from slotcast.learning.stopping import find_best_round
from slotcast.learning.training_set import Block
from slotcast.learning.tree import (
    Frontier,
    Tree,
    add_predictions,
    best_splits,
    count_residuals,
    is_above_prediction,
    residual_quantiles,
    route_all,
)
from slotcast.learning.wide_categories import best_subset, count_codes

# Aggregation key for the validation error of a pass. A tree's histogram is keyed by its tree number, and its counts
# for a high-cardinality categorical feature by (tree number, leaf, feature index).
_ERROR_KEY = -1
# Errors are summed as fixed-point integers (this many per residual unit), so the sum is independent of order.
_ERROR_FIXED_POINT_SCALE = 2**28

# Maps each growing tree's number to the indices of the features it may split on.
Candidates = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class Model:
    """An initial prediction ``start`` plus the completed ``trees``, on the fit's target scale.

    ``errors[n]`` is the validation mean absolute error with n trees, and ``unit`` is the size of a small residual,
    used to normalize residuals. Training is pipelined: each tree in ``growing`` is one level deeper than the next.
    """

    fit: FitSpec
    start: float
    unit: float
    trees: tuple[Tree, ...] = ()
    growing: tuple[Tree, ...] = (Tree(0),)
    errors: tuple[float, ...] = ()
    finished: bool = False

    def score(
        self,
        bins: np.ndarray,
        base_scores: np.ndarray | None = None,
        routes: Iterator[np.ndarray] | None = None,
    ) -> np.ndarray:
        """Add tree predictions to ``base_scores``, or to ``start``. ``routes`` may supply precomputed leaf indices."""
        scores = (
            np.full(bins.shape[1], self.start)
            if base_scores is None
            else base_scores.copy()
        )
        add_predictions(scores, self.trees, routes or route_all(self.trees, bins))
        return scores

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.fit.settings.scale.inverse(self.score(bins))

    def candidate_inputs(self, binning: Binning) -> Candidates:
        """Sample non-constant features for each growing tree, deterministically by seed, fold and tree number."""
        non_constant = np.flatnonzero(binning.widths > 1)
        sample_size = math.ceil(self.fit.settings.input_share * len(non_constant))
        return {
            tree.number: np.sort(
                self._random(tree.number).permutation(non_constant)[:sample_size]
            )
            for tree in self.growing
        }

    def count(
        self,
        block: Block,
        scores: np.ndarray,
        candidates: Candidates,
        widths: np.ndarray,
        counter: BlockCounter | None = None,
    ) -> Iterator[tuple]:
        """Yield one block's keyed partial aggregates: the validation error and one histogram per growing tree.

        ``widths`` are the histogram widths. A candidate of width 1 is a high-cardinality categorical feature and is
        counted separately. Models that process the same block can share its ``counter``.
        """
        settings = self.fit.settings
        holdout_mask = block.held_out(self.fit.holdout)
        residuals = (settings.scale.forward(block.target) - scores) / self.unit
        if settings.patience is not None and holdout_mask.any():
            scaled_error_sum = np.rint(
                np.abs(residuals[holdout_mask]) * _ERROR_FIXED_POINT_SCALE
            ).sum()
            yield _ERROR_KEY, np.array(
                [int(scaled_error_sum), int(holdout_mask.sum())], dtype=object
            )
        frontiers = {}
        for tree in self.growing:
            if tree.depth < settings.depth:
                frontiers[tree.number] = self._frontier(
                    block, tree, candidates[tree.number]
                )
            else:
                train_mask = ~holdout_mask & self._row_sample(block, tree)
                yield tree.number, count_residuals(
                    tree, block.bins, residuals, train_mask
                )
        is_above = is_above_prediction(residuals, block.row_hash)
        counter = counter or BlockCounter(block, widths)
        sampling_key = (
            None
            if settings.row_share == 1
            else (settings.seed, settings.row_share, *frontiers)
        )
        histograms = counter.sides(
            list(frontiers.values()), is_above, self.fit.holdout, sampling_key
        )
        for tree_number, counts in zip(frontiers, histograms):
            yield tree_number, counts if settings.row_share == 1 else counts[:-1]
        for tree in (tree for tree in self.growing if tree.number in frontiers):
            leaves, _, inputs = frontiers[tree.number]
            for feature_index in inputs[widths[inputs] == 1].tolist():
                train_mask = ~holdout_mask & (leaves < 2**tree.depth)
                for leaf, counts in count_codes(
                    leaves[train_mask],
                    block.bins[feature_index, train_mask],
                    is_above[train_mask],
                ):
                    yield (tree.number, leaf, feature_index), counts

    def deciders(
        self, candidates: Candidates, binning: Binning
    ) -> dict[Hashable, Callable]:
        """Map each key from ``count`` to a function that turns its aggregate into an error, splits or leaf values."""
        settings = self.fit.settings
        leaf_value_fn = partial(
            _compute_leaf_values,
            quantile=settings.quantile,
            step=settings.learning_rate * self.unit,
        )
        widths = binning.histogram_widths
        min_rows = settings.min_leaf_rows
        split_fn = partial(
            best_splits,
            widths=widths,
            is_category=binning.is_category,
            min_rows=min_rows,
        )
        deciders = {_ERROR_KEY: partial(_mean_error, unit=self.unit)}
        for tree in self.growing:
            inputs = candidates[tree.number]
            deciders[tree.number] = (
                partial(split_fn, inputs=inputs)
                if tree.depth < settings.depth
                else leaf_value_fn
            )
            high_cardinality_keys = product(
                [tree.number],
                range(2**tree.depth),
                inputs[widths[inputs] == 1].tolist(),
            )
            deciders |= dict.fromkeys(
                high_cardinality_keys, partial(best_subset, min_rows=min_rows)
            )
        return deciders

    def advance(self, decisions: Mapping[Hashable, Any]) -> Model:
        """Apply one pass: finalize the oldest tree, add a level to the others and start a new one, or stop training."""
        settings, errors = self.fit.settings, self.errors
        if _ERROR_KEY in decisions:
            errors = (*errors[: len(self.trees)], decisions[_ERROR_KEY])
            best_round, should_stop = find_best_round(errors, settings.patience)
            if should_stop or not self.growing:
                return replace(
                    self,
                    trees=self.trees[:best_round],
                    growing=(),
                    errors=errors,
                    finished=True,
                )
        completed = [
            replace(tree, leaves=decisions[tree.number])
            for tree in self.growing
            if tree.depth == settings.depth
        ]
        growing = [
            _grow_level(tree, decisions)
            for tree in self.growing
            if tree.depth < settings.depth
        ]
        if (n_started := len(self.trees) + len(self.growing)) < settings.max_rounds:
            growing.append(Tree(n_started))
        finished = not (growing or errors)
        return replace(
            self,
            trees=(*self.trees, *completed),
            growing=tuple(growing),
            errors=errors,
            finished=finished,
        )

    def plain_state(self) -> tuple:
        """Return the state that ``score`` and ``count`` need besides ``fit``, in types that pickle without any code."""
        return (
            self.start,
            self.unit,
            list(map(vars, self.trees)),
            list(map(vars, self.growing)),
        )

    @classmethod
    def from_plain_state(cls, fit: FitSpec, state: tuple) -> Model:
        start, unit, *tree_groups = state
        return cls(
            fit,
            start,
            unit,
            *(tuple(Tree(**fields) for fields in group) for group in tree_groups),
        )

    def to_document(self) -> dict:
        def to_serializable(value: Any) -> Any:
            if isinstance(value, dict):
                return {key: to_serializable(item) for key, item in value.items()}
            return value.tolist() if isinstance(value, np.ndarray) else value

        return asdict(self, dict_factory=lambda pairs: to_serializable(dict(pairs)))

    @classmethod
    def from_document(cls, document: dict) -> Model:
        def parse_tree(tree_doc: dict) -> Tree:
            dtypes = {
                "inputs": np.int64,
                "thresholds": np.int64,
                "gains": float,
                "leaves": float,
            }
            subsets = {
                int(node): np.array(bins, np.uint32)
                for node, bins in tree_doc["subsets"].items()
            }
            return Tree(
                tree_doc["number"],
                *(np.array(tree_doc[key], dtypes[key]) for key in dtypes),
                subsets,
            )

        settings = document["fit"]["settings"]
        holdout = document["fit"]["holdout"]
        fit = FitSpec(
            Settings(**settings | {"scale": TargetScale(settings["scale"])}), holdout
        )
        trees, growing = (
            tuple(map(parse_tree, document[name])) for name in ("trees", "growing")
        )
        training_state = trees, growing, tuple(document["errors"]), document["finished"]
        return cls(fit, document["start"], document["unit"], *training_state)

    def _random(self, *stream_ids: int) -> np.random.Generator:
        return np.random.default_rng(
            [self.fit.settings.seed, self.fit.holdout or 0, *stream_ids]
        )

    def _frontier(self, block: Block, tree: Tree, inputs: np.ndarray) -> Frontier:
        """Route a block's rows to leaves. Rows outside the tree's row sample are assigned to one extra leaf."""
        leaves = tree.route(block.bins)
        n_leaves = 2**tree.depth
        if self.fit.settings.row_share == 1:
            return Frontier(leaves, n_leaves, inputs)
        out_of_bag_leaves = ~self._row_sample(block, tree) * leaves.dtype.type(n_leaves)
        return Frontier(np.maximum(leaves, out_of_bag_leaves), n_leaves + 1, inputs)

    def _row_sample(self, block: Block, tree: Tree) -> np.ndarray | bool:
        settings = self.fit.settings
        if settings.row_share == 1:
            return True
        multiplier = np.random.default_rng([settings.seed, tree.number]).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        return block.row_hash.view(np.uint64) * multiplier < np.uint64(
            settings.row_share * 2**64
        )


def _grow_level(tree: Tree, decisions: Mapping[Hashable, Any]) -> Tree:
    """Split each leaf on its best histogram feature, or on a high-cardinality categorical with a higher gain."""
    inputs, thresholds, gains, subsets = map(copy, decisions[tree.number])
    for key in sorted(
        key for key in decisions if isinstance(key, tuple) and key[0] == tree.number
    ):
        (_, leaf, feature_index), (gain, codes) = key, decisions[key]
        if gain > gains[leaf]:
            inputs[leaf], gains[leaf], subsets[leaf] = feature_index, gain, codes
    return tree.deeper(inputs, thresholds, gains, subsets)


def _mean_error(totals: np.ndarray, unit: float) -> float:
    scaled_error_sum, n_rows = totals
    return scaled_error_sum / n_rows / _ERROR_FIXED_POINT_SCALE * unit


def _compute_leaf_values(
    counts: np.ndarray, quantile: float, step: float
) -> np.ndarray:
    return step * residual_quantiles(counts, quantile)
