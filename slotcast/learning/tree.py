"""A regression tree over binned features, with split finding and leaf values computed from histograms.

The gradient of the pinball loss takes only two values, for rows above and below their prediction. All
the statistics a tree needs are therefore integer counts, which sum to the same totals in any order.
This makes training independent of how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

import numpy as np

CATEGORY_PRIOR_ROWS = 10

# Larger than any bin index, so every row goes left.
_NO_SPLIT_THRESHOLD = 2**32
# Residual buckets are 5% wide far from zero and uniformly narrow near it. The outermost buckets are unbounded,
# so every row is counted, and one tree changes a forecast by at most 900 times the spread of the targets.
_NUM_RESIDUAL_BUCKETS = 513
_RESIDUAL_STEP = 0.05
# For shallow trees and many rows, evaluating every node on all rows is faster than a per-row node lookup.
_MAX_SHALLOW_DEPTH = 5
_ROW_COUNT_THRESHOLD = 1000
# Trees share a joint histogram as long as their leaf combinations fit in the CPU cache.
_MAX_JOINT_LEAVES = 64
# Batch sizes that keep a slice of scores in the CPU cache while a batch of trees is added to it.
_SCORES_PER_BATCH = 16_384
_TREES_PER_BATCH = 8
# Number of trees whose split conditions are evaluated together. Each result is stored as one bit per row.
_TREES_PER_SWEEP = 128


@dataclass(frozen=True)
class Tree:
    """A complete binary tree, stored in level order.

    A row goes right if its bin for the node's feature is at least the threshold or, for a categorical feature,
    is in the node's entry of ``subsets``. A node without a split has zero gain and sends every row left.
    """

    number: int
    inputs: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    gains: np.ndarray = field(default_factory=lambda: np.zeros(0))
    leaves: np.ndarray = field(default_factory=lambda: np.zeros(0))
    subsets: Mapping[int, Sequence[int]] = field(default_factory=dict)

    @property
    def depth(self) -> int:
        return len(self.inputs).bit_length()

    @property
    def used_inputs(self) -> np.ndarray:
        return self.inputs[self.gains > 0]

    def deeper(
        self,
        inputs: np.ndarray,
        thresholds: np.ndarray,
        gains: np.ndarray,
        subsets: Mapping[int, Sequence[int]],
    ) -> Tree:
        return replace(
            self,
            inputs=np.concatenate([self.inputs, inputs]),
            thresholds=np.concatenate([self.thresholds, thresholds]),
            gains=np.concatenate([self.gains, gains]),
            subsets={
                **self.subsets,
                **{len(self.inputs) + leaf: bins for leaf, bins in subsets.items()},
            },
        )

    def goes_right(
        self, node: int, bins: np.ndarray, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        row_bins = bins[self.inputs[node], rows]
        return (
            _is_in_subset(row_bins, self.subsets[node])
            if node in self.subsets
            else row_bins >= int(self.thresholds[node])
        )

    def route(self, bins: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each row. ``bins`` has shape (features, rows)."""
        n_rows = bins.shape[1]
        dtype = np.min_scalar_type(2**self.depth)
        top_levels = (
            min(self.depth, _MAX_SHALLOW_DEPTH) if n_rows >= _ROW_COUNT_THRESHOLD else 0
        )
        nodes = (
            self._descend(0, top_levels, bins).astype(dtype, copy=False)
            if top_levels
            else np.zeros(n_rows, dtype)
        )
        for depth in range(top_levels, self.depth):
            level = slice(2**depth - 1, 2 ** (depth + 1) - 1)
            row_bins = bins.take(
                (self.inputs[level] * n_rows).take(nodes) + np.arange(n_rows)
            )
            is_right = row_bins >= self.thresholds[level].take(nodes)
            for node in (
                node for node in self.subsets if level.start <= node < level.stop
            ):
                rows = np.flatnonzero(nodes == node - level.start)
                is_right[rows] = self.goes_right(node, bins, rows)
            nodes = nodes + nodes + is_right.view(np.uint8)
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.leaves.take(self.route(bins))

    def _descend(self, node: int, levels: int, bins: np.ndarray) -> np.ndarray:
        """Return the zero-based index of the descendant that each row would reach ``levels`` below ``node``."""
        is_right = self.goes_right(node, bins).view(np.uint8)
        if levels == 1:
            return is_right
        if_left = self._descend(2 * node + 1, levels - 1, bins)
        result = self._descend(2 * node + 2, levels - 1, bins)
        # Selecting the branch with in-place arithmetic is many times faster than ``np.where``.
        result += 2 ** (levels - 1)
        result -= if_left
        result *= is_right
        result += if_left
        return result


def route_all(trees: Sequence[Tree], bins: np.ndarray) -> Iterator[np.ndarray]:
    """Yield each tree's leaf indices. Shallow trees are batched to read each feature once and reuse equal splits."""

    def get_bitmask_splits(tree: Tree) -> list[tuple[int, int]]:
        use_bitmasks = (
            bins.shape[1] >= _ROW_COUNT_THRESHOLD
            and tree.depth <= _MAX_SHALLOW_DEPTH
            and not tree.subsets
        )
        return (
            list(zip(tree.inputs.tolist(), tree.thresholds.tolist()))
            if use_bitmasks
            else []
        )

    for start in range(0, len(trees), _TREES_PER_SWEEP):
        batch = trees[start : start + _TREES_PER_SWEEP]
        batch_splits = list(map(get_bitmask_splits, batch))
        masks = {
            (feature, threshold): np.packbits(bins[feature] >= threshold)
            for feature, threshold in sorted(set().union(*batch_splits))
        }
        for tree, splits in zip(batch, batch_splits):
            yield (
                _traverse_to_leaves(
                    np.array([masks[split] for split in splits]), bins.shape[1]
                )
                if splits
                else tree.route(bins)
            )
        masks.clear()


def _traverse_to_leaves(right_masks: np.ndarray, n_rows: int) -> np.ndarray:
    """Compute each row's leaf index from per-node packed bitmasks of the rows that would go right."""
    decisions, leaves = [], np.zeros(n_rows, np.uint8)
    for depth in range(len(right_masks).bit_length()):
        level = right_masks[2**depth - 1 : 2 ** (depth + 1) - 1]
        for decision in decisions:
            if_left, if_right = level.reshape(2, -1, len(decision))
            level = if_left ^ ((if_left ^ if_right) & decision)
        decisions.append(level[0])
        leaves += leaves
        leaves += np.unpackbits(level[0], count=n_rows)
    return leaves


def add_predictions(
    scores: np.ndarray, trees: Sequence[Tree], leaf_indices: Iterator[np.ndarray]
) -> None:
    """Add each tree's predictions to ``scores`` in place and in order, consuming one ``leaf_indices`` item per tree."""
    for tree_start in range(0, len(trees), _TREES_PER_BATCH):
        tree_batch = [
            (tree.leaves, next(leaf_indices))
            for tree in trees[tree_start : tree_start + _TREES_PER_BATCH]
        ]
        for start in range(0, len(scores), _SCORES_PER_BATCH):
            score_batch = scores[start : start + _SCORES_PER_BATCH]
            for values, leaves in tree_batch:
                # Leaf indices are always in range, and clipping is cheaper than a bounds check.
                score_batch += values.take(
                    leaves[start : start + _SCORES_PER_BATCH].astype(np.intp),
                    mode="clip",
                )
        tree_batch.clear()


def _is_in_subset(bins: np.ndarray, subset: Sequence[int]) -> np.ndarray:
    subset = np.asarray(subset, np.intp)
    is_member = np.zeros(subset.max(initial=0) + 2, bool)
    is_member[subset] = True
    return is_member.take(bins, mode="clip")


def is_above_prediction(residuals: np.ndarray, row_hash: np.ndarray) -> np.ndarray:
    """Return a mask of the rows above their prediction. The row hash breaks ties in the middle residual bucket.

    This keeps many identical, exactly predicted targets from all biasing the gradient in the same direction.
    """
    return residuals > row_hash * (_RESIDUAL_STEP / 2**64)


class Frontier(NamedTuple):
    """The state of a growing tree for one block: each row's leaf and the candidate features for the next split."""

    leaves: np.ndarray
    n_leaves: int
    inputs: np.ndarray


def build_gradient_histograms(
    frontiers: Sequence[Frontier],
    bins: np.ndarray,
    widths: np.ndarray,
    is_above: np.ndarray,
    train_mask: np.ndarray,
    nonzero_cache: dict[int, np.ndarray] | None = None,
) -> Iterator[np.ndarray]:
    """For each frontier, count the rows in ``train_mask`` by leaf, gradient sign and bin.

    ``widths`` holds the number of bins per feature. The last axis concatenates the bins of the frontier's
    features. Shallow frontiers share one joint histogram over their leaf combinations, which is then
    marginalized for each of them. ``nonzero_cache`` stores the nonzero row indices of each binary feature
    for reuse in later calls with the same ``bins``.
    """
    nonzero_cache = {} if nonzero_cache is None else nonzero_cache
    for group, classes, n_classes in iter_joint_classes(frontiers, is_above):
        classes[~train_mask] = n_classes
        inputs = np.unique(np.concatenate([frontier.inputs for frontier in group]))
        joint_counts = _count_bins(
            classes, n_classes, bins, inputs, widths, nonzero_cache
        )
        for frontier, counts in zip(group, marginalize_counts(joint_counts, group)):
            yield counts.compress(
                np.repeat(np.isin(inputs, frontier.inputs), widths[inputs]), axis=-1
            )


def iter_joint_classes(
    frontiers: Sequence[Frontier], is_above: np.ndarray
) -> Iterator[tuple[list[Frontier], np.ndarray, int]]:
    """Yield each frontier group, each row's joint class (its leaves and gradient sign), and the number of classes."""
    for group in _group_shallow_frontiers(frontiers):
        n_classes = 2 * math.prod(frontier.n_leaves for frontier in group)
        classes = np.zeros(len(is_above), np.min_scalar_type(n_classes))
        for digits, base in (
            *((frontier.leaves, frontier.n_leaves) for frontier in group),
            (is_above, 2),
        ):
            classes = classes * base + digits.astype(classes.dtype)
        yield group, classes, n_classes


def marginalize_counts(
    counts: np.ndarray, frontiers: Sequence[Frontier]
) -> Iterator[np.ndarray]:
    """Reduce counts over the classes from ``iter_joint_classes`` to counts by leaf and gradient sign per frontier."""
    for frontier in frontiers:
        counts = counts.reshape(frontier.n_leaves, -1, 2, counts.shape[-1])
        yield counts.sum(axis=1, dtype=counts.dtype)
        counts = counts.sum(axis=0, dtype=counts.dtype)


def _group_shallow_frontiers(frontiers: Sequence[Frontier]) -> list[list[Frontier]]:
    groups: list[list[Frontier]] = []
    for frontier in frontiers:
        if (
            not groups
            or math.prod(member.n_leaves for member in (*groups[-1], frontier))
            > _MAX_JOINT_LEAVES
        ):
            groups.append([])
        groups[-1].append(frontier)
    return groups


def _count_bins(
    classes: np.ndarray,
    n_classes: int,
    bins: np.ndarray,
    inputs: np.ndarray,
    widths: np.ndarray,
    nonzero_cache: dict[int, np.ndarray],
) -> np.ndarray:
    """Count rows by class and bin for each feature in ``inputs``.

    Rows in the sentinel class ``n_classes`` are excluded. If they are contiguous, as in a fold, they are not scanned.
    """
    [excluded] = np.nonzero(classes == n_classes)
    is_contiguous = len(excluded) and excluded[-1] - excluded[0] < len(excluded)
    skip_start, skip_end = (excluded[0], excluded[-1] + 1) if is_contiguous else (0, 0)

    def drop_skipped_rows(values: np.ndarray, dtype: np.dtype) -> np.ndarray:
        return np.concatenate(
            [values[:skip_start], values[skip_end:]], dtype=dtype, casting="unsafe"
        )

    totals = np.bincount(classes, minlength=n_classes)[:n_classes]
    offsets = {}
    counts = np.empty(
        (n_classes, widths[inputs].sum()), np.min_scalar_type(len(classes))
    )
    for feature, width, end in zip(
        inputs.tolist(), widths[inputs].tolist(), widths[inputs].cumsum().tolist()
    ):
        if width == 1:
            counts[:, end - 1] = totals
        elif width == 2:
            # Binary features are usually sparse, so scan only their nonzero rows.
            if feature not in nonzero_cache:
                nonzero_cache[feature] = np.flatnonzero(bins[feature] != 0)
            counts[:, end - 1] = ones = np.bincount(
                classes.take(nonzero_cache[feature]), minlength=n_classes
            )[:n_classes]
            counts[:, end - 2] = totals - ones
        else:
            if width not in offsets:
                offsets[width] = (
                    drop_skipped_rows(
                        classes, np.min_scalar_type((n_classes + 1) * width)
                    )
                    * width
                )
            flat_indices = drop_skipped_rows(bins[feature], offsets[width].dtype)
            flat_indices += offsets[width]
            histogram = np.bincount(flat_indices, minlength=n_classes * width)[
                : n_classes * width
            ]
            counts[:, end - width : end] = histogram.reshape(n_classes, width)
    return counts


def best_splits(
    counts: np.ndarray,
    inputs: np.ndarray,
    widths: np.ndarray,
    is_category: np.ndarray,
    min_rows: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[int, list[int]]]:
    """Find the split for each leaf that most reduces the variance of the gradient.

    Returns each leaf's feature, threshold and gain, plus the bins that go right for each categorical split.
    The bins of a categorical feature are first sorted by mean gradient (Fisher, 1958).
    """
    widths, is_category = widths[inputs], is_category[inputs]
    starts = np.cumsum(widths) - widths
    bin_feature = np.repeat(np.arange(len(inputs)), widths)
    n_above = counts[:, 1].astype(float)
    n_rows = counts.sum(axis=1, dtype=float)
    total_above, total_rows = (
        arr[:, : widths[0]].sum(axis=1, keepdims=True) for arr in (n_above, n_rows)
    )
    bin_ids = np.tile(
        np.arange(len(bin_feature)) - starts[bin_feature], (len(counts), 1)
    )
    for span in map(slice, starts[is_category], (starts + widths)[is_category]):
        prior = CATEGORY_PRIOR_ROWS * total_above / np.maximum(total_rows, 1)
        order = np.argsort(
            (n_above[:, span] + prior) / (n_rows[:, span] + CATEGORY_PRIOR_ROWS),
            kind="stable",
        )
        for arr in (n_above, n_rows, bin_ids):
            arr[:, span] = np.take_along_axis(arr[:, span], order, axis=1)

    # Each feature's bins sum to the leaf total, so a single cumulative sum covers all features.
    left_above = n_above.cumsum(axis=1) - bin_feature * total_above
    left_rows = n_rows.cumsum(axis=1) - bin_feature * total_rows
    gains = compute_split_gains(
        left_above, left_rows, total_above, total_rows, min_rows
    )

    last_left_bin = gains.argmax(axis=1)
    best_gain = gains.max(axis=1)
    best_feature = bin_feature[last_left_bin]
    subsets = {
        leaf: sorted(
            bin_ids[
                leaf, last_left_bin[leaf] + 1 : (starts + widths)[best_feature[leaf]]
            ].tolist()
        )
        for leaf in np.flatnonzero((best_gain > 0) & is_category[best_feature]).tolist()
    }
    thresholds = np.where(
        (best_gain > 0) & ~is_category[best_feature],
        last_left_bin - starts[best_feature] + 1,
        _NO_SPLIT_THRESHOLD,
    )
    return inputs[best_feature], thresholds, best_gain, subsets


def compute_split_gains(
    left_above: np.ndarray,
    left_rows: np.ndarray,
    total_above: np.ndarray,
    total_rows: np.ndarray,
    min_rows: int,
) -> np.ndarray:
    """Return each split's reduction in the gradient's sum of squares, or 0 if a child has fewer than ``min_rows``."""
    right_rows = total_rows - left_rows
    imbalance = left_above * total_rows - total_above * left_rows
    is_valid = (left_rows >= min_rows) & (right_rows >= min_rows)
    return np.divide(
        imbalance**2,
        left_rows * right_rows * total_rows,
        out=np.zeros_like(left_rows),
        where=is_valid,
    )


def count_residuals(
    tree: Tree, bins: np.ndarray, residuals: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Count the rows in ``train_mask`` by leaf and residual bucket."""
    zero_bucket = _NUM_RESIDUAL_BUCKETS // 2
    size = _NUM_RESIDUAL_BUCKETS << tree.depth
    buckets = np.arcsinh(residuals[train_mask])
    buckets /= _RESIDUAL_STEP
    np.rint(buckets, out=buckets).clip(-zero_bucket, zero_bucket, out=buckets)
    flat_indices = tree.route(bins)[train_mask] * np.int64(_NUM_RESIDUAL_BUCKETS)
    flat_indices += buckets.astype(np.int16) + zero_bucket
    return (
        np.bincount(flat_indices, minlength=size)
        .astype(np.min_scalar_type(len(residuals)))
        .reshape(-1, _NUM_RESIDUAL_BUCKETS)
    )


def residual_quantiles(counts: np.ndarray, quantile: float) -> np.ndarray:
    """Estimate each leaf's residual quantile (the loss-minimising step) from its histogram. Empty leaves get 0."""
    leaves = np.arange(len(counts))
    cum_counts = counts.cumsum(axis=1, dtype=float)
    rank = quantile * cum_counts[:, -1]
    bucket = (cum_counts < rank[:, None]).sum(axis=1)
    fraction_above = (cum_counts[leaves, bucket] - rank) / np.maximum(
        counts[leaves, bucket], 1
    )
    return np.where(
        rank > 0,
        np.sinh(
            (bucket - _NUM_RESIDUAL_BUCKETS // 2 + 0.5 - fraction_above)
            * _RESIDUAL_STEP
        ),
        0.0,
    )


def add_counts(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two count arrays using the smallest dtype that holds the sum, to reduce shuffle size."""
    return np.add(
        left,
        right,
        dtype=np.min_scalar_type(int(left.max()) + int(right.max())),
        casting="unsafe",
    )
