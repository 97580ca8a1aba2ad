"""Build the histograms for one block, for all models in a training pass.

Training time is dominated by incrementing one counter per row, feature and model. With coarse bins, a single joint
histogram covers a pair of features, or ten binary features, and is marginalized to per-feature histograms afterwards.

Models for different folds and seeds also agree on the residual sign (whether the target is above the prediction) for
nearly every row. The block is therefore counted by sign once, each model corrects those totals for the rows where it
disagrees, and its largest leaf is derived by histogram subtraction. All counts remain exact.
"""

import math
from collections.abc import Hashable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from operator import iadd

import numpy as np

from slotcast.learning.training_set import Block
from slotcast.learning.tree import (
    Frontier,
    build_gradient_histograms,
    iter_joint_classes,
    marginalize_counts,
)

# A digit encodes either the bin index of one feature or five binary features (flags).
_DIGIT_BITS = 5
_DIGIT_BASE = 2**_DIGIT_BITS
# Lookup table from each digit value to the one-hot bins (unset, set) of each of its flags.
_FLAG_BINS = (
    np.arange(_DIGIT_BASE)[:, None] >> np.arange(_DIGIT_BITS).repeat(2) & 1
) == np.tile([0, 1], _DIGIT_BITS)
# With fewer features, or a single model, transposing and sorting the rows costs more than pairing saves.
_INPUT_COUNT_THRESHOLD = 16
# With fewer rows in a class, marginalizing its joint histogram costs more than pairing saves.
_ROW_COUNT_THRESHOLD = 600
# With fewer models, computing the shared totals costs more than it saves.
_MODEL_COUNT_THRESHOLD = 4
# Up to this many trees, the shared totals are also stratified by membership in each tree's row sample.
_SAMPLE_COUNT_THRESHOLD = 4
# Batch sizes chosen to fit in the CPU cache.
_PAIRS_PER_BATCH = 48
_ROWS_PER_BATCH = 768
_ROWS_PER_TILE = 4000
# ``np.bincount`` is faster than ``np.add.at`` but allocates a new array with a wider dtype.
# For joint histograms, that only pays off in large leaves.
_INCREMENT_COUNT_THRESHOLD = 2**16
_ROWS_PER_TABLE = 8000


class PairedBins:
    """Binned features in row-major order, encoded as indices into the joint histograms of digit pairs."""

    def __init__(self, bins: np.ndarray, widths: np.ndarray) -> None:
        numeric_indices = np.flatnonzero(widths > 2)
        flag_indices = np.flatnonzero(widths == 2)
        digits = [bins[index] for index in numeric_indices]
        digits += [
            _encode_digit(bins, flag_indices[start : start + _DIGIT_BITS])
            for start in range(0, len(flag_indices), _DIGIT_BITS)
        ]
        digits += digits[: len(digits) % 2]
        pairs = list(zip(digits, digits[len(digits) // 2 :]))
        batch_bounds = np.linspace(
            0, len(pairs), math.ceil(len(pairs) / _PAIRS_PER_BATCH) + 1, dtype=int
        ).tolist()
        self._slabs = [
            (slice(start, end), _to_row_major(pairs[start:end]))
            for start, end in pairwise(batch_bounds)
        ]
        self._n_pairs = len(pairs)
        self._n_numbers = len(numeric_indices)
        self._widths = widths
        self._one = np.min_scalar_type(bins.shape[1]).type(1)
        # Offset of each feature's first bin in ``histograms``. Single-bin features map to the total, stored last.
        self._starts = np.full(len(widths), -1)
        self._starts[numeric_indices] = _DIGIT_BASE * np.arange(len(numeric_indices))
        self._starts[flag_indices] = _DIGIT_BASE * len(numeric_indices) + 2 * np.arange(
            len(flag_indices)
        )

    def count(
        self, row_mask: np.ndarray, classes: np.ndarray, n_classes: int
    ) -> np.ndarray:
        """Count the rows selected by ``row_mask``, grouped by class and by the value of each digit."""
        rows = np.flatnonzero(row_mask)
        classes = classes.take(rows)
        rows = rows.take(classes.argsort(kind="stable"))
        class_sizes = np.bincount(classes, minlength=n_classes)
        counts = np.zeros((n_classes, 2, self._n_pairs, _DIGIT_BASE), self._one.dtype)
        is_small = class_sizes < _ROW_COUNT_THRESHOLD
        ends = class_sizes.cumsum()
        for class_id in np.flatnonzero(~is_small):
            self._count_pairs(
                counts[class_id],
                rows[ends[class_id] - class_sizes[class_id] : ends[class_id]],
            )
        self._count_singly(
            counts,
            rows[is_small.repeat(class_sizes)],
            np.arange(n_classes).repeat(class_sizes * is_small),
        )
        return counts.reshape(n_classes, -1)

    def histograms(self, counts: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Convert the last axis of ``counts`` from digit values to the bins of the features in ``inputs``."""
        digit_counts = counts.reshape(-1, 2 * self._n_pairs, _DIGIT_BASE)
        numeric_counts = digit_counts[:, : self._n_numbers]
        flag_counts = digit_counts[:, self._n_numbers :] @ _FLAG_BINS
        totals = digit_counts[:, 0].sum(axis=1, dtype=counts.dtype)
        parts = [
            part.reshape(len(digit_counts), -1)
            for part in (numeric_counts, flag_counts, totals)
        ]
        bin_counts = np.hstack(
            parts, dtype=np.min_scalar_type(totals.max()), casting="unsafe"
        )
        widths = self._widths[inputs]
        bin_indices = (self._starts[inputs] - widths.cumsum() + widths).repeat(
            widths
        ) + np.arange(widths.sum())
        return bin_counts.take(bin_indices, axis=1).reshape(*counts.shape[:-1], -1)

    def _count_pairs(self, counts: np.ndarray, rows: np.ndarray) -> None:
        for pair_slice, pair_codes in self._slabs:
            joint_counts = self._table(pair_codes, rows).reshape(
                -1, _DIGIT_BASE, _DIGIT_BASE
            )
            counts[:, pair_slice] = np.einsum("pab->pa", joint_counts), np.einsum(
                "pab->pb", joint_counts
            )

    def _table(self, pair_codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        size = pair_codes.shape[1] * _DIGIT_BASE**2
        if len(rows) * pair_codes.shape[1] >= _INCREMENT_COUNT_THRESHOLD:
            chunks = np.array_split(rows, math.ceil(len(rows) / _ROWS_PER_TABLE))
            return reduce(
                iadd,
                (
                    np.bincount(pair_codes.take(chunk, axis=0).ravel(), minlength=size)
                    for chunk in chunks
                ),
            )
        joint_counts = np.zeros(size, self._one.dtype)
        for row_slice in _row_slices(len(rows)):
            np.add.at(
                joint_counts,
                pair_codes.take(rows[row_slice], axis=0).ravel().astype(np.intp),
                self._one,
            )
        return joint_counts

    def _count_singly(
        self, counts: np.ndarray, rows: np.ndarray, classes: np.ndarray
    ) -> None:
        """Count each digit separately for rows sorted by class. A batch allocates histograms only for its classes."""
        for row_slice in _row_slices(len(rows)):
            batch_classes, class_ranks = np.unique(
                classes[row_slice], return_inverse=True
            )
            for pair_slice, pair_codes in self._slabs:
                codes = pair_codes.take(rows[row_slice], axis=0)
                size = len(batch_classes) * pair_codes.shape[1] * _DIGIT_BASE
                offsets = (class_ranks * pair_codes.shape[1] * _DIGIT_BASE).astype(
                    np.min_scalar_type(size)
                )
                high_indices = (codes >> _DIGIT_BITS) + offsets[:, None]
                low_indices = high_indices ^ ((high_indices ^ codes) & _DIGIT_BASE - 1)
                for digit_position, indices in enumerate((high_indices, low_indices)):
                    histogram = np.bincount(indices.ravel(), minlength=size).astype(
                        counts.dtype
                    )
                    counts[
                        batch_classes, digit_position, pair_slice
                    ] += histogram.reshape(len(batch_classes), -1, _DIGIT_BASE)


def _encode_digit(bins: np.ndarray, flag_indices: np.ndarray) -> np.ndarray:
    digit = bins[flag_indices[-1]].copy()
    for index in flag_indices[-2::-1]:
        digit += digit
        digit += bins[index]
    return digit


def _to_row_major(pairs: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    row_major = np.empty((len(pairs[0][0]), len(pairs)), np.uint16)
    pair_offsets = np.arange(len(pairs), dtype=np.uint16)[:, None] * _DIGIT_BASE**2
    for row_slice in _row_slices(len(row_major), _ROWS_PER_TILE):
        codes = np.array([high[row_slice] for high, _ in pairs], np.uint16)
        codes *= _DIGIT_BASE
        codes += pair_offsets
        codes += np.array([low[row_slice] for _, low in pairs], np.uint16)
        row_major[row_slice] = codes.T
    return row_major


def _row_slices(n_rows: int, batch_size: int = _ROWS_PER_BATCH) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


class BlockCounter:
    """Builds a block's histograms model by model, caching shared counts. ``holdouts`` lists each model's fold."""

    def __init__(
        self, block: Block, widths: np.ndarray, holdouts: Sequence[int | None] = ()
    ) -> None:
        self._block = block
        self._widths = widths
        self._flagged_rows = {}
        self._folds = (
            list(dict.fromkeys(holdouts))
            if len(holdouts) >= _MODEL_COUNT_THRESHOLD
            else []
        )
        self._first_sides: dict[Hashable, tuple[np.ndarray, np.ndarray]] = {}
        use_pairs = (
            len(holdouts) > 1
            and widths.max() <= _DIGIT_BASE
            and np.count_nonzero(widths > 1) >= _INPUT_COUNT_THRESHOLD
        )
        self._paired = PairedBins(block.bins, widths) if use_pairs else None

    def sides(
        self,
        frontiers: Sequence[Frontier],
        is_above: np.ndarray,
        holdout: int | None,
        sampling_key: Hashable = None,
    ) -> Iterator[np.ndarray]:
        """Yield the same counts as ``build_gradient_histograms`` for the rows outside the ``holdout`` fold.

        Models with the same ``sampling_key`` exclude the same rows, which are routed to each frontier's last leaf.
        """
        train_mask = ~self._block.held_out(holdout)
        if self._paired is None:
            yield from build_gradient_histograms(
                frontiers,
                self._block.bins,
                self._widths,
                is_above,
                train_mask,
                self._flagged_rows,
            )
            return
        sampled_frontiers = (
            frontiers
            if sampling_key and len(frontiers) <= _SAMPLE_COUNT_THRESHOLD
            else ()
        )
        totals = None
        if holdout in self._folds:
            totals = self._totals(
                train_mask,
                is_above,
                holdout,
                sampled_frontiers,
                sampling_key if sampled_frontiers else None,
            )
        n_previous_strata = 1
        for frontier_group, classes, n_classes in iter_joint_classes(
            frontiers, is_above
        ):
            strata = (
                _compute_strata(frontier_group)
                if sampled_frontiers
                else np.zeros(n_classes // 2, int)
            )
            if totals is None:
                joint_counts = self._paired.count(train_mask, classes, n_classes)
            else:
                group_totals = totals.reshape(
                    n_previous_strata, strata[-1] + 1, -1, *totals.shape[1:]
                )
                joint_counts = self._count(
                    train_mask,
                    classes,
                    strata,
                    group_totals.sum(axis=(0, 2), dtype=group_totals.dtype),
                )
                n_previous_strata *= strata[-1] + 1
            for frontier, counts in zip(
                frontier_group, marginalize_counts(joint_counts, frontier_group)
            ):
                yield self._paired.histograms(counts, frontier.inputs)

    def _totals(
        self,
        train_mask: np.ndarray,
        is_above: np.ndarray,
        holdout: int | None,
        sampled_frontiers: Sequence[Frontier],
        sampling_key: Hashable,
    ) -> np.ndarray:
        """Count training rows by stratum and residual sign. Later models recount only rows whose sign differs."""
        classes_per_fold = 2 ** (len(sampled_frontiers) + 1)
        classes = np.zeros(len(is_above), np.uint8)
        for bit in (
            *(
                frontier.leaves == frontier.n_leaves - 1
                for frontier in sampled_frontiers
            ),
            is_above,
        ):
            classes += classes + bit
        if sampling_key not in self._first_sides:
            n_classes = classes_per_fold * (len(self._folds) + 1)
            fold_classes = classes.astype(np.min_scalar_type(n_classes))
            for fold_index, fold in enumerate(self._folds, 1):
                fold_classes[self._block.held_out(fold)] += (
                    classes_per_fold * fold_index
                )
            counts = self._paired.count(np.ones_like(is_above), fold_classes, n_classes)
            self._first_sides[sampling_key] = is_above, counts.reshape(
                n_classes // classes_per_fold, classes_per_fold // 2, 2, -1
            )
        baseline_is_above, fold_counts = self._first_sides[sampling_key]
        flipped_counts = self._paired.count(
            train_mask & (is_above != baseline_is_above), classes, classes_per_fold
        ).reshape(classes_per_fold // 2, 2, -1)
        holdout_counts = fold_counts[1 + self._folds.index(holdout)]
        return (
            fold_counts.sum(axis=0, dtype=fold_counts.dtype)
            - holdout_counts
            - flipped_counts[:, ::-1]
            + flipped_counts
        )

    def _count(
        self,
        train_mask: np.ndarray,
        classes: np.ndarray,
        strata: np.ndarray,
        totals: np.ndarray,
    ) -> np.ndarray:
        """Count all leaves except each stratum's largest, which is derived by subtraction from its ``totals``."""
        leaves, n_classes = classes >> 1, 2 * len(strata)
        leaf_sizes = np.bincount(leaves, minlength=len(strata))
        largest_leaves = [
            int(np.where(strata == stratum, leaf_sizes, -1).argmax())
            for stratum in range(len(totals))
        ]
        row_mask = reduce(
            np.logical_and, (leaves != leaf for leaf in largest_leaves), train_mask
        )
        counts = self._paired.count(row_mask, classes, n_classes).reshape(
            len(strata), 2, -1
        )
        for stratum, leaf in enumerate(largest_leaves):
            counts[leaf] = totals[stratum] - counts[
                (strata == stratum) & (leaf_sizes > 0)
            ].sum(axis=0, dtype=counts.dtype)
        return counts.reshape(n_classes, -1)


def _compute_strata(frontiers: Sequence[Frontier]) -> np.ndarray:
    """Return the stratum of each leaf combination: one bit per tree, set if its row sample excludes those rows."""
    strata = np.zeros(1, int)
    for frontier in frontiers:
        strata = (
            2 * strata[:, None]
            + (np.arange(frontier.n_leaves) == frontier.n_leaves - 1)
        ).ravel()
    return strata
