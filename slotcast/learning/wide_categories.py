"""Split finding for high-cardinality categorical features. Every category code is counted separately, however rare.

Counts are sparse: a leaf stores only the codes that reach it, so their size is bounded by the row count. The usual
gain would overfit, because sorting rare codes by mean gradient sorts the rows by their own gradients, and an ID column
would beat every real feature. Rows are therefore ranked by a leave-one-out mean, which estimates the gain on new rows.
"""

from collections.abc import Iterator

import numpy as np

from slotcast.learning.tree import CATEGORY_PRIOR_ROWS, compute_split_gains

# Sorted category codes and, per code, the number of rows below and above their prediction.
CodeCounts = tuple[np.ndarray, np.ndarray]


def count_codes(
    leaves: np.ndarray, codes: np.ndarray, is_above: np.ndarray
) -> Iterator[tuple[int, CodeCounts]]:
    """Count rows by category code and gradient sign for each non-empty leaf."""
    code_bits = int(codes.max(initial=0)).bit_length()
    n_leaves = int(leaves.max(initial=0)) + 1
    dtype = np.promote_types(np.uint32, np.min_scalar_type(2 * n_leaves << code_bits))
    packed_rows = np.sort(
        (leaves.astype(dtype) << code_bits | codes.astype(dtype)) << 1 | is_above
    )
    starts = _run_starts(packed_rows >> 1)
    keys = packed_rows.take(starts) >> 1
    bounds = np.r_[starts, len(packed_rows)]
    n_above = np.diff(np.r_[0, np.cumsum(packed_rows & 1, dtype=np.int64)].take(bounds))
    sign_counts = np.column_stack(
        [_downcast_counts(np.diff(bounds) - n_above), _downcast_counts(n_above)]
    )
    leaf_bounds = keys.searchsorted(np.arange(n_leaves + 1, dtype=dtype) << code_bits)
    for leaf in np.flatnonzero(np.diff(leaf_bounds)).tolist():
        span = slice(leaf_bounds[leaf], leaf_bounds[leaf + 1])
        yield leaf, (
            (keys[span] - (leaf << code_bits)).astype(np.uint32),
            sign_counts[span].copy(),
        )


def add_code_counts(left: CodeCounts, right: CodeCounts) -> CodeCounts:
    codes = np.concatenate([left[0], right[0]])
    # A stable sort merges two sorted runs in linear time. Codes present in both become adjacent duplicates.
    order = codes.argsort(kind="stable")
    codes = codes.take(order)
    starts = _run_starts(codes)
    is_duplicate = codes[1:] == codes[:-1]
    dtype = np.min_scalar_type(
        int(left[1].max(initial=0)) + int(right[1].max(initial=0))
    )
    sign_counts = np.empty((len(starts), 2), dtype)
    for sign in range(2):
        counts = np.concatenate(
            [left[1][:, sign], right[1][:, sign]], dtype=dtype, casting="unsafe"
        ).take(order)
        counts[:-1] += counts[1:] * is_duplicate
        sign_counts[:, sign] = counts.take(starts)
    return codes.take(starts), _downcast_counts(sign_counts)


def best_subset(counts: CodeCounts, min_rows: int) -> tuple[float, np.ndarray]:
    """Return the gain of a leaf's best split and the codes it splits off. Unseen codes stay with the remainder."""
    codes, sign_counts = counts
    # Codes with identical counts rank the same, and there are far fewer distinct count pairs than codes.
    base = int(sign_counts[:, 1].max()) + 1
    count_pairs, n_codes = np.unique(
        sign_counts[:, 0].astype(np.uint64) * base + sign_counts[:, 1],
        return_counts=True,
    )
    below, above = (arr.astype(float) for arr in np.divmod(count_pairs, base))
    rows_per_code = below + above
    total_above = (n_codes * above).sum()
    total_rows = (n_codes * rows_per_code).sum()
    prior = CATEGORY_PRIOR_ROWS * total_above / total_rows

    n_rows = np.r_[n_codes * above, n_codes * below]
    n_above = np.r_[n_codes * above, np.zeros(len(count_pairs))]
    leave_one_out_rates = (np.r_[above - 1, above] + prior) / (
        np.r_[rows_per_code, rows_per_code] - 1 + CATEGORY_PRIOR_ROWS
    )
    unique_rates, rate_indices = np.unique(
        leave_one_out_rates[n_rows > 0], return_inverse=True
    )
    left_above, left_rows = (
        np.bincount(rate_indices, weights[n_rows > 0]).cumsum()
        for weights in (n_above, n_rows)
    )
    gains = compute_split_gains(
        left_above, left_rows, total_above, total_rows, min_rows
    )
    # Leaving a row out biases its code's rate away from that row. Splits that only capture this bias get zero gain.
    gains[left_above * total_rows >= total_above * left_rows] = 0
    last_left = gains.argmax()
    if not gains[last_left]:
        return 0.0, codes[:0]

    below, above = sign_counts.T.astype(float)
    code_rates = (above + prior) / (below + above + CATEGORY_PRIOR_ROWS)
    unseen_are_low = prior / CATEGORY_PRIOR_ROWS <= unique_rates[last_left]
    in_subset = (
        code_rates >= unique_rates[last_left + 1]
        if unseen_are_low
        else code_rates <= unique_rates[last_left]
    )
    return float(gains[last_left]), codes[in_subset]


def _run_starts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
