"""Discretise numeric features into bins and index-encode categorical features to reduce memory per row."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa

from slotcast.operators.matrix import Matrix, iter_columns
from slotcast.operators.quantiles import quantiles_and_summary

# Up to this many bin edges, comparing a value with all of them is faster than a binary search.
_SMALL_CUT_COUNT = 64
# A categorical feature with more codes than this is treated as high-cardinality ("wide").
_SMALL_CODE_COUNT = 255


@dataclass(frozen=True)
class Binning:
    """Per-feature bins. ``points`` holds upper bin edges for numeric features and sorted codes for categorical ones.

    Missing values and unseen category codes map to bin 0.
    """

    names: Sequence[str]
    points: Sequence[Sequence[float]]
    categorical: Sequence[str]

    @classmethod
    def fit(
        cls, inputs: Matrix, n_bins: int, categorical: Iterable[str] = ()
    ) -> Binning:
        """Compute quantile bin edges, accurate to an eighth of a bin, and collect category codes in the same scan."""
        category_indices = {
            name: inputs.names.index(name)
            for name in categorical
            if name in inputs.names
        }

        def collect_codes(
            block: np.ndarray, _: pa.RecordBatch
        ) -> dict[str, np.ndarray]:
            return {
                name: _distinct_values(block[:, index])
                for name, index in category_indices.items()
            }

        def merge_codes(
            left: dict[str, np.ndarray], right: dict[str, np.ndarray]
        ) -> dict[str, np.ndarray]:
            return {
                name: _distinct_values(np.r_[left[name], right[name]])
                for name in category_indices
            }

        probabilities = np.linspace(0, 1, n_bins).tolist()
        edges, seen_codes = quantiles_and_summary(
            inputs, probabilities, 1 / (4 * n_bins), collect_codes, merge_codes
        )
        codes = {
            name: seen_codes[name].tolist() if seen_codes else []
            for name in category_indices
        }
        points = {
            name: np.unique(row[row < row[-1]]).tolist()
            for name, row in zip(inputs.names, edges)
        } | codes
        return cls(list(points), list(points.values()), list(codes))

    @property
    def widths(self) -> np.ndarray:
        """Number of bins for each feature."""
        return np.array([len(points) + 1 for points in self.points])

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(max(map(len, self.points), default=0))

    @property
    def is_category(self) -> np.ndarray:
        return np.array([name in self.categorical for name in self.names])

    @property
    def is_wide(self) -> np.ndarray:
        """Mask of high-cardinality categorical features, which use sparse per-leaf counts, not dense histograms."""
        return self.is_category & (self.widths > _SMALL_CODE_COUNT + 1)

    @property
    def histogram_widths(self) -> np.ndarray:
        return np.where(self.is_wide, 1, self.widths)

    def select(self, names: Sequence[str]) -> Binning:
        points = dict(zip(self.names, self.points))
        return Binning(
            list(names),
            [points[name] for name in names],
            [c for c in self.categorical if c in names],
        )

    def with_arrays(self) -> Binning:
        """Return a NumPy-backed copy for tasks, so that category codes (possibly millions) are converted only once."""
        return replace(
            self, points=[np.asarray(points, float) for points in self.points]
        )

    def apply(
        self, block: np.ndarray, feature_indices: Iterable[int] | None = None
    ) -> np.ndarray:
        """Bin a (rows, features) block into a (features, rows) array. Features not in ``feature_indices`` stay 0."""
        bins = np.zeros(block.shape[::-1], self.bin_type)
        indices = (
            range(len(self.names))
            if feature_indices is None
            else sorted(feature_indices)
        )
        for index, values in zip(indices, iter_columns(block, indices)):
            points = self.points[index]
            if self.names[index] in self.categorical:
                bins[index] = encode_categories(values, points)
            elif len(points) <= _SMALL_CUT_COUNT:
                bins[index] = (values > np.array(points)[:, None]).sum(
                    axis=0, dtype=np.uint8
                )
            else:
                bins[index] = np.where(
                    np.isnan(values), 0, np.searchsorted(points, values)
                )
        return bins


def encode_categories(values: np.ndarray, codes: Sequence[float]) -> np.ndarray:
    """Map each value to its 1-based index in the sorted ``codes``, or to 0 if it is not found."""
    known_codes = np.asarray(codes if len(codes) else [np.nan], float)
    indices = np.searchsorted(known_codes, values)
    return np.where(known_codes.take(indices, mode="clip") == values, indices + 1, 0)


def get_category_codes(
    inputs: Matrix, categorical: Iterable[str]
) -> dict[str, Sequence[float]]:
    """Return the distinct codes of each ``categorical`` feature present in ``inputs``."""
    names = [name for name in categorical if name in inputs.names]
    return (
        dict(zip(names, Binning.fit(inputs.select(names), 2, names).points))
        if names
        else {}
    )


def _distinct_values(values: np.ndarray) -> np.ndarray:
    return np.unique(values[~np.isnan(values)] + 0.0)
