"""Pairwise-complete Pearson correlations: each pair of columns uses all rows where both are non-null.

MLlib's correlation needs complete rows, and SQL would need one aggregate per pair. Instead, the moments of
all pairs are computed per batch with a few matrix products and then merged.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slotcast.operators.lookup import create_local_table
from slotcast.operators.matrix import Matrix
from slotcast.operators.summaries import Summaries, reduce_summaries

_RANKING_DECIMALS = 9


def pairwise_correlations(
    df: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str]
) -> DataFrame:
    """Return one (column_a, column_b, correlation, n_pairs) row per left and right column pair, in a single scan.

    The correlation is null if fewer than two rows have both values, or if either column is constant on those rows.
    """
    matrix = Matrix.pack(df, list(dict.fromkeys([*left_cols, *right_cols])))
    read_left = matrix.select(left_cols).read
    read_right = matrix.select(right_cols).read

    def summarise_batch(batch: pa.RecordBatch) -> Summaries:
        yield "moments", _pairwise_moments(read_left(batch), read_right(batch))

    moments = reduce_summaries(matrix.frame, summarise_batch, _merge).get(
        "moments", np.zeros((6, len(left_cols), len(right_cols)))
    )
    count, _, _, m2_a, m2_b, comoment = moments
    scale = np.sqrt(m2_a * m2_b)
    correlation = np.divide(
        comoment, scale, out=np.full_like(scale, np.nan), where=scale > 0
    ).clip(-1, 1)
    if list(left_cols) == list(right_cols):
        correlation = (correlation + correlation.T) / 2
        np.fill_diagonal(correlation, correlation.diagonal().round())
    pairs = (
        (left_cols[i], right_cols[j], correlation[i, j], int(count[i, j]))
        for i, j in np.ndindex(count.shape)
    )
    return create_local_table(
        df.sparkSession,
        pairs,
        "column_a string, column_b string, correlation double, n_pairs long",
    )


def rank_by_correlation(
    df: DataFrame, feature_cols: Sequence[str], target_col: str
) -> DataFrame:
    """Rank features from 1 by descending absolute correlation with the target, nulls last and ties broken by name."""
    order_expr = f"round(abs(correlation), {_RANKING_DECIMALS}) DESC NULLS LAST"
    return pairwise_correlations(df, feature_cols, [target_col]).selectExpr(
        "column_a AS feature",
        "correlation",
        "n_pairs",
        f"row_number() OVER (PARTITION BY column_b ORDER BY {order_expr}, column_a) AS corr_rank",
    )


def get_top_features(ranking_df: DataFrame, n_features: int) -> list[str]:
    """Return the names of the top ``n_features`` features in a ``rank_by_correlation`` result."""
    return [row.feature for row in ranking_df.orderBy("corr_rank").head(n_features)]


def _pairwise_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each pair's count, two means, two sums of squared deviations (M2) and co-moment as a stacked array."""
    (mask_a, mean_a, a), (mask_b, mean_b, b) = _centre_block(left), _centre_block(right)
    count = mask_a.T @ mask_b
    divisor = np.maximum(count, 1)
    sum_a, sum_b = a.T @ mask_b, mask_a.T @ b
    sum_sq_a = (a * a).T @ mask_b
    sum_sq_b = mask_a.T @ (b * b)
    m2_a = sum_sq_a - sum_a**2 / divisor
    m2_b = sum_sq_b - sum_b**2 / divisor
    means = mean_a[:, None] + sum_a / divisor, mean_b + sum_b / divisor
    moments = np.stack([count, *means, m2_a, m2_b, a.T @ b - sum_a * sum_b / divisor])

    # Recompute pairs affected by catastrophic cancellation individually, so that constant columns are detected.
    for i, j in np.argwhere(
        (count > 0) & ((m2_a <= 1e-4 * sum_sq_a) | (m2_b <= 1e-4 * sum_sq_b))
    ):
        pair = np.stack([left[:, i], right[:, j]])[:, mask_a[:, i] * mask_b[:, j] > 0]
        mean = pair[:, 0] + (pair - pair[:, :1]).mean(axis=1)
        x, y = pair - mean[:, None]
        moments[1:, i, j] = *mean, x @ x, y @ y, x @ y
    return moments


def _centre_block(block: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    valid_mask = ~np.isnan(block)
    means = np.where(valid_mask, block, 0).sum(axis=0) / np.maximum(
        valid_mask.sum(axis=0), 1
    )
    return valid_mask.astype(float), means, np.where(valid_mask, block - means, 0)


def _merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
    count = first[0] + second[0]
    second_weight = second[0] / np.maximum(count, 1)
    delta = second[1:3] - first[1:3]
    means = np.where(first[0] > 0, first[1:3] + delta * second_weight, second[1:3])
    correction = (
        np.stack([delta[0] ** 2, delta[1] ** 2, delta[0] * delta[1]])
        * first[0]
        * second_weight
    )
    return np.stack([count, *means, *(first[3:] + second[3:] + correction)])
