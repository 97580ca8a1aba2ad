"""Deterministic uniform sampling with an exact sample size."""

import math

from pyspark.sql import DataFrame

from slotcast.functions.sql import quote
from slotcast.storage import checkpoint_with_metric


def sample_keys(
    df: DataFrame, key_col: str, sample_size: int, seed: int = 42
) -> DataFrame:
    """Sample exactly min(sample_size, row count) values of a unique key, uniformly and without replacement.

    Selects the keys with the smallest seeded hashes, so the result does not depend on row order or partitioning.
    A hash threshold limits the sort to slightly more than ``sample_size`` keys. In the unlikely case
    that too few keys pass, the threshold is doubled and the filter is retried.
    """
    hashed_df = df.selectExpr(
        quote(key_col),
        f"shiftrightunsigned(xxhash64({quote(key_col)}, {seed}L), 2) AS _draw",
    )
    total_rows = hashed_df.count()
    if total_rows <= sample_size:
        return hashed_df.drop("_draw")
    fraction = (sample_size + 6 * math.sqrt(sample_size) + 10) / total_rows
    while True:
        candidates_df, count = checkpoint_with_metric(
            hashed_df.where(f"_draw <= {int(min(fraction, 1) * 2**62)}L")
        )
        if count >= sample_size:
            return (
                candidates_df.orderBy("_draw", key_col).limit(sample_size).drop("_draw")
            )
        fraction *= 2
