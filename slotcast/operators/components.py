"""Principal component analysis (PCA) of standardised columns."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from slotcast.functions.sql import number_array, with_columns
from slotcast.operators.scaling import Scaler


def with_principal_components(
    df: DataFrame, input_cols: Sequence[str], output_cols: Sequence[str]
) -> DataFrame:
    """Add the top principal component scores as ``output_cols``, up to the number of input columns.

    Each component's sign is chosen so that its largest-magnitude loading is positive, which makes the
    scores deterministic.
    """
    output_cols = output_cols[: len(input_cols)]
    if not output_cols or df.limit(2).count() < 2:
        return with_columns(df, dict.fromkeys(output_cols, "0D"))
    scaled_df = with_columns(df, {"_point": Scaler.fit(df, input_cols).point})
    vectors_df = scaled_df.select(array_to_vector(col("_point")).alias("features"))
    components = (
        PCA(k=len(output_cols), inputCol="features").fit(vectors_df).pc.toArray().T
    )
    score_exprs = {}
    for name, loadings in zip(output_cols, components):
        loadings_expr = number_array(
            loadings * np.sign(loadings[np.abs(loadings).argmax()])
        )
        score_exprs[name] = (
            f"aggregate(zip_with(_point, {loadings_expr}, (x, w) -> x * w), 0D, (total, term) -> total + term)"
        )
    return with_columns(scaled_df, score_exprs).drop("_point")
