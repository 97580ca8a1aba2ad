"""Convert features to and from MLlib vectors, whose metadata holds feature names and marks categorical features."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, size

from slotcast.learning.binning import encode_categories
from slotcast.operators.matrix import VALUES, Matrix, to_arrays

FEATURES = "features"

_ROWS_PER_TASK = 20_000


def to_vectors(
    inputs: Matrix,
    keep_cols: Sequence[str],
    category_codes: Mapping[str, Sequence[float]],
    features_col: str = FEATURES,
    raw_features: Sequence[str] = (),
) -> DataFrame:
    """Return ``keep_cols``, the ``raw_features`` as unencoded columns, and all features assembled into one vector.

    ``category_codes`` holds the known values of each categorical feature, as returned by ``get_category_codes``.
    Known values are indexed from 1 and unseen values map to 0, so MLlib trees need a ``maxBins`` greater than the
    number of known values. Missing values are also filled with 0.
    """
    names = inputs.names

    def encode_block(block: np.ndarray, _: pa.RecordBatch) -> list[pa.Array]:
        encoded = np.nan_to_num(block)
        for name, known_values in category_codes.items():
            encoded[:, names.index(name)] = encode_categories(
                block[:, names.index(name)], known_values
            )
        return [
            *(block[:, names.index(name)] for name in raw_features),
            to_arrays(encoded),
        ]

    attributes = {
        "numeric": [
            {"idx": index, "name": name}
            for index, name in enumerate(names)
            if name not in category_codes
        ],
        "nominal": [
            {
                "idx": names.index(name),
                "name": name,
                "num_vals": len(category_codes[name]) + 1,
            }
            for name in category_codes
        ],
    }
    ml_attr = {
        "attrs": {attr_type: attrs for attr_type, attrs in attributes.items() if attrs},
        "num_attrs": len(names),
    }
    encoded_df = inputs.map_blocks(
        encode_block,
        dict.fromkeys(raw_features, pa.float64()) | {VALUES: pa.list_(pa.float64())},
        keep_cols,
    )
    return encoded_df.select(
        *keep_cols,
        *raw_features,
        array_to_vector(col(VALUES)).alias(features_col, metadata={"ml_attr": ml_attr}),
    )


def coalesce_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce small partitions, since MLlib scans them hundreds of times and each one shuffles full histograms."""
    return df.coalesce(max(1, math.ceil(n_rows / _ROWS_PER_TASK)))


def from_vectors(df: DataFrame, features_col: str = FEATURES) -> Matrix:
    """Convert a vector column to a ``Matrix``. Feature names missing from the metadata default to ``COLUMN_INDEX``."""
    array_df = df.withColumn(VALUES, vector_to_array(df[features_col]))
    ml_attr = df.schema[features_col].metadata.get("ml_attr", {})
    n_features = ml_attr.get("num_attrs") or array_df.select(size(VALUES)).first()[0]
    names = {
        attr["idx"]: attr.get("name")
        for attrs in ml_attr.get("attrs", {}).values()
        for attr in attrs
    }
    return Matrix(
        array_df,
        tuple(
            names.get(index) or f"{features_col}_{index}" for index in range(n_features)
        ),
    )


def get_categorical_indices(df: DataFrame, features_col: str = FEATURES) -> list[int]:
    """Return the indices marked as nominal in a vector column's metadata, e.g. by a ``StringIndexer``."""
    attributes = df.schema[features_col].metadata.get("ml_attr", {}).get("attrs", {})
    return [attr["idx"] for attr in attributes.get("nominal", [])]
