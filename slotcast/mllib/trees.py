"""Parse fitted MLlib trees, which PySpark exposes only as a debug string, and count the splits per feature."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel, Transformer

# ``toDebugString`` lists nodes depth first: "If (feature 2 <= 0.5)", "If (feature 2 in {0.0})", "Predict: 1.0".
_NODE_PATTERN = re.compile(
    r"^ *(?:If \(feature (\d+) (?:<= (\S+)|in \{(.*)\})\)|Predict: (\S+))$",
    re.MULTILINE,
)


class Leaf(NamedTuple):
    value: float

    def splits(self) -> Iterator[Split]:
        return iter(())

    def predict(self, block: np.ndarray) -> np.ndarray:
        return np.full(len(block), self.value)


class Split(NamedTuple):
    """Internal node. Routes a row ``left`` if feature ``position`` is at most ``threshold`` or in ``categories``."""

    position: int
    threshold: float | None
    categories: tuple[float, ...] | None
    left: Leaf | Split
    right: Leaf | Split

    def splits(self) -> Iterator[Split]:
        yield self
        yield from self.left.splits()
        yield from self.right.splits()

    def predict(self, block: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of an (n_rows, n_features) array."""
        values = block[:, self.position]
        left_mask = (
            values <= self.threshold
            if self.categories is None
            else np.isin(values, self.categories)
        )
        return np.where(left_mask, self.left.predict(block), self.right.predict(block))


def parse_trees(model: Transformer) -> list[Leaf | Split]:
    """Return the root node of each tree in a decision tree, random forest or gradient-boosted model."""
    if not hasattr(model, "toDebugString"):
        raise TypeError(f"{type(model).__name__} is not made of MLlib trees")
    matches = _NODE_PATTERN.finditer(model.toDebugString)

    def parse_node(match: re.Match) -> Leaf | Split:
        feature_index, threshold, categories, value = match.groups()
        if value:
            return Leaf(float(value))
        codes = (
            None
            if threshold
            else tuple(float(code) for code in categories.split(",") if code)
        )
        return Split(
            int(feature_index),
            threshold and float(threshold),
            codes,
            parse_node(next(matches)),
            parse_node(next(matches)),
        )

    return [parse_node(root) for root in matches]


def get_last_stage(model: Transformer) -> Transformer:
    return (
        get_last_stage(model.stages[-1]) if isinstance(model, PipelineModel) else model
    )


def count_splits(model: Transformer) -> np.ndarray:
    """Count a tree model's splits per feature index. For a pipeline, the last stage is used.

    MLlib's ``featureImportances`` are gains normalised to sum to 1, so a split-count threshold cannot apply to them.
    """
    model = get_last_stage(model)
    if hasattr(model, "splitCounts"):
        return model.splitCounts
    feature_indices = [
        split.position for root in parse_trees(model) for split in root.splits()
    ]
    return np.bincount(np.array(feature_indices, np.int64), minlength=model.numFeatures)
