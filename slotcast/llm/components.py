"""Distributed connected components for graphs that need not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from slotcast.storage import checkpoint, checkpoint_with_metric

LINKS = "node long, parent long"
_STARS = f"{LINKS}, at_home boolean"
_LINKS_AT_ONCE = 1_000_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Contract (node, parent) edges to stars: one row per node, with its component's smallest node as ``parent``.

    The smallest node itself has no row. Each iteration merges components within each partition, then points every
    node at its grandparent (pointer jumping), which halves long chains. To limit skew, a map-side merge first reduces
    each hub to one edge per task, and edges are then partitioned by their larger endpoint, never by the star's centre.
    The join on the centre uses plain shuffles on both sides, so adaptive query execution can split skewed partitions.
    """
    edges_df = edges_df.mapInArrow(_compute_local_components, _STARS)
    while True:
        partitioned_df = (
            edges_df.select("node", "parent")
            .repartition("node")
            .sortWithinPartitions("node")
        )
        forest_df = checkpoint(
            partitioned_df.mapInArrow(_compute_local_components, _STARS)
        )
        grandparents_df = forest_df.where("at_home").select(
            col("node").alias("parent"), col("parent").alias("above")
        )
        joined_df, n_unresolved = checkpoint_with_metric(
            forest_df.join(grandparents_df, "parent", "left"),
            "count_if(above IS NOT NULL OR NOT at_home)",
        )
        if not n_unresolved:
            return forest_df.drop("at_home")
        edges_df = joined_df.select("node", coalesce("above", "parent").alias("parent"))


def _compute_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract edges in bounded chunks. If the input is sorted by node, each node's edges stay in the same chunk."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if sum(map(len, buffered)) >= _LINKS_AT_ONCE:
            [other_node_rows] = np.nonzero(
                batch["node"].to_numpy() != buffered[-1]["node"][-1].as_py()
            )
            if len(other_node_rows):
                yield _contract_to_stars(
                    pa.concat_batches([*buffered, batch.slice(0, other_node_rows[0])])
                )
                buffered = []
                batch = batch.slice(other_node_rows[0])
        buffered.append(batch)
    if buffered:
        yield _contract_to_stars(pa.concat_batches(buffered))


def _contract_to_stars(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each non-root node to the smallest node in its component within this batch.

    ``at_home`` marks nodes whose own edges are in the batch. The rest appear only as parents and may get a second row.
    """
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"], edges["parent"]]), return_inverse=True
    )
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    is_child = nodes != nodes[root]
    is_source = np.bincount(src, minlength=len(nodes)) > 0
    return pa.record_batch(
        {
            "node": nodes[is_child],
            "parent": nodes[root][is_child],
            "at_home": is_source[is_child],
        }
    )
