"""K-means with restarts, and assignment of points to their nearest centre. Points are arrays of doubles."""

import json
import math
from collections.abc import Sequence
from functools import partial
from itertools import islice

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from slotcast.functions.sql import number, quote, string_array, with_columns
from slotcast.session import run_concurrently
from slotcast.storage import checkpoint

_POINTS_PER_TASK = 100_000
_MAX_EXTRA_COPIES = 1000
# Lloyd's algorithm always converges, but rounding could make a point oscillate between two centres.
# Reaching this limit raises an error.
_ITERATION_LIMIT = 100_000
_CENTROIDS_PER_PASS = 4096


def fit_kmeans_centres(
    df: DataFrame,
    key_col: str,
    point_expr: str,
    k_values: Sequence[int],
    weight_expr: str = "1",
    n_init: int = 10,
    seed: int = 42,
) -> list[list[list[float]]]:
    """For each k in ``k_values``, run k-means to convergence ``n_init`` times and return the lowest-cost centres.

    ``point_expr`` and ``weight_expr`` are SQL expressions. If there are at most k distinct points, each becomes a
    centre. Centres are ordered by the minimum ``key_col`` value in their cluster.
    """
    spark = df.sparkSession
    points_df = checkpoint(
        df.selectExpr(
            f"{quote(key_col)} AS key",
            f"{point_expr} AS point",
            f"double({weight_expr}) AS weight",
        )
    )
    n_points, total_weight = points_df.selectExpr("count(*)", "sum(weight)").first()
    if not n_points:
        return [[] for _ in k_values]
    vectors_df = _weighted_vectors(points_df, n_points, total_weight)

    def run_kmeans(
        k: int, seed_offset: int, init_steps: int
    ) -> tuple[float, KMeansModel]:
        # MLlib's block solver fails whenever initialisation yields fewer than k centres.
        options = {
            "solver": "row",
            "initSteps": init_steps,
            "maxIter": _ITERATION_LIMIT,
            "tol": 1e-12,
        }
        model = KMeans(k=k, seed=seed + seed_offset, weightCol="weight", **options).fit(
            vectors_df
        )
        summary = model.summary
        if summary.numIter >= _ITERATION_LIMIT:
            raise ArithmeticError(
                f"k-means did not converge in {_ITERATION_LIMIT} iterations"
            )
        return summary.trainingCost, model

    def fit_best_centres(k: int) -> list[list[float]]:
        # Two initialisation steps usually find k centres, but with extreme outliers a step may add only one.
        for init_steps in (2, k):
            runs = run_concurrently(
                spark,
                [
                    partial(run_kmeans, k, seed_offset, init_steps)
                    for seed_offset in range(n_init)
                ],
            )
            centres = [
                centre.tolist()
                for centre in min(runs, key=lambda run: run[0])[1].clusterCenters()
            ]
            if (
                len(centres) == k
                or len(centres) == points_df.select("point").distinct().count()
            ):
                break
        min_keys_df = points_df.groupBy(
            expr(f"{nearest_centre_expr('point', centres)}.centre AS centre")
        ).agg(F.min("key"))
        return [
            centres[index]
            for index, _ in sorted(min_keys_df.collect(), key=lambda row: row[1])
        ]

    return run_concurrently(spark, [partial(fit_best_centres, k) for k in k_values])


def _weighted_vectors(
    points_df: DataFrame, n_points: int, total_weight: float
) -> DataFrame:
    """Build weighted vectors, partitioned and sorted by key so that seeded runs do not depend on input order."""
    # MLlib ignores weights when choosing initial centres, so high-weight points are split into lower-weight copies.
    n_copies_expr = (
        f"int(ceil(weight / {number(max(1, total_weight / _MAX_EXTRA_COPIES))}))"
    )
    return checkpoint(
        points_df.repartition(math.ceil(n_points / _POINTS_PER_TASK), "key")
        .sortWithinPartitions("key")
        .selectExpr(
            "point",
            f"explode(array_repeat(weight / {n_copies_expr}, {n_copies_expr})) AS weight",
        )
        .select(array_to_vector(col("point")).alias("features"), "weight")
    )


def nearest_centre_expr(
    point_expr: str, centres: Sequence[Sequence[float]], decimals: int | None = None
) -> str:
    """Return a SQL expression for a struct of the nearest centre's squared ``distance`` and index (``centre``).

    If ``decimals`` is set, distances are rounded before comparison. Ties resolve to the lowest index.
    """
    centres_expr = f"from_json('{json.dumps(centres)}', 'array<array<double>>')"
    distance_expr = f"aggregate(zip_with({point_expr}, c, (a, b) -> (a - b) * (a - b)), 0D, (total, term) -> total + term)"
    if decimals is not None:
        distance_expr = f"round({distance_expr}, {decimals})"
    return f"array_min(transform({centres_expr}, (c, i) -> named_struct('distance', {distance_expr}, 'centre', i)))"


def nearest_centre_index(
    point: np.ndarray, centres: Sequence[Sequence[float]]
) -> int | None:
    return (
        int(((np.array(centres) - point) ** 2).sum(axis=1).argmin())
        if centres
        else None
    )


def compute_centroids(df: DataFrame, label_col: str, point_expr: str) -> DataFrame:
    """Return the mean point for each non-null label, as (label, centroid) rows."""
    return (
        df.where(f"{quote(label_col)} IS NOT NULL")
        .selectExpr(
            f"{quote(label_col)} AS label", f"posexplode({point_expr}) AS (axis, x)"
        )
        .groupBy("label", "axis")
        .agg(avg("x").alias("x"))
        .groupBy("label")
        .agg(expr("sort_array(collect_list(struct(axis, x))).x AS centroid"))
    )


def with_nearest_centroid(
    df: DataFrame, point_col: str, centroids_df: DataFrame, decimals: int = 9
) -> DataFrame:
    """Add ``nearest``, a struct of the squared ``distance`` to the nearest centroid and its string ``label``.

    Ties resolve to the first label in sort order. Centroids are processed in bounded batches while each row
    tracks its running minimum, so any number of centroids is supported.
    """
    nearest_df = with_columns(
        df, {"nearest": "CAST(NULL AS struct<distance: double, label: string>)"}
    )
    centroid_iter = centroids_df.orderBy("label").toLocalIterator()
    while batch := list(islice(centroid_iter, _CENTROIDS_PER_PASS)):
        candidate_expr = nearest_centre_expr(
            quote(point_col), [row.centroid for row in batch], decimals
        )
        label_expr = f"{string_array(row.label for row in batch)}[_found.centre]"
        updates = {
            "nearest": f"least(nearest, named_struct('distance', _found.distance, 'label', {label_expr}))"
        }
        nearest_df = checkpoint(
            with_columns(
                with_columns(nearest_df, {"_found": candidate_expr}), updates
            ).drop("_found")
        )
    return nearest_df
