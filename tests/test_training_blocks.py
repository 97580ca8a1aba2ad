import tracemalloc
from collections import Counter
from dataclasses import replace
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext, cloudpickle

from slotcast.functions.target import TargetScale
from slotcast.learning import boosting, tree
from slotcast.learning.binning import Binning
from slotcast.learning.ensemble import Ensemble
from slotcast.learning.model import Model
from slotcast.learning.settings import FitSpec, Settings
from slotcast.learning.shapley import ShapleyExplainer
from slotcast.learning.training_set import (
    BLOCK_COLUMN,
    Block,
    _pack_block,
    cached_table,
    read_blocks,
    training_set,
)
from slotcast.operators import summaries
from slotcast.operators.matrix import Matrix
from tests.support import settings_changed

SMALL_MODEL_SETTINGS = Settings(
    scale=TargetScale.RAW,
    learning_rate=0.5,
    depth=2,
    min_leaf_rows=10,
    max_rounds=3,
    bins=16,
)


@pytest.fixture(scope="module")
def inputs(spark) -> Matrix:
    df = spark.range(900, numPartitions=3).selectExpr(
        "id", "int(id % 5) AS fold", "id % 31 AS x", "x + id % 7 AS y"
    )
    return Matrix.pack(df, ["x"], ["id", "fold", "y"])


@pytest.mark.parametrize("n_rows", [1, 8001])
def test_binary_features_are_bit_packed(n_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(
        0, np.array([[70_000], [32], *[[2]] * 80]), (82, n_rows)
    ).astype(np.uint32)
    block = Block(
        bins, rng.random(n_rows), np.zeros(n_rows, np.int16), np.arange(n_rows)
    )
    packed = _pack_block(block)
    np.testing.assert_equal(list(read_blocks(packed)), [block])
    assert packed.nbytes < 34 * n_rows + 5000


def test_large_blocks_are_written_one_per_row_group(spark):
    blocks = spark.range(6, numPartitions=1).selectExpr(
        f"binary(repeat(string(id), 3000000)) AS {BLOCK_COLUMN}"
    )
    with cached_table(blocks) as table:
        assert [
            pq.read_metadata(urlparse(file).path).num_row_groups
            for file in table.inputFiles()
        ] == [6]


def test_training_is_unaffected_by_cache_eviction(inputs, monkeypatch):
    original_run_pass = boosting._run_pass

    def evict_then_run(blocks, *args):
        assert blocks.rdd.is_cached
        blocks.rdd.unpersist(blocking=True).persist()
        return original_run_pass(blocks, *args)

    with training_set(inputs, "id", "y", SMALL_MODEL_SETTINGS.bins) as data:
        [expected] = boosting.boost(data, [FitSpec(SMALL_MODEL_SETTINGS)])
        monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 2)
        monkeypatch.setattr(boosting, "_run_pass", evict_then_run)
        [actual] = boosting.boost(data, [FitSpec(SMALL_MODEL_SETTINGS)])
    assert (
        actual.to_document() == expected.to_document() and not data.blocks.rdd.is_cached
    )


@pytest.mark.parametrize("growing_bytes", [None, len])
def test_reduce_pairs_aggregates_within_fan_in_limit(spark, monkeypatch, growing_bytes):
    def merge(left: tuple, right: tuple) -> tuple:
        total, last_task_id, n_merged, max_merged = left
        task_id = TaskContext.get().taskAttemptId()
        n_merged = n_merged + 1 if last_task_id == task_id else 2
        return total + right[0], task_id, n_merged, max(max_merged, right[3], n_merged)

    monkeypatch.setattr(summaries, "_FAN_IN", 3)
    monkeypatch.setattr(summaries, "_HELD_BYTES", 0)
    pairs = spark.sparkContext.parallelize(
        [(value % 2, (value, None, 1, 1)) for value in range(20)], 10
    )
    actual = summaries.reduce_pairs(
        pairs, merge, lambda key, summary: (-summary[0], summary[3]), 2, growing_bytes
    )
    assert actual == {0: (-90, 3), 1: (-100, 3)}


def test_reduce_pairs_merges_partial_aggregates_flushed_by_one_task(spark, monkeypatch):
    monkeypatch.setattr(summaries, "_HELD_BYTES", 0)
    pairs = spark.sparkContext.parallelize(
        [(value % 2, {value}) for value in range(6)], 1
    )
    assert summaries.reduce_pairs(pairs, set.union, growing_bytes=len) == {
        0: {0, 2, 4},
        1: {1, 3, 5},
    }


def test_init_models_uses_exact_quantile_without_reading_blocks(inputs):
    fit_specs = [
        FitSpec(SMALL_MODEL_SETTINGS),
        FitSpec(
            replace(SMALL_MODEL_SETTINGS, quantile=0.55, scale=TargetScale.LOG),
            holdout=2,
        ),
    ]
    with training_set(inputs, "id", "y", SMALL_MODEL_SETTINGS.bins) as data:
        models = boosting.init_models(replace(data, blocks=None), fit_specs)
    ids = np.arange(900)
    y = ids % 31 + ids % 7
    expected = np.median(y), np.quantile(np.log1p(y[ids % 5 != 2]), 0.55)
    assert [model.start for model in models] == pytest.approx(expected)


@pytest.mark.parametrize("holdout", [0, 2, 4, None])
def test_histograms_are_exact_and_skip_holdout_fold(holdout, monkeypatch):
    rng = np.random.default_rng(2)
    bin_counts = np.array([32, 2, 300])
    ids = np.arange(1000)
    bins = rng.integers(0, bin_counts[:, None], (3, 1000))
    leaves = ids % 4
    is_above = ids % 3 == 0
    expected = np.zeros((4, 2, bin_counts.sum()))
    for row in ids[ids % 5 != holdout]:
        expected[
            leaves[row],
            int(is_above[row]),
            bin_counts.cumsum() - bin_counts + bins[:, row],
        ] += 1

    [block] = read_blocks(_pack_block(Block(bins, ids * 1.0, ids % 5, ids)))
    frontiers = [tree.Frontier(leaves[block.row_hash], 4, np.arange(3))]
    train_mask = ~block.held_out(holdout)
    original_bincount = np.bincount
    input_sizes = []
    cache = {}
    monkeypatch.setattr(
        np,
        "bincount",
        lambda x, **kwargs: input_sizes.append(len(x))
        or original_bincount(x, **kwargs),
    )
    for _ in range(2):
        [counts] = tree.build_gradient_histograms(
            frontiers,
            block.bins,
            bin_counts,
            is_above[block.row_hash],
            train_mask,
            cache,
        )
        np.testing.assert_array_equal(counts, expected)
    assert input_sizes[-1] == train_mask.sum() and list(cache) == [1]


def test_contributions_accumulate_in_place_and_sum_to_score():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 32, (15, 50_000)).astype(np.uint8)
    full_tree = tree.Tree(
        0, np.arange(15), np.full(15, 16), np.ones(15), rng.random(16)
    )
    explainer = ShapleyExplainer(
        Model(FitSpec(SMALL_MODEL_SETTINGS), 0.0, 1.0, (full_tree,)),
        [np.bincount(full_tree.route(bins))],
    )
    tracemalloc.start()
    try:
        contributions = explainer.contributions(bins)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        explainer.base_value + contributions.sum(axis=0), explainer.model.score(bins)
    )
    assert peak_bytes - contributions.nbytes < 50 * bins.shape[1]


def test_ensemble_combines_arrow_batches_into_one_predict_call(spark, inputs):
    class TracingModel(Model):
        def predict(self, bins: np.ndarray) -> np.ndarray:
            return 1000.0 * bins.shape[1] + 100 * self.fit.holdout + bins[0]

    stump = tree.Tree(0, np.zeros(1, int), np.ones(1, int), np.ones(1), np.zeros(2))
    models = [
        TracingModel(FitSpec(SMALL_MODEL_SETTINGS, fold), 0.0, 1.0, (stump,))
        for fold in range(5)
    ]
    ensemble = Ensemble(Binning(["x"], [range(30)], []), models)
    with settings_changed(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "35"}
    ):
        actual = dict(ensemble.predict(inputs, ["id"]).collect())
    assert actual == {
        row_id: 1000 * 60 + 100 * (row_id % 5) + row_id % 31 for row_id in range(900)
    }


def test_shallow_tree_routes_rows_without_gathering_bins():
    bins = np.random.default_rng(4).integers(0, 32, (15, 5000)).astype(np.uint8)
    thresholds = np.r_[8:22, 2**32]
    subsets = {2: [0, 5, 9, 30], 9: [31]}
    full_tree = tree.Tree(0, np.arange(15), thresholds, subsets=subsets)
    nodes = np.zeros(5000, int)
    for _ in range(4):
        node_bins = zip(nodes, bins[nodes, np.arange(5000)])
        nodes = (
            2 * nodes
            + 1
            + [
                (
                    bin_id in subsets[node]
                    if node in subsets
                    else bin_id >= thresholds[node]
                )
                for node, bin_id in node_bins
            ]
        )
    tracemalloc.start()
    try:
        leaves = full_tree.route(bins)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(leaves, nodes - 15)
    assert peak_bytes < 16 * 5000


def test_only_one_copy_of_blocks_is_cached_per_pass(spark, inputs, monkeypatch):
    def get_cached_rdd_ids() -> set[int]:
        return {
            rdd_info.id()
            for rdd_info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    original_run_pass = boosting._run_pass
    preexisting_ids = get_cached_rdd_ids()
    extra_cached_ids = []

    def record_cache_then_run(blocks, *args):
        extra_cached_ids.extend(
            get_cached_rdd_ids() - preexisting_ids - {blocks.rdd.id()}
        )
        return original_run_pass(blocks, *args)

    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 2)
    monkeypatch.setattr(boosting, "_run_pass", record_cache_then_run)
    with training_set(inputs, "id", "y", SMALL_MODEL_SETTINGS.bins) as data:
        boosting.boost(data, [FitSpec(SMALL_MODEL_SETTINGS)])
        assert (
            data.blocks.rdd.is_cached and data.blocks.rdd.id() not in extra_cached_ids
        )


def test_uneven_blocks_are_rebalanced_into_equal_partitions_per_core(
    spark, monkeypatch
):
    monkeypatch.setattr("slotcast.learning.training_set._MANY_BYTES_PER_CORE", 0)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.range(3 * n_cores, numPartitions=1)
    blocks = df.selectExpr(
        f"binary(rpad(string(id), int(100 + id % 3 * 100), '.')) AS {BLOCK_COLUMN}"
    )
    with cached_table(blocks, even_out=True) as table:
        partitions = table.rdd.map(lambda row: bytes(row[0])).glom().collect()
    assert [sum(map(len, partition)) for partition in partitions] == [600] * n_cores
    assert Counter(block for partition in partitions for block in partition) == Counter(
        bytes(row[0]) for row in blocks.collect()
    )


@pytest.mark.parametrize("n_rows", [0, 7, 3001])
def test_route_all_reuses_split_masks_and_matches_per_tree_routing(n_rows, monkeypatch):
    rng = np.random.default_rng(6)
    original_packbits = np.packbits
    packbits_calls = []
    bins = rng.integers(0, 32, (4, n_rows)).astype(np.uint8)
    sizes = [0, 1, 3, 15, 31, 63] * 25
    trees = [
        tree.Tree(0, rng.integers(0, 4, size), rng.choice([8, 16, 2**32], size))
        for size in sizes
    ]
    trees[3] = replace(trees[3], subsets={1: [3, 4, 20]})
    monkeypatch.setattr(
        np, "packbits", lambda mask: packbits_calls.append(1) or original_packbits(mask)
    )
    np.testing.assert_equal(
        list(tree.route_all(trees, bins)), [t.route(bins) for t in trees]
    )
    assert len(packbits_calls) <= 2 * 4 * 3


def test_histogram_code_is_pickled_once_for_all_passes(inputs, monkeypatch):
    original_reducer = cloudpickle.Pickler.reducer_override
    is_model_class = []

    def spy_reducer(pickler, value):
        is_model_class.append(value is Model)
        return original_reducer(pickler, value)

    with training_set(inputs, "id", "y", SMALL_MODEL_SETTINGS.bins) as data:
        monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", spy_reducer)
        [model] = boosting.boost(
            data, [FitSpec(replace(SMALL_MODEL_SETTINGS, seed=918))]
        )
    assert (len(model.trees), sum(is_model_class)) == (3, 1)


def test_score_sums_trees_in_order_without_materializing_per_tree_predictions():
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 32, (7, 200_001)).astype(np.uint8)
    thresholds = rng.choice([8, 16], (11, 7))
    trees = [
        tree.Tree(0, np.arange(7), tree_thresholds, np.ones(7), rng.random(8))
        for tree_thresholds in thresholds
    ]
    tracemalloc.start()
    try:
        scores = Model(FitSpec(SMALL_MODEL_SETTINGS), 0.1, 1.0, tuple(trees)).score(
            bins
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_array_equal(
        scores[::250], sum((t.predict(bins[:, ::250]) for t in trees), 0.1)
    )
    assert peak_bytes < 3 * scores.nbytes


@pytest.mark.parametrize(
    "sizes", [[75_000], [60_000, 25_000], [60_000, 61_000]], ids=sum
)
def test_small_remainder_is_merged_into_previous_block(spark, sizes):
    df = spark.range(sum(sizes), numPartitions=1).selectExpr(
        "id", "id % 31 AS x", "id AS y"
    )
    with training_set(
        Matrix.pack(df, ["x"], ["id", "y"]), "id", "y", SMALL_MODEL_SETTINGS.bins
    ) as data:
        targets = data.each_block().map(lambda block: block.target).collect()
    assert list(map(len, targets)) == sizes
    np.testing.assert_array_equal(np.concatenate(targets), np.arange(sum(sizes)))
