"""Gradient boosting with pinball loss (Friedman, 2001), implemented as a sequence of Spark aggregations.

MLlib's boosted trees do not support pinball loss, do not fit leaf values to the absolute loss, and train one
model at a time with several jobs per tree. Here each pass is one aggregation: tasks build histograms
over their blocks, a shuffle sums them per model and tree, and the reducers return only the chosen
splits. Training rows are never shuffled. Two optimisations keep the pass count close to one model's tree count:

* All folds, seeds and losses of a job are trained in the same passes.
* Tree construction is pipelined. Each pass deepens every unfinished tree by one level and starts a new one. Splits
  near the root therefore use slightly stale residuals, while leaf values always use the current ones.
"""

import logging
import pickle
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row

from slotcast.learning.binning import Binning
from slotcast.learning.histograms import BlockCounter
from slotcast.learning.model import Candidates, Model
from slotcast.learning.settings import FitSpec
from slotcast.learning.training_set import (
    BLOCK_COLUMN,
    Block,
    TrainingSet,
    cached_table,
    read_block,
)
from slotcast.learning.tree import add_counts, route_all
from slotcast.learning.wide_categories import CodeCounts, add_code_counts
from slotcast.operators.matrix import Matrix
from slotcast.operators.quantiles import column_quantiles
from slotcast.operators.summaries import Summaries, reduce_pairs
from slotcast.session import parallelism, with_prefetch

log = logging.getLogger(__name__)

_SCORES = "scores"
# Tasks re-evaluate every tree added since the last score checkpoint, so checkpoint periodically to bound that cost.
_PASSES_PER_CHECKPOINT = 32
# The residual unit is the target's 5th-to-95th percentile range divided by this value.
_UNITS_PER_SPREAD = 200
# After freeing a buffer of this size, glibc reuses memory between blocks instead of calling mmap for each one.
_REUSED_BYTES = 31 * 2**20


def boost(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Model]:
    """Train one model per fit spec."""
    return train(data, init_models(data, fits))


def init_models(data: TrainingSet, fits: Sequence[FitSpec]) -> list[Model]:
    """Initialise each model at the exact quantile of its training targets, the optimal constant for its loss."""
    target_keys = list(dict.fromkeys((fit.settings.scale, fit.holdout) for fit in fits))
    probabilities = [0.05, 0.95, *{fit.settings.quantile for fit in fits}]

    def read_targets(batch: pa.RecordBatch) -> np.ndarray:
        target, fold = (column.to_numpy() for column in batch.columns)
        return np.array(
            [
                np.where(fold == holdout, np.nan, scale.forward(target))
                for scale, holdout in target_keys
            ]
        ).T

    targets = Matrix(
        data.labels,
        tuple(map(str, target_keys)),
        tuple(data.labels.columns),
        read_targets,
    )
    all_quantiles = column_quantiles(targets, probabilities)
    models = []
    for fit in fits:
        quantiles = dict(
            zip(
                probabilities,
                all_quantiles[
                    target_keys.index((fit.settings.scale, fit.holdout))
                ].tolist(),
            )
        )
        has_rows = not np.isnan(quantiles[0.05])
        base_score, spread = (
            (quantiles[fit.settings.quantile], quantiles[0.95] - quantiles[0.05])
            if has_rows
            else (0.0, 0.0)
        )
        model = Model(fit, base_score, unit=(spread or 1.0) / _UNITS_PER_SPREAD)
        is_trainable = has_rows and any(data.binning.points)
        models.append(
            model if is_trainable else replace(model, growing=(), finished=True)
        )
    return models


def train(
    data: TrainingSet,
    models: Sequence[Model],
    on_progress: Callable[[Model], None] = lambda model: None,
) -> list[Model]:
    """Run boosting until all models are finished.

    ``on_progress`` is called with each model at every checkpoint and when it finishes.
    Resuming from any of those states produces the same model as an uninterrupted run.
    """
    models, blocks = list(models), data.blocks
    n_checkpointed_trees: dict[int, int] = defaultdict(int)
    n_passes = 0
    with ExitStack() as score_cache:
        while active_models := {
            index: replace(model, trees=model.trees[n_checkpointed_trees[index] :])
            for index, model in enumerate(models)
            if not model.finished
        }:
            if n_passes == _PASSES_PER_CHECKPOINT or any(
                len(model.trees) > n_passes for model in active_models.values()
            ):
                # Release the previous scores only after the new ones are materialised.
                with score_cache.pop_all():
                    blocks = score_cache.enter_context(
                        cached_table(_with_scores(blocks, active_models))
                    )
                # The scored table has its own copy of the blocks, so the originals can be evicted.
                data.evict()
                for index in active_models:
                    n_checkpointed_trees[index] = len(models[index].trees)
                    on_progress(models[index])
                log.info(
                    "%d models are unfinished, with up to %d trees",
                    len(active_models),
                    max(n_checkpointed_trees.values()),
                )
                n_passes = 0
                continue
            for index, decisions in _run_pass(
                blocks, data.binning, active_models
            ).items():
                models[index] = models[index].advance(decisions)
                if models[index].finished:
                    on_progress(models[index])
            n_passes += 1
    return models


def _run_pass(
    blocks: DataFrame, binning: Binning, models: Mapping[int, Model]
) -> dict[int, dict]:
    candidates = {
        index: model.candidate_inputs(binning) for index, model in models.items()
    }
    decision_fns = {
        index: model.deciders(candidates[index], binning)
        for index, model in models.items()
    }
    widths = binning.histogram_widths
    states = {index: model.plain_state() for index, model in models.items()}
    serialized_task = _serialize_count_task(
        tuple(model.fit for model in models.values())
    )

    def count_partition(rows: Iterator[Row]) -> Summaries:
        return pickle.loads(serialized_task)(rows, states, candidates, widths)

    def compute_decision(
        key: tuple[int, Hashable], counts: np.ndarray | CodeCounts
    ) -> object:
        index, part = key
        return decision_fns[index][part](counts)

    decisions = {index: {} for index in models}
    n_tasks = parallelism(blocks.sparkSession)
    size_fn = _sparse_nbytes if binning.is_wide.any() else None
    n_reducers = min(
        n_tasks, max(1, blocks.rdd.getNumPartitions()) if size_fn else len(models)
    )
    # Only sparse counts, which grow with the data, are flushed before a task has read all its blocks.
    counts = blocks.rdd.mapPartitions(
        with_prefetch(count_partition) if size_fn else count_partition
    )
    for (index, part), decision in reduce_pairs(
        counts, _merge_counts, compute_decision, n_reducers, size_fn
    ).items():
        decisions[index][part] = decision
    return decisions


@lru_cache
def _serialize_count_task(fits: tuple[FitSpec, ...]) -> bytes:
    """Pickle the per-partition counting function. Cached because pickling by value is too slow to repeat each pass."""

    def count_blocks(
        rows: Iterator[Row],
        states: Mapping[int, tuple],
        candidates: Mapping[int, Candidates],
        widths: np.ndarray,
    ) -> Summaries:
        models = {
            index: Model.from_plain_state(fit, state)
            for fit, (index, state) in zip(fits, states.items())
        }
        return (
            pair
            for row in rows
            for pair in _count_block(row, models, candidates, widths)
        )

    return cloudpickle.dumps(count_blocks)


def _count_block(
    row: Row,
    models: Mapping[int, Model],
    candidates: Mapping[int, Candidates],
    widths: np.ndarray,
) -> Summaries:
    block, scores = _read_scored_block(row, models)
    counter = BlockCounter(
        block, widths, [model.fit.holdout for model in models.values()]
    )
    for index, model in models.items():
        for part, counts in model.count(
            block, scores[index], candidates[index], widths, counter
        ):
            yield (index, part), counts


def _merge_counts(
    first: np.ndarray | CodeCounts, second: np.ndarray | CodeCounts
) -> np.ndarray | CodeCounts:
    return (
        add_code_counts(first, second)
        if isinstance(first, tuple)
        else add_counts(first, second)
    )


def _sparse_nbytes(counts: np.ndarray | CodeCounts) -> int:
    return sum(array.nbytes for array in counts) if isinstance(counts, tuple) else 0


def _read_scored_block(row: Row, models: Mapping[int, Model]) -> tuple[Block, dict]:
    """Return a block and its current scores: the checkpointed scores plus the output of the trees added since."""
    np.empty(_REUSED_BYTES, np.uint8)
    block = read_block(row[BLOCK_COLUMN])
    cached_scores = pickle.loads(row[_SCORES]) if _SCORES in row else {}
    routes = route_all(
        [tree for model in models.values() for tree in model.trees], block.bins
    )
    return block, {
        index: model.score(block.bins, cached_scores.get(index), routes)
        for index, model in models.items()
    }


def _with_scores(blocks: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    def score_partition(rows: Iterator[Row]) -> Iterator[tuple]:
        return (
            (row[BLOCK_COLUMN], pickle.dumps(_read_scored_block(row, models)[1]))
            for row in rows
        )

    scored_rdd = blocks.rdd.mapPartitions(with_prefetch(score_partition))
    return blocks.sparkSession.createDataFrame(
        scored_rdd, f"{BLOCK_COLUMN} binary, {_SCORES} binary"
    )
