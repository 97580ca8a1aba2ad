"""Resample a corpus to a target share of words per source, using entropy balancing."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    nullif,
    regexp_count,
    reverse,
    signum,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from slotcast.functions.sql import quote, unique_column_name
from slotcast.llm.ranking import hash_shard, compute_shard_offsets, with_rank
from slotcast.llm.rows import WORD_PATTERN, indices, row_key, text_or_empty
from slotcast.operators.lookup import prepare_join_table
from slotcast.operators.panel import with_row_index
from slotcast.storage import checkpoint, checkpoint_with_metric

Weighting = Callable[[DataFrame], DataFrame]

_TOLERANCE = 1e-9
_MAX_NEWTON_STEPS = 200
_CELLS_PER_BLOCK = 256


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source's weight by name, falling back to ``default``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return add_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        indexed = with_row_index(
            sources, [], ["source IS NULL", "coalesce(source, '')"], "turn"
        )
        weight_array = array(*(lit(float(weight)) for weight in weights))
        return indexed.withColumn(
            "weight", weight_array[(col("turn") % len(weights)).cast("int")]
        ).drop("turn")

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the number of copies of each document in the resampled corpus.

    ``weight_fn`` adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``. A total of ``budget``
    times the corpus word count is allocated to sources in proportion to their weights. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to the other sources by weight.

    The sampling rates that meet the targets with minimum relative entropy to one copy per document are
    ``exp(tilt * size)``, capped at ``max_copies``, with one dual variable ``tilt`` per source. The rates of long
    documents therefore deviate most from 1. The tilts are solved with Newton's method, using one aggregation over
    the size histogram per iteration, and each rate is then rounded up or down to an integer. After rounding, a
    source deviates from its target by at most half the size of its longest document.

    Returns every row with ``size`` (word count), ``source_size``, ``target``, ``rate`` and ``copies``. A null source
    is treated as a regular source. A text that is null or has no words gets size 0 and one copy, or no copies if its
    source has zero weight. Tied rows, including duplicates, are rounded individually in seeded hash order, so results
    are deterministic under any partitioning. The columns in ``carry`` (all by default) are passed through unless
    they share a name with an output column.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError(
            "the budget cannot be negative, and a document must be allowed one copy"
        )
    row_hash = xxhash64(row_key(), lit(seed))
    sized_docs = docs.select(
        struct(*map(quote, carry or docs.columns)).alias("row"),
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("group"),
        regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
        row_hash.alias("draw"),
    ).withColumn("shard", hash_shard(docs, col("draw")))

    cell_keys = ["group", "size"]
    shard_offsets = checkpoint(compute_shard_offsets(sized_docs, cell_keys))
    histogram = checkpoint(
        shard_offsets.groupBy(*cell_keys).agg(F.sum("count").alias("count"))
    )
    sources = _solve_dual(
        histogram,
        _compute_source_targets(histogram, weight_fn, budget, max_copies),
        max_copies,
    )
    cells = _with_extra_copies(
        histogram.join(prepare_join_table(sources), "group").withColumn(
            "rate", _sampling_rate(max_copies)
        )
    )

    ranked = with_rank(sized_docs, shard_offsets.join(cells, cell_keys), cell_keys)
    copies = floor("rate") + (col("rank") < col("extra")).cast("long")
    row = col("row")
    for name in ("size", "source_size", "target", "rate"):
        row = row.withField(name, col(name))
    return ranked.select(row.withField("copies", copies).alias("row")).select("row.*")


def apply_mix(
    docs: DataFrame,
    weight_fn: Weighting,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each row unchanged, repeated according to the ``copies`` computed by ``plan_mix``."""
    struct_col = unique_column_name(docs.columns, "original")
    wrapped = docs.select(
        "doc_id", "text", "source", struct(*map(quote, docs.columns)).alias(struct_col)
    )
    plan = plan_mix(wrapped, weight_fn, budget, max_copies, seed, carry=[struct_col])
    return plan.select(struct_col, explode(indices(col("copies").cast("int")))).select(
        f"{struct_col}.*"
    )


def _compute_source_targets(
    histogram: DataFrame, weight_fn: Weighting, budget: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The number of words per unit of weight is increased until the uncapped sources use up the remaining budget.
    """
    word_count = col("size") * col("count")
    source_stats = histogram.groupBy("group").agg(
        F.sum(word_count).alias("source_size"),
        F.min(nullif("size", lit(0))).alias("shortest"),
        F.max("size").alias("longest"),
        try_divide(
            F.sum(word_count.cast("double") * col("size")), F.sum(word_count)
        ).alias("typical"),
    )
    weighted = weight_fn(
        checkpoint(source_stats).withColumn("source", col("group.source"))
    )
    sources, total_words = checkpoint_with_metric(weighted, "sum(source_size)")
    capacity = col("source_size") * float(max_copies)
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= capacity
        capped_words, uncapped_weight, min_weight = sources.select(
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
            F.min(coalesce(weight, lit(-1))),
        ).first()
        if min_weight is not None and min_weight < 0:
            raise ValueError("every source needs a weight of 0 or more")
        next_words_per_weight = (
            (budget * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight * (1 + 1e-13):
            return sources.withColumn(
                "target", least(capacity, weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(
        (col("weight") > 0).cast("double")
    )


def _solve_dual(histogram: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Solve for each source's ``tilt`` with Newton's method, falling back to bisection if a step leaves the bracket.

    The gradient of the dual is a source's expected word count minus its target, and the Hessian is diagonal. Sources
    with a zero or capped target have their optimum at infinity and are not updated.
    """
    ratio = try_divide("target", "source_size")
    infinite_tilt = when(col("target") == 0, -math.inf).when(
        ratio >= max_copies * (1 - _TOLERANCE), math.inf
    )
    bounds = [try_divide(log(ratio), size_col) for size_col in ("shortest", "longest")]
    state = targets.select(
        *("group", "weight", "source_size", "target"),
        coalesce(infinite_tilt, try_divide(log(ratio), "typical")).alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )
    tilt = col("tilt")
    rate = _sampling_rate(max_copies)
    expected_words = col("count") * col("size") * rate
    for _ in range(_MAX_NEWTON_STEPS):
        moments = (
            histogram.join(prepare_join_table(state), "group")
            .groupBy(*state.columns)
            .agg(
                F.sum(expected_words).alias("expected"),
                F.sum(when(rate < max_copies, expected_words * col("size"))).alias(
                    "hessian"
                ),
            )
        )
        gradient = col("expected") - col("target")
        error = when(F.abs(tilt) < math.inf, F.abs(gradient) / col("target")).otherwise(
            0.0
        )
        low = when(gradient < 0, tilt).otherwise(col("low"))
        high = when(gradient > 0, tilt).otherwise(col("high"))
        newton_tilt = tilt - try_divide(gradient, "hessian")
        next_tilt = when(newton_tilt.between(low, high), newton_tilt).otherwise(
            signum(low) * sqrt(low * high)
        )
        updated = moments.withColumns(
            {
                "error": error,
                "low": low,
                "high": high,
                "tilt": when(error > _TOLERANCE, next_tilt).otherwise(tilt),
            }
        )
        updated, max_error = checkpoint_with_metric(updated, "max(error)")
        state = updated.select(*state.columns)
        if max_error <= _TOLERANCE:
            # Round to single precision to drop the low-order digits, which depend on summation order.
            return state.withColumn("tilt", tilt.cast("float").cast("double")).drop(
                "low", "high"
            )
    raise ArithmeticError(
        f"the source targets were not met in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _with_extra_copies(cells: DataFrame) -> DataFrame:
    """Add ``extra``, the number of documents in each histogram cell whose rate is rounded up.

    A source has one cell per distinct size, and its cells are rounded in descending size order. Each cell's rounding
    residual, in words, carries over to the next, so short documents compensate for the error on long ones. The scan
    runs in blocks to keep the accumulator arrays small.
    """

    def count_extra_copies(residual: Column, cell: Column) -> Column:
        fraction = cell["rate"] % 1
        unclamped = F.round(cell["count"] * fraction + residual / cell["size"])
        return when(
            fraction > 0, greatest(least(unclamped, cell["count"]), lit(0))
        ).otherwise(0)

    def update_residual(residual: Column, cell: Column) -> Column:
        return residual + cell["size"] * (
            cell["count"] * (cell["rate"] % 1) - count_extra_copies(residual, cell)
        )

    def explode_with_residual(
        array_col: str, initial: Column, update_fn: Callable[[Column, Column], Column]
    ) -> Column:
        residuals = aggregate(
            array_col,
            array(initial),
            lambda acc, x: array_prepend(acc, update_fn(acc[0], x)),
        )
        return inline(
            arrays_zip(array_col, F.slice(reverse(residuals), 1, size(array_col)))
        )

    sorted_cells = sort_array(collect_list(struct("size", "count", "rate")), asc=False)
    source_cols = ["group", "source_size", "target"]
    n_blocks = ceil(size("cells") / _CELLS_PER_BLOCK).cast("int")
    blocks = transform(
        indices(n_blocks),
        lambda i: F.slice("cells", i * _CELLS_PER_BLOCK + 1, _CELLS_PER_BLOCK),
    )
    block_residuals = explode_with_residual(
        "blocks",
        lit(0.0),
        lambda residual, block: aggregate(block, residual, update_residual),
    )
    return (
        cells.groupBy(*source_cols)
        .agg(sorted_cells.alias("cells"))
        .select(*source_cols, blocks.alias("blocks"))
        .select(*source_cols, block_residuals.alias("block", "owed"))
        .select(
            *source_cols,
            explode_with_residual("block", col("owed"), update_residual).alias(
                "cell", "owed"
            ),
        )
        .select(
            *source_cols,
            "cell.size",
            "cell.rate",
            count_extra_copies(col("owed"), col("cell")).alias("extra"),
        )
    )
