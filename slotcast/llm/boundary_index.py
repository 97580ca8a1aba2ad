"""A learned index that maps the rank of a token boundary to its offset in the text.

A token is a word plus its leading ASCII whitespace; trailing whitespace counts as one extra token. Offsets grow
almost linearly with rank, so a piecewise linear model with few segments predicts them closely. Storing the residuals
takes one byte per token, compared with four for raw offsets, and makes every lookup exact.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, get, lit, size

from slotcast.llm.rows import as_byte_buffer, let, apply_text_udf

MAX_ERROR_BOUND = 127

# ``ranks`` and ``offsets`` locate the knots between segments. ``residuals`` has one entry per rank, starting at 0.
_INDEX_SCHEMA = (
    "struct<ranks: array<int>, offsets: array<int>, residuals: array<tinyint>>"
)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def build_boundary_index(error_bound: int = MAX_ERROR_BOUND) -> Column:
    """Build the index for each row's ``text``, with a prediction error of at most ``error_bound`` code points."""
    if not 0 <= error_bound <= MAX_ERROR_BOUND:
        raise ValueError(f"the error bound must lie between 0 and {MAX_ERROR_BOUND}")
    return apply_text_udf(partial(index_texts, error_bound=error_bound), _INDEX_SCHEMA)


def token_count(index: Column) -> Column:
    return (size(index["residuals"]) - 1).cast("long")


def offset_at(index: Column, rank: Column) -> Column:
    """Return the number of code points in the first ``rank`` tokens: the predicted offset plus the stored residual."""
    ranks, offsets = index["ranks"], index["offsets"]

    def interpolate(knot: Column) -> Column:
        rise, run = (get(knots, knot + 1) - knots[knot] for knots in (offsets, ranks))
        delta = call_function("div", rise.cast("long") * (rank - ranks[knot]), run)
        return offsets[knot] + coalesce(delta, lit(0))

    segment = size(F.filter(ranks, lambda knot_rank: knot_rank <= rank)) - 1
    return let(segment, interpolate) + index["residuals"][rank.cast("int")]


def index_texts(
    contents: pa.Array, error_bound: int = MAX_ERROR_BOUND
) -> pa.StructArray:
    """Build the boundary indexes for a batch of UTF-8 texts."""
    offsets, text_starts = _find_token_boundaries(contents)
    knots, residuals = _fit_segments(
        offsets, text_starts[:-1], text_starts[1:] - 1, error_bound
    )
    knot_starts = np.searchsorted(knots, text_starts)
    ranks = knots - np.repeat(text_starts[:-1], np.diff(knot_starts))
    fields = {
        "ranks": (knot_starts, ranks.astype(np.int32)),
        "offsets": (knot_starts, offsets[knots].astype(np.int32)),
        "residuals": (text_starts, residuals),
    }
    list_arrays = [
        pa.ListArray.from_arrays(starts.astype(np.int32), values)
        for starts, values in fields.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(fields))


def _find_token_boundaries(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened code point offsets of each text's boundaries (0 to its length) and each text's start index."""
    data, bounds = as_byte_buffer(contents)
    is_space = _IS_SPACE[data]
    is_token_end = np.zeros(len(data) + 1, bool)
    is_token_end[1:-1] = ~is_space[:-1] & is_space[1:]
    is_token_end[bounds[bounds > 0]] = True
    token_ends = np.flatnonzero(is_token_end)
    tokens_before = np.searchsorted(token_ends, bounds, "right")
    byte_offsets = np.insert(token_ends, tokens_before[:-1], bounds[:-1])
    # Subtract UTF-8 continuation bytes (10xxxxxx) to convert byte offsets to code point offsets.
    char_offsets = byte_offsets - np.searchsorted(
        np.flatnonzero(data >> 6 == 2), byte_offsets
    )
    text_starts = tokens_before + np.arange(len(bounds))
    return (
        char_offsets - np.repeat(char_offsets[text_starts[:-1]], np.diff(text_starts)),
        text_starts,
    )


def _fit_segments(
    offsets: np.ndarray, low: np.ndarray, high: np.ndarray, error_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a segment from each ``low`` to its ``high`` boundary, bisecting any whose error exceeds ``error_bound``.

    Returns the knot positions and the residual of every boundary. Segments are evaluated with integer arithmetic, so
    ``offset_at`` reproduces the predictions exactly.
    """
    is_knot = np.zeros(len(offsets), bool)
    residuals = np.zeros(len(offsets), np.int64)
    is_knot[low] = is_knot[high] = True
    low, high = low[low < high], high[low < high]
    while len(low):
        lengths = high - low
        starts = np.cumsum(lengths) - lengths
        segment = np.repeat(np.arange(len(lengths)), lengths)
        steps = np.arange(len(segment)) - starts[segment]
        predicted = (
            offsets[low][segment]
            + (offsets[high] - offsets[low])[segment] * steps // lengths[segment]
        )
        positions = low[segment] + steps
        residuals[positions] = errors = offsets[positions] - predicted
        needs_split = np.maximum.reduceat(abs(errors), starts) > error_bound
        midpoints = (low + high)[needs_split] // 2
        is_knot[midpoints] = True
        low = np.r_[low[needs_split], midpoints]
        high = np.r_[midpoints, high[needs_split]]
    return np.flatnonzero(is_knot), residuals.astype(np.int8)
