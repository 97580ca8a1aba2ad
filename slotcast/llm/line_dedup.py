"""Deduplicate passages across a corpus using sliding windows of consecutive lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    inline,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from slotcast.functions.sql import quote
from slotcast.llm.rows import WORD_PATTERN, indices, let, row_key, text_or_empty


def remove_repeated_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Remove every line that belongs to a window of ``window_size`` lines seen earlier in the corpus.

    Lines are split on ``\\n`` and matched exactly, using 128-bit hashes. Blank lines are excluded from windows and are
    removed only if they fall inside a removed passage. Occurrences are ordered by ``doc_id`` and then by position, so
    duplicates within a single document are removed too.

    Returns every row with the cleaned ``text``, its original ``n_lines``, ``n_removed_lines`` and ``removed_spans``,
    the disjoint, zero-based (first, last) line ranges. Null or empty text has no lines and is left unchanged, as is
    any text shorter than a window. Duplicate rows are treated as one document and get the same result. Different
    texts with the same id are ordered by hash, and null ids sort last. Other columns are passed through unless their
    name collides with an output column.

    The first occurrence of each window is found with a pre-aggregated minimum, and all others are duplicates by
    elimination. A very frequent passage therefore costs one shuffled row per task, and no join uses the window hash.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    text = text_or_empty()
    doc_lines = docs.select(
        struct(*map(quote, docs.columns)).alias("row"),
        row_key().alias("key"),
        split(text, "\n").alias("lines"),
    )
    windows = doc_lines.select(
        "key",
        posexplode(_window_hashes(col("lines"), window_size)).alias("start", "hash"),
    )
    first_seen = windows.groupBy("hash.high", "hash.low").agg(
        F.min(struct("key", "start")).alias("first")
    )
    first_seen_starts = first_seen.groupBy("first.key").agg(
        collect_list("first.start").alias("fresh")
    )

    joined = doc_lines.drop("lines").join(first_seen_starts, "key", "left")
    cleaned = let(
        split(text_or_empty("row.text"), "\n"),
        lambda lines: let(
            _merge_duplicate_spans(lines, col("fresh"), window_size),
            lambda spans: _remove_line_spans(lines, spans),
        ),
    )
    result = joined.select("row", inline(array(cleaned)))
    has_text = text_or_empty("row.text") != ""
    row = (
        col("row")
        .withField("n_lines", when(has_text, col("n_lines")).otherwise(0).cast("long"))
        .withField("n_removed_lines", (col("n_lines") - size("kept")).cast("long"))
        .withField("removed_spans", col("spans"))
        .withField(
            "text", when(has_text, array_join("kept", "\n")).otherwise(col("row.text"))
        )
    )
    return result.select(row.alias("row")).select("row.*")


def _window_hashes(lines: Column, window_size: int) -> Column:
    def hash_passage(passage: Column) -> Column:
        return struct(
            xxhash64(passage).alias("high"), xxhash64(lit(1), passage).alias("low")
        )

    return let(
        F.filter(lines, lambda line: line.rlike(WORD_PATTERN)),
        lambda non_blank: transform(
            indices(size(non_blank) - window_size + 1),
            lambda start: hash_passage(F.slice(non_blank, start + 1, window_size)),
        ),
    )


def _merge_duplicate_spans(
    lines: Column, first_seen_starts: Column, window_size: int
) -> Column:
    """Return the line spans of windows not in ``first_seen_starts``, merging adjacent or overlapping windows."""

    def merge_windows(line_numbers: Column, starts: Column) -> Column:
        first_windows = F.filter(
            starts,
            lambda start, i: coalesce(
                start - get(starts, i - 1) > window_size, lit(True)
            ),
        )
        last_windows = F.filter(
            starts,
            lambda start, i: coalesce(
                get(starts, i + 1) - start > window_size, lit(True)
            ),
        )
        return zip_with(
            first_windows,
            last_windows,
            lambda first, last: struct(
                line_numbers[first].alias("first"),
                line_numbers[last + window_size - 1].alias("last"),
            ),
        )

    def find_duplicate_starts(line_numbers: Column) -> Column:
        return array_except(
            indices(size(line_numbers) - window_size + 1),
            coalesce(first_seen_starts, array()),
        )

    non_blank_indices = F.filter(
        indices(size(lines)), lambda i: lines[i].rlike(WORD_PATTERN)
    )
    return let(
        non_blank_indices,
        lambda line_numbers: let(
            find_duplicate_starts(line_numbers),
            lambda starts: merge_windows(line_numbers, starts),
        ),
    )


def _remove_line_spans(lines: Column, spans: Column) -> Column:
    starts = array_prepend(transform(spans, lambda span: span["last"] + 1), 0)
    stops = array_append(spans["first"], size(lines))
    retained_lines = flatten(
        zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
    )
    return struct(
        size(lines).alias("n_lines"), spans.alias("spans"), retained_lines.alias("kept")
    )
