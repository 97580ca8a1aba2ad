"""Parse CSV files into records and cells in parallel splits, with support for multiline quoted cells.

A task that starts mid-file cannot know whether it is inside quotes, which is why Spark's built-in reader assigns a
multiline file to a single task. Here each task tracks the quote state for both possible start states. A prefix scan
over per-split summaries then resolves the actual state, and only the lines of multiline records are shuffled.

A quote opens a quoted cell only at the start of a cell, and is escaped by doubling inside one. Anywhere else it is a
literal character. Records end in LF or CRLF.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, max_by, octet_length, xxhash64

from slotcast.operators.lookup import lookup_join
from slotcast.operators.panel import EARLIER_ROWS, ROWS_SO_FAR, window
from slotcast.storage import checkpoint

LONGEST_RECORD_BYTES = 64 * 2**20

# All quantifiers are possessive, so the JVM can match a record of any length without recursion.
_QUOTED = r'"(?:[^"]++|"")*+"'
_CELL = rf'(?:{_QUOTED}|(?!"))[^,]*+'
_WHOLE_RECORD = rf"^{_CELL}(?:,{_CELL})*+\z"

# Per-line parser state for each possible split start state (outside or inside quotes): the line number where the
# record starts, or -1 if it starts in an earlier split, and whether a quote is still open at the end of the line.
_READING = "struct<first: long, open: boolean>"
_READINGS = f"struct<number: long, outside: {_READING}, inside: {_READING}>"


def read_records(
    spark: SparkSession, path: str, longest: int = LONGEST_RECORD_BYTES
) -> DataFrame:
    """Return the ``file``, ``text`` and ``place`` (sort key within the file) of each non-blank record.

    Raises ``ValueError`` if a quote is never closed or a multiline record exceeds ``longest`` bytes.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS text",
    )
    if lines.where(_has_unclosed_quote("text")).isEmpty():
        records = lines.selectExpr(
            "file",
            "struct(split, monotonically_increasing_id() AS first) AS place",
            "text",
        )
    else:
        records = _merge_multiline_records(lines, longest)
    text_without_cr = expr(
        r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
    )
    return records.where(r"trim(LEADING ' \t\r' FROM text) != ''").withColumn(
        "text", text_without_cr
    )


def split_cells_sql(text: str) -> str:
    """Build SQL that splits a record into unquoted cells, using a plain split for those before the first quote."""
    prefix = f"""substring_index({text}, '"', 1)"""
    plain_bytes = (
        f"octet_length({prefix}) - octet_length(substring_index({prefix}, ',', -1))"
    )
    plain_cells = (
        f"if(_n = 0, array(), split(string(substr(binary({text}), 1, _n - 1)), ','))"
    )
    remaining_cells = _quoted_cells(f"string(substr(binary({text}), _n + 1))")
    parsed = f"transform(array({plain_bytes}), _n -> concat({plain_cells}, {remaining_cells}))[0]"
    return f"""if(contains({text}, '"'), {parsed}, split({text}, ','))"""


def _quoted_cells(text: str) -> str:
    body = f"""regexp_extract(cell, r'^"((?:[^"]++|"")*+)', 1)"""
    unquoted = f"""concat(replace({body}, '""', '"'), regexp_replace(cell, r'^{_QUOTED}', ''))"""
    raw_cells = f"regexp_extract_all(concat({text}, ','), r'({_CELL}),', 1)"
    return f"""transform({raw_cells}, cell -> if(startswith(cell, '"'), {unquoted}, cell))"""


def _has_unclosed_quote(text: str) -> str:
    return f"""(contains({text}, '"') AND {text} NOT RLIKE r'{_WHOLE_RECORD}')"""


def _merge_multiline_records(lines: DataFrame, longest: int) -> DataFrame:
    ends_inside = map(expr, map(_has_unclosed_quote, ("text", """concat('"', text)""")))
    quote_states = arrow_udf(_track_quote_states, _READINGS)(
        xxhash64("file", "split"), *ends_inside
    )
    # Spark may split the files differently for each action, so checkpoint the lines to pin their split assignment.
    lines = checkpoint(
        lines.select("*", quote_states.alias("readings")).select(
            *lines.columns, "readings.*"
        )
    )
    keyed = (
        lookup_join(lines, _resolve_split_start_states(lines), ["file", "split"])
        .withColumn("line", expr("if(starts_inside, inside, outside)"))
        .withColumn(
            "place", expr("if(line.first < 0, continued, struct(split, line.first))")
        )
    )
    is_single_line = "line.first = number AND NOT line.open"
    parts = keyed.where(f"NOT ({is_single_line})").groupBy("file", "place")
    if (
        oversized := parts.agg(F.sum(octet_length("text") + 1).alias("size"))
        .where(col("size") > longest)
        .first()
    ):
        raise ValueError(
            f"a quote in {oversized.file} joins {oversized.size} bytes of lines into one record"
        )
    merged = parts.agg(
        expr(
            r"array_join(sort_array(collect_list(struct(split, number, text))).text, '\n') AS text"
        )
    )
    return (
        keyed.where(is_single_line)
        .select("file", "place", "text")
        .union(checkpoint(merged))
    )


def _resolve_split_start_states(lines: DataFrame) -> DataFrame:
    """Return whether each split ``starts_inside`` quotes, and the ``place`` of the record it continues (``continued``).

    A split either resets the quote state to a fixed value, preserves it, or toggles it. The state after a split is
    therefore the value of the most recent reset, inverted once for each toggle since.
    """
    cumulative, preceding = (
        window(["file"], ["split"], frame) for frame in (ROWS_SO_FAR, EARLIER_ROWS)
    )
    last_lines = lines.groupBy("file", "split").agg(
        expr("max_by(struct(outside, inside), number) AS last")
    )
    last_reset = f"last(if(outside.open = inside.open, outside.open != flipped, NULL), true) {cumulative}"
    splits = checkpoint(
        last_lines.select("file", "split", "last.*")
        .selectExpr(
            "*",
            f"count_if(outside.open AND NOT inside.open) {cumulative} % 2 = 1 AS flipped",
        )
        .selectExpr("*", f"coalesce({last_reset}, false) != flipped AS ends_inside")
        .selectExpr(
            "*", f"coalesce(last(ends_inside) {preceding}, false) AS starts_inside"
        )
        .selectExpr("*", "if(starts_inside, inside.first, outside.first) AS first")
        .selectExpr(
            "*",
            f"last(if(first < 0, NULL, struct(split, first)), true) {preceding} AS continued",
        )
    )
    if (
        unclosed := splits.groupBy("file")
        .agg(max_by("ends_inside", "split").alias("open"))
        .where("open")
        .first()
    ):
        raise ValueError(f"{unclosed.file} ends inside a quoted cell")
    return splits.select("file", "split", "starts_inside", "continued")


def _track_quote_states(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute each line's ``_READINGS`` from its split id and its end state when started outside and inside quotes."""
    current_split = None
    for batch in batches:
        splits, from_outside, from_inside = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        for indices in np.split(
            np.arange(len(splits)), np.flatnonzero(np.diff(splits)) + 1
        ):
            if splits[indices[0]] != current_split:
                current_split = splits[indices[0]]
                n_lines = 0
                carry = {"outside": (-1, False), "inside": (-1, True)}
            fields = {"number": n_lines + np.arange(len(indices))}
            for start, (record_start, is_open) in carry.items():
                states = _compute_quote_states(
                    is_open, from_outside[indices], from_inside[indices]
                )
                record_starts = np.maximum.accumulate(
                    np.where(states[:-1], record_start, fields["number"])
                )
                fields[start] = pa.StructArray.from_arrays(
                    [record_starts, states[1:]], ["first", "open"]
                )
                carry[start] = record_starts[-1], states[-1]
            n_lines += len(indices)
            yield pa.StructArray.from_arrays(fields.values(), list(fields))


def _compute_quote_states(
    start: bool, from_outside: np.ndarray, from_inside: np.ndarray
) -> np.ndarray:
    """Return whether a quote is open before the first line and after each line.

    Applies the prefix scan described in ``_resolve_split_start_states`` to lines instead of splits.
    """
    from_outside = np.r_[start, from_outside]
    from_inside = np.r_[start, from_inside]
    flipped = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(flipped)), 0)
    )
    return (from_outside ^ flipped)[last_reset] ^ flipped
