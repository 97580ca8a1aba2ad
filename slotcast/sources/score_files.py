"""Read and write feature score files: a header line followed by ``feature,score`` lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from slotcast.sources.raw_text import data_lines, split_into_line_chunks, parse_decimal

_LINES_PER_FILE = 10_000


def parse_score_files(files: DataFrame) -> DataFrame:
    """Return one (file_name, feature, score) row per file and feature, keeping the maximum score.

    Cells are read by position. Lines missing a feature name or a finite score are skipped.
    """
    score = parse_decimal("trim(get(cells, 1))")
    return (
        data_lines(split_into_line_chunks(files))
        .selectExpr("file_name", "cells[0] AS feature", f"{score} AS score")
        .groupBy("file_name", "feature")
        .agg(F.max("score").alias("score"))
        .where("feature != '' AND score IS NOT NULL")
    )


def write_score_files(
    ranked: DataFrame,
    rank_col: str,
    path: str,
    score_header: str,
    keys: Sequence[str] = (),
) -> None:
    """Overwrite ``path`` with CSV in rank order, with the header ``,<score_header>``, partitioned by ``keys``."""
    df = _sort_by_rank(ranked, keys, rank_col).select(
        *keys, col("feature").alias(""), col("score").alias(score_header)
    )
    df.write.partitionBy(*keys).csv(
        path,
        mode="overwrite",
        header=True,
        emptyValue="",
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_feature_lists(
    ranked: DataFrame, rank_col: str, path: str, keys: Sequence[str] = ()
) -> None:
    """Overwrite ``path`` with UTF-8 text, one feature per line in rank order, partitioned by ``keys``."""
    _sort_by_rank(ranked, keys, rank_col).select(*keys, "feature").write.partitionBy(
        *keys
    ).mode("overwrite").text(path)


def _sort_by_rank(ranked: DataFrame, keys: Sequence[str], rank_col: str) -> DataFrame:
    """Range-partition and sort by rank. A typical ranking fits in one file; a very long one spans files in name order."""
    rank_bucket = expr(f"{rank_col} DIV {_LINES_PER_FILE}")
    return ranked.repartitionByRange(*keys, rank_bucket).sortWithinPartitions(
        *keys, rank_col
    )
