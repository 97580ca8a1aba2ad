"""Parse, audit and load raw CSV slot exports whose headers differ from file to file.

Spark's CSV reader maps cells by position to a single schema and does not report line numbers, so these exports
are parsed with array functions against each file's own header.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from slotcast.functions.sql import string_array
from slotcast.schema import NULL_MARKERS, ID, MEASURES, SLOT_KEYS, TARGET
from slotcast.sources.raw_text import (
    data_lines,
    extract_headers,
    split_into_line_chunks,
    parse_decimal,
    parse_integer,
)
from slotcast.storage import checkpoint, write_table

REJECTION_REASONS = ("bad_width", "bad_key", "bad_number")

_NUMERIC_COLUMNS = (*MEASURES, TARGET)
_HEADER_NAMES_SQL = "transform(split(header, ','), name -> lower(trim(name))) AS names"


def _is_missing(cell: str) -> str:
    return f"coalesce({cell} IN ({', '.join(map(repr, NULL_MARKERS))}), true)"


def _column_positions_sql(columns: tuple[str, ...]) -> str:
    return f"transform({string_array(columns)}, name -> int(array_position(names, name)) - 1)"


def parse_lines(files: DataFrame) -> DataFrame:
    """Parse each data line into typed ``keys`` and ``numbers`` in schema order, with any rejection ``reason``."""
    chunks = split_into_line_chunks(files).selectExpr("*", _HEADER_NAMES_SQL)
    chunks_with_positions = chunks.selectExpr(
        "file_name",
        "first_line_no",
        "lines",
        "size(names) AS width",
        f"{_column_positions_sql(SLOT_KEYS)} AS key_positions",
        f"{_column_positions_sql(_NUMERIC_COLUMNS)} AS number_positions",
    )
    # Valid cells never parse to NaN, so NaN is a safe sentinel for a cell that is neither missing nor numeric.
    number = f"if({_is_missing('cell')}, NULL, coalesce({parse_decimal('cell')}, double('NaN')))"
    typed = data_lines(chunks_with_positions).selectExpr(
        "file_name",
        "line_no",
        "line",
        "size(cells) = width AS fits_header",
        f"transform(transform(key_positions, p -> trim(get(cells, p))), cell -> {parse_integer('cell')}) AS keys",
        f"transform(transform(number_positions, p -> trim(get(cells, p))), cell -> {number}) AS numbers",
    )
    reason = """CASE WHEN NOT fits_header THEN 'bad_width'
                     WHEN exists(keys, key -> key IS NULL) THEN 'bad_key'
                     WHEN array_contains(numbers, double('NaN')) THEN 'bad_number' END"""
    return typed.selectExpr(
        "file_name", "line_no", "line", "keys", "numbers", f"{reason} AS reason"
    )


def ingest_exports(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the ``slots`` and ``quarantine`` tables, and return ``slots``.

    Valid lines are deduplicated by id, keeping the last one by file name and line number. Both tables depend
    only on the input files and are overwritten, so reruns are idempotent.
    """
    lines = checkpoint(
        parse_lines(files).withColumn("line", expr("nvl2(reason, line, NULL)"))
    )
    rejected = lines.where("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line"
    )
    write_table(rejected, f"{output_dir}/quarantine")
    slots = (
        lines.where("reason IS NULL")
        .groupBy(expr(f"keys[{SLOT_KEYS.index(ID)}] AS slot"))
        .agg(expr("max(struct(file_name, line_no, keys, numbers)) AS line"))
        .select("line.*")
        .selectExpr(
            *(f"keys[{index}] AS {name}" for index, name in enumerate(SLOT_KEYS)),
            *(
                f"numbers[{index}] AS {name}"
                for index, name in enumerate(_NUMERIC_COLUMNS)
            ),
            "file_name",
            "line_no",
        )
    )
    return write_table(slots, f"{output_dir}/slots")


def audit_exports(files: DataFrame) -> DataFrame:
    """Count each file's valid and rejected lines and compare its header with the slot schema."""
    conditions = {"n_good": "reason IS NULL"} | {
        f"n_{reason}": f"reason = '{reason}'" for reason in REJECTION_REASONS
    }
    reason_counts = parse_lines(files).groupBy("file_name", "reason").count()
    agg_exprs = [
        expr(f"sum(if({condition}, count, 0)) AS {name}")
        for name, condition in conditions.items()
    ]
    totals = reason_counts.groupBy("file_name").agg(*agg_exprs)
    headers = (
        extract_headers(files)
        .selectExpr(
            "file_name", r"body NOT IN ('', '\ufeff') AS has_header", _HEADER_NAMES_SQL
        )
        .selectExpr("file_name", "if(has_header, names, array()) AS names")
        .selectExpr(
            "file_name",
            f"size(array_intersect(names, {string_array(MEASURES)})) AS n_measures",
            f"size(array_except(names, {string_array((*SLOT_KEYS, *_NUMERIC_COLUMNS))})) AS n_unknown",
            f"array_contains(names, '{TARGET}') AS has_target",
        )
    )
    report = headers.join(totals, "file_name", "left").fillna(0, list(conditions))
    return report.select("file_name", *conditions, *headers.columns[1:])


def infer_export_schema(files: DataFrame) -> DataFrame:
    """Infer each named column's type from its cells across all files, trying bigint, then double, then string."""
    file_counts = (
        extract_headers(files)
        .selectExpr(_HEADER_NAMES_SQL)
        .selectExpr("explode(array_remove(array_distinct(names), '')) AS column_name")
        .groupBy("column_name")
        .agg(count("*").alias("n_files"))
    )
    deduped_names = "transform(names, (name, i) -> if(array_position(names, name) = i + 1, name, NULL))"
    chunks = (
        split_into_line_chunks(files)
        .selectExpr("*", _HEADER_NAMES_SQL)
        .withColumn("names", expr(deduped_names))
    )
    cell_type = f"""CASE WHEN {_is_missing("cell")} THEN 'gap'
                    WHEN {parse_integer("cell")} IS NOT NULL THEN 'bigint'
                    WHEN {parse_decimal("cell")} IS NOT NULL THEN 'double' ELSE 'string' END"""
    type_counts = (
        data_lines(chunks)
        .where("line != header AND size(cells) = size(names)")
        .selectExpr("inline_outer(arrays_zip(names, cells)) AS (column_name, cell)")
        .selectExpr("column_name", "trim(cell) AS cell")
        .selectExpr("column_name", f"{cell_type} AS kind")
        .groupBy("column_name")
        .pivot("kind", ["gap", "bigint", "double", "string"])
        .count()
        .toDF("column_name", "n_nulls", "n_whole", "n_decimal", "n_text")
    )
    return (
        file_counts.join(type_counts, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "CASE WHEN n_text > 0 THEN 'string' WHEN n_whole > 0 AND n_decimal = 0 THEN 'bigint' ELSE 'double' END"
            " AS inferred_type",
            "n_files",
            "n_whole + n_decimal + n_text AS n_values",
            "n_nulls",
            "n_text",
        )
    )
