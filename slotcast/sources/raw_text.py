"""Read and parse unquoted CSV text stored as one (file_name, body) row per file.

With the optional ``lines_before`` column, a file can span several rows. Each body then repeats the header,
followed by the data lines starting at offset ``lines_before``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from slotcast.operators.lookup import lookup_join
from slotcast.operators.panel import with_row_index
from slotcast.session import parallelism
from slotcast.storage import checkpoint

_LINES_PER_CHUNK = 256
_DECIMAL = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_INTEGER = r"^[+-]?[0-9]++\z"


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """Read file bodies from a Parquet table, or directly from CSV files with their paths as ``file_name``.

    CSV files are read line by line in parallel splits and returned in chunks of a few hundred lines.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("file_name", "body")
    lines = spark.read.text(
        path, lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    ).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value",
    )
    indexed = with_row_index(
        lines, ["file_name"], ["split_start", "monotonically_increasing_id()"], "place"
    )
    chunk_offset = expr(
        f"int(greatest(place - 1, 0) DIV {_LINES_PER_CHUNK} * {_LINES_PER_CHUNK}) AS lines_before"
    )
    chunks = checkpoint(
        indexed.groupBy("file_name", chunk_offset).agg(
            expr("max(if(place = 0, value, NULL)) AS header"),
            expr(
                "sort_array(collect_list(if(place > 0, struct(place, value), NULL))).value AS lines"
            ),
        )
    )
    joined = lookup_join(
        chunks.drop("header"),
        chunks.where("lines_before = 0").select("file_name", "header"),
        "file_name",
    )
    return joined.selectExpr(
        "file_name", r"concat_ws('\n', header, lines, '') AS body", "lines_before"
    )


def extract_headers(files: DataFrame) -> DataFrame:
    """Return one row per file, with its first line as ``header`` and any byte order mark stripped from it."""
    return _with_header(files).where("lines_before = 0")


def _with_header(files: DataFrame) -> DataFrame:
    files = (
        files
        if "lines_before" in files.columns
        else files.withColumn("lines_before", lit(0))
    )
    return files.selectExpr(
        "*", r"regexp_extract(body, r'(?s)^\ufeff?+(.*?)(\r?\n|\z)', 1) AS header"
    )


def split_into_line_chunks(files: DataFrame) -> DataFrame:
    """Split the lines after each header into (file_name, header, first_line_no, lines) chunks.

    The chunks are repartitioned so that a very large file is parsed in parallel.
    """
    chunk_starts = f"sequence(2, greatest(size(lines), 2), {_LINES_PER_CHUNK})"
    chunk = f"named_struct('first_line_no', lines_before + n, 'lines', slice(lines, n, {_LINES_PER_CHUNK}))"
    return (
        _with_header(files.where("body IS NOT NULL"))
        .selectExpr(
            "file_name", "header", "lines_before", r"split(body, r'\r?\n') AS lines"
        )
        .selectExpr(
            "file_name",
            "header",
            f"inline_outer(transform({chunk_starts}, n -> {chunk}))",
        )
        .repartition(parallelism(files.sparkSession), "file_name", "first_line_no")
    )


def data_lines(chunks: DataFrame) -> DataFrame:
    """Explode chunks into non-empty lines, adding ``cells`` and ``line_no`` (the header is line 1)."""
    return (
        chunks.selectExpr("*", "posexplode_outer(lines) AS (offset, line)")
        .where("line != ''")
        .selectExpr(
            "*", "first_line_no + offset AS line_no", "split(line, ',') AS cells"
        )
        .drop("lines", "first_line_no", "offset")
    )


def parse_decimal(text: str) -> str:
    """Build SQL that parses a finite ASCII decimal and returns null for any other text."""
    value = f"if({text} RLIKE r'{_DECIMAL}', double({text}), NULL)"
    return f"if(abs({value}) < double('Infinity'), double({text}), NULL)"


def parse_integer(text: str) -> str:
    """Build SQL that parses a 64-bit ASCII integer and returns null for any other text."""
    return f"if({text} RLIKE r'{_INTEGER}', try_cast({text} AS bigint), NULL)"
