"""Read CSV files into one typed table, parsing each file by its own header and never silently truncating a record."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, lower, min_by

from slotcast.functions.sql import quote, string_array
from slotcast.operators.lookup import lookup_join
from slotcast.schema import (
    NULL_MARKERS,
    ID,
    LAYOUT_ATTRIBUTES,
    MEASURES,
    SLOT_KEYS,
    TARGET,
)
from slotcast.sources.csv_records import split_cells_sql, read_records
from slotcast.storage import checkpoint_with_metric, write_table

log = logging.getLogger(__name__)

# Record statuses: the cell count is equal to, less than or greater than that of the file's header.
OK, SHORT, LONG = "ok", "short", "long"

_HEADER = "header"
# Candidate column types, narrowest first, each with the SQL predicate that its cells must satisfy.
_TYPE_TESTS = {
    "bigint": "try_cast({} AS bigint) IS NOT NULL",
    "double": "try_cast({} AS double) IS NOT NULL",
    "boolean": "lower({}) IN ('true', 'false')",
    "timestamp": "try_cast({} AS timestamp) IS NOT NULL",
}


@dataclass(frozen=True)
class CsvScan:
    """The records at ``path``, each with its ``file``, raw ``text``, ``n_cells``, ``status`` and ``values`` struct.

    Missing values in a short record are null. The cells of a long record cannot be mapped to columns reliably, so all
    values except the id are null. ``counts`` holds the record count per status and the number of ``repeated_headers``.
    """

    path: str
    records: DataFrame
    counts: dict[str, int]

    @property
    def rows(self) -> DataFrame:
        """The typed table, excluding long records."""
        return self.records.where(f"status != '{LONG}'").select("values.*")

    def refuse_long(self) -> None:
        if self.counts[LONG]:
            file, text, n_cells = self._long_records().first()
            raise ValueError(
                f"{self.path} has {self.counts[LONG]} long records, with more cells than their header."
                f" One in {file} has {n_cells}: {text[:200]!r}"
            )

    def quarantine_long(self, folder: str) -> DataFrame:
        """Overwrite the quarantine table with the ``file``, ``text`` and ``n_cells`` of the long records."""
        if self.counts[LONG]:
            log.warning(
                "%s has %d long records, which are set aside in %s",
                self.path,
                self.counts[LONG],
                folder,
            )
        return write_table(self._long_records(), folder)

    def _long_records(self) -> DataFrame:
        is_long = col("status") == LONG if self.counts[LONG] else lit(False)
        return self.records.where(is_long).select("file", "text", "n_cells")


def read_csv(
    spark: SparkSession, path: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Return the typed table from ``scan_csv``. Long records raise an error unless ``quarantine_dir`` is set."""
    scan = scan_csv(spark, path)
    if quarantine_dir:
        scan.quarantine_long(quarantine_dir)
    else:
        scan.refuse_long()
    return scan.rows


def scan_csv(spark: SparkSession, path: str) -> CsvScan:
    """Scan a file, directory or glob. Columns are matched by name and are null for files that lack them.

    Measures, attributes and the target are numeric; non-numeric cells become null and are counted in a warning.
    A key column that is mostly integers must contain only integers. Any other column gets the narrowest type that
    fits all its cells. Schema inference takes a single pass. Repeated header rows are dropped.
    """
    names, n_files, records = _align_to_headers(read_records(spark, path))
    if not names or any("\r" in name for name in names):
        raise ValueError(f"{path} has no header that ends in LF or CRLF")
    counts, column_stats = _count_statuses_and_types(records, names)
    counts["repeated_headers"] = counts.pop(_HEADER) - n_files
    types = {
        name: _infer_column_type(name, stats) for name, stats in column_stats.items()
    }
    invalid_counts = {
        name: n
        for name, stats in column_stats.items()
        if (n := stats["string"] - stats[types[name]])
    }
    if invalid_key_counts := {
        name: n for name, n in invalid_counts.items() if name in SLOT_KEYS
    }:
        raise ValueError(
            f"{path} has keys that are not whole numbers like the others: {invalid_key_counts}"
        )
    if invalid_counts:
        log.warning(
            "%s has cells that are no numbers and count as gaps: %s",
            path,
            invalid_counts,
        )
    if counts[SHORT] or counts["repeated_headers"]:
        log.warning(
            "%s has %d short records and %d repeated headers",
            path,
            counts[SHORT],
            counts["repeated_headers"],
        )
    values = (
        f"try_cast({_cell_sql(index, 'cells' if name == ID else 'trusted')} AS {types[name]}) AS {quote(name)}"
        for index, name in enumerate(names)
    )
    select_exprs = (
        "file",
        "text",
        "size(cells) AS n_cells",
        "status",
        f"struct({', '.join(values)}) AS values",
    )
    return CsvScan(
        path, records.where(f"status != '{_HEADER}'").selectExpr(*select_exprs), counts
    )


def _align_to_headers(records: DataFrame) -> tuple[list[str], int, DataFrame]:
    """Return all column names, the number of files with a header, and the records with ``cells`` and ``status``.

    A record's ``places`` array holds each column's position in its file. Only the column names are collected to the
    driver, regardless of the number of files. Empty and duplicate column names are disambiguated by position.
    """
    is_duplicate = (
        "array_position(transform(cells, cell -> lower(cell)), lower(name)) <= i"
    )
    unique_name = f"CASE WHEN name = '' THEN '_c' || i WHEN {is_duplicate} THEN name || i ELSE name END"
    headers, n_files = checkpoint_with_metric(
        records.groupBy("file")
        .agg(min_by("text", "place").alias("header"))
        .selectExpr("*", f"{split_cells_sql('header')} AS cells")
        .selectExpr(
            "file",
            "header",
            rf"transform(cells, (name, i) -> replace({unique_name}, '\r\n', '\n')) AS names",
        )
    )
    by_name = headers.selectExpr(
        "file", "posexplode(names) AS (position, name)"
    ).groupBy(lower("name"))
    columns = sorted(
        row.first
        for row in by_name.agg(
            expr("min(struct(file, position, name)) AS first")
        ).collect()
    )
    names = [ID if column.name.lower() == ID else column.name for column in columns]

    position = (
        "int(array_position(transform(names, own -> lower(own)), lower(name))) - 1"
    )
    positions = f"transform({string_array(names)}, name -> {position}) AS places"
    status = f"""CASE WHEN text = header THEN '{_HEADER}' WHEN size(cells) < width THEN '{SHORT}'
        WHEN size(cells) > width THEN '{LONG}' ELSE '{OK}' END AS status"""
    header_lookup = headers.selectExpr(
        "file", "header", "size(names) AS width", positions
    )
    joined = lookup_join(records.drop("place"), header_lookup, "file")
    # Using a generator (explode) stops the optimiser from re-parsing the record for each filter.
    parsed = joined.selectExpr(
        "*", f"explode(array({split_cells_sql('text')})) AS cells"
    )
    return (
        names,
        n_files,
        parsed.selectExpr(
            "*", status, "if(size(cells) > width, NULL, cells) AS trusted"
        ),
    )


def _cell_sql(index: int, cells_column: str) -> str:
    return f"nullif(get({cells_column}, places[{index}]), '')"


def _count_statuses_and_types(
    records: DataFrame, names: list[str]
) -> tuple[dict[str, int], dict[str, dict[str, int]]]:
    """Count records by status and, per column, the non-null cells that match each type. All match ``string``."""
    declared_positions = [
        str(index) for index, name in enumerate(names) if name in (*MEASURES, TARGET)
    ]
    is_undeclared = f"position NOT IN ({', '.join(['-1', *declared_positions])})"
    checks = {
        dtype: sql if dtype == "double" else f"{is_undeclared} AND {sql}"
        for dtype, sql in _TYPE_TESTS.items()
    }
    checks["string"] = "true"
    is_value = f"status IN ('{OK}', '{SHORT}') AND NOT array_contains({string_array(NULL_MARKERS)}, trim(cell))"
    stats_df = (
        records.selectExpr("status", "cells", "posexplode(places) AS (position, place)")
        .selectExpr("status", "position", "get(cells, place) AS cell")
        .withColumn("is_value", expr(is_value))
        .groupBy("position")
        .agg(
            *(
                expr(f"count_if(status = '{status}') AS {status}")
                for status in (OK, SHORT, LONG, _HEADER)
            ),
            *(
                expr(f"count_if(is_value AND {sql.format('cell')}) AS {dtype}")
                for dtype, sql in checks.items()
            ),
        )
    )
    column_stats = sorted(stats_df.collect())
    counts = {status: column_stats[0][status] for status in (OK, SHORT, LONG, _HEADER)}
    return counts, {
        name: {dtype: stats[dtype] for dtype in checks}
        for name, stats in zip(names, column_stats)
    }


def _infer_column_type(name: str, type_counts: dict[str, int]) -> str:
    n_values = type_counts["string"]
    if name in (*MEASURES, TARGET, *LAYOUT_ATTRIBUTES):
        return "bigint" if n_values and type_counts["bigint"] == n_values else "double"
    if name in SLOT_KEYS and 2 * type_counts["bigint"] >= n_values:
        return "bigint"
    return next(
        (dtype for dtype in _TYPE_TESTS if type_counts[dtype] == n_values > 0), "string"
    )
