"""DuckDB SQL for the CSV export parsing and table validation queries."""

from slotcast.queries.common_sql import (
    IS_DECIMAL,
    SERIES_WINDOW,
    SLOTS,
    expand_template,
)
from slotcast.schema import MEASURES, SLOT_KEYS, TARGET

_CELL_CTES = rf"""files AS (
    SELECT file_name, regexp_split_to_array(if(starts_with(body, chr(65279)), body[2:], body), '\r?\n') AS lines
    FROM slot_files WHERE body NOT IN ('', chr(65279))
),
names AS (
    SELECT file_name, lower(trim(name, ' ')) AS name, min(position) AS position
    FROM files, unnest(string_split(lines[1], ',')) WITH ORDINALITY AS header(name, position) GROUP BY ALL
),
data_lines AS (
    SELECT file_name, line_no::INT AS line_no, line, line = header AS repeats_header,
        len(string_split(line, ',')) = len(string_split(header, ',')) AS fits
    FROM (
        SELECT file_name, lines[1] AS header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM files
    )
    WHERE line_no > 1 AND line != ''
),
cells AS (
    SELECT file_name, line_no, repeats_header, name,
        CASE WHEN trim(text, ' ') NOT IN ('', 'NA', 'NaN', 'nan', 'null') THEN trim(text, ' ') END AS cell,
        CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS BIGINT) END AS whole,
        CASE WHEN {expand_template(IS_DECIMAL, ["cell"])} THEN try_cast(cell AS DOUBLE) END AS number
    FROM (
        SELECT * EXCLUDE (line), unnest(string_split(line, ',')) AS text,
            generate_subscripts(string_split(line, ','), 1) AS position
        FROM data_lines WHERE fits
    ) JOIN names USING (file_name, position)
)"""

_VALIDATED_LINE_CTES = f"""{_CELL_CTES},
judged AS (
    SELECT file_name, line_no, CASE
        WHEN NOT fits THEN 'bad_width'
        WHEN count(whole) FILTER (name IN {SLOT_KEYS}) < 3 THEN 'bad_key'
        WHEN bool_or(name IN {(*MEASURES, TARGET)} AND cell IS NOT NULL AND number IS NULL) THEN 'bad_number'
        ELSE 'good'
    END AS verdict
    FROM data_lines LEFT JOIN cells USING (file_name, line_no) GROUP BY file_name, line_no, fits
)"""

CSV_SLOT_INGEST = f"""
WITH {_VALIDATED_LINE_CTES}, accepted AS (
    SELECT {expand_template("max(whole) FILTER (name = '@') AS @", SLOT_KEYS)},
        [{expand_template("max(number) FILTER (name = '@')", MEASURES)}] AS measures,
        max(number) FILTER (name = '{TARGET}') AS {TARGET}, file_name, line_no
    FROM cells JOIN judged USING (file_name, line_no) WHERE verdict = 'good' GROUP BY file_name, line_no
)
SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_name DESC, line_no DESC) = 1
"""

_LINE_COUNT = "(SELECT count(*) FROM judged WHERE file_name = file.file_name AND verdict = '@') AS n_@"
_NAME_COUNT = "SELECT count(*)::INT FROM names WHERE file_name = file.file_name"

CSV_FILE_AUDIT = f"""
WITH {_VALIDATED_LINE_CTES}
SELECT file_name, {expand_template(_LINE_COUNT, ["good", "bad_width", "bad_key", "bad_number"])},
    ({_NAME_COUNT} AND name IN {MEASURES}) AS n_measures,
    ({_NAME_COUNT} AND name NOT IN {(*SLOT_KEYS, *MEASURES, TARGET)}) AS n_unknown,
    ({_NAME_COUNT} AND name = '{TARGET}') > 0 AS has_target
FROM slot_files AS file
"""

CSV_SCHEMA_INFERENCE = f"""
WITH {_CELL_CTES}
SELECT name AS column_name,
    CASE
        WHEN count(cell) > count(number) THEN 'string'
        WHEN count(cell) = count(whole) AND count(cell) > 0 THEN 'bigint'
        ELSE 'double'
    END AS inferred_type,
    count(DISTINCT file_name) AS n_files, count(cell) AS n_values, count(line_no) - count(cell) AS n_nulls,
    count(cell) - count(number) AS n_text
FROM names LEFT JOIN (SELECT * FROM cells WHERE NOT repeats_header) USING (file_name, name)
WHERE name != '' GROUP BY name
"""

SLOT_TABLE_VALIDATION = f"""
WITH {SLOTS}, checked AS (
    SELECT split, id, scenario_id,
        layout_id NOT IN (SELECT layout_id FROM layout_info) AS unlisted_layout,
        count(*) OVER (PARTITION BY split, scenario_id) != 25 AS not_25_slots,
        count(DISTINCT layout_id) OVER (PARTITION BY split, scenario_id) > 1 AS several_layouts,
        count(DISTINCT split) OVER (PARTITION BY scenario_id) > 1 AS scenario_in_both,
        row_number() OVER series > 1 AND {expand_template("@ IS NOT DISTINCT FROM lag(@) OVER series", MEASURES, " AND ")}
            AS repeats_previous,
        CASE WHEN split = 'train' THEN {TARGET} IS NULL END AS target_missing,
        CASE WHEN split = 'train' THEN coalesce({TARGET} < 0, false) END AS target_negative
    FROM slots {SERIES_WINDOW}
)
SELECT split, rule_name, count(*) FILTER (broken) AS n_rows,
    count(DISTINCT scenario_id) FILTER (broken) AS n_scenarios, min(id) FILTER (broken) AS first_id
FROM (UNPIVOT checked ON COLUMNS(* EXCLUDE (split, id, scenario_id)) INTO NAME rule_name VALUE broken) GROUP BY ALL
"""

_UNSEEN_KEY_TEMPLATE = """
SELECT '@' AS key_name, @ AS key_value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM test_slots) AS row_share,
    count(*) FILTER (layout_id NOT IN (SELECT layout_id FROM layout_info)) AS n_unlisted_rows
FROM test_slots WHERE @ NOT IN (SELECT @ FROM train_slots) GROUP BY @
"""

UNSEEN_KEY_AUDIT = expand_template(
    _UNSEEN_KEY_TEMPLATE, ["layout_id", "scenario_id"], "UNION ALL"
)
