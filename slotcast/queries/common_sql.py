"""Common table expressions shared by the DuckDB reference queries.

The reference queries favour readability over scalability and share no logic with the Spark code
under test.
"""

from collections.abc import Iterable

from slotcast.schema import FEED_READINGS, LAYOUT_ATTRIBUTES, MEASURES, TARGET


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for the ``@`` placeholder in ``template`` and join the results."""
    return separator.join(template.replace("@", name) for name in names)


_NAN_AS_NULL = "CASE WHEN NOT isnan(@) THEN @ END AS @"

TRAIN = f"train AS (SELECT * REPLACE ({expand_template(_NAN_AS_NULL, [*MEASURES, TARGET])}) FROM train_slots)"

SLOTS = f"""{TRAIN},
test AS (SELECT * REPLACE ({expand_template(_NAN_AS_NULL, MEASURES)}) FROM test_slots),
slots AS (SELECT 'train' AS split, * FROM train UNION ALL BY NAME SELECT 'test' AS split, * FROM test)"""

LAYOUTS = f"layouts AS (SELECT * REPLACE ({expand_template(_NAN_AS_NULL, LAYOUT_ATTRIBUTES)}) FROM layout_info)"

MESSAGES = f"messages AS (SELECT DISTINCT * REPLACE ({expand_template(_NAN_AS_NULL, FEED_READINGS)}) FROM slot_feed)"

CURRENT_SLOTS = f"""{MESSAGES},
current_slots AS (
    SELECT * FROM messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

SERIES_WINDOW = "WINDOW series AS (PARTITION BY split, scenario_id ORDER BY id)"

SCENARIO_FOLDS = """scenario_folds AS (
    SELECT scenario_id, ((row_number() OVER (ORDER BY count(*) DESC, scenario_id) - 1) % 5)::INT AS fold
    FROM train_slots GROUP BY scenario_id
)"""

LAYOUT_FOLDS = """layout_folds AS (
    WITH RECURSIVE sizes AS (
        SELECT layout_id, count(*) AS size, row_number() OVER (ORDER BY count(*) DESC, layout_id) AS step
        FROM train_slots GROUP BY layout_id
    ), packing(step, layout_id, fold, loads) AS (
        SELECT 0::BIGINT, NULL::BIGINT, NULL::INT, [0, 0, 0, 0, 0]::BIGINT[]
        UNION ALL
        SELECT sizes.step, sizes.layout_id, list_position(loads, list_min(loads)) - 1,
            [loads[i] + if(i = list_position(loads, list_min(loads)), size, 0) FOR i IN [1, 2, 3, 4, 5]]
        FROM packing JOIN sizes ON sizes.step = packing.step + 1
    )
    SELECT layout_id, fold FROM packing WHERE step > 0
)"""

FOLDED_SLOTS = f"""{SLOTS}, {SCENARIO_FOLDS},
folded AS (
    SELECT split, id, layout_id, {TARGET} AS target, CASE WHEN split = 'train' THEN fold END AS fold
    FROM slots LEFT JOIN scenario_folds USING (scenario_id)
)"""

SERIES_FILL = """coalesce(
    last_value(@ IGNORE NULLS) OVER (series ROWS UNBOUNDED PRECEDING),
    first_value(@ IGNORE NULLS) OVER (series ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) AS @"""

SCENARIO_STATS = "avg(@) AS @_scenario_mean, stddev_samp(@) AS @_scenario_std"

LAGS = "lag(@) OVER series AS @_lag1, lag(@, 2) OVER series AS @_lag2, @ - lag(@) OVER series AS @_diff1"

IS_DECIMAL = (
    r"(regexp_full_match(@, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    " AND coalesce(isfinite(try_cast(@ AS DOUBLE)), false))"
)
