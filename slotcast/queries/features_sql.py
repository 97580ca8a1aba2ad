"""DuckDB reference query for the baseline feature tables. Later recipes are omitted as they need k-means or PCA."""

from slotcast.queries.common_sql import (
    LAGS,
    SCENARIO_STATS,
    SERIES_WINDOW,
    SERIES_FILL,
    SLOTS,
    expand_template,
)
from slotcast.schema import MEASURES

_LAGGED_COLUMNS = ("order_inflow_15m", "congestion_score", "low_battery_ratio")
_SUMMARISED_COLUMNS = (*_LAGGED_COLUMNS, "robot_active")
_DERIVED_COLUMNS = (
    "charging_per_active",
    "low_battery_x_battery_mean",
    "inflow_x_congestion",
    *(
        f"{name}_{suffix}"
        for name in _LAGGED_COLUMNS
        for suffix in ("lag1", "lag2", "diff1")
    ),
    *(
        f"{name}_scenario_{suffix}"
        for name in _SUMMARISED_COLUMNS
        for suffix in ("mean", "std")
    ),
)
_INPUT_COLUMNS = (*MEASURES, *_DERIVED_COLUMNS)

FEATURES_V1 = f"""
WITH {SLOTS},
stats AS (SELECT scenario_id, {expand_template(SCENARIO_STATS, _SUMMARISED_COLUMNS)} FROM train GROUP BY ALL),
derived AS (
    SELECT *, {expand_template(LAGS, _LAGGED_COLUMNS)},
        robot_charging / nullif(robot_active + 1, 0) AS charging_per_active,
        low_battery_ratio * battery_mean AS low_battery_x_battery_mean,
        order_inflow_15m * congestion_score AS inflow_x_congestion
    FROM slots LEFT JOIN stats USING (scenario_id) {SERIES_WINDOW}
),
filled AS (SELECT split, id, {expand_template("@ IS NULL AS @_gap", _INPUT_COLUMNS)}, {expand_template(SERIES_FILL, _INPUT_COLUMNS)} FROM derived {SERIES_WINDOW}),
fitted AS (SELECT {expand_template("median(@) AS @, bool_or(@_gap) AS @_flagged", _INPUT_COLUMNS)} FROM filled WHERE split = 'train')
SELECT split, id,
    [{expand_template("coalesce(filled.@, fitted.@)", MEASURES)}] AS measures,
    {expand_template("coalesce(filled.@, fitted.@) AS @", _DERIVED_COLUMNS)},
    list_sum([{expand_template("(@_gap AND @_flagged)::INT", _INPUT_COLUMNS)}])::INT AS flags_set
FROM filled, fitted
"""
