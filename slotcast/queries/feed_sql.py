"""DuckDB reference queries for the feed tables, each computed as a single batch over all messages."""

from slotcast.queries.common_sql import (
    CURRENT_SLOTS,
    LAGS,
    LAYOUTS,
    MESSAGES,
    SCENARIO_STATS,
    TRAIN,
    expand_template,
)
from slotcast.queries.formulas_sql import SATURATION
from slotcast.schema import (
    FEED_MEASURES,
    FEED_READINGS,
    LAGGED_SIGNALS,
    SIGNALS,
    TARGET,
)

_TIMED_SERIES = """FROM current_slots WHERE scenario_id IS NOT NULL AND slot_ts IS NOT NULL
WINDOW series AS (PARTITION BY scenario_id ORDER BY slot_ts, id)"""
_PREVIOUS_THREE = "OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"
_BY_FEATURE = f"UNPIVOT INCLUDE NULLS (reading FOR feature IN ({expand_template('@', FEED_MEASURES)}))"

STREAM_SLOT_UPSERT = f"""
WITH {CURRENT_SLOTS}
SELECT id, * EXCLUDE (id)
FROM current_slots JOIN (SELECT id, count(*) AS n_messages FROM messages GROUP BY id) USING (id)
"""

STREAM_ENRICHED_FEATURES = f"""
WITH {MESSAGES}, {LAYOUTS}
SELECT message_id, id, layout_id, layouts.layout_id IS NOT NULL AS layout_listed,
    robot_active / nullif(charger_count + 1, 0) AS charger_load,
    order_inflow_15m / nullif(pack_station_count + 1, 0) AS inflow_per_station,
    robot_active / nullif(floor_area_sqm + 1, 0) AS robot_active_per_area,
    battery_mean / nullif(congestion_score + 1, 0) AS battery_stress,
    {SATURATION}
FROM messages LEFT JOIN layouts USING (layout_id)
"""

STREAM_SERIES_FEATURES = f"""
WITH {CURRENT_SLOTS}
SELECT id, scenario_id, row_number() OVER series - 1 AS time_idx,
    CASE WHEN order_inflow_15m IS NOT NULL THEN sum(order_inflow_15m) OVER series END AS cumulative_inflow,
    lag(congestion_score) OVER series AS congestion_score_lag1,
    coalesce(congestion_score - congestion_score_lag1, 0) AS congestion_velocity,
    avg(congestion_score) {_PREVIOUS_THREE} AS congestion_score_roll3_mean,
    max(congestion_score) {_PREVIOUS_THREE} AS congestion_score_roll3_max,
    stddev_samp(congestion_score) {_PREVIOUS_THREE} AS congestion_score_roll3_std
{_TIMED_SERIES}
"""

STREAM_SCENARIO_STATS = f"""
WITH {CURRENT_SLOTS}
SELECT scenario_id, count(*) AS n_slots, max(slot_ts) AS last_slot_ts, {expand_template(SCENARIO_STATS, SIGNALS)}
FROM current_slots WHERE scenario_id IS NOT NULL GROUP BY scenario_id
"""

STREAM_LAYOUT_WINDOWS = f"""
WITH {CURRENT_SLOTS}
SELECT layout_id, to_timestamp((floor(epoch(slot_ts) / 900) - earlier) * 900) AS window_start, count(*) AS n_slots,
    sum(order_inflow_15m) AS total_inflow, avg(congestion_score) AS mean_congestion,
    max(congestion_score) AS max_congestion
FROM current_slots, range(2) AS quarters(earlier) WHERE layout_id IS NOT NULL AND slot_ts IS NOT NULL GROUP BY ALL
"""

STREAM_MISSING_MONITOR = f"""
WITH {MESSAGES}, {TRAIN},
in_training AS (
    SELECT feature, 100 * (count(*) - count(reading)) / count(*) AS train_missing_pct
    FROM train {_BY_FEATURE} GROUP BY feature
),
hourly AS (
    SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, feature,
        count(*) AS n_messages, count(*) - count(reading) AS n_missing
    FROM messages {_BY_FEATURE} GROUP BY ALL
)
SELECT hourly.*, 100 * n_missing / n_messages AS missing_pct, train_missing_pct,
    n_missing > 0 AND coalesce(train_missing_pct, 0) = 0 AS unflagged_gap
FROM hourly LEFT JOIN in_training USING (feature)
"""

STREAM_LABEL_JOIN = f"""
WITH {CURRENT_SLOTS}, outcomes AS (
    SELECT * FROM delay_outcomes WHERE NOT isnan({TARGET})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY observed_at DESC, {TARGET} DESC) = 1
)
SELECT id, message_id, layout_id, scenario_id, slot_ts, {expand_template("@", FEED_READINGS)}, observed_at, {TARGET}
FROM current_slots LEFT JOIN outcomes USING (id)
"""

INCREMENTAL_FEATURE_REFRESH = f"""
WITH {CURRENT_SLOTS}
SELECT id, scenario_id, slot_ts, row_number() OVER series - 1 AS time_idx, {expand_template(LAGS, LAGGED_SIGNALS)}
{_TIMED_SERIES}
"""
