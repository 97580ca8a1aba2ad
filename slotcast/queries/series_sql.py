"""DuckDB SQL queries for per-scenario time series features."""

from slotcast.queries.common_sql import (
    LAGS,
    SCENARIO_STATS,
    SERIES_WINDOW,
    SLOTS,
    expand_template,
)
from slotcast.schema import LAGGED_SIGNALS, SIGNALS

ROLLING = ", ".join(
    f"{function}(@) OVER (series ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING) AS @_roll{window_size}_{suffix}"
    for window_size in (3, 4, 5)
    for function, suffix in (("avg", "mean"), ("max", "max"), ("stddev_samp", "std"))
)

TIME_FEATURES = f"""
WITH {SLOTS}, totals AS (
    SELECT *, CASE WHEN order_inflow_15m IS NOT NULL THEN sum(order_inflow_15m) OVER series END AS cumulative_inflow
    FROM slots {SERIES_WINDOW}
)
SELECT split, id, row_number() OVER series - 1 AS time_idx, cumulative_inflow,
    coalesce(lag(cumulative_inflow) OVER series, 0) AS cumulative_inflow_lag1,
    coalesce(congestion_score - lag(congestion_score) OVER series, 0) AS congestion_velocity
FROM totals {SERIES_WINDOW}
"""

LAG_FEATURES = f"WITH {SLOTS} SELECT split, id, {expand_template(LAGS, LAGGED_SIGNALS)} FROM slots {SERIES_WINDOW}"

ROLLING_FEATURES = f"WITH {SLOTS} SELECT split, id, {expand_template(ROLLING, SIGNALS)} FROM slots {SERIES_WINDOW}"

SHORT_TERM_FEATURES = f"""
WITH {SLOTS}
SELECT split, id,
    coalesce(stddev_samp(congestion_score) OVER (series ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), 0)
        AS congestion_persistence,
    avg(congestion_score) OVER (series ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS congestion_30m_mean,
    (order_inflow_15m - lag(order_inflow_15m) OVER series) / (abs(lag(order_inflow_15m) OVER series) + 1)
        AS order_inflow_gradient
FROM slots {SERIES_WINDOW}
"""

_CUMULATIVE_FEATURES = """last_value(@ IGNORE NULLS) OVER series AS @_last,
    avg(@) OVER series AS @_running_mean,
    stddev_samp(@) OVER series AS @_running_std"""

CAUSAL_SERIES_FEATURES = f"""
WITH {SLOTS}
SELECT split, id, {expand_template(_CUMULATIVE_FEATURES, SIGNALS)},
    coalesce(sum(order_inflow_15m) OVER (series ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS inflow_before
FROM slots {SERIES_WINDOW}
"""

SCENARIO_STATS_FITTED = f"""
WITH {SLOTS}, stats AS (SELECT scenario_id, {expand_template(SCENARIO_STATS, SIGNALS)} FROM train GROUP BY ALL)
SELECT split, id, stats.* EXCLUDE (scenario_id) FROM slots LEFT JOIN stats USING (scenario_id)
"""

SCENARIO_STATS_OWN = f"""
WITH {SLOTS}, stats AS (SELECT split, scenario_id, {expand_template(SCENARIO_STATS, SIGNALS)} FROM slots GROUP BY ALL)
SELECT split, id, stats.* EXCLUDE (split, scenario_id) FROM slots JOIN stats USING (split, scenario_id)
"""

AUTOREGRESSIVE_FEATURES = f"""
WITH {SLOTS}, readings AS (
    {expand_template("SELECT split, id, layout_id, scenario_id, '@' AS feature, @ AS x FROM slots", LAGGED_SIGNALS, " UNION ALL ")}
), changes AS (
    SELECT *, x - lag(x) OVER w AS d, lag(x) OVER w - lag(x, 2) OVER w AS p, lead(x) OVER w - x AS y
    FROM readings WINDOW w AS (PARTITION BY split, scenario_id, feature ORDER BY id)
), fits AS (
    SELECT feature, layout_id, struct_pack(
        fit_scope := if(layout_id IS NULL, 'pooled', 'layout'),
        n_fitted := count(*),
        a := (sum(d * y) - sum(d * p) * sum(p * y) / sum(p * p)) / (sum(d * d) - sum(d * p) ^ 2 / sum(p * p)),
        b := (sum(p * y) - sum(d * p) * sum(d * y) / sum(d * d)) / (sum(p * p) - sum(d * p) ^ 2 / sum(d * d))
    ) AS fit
    FROM changes WHERE split = 'train' AND d + p + y IS NOT NULL GROUP BY feature, ROLLUP (layout_id)
    HAVING count(*) >= 30 AND sum(d * p) ^ 2 < 0.999 * sum(d * d) * sum(p * p)
), fitted AS (
    SELECT split, id, changes.feature, x, coalesce(d, 0) AS d, coalesce(p, 0) AS p,
        unnest(coalesce(own.fit, pooled.fit, struct_pack(fit_scope := 'none', n_fitted := 0, a := 0, b := 0)))
    FROM changes
    LEFT JOIN fits own ON own.feature = changes.feature AND own.layout_id = changes.layout_id
    LEFT JOIN fits pooled ON pooled.feature = changes.feature AND pooled.layout_id IS NULL
)
SELECT split, id, feature, fit_scope, n_fitted, round(a, 9) AS coef_1, round(b, 9) AS coef_2,
    round(x + a * d + b * p, 9) AS forecast_15m, round(x + (1 + a) * (a * d + b * p) + b * d, 9) AS forecast_30m
FROM fitted
"""
