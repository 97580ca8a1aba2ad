"""DuckDB statements of the exact profiles."""

from slotcast.queries.common_sql import (
    LAGS,
    SERIES_WINDOW,
    SLOTS,
    TRAIN,
    expand_template,
)
from slotcast.queries.series_sql import ROLLING
from slotcast.schema import LAGGED_SIGNALS, MEASURES, SIGNALS, TARGET

_CORRELATION_AGGREGATES = """regr_count(x, y)::BIGINT AS n_pairs,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x) THEN corr(x, y) END AS correlation"""


def _ranking_cte(features_and_target: str) -> str:
    return f"""ranking AS (
        SELECT feature, {_CORRELATION_AGGREGATES},
            (row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature))::INT AS corr_rank
        FROM ({features_and_target}) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (y))))
        GROUP BY feature
    )"""


_MEASURE_RANKING = _ranking_cte(
    f"SELECT {expand_template('@', MEASURES)}, {TARGET} AS y FROM train"
)
_TARGETS = f"{TRAIN}, targets AS (SELECT {TARGET} AS y FROM train WHERE y IS NOT NULL)"

MISSING_PROFILE = f"""
WITH {TRAIN}, gaps AS (
    UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM train) ON COLUMNS(*) INTO NAME column_name VALUE n_missing
)
SELECT column_name, n_missing, 100 * n_missing / (SELECT count(*) FROM train_slots) AS missing_pct,
    (row_number() OVER (ORDER BY n_missing DESC, column_name))::INT AS missing_rank
FROM gaps WHERE n_missing > 0 QUALIFY missing_rank <= 30
"""

TARGET_HISTOGRAM = f"""
WITH {_TARGETS},
extent AS (
    SELECT min(y) - if(min(y) = max(y), 0.5, 0) AS lo, max(y) + if(min(y) = max(y), 0.5, 0) AS hi
    FROM targets HAVING count(*) > 0
),
counts AS (SELECT least(floor((y - lo) / (hi - lo) * 60), 59) AS bin, count(*) AS n FROM targets, extent GROUP BY ALL)
SELECT bin::INT AS bin, round(lo + bin * (hi - lo) / 60, 9) AS bin_low,
    round(lo + (bin + 1) * (hi - lo) / 60, 9) AS bin_high, coalesce(n, 0) AS n_rows
FROM extent, range(60) AS bins(bin) LEFT JOIN counts USING (bin)
"""

# The query pools nearby values first, so it matches this to a thousandth of the peak rather than exactly.
EXACT_TARGET_DENSITY = f"""
WITH {_TARGETS},
extent AS (
    SELECT min(y) AS lo, max(y) AS hi, stddev_samp(y) * pow(count(*), -0.2) AS bandwidth FROM targets HAVING lo < hi
),
grid AS (SELECT *, lo + grid_point * (hi - lo) / 199 AS delay FROM extent, range(200) AS points(grid_point))
SELECT grid_point::INT AS grid_point, delay, bandwidth,
    avg(exp(-pow((delay - y) / bandwidth, 2) / 2) / bandwidth / sqrt(2 * pi())) AS density,
    density * count(*) * max(hi - lo) / 60 AS scaled_count
FROM grid, targets GROUP BY grid_point, delay, bandwidth
"""

TARGET_CORRELATION = f"""
WITH {TRAIN}, {_MEASURE_RANKING}
SELECT feature, correlation, n_pairs, corr_rank FROM ranking WHERE correlation IS NOT NULL AND corr_rank <= 20
"""

CORRELATION_MATRIX = f"""
WITH {TRAIN}, {_MEASURE_RANKING}, cells AS (
    SELECT id, name, value FROM train UNPIVOT INCLUDE NULLS (value FOR name IN ({expand_template("@", MEASURES)}, {TARGET}))
    WHERE name = '{TARGET}' OR name IN (SELECT feature FROM ranking WHERE corr_rank <= 34)
)
SELECT column_a, column_b, correlation, n_pairs FROM (
    SELECT column_a, column_b, {_CORRELATION_AGGREGATES}
    FROM cells AS a(id, column_a, x) JOIN cells AS b(id, column_b, y) USING (id) GROUP BY column_a, column_b
)
"""

PROFILE_REPORT = f"""
SELECT 'missing' AS report, column_name AS item, missing_pct AS figure FROM ({MISSING_PROFILE})
UNION ALL SELECT 'histogram', bin::VARCHAR, n_rows FROM ({TARGET_HISTOGRAM})
UNION ALL SELECT 'correlation', feature, correlation FROM ({TARGET_CORRELATION})
UNION ALL SELECT 'matrix', column_a || '|' || column_b, correlation FROM ({CORRELATION_MATRIX})
"""

_HISTORY_FEATURES = f"""
SELECT {expand_template("@", SIGNALS)}, {expand_template(LAGS, LAGGED_SIGNALS)}, {expand_template(ROLLING, SIGNALS)}, {TARGET} AS y
FROM slots WHERE split = 'train' {SERIES_WINDOW}
"""

DERIVED_FEATURE_CORRELATION = (
    f"WITH {SLOTS}, {_ranking_cte(_HISTORY_FEATURES)} SELECT * FROM ranking"
)

_CDF_TEMPLATE = """count(if(split = '@', x, NULL)) OVER (PARTITION BY feature ORDER BY x)
    / nullif(count(if(split = '@', x, NULL)) OVER (PARTITION BY feature), 0) AS @_share"""

TRAIN_TEST_DRIFT = f"""
WITH {SLOTS},
cells AS (SELECT split, feature, x FROM slots UNPIVOT INCLUDE NULLS (x FOR feature IN ({expand_template("@", MEASURES)}))),
steps AS (
    SELECT feature, {expand_template(_CDF_TEMPLATE, ["train", "test"])}
    FROM cells
),
distances AS (SELECT feature, max(abs(train_share - test_share)) AS ks_distance FROM steps GROUP BY ALL)
SELECT feature,
    {expand_template("avg((x IS NULL)::INT) FILTER (split = '@') AS @_missing_share", ["train", "test"])},
    {expand_template("avg(x) FILTER (split = '@') AS @_mean", ["train", "test"])},
    ks_distance
FROM cells JOIN distances USING (feature) GROUP BY ALL
"""

_QUARTILE_TEMPLATE = """len([cut FOR cut IN [@_sorted[ceil(n * quarter / 4)::BIGINT] FOR quarter IN [1, 2, 3]] IF cut < @])::INT"""

CRITICAL_STATE_DELAY = f"""
WITH {TRAIN},
complete AS (
    SELECT low_battery_ratio AS battery, congestion_score AS congestion, {TARGET} AS y
    FROM train WHERE battery + congestion + y IS NOT NULL
),
ordered AS (SELECT count(*) AS n, {expand_template("list(@ ORDER BY @) AS @_sorted", ["battery", "congestion"])} FROM complete)
SELECT {expand_template(_QUARTILE_TEMPLATE, ["battery"])} AS low_battery_band, {expand_template(_QUARTILE_TEMPLATE, ["congestion"])} AS congestion_band,
    count(*) AS n_rows, avg(y) AS mean_delay, median(y) AS median_delay
FROM complete, ordered GROUP BY ALL
"""
