"""DuckDB SQL for the feature ranking and selection queries."""

from slotcast.plans.importance_report import LAYOUT_FAMILY, TIME_FAMILY
from slotcast.plans.recipes import WATCHLIST
from slotcast.queries.common_sql import IS_DECIMAL, expand_template

_RANKED_CTES = """per_fit AS (
    SELECT run_id, metric, feature, model_no, fold, max(score) FILTER (NOT isnan(score)) AS score
    FROM fit_scores GROUP BY ALL
),
per_model AS (
    SELECT run_id, metric, feature, model_no, avg(score) AS score, count(score) AS n_fits FROM per_fit GROUP BY ALL
),
averaged AS (
    SELECT run_id, metric, feature, round(avg(score), 6) AS importance, sum(n_fits)::INT AS n_fits
    FROM per_model GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY run_id, metric ORDER BY importance DESC NULLS LAST, feature))::INT
        AS score_rank
    FROM averaged
),
importances AS (SELECT * FROM ranked WHERE metric = 'importance')"""

IMPORTANCE_AVERAGE = f"""
WITH {_RANKED_CTES}
SELECT run_id, feature, importance, n_fits, if(n_fits > 0, score_rank, NULL) AS score_rank FROM importances
"""

SELECT_TOP_FEATURES = f"""
WITH {_RANKED_CTES}
SELECT top_n, run_id, feature, importance, score_rank, score_rank <= greatest(top_n, 50) AS kept
FROM importances, (VALUES (150), (10)) AS limits(top_n)
"""

PRUNE_MISSING_FLAGS = f"""
WITH {_RANKED_CTES}, decided AS (
    SELECT run_id, feature, coalesce(importance, 0) AS importance,
        NOT (ends_with(feature, '_is_missing') AND coalesce(importance, 0) < 10) AS kept
    FROM importances
)
SELECT *, NOT bool_and(kept) OVER (PARTITION BY run_id) AS retrain FROM decided
"""

SELECT_WITH_BACKFILL = f"""
WITH {_RANKED_CTES}, offers AS (
    SELECT * FROM ranked
    WHERE n_fits > 0 AND (metric = 'importance' OR metric = 'mae_increase' AND score_rank <= 110)
    QUALIFY metric = max(metric) OVER (PARTITION BY run_id, feature)
)
SELECT run_id, feature, metric AS chosen_by,
    (row_number() OVER (PARTITION BY run_id ORDER BY metric DESC, score_rank))::INT AS list_rank
FROM offers QUALIFY chosen_by = 'mae_increase' OR list_rank <= 100
"""

WATCHLIST_RANK = f"""
WITH {_RANKED_CTES}
SELECT run_id, feature, importance, score_rank, score_rank <= 20 AS in_top
FROM importances WHERE n_fits > 0 AND feature IN {WATCHLIST}
"""

IMPORTANCE_REPORT = rf"""
WITH lines AS (
    SELECT file_name, string_split(unnest(regexp_split_to_array(body, '\r?\n')[2:]), ',') AS cells FROM score_files
),
ranked AS (
    SELECT file_name, cells[1] AS feature, max(try_cast(cells[2] AS DOUBLE)) AS score,
        (row_number() OVER (PARTITION BY file_name ORDER BY score DESC, feature))::INT AS score_rank
    FROM lines WHERE cells[1] != '' AND {expand_template(IS_DECIMAL, ["trim(cells[2], ' ')"])}
    GROUP BY file_name, feature
)
SELECT file_name, section, feature, score, score_rank
FROM ranked, (VALUES ('top40'), ('top10'), ('time'), ('layout')) AS sections(section)
WHERE CASE section
    WHEN 'top40' THEN score_rank <= 40
    WHEN 'top10' THEN score_rank <= 10
    WHEN 'time' THEN feature IN {TIME_FAMILY}
    ELSE feature IN {LAYOUT_FAMILY}
END
"""
