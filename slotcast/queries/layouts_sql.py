"""DuckDB SQL for the layout queries that do not need a numerical solver."""

from slotcast.plans.layouts import CLUSTER_ATTRIBUTES, GROUP_ATTRIBUTES
from slotcast.queries.common_sql import LAYOUTS, expand_template
from slotcast.queries.formulas_sql import LAYOUT_ENRICH

_SCALER_STATS = "avg(@) AS @_mean, if(min(@) = max(@), 1, stddev_pop(@)) AS @_deviation"

STANDARDIZE_LAYOUT_ROWS = f"""
WITH traits AS (SELECT split, id, {expand_template("coalesce(@, 0) AS @", GROUP_ATTRIBUTES)} FROM ({LAYOUT_ENRICH})),
scales AS (SELECT {expand_template(_SCALER_STATS, GROUP_ATTRIBUTES)} FROM traits WHERE split = 'train')
SELECT split, id, {expand_template("(@ - @_mean) / @_deviation AS @_z", GROUP_ATTRIBUTES)} FROM traits, scales
"""

NEAREST_CENTROID = f"""
WITH {LAYOUTS},
sites AS (
    SELECT layout_id, layout_type, layouts.layout_id IS NOT NULL AS listed,
        {expand_template("coalesce(@, 0)::DOUBLE AS @", CLUSTER_ATTRIBUTES)}
    FROM layouts FULL JOIN (SELECT DISTINCT layout_id FROM test_slots) USING (layout_id)
),
scales AS (SELECT {expand_template(_SCALER_STATS + ", min(@) < max(@) AS @_varies", CLUSTER_ATTRIBUTES)} FROM sites WHERE listed),
points AS (
    SELECT layout_id, layout_type, {expand_template("if(@_varies, (@ - @_mean) / @_deviation, 0) AS @", CLUSTER_ATTRIBUTES)}
    FROM sites, scales
),
centroids AS (
    SELECT layout_type AS nearest_type, {expand_template("avg(@) AS @_centre", CLUSTER_ATTRIBUTES)}
    FROM points WHERE layout_type IS NOT NULL GROUP BY ALL
),
closest AS (
    SELECT layout_id, nearest_type, round({expand_template("pow(@ - @_centre, 2)", CLUSTER_ATTRIBUTES, " + ")}, 9) AS sq_distance
    FROM points, centroids QUALIFY row_number() OVER (PARTITION BY layout_id ORDER BY sq_distance, nearest_type) = 1
)
SELECT id, layout_id, nearest_type, sq_distance FROM test_slots LEFT JOIN closest USING (layout_id)
"""
