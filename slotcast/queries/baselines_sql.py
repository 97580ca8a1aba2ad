"""DuckDB reference queries for the baseline forecasts."""

from slotcast.queries.common_sql import (
    FOLDED_SLOTS,
    LAYOUT_FOLDS,
    SCENARIO_FOLDS,
    TRAIN,
    expand_template,
)
from slotcast.schema import TARGET

BASELINE_SUBMISSION = f"""
WITH {TRAIN}, medians AS (SELECT layout_id, median({TARGET}) AS delay FROM train GROUP BY ALL)
SELECT id, greatest(coalesce(delay, (SELECT median({TARGET}) FROM train), 0), 0) AS {TARGET}
FROM test_slots LEFT JOIN medians USING (layout_id)
"""

LAYOUT_MEDIAN_CV = f"""
WITH {FOLDED_SLOTS},
fitted AS (
    SELECT model, layout_id, ln(1 + greatest(target, 0)) AS z
    FROM folded, range(5) AS models(model) WHERE target IS NOT NULL AND fold != model
),
per_layout AS (SELECT model, layout_id, median(z) AS own FROM fitted GROUP BY ALL),
overall AS (SELECT model, median(z) AS fallback FROM fitted GROUP BY ALL)
SELECT split, id, fold, avg(exp(coalesce(own, fallback, 0)) - 1) AS prediction
FROM folded JOIN range(5) AS models(model) ON model = coalesce(fold, model)
    LEFT JOIN per_layout USING (model, layout_id) LEFT JOIN overall USING (model)
GROUP BY ALL
"""

_LABELLED_TEMPLATE = f"SELECT '@' AS scheme, layout_id, fold, {TARGET} AS y FROM train JOIN @_folds USING (@_id) WHERE y NOTNULL"
_OUT_OF_FOLD_MEAN = (
    "SELECT avg(y) FROM labelled WHERE scheme = slot.scheme AND fold != slot.fold"
)

FOLD_SCHEME_GAP = f"""
WITH {TRAIN}, {SCENARIO_FOLDS}, {LAYOUT_FOLDS},
labelled AS ({expand_template(_LABELLED_TEMPLATE, ["scenario", "layout"], " UNION ALL ")}),
errors AS (
    SELECT scheme, fold,
        abs(y - greatest(coalesce(({_OUT_OF_FOLD_MEAN} AND layout_id = slot.layout_id), ({_OUT_OF_FOLD_MEAN}), 0), 0)) AS miss
    FROM labelled AS slot
)
SELECT scheme, fold, count(*) AS n_rows, avg(miss) AS mae, pooled_mae
FROM errors JOIN (SELECT scheme, avg(miss) AS pooled_mae FROM errors GROUP BY ALL) USING (scheme) GROUP BY ALL
"""
