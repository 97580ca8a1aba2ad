"""DuckDB SQL for the missing-value flag and imputation queries."""

from slotcast.queries.common_sql import (
    SERIES_WINDOW,
    SERIES_FILL,
    SLOTS,
    expand_template,
)
from slotcast.schema import MEASURES

MISSING_FLAGS = f"""
WITH {SLOTS},
gaps AS (SELECT split, id, list_distinct([{expand_template("if(@ IS NULL, '@_is_missing', NULL)", MEASURES)}]) AS own FROM slots),
flags AS (
    SELECT coalesce(list(DISTINCT flag), []) AS known FROM (SELECT unnest(own) AS flag FROM gaps WHERE split = 'train')
)
SELECT split, id, len(known)::INT AS n_flags, len(list_intersect(own, known))::INT AS flags_set,
    coalesce(array_to_string(list_sort(list_intersect(own, known)), ','), '') AS flag_names
FROM gaps, flags
"""

IMPUTE_MEASURES = f"""
WITH {SLOTS},
filled AS (SELECT split, id, {expand_template(SERIES_FILL, MEASURES)} FROM slots {SERIES_WINDOW}),
medians AS (SELECT {expand_template("median(@) AS @", MEASURES)} FROM filled WHERE split = 'train')
SELECT split, id, [{expand_template("coalesce(filled.@, medians.@)", MEASURES)}] AS measures FROM filled, medians
"""
