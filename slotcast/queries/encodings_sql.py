"""DuckDB reference queries for fold assignment and target encoding."""

from slotcast.queries import common_sql

SCENARIO_FOLDS = f"""
WITH {common_sql.SCENARIO_FOLDS}
SELECT id, scenario_id, fold FROM train_slots JOIN scenario_folds USING (scenario_id)
"""

LAYOUT_FOLDS = f"""
WITH {common_sql.LAYOUT_FOLDS}
SELECT id, layout_id, fold FROM train_slots JOIN layout_folds USING (layout_id)
"""

_WITH_PEERS = f"""{common_sql.FOLDED_SLOTS},
with_peers AS (
    SELECT *, (SELECT avg(target) FROM folded) AS overall
    FROM folded AS slot, LATERAL (
        SELECT count(peer.target) AS n_peers, coalesce(sum(peer.target), 0) AS total
        FROM folded AS peer WHERE peer.layout_id = slot.layout_id AND peer.fold IS DISTINCT FROM slot.fold
    )
)"""

LAYOUT_TARGET_ENCODING = f"""
WITH {_WITH_PEERS}
SELECT split, id, layout_id, fold, if(n_peers > 0, total / n_peers, overall) AS layout_id_target_enc FROM with_peers
"""

SMOOTHED_TARGET_ENCODING = f"""
WITH {_WITH_PEERS}
SELECT split, id, layout_id, fold, n_peers, (total + 10 * overall) / (n_peers + 10) AS target_enc FROM with_peers
"""
