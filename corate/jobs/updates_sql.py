"""DuckDB SQL equivalents of the jobs in :mod:`corate.jobs.updates`, using full recomputation."""

from corate.jobs.shared_sql import (
    RECOMMENDER_STAGES,
    LAST_RUN,
    USABLE_RATINGS,
    top_k_per_group,
    used,
)

_BEFORE_LAST_RUN = f"received_at < {LAST_RUN}"
_NOT_RETRACTED = """NOT EXISTS (
    SELECT * FROM retractions r WHERE r.user_id = ratings.user_id
        AND coalesce(r.item_id = ratings.item_id, true) AND received_at <= requested_at)"""


def _recompute_sql(table: str, condition: str) -> str:
    return f"(WITH {used(condition)}, {RECOMMENDER_STAGES} SELECT * FROM {table})"


def _changed_cells_sql(old_condition: str, new_condition: str) -> str:
    return f"""
SELECT item_a, item_b, coalesce(o.cooc, 0) AS old_cooc, coalesce(n.cooc, 0) AS new_cooc
FROM {_recompute_sql("cooc", old_condition)} o FULL JOIN {_recompute_sql("cooc", new_condition)} n USING (item_a, item_b)
WHERE old_cooc <> new_cooc"""


UPSERT_RATING_MATRIX = f"""
WITH {USABLE_RATINGS}
SELECT user_id, item_id, rating, rating_id, received_at
FROM {top_k_per_group("used", "user_id, item_id", "received_at DESC, rating_id DESC", 1)}"""

UPDATE_COOCCURRENCE = _changed_cells_sql(_BEFORE_LAST_RUN, "true")

APPLY_RETRACTIONS = _changed_cells_sql("true", _NOT_RETRACTED)

REFRESH_RECOMMENDATION_TABLE = f"""
SELECT user_id, rank,
    CASE WHEN o.item_id IS NULL THEN 'insert' WHEN n.item_id IS NULL THEN 'delete'
        ELSE 'update' END AS change_kind,
    o.item_id AS old_item_id, o.score AS old_score, n.item_id AS new_item_id, n.score AS new_score
FROM {_recompute_sql("lists", _BEFORE_LAST_RUN)} o FULL JOIN {_recompute_sql("lists", "true")} n USING (user_id, rank)
WHERE o.item_id IS DISTINCT FROM n.item_id OR o.score IS DISTINCT FROM n.score"""
