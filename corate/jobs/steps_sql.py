"""DuckDB SQL equivalents of the steps in :mod:`corate.jobs.steps`."""

from corate.jobs.shared_sql import (
    CONTRIBUTION_ROWS,
    DUMP_ROWS,
    RECOMMENDER_STAGES,
    HISTORY_ROWS,
    MATRIX_ROWS,
    PREDICTION_LINE,
    PREDICTION_ROWS,
    RATING_ROWS,
    RECOMMENDER,
    STORED_LISTS,
    STORED_MODEL,
    STORED_SCORES,
    USABLE_RATINGS,
)

_HISTORY = (
    "list(struct_pack(item_id, rating) ORDER BY item_id, rating NULLS FIRST) AS history"
)

CLEAN_RATINGS = f"WITH {RATING_ROWS} SELECT user_id, item_id, rating FROM rating_rows"
READ_RATINGS = CLEAN_RATINGS
IMPORT_RATINGS = f"WITH {DUMP_ROWS} SELECT user_id, item_id, rating FROM dump_rows"
READ_HISTORIES = (
    f"WITH {HISTORY_ROWS} SELECT user_id, {_HISTORY} FROM history_rows GROUP BY ALL"
)
READ_COOCCURRENCE = f"WITH {MATRIX_ROWS} SELECT * EXCLUDE file_name FROM matrix_rows"
READ_CONTRIBUTIONS = (
    f"WITH {CONTRIBUTION_ROWS} SELECT * EXCLUDE file_name FROM contribution_rows"
)
READ_PREDICTIONS = (
    f"WITH {PREDICTION_ROWS} SELECT * EXCLUDE file_name FROM prediction_rows"
)

USER_HISTORIES = (
    f"WITH {USABLE_RATINGS} SELECT user_id, {_HISTORY} FROM used GROUP BY ALL"
)
EXPLODE_HISTORIES = (
    f"WITH {HISTORY_ROWS} SELECT user_id, item_id, rating FROM history_rows"
)
SEEN_ITEMS = f"WITH {USABLE_RATINGS} SELECT DISTINCT user_id, item_id FROM used"
COUNT_COOCCURRENCE = f"""
WITH {USABLE_RATINGS} SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS cooc
FROM used a JOIN used b USING (user_id) GROUP BY ALL"""
PRUNE_COOCCURRENCE = f"{READ_COOCCURRENCE} WHERE cooc > 1"

JOIN_CANDIDATES = f"WITH {STORED_MODEL} SELECT * FROM matches"
EXCLUDE_SEEN = f"WITH {STORED_MODEL} SELECT * FROM terms"
WEIGH_CANDIDATES = f"""
WITH {STORED_MODEL} SELECT user_id, item_id, cooc * rating AS weighted, cooc FROM terms"""
WEIGHTED_SCORES = f"WITH {STORED_SCORES} SELECT * FROM exact"
ROUND_SCORES = f"WITH {STORED_SCORES} SELECT * FROM scores"
FILTER_SCORES = f"{ROUND_SCORES} WHERE score > 2.5"
TOP_K = f"WITH {STORED_LISTS} SELECT * FROM lists"
ORDER_RECOMMENDATIONS = f"{TOP_K} ORDER BY user_id, rank DESC"
RECOMMEND = f"WITH {RATING_ROWS}, used AS (FROM rating_rows), {RECOMMENDER_STAGES} SELECT * FROM lists"
RUN_STAGES = f"WITH {RECOMMENDER} SELECT * FROM lists"

WRITE_HISTORIES = f"""
WITH {USABLE_RATINGS}
SELECT user_id || chr(9) || string_agg(item_id || ':' || rating, ',' ORDER BY item_id, rating)
    AS line
FROM used GROUP BY user_id"""
WRITE_COOCCURRENCE = f"""
SELECT item_a || ':' || item_b || chr(9) || cooc AS line FROM ({COUNT_COOCCURRENCE})"""
WRITE_PREDICTIONS = f"SELECT {PREDICTION_LINE} FROM ({FILTER_SCORES})"
WRITE_RECOMMENDATIONS = f"SELECT {PREDICTION_LINE} FROM ({TOP_K})"
