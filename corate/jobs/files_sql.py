"""DuckDB reference queries for the jobs in :mod:`corate.jobs.files`."""

from corate.jobs.shared_sql import (
    CONTRIBUTION_ROWS,
    DUMP_ROWS,
    RECOMMENDER_STAGES,
    HISTORY_ROWS,
    MATRIX_ROWS,
    PREDICTION_LINE,
    PREDICTION_ROWS,
    RATING_ROWS,
    STORABLE_RATINGS,
    STORED_LISTS,
    STORED_MODEL,
    STORED_SCORES,
    cooc,
    trimmed,
)

RUN_ALL_STAGES = f"WITH {STORABLE_RATINGS}, {RECOMMENDER_STAGES} SELECT * FROM lists"

BUILD_HISTORY_FILES = f"""
WITH {STORABLE_RATINGS}
SELECT user_id, count(*) AS entries, string_agg(entry, ',' ORDER BY entry) AS history
FROM (SELECT user_id, item_id || ':' || rating_text AS entry FROM used) GROUP BY ALL"""

BUILD_COOCCURRENCE_FILES = f"""
WITH {HISTORY_ROWS},
    cells AS (SELECT line_id AS user_id, item_id, 1 AS n FROM history_rows), {cooc()}
SELECT *, item_a || ':' || item_b || chr(9) || cooc AS line FROM cooc"""

MULTIPLY_STORED_MATRIX = f"""
WITH {STORED_MODEL}, {HISTORY_ROWS}
SELECT user_id, item_id, cooc * rating AS weighted, cooc
FROM terms ANTI JOIN history_rows USING (user_id, item_id)"""

SCORE_CONTRIBUTION_FILES = f"""
WITH {STORED_SCORES} SELECT *, {PREDICTION_LINE} FROM scores WHERE score > 2.5"""

RANK_PREDICTION_FILES = f"""
WITH {STORED_LISTS}
SELECT *, row_number() OVER (ORDER BY user_id, rank DESC) AS line_no FROM lists"""

MERGE_HISTORY_FILES = f"""
WITH {STORABLE_RATINGS}, {HISTORY_ROWS}, entries AS (
    SELECT user_id, item_id || ':' || rating_text AS entry, true AS is_new FROM used
    UNION ALL
    SELECT user_id, item_id || ':' || rating_text, false FROM history_rows
    WHERE fields = 2 AND rating IS NOT NULL AND regexp_full_match(user_id, '[^:,]+'))
SELECT user_id, count(*) AS entries, count(*) FILTER (is_new) AS new_entries,
    string_agg(entry, ',' ORDER BY entry) AS history
FROM entries GROUP BY ALL"""

CONVERT_RATING_DUMPS = f"""
WITH {DUMP_ROWS}
SELECT concat_ws(',', user_id, item_id, rating_text) AS line
FROM dump_rows WHERE NOT contains(user_id || item_id, ',')"""

LOAD_RATING_LINES = (
    f"WITH {RATING_ROWS} SELECT user_id, item_id, rating FROM rating_rows"
)

VALIDATE_RATING_FILES = f"""
WITH {RATING_ROWS}, judged AS (
    SELECT *, CASE WHEN {trimmed("line")} = '' THEN 'blank' WHEN fields < 3 THEN 'short'
        WHEN user_id = '' OR item_id = '' THEN 'id' WHEN rating IS NULL THEN 'rating'
        ELSE 'good' END AS class
    FROM rating_fields)
SELECT file_name, count(*) AS line_count, count(*) FILTER (class = 'blank') AS blank,
    count(*) FILTER (class = 'short') AS too_short, count(*) FILTER (class = 'id') AS empty_id,
    count(*) FILTER (class = 'rating') AS bad_rating, count(*) FILTER (class = 'good') AS accepted,
    count(*) FILTER (class = 'good' AND rating NOT BETWEEN 1 AND 5) AS out_of_range,
    bool_and(class = 'good') AS passed
FROM judged GROUP BY ALL"""

EXPLODE_HISTORY_FILES = f"""
WITH {HISTORY_ROWS} SELECT line_id, entry_no, user_id, item_id, rating FROM history_rows"""

CONVERT_STAGE_FILES = f"""
WITH {MATRIX_ROWS}, {CONTRIBUTION_ROWS}, {PREDICTION_ROWS},
    stored(kind, file_name, accepted, total) AS (
        SELECT 'matrix', file_name, count(*), sum(cooc)::DOUBLE FROM matrix_rows GROUP BY 2
        UNION ALL
        SELECT 'contributions', file_name, count(*), sum(weighted) FROM contribution_rows GROUP BY 2
        UNION ALL
        SELECT 'predictions', file_name, count(*), sum(score) FROM prediction_rows GROUP BY 2),
    files(kind, file_name, line_count) AS (
        SELECT 'matrix', file_name, count(*) FROM matrix_lines GROUP BY 2
        UNION ALL SELECT 'contributions', file_name, count(*) FROM contribution_lines GROUP BY 2
        UNION ALL SELECT 'predictions', file_name, count(*) FROM prediction_lines GROUP BY 2)
SELECT kind, file_name, coalesce(accepted, 0) AS accepted,
    line_count - coalesce(accepted, 0) AS rejected, coalesce(total, 0) AS total
FROM files LEFT JOIN stored USING (kind, file_name)"""

AUDIT_STORED_MATRIX = f"""
WITH {MATRIX_ROWS},
    cells AS (
        SELECT item_a, item_b, max(cooc) AS cooc, count(*) AS n FROM matrix_rows GROUP BY ALL),
    diagonal AS (SELECT item_a FROM cells WHERE item_a = item_b)
SELECT * FROM (
    SELECT c.item_a, c.item_b, c.cooc, m.cooc AS mirror_cooc, c.n > 1 AS repeated,
        m.cooc IS DISTINCT FROM c.cooc AS lopsided,
        c.item_a NOT IN (FROM diagonal) OR c.item_b NOT IN (FROM diagonal) AS no_diagonal
    FROM cells c LEFT JOIN cells m ON m.item_a = c.item_b AND m.item_b = c.item_a)
WHERE repeated OR lopsided OR no_diagonal"""
