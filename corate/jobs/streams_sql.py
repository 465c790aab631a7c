"""DuckDB SQL batch queries for the final results of the jobs in :mod:`corate.jobs.streams`."""

from corate.jobs.shared_sql import (
    RATING_ROWS,
    RECOMMENDER,
    TIMESTAMPED_RATINGS,
    USABLE_RATINGS,
    top_k_per_group,
)

_EVENTS = "events AS (SELECT DISTINCT * FROM used)"
_REQUESTS = "requests AS (SELECT DISTINCT * FROM list_requests)"

STREAM_INGEST_RATING_LINES = f"""
WITH {RATING_ROWS}
SELECT item_id, count(*) AS rating_rows, avg(rating) AS mean_rating FROM rating_rows GROUP BY ALL"""

STREAM_USER_HISTORIES = f"""
WITH {USABLE_RATINGS}, {_EVENTS}
SELECT user_id, count(*) AS entries,
    list(struct_pack(item_id, rating) ORDER BY item_id, rating) AS history
FROM events GROUP BY ALL"""

STREAM_COOCCURRENCE = f"WITH {RECOMMENDER} SELECT * FROM cooc"

STREAM_RECOMMENDATIONS = f"WITH {RECOMMENDER} SELECT * FROM lists"

STREAM_SERVE_REQUESTS = f"""
WITH {RECOMMENDER}, {_REQUESTS}
SELECT request_id, r.user_id, count(rank) AS served,
    coalesce(string_agg(item_id, ',' ORDER BY rank), '') AS answer
FROM requests r LEFT JOIN lists l ON l.user_id = r.user_id AND rank <= coalesce(list_size, 5)
GROUP BY ALL"""

STREAM_TRENDING_MOVIES = f"""
WITH {TIMESTAMPED_RATINGS}, {_EVENTS}, windows AS (
    SELECT window_start, item_id, count(*) AS events, avg(rating) AS mean_rating
    FROM (SELECT *, (rated_at AT TIME ZONE 'UTC')::DATE - unnest(range(7))::INT AS window_start
        FROM events WHERE received_at <= rated_at + INTERVAL 48 HOURS)
    GROUP BY ALL)
SELECT window_start, rank, item_id, events, mean_rating
FROM {top_k_per_group("windows", "window_start", "events DESC, item_id", 10)}"""

STREAM_RATING_SESSIONS = f"""
WITH {TIMESTAMPED_RATINGS}, {_EVENTS},
    marked AS (
        SELECT *, rated_at - INTERVAL 30 MINUTES
            > lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS opens
        FROM events),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting
        FROM marked)
SELECT user_id, min(rated_at) AS started_at, max(rated_at) AS ended_at, count(*) AS events,
    array_to_string(list_sort(list(DISTINCT item_id)), ',') AS item_ids
FROM numbered GROUP BY user_id, sitting"""

STREAM_REQUEST_FOLLOWUPS = f"""
WITH {TIMESTAMPED_RATINGS}, {_EVENTS}, {_REQUESTS}
SELECT request_id, r.user_id, count(rating) AS followups, avg(rating) AS mean_rating
FROM requests r LEFT JOIN events e
    ON e.user_id = r.user_id AND rated_at BETWEEN requested_at AND requested_at + INTERVAL 1 HOUR
GROUP BY ALL"""
