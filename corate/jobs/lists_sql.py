"""DuckDB reference queries for the jobs in :mod:`corate.jobs.lists`."""

from corate.jobs.shared_sql import (
    RATER_COUNTS,
    CELLS,
    LISTS,
    MATRIX,
    RECOMMENDER,
    SCORES,
    STORED_MODEL,
    top_k_per_group,
    cooc,
    rounded,
)

RECOMMEND_TOP_K = f"WITH {RECOMMENDER} SELECT * FROM lists"

PREDICT_UNSEEN_RATINGS = (
    f"WITH {RECOMMENDER} SELECT user_id, item_id, score FROM predictions"
)

RECOMMEND_FROM_STORED_MATRIX = f"WITH {STORED_MODEL} SELECT * FROM lists"

RECOMMEND_FOR_REQUESTS = f"""
WITH {RECOMMENDER}, offers AS (
    SELECT * FROM (SELECT DISTINCT * FROM list_requests) JOIN predictions USING (user_id))
SELECT request_id, rank, user_id, item_id, score
FROM {top_k_per_group("offers", "request_id", "score DESC, item_id", "coalesce(list_size, 5)")}"""

RECOMMEND_PARTS_FROM_ORDERS = f"""
WITH used AS (
    SELECT o_custkey AS user_id, l_partkey AS item_id, ceil(l_quantity / 10) AS rating
    FROM lineitem JOIN orders ON l_orderkey = o_orderkey
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating)),
    {CELLS}, {cooc(2)}, {SCORES}, {LISTS}
SELECT * FROM lists"""

ALSO_RATED_MOVIES = f"""
WITH {MATRIX}, {cooc()}
SELECT item_a AS item_id, rank, item_b AS other_id, cooc, title AS other_title
FROM {top_k_per_group("cooc WHERE item_a <> item_b", "item_a", "cooc DESC, item_b", 10)}
LEFT JOIN movies ON movies.item_id = item_b"""

EXPLAIN_RECOMMENDATIONS = f"""
WITH {RECOMMENDER}, reasons AS (
    SELECT user_id, item_id, score, item_b AS because_id, cooc * rating AS weighted,
        cooc / sum(cooc) OVER (PARTITION BY user_id, item_id) AS weight_share
    FROM lists JOIN terms USING (user_id, item_id))
SELECT user_id, item_id, rank AS reason_no, score, because_id, weighted, weight_share
FROM {top_k_per_group("reasons", "user_id, item_id", "weighted DESC, because_id", 3)}"""

RECOMMEND_WITH_FALLBACK = f"""
WITH {RECOMMENDER},
    chart AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS place
        FROM cells GROUP BY item_id),
    offers AS (
        SELECT user_id, item_id, score, 'scored' AS origin, rank AS place
        FROM lists SEMI JOIN viewers USING (user_id)
        UNION ALL
        SELECT user_id, item_id, NULL, 'popular', place
        FROM (SELECT user_id, unnest((SELECT list(place) FROM chart)) AS place FROM viewers)
        JOIN chart USING (place)
        ANTI JOIN cells USING (user_id, item_id) ANTI JOIN lists USING (user_id, item_id))
SELECT user_id, rank, item_id, score, origin
FROM {top_k_per_group("offers", "user_id", "origin DESC, place")}"""

RECOMMEND_AVAILABLE_MOVIES = f"""
WITH {RECOMMENDER},
    offers AS (SELECT * FROM predictions JOIN movies USING (item_id) WHERE available)
SELECT user_id, rank, item_id, score, title
FROM {top_k_per_group("offers", "user_id", "score DESC, item_id")}"""

BEST_AUDIENCE_PER_MOVIE = f"""
WITH {RECOMMENDER}
SELECT item_id, rank, user_id, score, weight::BIGINT AS weight
FROM {top_k_per_group("predictions", "item_id", "score DESC, weight DESC, user_id", 20)}"""

RECOMMEND_FROM_NEAREST_NEIGHBOURS = f"""
WITH {MATRIX}, links AS (WITH {cooc()} SELECT * FROM cooc WHERE item_a <> item_b),
    cooc AS {top_k_per_group("links", "item_a", "cooc DESC, item_b", 20)}, {SCORES}, {LISTS}
SELECT * FROM lists"""

RECOMMEND_BY_RATING_DIFFERENCES = f"""
WITH {MATRIX},
    differences AS (
        SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS raters,
            sum(a.rating - b.rating) AS total
        FROM cells a JOIN cells b USING (user_id) GROUP BY ALL),
    reached AS (
        SELECT user_id, item_a AS item_id,
            {rounded("sum(total + raters * rating) / sum(raters)")} AS score
        FROM cells JOIN differences ON cells.item_id = item_b GROUP BY ALL),
    scores AS (SELECT * FROM reached ANTI JOIN cells USING (user_id, item_id)), {LISTS}
SELECT * FROM lists"""

FIND_COLD_START_AUDIENCES = f"""
WITH {MATRIX}, {RATER_COUNTS},
    tags AS (SELECT item_id, unnest(list_distinct(genres)) AS genre FROM movies),
    tastes AS (SELECT user_id, genre, sum(rating - 2.5) AS taste
        FROM cells JOIN tags USING (item_id) GROUP BY ALL),
    cold AS (SELECT item_id, genre, coalesce(raters, 0) AS raters
        FROM tags LEFT JOIN audiences USING (item_id) WHERE coalesce(raters, 0) < 5),
    affinities AS (SELECT item_id, user_id, raters, {rounded("sum(taste)")} AS affinity
        FROM cold JOIN tastes USING (genre) ANTI JOIN cells USING (user_id, item_id)
        GROUP BY item_id, user_id, raters HAVING affinity > 0)
SELECT item_id, rank, user_id, affinity, raters
FROM {top_k_per_group("affinities", "item_id", "affinity DESC, user_id", 20)}"""
