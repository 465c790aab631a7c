"""DuckDB reference queries for the jobs in :mod:`corate.jobs.matrices`."""

from corate.jobs.shared_sql import (
    RATER_COUNTS,
    MATRIX,
    SHARED_RATERS,
    TIMESTAMPED_RATINGS,
    USABLE_RATINGS,
    top_k_per_group,
    cooc,
)

RATING_MATRIX = f"""
WITH {USABLE_RATINGS}
SELECT user_id, item_id, max(rating) AS rating, count(*) AS rating_rows,
    count(DISTINCT rating) > 1 AS conflicting
FROM used GROUP BY ALL"""

PRUNED_COOCCURRENCE = f"WITH {MATRIX}, {cooc(2)} SELECT * FROM cooc"

CAPPED_HISTORY_COOCCURRENCE = f"""
WITH {USABLE_RATINGS}, dated AS (SELECT user_id, item_id, max(rated_at) AS latest FROM used GROUP BY ALL),
    cells AS {top_k_per_group("dated", "user_id", "latest DESC NULLS LAST, item_id", 20)}, {SHARED_RATERS}
SELECT item_a, item_b, raters AS cooc FROM shared WHERE item_a < item_b"""

TIME_DECAYED_COOCCURRENCE = f"""
WITH {TIMESTAMPED_RATINGS},
    dated AS (SELECT user_id, item_id, epoch_us(max(rated_at)) AS latest FROM used GROUP BY ALL),
    cells AS (SELECT *, pow(0.5, (max(latest) OVER () - latest) / 86400e6 / 90) AS w FROM dated)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS raters, sum(a.w * b.w) AS strength
FROM cells a JOIN cells b USING (user_id) WHERE a.item_id < b.item_id GROUP BY ALL"""

NEXT_MOVIE_TRANSITIONS = f"""
WITH {TIMESTAMPED_RATINGS}, steps AS (
    SELECT item_id,
        lead(item_id) OVER (PARTITION BY user_id ORDER BY min(rated_at), item_id) AS next_id
    FROM used GROUP BY user_id, item_id)
SELECT item_id, next_id, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY item_id) AS share
FROM steps WHERE next_id IS NOT NULL GROUP BY item_id, next_id"""

SIGNIFICANT_MOVIE_PAIRS = f"""
WITH {MATRIX}, {RATER_COUNTS}, {SHARED_RATERS}, pairs AS (
    SELECT item_a, item_b, shared.raters, a.raters AS na, b.raters AS nb,
        (SELECT count(DISTINCT user_id) FROM cells) AS n
    FROM shared JOIN audiences a ON a.item_id = item_a JOIN audiences b ON b.item_id = item_b
    WHERE item_a < item_b AND shared.raters >= 2)
SELECT item_a, item_b, raters, raters * n / (na * nb) AS lift,
    raters / (na + nb - raters) AS jaccard,
    2 * list_sum([g[1] * ln(g[1] * n / g[2]) FOR g IN [
        [raters, na * nb], [na - raters, na * (n - nb)], [nb - raters, (n - na) * nb],
        [n - na - nb + raters, (n - na) * (n - nb)]] IF g[1] > 0]) AS llr
FROM pairs WHERE lift > 1 AND llr > 10.83"""

ADJUSTED_COSINE_SIMILARITY = f"""
WITH {MATRIX},
    centred AS (SELECT *, rating - avg(rating) OVER (PARTITION BY user_id) AS d FROM cells),
    sums AS (
        SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS raters,
            sum(a.d * b.d) AS ab, sum(a.d * a.d) AS aa, sum(b.d * b.d) AS bb
        FROM centred a JOIN centred b USING (user_id) WHERE a.item_id < b.item_id GROUP BY ALL)
SELECT item_a, item_b, raters, CASE WHEN least(aa, bb) < 1e-12 THEN NULL
    WHEN abs(ab / sqrt(aa * bb)) < 1e-9 THEN 0 ELSE ab / sqrt(aa * bb) END AS similarity
FROM sums WHERE raters >= 3"""

FREQUENT_MOVIE_SETS = f"""
WITH {MATRIX}, {RATER_COUNTS}, users AS (SELECT count(DISTINCT user_id) FROM cells),
    held AS (
        SELECT [item_id] AS members FROM cells
        UNION ALL
        SELECT [a.item_id, b.item_id] FROM cells a JOIN cells b USING (user_id)
        WHERE a.item_id < b.item_id
        UNION ALL
        SELECT [a.item_id, b.item_id, c.item_id]
        FROM cells a JOIN cells b USING (user_id) JOIN cells c USING (user_id)
        WHERE a.item_id < b.item_id AND b.item_id < c.item_id),
    frequent AS (SELECT members, count(*) AS support FROM held GROUP BY ALL
        HAVING support >= 5 AND support >= (FROM users) / 1000),
    rules AS (SELECT support, item_id, [m FOR m IN members IF m <> item_id] AS given
        FROM (SELECT *, unnest(members) AS item_id FROM frequent))
SELECT array_to_string(given, ',') AS given_ids, item_id, rules.support,
    rules.support / frequent.support AS confidence, confidence * (FROM users) / raters AS lift
FROM rules JOIN frequent ON members = given JOIN audiences USING (item_id)"""

MOVIE_COMPONENTS = f"""
WITH RECURSIVE {MATRIX}, {SHARED_RATERS}, reach(item_id, origin) AS (
    SELECT DISTINCT item_id, item_id FROM cells
    UNION
    SELECT item_b, origin FROM reach JOIN shared ON item_a = item_id
    WHERE raters >= 2 AND origin < item_b)
SELECT item_id, min(origin) AS component_id,
    count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reach GROUP BY item_id"""
