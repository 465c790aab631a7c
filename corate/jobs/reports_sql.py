"""DuckDB SQL equivalents of the jobs in :mod:`corate.jobs.reports`."""

from corate.jobs.shared_sql import (
    RATER_COUNTS,
    HOLDOUT,
    MATRIX,
    RECOMMENDER,
    SCORES,
    TIMESTAMPED_RATINGS,
    top_k_per_group,
    cooc,
)

RATING_DATA_PROFILE = """
WITH marked AS (
    SELECT *, strftime(received_at AT TIME ZONE 'UTC', '%Y-%m') AS arrival_month,
        coalesce(user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating), false) AS ok
    FROM ratings)
SELECT coalesce(arrival_month, 'all') AS period, count(*) AS row_count,
    count(DISTINCT rating_id) AS events, count(*) FILTER (NOT ok) AS invalid,
    count(*) FILTER (ok AND rating NOT BETWEEN 1 AND 5) AS out_of_range,
    count(DISTINCT user_id) FILTER (ok) AS users, count(DISTINCT item_id) FILTER (ok) AS movies,
    count(DISTINCT (user_id, item_id)) FILTER (ok) AS cells,
    cells / nullif(users * movies, 0) AS density
FROM marked GROUP BY ROLLUP (arrival_month)"""

MOVIE_RATING_SUMMARY = f"""
WITH {MATRIX}
SELECT item_id, bool_or(movies.item_id IS NOT NULL) AS in_catalogue, count(rating) AS raters,
    avg(rating) AS mean_rating, median(rating) AS median_rating,
    (coalesce(sum(rating), 0) + 10 * (SELECT avg(rating) FROM cells)) / (raters + 10) AS damped_mean
FROM cells FULL JOIN movies USING (item_id) GROUP BY 1"""

USER_HISTORY_SUMMARY = f"""
WITH {RECOMMENDER}, reach AS (SELECT user_id, count(*) AS n FROM exact GROUP BY ALL)
SELECT user_id, count(*) AS entries, count(DISTINCT item_id) AS movies, avg(rating) AS mean_rating,
    pow(count(*), 2) / sum(pow(count(*), 2)) OVER () AS matrix_share,
    coalesce(max(n), 0) AS candidates
FROM used LEFT JOIN reach USING (user_id) GROUP BY user_id"""

FAVOURITES_BY_DEMOGRAPHIC = f"""
WITH {MATRIX},
    members(user_id, facet, name) AS (
        SELECT user_id, 'age', if(age BETWEEN 1 AND 119, (age // 10 * 10)::TEXT, '') FROM viewers
        UNION ALL SELECT user_id, 'gender', lower(trim(gender, ' ')) FROM viewers
        UNION ALL SELECT user_id, 'occupation', lower(trim(occupation, ' ')) FROM viewers),
    tallies AS (
        SELECT facet, coalesce(nullif(name, ''), 'unknown') AS segment, item_id, count(*) AS fans
        FROM members JOIN cells USING (user_id) WHERE rating >= 4 GROUP BY ALL)
SELECT facet, segment, rank, item_id, fans
FROM {top_k_per_group("tallies", "facet, segment", "fans DESC, item_id")}"""

COOCCURRENCE_THRESHOLD_SWEEP = f"""
WITH {MATRIX}, {RATER_COUNTS}, {cooc()}
SELECT threshold, count(cooc) AS cells, coalesce(sum(cooc), 0)::BIGINT AS total_cooc,
    count(DISTINCT item_a) FILTER (item_a <> item_b) AS linked_movies,
    coalesce(sum(raters), 0)::BIGINT AS products
FROM (SELECT unnest([0, 1, 2, 5, 10, 20, 50])::BIGINT AS threshold)
LEFT JOIN (cooc JOIN audiences ON item_id = item_b) ON cooc > threshold GROUP BY ALL"""

SCORE_THRESHOLD_SWEEP = f"""
WITH {RECOMMENDER}, kept AS (
    SELECT *, count(score) OVER (PARTITION BY threshold, user_id) AS list_length
    FROM (SELECT unnest([2, 2.5, 3, 3.5, 4, 4.5])::DOUBLE AS threshold)
    LEFT JOIN scores ON score > threshold)
SELECT threshold, count(score) AS predictions, count(DISTINCT user_id) AS users,
    count(DISTINCT item_id) AS movies,
    count(DISTINCT user_id) FILTER (list_length >= 5) AS full_lists,
    (SELECT count(DISTINCT user_id) FROM cells) - users AS unserved
FROM kept GROUP BY threshold"""

CATALOGUE_EXPOSURE = f"""
WITH {RECOMMENDER}, {RATER_COUNTS}, counts AS (
    SELECT item_id, coalesce(max(raters), 0) AS raters, count(rank) AS lists,
        count(*) FILTER (rank = 1) AS first_places
    FROM audiences FULL JOIN movies USING (item_id) LEFT JOIN lists USING (item_id) GROUP BY 1)
SELECT *, lists / nullif(sum(lists) OVER (), 0) / (nullif(raters, 0) / sum(raters) OVER ())
    AS exposure
FROM counts"""

HOLDOUT_RATING_ERROR = f"""
WITH {TIMESTAMPED_RATINGS}, {HOLDOUT}, lengths AS (SELECT user_id, count(*) AS n FROM cells GROUP BY ALL)
SELECT CASE WHEN n IS NULL THEN '0' WHEN n < 5 THEN '1-4' WHEN n < 20 THEN '5-19' ELSE '20+' END
        AS band,
    count(*) AS test_cells, count(score) AS scored, avg(abs(score - actual)) AS mae,
    sqrt(avg(pow(score - actual, 2))) AS rmse
FROM test LEFT JOIN exact USING (user_id, item_id) LEFT JOIN lengths USING (user_id) GROUP BY 1"""

HOLDOUT_RANKING_QUALITY = f"""
WITH {TIMESTAMPED_RATINGS}, {HOLDOUT}, sizes AS (SELECT user_id, count(*) AS n FROM lists GROUP BY ALL),
    found AS (
        SELECT user_id, count(*) AS relevant, count(rank) AS hits,
            coalesce(sum(1 / log2(rank + 1)), 0) AS gain
        FROM test LEFT JOIN lists USING (user_id, item_id) WHERE actual >= 4 GROUP BY ALL)
SELECT user_id, relevant, coalesce(n, 0) AS listed, hits,
    gain / list_sum([1 / log2(r + 2) FOR r IN range(least(5, relevant))]) AS ndcg
FROM found LEFT JOIN sizes USING (user_id)"""


def _fold_validation_sql(fold: int, threshold: int) -> str:
    return f"""(
    WITH cells AS (SELECT * FROM folded WHERE fold <> {fold}), {cooc(threshold)}, {SCORES}
    SELECT {fold}::BIGINT AS fold, {threshold}::BIGINT AS threshold, count(*) AS test_cells,
        count(score) AS scored, sqrt(avg(pow(score - rating, 2))) AS rmse
    FROM folded LEFT JOIN exact USING (user_id, item_id) WHERE folded.fold = {fold})"""


CROSS_VALIDATE_THRESHOLD = f"""
WITH folded AS (WITH {MATRIX} SELECT *, (user_id % 5 + item_id % 5 + 10) % 5 AS fold FROM cells)
{" UNION ALL ".join(_fold_validation_sql(fold, threshold) for fold in range(5) for threshold in (0, 2, 5))}"""
