"""DuckDB reference queries for the jobs in :mod:`corate.jobs.learning`."""

from corate.jobs.shared_sql import HOLDOUT, used

# Regress the score on the movie mean first. The slope of the actual rating on the residual is the
# score's weight (Frisch-Waugh-Lovell theorem).
BLEND_SCORES_WITH_MOVIE_MEANS = f"""
WITH {used("rated_at IS NOT NULL AND rating BETWEEN 1 AND 5")}, {HOLDOUT},
    means AS (SELECT item_id, avg(rating) AS m FROM train GROUP BY ALL),
    points AS (
        SELECT actual, score, m, score - regr_slope(score, m) OVER () * m AS novelty
        FROM test JOIN exact USING (user_id, item_id) JOIN means USING (item_id)),
    weighed AS (
        SELECT *, if(var_pop(novelty) OVER () BETWEEN 1e-20 AND 1e20,
            regr_slope(actual, novelty) OVER (), NULL) AS w
        FROM (SELECT * REPLACE (if(isfinite(novelty), novelty, NULL) AS novelty) FROM points)),
    rest AS (SELECT *, actual - w * score AS y FROM weighed)
SELECT count(*) AS cells, regr_intercept(y, m) AS intercept, max(w) AS score_weight,
    regr_slope(y, m) AS mean_weight, sqrt(abs(var_pop(y) * (1 - regr_r2(y, m)))) AS rmse
FROM rest"""
