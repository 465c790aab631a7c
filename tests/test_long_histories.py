"""Tests that very long rating histories are scored exactly without generating their item pairs."""

from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from corate.operators import grid_shape
from corate.operators.grid import Grid
from corate.plans import variants
from corate.plans.recommender import recommend
from corate.plans.upkeep import RECOMMENDATIONS
from corate.streaming.recommending import maintain_lists
from tests import brute_force
from tests.building import make_df, make_matrix_df
from tests.comparing import assert_top_k_up_to_ties, assert_rows_equal

RATINGS = [
    *brute_force.generate_skewed_ratings(5, users=12, movies=330, events=90),
    *((100, movie, 1 + movie % 9 / 2) for movie in [*range(260), 7, 7, 200]),
    *((101, movie, 5 - movie % 7 / 2) for movie in range(50, 310)),
]


@pytest.fixture
def grids(monkeypatch):
    """Record each grid's weight count and whether heavy users were excluded from it."""
    calls, original_lay_out = [], Grid.lay_out

    def spy_lay_out(weights, matrix):
        grid = original_lay_out(weights, matrix)
        calls.append((weights.count(), grid.heavy is not None))
        return grid

    monkeypatch.setattr(Grid, "lay_out", spy_lay_out)
    return calls


def assert_weight_count_bounded(grids: list[tuple]) -> None:
    assert max(weight_count for weight_count, _ in grids) < 5 * len(RATINGS)


@pytest.mark.parametrize("off_grid", [False, True])
def test_slope_one_recommendations_match_brute_force(
    spark, grids, monkeypatch, off_grid
):
    if off_grid:
        monkeypatch.setattr(grid_shape, "CELL_TERMS", 2500)
    histories = brute_force.histories(RATINGS)
    diff_sums = Counter()
    scores = {}
    for history in histories.values():
        diff_sums.update(
            {(a, b): history[a] - history[b] for a, b in permutations(history, 2)}
        )
    shared_counts = brute_force.count_shared_raters(RATINGS)
    movies = set(brute_force.audiences(RATINGS))
    for user, history in histories.items():
        scores[user] = {
            a: round(
                sum(diff_sums[a, b] + shared_counts[a, b] * history[b] for b in history)
                / divisor,
                3,
            )
            for a in movies - set(history)
            if (divisor := sum(shared_counts[a, b] for b in history))
        }
    assert_rows_equal(
        variants.recommend_by_slope_one(make_matrix_df(spark, RATINGS)),
        brute_force.lists(scores),
    )
    assert_weight_count_bounded(grids)
    assert grids[0][1] == off_grid


def test_cosine_recommendations_match_brute_force(spark, grids):
    rater_counts = {
        movie: len(raters) for movie, raters in brute_force.audiences(RATINGS).items()
    }
    shared_counts = brute_force.count_shared_raters(RATINGS)
    cosines = {
        (a, b): count / (rater_counts[a] * rater_counts[b]) ** 0.5
        for (a, b), count in shared_counts.items()
    }
    recommendations = variants.cosine_lists(make_matrix_df(spark, RATINGS))
    assert_top_k_up_to_ties(
        recommendations, brute_force.scores(RATINGS, cosines, digits=15)
    )
    assert_weight_count_bounded(grids)


@pytest.mark.parametrize(("kind", "as_id"), [("int", int), ("string", str)])
def test_cooccurrence_recommendations_match_brute_force(spark, grids, kind, as_id):
    events = make_df(spark, RATINGS, "user_id bigint, item_id bigint, rating double")
    scores = brute_force.scores(
        [(user, as_id(movie), rating) for user, movie, rating in RATINGS]
    )
    recommendations = recommend(
        events.withColumn("item_id", F.col("item_id").cast(kind))
    )
    assert_rows_equal(recommendations, brute_force.lists(scores))
    assert_weight_count_bounded(grids)
