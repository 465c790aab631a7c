"""Tests for the core operators on hand-computed examples, and for recommender invariants."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corate import Recommender, recommend
from corate.operators import scoring
from corate.operators.cooccurrence import build_item_pairs
from corate.operators.ranking import order_recommendations, top_k
from corate.plans.variants import cosine_lists
from tests import brute_force
from tests.building import make_df, make_matrix_df, make_ratings_df
from tests.comparing import assert_top_k_up_to_ties, assert_rows_equal, collect_rows

HISTORIES = {
    1: {"A": 5, "B": 3},
    2: {"A": 4, "B": 2, "C": 5},
    3: {"B": 1, "C": 4, "D": 2},
    4: {"A": 2, "D": 3},
    5: {"E": 5},
    6: {"C": 3},
}
RATINGS = [
    (user, movie, rating)
    for user, history in HISTORIES.items()
    for movie, rating in history.items()
]
EXPECTED_RECOMMENDATIONS = [
    (1, 1, "D", 4.0),
    (1, 2, "C", 3.667),
    (2, 1, "D", 3.667),
    (6, 1, "A", 3.0),
    (6, 2, "B", 3.0),
    (6, 3, "D", 3.0),
]


@pytest.fixture(scope="module")
def model(spark):
    return Recommender.fit(make_ratings_df(spark, RATINGS))


def test_cooccurrence_matrix_is_symmetric_and_includes_diagonal(model):
    counts = {"A": "3211", "B": "2321", "C": "1231", "D": "1112"}
    cells = [
        (a, b, int(count)) for a, row in counts.items() for b, count in zip("ABCD", row)
    ]
    assert_rows_equal(model.cooccurrence, [*cells, ("E", "E", 1)])


def test_fused_scoring_matches_separate_steps(model):
    candidates = scoring.join_candidates(model.cooccurrence, model.matrix)
    contributions = scoring.weigh_candidates(
        scoring.exclude_seen(candidates, model.matrix)
    )
    assert (candidates.count(), contributions.count()) == (45, 17)
    fused = scoring.compute_unseen_contributions(model.cooccurrence, model.matrix)
    assert_rows_equal(fused, collect_rows(contributions))
    scores = scoring.round_scores(scoring.compute_weighted_scores(contributions))
    assert_rows_equal(model.scores(), collect_rows(scores))


@pytest.mark.parametrize("k", [-1, 0, 1, 2, 5])
def test_top_k_is_prefix_of_full_ranking(model, k):
    assert_rows_equal(
        model.lists(k), [row for row in EXPECTED_RECOMMENDATIONS if row[1] <= k]
    )


def test_pruned_cells_are_excluded_from_numerator_and_denominator(spark):
    recommendations = recommend(make_ratings_df(spark, RATINGS), cooc_threshold=1)
    assert_rows_equal(recommendations, [(1, 1, "C", 3.0), (6, 1, "B", 3.0)])


@pytest.mark.parametrize("user", [1, 2])
def test_scoring_user_subset_matches_filtered_result(spark, user):
    users = make_df(spark, [(user,), (user,), (None,), (99,)], "user_id bigint")
    recommendations = recommend(make_ratings_df(spark, RATINGS), users=users)
    assert_rows_equal(
        recommendations, [row for row in EXPECTED_RECOMMENDATIONS if row[0] == user]
    )


def test_duplicates_multiply_counts_but_aggregate_to_one_rating(spark):
    duplicate_rows = [(1, "A", 4), (1, "A", 1), (2, "A", 5), (2, "A", 5)]
    unique_rows = [(1, "B", 2), (2, "C", 1), (3, "B", 3), (3, "C", 3)]
    invalid_rows = [(3, "A", math.nan), (3, "A", None), (None, "A", 5), (3, None, 5)]
    model = Recommender.fit(
        make_ratings_df(spark, duplicate_rows + unique_rows + invalid_rows)
    )
    assert_rows_equal(
        model.lists(), [(1, 1, "C", 3.333), (2, 1, "B", 3.667), (3, 1, "A", 3.0)]
    )
    item_pairs = build_item_pairs(model.matrix).filter("user_id = 1")
    assert_rows_equal(
        item_pairs, [(1, "A", "A", 4), (1, "A", "B", 2), (1, "B", "B", 1)]
    )


def test_score_threshold_is_exclusive_and_applied_after_rounding(spark):
    scores = make_df(spark, [(2.5,), (2.5004,), (2.5006,), (math.nan,)], "score double")
    assert_rows_equal(scoring.filter_scores(scoring.round_scores(scores)), [(2.501,)])


def test_lower_exact_score_can_win_tie_break_after_rounding(spark):
    matrix = make_matrix_df(spark, [(1, 100, 5.0), (1, 101, 1.0)])
    cells = [(movie, 100, 100_000 * movie) for movie in (1, 2, 3)] + [
        (1, 101, 1),
        (2, 101, 1),
    ]
    weights = make_df(spark, cells, "item_a bigint, item_b bigint, cooc bigint")
    assert_rows_equal(Recommender(matrix, weights).lists(1), [(1, 1, 1, 5.0)])


def test_counts_at_int64_max_do_not_overflow(spark):
    matrix = make_matrix_df(spark, [(1, 1, 5.0), (1, 2, 3.0)])
    cells = [(9, 1, 2**63 - 1), (9, 2, 2**63 - 1)]
    weights = make_df(spark, cells, "item_a bigint, item_b bigint, cooc bigint")
    expected = [(1, 9, 4.0, 2.0**64)]
    assert_rows_equal(scoring.score_unseen_items(weights, matrix), expected)
    assert_rows_equal(
        scoring.compute_weighted_scores(
            scoring.compute_unseen_contributions(weights, matrix)
        ),
        expected,
    )


def test_recommendations_sort_by_user_id_as_string_then_worst_first(spark):
    rows = [(2, 9, 4.0), (10, 9, 3.0), (2, 10, 4.0), (1, 9, 5.0)]
    recommendations = top_k(
        make_df(spark, rows, "user_id bigint, item_id bigint, score double")
    )
    worst_first = [
        row[::2] for row in collect_rows(order_recommendations(recommendations))
    ]
    best_first = [
        row[::2]
        for row in collect_rows(order_recommendations(recommendations, best_first=True))
    ]
    assert worst_first == [(1, 9), (10, 9), (2, 10), (2, 9)]
    assert best_first == [(1, 9), (10, 9), (2, 9), (2, 10)]


@given(
    st.lists(
        st.tuples(st.integers(0, 8), st.sampled_from("1a2öｍ𝐦:Z"), st.integers(-2, 12)),
        min_size=20,
    ),
    st.integers(1, 4),
    st.integers(0, 3),
)
def test_recommendations_match_brute_force_for_arbitrary_ratings(
    spark, events, k, threshold
):
    ratings = [(user, movie, half_stars / 2) for user, movie, half_stars in events]
    weights = {
        cell: n
        for cell, n in brute_force.cooccurrence(ratings).items()
        if n > threshold
    }
    recommendations = recommend(
        make_ratings_df(spark, ratings).repartition(k), k, threshold
    )
    assert_rows_equal(
        recommendations, brute_force.lists(brute_force.scores(ratings, weights), k)
    )


def test_cosine_recommendations_match_brute_force(spark, odd_dir):
    ratings = brute_force.read_valid_ratings(odd_dir)
    raters = brute_force.audiences(ratings)
    weights = {
        (a, b): shared_count / math.sqrt(len(raters[a]) * len(raters[b]))
        for (a, b), shared_count in brute_force.count_shared_raters(ratings).items()
    }
    expected = brute_force.scores(ratings, weights, digits=15)
    assert_top_k_up_to_ties(cosine_lists(make_matrix_df(spark, ratings)), expected)
