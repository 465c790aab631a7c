"""Test graph algorithms against plain Python reference implementations."""

from collections import Counter
from itertools import count

import pytest

from corate.graph import components, propagation, structure, walks
from corate.models.biases import Biases
from corate.scale import iteration, sizing
from tests import brute_force
from tests.building import make_df, make_matrix_df
from tests.comparing import assert_top_k_up_to_ties, assert_rows_equal

RATINGS = [
    *brute_force.generate_skewed_ratings(11, users=25, movies=20, events=90),
    *(
        (100 + step, movie, 3.0)
        for step in range(8)
        for movie in (100 + step, 101 + step)
    ),
    (200, 200, 5.0),
    (201, -5, 1.0),
]
MOVIES = sorted({movie for _, movie, _ in RATINGS})
SHARED_RATER_COUNTS = brute_force.count_shared_raters(RATINGS)


@pytest.fixture(scope="module")
def matrix(spark):
    return make_matrix_df(spark, [*RATINGS, (None, 1, 4.0), (1, 999, float("nan"))])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request, monkeypatch, settings):
    if request.param == "shuffled":
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(iteration, "MAX_LINKS_PER_PIECE", 4)


def test_pagerank(matrix, either_way):
    edges = {
        (a, b): n for (a, b), n in brute_force.cooccurrence(RATINGS).items() if a != b
    }
    ranks = dict.fromkeys(MOVIES, 1 / len(MOVIES))
    for _ in range(20):
        contributions = Counter()
        for a in MOVIES:
            out_edges = {
                b: edges[a, b] for b in MOVIES if (a, b) in edges
            } or dict.fromkeys(MOVIES, 1)
            for b, weight in out_edges.items():
                contributions[b] += ranks[a] * weight / sum(out_edges.values())
        ranks = {
            movie: 0.15 / len(MOVIES) + 0.85 * contributions[movie] for movie in MOVIES
        }
    assert_rows_equal(propagation.pagerank(matrix), ranks.items())


def test_communities(matrix, either_way):
    labels = {movie: movie for movie in MOVIES}

    def select_label(movie):
        votes = Counter(
            {
                labels[movie]: max(
                    1, *(SHARED_RATER_COUNTS[movie, other] for other in MOVIES)
                )
            }
        )
        for other in MOVIES:
            votes[labels[other]] += SHARED_RATER_COUNTS[movie, other]
        return min(votes, key=lambda label: (-votes[label], label))

    for _ in range(10):
        labels = {movie: select_label(movie) for movie in MOVIES}
    sizes = Counter(labels.values())
    expected = [(movie, label, sizes[label]) for movie, label in labels.items()]
    assert_rows_equal(propagation.communities(matrix), expected)


def test_biases(matrix, either_way):
    ratings_by_kind = {
        "movie": brute_force.audiences(RATINGS),
        "user": brute_force.histories(RATINGS),
    }
    all_ratings = [
        rating
        for history in ratings_by_kind["user"].values()
        for rating in history.values()
    ]
    mean = sum(all_ratings) / len(all_ratings)
    biases = {"movie": Counter(), "user": Counter()}
    for kind, other_kind in [("movie", "user"), ("user", "movie")] * 10:
        for key, ratings in ratings_by_kind[kind].items():
            residual_sum = sum(
                rating - mean - biases[other_kind][other_key]
                for other_key, rating in ratings.items()
            )
            biases[kind][key] = residual_sum / (len(ratings) + 2)
    expected = [
        (kind, key, len(ratings), biases[kind][key])
        for kind in ratings_by_kind
        for key, ratings in ratings_by_kind[kind].items()
    ]
    assert_rows_equal(Biases.fit(matrix).table(), expected)


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_on_long_chain(spark, monkeypatch, links_per_task):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    chain = [(step * 37 % 101, (step + 1) * 37 % 101) for step in range(100)]
    edges = make_df(spark, [*chain, (300, 301)], "item_a bigint, item_b bigint")
    movies = make_df(
        spark, [(movie,) for movie in [*range(101), 300, 301, -7]], "item_id bigint"
    )
    expected = [(movie, 0, 101) for movie in range(101)]
    expected += [(300, 300, 2), (301, 300, 2), (-7, -7, 1)]
    assert_rows_equal(components.connected_components(edges, movies), expected)


def test_dense_core_handles_cascading_removals(spark, either_way):
    core = [(user, movie, 4.0) for user in (-1, -2) for movie in (0, -1)]
    chain = [(step, movie, 2.0) for step in range(4) for movie in (step, step + 1)]
    assert_rows_equal(
        structure.dense_core(make_matrix_df(spark, core + chain + chain), 2, 2), core
    )


def test_dense_core_prunes_long_chain_in_few_iterations(spark, monkeypatch):
    core = [(user, movie, 4.0) for user in (-1, -2) for movie in (0, -1)]
    chain = [(step, movie, 2.0) for step in range(500) for movie in (step, step + 1)]
    cycle = [
        (1000 + step, 1000 + (step + offset) % 50, 3.0)
        for step in range(50)
        for offset in (0, 1)
    ]
    step_counter = count(1)
    monkeypatch.setattr(structure, "count", lambda _start: step_counter)
    assert_rows_equal(
        structure.dense_core(make_matrix_df(spark, core + chain + cycle), 2, 2),
        core + cycle,
    )
    assert next(step_counter) <= structure.STEPS_PER_LEAP + 2


@pytest.mark.parametrize("minimum", [3, 9])
def test_dense_core(matrix, minimum):
    histories = brute_force.histories(RATINGS)
    rows = [
        (user, *entry)
        for user, history in histories.items()
        for entry in history.items()
    ]
    for _ in RATINGS:
        user_degrees, movie_degrees = Counter(row[0] for row in rows), Counter(
            row[1] for row in rows
        )
        rows = [
            row
            for row in rows
            if min(user_degrees[row[0]], movie_degrees[row[1]]) >= minimum
        ]
    assert_rows_equal(structure.dense_core(matrix, minimum, minimum), rows)


def test_random_walk(matrix):
    def get_top_neighbours(movie):
        neighbours = [other for other in MOVIES if SHARED_RATER_COUNTS[movie, other]]
        return sorted(
            neighbours, key=lambda other: (-SHARED_RATER_COUNTS[movie, other], other)
        )[:10]

    expected_scores = {}
    for user, history in brute_force.histories(RATINGS).items():
        probs = dict.fromkeys(history, 1 / len(history))
        for _ in range(4):
            next_probs = Counter(dict.fromkeys(history, 0.3 / len(history)))
            for a, prob in probs.items():
                for b in get_top_neighbours(a):
                    transition_prob = SHARED_RATER_COUNTS[a, b] / sum(
                        SHARED_RATER_COUNTS[a, other] for other in get_top_neighbours(a)
                    )
                    next_probs[b] += 0.7 * prob * transition_prob
            probs = next_probs
        expected_scores[user] = {
            movie: prob for movie, prob in probs.items() if movie not in history
        }
    assert_top_k_up_to_ties(walks.random_walk_lists(matrix), expected_scores)
