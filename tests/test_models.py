"""Tests for trained models: accuracy on held-out ratings, and exact computations against NumPy."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from corate.jobs import learning
from corate.jobs.inputs import TRAINING_END
from corate.models import retrieval
from corate.models.rating_factors import RatingFactors
from tests import brute_force
from tests.building import at, make_df, make_matrix_df, read_rows, write_tables
from tests.comparing import assert_top_k_up_to_ties, assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write four user clusters with disjoint movies, per-user rating bias and edge-case rows."""
    rng = random.Random(1)
    events = [
        (
            2**40 + user,
            movie,
            1.5 + user % 3 / 2 + movie % 5 / 2,
            at(days=rng.randrange(366)),
        )
        for user in range(400)
        for movie in rng.choices(range(user % 4, 60, 4), k=10)
    ]
    events += [(None, 1, 4.0, at()), (1, None, 4.0, at()), (1, 1, math.nan, at())]
    events += [(2, 1, 70.0, at()), (3, 1, 4.0, None), (4, 99, 5.0, at(days=360))]
    ratings = [(event_id, *event, at()) for event_id, event in enumerate(events)]
    return write_tables(
        tmp_path_factory.mktemp("planted"),
        ratings=ratings + ratings[:40],
        movies=[(1, None, None, ["war", None], None), (2, None, None, None, None)],
        viewers=[(2**40, 999, " f", None, None)],
    )


@pytest.fixture(params=["planted_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def split(data_dir):
    """Return training histories, training raters per movie and each held-out cell's max rating."""
    rows = [
        row
        for row in brute_force.read_valid_ratings(data_dir, "rated_at")
        if 1 <= row[2] <= 5
    ]
    train_rows = [row for row in rows if row[3] < TRAINING_END]
    train = brute_force.histories(train_rows)
    held_out = {
        (user, movie): rating
        for user, history in brute_force.histories(rows).items()
        for movie, rating in history.items()
        if movie not in train.get(user, {})
    }
    return train, brute_force.audiences(train_rows), held_out


def test_factor_model_beats_global_mean_baseline(spark, data_dir):
    train, raters, held_out = split(data_dir)
    rows = collect_rows(learning.factor_model_predictions(spark, data_dir))
    expected = {
        cell: rating
        for cell, rating in held_out.items()
        if cell[0] in train and cell[1] in raters
    }
    assert sorted((row[:2], row[2]) for row in rows) == sorted(expected.items())
    global_mean = fmean(
        rating for history in train.values() for rating in history.values()
    )
    actual, predicted = np.array([row[2:] for row in rows]).T
    assert 1 <= predicted.min() and predicted.max() <= 5
    assert np.linalg.norm(predicted - actual) < 0.9 * np.linalg.norm(
        global_mean - actual
    )


def test_factor_model_captures_user_item_interactions(spark):
    cells = [
        (u, m, 4.5 if u % 2 == m % 2 else 1.5) for u in range(60) for m in range(40)
    ]
    held_out = cells[::7]
    model = RatingFactors.fit(make_matrix_df(spark, sorted(set(cells) - set(held_out))))
    rows = collect_rows(
        model.predict(make_matrix_df(spark, held_out)).select("rating", "predicted")
    )
    assert max(abs(rating - predicted) for rating, predicted in rows) < 0.5


def test_held_out_ratings_do_not_leak_into_factor_model(spark, tmp_path_factory):
    train_rows = [
        (0, *row, at(), at())
        for row in brute_force.generate_skewed_ratings(2, 10, 10, 60)
    ]
    train_rows += [(0, 50, 1, 3.0, at(), at())]

    def predict_held_out(rating):
        held_out_row = (0, 50, 0, rating, TRAINING_END, TRAINING_END)
        data_dir = write_tables(
            tmp_path_factory.mktemp("tables"), ratings=[*train_rows, held_out_row]
        )
        return learning.factor_model_predictions(spark, data_dir).first().predicted

    assert predict_held_out(1.0) == pytest.approx(predict_held_out(5.0))


def test_implicit_recommendations_are_exact_and_comparable_to_popularity_baseline(
    spark, data_dir, tmp_path
):
    train, raters, held_out = split(data_dir)
    recommendations = learning.implicit_factor_recommendations(
        spark, data_dir, f"{tmp_path}/vectors"
    )
    user_vectors, movie_vectors = (
        dict(collect_rows(spark.read.parquet(f"{tmp_path}/vectors/{entity}")))
        for entity in ("users", "movies")
    )
    assert_top_k_up_to_ties(
        recommendations, products(user_vectors, movie_vectors, train)
    )

    by_popularity = sorted(raters, key=lambda movie: -len(raters[movie]))
    rows = collect_rows(recommendations)
    hits = {user for user, _, movie, _ in rows if (user, movie) in held_out}
    baseline = [
        (u, m)
        for u in train
        for m in [m for m in by_popularity if m not in train[u]][:5]
    ]
    assert len(hits) >= 0.7 * len(
        {user for user, movie in baseline if (user, movie) in held_out}
    )


def products(user_vectors, movie_vectors, seen):
    movie_matrix = np.array(list(movie_vectors.values()))
    return {
        user: {
            m: p
            for m, p in zip(movie_vectors, movie_matrix @ user_vector)
            if m not in seen.get(user, ())
        }
        for user, user_vector in user_vectors.items()
    }


def test_retrieval_is_exact_over_many_bands(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "BAND_MOVIES", 4)
    monkeypatch.setattr(retrieval, "BLOCK_USERS", 10)
    rng = np.random.default_rng(0)
    user_vectors, movie_vectors = (
        {key: (rng.normal(size=3) * (key % 7) ** 2).tolist() for key in range(count)}
        for count in (30, 41)
    )
    seen = {1: range(41), 2: range(38), 3: range(0, 41, 2)}
    cells = [(user, movie) for user, history in seen.items() for movie in history]
    recommendations = retrieval.top_k_by_dot_product(
        make_df(spark, user_vectors.items(), "user_id bigint, vector array<double>"),
        make_df(spark, movie_vectors.items(), "item_id bigint, vector array<double>"),
        make_df(spark, cells, "user_id bigint, item_id bigint"),
        length=3,
    )
    assert_top_k_up_to_ties(
        recommendations, products(user_vectors, movie_vectors, seen)
    )


def test_embeddings_separate_corated_from_unrelated_pairs(spark, data_dir):
    ratings = brute_force.read_valid_ratings(data_dir)
    rows = collect_rows(learning.movie_embeddings(spark, data_dir))
    shared_counts = brute_force.count_shared_raters(ratings)
    rater_counts = {
        movie: len(users) for movie, users in brute_force.audiences(ratings).items()
    }
    assert {row[0]: row[1] for row in rows} == {
        m: count for m, count in rater_counts.items() if count >= 5
    }
    assert all(
        len(row[2]) == 16 and math.hypot(*row[2]) == pytest.approx(1) for row in rows
    )
    pairs = [
        (shared_counts[a[0], b[0]], math.sumprod(a[2], b[2]))
        for a, b in combinations(rows, 2)
    ]
    positives = [dot for n, dot in pairs if n >= 3]
    negatives = [dot for n, dot in pairs if n == 0]
    assert brute_force.compute_roc_auc(positives, negatives) >= 0.85


@pytest.fixture
def free_text_dir(tmp_path_factory):
    """Write four user clusters with one shared genre each, plus 12,000 genres that occur once."""
    tags = [[f"tag {3 * movie + n}" for n in range(3)] for movie in range(4000)]
    movies = [
        (movie, "", 2000, [f"kind {movie % 4}", *tags[movie]], True)
        for movie in range(4000)
    ]
    ratings = [(movie, movie % 200, movie, 4.0, None, at()) for movie in range(4000)]
    return write_tables(
        tmp_path_factory.mktemp("tables"), movies=movies, ratings=ratings
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir", "free_text_dir"])
def test_users_are_assigned_to_nearest_centroid(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    rows = collect_rows(
        learning.user_taste_clusters(spark, data_dir, f"{tmp_path}/centres")
    )
    coordinates = {
        row[:2]: row[2]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/centres"))
    }
    genre_names = sorted({genre for _, genre in coordinates})
    cluster_ids = {cluster_id for cluster_id, _ in coordinates}
    centroids = np.array(
        [
            [coordinates.get((cluster_id, name), 0.0) for name in genre_names]
            for cluster_id in range(8)
        ]
    )
    centroids[sorted(set(range(8)) - cluster_ids)] = np.inf
    genres = dict(read_rows(data_dir, "movies", "item_id", "genres"))
    genre_counts = defaultdict(Counter)
    for user, history in brute_force.histories(
        brute_force.read_valid_ratings(data_dir)
    ).items():
        for genre in (
            name for movie in history for name in set(genres.get(movie) or []) - {None}
        ):
            genre_counts[user][genre] += 1
    assert {row[0]: row[1] for row in rows} == {
        user: counts.total() for user, counts in genre_counts.items()
    }

    profiles = np.array(
        [
            [genre_counts[user][name] / total for name in genre_names]
            for user, total, *_ in rows
        ]
    )
    for profile, (_, _, cluster, distance) in zip(profiles, rows):
        distances = np.linalg.norm(centroids - profile, axis=1)
        assert [distances[cluster], distances.min()] == pytest.approx(
            [distance, distance]
        )
    assert (
        sum(row[3] ** 2 for row in rows)
        <= 0.75 * ((profiles - profiles.mean(0)) ** 2).sum()
    )


def test_like_model_meets_auc_threshold_and_is_calibrated(spark, data_dir):
    rows = collect_rows(learning.like_probability_model(spark, data_dir))
    held_out = split(data_dir)[2]
    assert sorted(row[:3] for row in rows) == sorted(
        (*cell, r >= 4) for cell, r in held_out.items()
    )
    positives, negatives = (
        [row[3] for row in rows if row[2] == label] for label in (True, False)
    )
    assert brute_force.compute_roc_auc(positives, negatives) >= 0.72
    assert fmean(positives + negatives) == pytest.approx(
        len(positives) / len(rows), abs=0.05
    )


def test_blend_is_null_without_a_unique_fit(spark, tmp_path):
    train_rows = [
        (0, user, movie, 10 / 3, at(), at())
        for user in range(5)
        for movie in range(user + 1)
    ]
    held_out_rows = [
        (0, user, 4, 1.0 + user, TRAINING_END, TRAINING_END) for user in range(4)
    ]
    data_dir = write_tables(tmp_path, ratings=train_rows + held_out_rows)
    blend = learning.blend_scores_with_movie_means(spark, data_dir)
    assert_rows_equal(blend, [(4, None, None, None, None)])
