"""Test approximate jobs against exact results, and campaign detection against injected campaigns."""

import random
import shutil
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corate.analytics import campaigns, patterns
from corate.jobs import lists, matrices, reports
from corate.jobs.inputs import load_recommender
from corate.operators import block_shortlist, grid_shape
from corate.plans import shortlist
from corate.sources.tables import read_table
from tests import brute_force
from tests.building import at, make_matrix_df, read_rows, write_tables
from tests.comparing import assert_rows_equal, collect_rows


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_top_k_has_exact_scores_and_near_optimal_ranking(spark, data_dir):
    exact_scores = brute_force.scores(brute_force.read_valid_ratings(data_dir))
    rows = collect_rows(lists.approx_top_k(spark, data_dir))
    assert all(
        2.5 < score == exact_scores[user][movie] for user, _, movie, score in rows
    )
    actual = {row[:2]: row[3] for row in rows}
    expected = brute_force.lists(exact_scores)
    assert len(rows) == len(expected)
    assert sum(actual[row[:2]] >= row[3] - 0.1 for row in expected) >= 0.9 * len(
        expected
    )


def test_approx_top_k_stays_accurate_with_sliced_columns(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(grid_shape, "MAX_ARRAY", 80)
    shutil.copyfile(f"{medium_dir}/club_ratings.parquet", tmp_path / "ratings.parquet")
    exact_scores = brute_force.scores(brute_force.read_valid_ratings(str(tmp_path)))
    rows = collect_rows(lists.approx_top_k(spark, str(tmp_path)))
    assert all(
        2.5 < score == exact_scores[user][movie] for user, _, movie, score in rows
    )
    actual = {row[:2]: row[3] for row in rows}
    expected = brute_force.lists(exact_scores)
    assert len(rows) == len(expected)
    assert sum(actual[row[:2]] >= row[3] - 0.1 for row in expected) >= 0.9 * len(
        expected
    )


def test_candidates_are_generated_from_every_column_slice(spark, tmp_path, monkeypatch):
    # User 0 rates movie 0 high and movie 1 low. Only the highest ids co-occur with movie 0 alone.
    monkeypatch.setattr(grid_shape, "MAX_ARRAY", 50)
    ratings = [(0, 0, 5.0), (0, 1, 2.0)]
    ratings += [(user, movie, 3.0) for user in range(2, 200) for movie in (0, 1, user)]
    ratings += [(user, movie, 3.0) for user in range(200, 205) for movie in (0, user)]
    data_dir = write_tables(
        tmp_path, ratings=[(n, *row, at(), at()) for n, row in enumerate(ratings)]
    )
    user_top_k = lists.approx_top_k(spark, data_dir).filter("user_id = 0")
    assert_rows_equal(user_top_k, [(0, rank, 199 + rank, 5.0) for rank in range(1, 6)])


def test_shortlisting_reduces_scored_candidates(spark, medium_dir, monkeypatch):
    original_nominate = block_shortlist._nominate
    candidate_counts = []

    def nominate_spy(*args):
        candidate_counts.append(len(original_nominate(*args)[0]))
        return original_nominate(*args)

    monkeypatch.setattr(block_shortlist, "_nominate", nominate_spy)
    model = load_recommender(spark, medium_dir)
    packed = F.collect_list(F.struct(F.col("item_a").alias("item_id"), "cooc")).alias(
        "packed"
    )
    columns = model.cooccurrence.groupBy("item_b").agg(packed)
    sketches = shortlist.build_column_sketches(model.cooccurrence)
    columns = columns.select("item_b", "packed.item_id", "packed.cooc").join(
        sketches, "item_b"
    )
    _, fallback_users = block_shortlist.score_shortlist_candidates(
        model.matrix.withColumnRenamed("item_id", "item_b").toArrow(),
        columns.toArrow(),
        k=5,
        threshold=2.5,
    )
    exact_scores = brute_force.scores(brute_force.read_valid_ratings(medium_dir))
    fallback_count = sum(
        len(exact_scores[user]) for user in set(fallback_users["user_id"].to_pylist())
    )
    assert sum(candidate_counts) + fallback_count < 0.7 * sum(
        map(len, exact_scores.values())
    )


def test_approx_cooccurrence_is_within_tolerance(spark, data_dir):
    exact = brute_force.count_shared_raters(brute_force.read_valid_ratings(data_dir))
    estimates = {
        (a, b): n
        for a, b, n in collect_rows(matrices.approx_cooccurrence(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {p: n for p, n in exact.items() if p[0] < p[1] and n >= 20}, 0.25
    )


def test_approx_quantiles_are_observed_scores_within_rank_tolerance(spark, data_dir):
    scores_by_movie = defaultdict(list)
    for user_scores in brute_force.scores(
        brute_force.read_valid_ratings(data_dir)
    ).values():
        for movie, score in user_scores.items():
            scores_by_movie[movie].append(score)
    rows = collect_rows(reports.approx_score_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in rows} == {
        movie: len(s) for movie, s in scores_by_movie.items()
    }
    for movie, count, *quantiles in rows:
        scores = sorted(scores_by_movie[movie])
        tolerance = 0.01 * count + 1
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_audience_sizes_are_within_tolerance(spark, data_dir):
    genres = dict(read_rows(data_dir, "movies", "item_id", "genres"))
    raters = defaultdict(set)
    for user, movie, _, received_at in brute_force.read_valid_ratings(
        data_dir, "received_at"
    ):
        for genre in set(genres.get(movie) or []) - {None}:
            raters[genre, "all"].add(user)
            raters[genre, f"{received_at:%Y-%m}"].add(user)
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(reports.approx_audience_sizes(spark, data_dir))
    }
    assert estimates == pytest.approx(
        {key: len(users) for key, users in raters.items()}, rel=0.05
    )


@pytest.mark.parametrize(
    ("job", "sets", "threshold", "min_size"),
    [
        (matrices.approx_similar_movies, brute_force.audiences, 0.5, 5),
        (matrices.approx_similar_users, brute_force.histories, 0.7, 10),
    ],
)
def test_similar_pairs_have_no_false_positives_and_high_recall(
    spark, data_dir, job, sets, threshold, min_size
):
    expected = brute_force.find_similar_pairs(
        sets(brute_force.read_valid_ratings(data_dir)), threshold, min_size
    )
    rows = collect_rows(job(spark, data_dir))
    assert all(expected[a, b] == similarity for a, b, similarity in rows)
    assert len(rows) == len(set(rows)) >= 0.95 * len(expected)


def test_similar_users_include_exact_and_near_duplicates(spark):
    ratings = [
        (user, movie, 3.0) for user in range(12) for movie in range(10 + user % 2)
    ]
    expected = brute_force.find_similar_pairs(brute_force.histories(ratings), 0.7, 10)
    actual = patterns.similar_users(make_matrix_df(spark, ratings))
    assert_rows_equal(
        actual, [(*pair, similarity) for pair, similarity in expected.items()]
    )


def test_strong_pairs_are_sampled_only_with_enough_shared_raters(spark):
    # Movies 3 and 4 are both popular but share too few raters for a reliable sampled estimate.
    user_ranges = [(0, 6000), (0, 5000), (500, 5000), (0, 3000), (2975, 5900), (0, 19)]
    audiences = [range(*bounds) for bounds in user_ranges]
    ratings = [
        (user, movie, 3.0) for movie, users in enumerate(audiences) for user in users
    ]
    exact = {
        (a, b): n
        for (a, b), n in brute_force.count_shared_raters(ratings).items()
        if a < b < 5
    }
    rows = collect_rows(
        patterns.estimate_strong_pairs(make_matrix_df(spark, ratings + ratings[:9]))
    )
    estimates = {(a, b): estimate for a, b, estimate in rows}
    assert len(rows) == len(exact) and estimates == pytest.approx(exact, rel=0.25)
    assert estimates[3, 4] == 25 and estimates[1, 2] != exact[1, 2]


def test_injected_campaigns_are_detected_and_excluded(spark, tmp_path):
    # All accounts and ratings are synthetic.
    organic = [
        (user, (user * 7 + step) % 40, 3.0) for user in range(100) for step in range(5)
    ]
    filler_ratings = [(movie, 3.0) for movie in range(10, 22)]
    attack_profile = [*filler_ratings, (1, 5.0)]
    copied = [
        (user, *rating)
        for user in (500, 501, 502)
        for rating in [*attack_profile, (user, 3.0)]
    ]
    repeated = [(user, 2, 1.0) for user in (600, 601) for _ in range(12)]
    events = [
        (n, *rating, at(), at()) for n, rating in enumerate(organic + copied + repeated)
    ]
    redelivered = [(-1, 700, 3, 5.0, at(), at())] * 20
    daily_repeats = [(-2 - day, 701, 3, 5.0, None, at(days=day)) for day in range(20)]
    data_dir = write_tables(tmp_path, ratings=events + redelivered + daily_repeats)

    detected = campaigns.find_campaigns(read_table(spark, data_dir, "ratings"))
    expected = [("copied", 500, 1, "push", 3, user, 1, 5.0) for user in (500, 501, 502)]
    expected += [("repeated", 600, 2, "sink", 2, user, 12, 1.0) for user in (600, 601)]
    assert_rows_equal(detected.drop("consensus"), expected)

    flagged = {(row[5], row[2]) for row in expected}
    clean_ratings = [
        row
        for row in brute_force.read_valid_ratings(data_dir)
        if row[:2] not in flagged
    ]
    result = lists.recommend_without_campaigns(spark, data_dir)
    assert_rows_equal(result, brute_force.lists(brute_force.scores(clean_ratings)))


def test_copied_profiles_are_detected_despite_near_matches_with_lower_ids(
    spark, tmp_path
):
    # All accounts and ratings are synthetic.
    shared_ratings = [(movie, 3.0) for movie in range(10, 30)] + [(1, 5.0)]
    attackers = {
        user: shared_ratings + [(user + n, 3.0) for n in range(4)]
        for user in (500, 510, 520)
    }
    # These accounts have a Jaccard similarity of 21 / 31 with the attackers, just below the
    # threshold, and sort first in nearly all of the attackers' buckets.
    near_matches = {
        user: shared_ratings + [(10_000 + 6 * user + n, 3.0) for n in range(6)]
        for user in range(100)
    }
    low_raters = {user: [(1, 1.0)] for user in range(1000, 3000)}
    ratings = [
        (user, *rating)
        for user, history in (attackers | near_matches | low_raters).items()
        for rating in history
    ]
    data_dir = write_tables(
        tmp_path, ratings=[(n, *row, at(), at()) for n, row in enumerate(ratings)]
    )
    detected = reports.detect_rating_campaigns(spark, data_dir).drop("consensus")
    assert_rows_equal(
        detected, [("copied", 500, 1, "push", 3, user, 1, 5.0) for user in attackers]
    )


def test_flags_coordinated_accounts_but_not_organic_duplicates(spark, tmp_path):
    # All accounts and ratings are synthetic.
    rng = random.Random(4)
    movie_means = [rng.uniform(2.6, 3.4) for _ in range(60)]

    def sample_ratings(stddev: float) -> dict:
        raw_ratings = {
            movie: rng.gauss(movie_means[movie], stddev)
            for movie in rng.sample(range(60), 14)
        }
        return {
            movie: min(5.0, max(1.0, round(2 * rating) / 2))
            for movie, rating in raw_ratings.items()
        }

    accounts, injected = {user: sample_ratings(0.8) for user in range(300)}, set()
    accounts |= {user + 1000: accounts[user] for user in range(40)}
    for target, size in enumerate([4, 5, 6, 8, 12, 30]):
        attack_profile = sample_ratings(0.3) | {target: 5.0 if target % 2 else 1.0}
        members = range(2000 + 100 * target, 2000 + 100 * target + size)
        accounts |= dict.fromkeys(members, attack_profile)
        injected |= {(user, target) for user in members}
    ratings = [
        (user, *rating)
        for user, history in accounts.items()
        for rating in history.items()
    ]
    data_dir = write_tables(
        tmp_path, ratings=[(n, *row, at(), at()) for n, row in enumerate(ratings)]
    )

    detected = set(
        collect_rows(
            reports.detect_rating_campaigns(spark, data_dir)["user_id", "item_id"]
        )
    )
    assert len(detected & injected) >= 0.95 * len(injected) and len(
        detected & injected
    ) >= 0.95 * len(detected)
