"""Test list, matrix and report jobs against plain Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import combinations, pairwise
from statistics import fmean, median

import pytest

from corate.cli import all_jobs
from corate.jobs.inputs import TRAINING_END
from tests import brute_force
from tests.building import at, write_tables
from tests.comparing import assert_rows_equal


def generate_events() -> list[tuple]:
    """Generate rating events for three user clusters with eight movies each.

    The events also include random noise, one very active user and repeated ratings.
    """
    rng = random.Random(7)
    pairs = [
        (user, 8 * (user % 3) + rng.randrange(8))
        for user in range(60)
        for _ in range(7)
    ]
    pairs += [(rng.randrange(66), rng.randrange(30)) for _ in range(50)]
    pairs += [(0, movie) for movie in range(30)]
    return [
        (*pair, rng.randint(2, 10) / 2, at(days=rng.randrange(365))) for pair in pairs
    ]


EVENTS = generate_events()
GENRES = [["a"], ["a", "b", "a"], ["b", None, "c"], [], None]
MOVIES = [(n, f"Film {n}", 2000, GENRES[n % 5], n % 4 > 0) for n in range(2, 36)]
REQUEST_PARAMS = [(1, None), (1, 9), (2, 0), (None, 3), (99, 2)]
REQUESTS = [
    (request_id, *params, at()) for request_id, params in enumerate(REQUEST_PARAMS)
]
VIEWERS = [(user, 30, "F", "cook", "00000") for user in (0, 1, 63, 99)]
STORED_CELLS = [
    (a, b, 1 + a * b % 3) for a in range(6) for b in range(6) if (a + 2 * b) % 5
]
STORED_CELLS += [(1, 1, 2), (3, 4, 9)]

RATED = brute_force.histories(EVENTS)
RATERS = brute_force.audiences(EVENTS)
COOC = brute_force.cooccurrence(EVENTS)
SHARED = brute_force.count_shared_raters(EVENTS)
SCORES = brute_force.scores(EVENTS)
TITLES = {movie[0]: movie[1] for movie in MOVIES}
TRAINING = [event for event in EVENTS if event[3] < TRAINING_END]
DEFINITIONS = {}


def definition(rows):
    """Register a function that produces the expected rows for the job of the same name."""
    DEFINITIONS[rows.__name__] = rows
    return rows


def rank_top_k(values: dict, k: int) -> list[tuple]:
    """Return ``(rank, key)`` for the ``k`` largest values, breaking ties by ascending key."""
    return list(enumerate(sorted(sorted(values), key=values.get, reverse=True)[:k], 1))


def neighbours(movie: int) -> dict:
    return {b: count for (a, b), count in COOC.items() if a == movie != b}


def aggregate_rating_times(agg_func) -> dict:
    """Return ``{user: {movie: timestamp}}``, aggregating each pair's timestamps with ``agg_func``."""
    return {
        user: {
            movie: agg_func(e[3] for e in EVENTS if e[:2] == (user, movie))
            for movie in history
        }
        for user, history in RATED.items()
    }


def iter_corated_pairs():
    for a, b in combinations(sorted(RATERS), 2):
        if shared_raters := RATERS[a].keys() & RATERS[b].keys():
            yield a, b, shared_raters


def errors(
    test_pairs: list[tuple], training: list[tuple], threshold: int = 0
) -> list[float]:
    weights = {
        pair: n
        for pair, n in brute_force.cooccurrence(training).items()
        if n > threshold
    }
    scores = brute_force.scores(training, weights, digits=15)
    return [scores[u][m] - RATED[u][m] for u, m in test_pairs if m in scores.get(u, {})]


def rmse(values: list[float]) -> float | None:
    return math.sqrt(fmean(value**2 for value in values)) if values else None


@definition
def recommend_for_requests():
    for request_id, user, size, _ in REQUESTS:
        top_k = brute_force.lists(
            {user: SCORES.get(user, {})}, 5 if size is None else size
        )
        yield from (
            (request_id, rank, user, movie, score) for _, rank, movie, score in top_k
        )


@definition
def recommend_with_fallback():
    popular = [
        movie
        for _, movie in rank_top_k(
            {movie: len(raters) for movie, raters in RATERS.items()}, 99
        )
    ]
    for user, *_ in VIEWERS:
        scored = {
            row[2]: row[3] for row in brute_force.lists({user: SCORES.get(user, {})})
        }
        candidates = [
            *scored,
            *(m for m in popular if m not in scored and m not in RATED.get(user, {})),
        ]
        for rank, movie in enumerate(candidates[:5], 1):
            yield user, rank, movie, scored.get(movie), (
                "scored" if movie in scored else "popular"
            )


@definition
def recommend_available_movies():
    available = {movie[0] for movie in MOVIES if movie[4]}
    scores = {
        user: {m: user_scores[m] for m in user_scores.keys() & available}
        for user, user_scores in SCORES.items()
    }
    return [(*row, TITLES[row[2]]) for row in brute_force.lists(scores)]


@definition
def explain_recommendations():
    for user, _, a, score in brute_force.lists(SCORES):
        contributions = {
            b: COOC[a, b] * rating for b, rating in RATED[user].items() if COOC[a, b]
        }
        for rank, b in rank_top_k(contributions, 3):
            share = COOC[a, b] / sum(COOC[a, other] for other in contributions)
            yield user, a, rank, score, b, contributions[b], share


@definition
def best_audience_per_movie():
    for a in RATERS:
        candidates = (
            user for user, user_scores in SCORES.items() if user_scores.get(a, 0) > 2.5
        )
        sort_keys = {
            user: (SCORES[user][a], sum(COOC[a, b] for b in RATED[user]))
            for user in candidates
        }
        yield from (
            (a, rank, user, *sort_keys[user])
            for rank, user in rank_top_k(sort_keys, 20)
        )


@definition
def find_cold_start_audiences():
    genres = defaultdict(
        set, {movie[0]: set(movie[3] or []) - {None} for movie in MOVIES}
    )
    for cold_movie in (movie for movie in TITLES if len(RATERS.get(movie, {})) < 5):
        affinity = {
            user: sum(
                (history[movie] - 2.5) * len(genres[movie] & genres[cold_movie])
                for movie in history
            )
            for user, history in RATED.items()
            if cold_movie not in history
        }
        for rank, user in rank_top_k(
            {user: value for user, value in affinity.items() if value > 0}, 20
        ):
            yield cold_movie, rank, user, affinity[user], len(
                RATERS.get(cold_movie, {})
            )


@definition
def also_rated_movies():
    for a in RATERS:
        yield from (
            (a, rank, b, COOC[a, b], TITLES.get(b))
            for rank, b in rank_top_k(neighbours(a), 10)
        )


@definition
def recommend_from_nearest_neighbours():
    weights = {
        (a, b): COOC[a, b] for a in RATERS for _, b in rank_top_k(neighbours(a), 20)
    }
    return brute_force.lists(brute_force.scores(EVENTS, weights))


@definition
def recommend_by_rating_differences():
    scores = defaultdict(dict)
    for user, history in RATED.items():
        for a in SCORES[user]:
            corated = (
                (b, RATED[other])
                for b in history
                for other in RATERS[a].keys() & RATERS[b].keys()
            )
            predictions = [
                history[b] + other_history[a] - other_history[b]
                for b, other_history in corated
            ]
            scores[user][a] = round(sum(predictions) / len(predictions), 3)
    return brute_force.lists(scores)


@definition
def frequent_movie_sets():
    histories = map(sorted, RATED.values())
    support = Counter(
        s
        for history in histories
        for size in (1, 2, 3)
        for s in combinations(history, size)
    )
    for itemset, count in support.items():
        for movie in itemset if len(itemset) > 1 and count >= 5 else ():
            antecedent = tuple(other for other in itemset if other != movie)
            confidence = count / support[antecedent]
            lift = confidence * len(RATED) / len(RATERS[movie])
            yield ",".join(map(str, antecedent)), movie, count, confidence, lift


@definition
def audit_stored_matrix():
    counts = defaultdict(list)
    for a, b, count in STORED_CELLS:
        counts[a, b].append(count)
    for (a, b), pair_counts in counts.items():
        transposed_count = max(counts.get((b, a), [None]))
        violations = (
            len(pair_counts) > 1,
            transposed_count != max(pair_counts),
            not {(a, a), (b, b)} <= counts.keys(),
        )
        if any(violations):
            yield str(a), str(b), max(pair_counts), transposed_count, *violations


@definition
def capped_history_cooccurrence():
    capped_histories = (
        sorted(movie for _, movie in rank_top_k(times, 20))
        for times in aggregate_rating_times(max).values()
    )
    counts = Counter(
        pair for history in capped_histories for pair in combinations(history, 2)
    )
    return [(*pair, count) for pair, count in counts.items()]


@definition
def time_decayed_cooccurrence():
    latest = aggregate_rating_times(max)
    now = max(event[3] for event in EVENTS)
    for a, b, users in iter_corated_pairs():
        ages = (
            (now - latest[user][a]).days + (now - latest[user][b]).days
            for user in users
        )
        yield a, b, len(users), sum(0.5 ** (age / 90) for age in ages)


@definition
def next_movie_transitions():
    sequences = (
        sorted(sorted(times), key=times.get)
        for times in aggregate_rating_times(min).values()
    )
    transitions = Counter(pair for movies in sequences for pair in pairwise(movies))
    for (a, b), count in transitions.items():
        yield a, b, count, count / sum(
            n for (source, _), n in transitions.items() if source == a
        )


@definition
def significant_movie_pairs():
    for a, b, users in iter_corated_pairs():
        n, n_ab, n_a, n_b = len(RATED), len(users), len(RATERS[a]), len(RATERS[b])
        observed = n_ab, n_a - n_ab, n_b - n_ab, n - n_a - n_b + n_ab
        expected = (x * y / n for x in (n_a, n - n_a) for y in (n_b, n - n_b))
        llr = 2 * sum(o * math.log(o / e) for o, e in zip(observed, expected) if o)
        if n_ab >= 2 and n_ab * n > n_a * n_b and llr > 10.83:
            yield a, b, n_ab, n_ab * n / (n_a * n_b), n_ab / (n_a + n_b - n_ab), llr


@definition
def adjusted_cosine_similarity():
    for a, b, users in iter_corated_pairs():
        x, y = (
            [RATED[user][m] - fmean(RATED[user].values()) for user in users]
            for m in (a, b)
        )
        if len(users) >= 3:
            yield a, b, len(users), math.sumprod(x, y) / (
                math.hypot(*x) * math.hypot(*y)
            )


@definition
def rating_data_profile():
    for period in {"all", *(f"{event[3]:%Y-%m}" for event in EVENTS)}:
        pairs = [
            event[:2] for event in EVENTS if period in ("all", f"{event[3]:%Y-%m}")
        ]
        num_users, num_movies, num_pairs = (
            len(set(values)) for values in (*zip(*pairs), pairs)
        )
        density = num_pairs / num_users / num_movies
        yield period, len(pairs), len(
            pairs
        ), 0, 0, num_users, num_movies, num_pairs, density


@definition
def movie_rating_summary():
    global_mean = fmean(
        rating for history in RATED.values() for rating in history.values()
    )
    for movie in RATERS.keys() | TITLES.keys():
        ratings = list(RATERS.get(movie, {}).values())
        mean_and_median = (fmean(ratings), median(ratings)) if ratings else (None, None)
        damped_mean = (sum(ratings) + 10 * global_mean) / (len(ratings) + 10)
        yield movie, movie in TITLES, len(ratings), *mean_and_median, damped_mean


@definition
def user_history_summary():
    for user, history in RATED.items():
        ratings = [event[2] for event in EVENTS if event[0] == user]
        share = len(ratings) ** 2 / COOC.total()
        yield user, len(ratings), len(history), fmean(ratings), share, len(SCORES[user])


@definition
def cooccurrence_threshold_sweep():
    for threshold in (0, 1, 2, 5, 10, 20, 50):
        filtered_cooc = {
            pair: count for pair, count in COOC.items() if count > threshold
        }
        connected_movies = {a for a, b in filtered_cooc if a != b}
        num_products = sum(len(RATERS[b]) for _, b in filtered_cooc)
        yield threshold, len(filtered_cooc), sum(filtered_cooc.values()), len(
            connected_movies
        ), num_products


@definition
def score_threshold_sweep():
    for threshold in (2.0, 2.5, 3.0, 3.5, 4.0, 4.5):
        pairs = [
            (user, m)
            for user, user_scores in SCORES.items()
            for m in user_scores
            if user_scores[m] > threshold
        ]
        user_counts, movies = Counter(user for user, _ in pairs), {
            movie for _, movie in pairs
        }
        num_full_lists = sum(count >= 5 for count in user_counts.values())
        yield threshold, len(pairs), len(user_counts), len(movies), num_full_lists, len(
            RATED
        ) - len(user_counts)


@definition
def holdout_rating_error():
    train_histories = defaultdict(dict, brute_force.histories(TRAINING))
    buckets = defaultdict(list)
    for user, history in RATED.items():
        bucket = ("0", "1-4", "5-19", "20+")[
            sum(len(train_histories[user]) >= bound for bound in (1, 5, 20))
        ]
        for movie in history.keys() - train_histories[user].keys():
            buckets[bucket].append((user, movie))
    for bucket, test_pairs in buckets.items():
        residuals = errors(test_pairs, TRAINING)
        yield bucket, len(test_pairs), len(residuals), (
            fmean(map(abs, residuals)) if residuals else None
        ), rmse(residuals)


@definition
def holdout_ranking_quality():
    train_histories = brute_force.histories(TRAINING)
    top_k = brute_force.lists(brute_force.scores(TRAINING))
    for user, history in RATED.items():
        relevant = {
            movie
            for movie in history
            if history[movie] >= 4 and movie not in train_histories.get(user, {})
        }
        ranks = {movie: rank for row_user, rank, movie, _ in top_k if row_user == user}
        dcg = sum(1 / math.log2(ranks[movie] + 1) for movie in relevant & ranks.keys())
        ideal_dcg = sum(
            1 / math.log2(rank + 2) for rank in range(min(5, len(relevant)))
        )
        if relevant:
            yield user, len(relevant), len(ranks), len(
                relevant & ranks.keys()
            ), dcg / ideal_dcg


@definition
def cross_validate_threshold():
    for fold in range(5):
        test_pairs = list({event[:2] for event in EVENTS if sum(event[:2]) % 5 == fold})
        training = [event for event in EVENTS if sum(event[:2]) % 5 != fold]
        for threshold in (0, 2, 5):
            residuals = errors(test_pairs, training, threshold)
            yield fold, threshold, len(test_pairs), len(residuals), rmse(residuals)


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Run all comparisons in a thread pool, since query planning dominates on tiny tables."""
    data_dir = write_tables(
        tmp_path_factory.mktemp("tables"),
        ratings=[(event_id, *event, event[3]) for event_id, event in enumerate(EVENTS)],
        movies=MOVIES,
        viewers=VIEWERS,
        list_requests=REQUESTS * 2,
        matrix_lines=[
            (n, "f", "{}:{}\t{}".format(*cell)) for n, cell in enumerate(STORED_CELLS)
        ],
    )

    def assert_matches_reference(name: str) -> None:
        expected = list(DEFINITIONS[name]())
        assert expected
        assert_rows_equal(all_jobs()[name](spark, data_dir), expected)

    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(assert_matches_reference, name) for name in DEFINITIONS
        }


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_reference_implementation(outcomes, name):
    outcomes[name].result()
