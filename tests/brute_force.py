"""Brute-force Python reference implementations for verifying the distributed versions."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations, product

from tests.building import read_rows


def generate_skewed_ratings(
    seed: int, users: int, movies: int, events: int
) -> list[tuple]:
    """Generate skewed ratings: user 0 and movie 0 each account for about a third of them."""
    rng = random.Random(seed)

    def sample_id(num_ids: int) -> int:
        return 0 if rng.random() < 1 / 3 else rng.randrange(num_ids)

    return [
        (sample_id(users), sample_id(movies), rng.randint(2, 10) / 2)
        for _ in range(events)
    ]


def read_valid_ratings(data_dir: str, *extra_columns: str) -> list[tuple]:
    rows = read_rows(
        data_dir, "ratings", "user_id", "item_id", "rating", *extra_columns
    )
    return [row for row in rows if None not in row and math.isfinite(row[2])]


def histories(ratings: list[tuple]) -> dict:
    """Return a mapping of user -> movie -> highest rating."""
    by_user = defaultdict(dict)
    for user, movie, rating, *_ in ratings:
        by_user[user][movie] = max(rating, by_user[user].get(movie, rating))
    return dict(by_user)


def audiences(ratings: list[tuple]) -> dict:
    """Return a mapping of movie -> user -> highest rating."""
    return histories([(movie, user, rating) for user, movie, rating, *_ in ratings])


def cooccurrence(ratings: list[tuple]) -> Counter:
    movies_by_user = defaultdict(list)
    for user, movie, *_ in ratings:
        movies_by_user[user].append(movie)
    return Counter(
        pair for movies in movies_by_user.values() for pair in product(movies, movies)
    )


def count_shared_raters(ratings: list[tuple]) -> Counter:
    """Count shared raters per movie pair, in both directions and excluding self-pairs."""
    pairs = (
        pair
        for history in histories(ratings).values()
        for pair in product(history, history)
    )
    return Counter((a, b) for a, b in pairs if a != b)


def scores(ratings: list[tuple], weights: dict | None = None, digits: int = 3) -> dict:
    """Return a mapping of user -> unrated movie -> predicted score."""
    columns = defaultdict(dict)
    for (a, b), weight in (
        cooccurrence(ratings) if weights is None else weights
    ).items():
        columns[b][a] = weight
    predictions = {}
    for user, history in histories(ratings).items():
        weighted_sum, total_weight = Counter(), Counter()
        for b, rating in history.items():
            for a, weight in columns[b].items():
                weighted_sum[a] += weight * rating
                total_weight[a] += weight
        predictions[user] = {
            a: round(weighted_sum[a] / total_weight[a], digits)
            for a in total_weight
            if a not in history
        }
    return predictions


def lists(predictions: dict, k: int = 5, threshold: float = 2.5) -> list[tuple]:
    """Return each user's top-k ``(user, rank, movie, score)`` rows scoring above ``threshold``."""
    return [
        (user, rank, movie, user_scores[movie])
        for user, user_scores in predictions.items()
        for rank, movie in enumerate(
            sorted(user_scores, key=lambda movie: (-user_scores[movie], movie))[:k], 1
        )
        if user_scores[movie] > threshold
    ]


def find_similar_pairs(sets: dict, threshold: float, min_size: int) -> dict:
    eligible = {
        key: set(members) for key, members in sets.items() if len(members) >= min_size
    }
    pairs = combinations(sorted(eligible), 2)
    jaccard = {
        (a, b): len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])
        for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in jaccard.items()
        if similarity >= threshold
    }


def compute_roc_auc(positives: list[float], negatives: list[float]) -> float:
    """Compute the area under the ROC curve, counting ties as half."""
    negatives = sorted(negatives)
    wins = sum(
        search(negatives, p)
        for p in positives
        for search in (bisect_left, bisect_right)
    )
    return wins / (2 * len(positives) * len(negatives))
