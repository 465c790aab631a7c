"""Generate each user's top-k recommendations from rating events."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import round_up
from corate.operators.cooccurrence import (
    build_cooccurrence_columns,
    build_cooccurrence_matrix,
)
from corate.operators.long_histories import split_histories, with_unpaired
from corate.operators.ranking import LIST_SIZE, top_k
from corate.operators.ratings import materialize_rating_matrix
from corate.operators.scoring import (
    SCORE_THRESHOLD,
    filter_scores,
    round_scores,
    score_unseen_items,
)
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize


@dataclass(frozen=True)
class Recommender:
    """Item-based recommender holding a rating matrix and the item-item weights used for scoring.

    ``matrix`` has ``(user_id, item_id, rating)`` and ``cooccurrence`` has
    ``(item_a, item_b, cooc)``, where ``item_a`` is the candidate and ``item_b`` the rated movie.
    Each has one row per key and is scanned several times.
    """

    matrix: DataFrame
    cooccurrence: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, cooc_threshold: int = 0, users: DataFrame | None = None
    ) -> "Recommender":
        """Build the rating and co-occurrence matrices, reading the rating events once.

        Passing ``users`` gives the same scores as :meth:`for_users`, but skips the co-occurrence
        columns that those users do not need.
        """
        matrix = materialize_rating_matrix(ratings)
        if users is None:
            return cls(
                matrix, materialize(build_cooccurrence_matrix(matrix, cooc_threshold))
            )
        user_matrix = _filter_by_users(matrix, users)
        return cls(
            user_matrix,
            materialize(
                build_cooccurrence_columns(matrix, user_matrix, cooc_threshold)
            ),
        )

    def for_users(self, users: DataFrame) -> "Recommender":
        """Restrict scoring to the given ``user_id`` values. Weights still reflect all users."""
        return replace(self, matrix=_filter_by_users(self.matrix, users))

    def offering(self, movies: DataFrame) -> "Recommender":
        """Restrict candidates to the given ``item_id`` values. All ratings still contribute."""
        item_ids = movies.select(F.col("item_id").alias("item_a")).distinct()
        cells = lookup_join(self.cooccurrence, item_ids, "item_a", how="left_semi")
        return replace(self, cooccurrence=materialize(cells))

    def scores(self) -> DataFrame:
        """Return rounded scores for all unrated movies as ``(user_id, item_id, score, weight)``."""
        return round_scores(score_unseen_items(self.cooccurrence, self.matrix))

    def predictions(self, score_threshold: float = SCORE_THRESHOLD) -> DataFrame:
        """Return the :meth:`scores` above the threshold."""
        return filter_scores(self.scores(), score_threshold)

    def contenders(
        self, k: int | Column, score_threshold: float = SCORE_THRESHOLD
    ) -> DataFrame:
        """Return a pruned subset of :meth:`predictions` that includes each user's top ``k``."""
        scores = score_unseen_items(self.cooccurrence, self.matrix, contenders_for=k)
        return filter_scores(round_scores(scores), score_threshold)

    def lists(
        self, k: int = LIST_SIZE, score_threshold: float = SCORE_THRESHOLD
    ) -> DataFrame:
        """Return each user's top ``k`` :meth:`predictions` as ``(user_id, rank, item_id, score)``."""
        return top_k(self.contenders(k, score_threshold), k)


def recommend(
    ratings: DataFrame,
    k: int = LIST_SIZE,
    cooc_threshold: int = 0,
    score_threshold: float = SCORE_THRESHOLD,
    users: DataFrame | None = None,
) -> DataFrame:
    """Build top-k lists from ``(user_id, item_id, rating)`` events, for all users or those given.

    Pruning by ``cooc_threshold`` requires complete co-occurrence counts. Without pruning, a run
    for all users avoids expanding very long histories into item pairs.
    """
    if cooc_threshold > 0 or users is not None:
        return Recommender.fit(ratings, cooc_threshold, users).lists(k, score_threshold)
    matrix = materialize_rating_matrix(ratings)
    short_histories, long_histories = split_histories(matrix)
    factors = with_unpaired(
        matrix, materialize(build_cooccurrence_matrix(short_histories)), long_histories
    )
    return Recommender(*factors).lists(k, score_threshold)


def ratings_from_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Convert each line item to a customer's rating of a part: quantity / 10, rounded up."""
    return line_items.join(orders, F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.col("o_custkey").alias("user_id"),
        F.col("l_partkey").alias("item_id"),
        round_up(F.col("l_quantity") / 10).alias("rating"),
    )


def _filter_by_users(matrix: DataFrame, users: DataFrame) -> DataFrame:
    user_ids = users.select("user_id").distinct()
    return materialize(lookup_join(matrix, user_ids, "user_id", how="left_semi"))
