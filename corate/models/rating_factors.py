"""Biased matrix factorisation of explicit ratings (Koren et al., IEEE Computer 2009)."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import clip
from corate.functions.vectors import dot, gram_sum, weighted_sum
from corate.models.least_squares import run_als, solve_normal_equations
from corate.operators.ratings import MAX_RATING, MIN_RATING
from corate.scale.iteration import aggregate_by_target
from corate.scale.lookup import lookup_join
from corate.sources.store import Table, TableStore


def _get_latest_vectors(rows: DataFrame) -> DataFrame:
    key = rows.columns[0]
    return rows.groupBy(key).agg(
        F.max_by("vector", "version").alias("vector"), F.max("version").alias("version")
    )


SETTINGS = Table("factor_settings")
USER_VECTORS = Table("user_vectors", _get_latest_vectors, key="user_id")
MOVIE_VECTORS = Table("movie_vectors", _get_latest_vectors, key="item_id")


@dataclass(frozen=True)
class FactorSettings:
    """The global mean rating, the number of factors, and the ridge penalties."""

    mean: float
    rank: int = 6
    bias_penalty: float = 2.0
    factor_penalty: float = 10.0

    @classmethod
    def load(cls, store: TableStore) -> "FactorSettings":
        """Load the model settings from a store."""
        return cls(**store.read(SETTINGS).first().asDict())

    @property
    def length(self) -> int:
        """The vector dimension: one bias term followed by ``rank`` factors."""
        return self.rank + 1

    def refit(self, joined: DataFrame, key: str) -> DataFrame:
        """Fit one vector per ``key``, given ``rating`` and the other side's fixed ``vector``."""
        design = joined.select(
            "*",
            F.array(
                F.lit(1.0), *(F.col("vector")[i] for i in range(1, self.length))
            ).alias("x"),
            (F.col("rating") - self.mean - F.col("vector")[0]).alias("y"),
        )
        penalty = np.diag([self.bias_penalty] + [self.factor_penalty] * self.rank)
        vector = solve_normal_equations(
            gram_sum("x", self.length), weighted_sum("x", "y", self.length), penalty
        )
        return aggregate_by_target(design, key, vector.alias("vector"))


@dataclass(frozen=True)
class RatingFactors:
    """User and movie vectors. Predictions sum the mean, both biases and the factor dot product."""

    settings: FactorSettings
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 4, **settings: float
    ) -> "RatingFactors":
        """Train on a rating matrix. Extra keyword arguments go to :class:`FactorSettings`."""
        interactions = ratings.select("user_id", "item_id", "rating")
        mean = (
            interactions.agg(F.avg("rating")).first()[0]
            or (MIN_RATING + MAX_RATING) / 2
        )
        factor_settings = FactorSettings(mean, **settings)

        def refit(joined: DataFrame, key: str, _fixed_factors: DataFrame) -> DataFrame:
            return factor_settings.refit(joined, key)

        return cls(
            factor_settings,
            *run_als(interactions, refit, factor_settings.length, iterations)
        )

    @classmethod
    def load(cls, store: TableStore) -> "RatingFactors":
        """Load the model from a store."""
        return cls(
            FactorSettings.load(store),
            store.read(USER_VECTORS),
            store.read(MOVIE_VECTORS),
        )

    def save(self, store: TableStore) -> None:
        """Overwrite the model in a store, as part of an open transaction."""
        settings = (
            F.lit(value).alias(name) for name, value in asdict(self.settings).items()
        )
        store.replace(SETTINGS, store.spark.range(1, numPartitions=1).select(*settings))
        for table, vectors in (
            (USER_VECTORS, self.users),
            (MOVIE_VECTORS, self.movies),
        ):
            store.replace(
                table, vectors.withColumn("version", F.lit(store.version + 1))
            )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to each row, dropping rows whose user or movie is not in the model."""
        users = self.users.select("user_id", F.col("vector").alias("taste"))
        movies = self.movies.select("item_id", F.col("vector").alias("traits"))
        biases = F.col("taste")[0] + F.col("traits")[0]
        rating = (
            self.settings.mean
            + biases
            + dot("taste", "traits", self.settings.length, start=1)
        )
        predicted = clip(rating, MIN_RATING, MAX_RATING).alias("predicted")
        joined = lookup_join(lookup_join(pairs, users, "user_id"), movies, "item_id")
        return joined.select(*pairs.columns, predicted)
