"""The baseline predictor: global mean plus user bias plus movie bias."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import snap_to_zero
from corate.scale.iteration import PropagateFn, carrier, iterate
from corate.scale.scratch import materialize
from corate.scale.sizing import measure_size


@dataclass(frozen=True)
class Biases:
    """The mean rating and bias tables ``(user_id, cells, bias)`` and ``(item_id, cells, bias)``."""

    mean: float
    users: DataFrame
    movies: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, iterations: int = 10, damping: float = 2.0
    ) -> "Biases":
        """Alternately fit movie biases and user biases to each other's residuals.

        ``damping`` is added to every count, which shrinks biases with few ratings towards zero.
        """
        if iterations < 1:
            raise ValueError("Fitting biases takes at least one iteration")
        mean = ratings.agg(F.avg("rating")).first()[0] or 0.0
        residuals = ratings.select(
            "user_id", "item_id", (F.col("rating") - mean).alias("excess")
        )
        users, movies = (
            residuals.select(key, F.lit(0.0).alias("bias")).distinct()
            for key in ("user_id", "item_id")
        )

        def refit(
            key: str, propagate: PropagateFn, fixed_biases: DataFrame
        ) -> DataFrame:
            bias = F.sum(F.col("excess") - F.col("bias")) / (F.count("*") + damping)
            grouped = propagate(fixed_biases.drop("cells")).groupBy(key)
            return grouped.agg(F.count("*").alias("cells"), bias.alias("bias"))

        with (
            carrier(residuals, "user_id", "item_id", measure_size(users)) as to_movies,
            carrier(residuals, "item_id", "user_id", measure_size(movies)) as to_users,
        ):

            def update_movie_biases(
                movie_biases: DataFrame, iteration: int
            ) -> DataFrame:
                user_biases = (
                    users
                    if iteration == 1
                    else refit("user_id", to_users, movie_biases)
                )
                return refit("item_id", to_movies, user_biases)

            movies = iterate(movies, update_movie_biases, iterations, store_every=3)
            return cls(mean, materialize(refit("user_id", to_users, movies)), movies)

    def table(self) -> DataFrame:
        """Return the union of movie and user biases as ``(kind, entity_id, cells, bias)``."""
        combined = self.movies.select(F.lit("movie"), "*").union(
            self.users.select(F.lit("user"), "*")
        )
        biases = combined.toDF("kind", "entity_id", "cells", "bias")
        return biases.withColumn("bias", snap_to_zero(F.col("bias")))
