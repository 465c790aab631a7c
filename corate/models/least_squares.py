"""Alternating least squares (ALS) implemented with joins and aggregations.

With one side's factors fixed, the optimal vector of a user or movie solves a small linear system
whose coefficients are sums over its ratings. Spark combines those sums on the map side, so a
popular movie's ratings are never gathered in one task. MLlib's ALS keeps them in one block,
supports only 32-bit ids, and cannot refit a subset of an existing model's vectors.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.vectors import hashed_vector
from corate.scale.iteration import carrier
from corate.scale.scratch import RollingCheckpoint
from corate.scale.sizing import measure_size

# Takes the ratings joined with the fixed factors, the key to fit, and the fixed factors.
RefitFn = Callable[[DataFrame, str, DataFrame], DataFrame]

_START_SCALE = 0.3


def solve_normal_equations(gram: Column, moment: Column, penalty: np.ndarray) -> Column:
    """Solve ``(gram + penalty) x = moment`` in every row; ``gram`` is a packed upper triangle."""
    dim = len(penalty)
    rows, columns = np.triu_indices(dim)

    @F.arrow_udf("array<double>")
    def solve_batch(grams: pa.Array, moments: pa.Array) -> pa.Array:
        systems = np.empty((len(grams), dim, dim))
        upper_triangles = grams.flatten().to_numpy().reshape(-1, len(rows))
        systems[:, rows, columns] = systems[:, columns, rows] = upper_triangles
        rhs = moments.flatten().to_numpy().reshape(-1, dim, 1)
        solutions = np.linalg.solve(systems + penalty, rhs).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, solutions.size + 1, dim), solutions
        )

    return solve_batch(gram, moment)


def init_factor_vector(key: str, dim: int) -> Column:
    """Return a small pseudo-random initial factor vector for a user or movie."""
    return hashed_vector(key, dim, _START_SCALE)


def run_als(
    interactions: DataFrame, refit: RefitFn, dim: int, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Refit users and movies in turn; return ``(user_id, vector)`` and ``(item_id, vector)``."""
    users, movies = (
        interactions.select(key)
        .distinct()
        .withColumn("vector", init_factor_vector(key, dim))
        for key in ("user_id", "item_id")
    )
    user_checkpoint = RollingCheckpoint(interactions.sparkSession)
    movie_checkpoint = RollingCheckpoint(interactions.sparkSession)
    with (
        carrier(interactions, "item_id", "user_id", measure_size(movies)) as to_users,
        carrier(interactions, "user_id", "item_id", measure_size(users)) as to_movies,
    ):
        for _ in range(iterations):
            users = user_checkpoint.store(refit(to_users(movies), "user_id", movies))
            movies = movie_checkpoint.store(refit(to_movies(users), "item_id", users))
    return users, movies
