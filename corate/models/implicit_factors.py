"""Implicit-feedback matrix factorisation that ignores rating values (Hu et al., ICDM 2008)."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.vectors import gram_sum, weighted_sum
from corate.models.least_squares import run_als, solve_normal_equations
from corate.operators.ratings import count_movie_raters
from corate.scale.iteration import aggregate_by_target

RANK = 8


def fit_implicit_factors(
    ratings: DataFrame,
    rank: int = RANK,
    confidence: float = 10.0,
    shrinkage: float = 0.25,
    iterations: int = 4,
) -> tuple[DataFrame, DataFrame]:
    """Fit user and movie vectors whose dot product is near 1 for rated pairs and near 0 otherwise.

    A rated pair has ``1 + confidence`` times the weight of an unrated one. Unrated pairs are never
    enumerated: together they contribute one shared Gram matrix to each linear system.
    The ridge penalty scales like the matrix's top singular value, so ``shrinkage`` has the same
    effect at any data size.
    """
    max_raters = count_movie_raters(ratings).agg(F.max("raters")).first()[0] or 1
    ridge = shrinkage * (1 + confidence) * math.sqrt(max_raters) * np.eye(rank)

    def refit(joined: DataFrame, key: str, fixed_factors: DataFrame) -> DataFrame:
        penalty = (_gram_matrix(fixed_factors, rank) + ridge) / confidence
        vector = solve_normal_equations(
            gram_sum("vector", rank), weighted_sum("vector", "pull", rank), penalty
        )
        weighted = joined.withColumn("pull", F.lit((1 + confidence) / confidence))
        return aggregate_by_target(weighted, key, vector.alias("vector"))

    return run_als(ratings.select("user_id", "item_id"), refit, rank, iterations)


def _gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    gram, (rows, columns) = np.zeros((rank, rank)), np.triu_indices(rank)
    upper_triangle = vectors.agg(gram_sum("vector", rank)).first()[0]
    gram[rows, columns] = gram[columns, rows] = [
        value or 0.0 for value in upper_triangle
    ]
    return gram
