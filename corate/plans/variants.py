"""Alternatives to weighting a user's ratings by raw co-occurrence counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.cooccurrence import (
    build_cooccurrence_matrix,
    build_corated_pairs,
    symmetrize,
)
from corate.operators.long_histories import split_histories, with_unpaired
from corate.operators.ranking import LIST_SIZE, top_k_neighbours, top_k
from corate.operators.ratings import count_movie_raters
from corate.operators.scoring import score_unseen_items
from corate.operators.similarity import compute_cosine_weights
from corate.plans.recommender import Recommender
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize


def build_nearest_neighbour_model(
    matrix: DataFrame, num_neighbours: int = 20, folder: str | None = None
) -> Recommender:
    """Build a model pruned to each candidate's top neighbours, materialized in ``folder``."""
    top_neighbours = top_k_neighbours(
        build_cooccurrence_matrix(matrix), num_neighbours
    ).drop("rank")
    return Recommender(matrix, materialize(top_neighbours, folder))


def cosine_lists(matrix: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Recommend by cosine similarity of movies' rater sets, without rounding or thresholding."""
    paired, unpaired = split_histories(matrix)
    similarities = symmetrize(compute_cosine_weights(matrix, paired)).withColumnRenamed(
        "cosine", "cooc"
    )
    if unpaired is not None:
        unpaired = materialize(
            lookup_join(unpaired, count_movie_raters(matrix), "item_id")
        )
    ratings, weights = with_unpaired(
        matrix, materialize(similarities), unpaired, 1 / F.sqrt("raters")
    )
    return top_k(score_unseen_items(weights, ratings, contenders_for=k), k)


def recommend_by_slope_one(matrix: DataFrame, k: int = LIST_SIZE) -> DataFrame:
    """Recommend using weighted Slope One (Lemire and Maclachlan, SDM 2005).

    Each rating is offset by the co-raters' mean deviation between the candidate and rated movie.
    """
    paired, unpaired = split_histories(matrix)
    deviation_sum = F.sum(F.col("rating_a") - F.col("rating_b"))
    pair_stats = (
        build_corated_pairs(paired, "rating")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("cooc"), deviation_sum.alias("offset"))
    )
    sign = F.when(F.col("item_a") < F.col("item_b"), 1).otherwise(-1)
    deviations = materialize(
        symmetrize(pair_stats).withColumn("offset", sign * F.col("offset"))
    )
    factors = with_unpaired(
        matrix, deviations, unpaired, F.lit(1), level=F.col("rating")
    )
    return Recommender(*factors).lists(k)
