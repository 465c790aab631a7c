"""Threshold sweeps and recommendation coverage reports. Each sweep is one pass over the data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import sum_or_zero
from corate.operators.ranking import LIST_SIZE
from corate.operators.ratings import count_movie_raters
from corate.plans.recommender import Recommender
from corate.scale.scratch import materialize

COOC_THRESHOLDS = (0, 1, 2, 5, 10, 20, 50)
SCORE_THRESHOLDS = (2.0, 2.5, 3.0, 3.5, 4.0, 4.5)


def _aggregate_per_report(df: DataFrame, reports: list[dict[str, Column]]) -> DataFrame:
    """Aggregate ``df`` into one row per report, even if the input is empty."""
    structs = (
        F.struct(*(value.alias(name) for name, value in r.items())) for r in reports
    )
    return df.agg(F.array(*structs).alias("reports")).select(F.inline("reports"))


def sweep_cooc_thresholds(
    cooccurrence: DataFrame,
    matrix: DataFrame,
    thresholds: Sequence[int] = COOC_THRESHOLDS,
) -> DataFrame:
    """Report retained cells, their sum, linked movies and scoring terms per pruning threshold."""
    cooc = F.col("cooc")
    movie_stats = cooccurrence.groupBy(F.col("item_b").alias("item_id")).agg(
        F.array(*(F.count_if(cooc > t) for t in thresholds)).alias("cells"),
        F.array(*(F.sum(F.when(cooc > t, cooc)) for t in thresholds)).alias("totals"),
        F.max(F.when(F.col("item_a") != F.col("item_b"), cooc)).alias("strongest_link"),
    )
    reports = [
        {
            "threshold": F.lit(threshold).cast("bigint"),
            "cells": sum_or_zero(F.col("cells")[i]),
            "total_cooc": sum_or_zero(F.col("totals")[i]),
            "linked_movies": F.count_if(F.col("strongest_link") > threshold),
            "products": sum_or_zero(F.col("cells")[i] * F.col("raters")),
        }
        for i, threshold in enumerate(thresholds)
    ]
    return _aggregate_per_report(
        movie_stats.join(count_movie_raters(matrix), "item_id"), reports
    )


def sweep_score_thresholds(
    model: Recommender,
    thresholds: Sequence[float] = SCORE_THRESHOLDS,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Count predictions, covered users and movies, full lists and unserved users per threshold."""
    user, movie = F.col("user_id"), F.col("item_id")
    marginal_counts = (
        model.predictions(min(thresholds))
        .groupingSets([[user], [movie]], user, movie)
        .agg(
            F.array(*(F.count_if(F.col("score") > t) for t in thresholds)).alias("kept")
        )
    )

    def build_report(threshold: float, prediction_count: Column) -> dict[str, Column]:
        return {
            "threshold": F.lit(float(threshold)),
            "predictions": sum_or_zero(F.when(user.isNotNull(), prediction_count)),
            "users": F.count_if(user.isNotNull() & (prediction_count > 0)),
            "movies": F.count_if(movie.isNotNull() & (prediction_count > 0)),
            "full_lists": F.count_if(user.isNotNull() & (prediction_count >= k)),
        }

    reports = [
        build_report(threshold, F.col("kept")[i])
        for i, threshold in enumerate(thresholds)
    ]
    num_users = model.matrix.agg(F.count_distinct(user)).scalar()
    return _aggregate_per_report(marginal_counts, reports).withColumn(
        "unserved", num_users - F.col("users")
    )


def score_quantiles(scores: DataFrame, accuracy: int = 500) -> DataFrame:
    """Compute each movie's score count and approximate 10th, 50th and 90th percentiles.

    Each percentile is an observed score with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx("score", [0.1, 0.5, 0.9], accuracy)
    return scores.groupBy("item_id").agg(
        F.count("*").alias("scores"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p10", "p50", "p90"))),
    )


def exposure(
    recommendations: DataFrame, matrix: DataFrame, movies: DataFrame
) -> DataFrame:
    """Compute each movie's share of all recommendations relative to its share of all ratings."""
    occurrences = (
        matrix.select("item_id", F.col("user_id").alias("rater"))
        .unionByName(
            recommendations.select("item_id", "rank"), allowMissingColumns=True
        )
        .unionByName(movies.select("item_id"), allowMissingColumns=True)
    )
    counts = materialize(
        occurrences.groupBy("item_id").agg(
            F.count("rater").alias("raters"),
            F.count("rank").alias("lists"),
            F.count_if(F.col("rank") == 1).alias("first_places"),
        )
    )

    def share_of_total(name: str) -> Column:
        return F.try_divide(name, counts.agg(F.sum(name)).scalar())

    return counts.withColumn(
        "exposure", F.try_divide(share_of_total("lists"), share_of_total("raters"))
    )
