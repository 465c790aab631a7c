"""Reporting jobs for rating data and recommender quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from corate.analytics import campaigns, evaluation, profiles, tuning
from corate.analytics.evaluation import Holdout
from corate.jobs.inputs import TRAINING_END, load_rating_matrix, load_recommender
from corate.operators.cooccurrence import build_cooccurrence_matrix
from corate.operators.ratings import build_rating_matrix
from corate.scale.scratch import materialize
from corate.sources.tables import read_table


def rating_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rating volume, sparsity and data quality, per month and overall."""
    return profiles.monthly_profile(read_table(spark, data_dir, "ratings"))


def movie_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize ratings per movie, with a damped mean to account for small sample sizes."""
    matrix = build_rating_matrix(read_table(spark, data_dir, "ratings"))
    return profiles.movie_summary(matrix, read_table(spark, data_dir, "movies"))


def user_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user's share of the co-occurrence matrix and number of candidates."""
    return profiles.user_summary(read_table(spark, data_dir, "ratings"))


def favourites_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the most liked movies by age, gender and occupation for cold-start users."""
    matrix = build_rating_matrix(read_table(spark, data_dir, "ratings"))
    return profiles.segment_favourites(matrix, read_table(spark, data_dir, "viewers"))


def approx_audience_sizes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize monthly sketches of each genre's raters and estimate audience sizes from them."""
    ratings, movies = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies")
    )
    return profiles.audience_sizes(
        materialize(profiles.audience_sketches(ratings, movies), output)
    )


def cooccurrence_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matrix size, coverage and scoring cost for each pruning threshold."""
    matrix = load_rating_matrix(spark, data_dir)
    return tuning.sweep_cooc_thresholds(build_cooccurrence_matrix(matrix), matrix)


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report user and movie coverage for each score threshold."""
    return tuning.sweep_score_thresholds(load_recommender(spark, data_dir))


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of each movie's predicted ratings to help choose thresholds."""
    return tuning.score_quantiles(load_recommender(spark, data_dir).scores())


def catalogue_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how often each movie is recommended with how often it is rated."""
    model = load_recommender(spark, data_dir)
    return tuning.exposure(
        model.lists(), model.matrix, read_table(spark, data_dir, "movies")
    )


def holdout_rating_error(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Evaluate prediction error and coverage on a temporal holdout, by user history length."""
    holdout = Holdout.split(read_table(spark, data_dir, "ratings"), training_end)
    return evaluation.rating_error(holdout)


def holdout_ranking_quality(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Evaluate each user's recommendations against the movies they liked in the holdout set."""
    holdout = Holdout.split(read_table(spark, data_dir, "ratings"), training_end)
    return evaluation.ranking_quality(holdout)


def cross_validate_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pruning thresholds using five-fold cross-validation."""
    return evaluation.cross_validate(load_rating_matrix(spark, data_dir))


def detect_rating_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that promote or demote movies with copied or repeated ratings."""
    return campaigns.find_campaigns(read_table(spark, data_dir, "ratings"))
