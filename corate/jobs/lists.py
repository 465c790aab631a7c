"""Jobs that generate predictions and recommendations."""

from pyspark.sql import DataFrame, SparkSession

from corate.analytics.campaigns import find_campaigns, without_campaigns
from corate.graph.walks import random_walk_lists
from corate.jobs.inputs import load_rating_matrix, load_recommender
from corate.operators.cooccurrence import build_cooccurrence_matrix
from corate.operators.ranking import LIST_SIZE
from corate.operators.scoring import SCORE_THRESHOLD
from corate.plans import serving, variants
from corate.plans.cold_start import cold_start_audiences
from corate.plans.recommender import Recommender, ratings_from_orders, recommend
from corate.plans.shortlist import recommend_with_shortlist
from corate.plans.text_stages import model_from_lines
from corate.scale.scratch import materialize
from corate.sources.tables import read_table


def recommend_top_k(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    k: int = LIST_SIZE,
    cooc_threshold: int = 0,
    score_threshold: float = SCORE_THRESHOLD,
) -> DataFrame:
    """Write the top ``k`` unseen movies for each user."""
    ratings = read_table(spark, data_dir, "ratings")
    return materialize(recommend(ratings, k, cooc_threshold, score_threshold), output)


def predict_unseen_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all predicted ratings above the score threshold."""
    return materialize(
        load_recommender(spark, data_dir).predictions().drop("weight"), output
    )


def recommend_from_stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies from raw rating files, using the matrix files from a previous run."""
    matrix_lines = read_table(spark, data_dir, "matrix_lines")
    return model_from_lines(
        matrix_lines, read_table(spark, data_dir, "rating_lines")
    ).lists()


def recommend_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of recommendations for each request."""
    requests = read_table(spark, data_dir, "list_requests")
    model = Recommender.fit(read_table(spark, data_dir, "ratings"), users=requests)
    return serving.lists_for_requests(model, requests)


def recommend_parts_from_orders(
    spark: SparkSession, data_dir: str, cooc_threshold: int = 2
) -> DataFrame:
    """Recommend parts to customers, using order quantities as ratings and pruning rare pairs."""
    orders, line_items = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    return recommend(
        ratings_from_orders(orders, line_items), cooc_threshold=cooc_threshold
    )


def also_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently co-rated movies for each movie."""
    cooccurrence = build_cooccurrence_matrix(load_rating_matrix(spark, data_dir))
    return serving.find_related_movies(
        cooccurrence, read_table(spark, data_dir, "movies")
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's three ratings that contributed most to each recommendation."""
    return serving.explain_lists(load_recommender(spark, data_dir))


def recommend_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies for every account, padding short lists with popular movies."""
    viewers = read_table(spark, data_dir, "viewers")
    return serving.lists_with_fallback(load_recommender(spark, data_dir), viewers)


def recommend_available_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend only currently available movies and include their titles."""
    movies = read_table(spark, data_dir, "movies")
    return serving.available_lists(load_recommender(spark, data_dir), movies)


def best_audience_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's top twenty users by predicted rating, excluding its existing raters."""
    return serving.find_top_users_per_movie(load_recommender(spark, data_dir))


def recommend_from_nearest_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each movie's twenty nearest neighbours, then recommend using only those."""
    return variants.build_nearest_neighbour_model(
        load_rating_matrix(spark, data_dir), folder=output
    ).lists()


def recommend_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies using cosine similarity weights to reduce popularity bias."""
    return variants.cosine_lists(load_rating_matrix(spark, data_dir))


def recommend_by_rating_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend using weighted Slope One, which adjusts for rating differences between movies."""
    return variants.recommend_by_slope_one(load_rating_matrix(spark, data_dir))


def random_walk_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend using a random walk, which reaches movies several hops from a user's history."""
    return random_walk_lists(load_rating_matrix(spark, data_dir))


def approx_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the top-k recommendations by exactly scoring a small candidate set per user."""
    return recommend_with_shortlist(load_recommender(spark, data_dir))


def find_cold_start_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty users by genre affinity for each movie with few or no ratings."""
    return cold_start_audiences(
        load_rating_matrix(spark, data_dir), read_table(spark, data_dir, "movies")
    )


def recommend_without_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend movies after removing ratings from shilling campaigns (push and nuke attacks)."""
    ratings = read_table(spark, data_dir, "ratings")
    return recommend(without_campaigns(ratings, find_campaigns(ratings)))
