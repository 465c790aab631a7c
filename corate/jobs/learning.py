"""Jobs that train models on the ratings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corate.analytics.evaluation import Holdout, blend_with_movie_means
from corate.jobs.inputs import TRAINING_END, load_rating_matrix
from corate.models import tastes
from corate.models.biases import Biases
from corate.models.embeddings import embed_movies
from corate.models.implicit_factors import RANK, fit_implicit_factors
from corate.models.likes import LikeModel
from corate.models.rating_factors import RatingFactors
from corate.models.retrieval import top_k_by_dot_product
from corate.operators.ratings import LIKE_THRESHOLD, is_on_scale
from corate.scale.scratch import materialize, resolve_output_folder
from corate.sources.store import TableStore
from corate.sources.tables import read_table


def rating_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rating bias of each user and movie."""
    return Biases.fit(load_rating_matrix(spark, data_dir)).table()


def factor_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit and save a latent factor model on the training set, then predict the test ratings."""
    store = TableStore.create(spark, output)
    holdout = _split_on_scale_ratings(spark, data_dir, training_end)
    with store.change("train factors"):
        RatingFactors.fit(holdout.train).save(store)
    return RatingFactors.load(TableStore(spark, store.root)).predict(holdout.test)


def implicit_factor_recommendations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit and save implicit-feedback factors, then recommend unseen movies by dot product."""
    output = resolve_output_folder(spark, output)
    train = _split_on_scale_ratings(spark, data_dir, training_end).train
    user_factors, movie_factors = fit_implicit_factors(train)
    user_factors = materialize(user_factors, f"{output}/users")
    movie_factors = materialize(movie_factors, f"{output}/movies")
    return top_k_by_dot_product(user_factors, movie_factors, train, RANK)


def movie_embeddings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a 16-dimensional, unit-length embedding for every movie with at least five raters."""
    return materialize(embed_movies(load_rating_matrix(spark, data_dir)), output)


def user_taste_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save eight genre preference centroids, then assign each user to the nearest."""
    movies = read_table(spark, data_dir, "movies")
    profiles = tastes.build_genre_profiles(load_rating_matrix(spark, data_dir), movies)
    centroids = materialize(tastes.fit_centroids(profiles), output)
    return tastes.assign_clusters(profiles, centroids)


def blend_scores_with_movie_means(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Fit a linear blend of the co-occurrence score and the movie's mean rating."""
    return blend_with_movie_means(
        _split_on_scale_ratings(spark, data_dir, training_end)
    )


def like_probability_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Fit and save a classifier, then predict the probability that each test rating is a like."""
    output = resolve_output_folder(spark, output)
    holdout = _split_on_scale_ratings(spark, data_dir, training_end)
    viewers, movies = (
        read_table(spark, data_dir, name) for name in ("viewers", "movies")
    )
    LikeModel.fit(holdout.train, viewers, movies).save(output)
    liked = (F.col("actual") >= LIKE_THRESHOLD).alias("liked")
    test_labels = holdout.test.select("user_id", "item_id", liked)
    return LikeModel.load(spark, output).predict(test_labels, viewers, movies)


def _split_on_scale_ratings(
    spark: SparkSession, data_dir: str, training_end: datetime
) -> Holdout:
    return Holdout.split(
        read_table(spark, data_dir, "ratings").filter(is_on_scale()), training_end
    )
