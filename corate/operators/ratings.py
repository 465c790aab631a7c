"""Build the sparse user-by-movie rating matrix from rating events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import is_finite
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize

# Bounds of the rating scale, and the minimum rating that counts as a like.
MIN_RATING = 1.0
MAX_RATING = 5.0
LIKE_THRESHOLD = 4.0


def is_valid_event() -> Column:
    """Check that an event has non-null ids and a finite rating, which may be out of range."""
    has_ids = F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
    return has_ids & F.col("rating").isNotNull() & is_finite(F.col("rating"))


def is_on_scale() -> Column:
    """Check that a rating is between ``MIN_RATING`` and ``MAX_RATING``, inclusive."""
    return F.col("rating").between(MIN_RATING, MAX_RATING)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep events with non-null ids and a finite rating. Duplicates are preserved."""
    return ratings.filter(is_valid_event())


def filter_timestamped_ratings(ratings: DataFrame) -> DataFrame:
    """Keep valid events with a non-null ``rated_at`` timestamp."""
    return ratings.filter(is_valid_event() & F.col("rated_at").isNotNull())


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Aggregate valid events to one row per user and movie.

    ``rating`` is the maximum rating, ``rating_rows`` is the event count, and ``conflicting``
    flags pairs whose events have different ratings.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(
            F.max("rating").alias("rating"),
            F.count("*").alias("rating_rows"),
            (F.min("rating") != F.max("rating")).alias("conflicting"),
        )
    )


def materialize_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Materialize ``(user_id, item_id, rating, rating_rows)`` as a scratch table for reuse."""
    return materialize(build_rating_matrix(ratings).drop("conflicting"))


def combine_matrices(matrices: DataFrame) -> DataFrame:
    """Aggregate a union of per-batch rating matrices into one matrix covering all their events."""
    return matrices.groupBy("user_id", "item_id").agg(
        F.max("rating").alias("rating"), F.sum("rating_rows").alias("rating_rows")
    )


def get_seen_items(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_id, item_id)`` pairs, regardless of rating."""
    return ratings.select("user_id", "item_id").distinct()


def count_movie_raters(matrix: DataFrame) -> DataFrame:
    """Count the raters of each movie in a rating matrix, returning ``(item_id, raters)``."""
    return matrix.groupBy("item_id").agg(F.count("*").alias("raters"))


def filter_by_min_count(matrix: DataFrame, key: str, min_count: int) -> DataFrame:
    """Keep rows whose ``key`` value (a user or movie id) occurs at least ``min_count`` times."""
    frequent_keys = matrix.groupBy(key).count().filter(F.col("count") >= min_count)
    return lookup_join(matrix, frequent_keys, key, how="left_semi")


def explode_movie_genres(movies: DataFrame) -> DataFrame:
    """Return one ``(item_id, genre)`` row per distinct genre of each movie in the catalogue."""
    genres = F.array_distinct(F.array_compact("genres"))
    return movies.select("item_id", F.explode(genres).alias("genre"))
