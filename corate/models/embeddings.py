"""Low-dimensional movie embeddings that approximate rows of the co-occurrence matrix."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.vectors import hashed_vector, norm, vector_mean
from corate.operators.ratings import count_movie_raters
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize


def embed_movies(
    ratings: DataFrame, dim: int = 16, min_raters: int = 5, iterations: int = 2
) -> DataFrame:
    """Return ``(item_id, raters, embedding)`` with unit vectors that are close if raters overlap.

    Embeddings are initialized randomly. Each iteration sets users to the mean of their movies and
    movies to the mean of their users. This is a random projection of the co-occurrence matrix
    (Chen et al., CIKM 2019). No movie pairs are generated, so the cost is linear in the ratings.
    """
    interactions = ratings.select("user_id", "item_id")
    movies = (
        count_movie_raters(ratings)
        .filter(F.col("raters") >= min_raters)
        .withColumn("embedding", hashed_vector("item_id", dim, 1.0))
    )
    unit_vector = F.transform("centre", lambda value: value / F.col("radius"))
    for _ in range(iterations):
        joined = lookup_join(interactions, materialize(movies), "item_id")
        users = joined.groupBy("user_id").agg(
            vector_mean("embedding", dim).alias("taste")
        )
        movies = (
            lookup_join(interactions, materialize(users), "user_id")
            .groupBy("item_id")
            .agg(
                F.count("*").alias("raters"), vector_mean("taste", dim).alias("centre")
            )
            .filter(F.col("raters") >= min_raters)
            .withColumn("radius", norm("centre", dim))
            .select("item_id", "raters", unit_vector.alias("embedding"))
        )
    return movies
