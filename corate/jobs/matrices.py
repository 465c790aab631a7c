"""Jobs that compute user-movie and movie-movie matrices, similarities and graph metrics."""

from pyspark.sql import DataFrame, SparkSession

from corate.analytics import patterns
from corate.graph import propagation, structure
from corate.jobs.inputs import load_rating_matrix
from corate.operators import ratings, similarity
from corate.operators.cooccurrence import build_cooccurrence_matrix
from corate.scale.scratch import materialize
from corate.sources.tables import read_table


def rating_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse user-by-movie matrix, which also records each user's seen movies."""
    return ratings.build_rating_matrix(read_table(spark, data_dir, "ratings"))


def pruned_cooccurrence(
    spark: SparkSession, data_dir: str, output: str | None = None, threshold: int = 2
) -> DataFrame:
    """Write the co-occurrence counts above the threshold."""
    return materialize(
        build_cooccurrence_matrix(load_rating_matrix(spark, data_dir), threshold),
        output,
    )


def capped_history_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence on each user's latest twenty movies so heavy raters cannot dominate."""
    return similarity.compute_recent_cooccurrence(
        read_table(spark, data_dir, "ratings")
    )


def time_decayed_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-decayed co-occurrence, giving each rating's weight a 90-day half-life."""
    return similarity.compute_decayed_cooccurrence(
        read_table(spark, data_dir, "ratings")
    )


def next_movie_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between movies rated consecutively by the same user."""
    return similarity.transitions(read_table(spark, data_dir, "ratings"))


def significant_movie_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movie pairs with significantly more shared raters than expected by chance."""
    return similarity.find_significant_pairs(load_rating_matrix(spark, data_dir))


def adjusted_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity between movies after subtracting each user's mean rating."""
    return similarity.compute_adjusted_cosine(load_rating_matrix(spark, data_dir))


def approx_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate high co-occurrence counts without enumerating every pair in each user's history."""
    return patterns.estimate_strong_pairs(load_rating_matrix(spark, data_dir))


def approx_similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find movies with nearly identical sets of raters, such as sequels and duplicate entries."""
    return patterns.similar_movies(load_rating_matrix(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with nearly identical rating histories, such as duplicate accounts."""
    return patterns.similar_users(load_rating_matrix(spark, data_dir))


def frequent_movie_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for bundling from frequently co-rated pairs and triples."""
    return patterns.association_rules(load_rating_matrix(spark, data_dir))


def movie_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components in the graph of movie pairs with enough shared raters."""
    return structure.find_movie_components(load_rating_matrix(spark, data_dir))


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating matrix's 5-core, where every user and movie has at least five ratings."""
    return structure.dense_core(load_rating_matrix(spark, data_dir))


def movie_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's PageRank in the co-occurrence graph."""
    return propagation.pagerank(load_rating_matrix(spark, data_dir))


def movie_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of movies with shared raters using label propagation."""
    return propagation.communities(load_rating_matrix(spark, data_dir))
