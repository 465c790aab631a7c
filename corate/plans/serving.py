"""Serving queries: per-request, fallback, availability-filtered, explained and per-movie results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.ranking import LIST_SIZE, top_k_neighbours, top_k, top_k_per_group
from corate.operators.ratings import count_movie_raters
from corate.operators.scoring import join_candidates_for_cells, exclude_seen
from corate.plans.recommender import Recommender
from corate.scale.lookup import lookup_join
from corate.scale.numbering import number_rows
from corate.scale.scratch import materialize
from corate.scale.tiling import TILE_SIDE, tiled_join


def lists_for_requests(model: Recommender, requests: DataFrame) -> DataFrame:
    """Return up to ``list_size`` recommendations for each request.

    Only requesting users are scored, once each, using their largest requested list size.
    """
    requested_size = F.coalesce("list_size", F.lit(LIST_SIZE))
    valid_requests = materialize(
        requests.filter(F.col("user_id").isNotNull() & (requested_size > 0))
        .select("request_id", "user_id", requested_size.alias("wanted"))
        .distinct()
    )
    max_sizes = valid_requests.groupBy("user_id").agg(F.max("wanted").alias("longest"))
    request_model = Recommender(
        materialize(lookup_join(model.matrix, max_sizes, "user_id")), model.cooccurrence
    )
    candidates = lookup_join(
        request_model.contenders(F.col("longest")), max_sizes, "user_id"
    )
    recommendations = materialize(top_k(candidates, F.col("longest")))
    return (
        tiled_join(valid_requests, recommendations, ["user_id"], ("request_id", "rank"))
        .filter(F.col("rank") <= F.col("wanted"))
        .select("request_id", "rank", "user_id", "item_id", "score")
    )


def lists_with_fallback(
    model: Recommender, viewers: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Return each viewer's recommendations, padded to ``k`` with the most rated unseen movies."""
    users = viewers.select("user_id")
    viewer_model = model.for_users(users)
    scored = materialize(viewer_model.lists(k))
    excluded = viewer_model.matrix.select(
        "user_id", "item_id", F.lit(False).alias("is_listed")
    ).union(scored.select("user_id", "item_id", F.lit(True)))
    counts = excluded.groupBy("user_id").agg(
        F.count_if("is_listed").alias("listed"),
        F.count_if(~F.col("is_listed")).alias("rated"),
    )
    users_to_pad = (
        users.join(counts, "user_id", "left").fillna(0).filter(F.col("listed") < k)
    )
    popularity_ranks = number_rows(
        count_movie_raters(model.matrix), [F.desc("raters"), "item_id"], "place"
    )
    candidates = exclude_seen(
        lookup_join(
            _generate_fallback_ranks(users_to_pad, k), popularity_ranks, "place"
        ),
        excluded,
    )
    popular = (
        top_k_per_group(candidates, ["user_id"], [], "place", k)
        .select("user_id", (F.col("listed") + F.col("rank")).alias("rank"), "item_id")
        .filter(F.col("rank") <= k)
    )
    return scored.withColumn("origin", F.lit("scored")).unionByName(
        popular.withColumn("origin", F.lit("popular")), allowMissingColumns=True
    )


def _generate_fallback_ranks(users: DataFrame, k: int) -> DataFrame:
    """Generate enough popularity ranks to fill each user's list: ``k`` plus one per rated movie.

    Ranks are generated in chunks so that a heavy user's rows are distributed across many tasks.
    """
    max_rank = F.col("rated") + k
    chunks = users.withColumn(
        "first", F.explode(F.sequence(F.lit(1), max_rank, F.lit(TILE_SIDE)))
    )
    chunk_end = F.least(F.col("first") + (TILE_SIDE - 1), max_rank)
    return chunks.repartition("user_id", "first").select(
        "user_id", "listed", F.explode(F.sequence("first", chunk_end)).alias("place")
    )


def available_lists(
    model: Recommender, movies: DataFrame, k: int = LIST_SIZE
) -> DataFrame:
    """Recommend currently available movies, with titles. Unavailable movies are never scored."""
    available = movies.filter("available").select("item_id", "title")
    recommendations = model.offering(available).lists(k)
    return lookup_join(recommendations, available, "item_id")


def explain_lists(
    model: Recommender, k: int = LIST_SIZE, max_reasons: int = 3
) -> DataFrame:
    """Return the user's rated movies that contribute most to each recommendation's score.

    Contributions are recomputed for recommended movies only, rather than stored for all candidates.
    """
    recommendations = materialize(
        top_k_per_group(model.contenders(k), ["user_id"], ["score"], "item_id", k)
    )
    contributions = join_candidates_for_cells(
        recommendations, model.cooccurrence, model.matrix
    ).withColumn("weighted", F.col("cooc") * F.col("rating"))
    top_contributions = top_k_per_group(
        contributions,
        ["user_id", "item_id"],
        ["weighted"],
        "item_b",
        max_reasons,
        "reason_no",
    )
    return top_contributions.select(
        "user_id",
        "item_id",
        "reason_no",
        "score",
        F.col("item_b").alias("because_id"),
        "weighted",
        (F.col("cooc") / F.col("weight")).alias("weight_share"),
    )


def find_top_users_per_movie(model: Recommender, size: int = 20) -> DataFrame:
    """Return each movie's top users by predicted score, breaking ties by higher weight."""
    top_users = top_k_per_group(
        model.predictions(), ["item_id"], ["score", "weight"], "user_id", size
    )
    return top_users.select(
        "item_id", "rank", "user_id", "score", F.col("weight").cast("bigint")
    )


def find_related_movies(
    cooccurrence: DataFrame, movies: DataFrame, size: int = 10
) -> DataFrame:
    """Return each movie's top neighbours by co-occurrence count, with titles where known."""
    titles = movies.select(F.col("item_id").alias("item_b"), "title")
    return (
        lookup_join(top_k_neighbours(cooccurrence, size), titles, "item_b", how="left")
        .select("item_a", "rank", "item_b", "cooc", "title")
        .toDF("item_id", "rank", "other_id", "cooc", "other_title")
    )
