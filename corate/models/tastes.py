"""Taste segments: users clustered by the genres they rate.

Profiles and centroids are sparse tables with a row per genre, so genres may be free text. Spark ML
k-means runs on a fixed-width count sketch of each profile. The sketch approximately preserves
distances, and is exact if the number of genres does not exceed its width. Centroids are then
computed from the original profiles in each cluster, and users are assigned by exact distance.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket, snap_to_zero, sum_or_zero
from corate.operators.ratings import explode_movie_genres
from corate.scale.lookup import lookup_join
from corate.scale.numbering import number_rows
from corate.scale.scratch import materialize

SKETCH_WIDTH = 64

# Round squared distances to this many decimals so that ties do not depend on summation order.
_TIE_DECIMALS = 13


def build_genre_profiles(matrix: DataFrame, movies: DataFrame) -> DataFrame:
    """Materialize each user's vote total and genre shares as ``(user_id, votes, genre, share)``."""
    genre_counts = materialize(
        lookup_join(matrix, explode_movie_genres(movies), "item_id")
        .groupBy("user_id", "genre")
        .count()
    )
    totals = genre_counts.groupBy("user_id").agg(F.sum("count").alias("votes"))
    share = (F.col("count") / F.col("votes")).alias("share")
    profiles = lookup_join(genre_counts, totals, "user_id").select(
        "user_id", "votes", "genre", share
    )
    return materialize(profiles)


def fit_centroids(profiles: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Fit up to ``num_clusters`` centroids as ``(cluster_id, genre, share)``, omitting zeros."""
    sketches = materialize(_sketch_profiles(profiles))
    assignments = sketches.select("user_id", F.lit(0).alias("cluster_id"))
    if not sketches.isEmpty():
        features = sketches.withColumn("features", array_to_vector("sketch"))
        kmeans = KMeans(
            k=num_clusters, maxIter=15, tol=1e-3, seed=1, predictionCol="cluster_id"
        )
        assignments = materialize(
            kmeans.fit(features).transform(features).select(*assignments.columns)
        )
    totals = (
        lookup_join(profiles, assignments, "user_id")
        .groupBy("cluster_id", "genre")
        .sum("share")
    )
    return lookup_join(
        totals, assignments.groupBy("cluster_id").count(), "cluster_id"
    ).select(
        "cluster_id", "genre", (F.col("sum(share)") / F.col("count")).alias("share")
    )


def assign_clusters(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``(user_id, votes, cluster_id, distance)`` for each profile's nearest centroid."""
    share = F.col("share")
    cluster_col = F.col("cluster_id")
    squared_norms = dict(
        centroids.groupBy(cluster_col).agg(F.sum(share * share)).collect()
    ) or {0: 0.0}
    centroid_cols = (
        sum_or_zero(F.when(cluster_col == i, share)).alias(f"centre_{i}")
        for i in squared_norms
    )

    def distance_to(cluster_id: int) -> Column:
        dot_product = sum_or_zero(share * F.col(f"centre_{cluster_id}"))
        squared_distance = (
            squared_norms[cluster_id] + F.sum(share * share) - 2 * dot_product
        )
        return F.struct(
            F.round(squared_distance, _TIE_DECIMALS).alias("order"),
            F.lit(cluster_id).alias("cluster_id"),
            F.sqrt(snap_to_zero(squared_distance, 0.1**_TIE_DECIMALS)).alias(
                "distance"
            ),
        )

    return (
        lookup_join(
            profiles,
            centroids.groupBy("genre").agg(*centroid_cols),
            "genre",
            how="left",
        )
        .groupBy("user_id", "votes")
        .agg(F.array_min(F.array(*map(distance_to, squared_norms))).alias("nearest"))
        .select("user_id", "votes", "nearest.cluster_id", "nearest.distance")
    )


def _sketch_profiles(profiles: DataFrame) -> DataFrame:
    """Return ``(user_id, sketch)``, assigning genres to slots round-robin, most popular first."""
    user_counts = profiles.groupBy("genre").agg(F.count("*").alias("users"))
    genre_slots = number_rows(user_counts, [F.desc("users"), "genre"], "place").select(
        "genre",
        (F.col("place") % SKETCH_WIDTH).alias("slot"),
        (2 * hash_bucket(2, "genre") - 1).alias("sign"),
    )
    by_slot = lookup_join(profiles, genre_slots, "genre").groupBy("user_id", "slot")
    by_user = by_slot.agg(F.sum(F.col("sign") * F.col("share")).alias("value")).groupBy(
        "user_id"
    )
    sparse = by_user.agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("at")
    )
    all_slots = F.sequence(F.lit(0), F.lit(SKETCH_WIDTH - 1)).cast("array<bigint>")
    dense = F.transform(
        all_slots, lambda slot: F.coalesce(F.try_element_at("at", slot), F.lit(0.0))
    )
    return sparse.select("user_id", dense.alias("sketch"))
