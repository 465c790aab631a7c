"""Exact top-k maximum inner product search, without scoring every user-movie pair.

A dot product is at most the product of both norms. Movies are therefore sorted by norm into
*bands*. The first band gives each user an initial top k. A later band is searched for that user
only if its largest-norm movie could still enter the top k (Teflioudi et al., SIGMOD 2015). One
task multiplies one block of users with one band, and both have a bounded size.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import clip, hash_bucket
from corate.functions.vectors import norm
from corate.operators.ranking import LIST_SIZE, top_k_per_group
from corate.operators.scoring import exclude_seen
from corate.scale.numbering import number_rows
from corate.scale.scratch import materialize
from corate.scale.tiling import tiled_join

BAND_MOVIES = 2048
BLOCK_USERS = 2048
# Norms are compared on a logarithmic scale with this many buckets per doubling.
_GRADES_PER_DOUBLING = 4
_SHORTEST_LENGTH = 2.0**-128


def top_k_by_dot_product(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame,
    length: int,
    k: int = LIST_SIZE,
) -> DataFrame:
    """Return ``(user_id, rank, item_id, affinity)``: each user's top ``k`` not in ``seen``."""
    ordered = number_rows(movies, [F.desc(norm("vector", length)), "item_id"], "place")
    bands = materialize(
        ordered.withColumn("band", F.floor((F.col("place") - 1) / BAND_MOVIES))
    )
    num_blocks = max(1, math.ceil(users.count() / BLOCK_USERS))
    queries = users.join(seen.groupBy("user_id").count(), "user_id", "left").select(
        "user_id",
        "vector",
        hash_bucket(num_blocks, "user_id").alias("block"),
        (k + F.coalesce("count", F.lit(0))).alias("depth"),
    )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        ranked = top_k_per_group(
            exclude_seen(candidates, seen), ["user_id"], ["affinity"], "item_id", k
        )
        return ranked.select("user_id", "rank", "item_id", "affinity")

    no_threshold = F.lit(-math.inf)
    initial_queries = queries.withColumns(
        {"band": F.lit(0).cast("bigint"), "bar": no_threshold}
    )
    initial_top_k = materialize(select_top_k(_search_bands(initial_queries, bands)))
    thresholds = initial_top_k.filter(F.col("rank") == k).select(
        "user_id", F.col("affinity").alias("bar")
    )
    with_thresholds = queries.join(thresholds, "user_id", "left").withColumn(
        "bar", F.coalesce("bar", no_threshold)
    )
    last_band = _last_band_to_search(bands, length)
    remaining_queries = with_thresholds.filter(last_band > 0).withColumn(
        "band", F.explode(F.sequence(F.lit(1), last_band))
    )
    return select_top_k(
        initial_top_k.drop("rank").unionByName(_search_bands(remaining_queries, bands))
    )


def _last_band_to_search(bands: DataFrame, length: int) -> Column:
    """Return the last band where a user's ``vector`` could score above the threshold ``bar``."""

    def bucketize_norm(value: Column) -> Column:
        clipped = clip(value, _SHORTEST_LENGTH, 1 / _SHORTEST_LENGTH)
        return F.floor(_GRADES_PER_DOUBLING * F.log2(clipped / _SHORTEST_LENGTH)).cast(
            "int"
        )

    vector_norm = norm("vector", length)
    threshold = F.col("bar")
    last_band_by_bucket = dict(
        bands.groupBy(bucketize_norm(vector_norm)).agg(F.max("band")).collect()
    )
    last_bands = [0] * (max(last_band_by_bucket, default=0) + 2)
    for bucket in reversed(range(len(last_bands) - 1)):
        last_bands[bucket] = last_band_by_bucket.get(bucket, last_bands[bucket + 1])
    required_norm = (
        F.when(threshold < 0, 0.0)
        .when(vector_norm == 0, math.inf)
        .otherwise(threshold / vector_norm)
    )
    return F.get(F.lit(last_bands), bucketize_norm(required_norm)).cast("bigint")


def _search_bands(queries: DataFrame, bands: DataFrame) -> DataFrame:
    """For each query row, return the top ``depth`` movies in its ``band`` scoring above ``bar``."""

    def score_tile(users: pa.Table, movies: pa.Table) -> pa.Table:
        user_vectors, movie_vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
            for table in (users, movies)
        )
        scores = user_vectors @ movie_vectors.T
        thresholds = users["bar"].to_numpy()
        has_candidates = scores.max(axis=1) > thresholds
        users, scores, thresholds = (
            users.filter(has_candidates),
            scores[has_candidates],
            thresholds[has_candidates],
        )
        result_counts = np.minimum(
            (scores > thresholds[:, None]).sum(axis=1), users["depth"].to_numpy()
        )
        user_indices, ranks = np.nonzero(
            np.arange(len(movies)) < result_counts[:, None]
        )
        movie_indices = np.argsort(-scores, axis=1)[user_indices, ranks]
        columns = [
            users["user_id"].take(user_indices),
            movies["item_id"].take(movie_indices),
            scores[user_indices, movie_indices],
        ]
        return pa.table(columns, names=["user_id", "item_id", "affinity"])

    queries, tile_keys = materialize(queries), ["block", "band"]
    tiles = materialize(queries.select(*tile_keys).distinct())
    candidates = tiled_join(tiles, bands, ["band"], ("block", "item_id"))
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, *tile_keys).groupBy(*tile_keys)
        for df in (queries, candidates)
    )
    dtypes = dict(queries.dtypes + bands.dtypes)
    schema = (
        f"user_id {dtypes['user_id']}, item_id {dtypes['item_id']}, affinity double"
    )
    return left.cogroup(right).applyInArrow(score_tile, schema)
