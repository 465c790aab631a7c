"""Cost-based choice of block and slice counts for a :class:`~corate.operators.grid.Grid`.

More blocks increase replication of the matrix columns, and more slices that of the ratings. A
sparse matrix is best partitioned by blocks alone, a dense one by both. The choice is made from
log2-bucketed histograms, which have at most a few thousand rows regardless of input size.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket, sum_or_zero
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize
from corate.scale.sizing import broadcast_if_small, measure_size, estimate_task_count
from corate.scale.tiling import count_rows_per_join_key

# Target average number of terms per cell. Also caps one user's terms in a cell, and the
# replicated entries of one column that a single task writes.
CELL_TERMS = 8_000_000
# Upper limit on the expected length of a neighbour array.
MAX_ARRAY = 500_000
# Overhead of one shuffled row, measured in array entries.
_ROW_COST = 10
# Approximate maximum fraction of a block's terms from one cluster of co-located users.
_CLUSTER_SHARE = 1 / 16


@dataclass(frozen=True)
class GridShape:
    """A grid of ``blocks`` by ``slices`` cells, processed by ``tasks`` tasks.

    ``heavy_users`` are skewed users who would exceed a cell's capacity alone. ``busy_columns`` are
    hot columns whose replication must be split across tasks. Each is ``None`` if there are none.
    ``needed_share`` is the fraction of the weights that joins to any rating. ``is_routed`` says
    whether it is cheaper to route a column to the blocks that need it than to replicate it to all.
    """

    blocks: int
    slices: int
    tasks: int
    heavy_users: DataFrame | None
    busy_columns: DataFrame | None
    needed_share: float
    is_routed: bool


def choose_shape(ratings: DataFrame, weights: DataFrame) -> GridShape:
    """Choose the shape with the lowest shuffle cost among those with enough cells.

    ``ratings`` and ``weights`` are the two inputs of the product, with join key ``item_b``.
    """
    movies = count_rows_per_join_key(ratings, weights, ["item_b"]).toDF(
        "item_b", "raters", "neighbours"
    )
    size_buckets, totals = _profile_factors(movies, ratings, weights)
    total_work = (
        sum(b.movies * b.raters * b.neighbours for b in size_buckets)
        + _ROW_COST * totals.ratings
    )
    num_tasks = estimate_task_count(ratings.sparkSession, total_work, CELL_TERMS)
    num_cells = max(num_tasks, math.ceil(total_work / CELL_TERMS))
    max_column_length = max((b.max_neighbours for b in size_buckets), default=1)

    user_loads, load_buckets = None, []
    if totals.longest_history * (max_column_length + _ROW_COST) > CELL_TERMS:
        user_loads = materialize(_find_skewed_users(ratings, movies))
        load_histogram = user_loads.groupBy("slices_needed").agg(
            F.sum("terms").alias("terms")
        )
        load_buckets = load_histogram.collect()

    def estimate_shuffle_cost(num_slices: int) -> float:
        replication_cost = _estimate_replication_cost(
            size_buckets, num_cells / num_slices, num_slices
        )
        excluded_terms = sum(
            b.terms for b in load_buckets if b.slices_needed > num_slices
        )
        return replication_cost + _ROW_COST * (
            totals.ratings * num_slices + excluded_terms
        )

    best_num_slices = min(
        (2**exponent for exponent in range(num_cells.bit_length())),
        key=estimate_shuffle_cost,
    )
    num_slices = max(best_num_slices, math.ceil(max_column_length / MAX_ARRAY))
    num_blocks = math.ceil(num_cells / num_slices)

    skewed_users = hot_columns = None
    if any(b.slices_needed > num_slices for b in load_buckets):
        over_capacity = user_loads.filter(F.col("slices_needed") > num_slices)
        skewed_users = over_capacity.select("user_id")
    if any(
        min(num_blocks, b.max_raters) * b.max_neighbours > CELL_TERMS
        for b in size_buckets
    ):
        hot_columns = materialize(_find_hot_columns(movies, num_blocks))
        hot_columns = broadcast_if_small(hot_columns, measure_size(hot_columns))
    needed_entries = sum(b.movies * b.neighbours for b in size_buckets)
    routing_savings = num_blocks * needed_entries - _estimate_replication_cost(
        size_buckets, num_blocks, num_slices
    )
    is_routed = routing_savings > max(CELL_TERMS, num_blocks * needed_entries / 4)
    needed_share = needed_entries / max(1, totals.weights)
    return GridShape(
        num_blocks,
        num_slices,
        num_tasks,
        skewed_users,
        hot_columns,
        needed_share,
        is_routed,
    )


def assign_clustered_blocks(
    ratings: DataFrame, weights: DataFrame, num_blocks: int
) -> DataFrame:
    """Materialize the ratings with a ``block`` that co-locates users with the same longest column.

    That column, and many of their others, are then shuffled once per cluster, regardless of the
    number of blocks. Oversized clusters, such as a popular movie's raters, are salted by user id.
    """
    column_lengths = weights.groupBy("item_b").agg(F.count("*").alias("neighbours"))
    longest_column = F.max(F.struct("neighbours", "item_b"))["item_b"]
    terms = sum_or_zero("neighbours") + _ROW_COST * F.count("*")
    users = materialize(
        lookup_join(
            ratings.select("user_id", "item_b"), column_lengths, "item_b", how="left"
        )
        .groupBy("user_id")
        .agg(longest_column.alias("cluster"), terms.alias("terms"))
    )
    terms_per_salt = (
        users.agg(sum_or_zero("terms")).first()[0] / num_blocks * _CLUSTER_SHARE
    )
    num_salts = F.ceil(F.sum("terms") / terms_per_salt).alias("pieces")
    large_clusters = users.groupBy("cluster").agg(num_salts).filter(F.col("pieces") > 1)
    salt = hash_bucket(F.coalesce("pieces", F.lit(1)), "user_id")
    user_blocks = lookup_join(users, large_clusters, "cluster", how="left").select(
        "user_id", hash_bucket(num_blocks, "cluster", salt).alias("block")
    )
    return materialize(
        lookup_join(ratings, user_blocks, "user_id", how="left").fillna({"block": 0})
    )


def _estimate_replication_cost(
    size_buckets: list[Row], num_blocks: float, num_slices: int
) -> float:
    """Estimate the cost of replicating each column's slices to the blocks that hold its raters."""
    return sum(
        b.movies
        * min(num_blocks, b.raters)
        * (b.neighbours + _ROW_COST * min(num_slices, b.neighbours))
        for b in size_buckets
    )


def _profile_factors(
    movies: DataFrame, ratings: DataFrame, weights: DataFrame
) -> tuple[list[Row], Row]:
    """Collect the movie size histogram and the totals of both inputs in one job."""
    size_buckets = movies.groupBy(
        F.floor(F.log2("raters")), F.floor(F.log2("neighbours"))
    ).agg(
        F.count("*").alias("movies"),
        *(F.avg(name).alias(name) for name in ("raters", "neighbours")),
        *(F.max(name).alias(f"max_{name}") for name in ("raters", "neighbours")),
    )
    history_lengths = ratings.groupBy("user_id").agg(F.count("*").alias("history"))
    weight_count = weights.agg(F.count("*").alias("weights"))
    totals = history_lengths.unionByName(weight_count, allowMissingColumns=True).agg(
        sum_or_zero("history").alias("ratings"),
        F.coalesce(F.max("history"), F.lit(0)).alias("longest_history"),
        F.max("weights").alias("weights"),
    )
    rows = size_buckets.unionByName(totals, allowMissingColumns=True).collect()
    return [row for row in rows if row.movies], next(
        row for row in rows if not row.movies
    )


def _find_skewed_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find users whose terms need multiple slices, rounding the slice count up to a power of two.

    A user's ratings are replicated to every slice, so the count is infinite if the ratings alone
    fill a cell.
    """
    terms = sum_or_zero(F.col("neighbours").cast("double"))
    capacity = CELL_TERMS - _ROW_COST * F.count("*")
    slices_needed = F.when(
        capacity > 0, F.pow(2, F.ceil(F.log2(terms / capacity)))
    ).otherwise(math.inf)
    return (
        lookup_join(ratings, movies.drop("raters"), "item_b", how="left")
        .groupBy("user_id")
        .agg(terms.alias("terms"), slices_needed.alias("slices_needed"))
        .filter(F.col("slices_needed") > 1)
    )


def _find_hot_columns(movies: DataFrame, num_blocks: int) -> DataFrame:
    """Find the hot keys of the tiled join between columns and the blocks that need them."""
    num_replicas = F.least("raters", F.lit(num_blocks))
    left_splits = F.least(
        F.ceil(num_replicas * F.col("neighbours") / CELL_TERMS), num_replicas
    )
    right_splits = F.ceil(F.col("neighbours") / CELL_TERMS)
    return movies.filter(left_splits * right_splits > 1).select(
        "item_b",
        left_splits.cast("int").alias("left_pieces"),
        right_splits.cast("int").alias("right_pieces"),
    )
