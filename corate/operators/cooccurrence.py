"""The co-occurrence matrix: C(a, b) sums, over users, events for a times events for b.

Two strategies give the same result. Short histories are self-joined: the upper triangle
(``item_a <= item_b``) is aggregated map-side, shuffled and symmetrized. For long histories that
would shuffle many times the input size, so each movie's row is aggregated locally instead.
Both weight repeated events by their count, and neither truncates a history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.operators.grid import Grid
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize
from corate.scale.tiling import Tiling, tiled_join, tiled_self_join

# Minimum pairs per rating and total pairs at which row-wise aggregation outperforms the self-join.
LONG_HISTORY = 32
MANY_PAIRS = 30_000_000
# Rows are summed as doubles, which represent integers exactly up to this limit.
_EXACT_IN_DOUBLES = 2**52


def build_corated_pairs(matrix: DataFrame, *value_cols: str) -> DataFrame:
    """Return ``(user_id, item_a, item_b)`` for each pair of movies a user rated, lower id first.

    Each of ``value_cols`` is included for both movies, as ``<name>_a`` and ``<name>_b``. A skewed
    user's pairs are spread over many tasks. Aggregate the result rather than materializing it.
    """
    cells = matrix.select("user_id", F.col("item_id").alias("item"), *value_cols)
    return tiled_self_join(cells, ["user_id"], "item")


def symmetrize(cells: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add ``(b, a)`` for each ``(a, b)`` matching ``condition`` (default: off-diagonal rows)."""
    a = F.col("item_a")
    b = F.col("item_b")
    flipped = F.col("flipped")
    flip_flags = F.when(
        a != b if condition is None else condition, F.lit([False, True])
    )
    return (
        cells.withColumn("flipped", F.explode(flip_flags.otherwise(F.lit([False]))))
        .withColumns(
            {
                "item_a": F.when(flipped, b).otherwise(a),
                "item_b": F.when(flipped, a).otherwise(b),
            }
        )
        .drop("flipped")
    )


def build_item_pairs(matrix: DataFrame, tiling: Tiling | None = None) -> DataFrame:
    """Return ``(user_id, item_a, item_b, pairs)``: per-user contributions to cells with a <= b."""
    cells = matrix.select("user_id", F.col("item_id").alias("item"), "rating_rows")
    tiling = tiling or Tiling.for_self_join(cells, ["user_id"])
    pair_count = F.col("rating_rows_a") * F.col("rating_rows_b")
    joined = tiling.self_join(cells, "item", diagonal=True)
    return joined.select("user_id", "item_a", "item_b", pair_count.alias("pairs"))


def count_cooccurrence(pairs: DataFrame) -> DataFrame:
    """Sum :func:`build_item_pairs` into the full symmetric matrix ``(item_a, item_b, cooc)``."""
    return symmetrize(
        pairs.groupBy("item_a", "item_b").agg(F.sum("pairs").alias("cooc"))
    )


def prune_cooccurrence(cooccurrence: DataFrame, threshold: int = 0) -> DataFrame:
    """Keep the cells whose count is strictly above the threshold."""
    return cooccurrence.filter(F.col("cooc") > threshold)


def build_cooccurrence_matrix(matrix: DataFrame, threshold: int = 0) -> DataFrame:
    """Build the pruned co-occurrence matrix from a materialized rating matrix."""
    tiling = Tiling.for_self_join(matrix, ["user_id"])
    has_long_histories = tiling.matches >= max(
        MANY_PAIRS, LONG_HISTORY * tiling.left_rows
    )
    if has_long_histories and _trace(matrix) < _EXACT_IN_DOUBLES:
        return prune_cooccurrence(_count_by_rows(matrix, threshold), threshold)
    return prune_cooccurrence(
        count_cooccurrence(build_item_pairs(matrix, tiling)), threshold
    )


def build_cooccurrence_columns(
    matrix: DataFrame, movies: DataFrame, threshold: int = 0
) -> DataFrame:
    """Return at least the :func:`build_cooccurrence_matrix` cells with ``item_b`` in ``movies``.

    Individual columns cannot exploit symmetry, so the full matrix is built if the requested
    movies account for most ratings.
    """
    cells = matrix.select("user_id", "item_id", "rating_rows")
    requested = lookup_join(
        cells, movies.select("item_id").distinct(), "item_id", how="left_semi"
    )
    if 2 * requested.count() > cells.count():
        return build_cooccurrence_matrix(matrix, threshold)
    left = cells.toDF("user_id", "item_a", "a")
    right = requested.toDF("user_id", "item_b", "b")
    pairs = tiled_join(left, right, ["user_id"], ("item_a", "item_b"))
    counts = pairs.groupBy("item_a", "item_b").agg(
        F.sum(F.col("a") * F.col("b")).alias("cooc")
    )
    return prune_cooccurrence(counts, threshold)


def _trace(matrix: DataFrame) -> float:
    """Return the trace of the co-occurrence matrix, an upper bound on every cell."""
    return matrix.agg(F.sum(F.pow("rating_rows", 2))).first()[0]


def _count_by_rows(matrix: DataFrame, threshold: int) -> DataFrame:
    """Sum the histories of each movie's raters, on a grid with users and movies transposed.

    The grid excludes movies with too many raters for one task. Their counts with all other movies
    follow by symmetry. Their pairs with each other repeat so often that a self-join is cheap.
    """
    cells = matrix.select("item_id", "user_id", "rating_rows")
    histories = cells.toDF("item_a", "item_b", "cooc")
    grid = Grid.lay_out(histories, cells.toDF("user_id", "item_id", "rating"))
    sums = grid.sums(average=False, skip_rated=False, at_least=threshold + 1)
    counts = sums.select("user_id", "item_id", F.col("score").cast("bigint")).toDF(
        *histories.columns
    )
    if grid.heavy is None:
        return counts
    skewed_ratings = materialize(
        grid.heavy.select("user_id", "item_id", "rating").toDF(*cells.columns)
    )
    popular_flags = (
        skewed_ratings.select("item_id", F.lit(True))
        .toDF("item_b", "is_popular")
        .distinct()
    )
    counts = symmetrize(
        lookup_join(counts, popular_flags, "item_b", how="left"), F.col("is_popular")
    ).drop("is_popular")
    return counts.unionByName(count_cooccurrence(build_item_pairs(skewed_ratings)))


def count_shared_raters(matrix: DataFrame) -> DataFrame:
    """Count the distinct users who rated both movies, as ``(item_a, item_b, raters)``, a < b."""
    return (
        build_corated_pairs(matrix)
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("raters"))
    )


def drop_diagonal(cells: DataFrame) -> DataFrame:
    """Drop the cells that pair a movie with itself."""
    return cells.filter(F.col("item_a") != F.col("item_b"))


def deduplicate_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate a stored matrix on ``(item_a, item_b)``, keeping the highest count."""
    return cells.groupBy("item_a", "item_b").agg(F.max("cooc").alias("cooc"))


def sum_counts(cells: DataFrame) -> DataFrame:
    """Sum a union of matrices and deltas by cell, dropping cells whose total is zero."""
    totals = cells.groupBy("item_a", "item_b").agg(F.sum("cooc").alias("cooc"))
    return totals.filter(F.col("cooc") != 0)


def compute_cooccurrence_delta(matrix: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the delta to C from adding ``changes.rating_rows`` events, negative for deletions.

    Returns ``(item_a, item_b, cooc)`` for the cells that change. ``matrix`` only needs to contain
    the affected users, and only pairs involving a changed movie are generated.
    """
    event_count, zero = F.col("rating_rows"), F.lit(0)
    cells = materialize(
        matrix.select(
            "user_id", "item_id", event_count.alias("old"), zero.alias("step")
        )
        .union(changes.select("user_id", "item_id", zero, event_count))
        .groupBy("user_id", "item_id")
        .agg(
            F.sum("old").alias("old"), F.sum(F.col("old") + F.col("step")).alias("new")
        )
    )
    changed = cells.filter(F.col("old") != F.col("new")).toDF(
        "user_id", "a", "old_a", "new_a"
    )
    histories = cells.toDF("user_id", "b", "old_b", "new_b")
    pairs = tiled_join(changed, histories, ["user_id"], ("a", "b"))
    # Deduplicate pairs of two changed movies, which the join produces once in each order.
    unique_pairs = pairs.filter(
        (F.col("old_b") == F.col("new_b")) | (F.col("a") <= F.col("b"))
    )
    deltas = unique_pairs.select(
        F.least("a", "b").alias("item_a"),
        F.greatest("a", "b").alias("item_b"),
        (F.col("new_a") * F.col("new_b") - F.col("old_a") * F.col("old_b")).alias(
            "cooc"
        ),
    )
    return symmetrize(sum_counts(deltas))
