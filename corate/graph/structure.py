"""Connected components of the movie graph and the bipartite k-core of the rating matrix."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.graph.components import component_representatives, connected_components
from corate.operators.cooccurrence import count_shared_raters
from corate.scale.lookup import lookup_join, prepare_lookup_join
from corate.scale.scratch import (
    RollingCheckpoint,
    materialize,
    materialize_scoped,
    scratch_scope,
)

# Interval, in k-core peeling iterations, at which chains of removals are resolved in one step.
STEPS_PER_LEAP = 6


def find_movie_components(matrix: DataFrame, min_raters: int = 2) -> DataFrame:
    """Find connected components of movies linked by at least ``min_raters`` shared raters."""
    edges = (
        count_shared_raters(matrix).filter(F.col("raters") >= min_raters).drop("raters")
    )
    components = connected_components(
        materialize(edges), matrix.select("item_id").distinct()
    )
    return components.toDF("item_id", "component_id", "component_size")


def dense_core(
    matrix: DataFrame, min_movies: int = 5, min_raters: int = 5
) -> DataFrame:
    """Return the largest submatrix in which every user and movie meets its minimum rating count.

    ``matrix`` must be materialized. Degrees are counted once and stored as slack above the minimum
    (the ``spare`` column). Each iteration removes users and movies with negative slack and
    subtracts only their edges from the remaining nodes' slack.
    """
    cells = matrix.select(
        "user_id", "item_id", "rating", _node("user_id"), _node("item_id")
    )
    join_core = prepare_lookup_join(
        materialize_scoped(
            matrix.sparkSession, lambda: _core_nodes(cells, min_movies, min_raters)
        )
    )
    for endpoint in ("user_id_node", "item_id_node"):
        cells = join_core(cells, endpoint, how="left_semi", columns=(endpoint,))
    return cells.select("user_id", "item_id", "rating")


def _node(key: str) -> Column:
    """Build a prefixed string ID so users and movies share a namespace regardless of ID type."""
    return F.concat(F.lit(key[0]), F.col(key).cast("string")).alias(f"{key}_node")


def _core_nodes(cells: DataFrame, min_movies: int, min_raters: int) -> DataFrame:
    spark, slack = cells.sparkSession, F.col("spare")
    pairs = cells.select("user_id_node", "item_id_node").toDF("node", "neighbour")
    edges = pairs.union(pairs.select("neighbour", "node"))
    min_degree = F.when(F.col("node").startswith("u"), min_movies).otherwise(min_raters)
    checkpoint = RollingCheckpoint(spark)
    nodes = checkpoint.store(
        edges.groupBy("node").agg((F.count("*") - min_degree).alias("spare"))
    )
    for step in count(1):
        to_remove = nodes.filter(slack < 0).select("node")
        if to_remove.isEmpty():
            break
        with scratch_scope(spark):
            if step % STEPS_PER_LEAP == 0:
                to_remove = to_remove.union(_find_cascading_removals(nodes, edges))
            join_removed = prepare_lookup_join(to_remove)
            decrements = join_removed(edges, "node", how="left_semi").select(
                "neighbour", F.lit(None)
            )
            nodes = checkpoint.store(
                join_removed(nodes, "node", how="left_anti")
                .union(decrements)
                .groupBy("node")
                .agg((F.max(slack) - F.count_if(slack.isNull())).alias("spare"))
                .dropna()
            )
    return nodes.select("node")


def _find_cascading_removals(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Find nodes with no slack that connect, via other such nodes, to one with negative slack."""
    at_risk = nodes.filter(F.col("spare") <= 0)
    join_at_risk = prepare_lookup_join(at_risk.select("node"))
    subgraph = edges.filter(F.col("node") < F.col("neighbour"))
    for endpoint in edges.columns:
        subgraph = join_at_risk(
            subgraph, endpoint, how="left_semi", columns=(endpoint,)
        )
    roots = component_representatives(materialize(subgraph))
    roots_to_remove = (
        roots.join(at_risk.filter(F.col("spare") < 0), "node")
        .select("leader")
        .distinct()
    )
    return lookup_join(roots, roots_to_remove, "leader", how="left_semi").select("node")
