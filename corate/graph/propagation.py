"""PageRank centrality and label propagation on the co-occurrence graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.operators.cooccurrence import (
    build_cooccurrence_matrix,
    symmetrize,
    drop_diagonal,
    count_shared_raters,
)
from corate.scale.iteration import carrier, iterate
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize
from corate.scale.sizing import measure_size


def pagerank(
    matrix: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``(item_id, centrality)`` using PageRank weighted by co-occurrence counts.

    The graph is undirected, so the only dangling nodes are isolated movies. They all have the same
    rank, so their contribution is computed from their count alone, without scanning the data.
    """
    cells = materialize(
        build_cooccurrence_matrix(matrix).withColumn("cooc", F.col("cooc") * 1.0)
    )
    strength = F.sum(F.when(F.col("item_a") != F.col("item_b"), F.col("cooc"))).alias(
        "strength"
    )
    movies = materialize(cells.groupBy("item_a").agg(strength))
    connected_movies = movies.filter(F.col("strength").isNotNull())
    num_movies = max(1, movies.count())
    initial_ranks = connected_movies.withColumn("value", F.lit(1 / num_movies))
    size = measure_size(initial_ranks)
    base_ranks = [1 / num_movies]
    for _ in range(iterations):
        base_ranks.append(
            (1 - damping + damping * (num_movies - size.rows) * base_ranks[-1])
            / num_movies
        )

    with carrier(drop_diagonal(cells), "item_a", "item_b", size) as propagate:

        def update_ranks(ranks: DataFrame, iteration: int) -> DataFrame:
            incoming_rank = F.sum(F.col("value") * F.col("cooc") / F.col("strength"))
            return (
                propagate(ranks)
                .groupBy("item_b")
                .agg(F.sum("cooc"), base_ranks[iteration] + damping * incoming_rank)
                .toDF("item_a", "strength", "value")
            )

        ranks = iterate(initial_ranks, update_ranks, iterations)
    centrality = F.coalesce("value", F.lit(base_ranks[-1]))
    return movies.join(ranks, "item_a", "left").select(
        F.col("item_a").alias("item_id"), centrality.alias("centrality")
    )


def communities(matrix: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``(item_id, community_id, community_size)`` using synchronous label propagation.

    Votes are weighted by shared rater count. Each movie has a self-loop with its maximum edge
    weight, which prevents labels from oscillating between two movies.
    """
    edges = materialize(symmetrize(count_shared_raters(matrix)))
    max_weights = (
        edges.select("item_a", "raters")
        .union(matrix.select("item_id", F.lit(1)))
        .groupBy("item_a")
        .agg(F.max("raters").alias("raters"))
    )
    self_loops = materialize(max_weights).select(
        "item_a", F.col("item_a").alias("label"), "raters"
    )
    initial_labels = self_loops.drop("raters")
    with carrier(
        edges.union(self_loops), "item_a", "item_b", measure_size(initial_labels)
    ) as propagate:

        def update_labels(labels: DataFrame, _iteration: int) -> DataFrame:
            votes = (
                propagate(labels)
                .groupBy("item_b", "label")
                .agg(F.sum("raters").alias("votes"))
            )
            top_label = F.min(F.struct(-F.col("votes"), "label"))["label"]
            return votes.groupBy("item_b").agg(top_label).toDF("item_a", "label")

        labels = iterate(initial_labels, update_labels, iterations).toDF(
            "item_id", "community_id"
        )
    sizes = labels.groupBy("community_id").agg(F.count("*").alias("community_size"))
    return lookup_join(labels, sizes, "community_id")
