"""Recommendations by a random walk with restart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corate.operators.cooccurrence import symmetrize, count_shared_raters
from corate.operators.ranking import LIST_SIZE, top_k_neighbours, top_k
from corate.operators.scoring import filter_scores, score_unseen_items
from corate.scale.iteration import iterate
from corate.scale.lookup import prepare_lookup_join
from corate.scale.scratch import materialize


def random_walk_lists(
    matrix: DataFrame,
    k: int = LIST_SIZE,
    num_neighbours: int = 10,
    steps: int = 4,
    restart_prob: float = 0.3,
) -> DataFrame:
    """Return each user's top ``k`` unrated movies as ``(user_id, rank, item_id, mass)``.

    The walk is linear in its initial distribution, so it runs once per movie instead of once per
    user. A user's probability mass is the mean over the walks starting from their rated movies.
    """
    walk_probs = _walk_from_every_movie(matrix, num_neighbours, steps, restart_prob)
    binary_ratings = matrix.withColumn("rating", F.lit(1.0))
    scores = score_unseen_items(
        walk_probs.withColumnRenamed("mass", "cooc"), binary_ratings, k, average=False
    )
    return (
        top_k(filter_scores(scores, 0.0), k)
        .join(matrix.groupBy("user_id").count(), "user_id")
        .select(
            "user_id",
            "rank",
            "item_id",
            (F.col("score") / F.col("count")).alias("mass"),
        )
    )


def _walk_from_every_movie(
    matrix: DataFrame, num_neighbours: int, steps: int, restart_prob: float
) -> DataFrame:
    """Return ``(item_a, item_b, mass)``: the probability that a walk from b ends at a."""
    nearest = top_k_neighbours(
        symmetrize(count_shared_raters(matrix)), num_neighbours, "raters"
    )
    prob = F.col("raters") / F.sum("raters").over(Window.partitionBy("item_a"))
    transitions = materialize(
        nearest.select("item_a", "item_b", prob).toDF("item_a", "to", "chance")
    )
    origins = transitions.select("item_a", F.col("item_a").alias("item_b")).distinct()
    join_transitions = prepare_lookup_join(transitions)

    def advance_walk(distribution: DataFrame, _iteration: int) -> DataFrame:
        outgoing_mass = (1 - restart_prob) * F.col("mass") * F.col("chance")
        return (
            origins.withColumn("mass", F.lit(restart_prob))
            .union(
                join_transitions(distribution, "item_a").select(
                    "to", "item_b", outgoing_mass
                )
            )
            .groupBy("item_a", "item_b")
            .agg(F.sum("mass").alias("mass"))
        )

    return iterate(
        origins.withColumn("mass", F.lit(1.0)), advance_walk, steps, store_every=1
    )
