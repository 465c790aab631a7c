"""Pattern mining on ratings: association rules, frequent pairs, and similar movies and users."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket
from corate.operators.cooccurrence import build_corated_pairs, symmetrize
from corate.operators.minhash import find_similar_sets
from corate.operators.ratings import count_movie_raters
from corate.scale.lookup import lookup_join, prepare_lookup_join
from corate.scale.numbering import number_rows
from corate.scale.scratch import materialize
from corate.scale.tiling import tiled_join, tiled_self_join

# A pair with this many sampled raters is estimated with a standard error of at most 10%.
MIN_SAMPLED_RATERS = 100
# Samples are sized so that a pair of independent movies gets this multiple of MIN_SAMPLED_RATERS.
SAMPLE_MARGIN = 3
_SAMPLING_BUCKETS = 2**30


def association_rules(
    matrix: DataFrame, min_support: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Mine association rules from frequent pairs and triples of movies.

    An itemset is frequent if it was rated by at least ``min_support`` users and by at least
    ``1 / support_divisor`` of all users.

    Uses Apriori (Agrawal and Srikant, VLDB 1994): a user's pairs are generated only from frequent
    movies, and their triples only from two frequent pairs with the same first movie.
    """
    num_users = matrix.select("user_id").distinct().count()
    is_frequent = F.col("support") >= max(
        min_support, math.ceil(num_users / support_divisor)
    )

    def find_frequent_itemsets(df: DataFrame, *item_cols: str) -> DataFrame:
        counts = df.groupBy(*item_cols).agg(F.count("*").alias("support"))
        return counts.filter(is_frequent)

    singletons = materialize(find_frequent_itemsets(matrix, "item_id"))
    user_pairs = build_corated_pairs(
        materialize(
            lookup_join(matrix, singletons, "item_id").select("user_id", "item_id")
        )
    )
    pairs = materialize(find_frequent_itemsets(user_pairs, "item_a", "item_b"))
    user_pairs = materialize(
        lookup_join(user_pairs, pairs, "item_a", "item_b", how="left_semi")
    )
    user_triples = tiled_self_join(user_pairs, ["user_id", "item_a"], "item_b")
    triples = materialize(
        find_frequent_itemsets(user_triples, "item_a", "item_b_a", "item_b_b")
    )
    triples = triples.toDF("x", "y", "z", "support")
    confidence = F.col("support") / F.col("given_support")
    lift = confidence * num_users / F.col("raters")
    return (
        lookup_join(
            _generate_rules(singletons, pairs, triples),
            singletons.toDF("item_id", "raters"),
            "item_id",
        )
        .withColumns({"confidence": confidence, "lift": lift})
        .select("given_ids", "item_id", "support", "confidence", "lift")
    )


def _generate_rules(
    singletons: DataFrame, pairs: DataFrame, triples: DataFrame
) -> DataFrame:
    """Return ``(given_ids, item_id, support, given_support)`` per itemset and consequent."""

    def build_rule(first: str, second: str, consequent: str) -> Column:
        antecedent = F.col(first).alias("item_a"), F.col(second).alias("item_b")
        return F.struct(*antecedent, F.col(consequent).alias("item_id"))

    rule_structs = F.array(
        build_rule("x", "y", "z"), build_rule("x", "z", "y"), build_rule("y", "z", "x")
    )
    pair_rules = lookup_join(
        symmetrize(pairs), singletons.toDF("item_a", "given_support"), "item_a"
    ).select(F.col("item_a").cast("string"), "item_b", "support", "given_support")
    antecedents = pairs.withColumnRenamed("support", "given_support")
    triple_rules = (
        lookup_join(
            triples.select(F.inline(rule_structs), "support"),
            antecedents,
            "item_a",
            "item_b",
        )
        .withColumn("given_ids", F.concat_ws(",", "item_a", "item_b"))
        .select("given_ids", "item_id", "support", "given_support")
    )
    return triple_rules.union(pair_rules)


def estimate_strong_pairs(matrix: DataFrame, min_raters: int = 20) -> DataFrame:
    """Return ``(item_a, item_b, estimate)`` for pairs with an estimated ``min_raters`` or more.

    Movies with fewer raters cannot be in such a pair and are pruned. Each remaining movie is paired
    with the more popular ones using a sample of its raters, at a rate that falls with popularity.
    If any of a movie's pairs is undersampled, its remaining raters are added to get exact counts.
    """
    num_users = matrix.agg(F.approx_count_distinct("user_id")).scalar()
    raters = F.col("raters")
    sample_rate = F.least(
        F.lit(1.0), SAMPLE_MARGIN * MIN_SAMPLED_RATERS * num_users / F.pow(raters, 2)
    )
    rater_counts = (
        count_movie_raters(matrix)
        .filter(raters >= min_raters)
        .withColumn("rate", sample_rate)
    )
    ranked_movies = materialize(
        number_rows(rater_counts, [F.desc("raters"), "item_id"], "place")
    )
    cells = lookup_join(
        matrix.select("user_id", "item_id"), ranked_movies.drop("raters"), "item_id"
    )
    is_sampled = (
        hash_bucket(_SAMPLING_BUCKETS, "user_id") < F.col("rate") * _SAMPLING_BUCKETS
    )

    def count_pairs_with_more_popular(left: DataFrame) -> DataFrame:
        right = cells.select("user_id", "item_id", "place").toDF(
            "user_id", "other", "other_place"
        )
        return (
            tiled_join(left, right, ["user_id"], ("place", "other_place"))
            .filter(F.col("other_place") < F.col("place"))
            .groupBy("item_id", "other", "rate", "place")
            .agg(F.count("*").alias("raters"))
        )

    sampled_counts = materialize(
        count_pairs_with_more_popular(cells.filter(is_sampled))
    )
    well_sampled = (
        sampled_counts.filter(raters >= MIN_SAMPLED_RATERS)
        .groupBy("item_id", "place")
        .count()
    )
    reliable_movies = well_sampled.filter(F.col("count") == F.col("place") - 1)
    sampled_movies = ranked_movies.filter((F.col("rate") < 1) & (F.col("place") > 1))
    undersampled = materialize(
        sampled_movies.join(reliable_movies, "item_id", "left_anti").select("item_id")
    )
    counts = sampled_counts.select(
        "item_id", "other", (raters / F.col("rate")).alias("estimate")
    )
    if not undersampled.isEmpty():
        join_undersampled = partial(prepare_lookup_join(undersampled), how="left_semi")
        unsampled_counts = count_pairs_with_more_popular(
            join_undersampled(cells.filter(~is_sampled), "item_id")
        )
        exact_counts = (
            join_undersampled(sampled_counts, "item_id")
            .union(unsampled_counts)
            .groupBy("item_id", "other")
            .sum("raters")
        )
        counts = join_undersampled(counts, "item_id", how="left_anti").union(
            exact_counts
        )
    pair_cols = "item_id", "other"
    return counts.filter(F.col("estimate") >= min_raters).select(
        F.least(*pair_cols).alias("item_a"),
        F.greatest(*pair_cols).alias("item_b"),
        "estimate",
    )


def similar_movies(
    matrix: DataFrame, threshold: float = 0.5, min_raters: int = 5
) -> DataFrame:
    """Return ``(item_a, item_b, jaccard)`` for movies with similar sets of raters."""
    movie_raters = matrix.select("item_id", "user_id").toDF("owner", "member")
    return find_similar_sets(movie_raters, threshold, min_raters).toDF(
        "item_a", "item_b", "jaccard"
    )


def similar_users(
    matrix: DataFrame, threshold: float = 0.7, min_movies: int = 10
) -> DataFrame:
    """Return ``(user_a, user_b, jaccard)`` for users with similar sets of rated movies."""
    histories = matrix.select("user_id", "item_id").toDF("owner", "member")
    return find_similar_sets(histories, threshold, min_movies).toDF(
        "user_a", "user_b", "jaccard"
    )
