"""Item-item similarity and association measures beyond raw co-occurrence counts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.calendar import to_micros
from corate.functions.numeric import clip, snap_to_zero
from corate.operators.cooccurrence import build_corated_pairs, count_shared_raters
from corate.operators.ranking import top_k_per_group
from corate.operators.ratings import (
    count_movie_raters,
    filter_timestamped_ratings,
    filter_valid_ratings,
)
from corate.scale.lookup import lookup_join, prepare_lookup_join
from corate.scale.numbering import number_rows
from corate.scale.scratch import materialize
from corate.scale.sizing import broadcast_if_small, measure_size

# The 99.9th percentile of the chi-squared distribution with one degree of freedom.
SIGNIFICANT_LLR = 10.83
HALF_LIFE = timedelta(days=90)
# Maximum length of a user history that is sorted in a single task.
MAX_SORTED_HISTORY = 100_000


def with_rater_counts(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Add ``raters_a`` and ``raters_b``, the rater count of each movie, as doubles."""
    rater_counts = count_movie_raters(matrix).select(
        "item_id", F.col("raters").cast("double")
    )
    join_rater_counts = prepare_lookup_join(rater_counts)
    for side in "ab":
        pairs = join_rater_counts(
            pairs, f"item_{side}", columns=(f"item_{side}", f"raters_{side}")
        )
    return pairs


def compute_cosine_weights(
    matrix: DataFrame, subset: DataFrame | None = None
) -> DataFrame:
    """Return ``(item_a, item_b, cosine)``: shared raters over the geometric mean of rater counts.

    Given a ``subset`` of complete user histories, return only its contribution to each cosine.
    """
    cosine = F.col("raters") / F.sqrt(F.col("raters_a") * F.col("raters_b"))
    pairs = with_rater_counts(
        count_shared_raters(matrix if subset is None else subset), matrix
    )
    return pairs.select("item_a", "item_b", cosine.alias("cosine"))


def find_significant_pairs(
    matrix: DataFrame, min_raters: int = 2, min_llr: float = SIGNIFICANT_LLR
) -> DataFrame:
    """Find pairs that co-occur more than expected by chance, using Dunning's log-likelihood ratio."""
    num_users = F.lit(float(matrix.select("user_id").distinct().count()))
    raters_ab = F.col("raters")
    raters_a = F.col("raters_a")
    raters_b = F.col("raters_b")

    def llr_term(observed: Column, row_total: Column, column_total: Column) -> Column:
        ratio = F.try_divide(observed * num_users, row_total * column_total)
        return F.when(observed > 0, observed * F.log(ratio)).otherwise(0.0)

    llr = 2 * (
        llr_term(raters_ab, raters_a, raters_b)
        + llr_term(raters_a - raters_ab, raters_a, num_users - raters_b)
        + llr_term(raters_b - raters_ab, num_users - raters_a, raters_b)
        + llr_term(
            num_users - raters_a - raters_b + raters_ab,
            num_users - raters_a,
            num_users - raters_b,
        )
    )
    return (
        with_rater_counts(
            count_shared_raters(matrix).filter(raters_ab >= min_raters), matrix
        )
        .select(
            "item_a",
            "item_b",
            "raters",
            (raters_ab * num_users / (raters_a * raters_b)).alias("lift"),
            (raters_ab / (raters_a + raters_b - raters_ab)).alias("jaccard"),
            llr.alias("llr"),
        )
        .filter((F.col("lift") > 1) & (F.col("llr") > min_llr))
    )


def compute_adjusted_cosine(matrix: DataFrame, min_raters: int = 3) -> DataFrame:
    """Compute cosine similarity over each pair's shared raters, after subtracting user means.

    ``similarity`` is null when all deviations for either movie are zero.
    """
    user_means = matrix.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    deviations = lookup_join(matrix, user_means, "user_id").select(
        "user_id", "item_id", (F.col("rating") - F.col("mean")).alias("deviation")
    )
    a, b = F.col("deviation_a"), F.col("deviation_b")
    sum_sq_a, sum_sq_b = F.sum(a * a), F.sum(b * b)
    cosine = snap_to_zero(F.try_divide(F.sum(a * b), F.sqrt(sum_sq_a * sum_sq_b)))
    similarity = F.when(F.least(sum_sq_a, sum_sq_b) >= 1e-12, clip(cosine, -1.0, 1.0))
    return (
        build_corated_pairs(materialize(deviations), "deviation")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("raters"), similarity.alias("similarity"))
        .filter(F.col("raters") >= min_raters)
    )


def compute_recent_cooccurrence(ratings: DataFrame, num_recent: int = 20) -> DataFrame:
    """Compute ``(item_a, item_b, cooc)`` over each user's ``num_recent`` latest rated movies.

    Movies without a timestamp are treated as the oldest.
    """
    grouped = filter_valid_ratings(ratings).groupBy("user_id", "item_id")
    latest = grouped.agg(F.max("rated_at").alias("rated_at"))
    recent_items = top_k_per_group(
        latest, ["user_id"], ["rated_at"], "item_id", num_recent
    )
    pairs = count_shared_raters(materialize(recent_items.select("user_id", "item_id")))
    return pairs.withColumnRenamed("raters", "cooc")


def compute_decayed_cooccurrence(
    ratings: DataFrame, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Compute ``(item_a, item_b, raters, strength)``, weighting ratings by exponential time decay.

    Age is measured from the latest rating in the data, so results do not depend on the current time.
    """
    grouped = filter_timestamped_ratings(ratings).groupBy("user_id", "item_id")
    latest = materialize(grouped.agg(F.unix_micros(F.max("rated_at")).alias("time")))
    max_time = F.lit(latest.agg(F.max("time")).first()[0])
    weighted = latest.withColumn(
        "weight", F.pow(0.5, (max_time - F.col("time")) / to_micros(half_life))
    )
    return (
        build_corated_pairs(weighted, "weight")
        .groupBy("item_a", "item_b")
        .agg(
            F.count("*").alias("raters"),
            F.sum(F.col("weight_a") * F.col("weight_b")).alias("strength"),
        )
    )


def transitions(ratings: DataFrame) -> DataFrame:
    """Compute transition counts and probabilities (``share``) from ``item_id`` to ``next_id``.

    Only a user's first rating of each movie is considered.
    """
    grouped = filter_timestamped_ratings(ratings).groupBy("user_id", "item_id")
    pairs = _pair_consecutive_items(
        materialize(grouped.agg(F.min("rated_at").alias("rated_at")))
    )
    counts = materialize(
        pairs.groupBy("item_id", "next_id").agg(F.count("*").alias("transitions"))
    )
    totals = counts.groupBy("item_id").agg(F.sum("transitions").alias("total"))
    share = F.col("transitions") / F.col("total")
    return lookup_join(counts, totals, "item_id").select(
        *counts.columns, share.alias("share")
    )


def _pair_consecutive_items(cells: DataFrame) -> DataFrame:
    """Return ``(item_id, next_id)`` for each pair of consecutive movies in a user's history."""
    order_cols = ["rated_at", "item_id"]

    def pair_by_window(df: DataFrame) -> DataFrame:
        next_item = F.lead("item_id").over(
            Window.partitionBy("user_id").orderBy(*order_cols)
        )
        return df.select("item_id", next_item.alias("next_id")).dropna()

    def pair_by_self_join(df: DataFrame) -> DataFrame:
        numbered = number_rows(df, ["user_id", *order_cols], "place")
        next_items = numbered.select("user_id", F.col("place") - 1, "item_id")
        pairs = numbered.join(
            next_items.toDF("user_id", "place", "next_id"), ["user_id", "place"]
        )
        return pairs.select("item_id", "next_id")

    heavy_users = (
        cells.groupBy("user_id").count().filter(F.col("count") > MAX_SORTED_HISTORY)
    )
    size = measure_size(heavy_users)
    if size.rows == 0:
        return pair_by_window(cells)
    heavy_users = broadcast_if_small(heavy_users, size)
    return pair_by_window(cells.join(heavy_users, "user_id", "left_anti")).union(
        pair_by_self_join(cells.join(heavy_users, "user_id", "left_semi"))
    )
