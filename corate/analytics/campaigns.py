"""Detect shilling attacks that use repeated votes or near-duplicate accounts.

Both skew the co-occurrence matrix: n repeated votes multiply a user's counts by n, and n
duplicates of an account are counted n times.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.calendar import utc_date
from corate.graph.components import component_representatives, connected_components
from corate.operators.minhash import (
    band_buckets,
    confirm,
    passes_bitmap_filter,
    build_set_bitmaps,
    find_shared_buckets,
)
from corate.operators.ratings import filter_valid_ratings, filter_by_min_count
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize
from corate.scale.tiling import tiled_join

# Pseudo-count of ratings at the global mean, which smooths the consensus for rarely rated movies.
_PRIOR_RATINGS = 5


def find_campaigns(
    ratings: DataFrame,
    min_daily_votes: int = 10,
    min_jaccard: float = 0.7,
    min_movies: int = 8,
    min_deviation: float = 1.0,
    min_ring_size: int = 3,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect rating manipulation campaigns, returning one row per campaign and account.

    A campaign is a ring of accounts that shifts one movie's rating in the same direction.

    An account is flagged with ``kind`` *repeated* for a movie it rated at least
    ``min_daily_votes`` times in a day, after deduplicating redelivered events. Accounts with at
    least ``min_movies`` movies are flagged as *copied* if their (movie, rating) sets are linked,
    directly or transitively, by a Jaccard similarity of at least ``min_jaccard``. A flagged rating
    counts only if it is at least ``min_deviation`` stars from the other raters' ``consensus``.

    Households and secondary accounts are legitimate near-duplicates. To limit false positives,
    duplicates form a campaign only if there are at least ``min_ring_size`` of them and their mean
    deviation is at least ``min_z_score`` standard errors. The standard error treats them as
    independent raters with the standard deviation of the movie's other ratings.

    ``ring_id`` is the lowest user id among the duplicates, or among the accounts that repeat votes
    in the same direction. ``accounts`` is the campaign size; ``votes`` and ``mean_rating`` are
    per account.
    """
    cells = materialize(_aggregate_daily_votes(ratings))
    is_repeated = F.col("busiest_day") >= min_daily_votes
    repeated = cells.filter(is_repeated).withColumn("kind", F.lit("repeated"))
    rings = _cluster_near_duplicate_users(cells, min_jaccard, min_movies)
    copied = lookup_join(cells, rings, "user_id").withColumn("kind", F.lit("copied"))
    suspects = materialize(copied.unionByName(repeated, allowMissingColumns=True))

    deviation = F.col("mean_rating") - F.col("consensus")
    outliers = materialize(
        _with_baseline_stats(suspects, cells)
        .filter(F.abs(deviation) >= min_deviation)
        .withColumn("direction", F.when(deviation > 0, "push").otherwise("sink"))
        .withColumn("campaign", F.struct("kind", "copy_ring", "item_id", "direction"))
    )
    campaigns = outliers.groupBy("campaign").agg(
        F.min(F.coalesce("copy_ring", "user_id")).alias("ring_id"),
        F.count("*").alias("accounts"),
        F.abs(F.avg(deviation)).alias("mean_shift"),
    )
    is_significant_ring = (F.col("accounts") >= min_ring_size) & (
        F.col("mean_shift") * F.sqrt("accounts") >= min_z_score * F.col("spread")
    )
    return (
        lookup_join(outliers, campaigns, "campaign")
        .filter((F.col("kind") == "repeated") | is_significant_ring)
        .select(
            "kind",
            "ring_id",
            "item_id",
            "direction",
            "accounts",
            "user_id",
            "votes",
            "mean_rating",
            "consensus",
        )
    )


def without_campaigns(ratings: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Remove the rating events of the (user, movie) pairs flagged by :func:`find_campaigns`."""
    return ratings.join(campaigns, ["user_id", "item_id"], "left_anti").select(
        *ratings.columns
    )


def _aggregate_daily_votes(ratings: DataFrame) -> DataFrame:
    day = utc_date(F.coalesce("rated_at", "received_at")).alias("day")
    return (
        filter_valid_ratings(ratings)
        .select("rating_id", "user_id", "item_id", "rating", day)
        .distinct()
        .groupBy("user_id", "item_id", "day")
        .agg(F.count("*").alias("daily_votes"), F.sum("rating").alias("daily_total"))
        .groupBy("user_id", "item_id")
        .agg(
            F.sum("daily_votes").alias("votes"),
            F.max("daily_votes").alias("busiest_day"),
            (F.sum("daily_total") / F.sum("daily_votes")).alias("mean_rating"),
        )
    )


def _with_baseline_stats(suspects: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each movie's smoothed mean (``consensus``) and standard deviation (``spread``).

    Both are computed over the movie's unflagged raters, weighted equally.
    """
    moments = {
        "consensus": F.col("mean_rating"),
        "mean_square": F.pow("mean_rating", 2),
    }
    priors = dict(
        zip(moments, map(F.lit, cells.agg(*map(F.avg, moments.values())).first()))
    )
    smoothed_moments = (
        (
            (F.sum(expr) + _PRIOR_RATINGS * priors[name])
            / (F.count("*") + _PRIOR_RATINGS)
        )
        for name, expr in moments.items()
    )
    unflagged = cells.join(suspects, ["user_id", "item_id"], "left_anti")
    baselines = (
        unflagged.groupBy("item_id").agg(*smoothed_moments).toDF("item_id", *moments)
    )
    enriched = lookup_join(suspects, baselines, "item_id", how="left").withColumns(
        {name: F.coalesce(name, priors[name]) for name in moments}
    )
    return enriched.withColumn(
        "spread", F.sqrt(F.abs(F.col("mean_square") - F.pow("consensus", 2)))
    )


def _cluster_near_duplicate_users(
    cells: DataFrame, min_jaccard: float, min_movies: int
) -> DataFrame:
    """Return ``(user_id, copy_ring)`` for each account that has a near-duplicate.

    Each account is first compared with the lowest id in each of its LSH buckets, which connects a
    large cluster of duplicates in linear time. Buckets that still span several components are then
    searched for all cross-component pairs, so an edge is missed only if its endpoints share no
    bucket.
    """
    entry_hash = F.xxhash64("item_id", F.round("mean_rating", 1))
    entries = cells.select(F.col("user_id").alias("owner"), entry_hash.alias("member"))
    entries = materialize(filter_by_min_count(entries, "owner", min_movies))
    buckets = materialize(
        find_shared_buckets(materialize(band_buckets(entries, min_jaccard)))
    )
    candidates = buckets.select("owner", "lowest").toDF("owner_b", "owner_a")
    candidates = candidates.filter(F.col("owner_a") != F.col("owner_b")).distinct()
    edges = materialize(confirm(candidates, entries, min_jaccard).drop("jaccard"))
    representatives = component_representatives(edges)
    remaining = _cross_component_pairs(
        buckets, representatives, build_set_bitmaps(entries), min_jaccard
    )
    remaining = materialize(
        remaining.join(candidates, ["owner_a", "owner_b"], "left_anti")
    )
    if not remaining.isEmpty():
        edges = edges.union(
            materialize(confirm(remaining, entries, min_jaccard).drop("jaccard"))
        )
    accounts = edges.select(F.explode(F.array("owner_a", "owner_b"))).distinct()
    return (
        connected_components(edges, accounts).drop("size").toDF("user_id", "copy_ring")
    )


def _cross_component_pairs(
    buckets: DataFrame,
    representatives: DataFrame,
    bitmaps: DataFrame,
    min_jaccard: float,
) -> DataFrame:
    """Return candidate pairs that share a bucket but not a component, with ``owner_a < owner_b``.

    At least one endpoint lies outside the bucket's largest component, so that component is never
    self-joined. Unrelated users who agree on a popular movie can produce a very large bucket. The
    bitmap filter prunes their pairs during the join, so those pairs are not shuffled.
    """
    labeled = lookup_join(
        buckets, representatives.toDF("owner", "leader"), "owner", how="left"
    )
    labeled = labeled.select(
        "bucket", "owner", F.coalesce("leader", "owner").alias("leader")
    )
    mixed_buckets = (
        labeled.groupBy("bucket", "leader")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "leader"))["leader"].alias("core"),
            F.count("*").alias("n"),
        )
        .filter(F.col("n") > 1)
    )
    members = materialize(
        lookup_join(
            lookup_join(labeled, mixed_buckets.drop("n"), "bucket"), bitmaps, "owner"
        )
    )
    fields = "owner", "leader", "size", "bits"
    all_members, non_core_members = (
        df.select("bucket", *(F.col(name).alias(f"{name}_{side}") for name in fields))
        for side, df in (("a", members), ("b", members.filter("leader != core")))
    )
    pair_cols = "owner_a", "owner_b"
    return (
        tiled_join(all_members, non_core_members, ["bucket"], pair_cols)
        .filter(
            (F.col("leader_a") != F.col("leader_b")) & passes_bitmap_filter(min_jaccard)
        )
        .select(
            F.least(*pair_cols).alias("owner_a"),
            F.greatest(*pair_cols).alias("owner_b"),
        )
        .distinct()
    )
