"""Set similarity search with MinHash LSH, avoiding a comparison of all overlapping sets.

Sets are stored as distinct ``(owner, member)`` rows and are never collected into arrays, so a
very large set, such as the raters of a popular movie, needs no more memory than any other.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.scale.lookup import lookup_join, prepare_lookup_join
from corate.scale.scratch import materialize
from corate.scale.sizing import estimate_task_count
from corate.scale.tiling import tiled_join, tiled_self_join

# False negative probability for a pair exactly at the threshold; it drops quickly above it.
MISS_CHANCE = 0.005
# Target per-band collision probability for such a pair. Lower values need more and wider bands.
_BAND_CHANCE = 0.12
# Sets with more members than this are hashed across multiple tasks.
LARGE_SET = 100_000


def choose_lsh_params(threshold: float) -> tuple[int, int]:
    """Return the number of bands and hashes per band for a Jaccard threshold between 0 and 1."""
    if not 0 < threshold < 1:
        raise ValueError(
            f"The threshold must lie strictly between 0 and 1, not {threshold}"
        )
    band_width = min(16, max(1, round(math.log(_BAND_CHANCE, threshold))))
    return math.ceil(math.log(MISS_CHANCE, 1 - threshold**band_width)), band_width


def band_buckets(sets: DataFrame, threshold: float) -> DataFrame:
    """Hash each set into LSH buckets, returning one ``(owner, bucket)`` row per band.

    Sets that meet the threshold share a bucket with high probability. Sets of up to ``LARGE_SET``
    members are repartitioned by owner first, so their MinHash values are never shuffled.
    """
    num_bands, band_width = choose_lsh_params(threshold)
    min_hashes = [
        F.min(F.xxhash64("band", F.lit(i), "member")) for i in range(band_width)
    ]
    num_tasks = estimate_task_count(sets.sparkSession, sets.count() * num_bands)

    def compute_buckets(df: DataFrame, *partition_cols: str) -> DataFrame:
        return (
            df.repartition(num_tasks, *partition_cols)
            .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
            .groupBy("owner", "band")
            .agg(F.xxhash64("band", *min_hashes).alias("bucket"))
            .drop("band")
        )

    large_sets = materialize(
        sets.groupBy("owner").count().filter(F.col("count") > LARGE_SET)
    )
    if large_sets.isEmpty():
        return compute_buckets(sets, "owner")
    join_large_sets = prepare_lookup_join(large_sets)
    return compute_buckets(
        join_large_sets(sets, "owner", how="left_anti"), "owner"
    ).union(
        compute_buckets(
            join_large_sets(sets, "owner", how="left_semi"), "owner", "member"
        )
    )


def find_shared_buckets(buckets: DataFrame) -> DataFrame:
    """Return ``(owner, bucket, lowest)`` for multi-owner buckets; ``lowest`` is the minimum owner."""
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("owner").alias("lowest"), F.count("*").alias("n")
    )
    return lookup_join(buckets, bucket_stats.filter(F.col("n") > 1).drop("n"), "bucket")


def build_set_bitmaps(sets: DataFrame) -> DataFrame:
    """Return ``(owner, size, bits)``, where each member toggles one bit of a 64-bit bitmap.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes et al., Information Systems 2020).
    """
    bitmap = F.bit_xor(F.expr("shiftleft(1L, int(xxhash64(member) & 63))"))
    return sets.groupBy("owner").agg(F.count("*").alias("size"), bitmap.alias("bits"))


def passes_bitmap_filter(threshold: float) -> Column:
    """Check whether the upper bound on a pair's Jaccard similarity meets the threshold.

    Expects the :func:`build_set_bitmaps` columns of both sets, suffixed ``_a`` and ``_b``.
    """
    total_size = F.col("size_a") + F.col("size_b")
    hamming_distance = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    max_overlap = F.least(
        "size_a", "size_b", F.floor((total_size - hamming_distance) / 2)
    )
    return max_overlap / (total_size - max_overlap) >= threshold


def prune_candidate_pairs(
    candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Keep candidate pairs that pass the bitmap filter, adding ``size_a`` and ``size_b``."""
    join_bitmaps = prepare_lookup_join(build_set_bitmaps(sets))
    for side in "ab":
        side_cols = f"owner_{side}", f"size_{side}", f"bits_{side}"
        candidates = join_bitmaps(candidates, side_cols[0], columns=side_cols)
    return candidates.filter(passes_bitmap_filter(threshold)).drop("bits_a", "bits_b")


def confirm(candidates: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return the ``(owner_a, owner_b)`` candidates whose exact ``jaccard`` meets the threshold."""
    candidates = materialize(prune_candidate_pairs(candidates, sets, threshold))
    overlap = F.count("*")
    return (
        tiled_join(
            candidates,
            sets.toDF("owner_a", "member"),
            ["owner_a"],
            ("owner_b", "member"),
        )
        .join(sets.toDF("owner_b", "member"), ["owner_b", "member"], "left_semi")
        .groupBy("owner_a", "owner_b", "size_a", "size_b")
        .agg((overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias("jaccard"))
        .filter(F.col("jaccard") >= threshold)
        .select("owner_a", "owner_b", "jaccard")
    )


def find_similar_sets(sets: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return ``(owner_a, owner_b, jaccard)`` for pairs of sets that meet the threshold.

    Sets with fewer than ``min_size`` members are ignored. Returned similarities are exact, and
    identical sets are always found. They are deduplicated to one representative before comparison
    and expanded only in the result, regardless of the number of duplicates.
    """
    set_groups = materialize(_group_identical_sets(sets, min_size))
    representatives = set_groups.filter(F.col("owner") == F.col("copy")).select("owner")
    distinct_sets = materialize(sets.join(representatives, "owner", "left_semi"))
    buckets = materialize(band_buckets(distinct_sets, threshold))
    candidates = tiled_self_join(buckets, ["bucket"], "owner").drop("bucket").distinct()
    pairs = confirm(candidates, distinct_sets, threshold)
    duplicated_sets = (
        set_groups.filter(F.col("owner") != F.col("copy")).select("owner").distinct()
    )
    pairs = pairs.union(duplicated_sets.select("owner", "owner", F.lit(1.0)))
    for side, other_col in (("a", "owner_b"), ("b", "copy_a")):
        key, copy_col = f"owner_{side}", f"copy_{side}"
        pairs = tiled_join(
            materialize(pairs),
            set_groups.toDF(key, copy_col),
            [key],
            (other_col, copy_col),
        )
    copy_cols = ("copy_a", "copy_b")
    is_canonical_pair = (F.col("owner_a") != F.col("owner_b")) | (
        F.col("copy_a") < F.col("copy_b")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least(*copy_cols).alias("owner_a"),
        F.greatest(*copy_cols).alias("owner_b"),
        "jaccard",
    )


def _group_identical_sets(sets: DataFrame, min_size: int) -> DataFrame:
    """Map each set's owner (``copy``) to the minimum owner among identical sets (``owner``)."""
    # Identical sets are matched on their size and an order-independent 128-bit hash.
    hash_halves = (
        F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(seed)
        for seed in ("high", "low")
    )
    fingerprints = sets.groupBy("owner").agg(F.count("*").alias("size"), *hash_halves)
    fingerprints = fingerprints.filter(F.col("size") >= min_size).withColumnRenamed(
        "owner", "copy"
    )
    fingerprint_cols = ["size", "high", "low"]
    representatives = fingerprints.groupBy(*fingerprint_cols).agg(
        F.min("copy").alias("owner")
    )
    return lookup_join(fingerprints, representatives, *fingerprint_cols).select(
        "owner", "copy"
    )
