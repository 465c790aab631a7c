"""Skew-resistant many-to-one joins that avoid sending all rows of a hot key to one task."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket
from corate.scale.scratch import materialize, materialize_if_expensive
from corate.scale.sizing import DataFrameSize, broadcast_if_small, measure_size

# Join keys with more rows than this are salted.
ROWS_PER_PIECE = 250_000
# Keys are counted in this many hash buckets to bound each task's shuffle output.
KEY_SLOTS = 2**16
# Maximum number of keys in one task's hash table.
KEYS_PER_TASK = 1_000_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, preserving ``df``'s column order.

    The lookup table is computed once and measured. If small, it is broadcast and ``df`` is not
    shuffled. Otherwise the keys in ``df`` are counted first, hot keys are salted, and their lookup
    rows are replicated for each salt. This requires no session configuration.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    return prepare_lookup_join(lookup_df)(df, *keys, how=how)


def prepare_lookup_join(
    lookup_df: DataFrame, one_of: int = 1
) -> Callable[..., DataFrame]:
    """Return a reusable :func:`lookup_join` for one table, whose ``columns`` each call may rename.

    ``one_of`` is the number of lookups that share the broadcast size limit equally.
    """
    lookup_df = materialize_if_expensive(lookup_df)
    size = measure_size(lookup_df)
    can_broadcast = DataFrameSize(size.rows, size.bytes * one_of).fits_broadcast

    def join(
        df: DataFrame, *keys: str, how: str = "inner", columns: tuple = ()
    ) -> DataFrame:
        renamed = lookup_df.toDF(*(columns or lookup_df.columns))
        if can_broadcast:
            joined = df.join(F.broadcast(renamed), list(keys), how)
        else:
            # Without a merge hint, Spark would still broadcast a table that only exceeds its share.
            joined = salted_join(df, renamed, list(keys), how, merge=one_of > 1)
        return joined.select(*df.columns, *joined.columns[len(df.columns) :])

    return join


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys``, or anti-join it with ``how="left_anti"``.

    ``keys`` may contain duplicates. It is deduplicated only if it is too large to broadcast as is.
    """
    keys = materialize_if_expensive(keys)
    if measure_size(keys).fits_broadcast:
        return df.join(F.broadcast(keys), keys.columns, how).select(*df.columns)
    return lookup_join(df, keys.distinct(), *keys.columns, how=how)


def hash_anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join ``df`` on all columns of a much smaller ``keys`` DataFrame.

    A shuffle hash join streams ``df``, whereas a sort-merge join would sort and spill it.
    """
    keys = materialize_if_expensive(keys)
    num_partitions = math.ceil(keys.count() / KEYS_PER_TASK)
    if num_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        df, keys = (
            side.repartition(num_partitions, *keys.columns) for side in (df, keys)
        )
    return df.join(keys.hint("shuffle_hash"), keys.columns, "left_anti")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    merge: bool = False,
) -> DataFrame:
    """Join with hot keys salted, reading ``df`` twice. ``merge`` forces a sort-merge join.

    This is the non-broadcast path of :func:`lookup_join`. Null keys never match but can still skew
    a task, so they are counted too. Keys that share a hash bucket with a hot key are also salted.
    """
    key_bucket = hash_bucket(KEY_SLOTS, *keys).alias("hot_key")
    num_salts = F.col("hot_pieces")
    required_salts = (
        F.ceil(F.count("*") / ROWS_PER_PIECE).cast("int").alias("hot_pieces")
    )
    hot_buckets = materialize(
        df.groupBy(key_bucket).agg(required_salts).filter(num_salts > 1)
    )
    size = measure_size(hot_buckets)
    if not size.rows:
        return df.join(lookup_df.hint("merge") if merge else lookup_df, keys, how)
    hot_buckets = broadcast_if_small(hot_buckets, size)
    dtypes = dict(df.dtypes)
    lookup_bucket = hash_bucket(
        KEY_SLOTS, *(F.col(name).try_cast(dtypes[name]) for name in keys)
    )
    salt = F.when(
        num_salts > 1, hash_bucket(num_salts, F.struct(*df.columns).cast("string"))
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.coalesce(num_salts - 1, F.lit(0))))
    salted, replicated = (
        side.withColumn("hot_key", bucket)
        .join(hot_buckets, "hot_key", "left")
        .select(*side.columns, salt_expr.alias("hot_piece"))
        for side, bucket, salt_expr in (
            (df, key_bucket, salt.otherwise(0)),
            (lookup_df, lookup_bucket, all_salts),
        )
    )
    replicated = replicated.hint("merge") if merge else replicated
    return salted.join(replicated, [*keys, "hot_piece"], how).drop("hot_piece")
