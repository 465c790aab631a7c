"""Skew-resistant many-to-many joins that salt hot keys to spread them across tasks.

A key with ``l`` rows on the left and ``r`` on the right yields ``l * r`` matches. Spark's own
skew handling uses input bytes and cannot detect this fan-out. Here the rows of a hot key are
hashed into salt buckets on both sides, and each pair of left and right buckets is joined as a
separate tile. Other keys form one tile and are not replicated. Every match is produced exactly
once.

The inputs are scanned once for statistics and once for the join, so pass materialized tables.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket, sum_or_zero
from corate.scale.sizing import (
    DataFrameSize,
    broadcast_if_small,
    estimate_row_bytes,
    estimate_task_count,
)

# Each tile produces roughly TILE_SIDE**2 matches.
TILE_SIDE = 1024

_PIECES = ("left_pieces", "right_pieces")
_TILE = ("left_piece", "right_piece")


def count_rows_per_join_key(
    left: DataFrame, right: DataFrame, keys: list[str]
) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` for each join key present on both sides."""
    combined_df = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    is_left = F.col("is_left")
    return (
        combined_df.groupBy(*keys)
        .agg(
            F.count_if(is_left).alias("left_rows"),
            F.count_if(~is_left).alias("right_rows"),
        )
        .filter((F.col("left_rows") > 0) & (F.col("right_rows") > 0))
    )


@dataclass(frozen=True)
class Tiling:
    """The partitioning plan for a join on ``keys``.

    ``hot_keys`` holds the salt bucket counts, ``left_pieces`` and ``right_pieces``, of each hot
    key, or is None if there are none. ``left_rows`` and ``matches`` are the measured join totals.
    """

    keys: list[str]
    hot_keys: DataFrame | None
    tasks: int
    left_rows: int = 0
    matches: float = 0.0

    @classmethod
    def for_sizes(cls, counts_df: DataFrame, keys: list[str]) -> "Tiling":
        """Build a tiling from the output of :func:`count_rows_per_join_key`."""
        left_rows = F.col("left_rows")
        right_rows = F.col("right_rows")
        key_matches = left_rows.cast("double") * right_rows
        is_hot = key_matches > TILE_SIDE**2
        num_rows, matches, *hot_size = counts_df.agg(
            sum_or_zero(left_rows),
            sum_or_zero(key_matches),
            F.count_if(is_hot),
            sum_or_zero(F.when(is_hot, estimate_row_bytes(counts_df))),
        ).first()
        hot_keys = None
        if any(hot_size):
            bucket_counts = _pieces(left_rows, right_rows), _pieces(
                right_rows, left_rows
            )
            hot_df = counts_df.filter(is_hot).select(*keys, *bucket_counts)
            hot_keys = broadcast_if_small(
                hot_df.toDF(*keys, *_PIECES), DataFrameSize(*hot_size)
            )
        return cls(
            keys,
            hot_keys,
            estimate_task_count(counts_df.sparkSession, matches),
            num_rows,
            matches,
        )

    @classmethod
    def for_self_join(cls, df: DataFrame, keys: list[str]) -> "Tiling":
        """Build a tiling for a self-join on ``keys``."""
        counts_df = df.groupBy(*keys).agg(F.count("*").alias("left_rows"))
        return cls.for_sizes(
            counts_df.withColumn("right_rows", F.col("left_rows")), keys
        )

    def join(
        self, left: DataFrame, right: DataFrame, id_cols: tuple[str, str]
    ) -> DataFrame:
        """Inner-join both sides. ``id_cols`` identify the left and right rows within a key."""
        return self._join_tiles(left, right, id_cols, F.lit(True)).drop(*_TILE)

    def self_join(
        self, df: DataFrame, id_col: str, diagonal: bool = False
    ) -> DataFrame:
        """Pair rows that share a join key, with the lower ``id_col`` value first.

        Each non-key column ``c`` is returned as ``c_a`` and ``c_b``. With ``diagonal`` a row also
        matches itself. ``id_col`` must be unique within a key. Only one of each pair of symmetric
        tiles is computed, and the two sides of its matches are ordered afterwards.
        """
        value_cols = [name for name in df.columns if name not in self.keys]
        left, right = (
            df.select(
                *self.keys,
                *(F.col(name).alias(f"{name}_{side}") for name in value_cols),
            )
            for side in "ab"
        )
        id_cols = f"{id_col}_a", f"{id_col}_b"
        (left_id, right_id), (left_salt, right_salt) = map(F.col, id_cols), map(
            F.col, _TILE
        )
        in_order = left_id <= right_id if diagonal else left_id < right_id
        pairs_df = self._join_tiles(left, right, id_cols, left_salt <= right_salt)
        if self.hot_keys is None:
            return pairs_df.filter(in_order)
        ordered_cols = {
            f"{name}_{suffix}": F.when(in_order, F.col(f"{name}_{suffix}")).otherwise(
                F.col(f"{name}_{other}")
            )
            for name in value_cols
            for suffix, other in ("ab", "ba")
        }
        unique_pairs_df = pairs_df.filter(in_order | (left_salt < right_salt))
        return unique_pairs_df.withColumns(ordered_cols).drop(*_TILE)

    def _join_tiles(
        self,
        left: DataFrame,
        right: DataFrame,
        id_cols: tuple[str, str],
        tile_filter: Column,
    ) -> DataFrame:
        keys = self.keys
        if self.hot_keys is not None:
            keys = [*keys, *_TILE]
            left = self._copy_to_tiles(left, id_cols[0], "left", "right").filter(
                tile_filter
            )
            right = self._copy_to_tiles(right, id_cols[1], "right", "left").filter(
                tile_filter
            )
        left, right = (side.repartition(self.tasks, *keys) for side in (left, right))
        return left.join(right.hint("merge"), keys)

    def _copy_to_tiles(
        self, df: DataFrame, id_col: str, side: str, other: str
    ) -> DataFrame:
        buckets, other_buckets = (
            F.coalesce(f"{name}_pieces", F.lit(1)) for name in (side, other)
        )
        return (
            df.join(self.hot_keys, self.keys, "left")
            .withColumn(f"{side}_piece", hash_bucket(buckets, id_col))
            .withColumn(
                f"{other}_piece", F.explode(F.sequence(F.lit(0), other_buckets - 1))
            )
            .drop(*_PIECES)
        )


def _pieces(row_count: Column, other_count: Column) -> Column:
    """Return one side's salt bucket count. Tiles are square unless the other side is too small."""
    return F.ceil(
        row_count * F.least(other_count, F.lit(TILE_SIDE)) / TILE_SIDE**2
    ).cast("int")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], id_cols: tuple[str, str]
) -> DataFrame:
    """Count rows per key on both sides and join them; see :meth:`Tiling.join`."""
    return Tiling.for_sizes(count_rows_per_join_key(left, right, keys), keys).join(
        left, right, id_cols
    )


def tiled_self_join(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """Count rows per key and self-join the DataFrame; see :meth:`Tiling.self_join`."""
    return Tiling.for_self_join(df, keys).self_join(df, id_col)
