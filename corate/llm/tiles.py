"""Tiled pairwise comparison within groups, run inside tasks to avoid materializing pairs as rows.

A group has *core* members, which need no comparison with each other, and non-core (*rim*) members.
Both are hashed into splits of bounded size. Each pair of a rim split and any split forms a tile.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket, sum_or_zero
from corate.llm.batches import run_bounds
from corate.scale.lookup import lookup_join

# Target total row weight for one side of a tile.
TILE_SIDE = 1024

TileComparator = Callable[[pa.Table, pa.Table], dict[str, np.ndarray]]

_ROWS_PER_BATCH = 2**14


def with_tile_splits(members: DataFrame, row_weight: Column) -> DataFrame:
    """Add split counts to materialized ``(group, node, is_core)`` rows, each of weight >= 1."""
    is_core = F.col("is_core")
    split_counts = (
        F.ceil(sum_or_zero(F.when(condition, row_weight)) / TILE_SIDE)
        .cast("int")
        .alias(name)
        for name, condition in (("rim_pieces", ~is_core), ("core_pieces", is_core))
    )
    return lookup_join(
        members,
        members.groupBy("group").agg(*split_counts).filter("rim_pieces > 0"),
        "group",
    )


def map_tiles(members: DataFrame, compare: TileComparator, schema: str) -> DataFrame:
    """Apply ``compare(left, right)`` to every tile of the rows from :func:`with_tile_splits`.

    Each rim member is on the left exactly once for each member of its group, including itself.
    Tiles are streamed from sorted partitions, which handles small tiles better than a grouped map.
    """
    is_core = F.col("is_core")
    rim_splits = F.col("rim_pieces")
    core_splits = F.col("core_pieces")
    split_id = F.when(is_core, rim_splits + hash_bucket(core_splits, "node")).otherwise(
        hash_bucket(rim_splits, "node")
    )

    def build_tile(left: Column, right: Column) -> Column:
        side_flags = (left == split_id).alias("is_left"), (right == split_id).alias(
            "is_right"
        )
        return F.struct(F.xxhash64("group", left, right).alias("tile"), *side_flags)

    right_tiles = F.transform(
        F.sequence(F.lit(0), rim_splits - 1), lambda other: build_tile(other, split_id)
    )
    left_tiles = F.transform(
        F.sequence(F.lit(0), rim_splits + core_splits - 1),
        lambda other: build_tile(split_id, other),
    )
    tiles = F.when(is_core, right_tiles).otherwise(
        F.array_union(left_tiles, right_tiles)
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, buffered_size = [], 0
        for _, tile_slices in groupby(
            _split_batches_by_tile(batches), key=lambda item: item[0]
        ):
            rows = pa.Table.from_batches(batch for _, batch in tile_slices)
            left = rows.filter(rows["is_left"])
            right = rows.filter(rows["is_right"])
            if len(left) and len(right):
                results.append(pa.record_batch(compare(left, right)))
                buffered_size += len(results[-1]) + 1
            if buffered_size >= _ROWS_PER_BATCH:
                yield pa.concat_batches(results)
                results, buffered_size = [], 0
        if results:
            yield pa.concat_batches(results)

    tiled = members.select("*", F.inline(tiles)).drop("rim_pieces", "core_pieces")
    return (
        tiled.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(compare_tiles, schema)
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        for start, end in pairwise(run_bounds(tile_ids)):
            yield tile_ids[start], batch.slice(start, end - start)
