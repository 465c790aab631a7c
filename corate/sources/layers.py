"""Layers: the immutable data folders that make up a store's tables.

A large layer is hash-partitioned into buckets by its table's key, so key lookups read only the
relevant buckets. The bucket count is a power of two that scales with the layer's size.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket
from corate.scale.filesystem import resolve_hadoop_path
from corate.scale.scratch import materialize

# Target average bucket size on disk, and the maximum number of buckets per layer.
BUCKET_BYTES = 64 * 2**20
MAX_BUCKETS = 2**16


class Layer(NamedTuple):
    """Metadata for a data folder. ``live`` lists which of its ``buckets`` belong to the table."""

    folder: str
    level: int
    buckets: int = 1
    live: tuple[int, ...] = (0,)

    def paths(self, parent: str) -> list[str]:
        """Return the paths of the live buckets."""
        folder = f"{parent}/{self.folder}"
        return [
            folder if self.buckets == 1 else f"{folder}/bucket={bucket}"
            for bucket in self.live
        ]

    def split(self, hashes: set[int]) -> tuple["Layer", "Layer"]:
        """Split the layer into the buckets matching these key hashes and the remaining ones."""
        matching = {key_hash % self.buckets for key_hash in hashes}
        return (
            self._replace(
                live=tuple(bucket for bucket in self.live if bucket in matching)
            ),
            self._replace(
                live=tuple(bucket for bucket in self.live if bucket not in matching)
            ),
        )


def write_layer(
    df: DataFrame, key: str | None, parent: str, folder: str, level: int, **options: str
) -> Layer:
    """Write a layer under ``parent``.

    Its size is only known after writing, so a large keyed layer is then rewritten into buckets.
    """
    stored_df = materialize(df, f"{parent}/{folder}", **options)
    fs, hadoop_path = resolve_hadoop_path(df.sparkSession, f"{parent}/{folder}")
    size_bytes = fs.getContentSummary(hadoop_path).getLength()
    if key is None or size_bytes <= BUCKET_BYTES:
        return Layer(folder, level)
    buckets = min(MAX_BUCKETS, 2 ** math.ceil(math.log2(size_bytes / BUCKET_BYTES)))
    # Rebalancing lets several tasks write the bucket of a hot key.
    bucketed_df = stored_df.withColumn("bucket", hash_bucket(buckets, key)).hint(
        "rebalance", "bucket"
    )
    bucketed_df.write.options(**options).partitionBy("bucket").parquet(
        f"{parent}/{folder}-{buckets}"
    )
    fs.delete(hadoop_path, True)
    statuses = fs.globStatus(hadoop_path.suffix(f"-{buckets}/bucket=*"))
    live = sorted(
        int(status.getPath().getName().removeprefix("bucket=")) for status in statuses
    )
    return Layer(f"{folder}-{buckets}", level, buckets, tuple(live))


def split_layers(
    layers: list[Layer], keys_df: DataFrame
) -> tuple[list[Layer], list[Layer]]:
    """Split layers into buckets that may match the single-column ``keys_df`` and all others."""
    max_buckets = max((layer.buckets for layer in layers), default=1)
    if max_buckets == 1:
        return layers, []
    hashes = set(
        keys_df.agg(F.collect_set(hash_bucket(max_buckets, *keys_df.columns))).first()[
            0
        ]
    )
    matched, pruned = zip(*(layer.split(hashes) for layer in layers))
    return [layer for layer in matched if layer.live], [
        layer for layer in pruned if layer.live
    ]
