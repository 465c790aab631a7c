"""Aggregate materialized contributions that are mostly clustered by user.

With such input, nearly every sum is complete map-side, and Spark's aggregation would shuffle each
one as a separate row. This module shuffles a user's sums as a single row of packed lists instead.
The result does not depend on row order.
"""

import math
import sys
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket
from corate.scale import packed_lists
from corate.scale.sizing import estimate_task_count

cloudpickle.register_pickle_by_value(packed_lists)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target average number of contribution rows per group of users whose sums are merged together.
ROWS_PER_GROUP = 2_000_000
_GROUPS_PER_TASK = 8
_BATCHES_AT_ONCE = 16

_KEY = ["user_id", "item_id"]
_SUMS = ["total", "weight"]


def sum_runs(contributions: DataFrame, about_rows: int | None = None) -> DataFrame:
    """Sum contributions into ``(user_id, item_id, total, weight)``.

    Requires integer or string movie ids and no nulls. The input is counted first to size the
    tasks, unless an estimate is given in ``about_rows``.
    """
    user_type, item_type = (dict(contributions.dtypes)[name] for name in _KEY)
    packed_type, arrow_type = (
        ("string", pa.string()) if item_type == "string" else ("bigint", pa.int64())
    )
    value_cols = (F.col(name).cast("double") for name in ("weighted", "cooc"))
    df = contributions.select(
        "user_id", F.col("item_id").cast(packed_type), *value_cols
    )
    df = df.toDF(*_KEY, *_SUMS)
    num_rows = about_rows or contributions.count()
    num_tasks = estimate_task_count(
        df.sparkSession, num_rows, ROWS_PER_GROUP * _GROUPS_PER_TASK
    )
    num_groups = max(num_tasks, math.ceil(num_rows / ROWS_PER_GROUP))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_runs(batches, arrow_type)

    return (
        df.mapInArrow(
            _pack_runs,
            f"user_id {user_type}, item_id binary, total binary, weight binary",
        )
        .withColumn("users", hash_bucket(num_groups, "user_id"))
        .repartitionById(num_tasks, "users")
        .groupBy("users")
        .applyInArrow(
            merge,
            f"user_id {user_type}, item_id {packed_type}, total double, weight double",
        )
        .withColumn("item_id", F.col("item_id").cast(item_type))
    )


def _sum_by_key(table: pa.Table) -> pa.Table:
    sums = table.group_by(_KEY, use_threads=False).aggregate(
        [(name, "sum") for name in _SUMS]
    )
    return sums.rename_columns([*_KEY, *_SUMS])


def _pack_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        sums = _sum_by_key(pa.Table.from_batches(chunk)).sort_by(
            [(name, "ascending") for name in _KEY]
        )
        user_ids, run_lengths = sums["user_id"].value_counts().flatten()
        offsets = np.append(0, np.cumsum(run_lengths)).astype(np.int32)
        runs = {"user_id": user_ids}
        for name in ("item_id", *_SUMS):
            lists = pa.ListArray.from_arrays(offsets, sums[name].combine_chunks())
            runs[name] = packed_lists.pack(lists, gaps=name == "item_id")
        yield pa.record_batch(runs)


def _merge_runs(
    batches: Iterator[pa.RecordBatch], movie: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Unpack and sum runs, compacting the buffer as it grows so memory scales with the result."""
    packing = {"item_id": (movie, True)} | dict.fromkeys(_SUMS, (pa.float64(), False))
    buffer = []
    for batch in batches:
        runs = packed_lists.PackedTable(pa.table(batch), packing).unpacked()
        lists = {name: runs[name].combine_chunks() for name in packing}
        user_ids = runs["user_id"].take(lists["item_id"].value_parent_indices())
        buffer.append(
            pa.table(
                {"user_id": user_ids} | {name: lists[name].flatten() for name in lists}
            )
        )
        if sum(map(len, buffer[1:])) > max(ROWS_PER_GROUP, len(buffer[0])):
            buffer = [_sum_by_key(pa.concat_tables(buffer))]
    yield from _sum_by_key(pa.concat_tables(buffer)).to_batches()
