"""DataFrame size estimates, used to choose task counts and broadcast joins."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from corate.functions.numeric import sum_or_zero

BROADCAST_BYTES = 64 * 2**20
# Target output rows per fan-out task, and the minimum fraction of that which justifies a task.
ROWS_PER_TASK = 4_000_000
SMALLEST_TASK = 0.025
# Maximum number of tasks in a fan-out stage per configured shuffle partition.
MAX_TASKS_PER_PARTITION = 32


class DataFrameSize(NamedTuple):
    """The row count and estimated in-memory size of a DataFrame."""

    rows: int
    bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the size is within the broadcast threshold."""
        return self.bytes <= BROADCAST_BYTES


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the bytes that each row occupies in a hash table."""
    extra_bytes = (
        _estimate_extra_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    base_size = F.lit(24 + 8 * len(df.columns)).cast("bigint")
    return sum(
        (F.coalesce(size, F.lit(0)) for size in extra_bytes if size is not None),
        base_size,
    )


def _estimate_extra_bytes(value: Column, kind: DataType) -> Column | None:
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return 16 + 8 * F.array_size(value)
    if isinstance(kind, ArrayType):
        return 16 + 16 * F.array_size(value) + F.octet_length(value.cast("string"))
    if isinstance(kind, StringType | BinaryType | StructType | MapType):
        return 8 + F.octet_length(value.cast("string"))
    return None


def measure_size(df: DataFrame) -> DataFrameSize:
    """Compute the row count and estimated byte size of a DataFrame."""
    return DataFrameSize(
        *df.agg(F.count("*"), sum_or_zero(estimate_row_bytes(df))).first()
    )


def broadcast_if_small(df: DataFrame, size: DataFrameSize) -> DataFrame:
    """Broadcast a join side if its measured size allows; otherwise the join shuffles it."""
    return F.broadcast(df) if size.fits_broadcast else df


def estimate_task_count(
    spark: SparkSession, produced_rows: float, per_task: int = ROWS_PER_TASK
) -> int:
    """Estimate the task count for a stage that produces many more rows than it reads.

    Adaptive query execution sizes tasks by their input, so it would allocate far too few.
    """
    cores = spark.sparkContext.defaultParallelism
    max_useful_tasks = math.ceil(produced_rows / (per_task * SMALLEST_TASK))
    if max_useful_tasks < cores:
        return max(1, max_useful_tasks)
    partitions = max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    waves = math.ceil(produced_rows / (cores * per_task))
    return min(waves * cores, MAX_TASKS_PER_PARTITION * partitions)
