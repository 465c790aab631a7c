"""Consecutive row numbers and running totals without shuffling all rows to a single partition."""

from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.scale.scratch import materialize


def number_runs(df: DataFrame, run_cols: list[str], output_col: str) -> DataFrame:
    """Number rows from 1, ordering runs by ``run_cols`` and preserving row order within each.

    Each run must be a partition or a file split. This keeps the run length table, which is
    collected and broadcast, no larger than Spark's own task list.
    """
    with_ids = materialize(df.withColumn(output_col, F.monotonically_increasing_id()))
    runs = with_ids.groupBy(*run_cols).agg(
        F.min(output_col).alias("first"), F.count("*").alias("length")
    )
    run_stats = runs.toArrow().sort_by([(column, "ascending") for column in run_cols])
    starts = accumulate(run_stats["length"].to_pylist(), initial=1)
    offsets = [
        start - first_id
        for start, first_id in zip(starts, run_stats["first"].to_pylist())
    ]
    offset_table = run_stats.select(run_cols).append_column(
        "shift", pa.array(offsets, pa.int64())
    )
    return (
        with_ids.join(
            F.broadcast(df.sparkSession.createDataFrame(offset_table)), run_cols
        )
        .withColumn(output_col, F.col(output_col) + F.col("shift"))
        .drop("shift")
    )


def number_rows(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> DataFrame:
    """Number rows from 1, sorted by ``order_by``. The ordering must have no ties."""
    sorted_df = df.orderBy(*order_by).withColumn("sorted_range", F.spark_partition_id())
    return number_runs(sorted_df, ["sorted_range"], output_col).drop("sorted_range")


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: list[Column | str], weight_col: str, output_col: str
) -> DataFrame:
    """Add the sum of integer ``weight_col`` over all preceding rows. ``order_by`` must have no ties."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("sorted_range", F.spark_partition_id())
    )
    partition_totals = sorted_df.groupBy("sorted_range").agg(
        F.sum(weight_col).alias("total")
    )
    totals_table = partition_totals.toArrow().sort_by("sorted_range")
    offsets = list(accumulate(totals_table["total"].to_pylist(), initial=0))[:-1]
    offset_table = totals_table.select(["sorted_range"]).append_column(
        "shift", pa.array(offsets, pa.int64())
    )
    window = Window.partitionBy("sorted_range").orderBy(*order_by)
    return (
        sorted_df.join(
            F.broadcast(df.sparkSession.createDataFrame(offset_table)), "sorted_range"
        )
        .withColumn(
            output_col,
            F.col("shift") + F.sum(weight_col).over(window) - F.col(weight_col),
        )
        .drop("sorted_range", "shift")
    )
