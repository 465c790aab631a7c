"""Top-k selection per group and ordering of recommendation lists."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket
from corate.operators.cooccurrence import drop_diagonal

# Default length of a recommendation list.
LIST_SIZE = 5


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    tiebreaker: str,
    k: int | Column,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, by ``order_cols`` descending and ``tiebreaker`` ascending.

    No task receives an entire group. Spark applies a constant ``k`` map-side, up to the session's
    window group limit threshold. A larger or per-group ``k`` is first applied to hash buckets
    within each group.
    """
    conf = df.sparkSession.conf
    sort_order = [*(F.desc(name) for name in order_cols), tiebreaker]

    def keep_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))
        return input_df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    if isinstance(k, Column) or k > int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = keep_top_k(
            df,
            *group_cols,
            hash_bucket(int(conf.get("spark.sql.shuffle.partitions")), tiebreaker)
        )
    return keep_top_k(df, *group_cols).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def top_k(predictions: DataFrame, k: int | Column = LIST_SIZE) -> DataFrame:
    """Return each user's top ``k`` scores as ``(user_id, rank, item_id, score)``.

    Ties are broken by ascending ``item_id``.
    """
    ranked = top_k_per_group(predictions, ["user_id"], ["score"], "item_id", k)
    return ranked.select("user_id", "rank", "item_id", "score")


def prefilter_top_k(predictions: DataFrame, k: int) -> DataFrame:
    """Return a superset of the rows :func:`top_k` keeps. Requires finite scores and non-null ids.

    Spark sorts a task's entire input before applying the limit, which may spill. When a user's
    rows are contiguous, taking the top ``k`` per Arrow batch leaves little to sort.
    """
    sort_order = [
        ("user_id", "ascending"),
        ("score", "descending"),
        ("item_id", "ascending"),
    ]

    def keep_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sorted_batch = batch.sort_by(sort_order)
            user_idx = sorted_batch["user_id"].dictionary_encode().indices.to_numpy()
            yield sorted_batch.filter(
                np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx) < k
            )

    return predictions.mapInArrow(keep_top_k, predictions.schema)


def top_k_neighbours(cells: DataFrame, k: int, weight_col: str = "cooc") -> DataFrame:
    """Return the top ``k`` off-diagonal cells for each ``item_a``, ranked by ``weight_col``."""
    return top_k_per_group(drop_diagonal(cells), ["item_a"], [weight_col], "item_b", k)


def order_recommendations(
    recommendations: DataFrame, best_first: bool = False
) -> DataFrame:
    """Sort by user id as a string (UTF-8 byte order), then worst to best unless ``best_first``."""
    rank_order = F.asc("rank") if best_first else F.desc("rank")
    return recommendations.orderBy(F.col("user_id").cast("string"), rank_order)
