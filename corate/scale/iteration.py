"""Utilities for iterative algorithms that propagate values over a fixed set of graph links."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.numeric import hash_bucket, sum_or_zero
from corate.scale.scratch import RollingCheckpoint, materialize, scratch_scope
from corate.scale.sizing import (
    DataFrameSize,
    broadcast_if_small,
    measure_size,
    estimate_task_count,
)

PropagateFn = Callable[[DataFrame], DataFrame]

# Maximum number of links for one target that a single task should process.
MAX_LINKS_PER_PIECE = 500_000
# Each block of links needs a copy of the values. Tasks stream their block, so blocks can be large.
LINKS_PER_BLOCK = 16_000_000
# Approximate number of broadcasts through the driver per loop. They share one broadcast size limit.
BROADCASTS_PER_LOOP = 32

_BLOCK = "link_block"


@contextmanager
def carrier(
    links: DataFrame, source: str, target: str, value_size: DataFrameSize
) -> Iterator[PropagateFn]:
    """Yield a function that joins one row of values per ``source`` to the links.

    The links are partitioned and cached once, so no iteration reshuffles them. The values are
    broadcast if ``value_size`` allows it, and shuffled otherwise.
    """
    total_size = DataFrameSize(value_size.rows, value_size.bytes * BROADCASTS_PER_LOOP)
    build_propagator = (
        _build_broadcast_propagator
        if total_size.fits_broadcast
        else _build_shuffle_propagator
    )
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.persist().unpersist)
            # The planner only uses a cache's partitioning once the cache is materialized.
            df.count()
            return df

        yield build_propagator(links, source, target, cache)


def aggregate_by_target(
    propagated: DataFrame, target: str, *aggregates: Column
) -> DataFrame:
    """Aggregate :func:`carrier` output by target, with no shuffle unless a hot key was split."""
    block_cols = [_BLOCK] if _BLOCK in propagated.columns else []
    return propagated.groupBy(target, *block_cols).agg(*aggregates).drop(_BLOCK)


def _build_broadcast_propagator(
    links: DataFrame, source: str, target: str, cache: Callable
) -> PropagateFn:
    """Partition links by target for shuffle-free grouping, or by source and target if skewed."""
    degrees = links.groupBy(target).count()
    num_links, max_degree = degrees.agg(sum_or_zero("count"), F.max("count")).first()
    num_partitions = estimate_task_count(
        links.sparkSession, num_links, MAX_LINKS_PER_PIECE
    )
    is_skewed = (max_degree or 0) > num_links / num_partitions
    partitioned = cache(
        links.repartition(
            num_partitions, *([source, target] if is_skewed else [target])
        )
    )
    return lambda values: partitioned.join(F.broadcast(values), source)


def _build_shuffle_propagator(
    links: DataFrame, source: str, target: str, cache: Callable
) -> PropagateFn:
    """Partition links into blocks by target and send each value once to every block that needs it.

    A hot target whose links would fill a block is salted across all blocks.
    """
    num_links = links.count()
    num_blocks = max(
        estimate_task_count(links.sparkSession, num_links, LINKS_PER_BLOCK),
        links.sparkSession.sparkContext.defaultParallelism,
    )
    is_hot_key = F.col("count") > max(MAX_LINKS_PER_PIECE, num_links / num_blocks)
    hot_keys = materialize(
        links.groupBy(target).count().filter(is_hot_key).toDF(target, "hub_links")
    )
    hot_keys_size = measure_size(hot_keys)
    block_id = hash_bucket(
        num_blocks, target, F.when(F.col("hub_links").isNotNull(), F.col(source))
    )
    partitioned = cache(
        links.join(broadcast_if_small(hot_keys, hot_keys_size), target, "left")
        .select(*links.columns, block_id.alias(_BLOCK))
        .repartitionById(num_blocks, _BLOCK)
        .sortWithinPartitions(_BLOCK, source)
    )
    routing_table = cache(
        partitioned.select(source, _BLOCK)
        .distinct()
        .repartition(num_blocks, source)
        .groupBy(source)
        .agg(F.collect_list(_BLOCK).alias(_BLOCK))
        .sortWithinPartitions(source)
    )

    def propagate(values: DataFrame) -> DataFrame:
        replicated = values.join(routing_table.hint("merge"), source).withColumn(
            _BLOCK, F.explode(_BLOCK)
        )
        shuffled = replicated.repartitionById(num_blocks, _BLOCK).hint("merge")
        propagated = partitioned.join(shuffled, [_BLOCK, source])
        return propagated.drop(_BLOCK) if hot_keys_size.rows else propagated

    return propagate


def iterate(
    values: DataFrame,
    step: Callable[[DataFrame, int], DataFrame],
    num_iterations: int,
    store_every: int = 5,
) -> DataFrame:
    """Apply ``step(values, iteration)`` repeatedly and return the checkpointed result.

    Periodic checkpoints truncate the lineage and limit recomputation after an executor is lost.
    Earlier values and any scratch data written by the steps are freed after each checkpoint.
    """
    checkpoint = RollingCheckpoint(values.sparkSession)
    for iterations in batched(range(1, num_iterations + 1), store_every):
        with scratch_scope(values.sparkSession):
            for iteration in iterations:
                values = step(values, iteration)
            values = checkpoint.store(values)
    return values
