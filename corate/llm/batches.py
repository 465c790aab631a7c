"""Utilities for splitting task input into chunks whose size is independent of partition size."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Bytes of input text that a task processes at a time.
CHUNK_BYTES = 2**20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to two chunks, unless the session already sets a limit.

    Several copies of each batch are held off-heap, which is costly at Spark's default batch size.
    This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(2 * CHUNK_BYTES))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``limit`` bytes in ``column``, not counting their last row."""
    for batch in batches:
        sizes = _row_byte_sizes(batch, column)
        for start, end in pairwise(run_bounds((np.cumsum(sizes) - sizes) // limit)):
            yield batch.slice(start, end - start)


def bounded_groups(
    batches: Iterable[pa.RecordBatch], key: str, column: str, limit: int
) -> Iterator[pa.Table]:
    """Yield rows grouped by an integer ``key``. The input must be sorted by that key.

    Groups with more than ``limit`` bytes in ``column`` are split into chunks. Chunk boundaries
    do not depend on how the input is batched.
    """

    def iter_keyed_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        current_key, group_bytes = None, 0
        for batch in batches:
            keys = batch[key].to_numpy()
            sizes = _row_byte_sizes(batch, column)
            for start, end in pairwise(run_bounds(keys)):
                if keys[start] != current_key:
                    current_key, group_bytes = keys[start], 0
                byte_offsets = group_bytes + lengths_to_offsets(sizes[start:end])
                chunk_ids = byte_offsets[:-1] // limit
                group_bytes = byte_offsets[-1]
                for lo, hi in pairwise(run_bounds(chunk_ids)):
                    yield (current_key, chunk_ids[lo]), batch.slice(start + lo, hi - lo)

    for _, keyed_slices in groupby(iter_keyed_slices(), key=lambda pair: pair[0]):
        yield pa.Table.from_batches(batch_slice for _, batch_slice in keyed_slices)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    if not len(values):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1], [True]]))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _row_byte_sizes(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
