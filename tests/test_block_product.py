"""Tests for the memory usage of a single grid cell in the block matrix product."""

import tracemalloc

import numpy as np
import pyarrow as pa

from corate.operators import block_product
from corate.scale.packed_lists import PackedTable


def score_single_user(num_movies: int) -> pa.Table:
    """Score one user who has rated every movie in a dense co-occurrence matrix."""
    rng = np.random.default_rng(0)
    ids = np.arange(num_movies)
    offsets = np.arange(num_movies + 1, dtype=np.int32) * num_movies
    entries = {"item_id": np.tile(ids, num_movies), "cooc": rng.random(num_movies**2)}
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in entries.items()
    }
    ratings = pa.table(
        {"user_id": ids * 0, "item_b": ids, "rating": rng.random(num_movies)}
    )
    columns = PackedTable(pa.table({"item_b": ids} | list_arrays))
    return block_product.sum_terms(ratings, columns, True, False, 0.0).sort_by(
        "item_id"
    )


def test_memory_overhead_is_bounded_for_very_active_user():
    tracemalloc.start()
    try:
        assert len(score_single_user(2000)) == 2000
        assert tracemalloc.get_traced_memory()[1] < 45 * 2000**2
    finally:
        tracemalloc.stop()


def test_chunked_sum_of_fractional_weights_is_bitwise_identical(monkeypatch):
    unchunked = score_single_user(100)
    monkeypatch.setattr(block_product, "PART_TERMS", 250)
    assert score_single_user(100) == unchunked
