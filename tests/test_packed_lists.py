"""Tests that list packing is lossless and keeps the grid's replicated matrix columns small."""

import numpy as np
import pyarrow as pa
import pytest

from corate.operators import grid
from corate.scale import packed_lists
from tests.traffic import shuffled

INTEGERS = [0, 1, -1, 127, 128, 2**32 - 2, 2**32 - 1, 2**32, 2**63 - 1, -(2**63)]
DOUBLES = [
    0.0,
    -0.0,
    0.5,
    -3.5,
    0.1,
    2**30,
    2**30 - 0.5,
    -(2**30),
    np.inf,
    np.nan,
    1e308,
]


@pytest.mark.parametrize("gaps", [False, True])
@pytest.mark.parametrize("kind", [np.int64, np.float64])
def test_numeric_lists_round_trip(kind, gaps, monkeypatch):
    monkeypatch.setattr(packed_lists, "NUMBERS_AT_ONCE", 50)
    random_bits = np.random.default_rng(0).integers(-(2**63), 2**63, 500)
    bits = np.concatenate([INTEGERS, np.array(DOUBLES).view(np.int64), random_bits])
    offsets = [0, 0, 0, 3, 3, *range(20, 500, 30), len(bits), len(bits)]
    lists = pa.ListArray.from_arrays(offsets, bits.view(kind))[1:]
    packed = packed_lists.pack(lists, gaps)
    unpacked = pa.concat_arrays(
        packed_lists.unpack(packed, lists.type.value_type, gaps)
    )
    assert unpacked.value_lengths() == lists.value_lengths()
    assert unpacked.flatten().to_numpy().tobytes() == bits.tobytes()


def test_string_lists_round_trip(monkeypatch):
    monkeypatch.setattr(packed_lists, "NUMBERS_AT_ONCE", 50)
    # The invalid UTF-8 is synthetic test data.
    edge_cases = [b"7", b"007", b"", "ü 1".encode(), b"\xff\x00", b"x" * 70_000]
    strings = [
        [b"left out"],
        [],
        edge_cases,
        [b""],
        [b"%d" % number for number in range(300)],
        edge_cases,
        [],
    ]
    lists = pa.array(strings).view(pa.list_(pa.string()))[1:]
    unpacked = pa.concat_arrays(
        packed_lists.unpack(packed_lists.pack(lists), pa.string())
    )
    assert unpacked.view(pa.list_(pa.binary())).to_pylist() == strings[1:]


def test_replicated_columns_shuffle_under_three_bytes_per_cell(spark):
    weights = spark.range(20_000).selectExpr(
        "id * 5 + pmod(hash(id), 5) AS item_a",
        "id % 10 AS item_b",
        "id % 7 + 1 AS cooc",
    )
    matrix = spark.range(10).selectExpr(
        "0L AS user_id", "id AS item_id", "4D AS rating"
    )
    replicated_columns = grid.Grid.lay_out(weights, matrix).columns.repartition(
        2, "item_b"
    )
    assert 0 < shuffled(replicated_columns)[0] < 3 * 20_000
