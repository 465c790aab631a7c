"""Pack many small records into a few rows to reduce shuffle overhead.

A parcel is a single row holding all records that one group sends to another. Each field is a
binary column of delta-encoded varints, so a sorted or repeated value takes one or two bytes
instead of the forty it would need as a separate row.
"""

import numpy as np
import pyarrow as pa

from corate.llm.batches import lengths_to_offsets, run_bounds

_VARINT_SIZE_LIMITS = np.array([2 ** (7 * size) for size in range(1, 10)], np.uint64)
_VARINT_STOP_BIT = 0x80


def schema(*fields: str) -> str:
    """Return the Spark DDL schema for parcels with the given fields."""
    return ", ".join(
        ["sender BIGINT", "recipient BIGINT", *(f"{name} BINARY" for name in fields)]
    )


def pack(sender: int, recipients: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Encode records of 64-bit integers as one parcel per recipient, preserving their order."""
    order = np.argsort(recipients, kind="stable")
    bounds = run_bounds(recipients[order])
    columns = {
        "sender": np.full(len(bounds) - 1, sender, np.int64),
        "recipient": recipients[order[bounds[:-1]]].astype(np.int64),
    }
    return pa.table(
        columns
        | {name: _encode_varints(fields[name][order], bounds) for name in fields}
    )


def unpack(parcels: pa.Table) -> dict[str, np.ndarray]:
    """Decode parcels into the fields and ``sender`` of every record, as signed integers."""
    records = {}
    for name in parcels.column_names[2:]:
        records[name], counts = _decode_varints(
            parcels[name].cast(pa.large_binary()).combine_chunks()
        )
    return records | {"sender": np.repeat(parcels["sender"].to_numpy(), counts)}


def _encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    values = values.view(np.uint64)
    deltas = np.diff(values, prepend=np.uint64(0))
    deltas[bounds[:-1]] = values[bounds[:-1]]
    offsets = lengths_to_offsets(
        np.searchsorted(_VARINT_SIZE_LIMITS, deltas, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(deltas):
        data[positions] = deltas.astype(np.uint8) & 0x7F
        remaining = np.flatnonzero(deltas > 0x7F)
        deltas = deltas[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] |= _VARINT_STOP_BIT
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _decode_varints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all decoded values and the number of values in each parcel."""
    if not len(column):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    stop_positions = np.flatnonzero(data >= _VARINT_STOP_BIT)
    sizes = np.diff(stop_positions, prepend=-1)
    deltas = (data[stop_positions] & 0x7F).astype(np.int64)
    for lookback in range(1, sizes.max()):
        remaining = np.flatnonzero(sizes > lookback)
        deltas[remaining] = (
            deltas[remaining] << 7 | data[stop_positions[remaining] - lookback]
        )
    bounds = np.searchsorted(stop_positions, offsets - offsets[0])
    prefix_sums = lengths_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(
        prefix_sums[bounds[:-1]], np.diff(bounds)
    ), np.diff(bounds)
