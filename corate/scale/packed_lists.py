"""Compact binary encoding of numeric and string lists, for rows replicated in a shuffle.

Numbers are encoded as varints, so a count or the delta between two ascending ids takes one or
two bytes instead of the eight used by Spark arrays. Each string list is compressed with DEFLATE,
which is nearly as effective for sorted ids. The encoding is lossless.
"""

import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of values converted per batch, which bounds memory usage.
NUMBERS_AT_ONCE = 131_072

_SIZE_LIMITS = np.array([2 ** (7 * size) for size in range(1, 10)], np.uint64)
_MORE = 0x80
_WITHOUT_HEADER = -zlib.MAX_WBITS
_LENGTH = np.dtype("<u4")


def pack(lists: pa.Array, gaps: bool = False) -> pa.Array:
    """Encode each list of non-null values as bytes. ``gaps`` delta-encodes ascending integers."""
    batches = [
        _pack(batch, gaps) for batch in _pieces(lists, pc.list_value_length(lists))
    ]
    return pa.chunked_array(batches, pa.binary()).combine_chunks()


def unpack(
    packed: pa.Array, kind: pa.DataType, gaps: bool = False
) -> Iterator[pa.ListArray]:
    """Decode the output of :func:`pack` into batches of lists with element type ``kind``."""
    return (
        _unpack(batch, kind, gaps)
        for batch in _pieces(packed, pc.binary_length(packed))
    )


class PackedTable:
    """An Arrow table with the :func:`unpack` arguments needed to decode each packed column."""

    def __init__(self, rows: pa.Table, packing: dict[str, tuple] | None = None) -> None:
        self.rows, self.packing = rows, packing or {}

    def lists(self, name: str) -> Iterator[pa.ListArray]:
        """Yield a column's lists in batches, decoding them if the column is packed."""
        for chunk in self.rows[name].chunks:
            if name in self.packing:
                yield from unpack(chunk, *self.packing[name])
            else:
                yield from _pieces(chunk, pc.list_value_length(chunk))

    def kind(self, name: str) -> pa.DataType:
        """Return the element type of a list column."""
        return (
            self.packing[name][0]
            if name in self.packing
            else self.rows[name].type.value_type
        )

    def unpacked(self) -> pa.Table:
        """Return the table with all packed columns decoded."""
        columns = dict(zip(self.rows.column_names, self.rows.columns))
        for name in self.packing:
            columns[name] = pa.chunked_array(
                list(self.lists(name)), pa.list_(self.kind(name))
            )
        return pa.table(columns)


def _pieces(array: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    batch_ids = _lengths_to_offsets(sizes.to_numpy())[:-1] // NUMBERS_AT_ONCE
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
    return (array[start:end] for start, end in pairwise([*starts, len(array)]))


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _pack(lists: pa.Array, gaps: bool) -> pa.Array:
    if pa.types.is_string(lists.type.value_type):
        return _pack_texts(lists)
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten()
    list_offsets = _lengths_to_offsets(lengths)
    if pa.types.is_floating(values.type):
        codes = _zigzag_swap_half_steps(values.to_numpy().astype(float).view(np.int64))
    else:
        codes = values.to_numpy().astype(np.int64)
    if gaps:
        previous = np.roll(codes, 1)
        previous[list_offsets[:-1][lengths > 0]] = 0
        codes = codes - previous
    codes = codes.view(np.uint64)
    offsets = _lengths_to_offsets(
        np.searchsorted(_SIZE_LIMITS, codes, side="right") + 1
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(codes):
        data[positions] = codes.astype(np.uint8) | _MORE
        remaining = np.flatnonzero(codes >= _MORE)
        codes = codes[remaining] >> 7
        positions = positions[remaining] + 1
    data[offsets[1:] - 1] ^= _MORE
    buffers = [
        None,
        pa.py_buffer(offsets[list_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lists), buffers)


def _unpack(packed: pa.Array, kind: pa.DataType, gaps: bool) -> pa.ListArray:
    if pa.types.is_string(kind):
        return _unpack_texts(packed)
    offsets = _lengths_to_offsets(pc.binary_length(packed).to_numpy())
    # Copy the slice so that its data starts at offset zero of the buffer.
    data = np.frombuffer(pa.concat_arrays([packed]).buffers()[2], np.uint8, offsets[-1])
    varint_ends = np.flatnonzero(data < _MORE)
    codes = data[varint_ends].astype(np.int64)
    sizes = np.diff(varint_ends, prepend=-1)
    for i in range(1, sizes.max(initial=1)):
        remaining = np.flatnonzero(sizes > i)
        codes[remaining] = (
            codes[remaining] << 7 | data[varint_ends[remaining] - i] ^ _MORE
        )
    list_offsets = np.searchsorted(varint_ends, offsets)
    if gaps:
        prefix_sums = _lengths_to_offsets(codes)
        codes = prefix_sums[1:] - np.repeat(
            prefix_sums[list_offsets[:-1]], np.diff(list_offsets)
        )
    values = (
        _zigzag_swap_half_steps(codes).view(float)
        if pa.types.is_floating(kind)
        else codes
    )
    return pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), pa.array(values).cast(kind)
    )


def _pack_texts(lists: pa.Array) -> pa.Array:
    """Serialize each list as its length, string sizes and string bytes, then compress it."""
    lengths = pc.list_value_length(lists).to_numpy()
    sizes = pc.binary_length(lists.flatten()).to_numpy()
    headers = np.insert(sizes, _lengths_to_offsets(lengths)[:-1], lengths).astype(
        _LENGTH
    )
    payloads = pc.binary_join(lists, "").cast(pa.binary()).to_pylist()
    packed = [
        zlib.compress(headers[start:end].tobytes() + payload, wbits=_WITHOUT_HEADER)
        for (start, end), payload in zip(
            pairwise(_lengths_to_offsets(lengths + 1)), payloads
        )
    ]
    return pa.array(packed, pa.binary())


def _unpack_texts(packed: pa.Array) -> pa.ListArray:
    lengths = []
    sizes = []
    payloads = []
    width = _LENGTH.itemsize
    for compressed in packed.to_pylist():
        data = zlib.decompress(compressed, _WITHOUT_HEADER)
        lengths.append(int.from_bytes(data[:width], "little"))
        header_size = width * (1 + lengths[-1])
        sizes.append(data[width:header_size])
        payloads.append(data[header_size:])
    offsets = pa.array(
        _lengths_to_offsets(np.frombuffer(b"".join(sizes), _LENGTH)), pa.int32()
    )
    buffers = [None, offsets.buffers()[1], pa.py_buffer(b"".join(payloads))]
    values = pa.Array.from_buffers(pa.string(), sum(lengths), buffers)
    return pa.ListArray.from_arrays(
        _lengths_to_offsets(lengths).astype(np.int32), values
    )


def _zigzag_swap_half_steps(bits: np.ndarray) -> np.ndarray:
    """Swap the bit patterns of 0, -0.5, 0.5, -1, ... with the zigzag codes 0, 1, 2, 3, ...

    This gives rating sums and counts short varints and leaves other doubles unchanged. The
    function is its own inverse.
    """
    values = bits.view(float)
    halves = (np.where(np.abs(values) < 2**30, values, 0) * 2).astype(np.int64)
    is_half_step = (halves / 2).view(np.int64) == bits
    is_code = bits.view(np.uint64) < 2**32 - 1
    decoded = ((bits >> 1 ^ -(bits & 1)) / 2).view(np.int64)
    return np.where(
        is_half_step, halves << 1 ^ halves >> 63, np.where(is_code, decoded, bits)
    )
