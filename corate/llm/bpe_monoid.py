"""Byte-level BPE as a monoid: the encoding of ``a + b`` is derived from those of ``a`` and ``b``.

An encoding is a list of pieces, one per match of the split pattern, each holding its token ids as
little-endian unsigned 32-bit integers. Texts are halved recursively, and adjacent encodings are
joined by re-encoding a window around their boundary. The window doubles until everything outside
it is provably unchanged. The same approach is applied to the bytes of a very long match.
"""

import base64
import struct
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

# The GPT-2 split pattern. The correctness of Encoder.join depends on its structure.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Maximum leaf sizes when recursively splitting a text, a single match, and the ids to decode.
LEAF_CHARS = 2048
LEAF_BYTES = 64
LEAF_IDS = 4096
# Maximum number of matches cached per encoder. The cache is cleared when full.
CACHED_MATCHES = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. Ranks are also token ids."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Decoder:
    """Decodes packed token ids to bytes, skipping ids that are not in the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [by_id.get(rank, b"") for rank in range(max(by_id) + 2)]
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode ids by recursive halving. Unlike encoding, this needs no boundary handling."""
        if len(ids) > 4 * LEAF_IDS:
            middle = len(ids) // 8 * 4
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        indices = np.minimum(
            np.frombuffer(ids, "<u4", len(ids) // 4), len(self._tokens) - 1
        )
        _, offsets, data = self._tokens.take(indices).buffers()
        return data[: np.frombuffer(offsets, np.int32)[len(indices)]].to_pybytes()


class Encoder(dict[str, bytes]):
    """Encodes texts and caches the encoded pieces of split pattern matches."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, match: str) -> bytes:
        data = match.encode()
        tokens = [data] if data in self._ranks else self._tokenize(data)
        piece = struct.pack(f"<{len(tokens)}I", *map(self._ranks.__getitem__, tokens))
        if len(self) >= CACHED_MATCHES:
            self.clear()
        if len(data) <= LEAF_BYTES:
            self[match] = piece
        return piece

    def encode(self, text: str) -> list[bytes]:
        """Encode a text as a list of pieces."""
        if len(text) <= LEAF_CHARS:
            return self._encode_leaf(text)
        middle = len(text) // 2
        return self.join(self.encode(text[:middle]), self.encode(text[middle:]))

    def reduce(self, encodings: list[list[bytes]]) -> list[bytes]:
        """Join the encodings of one or more consecutive texts by balanced tree reduction."""
        if len(encodings) == 1:
            return encodings[0]
        middle = len(encodings) // 2
        return self.join(
            self.reduce(encodings[:middle]), self.reduce(encodings[middle:])
        )

    def join(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """Combine the encodings of two texts into the encoding of their concatenation.

        The pattern has no lookbehind, and only the last two matches can depend on where a text
        ends, so all earlier left pieces are unchanged. If the window still ends in the same two
        pieces, the match boundaries have realigned and the remaining right pieces are unchanged.
        """
        lookahead = 4
        while True:
            ids = b"".join(left[-2:] + right[:lookahead])
            tokens = map(
                self._tokens.__getitem__, struct.unpack(f"<{len(ids) // 4}I", ids)
            )
            window = self._encode_leaf(b"".join(tokens).decode())
            if (
                lookahead >= len(right)
                or window[-2:] == right[lookahead - 2 : lookahead]
            ):
                return left[:-2] + window + right[lookahead:]
            lookahead *= 2

    def _encode_leaf(self, text: str) -> list[bytes]:
        return list(map(self.__getitem__, self._split(text)))

    def _tokenize(self, data: bytes) -> list[bytes]:
        """Tokenize a single match of the split pattern.

        A token sequence is a valid BPE encoding if and only if every adjacent pair is one
        (Berglund and van der Merwe, 2023). If the window's first and last tokens are unchanged,
        every adjacent pair comes from one of three valid encodings, so the result is valid.
        """
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        middle, radius = len(data) // 2, 2
        left = self._tokenize(data[:middle])
        right = self._tokenize(data[middle:])
        while True:
            window = self._merge(b"".join(left[-radius:] + right[:radius]))
            is_left_stable = radius >= len(left) or window[0] == left[-radius]
            if is_left_stable and (
                radius >= len(right) or window[-1] == right[radius - 1]
            ):
                return left[:-radius] + window + right[radius:]
            radius *= 2

    def _merge(self, data: bytes) -> list[bytes]:
        """Repeatedly merge the adjacent pair that forms the lowest-rank token, leftmost first."""
        get_rank, size = self._ranks.get, len(data)
        ends = list(range(1, size + 2))
        previous = list(range(-1, size))
        pairs = (
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = [pair for pair in pairs if pair[0] is not None]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            right_start = ends[start]
            if not right_start or ends[right_start] != end:
                continue
            ends[start], ends[right_start], previous[end] = end, 0, start
            if start and (rank := get_rank(data[previous[start] : end])) is not None:
                heappush(heap, (rank, previous[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return [data[start : ends[start]] for start in range(size) if ends[start]]
