"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from corate.llm.batches import lengths_to_offsets, concat_ranges

# One flag per byte value. By default a word is a run of anything but ASCII whitespace.
NOT_WHITE_SPACE = bytes(not bytes([value]).isspace() for value in range(256))

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_pylist()


class Words(NamedTuple):
    """Word ``w`` is ``data[starts[w]:ends[w]]``. Text ``t`` starts at word index ``bounds[t]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_bytes: bytes = NOT_WHITE_SPACE) -> "Words":
        """Split texts into words. ``word_bytes`` flags the byte values that words consist of."""
        data = b" ".join([b"", *texts, b" " * 8])
        in_word = np.frombuffer(data.translate(word_bytes), np.bool_)
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, seed: int = 0, prefix: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix`` bytes."""
        lengths = self.ends - self.starts
        if prefix is not None:
            lengths = np.minimum(lengths, prefix)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        key = mix(np.array([seed + 1], np.uint64))
        hashes = mix(
            (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) ^ key
        )
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunk_counts)
        offsets = 8 * concat_ranges(1, extra_chunk_counts)
        chunks = uint64_view[self.starts[word_indices] + offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        np.add.at(
            hashes, word_indices, mix(chunks ^ mix(offsets.view(np.uint64) + key))
        )
        return hashes + lengths.view(np.uint64) * _GOLDEN_RATIO

    def windows(self, width: int) -> np.ndarray:
        """Return the start index of each n-gram of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def window_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Return 64-bit hashes of ``width``-word n-grams by start index; see :meth:`windows`."""
        hashes, hashed_width = self.hashes(seed), 1
        while hashed_width < width:
            step = min(hashed_width, width - hashed_width)
            hashes = mix(hashes[:-step] * _GOLDEN_RATIO + hashes[step:])
            hashed_width += step
        return hashes


def mix(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place with the SplitMix64 finalizer (Steele et al., 2014)."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
