"""MinHash signatures and their sequential Bayesian test (Satuluri and Parthasarathy, VLDB 2012).

Two signatures match at a position with a probability that increases with the Jaccard similarity of
their shingle sets. They are compared one batch of positions at a time, and a pair is pruned as
soon as the posterior probability that it meets the threshold is too small.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from corate.llm.batches import lengths_to_offsets, split_batches
from corate.llm.words import Words, mix, encode_utf8

HASHES = 256
HASHES_PER_BATCH = 32
# Signatures store one byte per hash, so unrelated sets match by chance at this rate.
COLLISION_PROBABILITY = 1 / 256
SKETCH_FIELDS = (
    "n_shingles BIGINT, digest BINARY, signature BINARY, buckets ARRAY<BIGINT>"
)

# Bytes of text per batch, sized so its shingles stay in the CPU cache across all hash functions.
_CACHED_BYTES = 2**19
_PAIRS_PER_BATCH = 2**17


@dataclass(frozen=True)
class MinHashTest:
    """Near-duplicate test with a Jaccard threshold and a bound on the false negative rate.

    Each text is represented by its distinct shingles of ``shingle_words`` words, with A-Z
    lowercased. A shorter text has a single shingle containing all its words. The
    ``miss_probability`` budget is split equally between LSH banding and pruning.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word or more, and the threshold must lie in (0, 1]"
            )
        if not (1 - self.threshold) ** HASHES * 2 < self.miss_probability < 1:
            raise ValueError(f"{HASHES} hashes cannot reach this miss probability")

    @cached_property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that pairs exactly at the threshold match."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @cached_property
    def band_rows(self) -> int:
        """The maximum rows per LSH band that keep misses at the threshold within budget."""
        return max(
            rows
            for rows in range(1, HASHES + 1)
            if (1 - self.threshold**rows) ** (HASHES // rows)
            <= self.miss_probability / 2
        )

    @cached_property
    def least_agreements(self) -> list[int]:
        """The minimum cumulative matches a pair needs after each batch to remain a candidate."""
        sizes = range(HASHES_PER_BATCH, HASHES + 1, HASHES_PER_BATCH)
        bound = self.miss_probability / 2 / len(sizes)
        return [
            next((m for m in range(n) if self.posterior(m, n) >= bound), n)
            for n in sizes
        ]

    def posterior(self, n_matches: int, n_compared: int) -> float:
        """Return the probability that the similarity meets the threshold, given the matches.

        A uniform prior on the match rate gives a Beta posterior, whose tail is this binomial
        sum. Unlike a fitted prior, it bounds the false negative rate for any corpus.
        """
        rate = self.threshold + (1 - self.threshold) * COLLISION_PROBABILITY
        trials = n_compared + 1
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(n_matches + 1)
        )

    def survivors(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the :func:`signature_matrix` row pairs that are not pruned."""
        is_candidate = np.zeros(len(left), bool)
        batches = signatures.reshape(-1, HASHES // HASHES_PER_BATCH, HASHES_PER_BATCH)
        for start in range(0, len(left), _PAIRS_PER_BATCH):
            active = np.arange(start, min(start + _PAIRS_PER_BATCH, len(left)))
            matches = np.zeros(len(active), np.int64)
            for batch, min_matches in enumerate(self.least_agreements):
                matches += (
                    batches[left[active], batch] == batches[right[active], batch]
                ).sum(1)
                active = active[matches >= min_matches]
                matches = matches[matches >= min_matches]
            is_candidate[active] = True
        return is_candidate

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        words = Words.of([text.lower() for text in texts])
        hashes = words.window_hashes(self.shingle_words)

        def hash_shingles(text: bytes, start: int, end: int) -> np.ndarray:
            if end - start < self.shingle_words:
                digest = hashlib.blake2b(
                    b" ".join(text.lower().split()), digest_size=8
                ).digest()
                return np.frombuffer(digest, np.uint64)[: end - start]
            sorted_hashes = np.sort(hashes[start : end - self.shingle_words + 1])
            return sorted_hashes[
                np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
            ]

        return [
            hash_shingles(text, *span)
            for text, span in zip(texts, pairwise(words.bounds.tolist()))
        ]

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map ``(key, text)`` to ``key`` and ``SKETCH_FIELDS``; digests identify shingle sets."""
        for batch in split_batches(batches, "text", _CACHED_BYTES):
            sets = self.shingle_sets(encode_utf8(batch["text"]))
            minhashes = _compute_minhashes(sets)
            bands = HASHES // self.band_rows
            buckets = (
                minhashes[:, : bands * self.band_rows]
                .reshape(len(sets) * bands, -1)
                .sum(1)
            )
            offsets = pa.array(range(0, len(buckets) + 1, bands), pa.int32())
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [
                        hashlib.sha256(shingles).digest()[:16] for shingles in sets
                    ],
                    "signature": [row.tobytes() for row in minhashes.astype(np.uint8)],
                    "buckets": pa.ListArray.from_arrays(
                        offsets, buckets.view(np.int64)
                    ),
                }
            )


class ExactShingleSets:
    """Shingle sets for exact Jaccard comparison, built lazily from words rather than hashes."""

    def __init__(self, test: MinHashTest, texts: list[bytes]) -> None:
        self._texts = texts
        self._width = test.shingle_words
        self._part, self._whole = test.ratio.as_integer_ratio()
        self._numbers = defaultdict(count().__next__)
        self._sets: dict[int, set[int]] = {}

    def are_similar(self, a: int, b: int) -> bool:
        """Return whether the texts at indices ``a`` and ``b`` meet the Jaccard threshold."""
        left, right = self._set(a), self._set(b)
        n_shared = len(left) - len(left - right)
        return (
            n_shared * self._whole
            >= (len(left) + len(right) - n_shared) * self._part
            > 0
        )

    def _set(self, index: int) -> set[int]:
        if index not in self._sets:
            words = self._texts[index].lower().split()
            shingles = zip(
                *(words[start:] for start in range(min(self._width, len(words))))
            )
            self._sets[index] = set(
                map(self._numbers.__getitem__, map(b" ".join, shingles))
            )
        return self._sets[index]


def signature_matrix(*columns: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack the signature columns into a matrix with one signature per row."""
    signatures = b"".join(
        signature for column in columns for signature in column.to_pylist()
    )
    return np.frombuffer(signatures, np.uint8).reshape(-1, HASHES)


def _compute_minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """Return the minimum per set and hash function, rehashed with that function's seed.

    The shingles are already hashed, so multiplying by an odd constant permutes them well.
    """
    sets = [shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in sets]
    hashes = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    seeds = np.arange(1, HASHES + 1, dtype=np.uint64)
    minhashes = np.empty((len(sets), HASHES), np.uint64)
    permuted = np.empty_like(hashes)
    for i, multiplier in enumerate(mix(seeds.copy()).astype(np.uint32) | 1):
        minhashes[:, i] = np.minimum.reduceat(
            np.multiply(hashes, multiplier, permuted), starts
        )
    return mix(minhashes | seeds << 32)
