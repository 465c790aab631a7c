"""Suffix array utilities for finding long substrings shared by multiple token streams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.llm.batches import concat_ranges, run_bounds
from corate.llm.words import mix


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes on their first ``depth`` tokens by prefix doubling (Manber and Myers, 1993).

    Ties stay in text order. Returns the suffix array and the boundaries of the intervals whose
    suffixes share a prefix of at least ``depth`` tokens.
    """
    size, prefix_length = len(tokens), 1
    ranks = np.unique(tokens, return_inverse=True)[1]
    while prefix_length < depth:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks * (size + 1)
        rank_pairs[:-step] += ranks[step:] + 1
        ranks = np.unique(rank_pairs, return_inverse=True)[1]
        prefix_length += step
    sorted_ranks, suffixes = np.divmod(
        np.sort(ranks * size + np.arange(size)), max(size, 1)
    )
    return suffixes, run_bounds(sorted_ranks)


def sharing_streams(tokens: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return, per token, the maximum number of streams sharing a substring that covers it.

    Only substrings of at least ``length`` tokens count. A longer substring cannot occur in more
    streams than its parts do, so it is enough to check those of exactly ``length`` tokens.
    Stream ``s`` is ``tokens[bounds[s]:bounds[s + 1]]``, and tokens are 64-bit hashes.
    """
    suffixes, intervals, _, is_first = _build_generalized_suffix_array(
        tokens, bounds, length
    )
    counts = np.empty(len(suffixes), np.int32)
    counts[suffixes] = np.repeat(
        np.add.reduceat(is_first, intervals[:-1]), np.diff(intervals)
    )
    return np.delete(
        _compute_window_coverage(counts, length),
        bounds[1:] + np.arange(len(bounds) - 1),
    )


def count_windows(
    tokens: np.ndarray, bounds: np.ndarray, length: int, stream_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each distinct ``length``-token window and count the selected streams containing it."""
    suffixes, intervals, stream_ids, is_first = _build_generalized_suffix_array(
        tokens, bounds, length
    )
    interval_starts = intervals[:-1]
    counts = np.add.reduceat(is_first & stream_mask[stream_ids], interval_starts)
    starts = suffixes[interval_starts] - stream_ids[interval_starts]
    is_full_window = starts + length <= bounds[stream_ids[interval_starts] + 1]
    return (
        _window_hashes(tokens, starts[is_full_window], length),
        counts[is_full_window],
    )


def hash_all_windows(
    tokens: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and hash of every ``length``-token window within a single stream."""
    starts = concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
    return starts, _window_hashes(tokens, starts, length)


def sharing_by_counts(
    tokens: np.ndarray,
    bounds: np.ndarray,
    length: int,
    windows: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Compute :func:`sharing_streams` from summed :func:`count_windows` results.

    Windows missing from ``windows`` are treated as unique.
    """
    starts, hashes = hash_all_windows(tokens, bounds, length)
    indices = pc.index_in(hashes, pa.array(windows))
    window_counts = np.ones(len(tokens), np.int64)
    window_counts[starts] = np.append(counts, 1)[
        indices.fill_null(len(windows)).to_numpy()
    ]
    return _compute_window_coverage(window_counts, length)


def _build_generalized_suffix_array(
    tokens: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Run :func:`build_suffix_array` with a separator inserted after each stream.

    Also returns each suffix's stream id and whether it is that stream's first in its interval.
    """
    stream_ids = np.arange(len(bounds) - 1)
    suffixes, intervals = build_suffix_array(
        np.insert(tokens, bounds[1:], stream_ids), length
    )
    suffix_stream_ids = np.repeat(stream_ids, np.diff(bounds) + 1)[suffixes]
    is_first = np.diff(suffix_stream_ids, prepend=-1) != 0
    is_first[intervals[:-1]] = True
    return suffixes, intervals, suffix_stream_ids, is_first


def _compute_window_coverage(window_counts: np.ndarray, length: int) -> np.ndarray:
    coverage = window_counts.copy()
    for offset in range(1, length):
        np.maximum(coverage[offset:], window_counts[:-offset], out=coverage[offset:])
    return coverage


def _window_hashes(tokens: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix(hashes + tokens[starts + offset])
    return hashes.view(np.int64)
