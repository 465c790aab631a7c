"""Sparse matrix multiplication kernels for one cell of a :class:`~corate.operators.grid.Grid`.

Spark co-locates a block of users with the matrix columns of the movies they rated. Summing their
product on Arrow arrays takes a fraction of the CPU time of a row-by-row hash aggregate.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.scale.packed_lists import PackedTable

# Approximate number of terms per chunk of users, sized to fit in the CPU cache.
CHUNK_TERMS = 32_768
# A very active user's terms are aggregated incrementally in batches of about this size.
PART_TERMS = 262_144
# Maximum number of (user, movie) combinations in a chunk's lookup table.
MAX_TABLE = 4_000_000
# Scores further apart than this keep their order when they are rounded to three decimals.
ROUNDING_MARGIN = 0.002
# Output columns of :func:`unseen_lists`.
LISTED = ["user_id", "item_b", "rating", "item_id", "cooc"]
# When a rating is a weighted sum of several ratings, this column holds the sum of their weights.
OVERLAP = "history_overlap"


def sum_terms(
    ratings: pa.Table,
    columns: PackedTable,
    average: bool,
    skip_rated: bool,
    at_least: float,
) -> pa.Table:
    """Return ``(user_id, item_id, score, weight)``, dropping scores below ``at_least``.

    ``ratings`` has ``user_id``, ``item_b``, ``rating`` and optionally ``OVERLAP`` and ``keep``, the
    user's top-k limit. ``columns`` has ``item_b`` and the arrays ``item_id``, ``cooc`` and
    optionally ``offset``. Each (user, movie) pair is encoded as ``user_idx * stride + movie_idx``,
    which preserves the sort order of both ids.
    """
    ratings = ratings.sort_by([("user_id", "ascending"), ("item_b", "ascending")])
    user_ids = pc.unique(ratings["user_id"])
    user_idx = encode_ids(ratings["user_id"], user_ids)
    movie_ids, movie_idx, column_lengths = _candidates(columns)
    rated_idx = encode_ids(ratings["item_b"], movie_ids) if skip_rated else None
    rating = column_to_numpy(ratings, "rating")
    limits = column_to_numpy(ratings, "keep")
    overlap = (
        np.asarray(ratings[OVERLAP].fill_null(1))
        if OVERLAP in ratings.column_names
        else None
    )
    cooc, offset = (
        _flatten_list_column(columns, name, len(movie_idx))
        for name in ("cooc", "offset")
    )
    starts, lengths = _column_ranges(ratings, columns, column_lengths)

    stride = len(movie_ids) + 1
    lookup = np.empty(MAX_TABLE + stride, np.int32)

    def compute_terms(rows: slice, first_user: int) -> list[np.ndarray]:
        term_counts = lengths[rows]
        entry_idx = concat_ranges(starts[rows], lengths[rows])
        weight = cooc[entry_idx]
        score = weight * np.repeat(rating[rows], term_counts)
        multiplier = 1 if overlap is None else np.repeat(overlap[rows], term_counts)
        weight *= multiplier
        if offset is not None:
            score += offset[entry_idx] * multiplier
        return [
            np.repeat((user_idx[rows] - first_user) * stride, term_counts)
            + movie_idx[entry_idx],
            score,
            weight,
        ]

    chunk_results = [(np.empty(0, int), np.empty(0), np.empty(0))]
    for chunk in _chunk_by_user(user_idx, lengths, max(1, MAX_TABLE // stride)):
        base_keys, sums = user_idx[chunk] * stride, None
        for batch in _parts(chunk, lengths):
            terms = compute_terms(batch, user_idx[chunk.start])
            sums = _sum_by_key(
                lookup, *(map(np.concatenate, zip(sums, terms)) if sums else terms)
            )
        keys, score, weight = sums
        keys, score = keys + base_keys[0], score / weight if average else score
        selected = np.flatnonzero(~(score < at_least))
        if rated_idx is not None:
            selected = selected[
                ~np.isin(keys[selected], base_keys + rated_idx[chunk], kind="table")
            ]
        if limits is not None:
            pair_user, pair_movie = np.divmod(keys[selected], stride)
            k = limits[chunk][np.searchsorted(user_idx[chunk], pair_user)]
            selected = selected[
                _find_top_k_candidates(pair_user, pair_movie, score[selected], k)
            ]
        chunk_results.append((keys[selected], score[selected], weight[selected]))

    keys, score, weight = map(np.concatenate, zip(*chunk_results))
    pair_user, pair_movie = np.divmod(keys, stride)
    result = [user_ids.take(pair_user), movie_ids.take(pair_movie), score, weight]
    return pa.table(result, names=["user_id", "item_id", "score", "weight"])


def unseen_lists(ratings: pa.Table, columns: PackedTable) -> Iterator[pa.RecordBatch]:
    """Yield batches pairing each rating with its matrix column, excluding the user's seen movies.

    A row with a null rating only excludes its movie from the candidates, and gets empty lists.
    """
    ratings = ratings.sort_by([("user_id", "ascending"), ("item_b", "ascending")])
    user_idx = encode_ids(ratings["user_id"], pc.unique(ratings["user_id"]))
    movie_ids, movie_idx, column_lengths = _candidates(columns)
    weights = [lists.flatten() for lists in columns.lists("cooc")]
    weights = pa.chunked_array(weights, columns.kind("cooc")).combine_chunks()
    starts, lengths = _column_ranges(ratings, columns, column_lengths)
    lengths = lengths * ratings["rating"].is_valid().to_numpy()
    stride = len(movie_ids) + 1
    seen_keys = user_idx * stride + encode_ids(ratings["item_b"], movie_ids)
    for chunk in _chunk_by_user(user_idx, lengths, max(1, MAX_TABLE // stride)):
        for batch in _parts(chunk, lengths):
            term_counts = lengths[batch]
            entry_idx = concat_ranges(starts[batch], lengths[batch])
            keys = (
                np.repeat(user_idx[batch] * stride, term_counts) + movie_idx[entry_idx]
            )
            unseen = np.flatnonzero(~np.isin(keys, seen_keys[chunk], kind="table"))
            offsets = np.searchsorted(
                unseen, np.append(0, np.cumsum(term_counts))
            ).astype(np.int32)
            values = movie_ids.take(movie_idx[entry_idx[unseen]]), weights.take(
                entry_idx[unseen]
            )
            lists = [pa.ListArray.from_arrays(offsets, array) for array in values]
            rating_cols = ratings[batch].select(LISTED[:3]).columns
            yield from pa.table([*rating_cols, *lists], names=LISTED).to_batches()


def unseen_rows(ratings: pa.Table, columns: PackedTable) -> Iterator[pa.RecordBatch]:
    """Explode :func:`unseen_lists` into rows, sorting each batch by user and candidate."""
    sort_keys = [
        (name, "ascending") for name in ("user_id", "item_id", "cooc", "rating")
    ]
    for batch in unseen_lists(ratings, columns):
        rating_cols = (
            batch.select(LISTED[:3])
            .take(batch["item_id"].value_parent_indices())
            .columns
        )
        entries = [batch[name].flatten() for name in LISTED[3:]]
        yield pa.record_batch([*rating_cols, *entries], names=LISTED).sort_by(sort_keys)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def encode_ids(ids: pa.ChunkedArray, known_ids: pa.Array) -> np.ndarray:
    """Return each id's index in ``known_ids``, or ``len(known_ids)`` for an unknown id."""
    return pc.index_in(ids, known_ids).fill_null(len(known_ids)).to_numpy().astype(int)


def column_to_numpy(table: pa.Table, name: str) -> np.ndarray | None:
    """Return a scalar or list column as a flat float array, or ``None`` if it is missing."""
    if name not in table.column_names:
        return None
    values = (
        pc.list_flatten(table[name])
        if pa.types.is_list(table[name].type)
        else table[name]
    )
    return np.asarray(values, float)


def _candidates(columns: PackedTable) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted candidate ids, each entry's index into them, and the column lengths.

    The lengths have a trailing 0 for movies without a column.
    """
    encoded_chunks, lengths = [], []
    for lists in columns.lists("item_id"):
        encoded_chunks.append(lists.flatten().dictionary_encode())
        lengths.append(pc.list_value_length(lists).to_numpy())
    dictionaries = pa.chunked_array(
        [chunk.dictionary for chunk in encoded_chunks], columns.kind("item_id")
    )
    movie_ids = pc.unique(dictionaries).sort()
    global_idx = pc.index_in(dictionaries, movie_ids).to_numpy()
    offsets = accumulate((len(chunk.dictionary) for chunk in encoded_chunks), initial=0)
    movie_idx = [
        global_idx[offset:][chunk.indices.to_numpy()]
        for offset, chunk in zip(offsets, encoded_chunks)
    ]
    return (
        movie_ids,
        np.concatenate([*movie_idx, global_idx[:0]]),
        np.concatenate([*lengths, [0]]),
    )


def _flatten_list_column(
    columns: PackedTable, name: str, size: int
) -> np.ndarray | None:
    """Flatten a list column into ``size`` floats, or return ``None`` if it is missing."""
    if name not in columns.rows.column_names:
        return None
    result, offset = np.empty(size), 0
    for lists in columns.lists(name):
        values = np.asarray(lists.flatten(), float)
        result[offset : offset + len(values)] = values
        offset += len(values)
    return result


def _column_ranges(
    ratings: pa.Table, columns: PackedTable, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and length of each rating's matrix column in the flattened entries."""
    column_idx = encode_ids(ratings["item_b"], columns.rows["item_b"].combine_chunks())
    return (np.cumsum(lengths) - lengths)[column_idx], lengths[column_idx]


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1) != 0)


def _chunk_by_user(
    user: np.ndarray, term_counts: np.ndarray, max_users: int
) -> Iterator[slice]:
    """Split the ratings into chunks at user boundaries."""
    user_starts = _run_starts(user)
    chunk_ids = (np.cumsum(term_counts) - term_counts)[
        user_starts
    ] // CHUNK_TERMS + user[user_starts] // max_users
    return (
        slice(*bounds)
        for bounds in pairwise([*user_starts[_run_starts(chunk_ids)], len(user)])
    )


def _parts(chunk: slice, term_counts: np.ndarray) -> Iterator[slice]:
    """Split a chunk into batches of about ``PART_TERMS`` terms, ignoring user boundaries."""
    starts = (
        _run_starts((np.cumsum(term_counts[chunk]) - term_counts[chunk]) // PART_TERMS)
        + chunk.start
    )
    return (slice(*bounds) for bounds in pairwise([*starts, chunk.stop]))


def _sum_by_key(
    lookup: np.ndarray, keys: np.ndarray, *terms: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct keys and the per-key sums of each term array, preserving user order.

    Scattering the row indices into ``lookup`` leaves one index per key, which avoids a sort.
    """
    row_idx = np.arange(len(keys), dtype=lookup.dtype)
    lookup[keys] = row_idx
    group_ids = lookup[keys]
    distinct_idx = np.flatnonzero(group_ids == row_idx)
    return [
        keys[distinct_idx],
        *(np.bincount(group_ids, values)[distinct_idx] for values in terms),
    ]


def _find_top_k_candidates(
    user: np.ndarray, movie: np.ndarray, score: np.ndarray, k: np.ndarray
) -> np.ndarray:
    """Return the indices of rows that may be in their user's top ``k``, with or without rounding.

    A movie outside the exact top ``k`` can only qualify by tying with one of those movies after
    rounding and having the lower id.
    """
    order = np.lexsort((movie, -score, user))
    movie = movie[order]
    score = score[order]
    user_starts = _run_starts(user)
    sizes = np.diff(user_starts, append=len(user))
    in_top_k = np.arange(len(user)) - np.repeat(user_starts, sizes) < k
    cutoff = np.repeat(
        np.minimum.reduceat(np.where(in_top_k, score, np.inf), user_starts), sizes
    )
    max_movie = np.repeat(
        np.maximum.reduceat(np.where(in_top_k, movie, -1), user_starts), sizes
    )
    return order[in_top_k | ((score >= cutoff - ROUNDING_MARGIN) & (movie < max_movie))]
