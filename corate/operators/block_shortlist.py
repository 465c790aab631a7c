"""Candidate generation and shortlist scoring within one grid cell.

A score is a weighted average of the user's ratings, so it is high if most of its weight comes from
their top-rated movies. Each of these seed movies therefore shortlists the neighbours that get the
largest share of their weight from it, and only those candidates are scored.

A cell holds only one slice of each column, so each slice carries sketches of the full column
(``sketch_sums``, the sum per slot) and the slot of its movie in each sketch (``own_slots``).
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corate.operators.block_product import (
    ROUNDING_MARGIN,
    encode_ids,
    column_to_numpy,
    concat_ranges,
    sum_terms,
)
from corate.scale.packed_lists import PackedTable

# Number of seed movies per user, and of candidates per seed movie and requested recommendation.
NOMINATORS = 5
NOMINEES_PER_PLACE = 3
# Number and width of the count-min sketches used to estimate dot products of matrix rows.
SKETCHES = 2
SKETCH_WIDTH = 64

_ENTRIES_AT_ONCE = 4096


def score_with_shortlist(
    ratings: pa.Table, columns: PackedTable, k: int, threshold: float
) -> pa.Table:
    """Score the shortlist, falling back to ``sum_terms`` for users with under ``k`` results."""
    top_k_scores, fallback_ratings = score_shortlist_candidates(
        ratings, columns.unpacked(), k, threshold
    )
    return pa.concat_tables(
        [top_k_scores, sum_terms(fallback_ratings, columns, True, True, threshold)]
    )


def score_shortlist_candidates(
    ratings: pa.Table, columns: pa.Table, k: int, threshold: float
) -> tuple[pa.Table, pa.Table]:
    """Return the complete top-``k`` lists, and the ratings of users who need full scoring."""
    sort_keys = [
        ("user_id", "ascending"),
        ("rating", "descending"),
        ("item_b", "ascending"),
    ]
    ratings = ratings.sort_by(sort_keys)
    columns = columns.sort_by("item_b")
    user_ids = pc.unique(ratings["user_id"])
    cells = _Cells(columns)
    user_idx = encode_ids(ratings["user_id"], user_ids)
    rating = column_to_numpy(ratings, "rating")
    column_idx = encode_ids(ratings["item_b"], columns["item_b"].combine_chunks())
    rating_counts = np.bincount(user_idx)
    user_starts = np.cumsum(rating_counts) - rating_counts
    can_qualify = rating[user_starts] > threshold

    seed_rows = np.flatnonzero(
        (np.arange(len(user_idx)) - user_starts[user_idx] < NOMINATORS)
        & can_qualify[user_idx]
    )
    rated_keys = user_idx * cells.span + encode_ids(ratings["item_b"], cells.movies)
    pair_user, pair_movie = _nominate(
        cells, user_idx[seed_rows], column_idx[seed_rows], rated_keys, max(k, 0)
    )

    history_rows = concat_ranges(user_starts[pair_user], rating_counts[pair_user])
    pair_idx = np.repeat(np.arange(len(pair_user)), rating_counts[pair_user])
    term_weights = cells.weights(pair_movie[pair_idx], column_idx[history_rows])
    weight = np.bincount(pair_idx, term_weights).astype(float)
    score = np.bincount(pair_idx, term_weights * rating[history_rows]) / weight

    qualified = np.flatnonzero(score > threshold + ROUNDING_MARGIN)
    qualified = qualified[np.lexsort((-score[qualified], pair_user[qualified]))]
    counts = np.bincount(pair_user[qualified], minlength=len(user_ids))
    top_k = qualified[
        concat_ranges(np.cumsum(counts) - counts, np.where(counts >= k, max(k, 0), 0))
    ]
    result = [
        user_ids.take(pair_user[top_k]),
        cells.movies.take(pair_movie[top_k]),
        score[top_k],
        weight[top_k],
    ]
    top_k_scores = pa.table(result, names=["user_id", "item_id", "score", "weight"])
    return top_k_scores, ratings.filter((can_qualify & (counts < k))[user_idx])


def _nominate(
    cells: "_Cells", users: np.ndarray, columns: np.ndarray, rated: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate distinct (user, unrated movie) candidate pairs from the seed movies' columns."""
    candidates, counts = cells.dependants(columns, NOMINEES_PER_PLACE * k)
    keys = pc.unique(np.repeat(users, counts) * cells.span + candidates)
    is_rated = pc.is_in(keys, pa.array(rated))
    return np.divmod(keys.filter(pc.invert(is_rated)).to_numpy(), cells.span)


class _Cells:
    """The sparse matrix columns of one grid cell, with movies and columns encoded as indices."""

    def __init__(self, columns: pa.Table) -> None:
        candidates = pc.list_flatten(columns["item_id"])
        self.movies = pc.unique(candidates).sort()
        self.span = len(self.movies) + 1
        self.own_slots = (
            column_to_numpy(columns, "own_slots").astype(int).reshape(-1, SKETCHES)
        )
        self.sketches = _read_column_sketches(columns)
        self.lengths = np.append(pc.list_value_length(columns["item_id"]).to_numpy(), 0)
        self.column = np.repeat(np.arange(len(self.lengths)), self.lengths)
        flat_idx = self.column * self.span + encode_ids(candidates, self.movies)
        order = np.argsort(flat_idx)
        self.places = flat_idx[order]
        self.cooc = column_to_numpy(columns, "cooc")[order]
        self.movie = self.places % self.span

    def dependants(
        self, column_idx: np.ndarray, limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each column, find the movies that get the largest share of their weight from it.

        A rater of b is expected to have rated other movies in proportion to b's column, so a
        candidate's total weight is estimated by the dot product of that column with its row.
        """
        total_weight = np.minimum.reduce(
            [self._sketched_products(seed) for seed in range(SKETCHES)]
        )
        by_share = np.lexsort((total_weight / self.cooc, self.column))
        starts = np.cumsum(self.lengths) - self.lengths
        counts = np.minimum(self.lengths, limit)
        return (
            self.movie[by_share[concat_ranges(starts[column_idx], counts[column_idx])]],
            counts[column_idx],
        )

    def weights(self, movie: np.ndarray, column_idx: np.ndarray) -> np.ndarray:
        """Look up the matrix values at the given coordinates, returning 0 for missing entries."""
        entry_idx = encode_ids(column_idx * self.span + movie, pa.array(self.places))
        return np.append(self.cooc, 0.0)[entry_idx]

    def _sketched_products(self, seed: int) -> np.ndarray:
        """Return an upper bound on the dot product of each entry's row with its full column."""
        flat_idx = (
            self.movie * SKETCH_WIDTH + self.own_slots[self.column, seed] % SKETCH_WIDTH
        )
        row_sketches = np.bincount(
            flat_idx, self.cooc, self.span * SKETCH_WIDTH
        ).astype(np.float32)
        row_sketches = row_sketches.reshape(self.span, SKETCH_WIDTH)
        products = np.empty(len(self.cooc))
        for start in range(0, len(products), _ENTRIES_AT_ONCE):
            batch = slice(start, start + _ENTRIES_AT_ONCE)
            operands = (
                row_sketches[self.movie[batch]],
                self.sketches[self.column[batch], seed],
            )
            products[batch] = np.einsum("ij,ij->i", *operands)
        return products


def _read_column_sketches(columns: pa.Table) -> np.ndarray:
    return (
        column_to_numpy(columns, "sketch_sums")
        .astype(np.float32)
        .reshape(-1, SKETCHES, SKETCH_WIDTH)
    )
