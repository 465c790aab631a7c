"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
from pyspark.sql import functions as F

from corate.llm import jobs, tiles
from corate.llm.embedding_duplicates import ProjectionSearch, embedding_duplicate_groups
from tests.building import make_df, read_rows
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import brute_force

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_vector_at_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_job_matches_brute_force(spark, small_dir):
    rows = read_rows(small_dir, "embeddings", "vec_id", "embedding", "label")
    assert_rows_equal(
        jobs.embedding_near_dedup(spark, small_dir),
        brute_force.find_embedding_duplicates(rows),
    )


def test_small_window_handles_borderline_pairs_and_large_clusters(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIDE", 50)
    rng = np.random.default_rng(1)
    vectors = list(rng.normal(size=(1200, 32)))
    vectors += [
        make_vector_at_cosine(vectors[n], 0.9301 if n % 4 else 0.9299, rng)
        for n in range(200)
    ]
    vectors += [
        3 * make_vector_at_cosine(vectors[500], cosine, rng)
        for cosine in np.linspace(0.95, 1, 400)
    ]
    vectors += [vectors[501]] * 100
    for _ in range(30):
        vectors.append(make_vector_at_cosine(vectors[-1], 0.95, rng))
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (vec_id, vector.tolist(), int(vec_id % 50 == 0))
        for vec_id, vector in zip(ids, vectors)
    ]
    groups_df = embedding_duplicate_groups(
        make_df(spark, rows, SCHEMA), ProjectionSearch(window=16)
    )
    assert_rows_equal(groups_df, brute_force.find_embedding_duplicates(rows))


def test_finds_pairs_in_anisotropic_embeddings(spark):
    rng = np.random.default_rng(2)
    axis = rng.normal(size=128)
    vectors = [make_vector_at_cosine(axis, 0.92, rng) for _ in range(600)]
    vectors += [make_vector_at_cosine(vector, 0.9301, rng) for vector in vectors[:400]]
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    search = ProjectionSearch(window=16, miss_probability=0.01)
    groups_df = embedding_duplicate_groups(make_df(spark, rows, SCHEMA), search)
    missed = set(brute_force.find_embedding_duplicates(rows)) - set(
        collect_rows(groups_df)
    )
    assert len(missed) <= 800 * search.miss_probability


def test_finds_pairs_in_dense_cluster_among_random_vectors(spark, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIDE", 200)
    rng = np.random.default_rng(3)
    axis = rng.normal(size=128)
    cluster = [make_vector_at_cosine(axis, 0.92, rng) for _ in range(700)]
    cluster += [make_vector_at_cosine(vector, 0.9301, rng) for vector in cluster[:300]]
    vectors = cluster + list(rng.normal(size=(2000, 128)))
    rows = [(vec_id, vector.tolist(), 1) for vec_id, vector in enumerate(vectors)]
    groups_df = embedding_duplicate_groups(
        make_df(spark, rows, SCHEMA), ProjectionSearch(window=16)
    )
    missed = set(brute_force.find_embedding_duplicates(rows)) - set(
        collect_rows(groups_df)
    )
    assert len(missed) == 0


def test_finds_single_edge_to_cluster_spanning_many_windows(spark):
    centre = np.random.default_rng(9999).normal(size=32)
    angles = (0.1, 0.1 + math.acos(0.9301))
    core_vectors, border_vectors = (
        [
            make_vector_at_cosine(centre, math.cos(angle), np.random.default_rng(seed))
            for seed in range(count)
        ]
        for angle, count in zip(angles, (1500, 40))
    )
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate(core_vectors + border_vectors)
    ]
    expected = brute_force.find_embedding_duplicates(rows)
    assert {row[1:] for row in expected[len(core_vectors) :]} == {(1, 0, False)}
    groups_df = embedding_duplicate_groups(
        make_df(spark, rows, SCHEMA), ProjectionSearch(window=16)
    )
    assert_rows_equal(groups_df, expected)


def test_edge_case_rows(spark, nothing_is_small):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 1.0], None)
    ] * 2
    singletons += [([1.0, 1.0], 2), ([1.0, 1.0, 0.0], 1), ([-1.0, -1.0], 1)]
    repeated_row = (50, [1.0, 1.0], 1)
    duplicates = [
        repeated_row,
        repeated_row,
        (51, [1e300, 1e300], 1),
        (None, [1e-300, 1e-300], 1),
    ]
    df = make_df(
        spark, [(n, *row) for n, row in enumerate(singletons)] + duplicates, SCHEMA
    )
    conflicting_df = df.withColumns(
        {name: F.lit("x") for name in ("node", "digest", "n_links")}
    )
    expected = [
        (50, 3, 50, True),
        (50, 3, 50, True),
        (51, 3, 50, False),
        (None, 3, 50, False),
    ]
    expected += [(n, 0, n, True) for n in range(len(singletons))]
    assert_rows_equal(embedding_duplicate_groups(conflicting_df), expected)


def test_passes_increase_with_vector_count():
    search = ProjectionSearch()
    assert 1 <= search.passes(0) <= search.passes(10**4) < search.passes(10**9) < 250


def test_passes_increase_with_vector_density():
    passes = [
        ProjectionSearch().passes(10**6, cosine) for cosine in (0, 0.3, 0.7, 0.93)
    ]
    assert passes == sorted(set(passes))


def test_empty_input(spark):
    assert_rows_equal(embedding_duplicate_groups(make_df(spark, [], SCHEMA)), [])
