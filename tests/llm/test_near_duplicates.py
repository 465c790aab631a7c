"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from corate.llm import jobs, tiles
from corate.llm.bayes_lsh import MinHashTest, signature_matrix
from corate.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.building import read_rows
from tests.comparing import assert_rows_equal
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_other_columns_unchanged,
    documents,
    perturb_text,
    generate_text,
)

FOUR_WORD_MINHASH = MinHashTest(shingle_words=4)


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_job_matches_brute_force(spark, medium_dir):
    docs = read_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.minhash_near_dedup(spark, medium_dir),
        brute_force.find_near_duplicates(docs, 4),
    )


def test_finds_all_pairs_in_skewed_buckets(spark, nothing_is_small, monkeypatch):
    monkeypatch.setattr(tiles, "TILE_SIDE", 40)
    base = generate_text(1, 80)
    passage = generate_text(2, 60)
    variants = [perturb_text(base, seed, 1 + seed % 4) for seed in range(150)]
    derived_variants = [
        perturb_text(variant, 1000 + seed, 1)
        for seed, variant in enumerate(variants[::3])
    ]
    texts_with_passage = [
        f"{passage} {generate_text(seed, 12)}" for seed in range(100, 160)
    ]
    chain = [make_numbered_words(5 * step, 5 * step + 60) for step in range(25)]
    docs = list(
        enumerate(
            [*variants, *texts_with_passage, *derived_variants, *[base] * 90, *chain]
        )
    )
    groups_df = find_near_duplicate_groups(documents(spark, docs), FOUR_WORD_MINHASH)
    assert_rows_equal(groups_df, brute_force.find_near_duplicates(docs, 4))


def test_edge_case_rows_and_threshold_boundary(spark):
    long_text = generate_text(3, 60_000)
    docs = [
        *enumerate([None, None, "", " \n", "A b", "a\tB ", "b a", "É", "é"]),
        *((10, make_numbered_words(0, 83)), (11, make_numbered_words(0, 103))),
        *((12, make_numbered_words(200, 282)), (13, make_numbered_words(200, 303))),
        *((14, long_text), (-15, perturb_text(long_text, 1, 500))),
    ]
    id_edge_cases = [
        (20, "twice"),
        (20, "twice"),
        (20, "other"),
        (None, "TWICE"),
        (None, "alone"),
    ]
    expected_edge_cases = [
        *[(20, 1, 20, True)] * 3,
        (None, 1, 20, False),
        (None, 1, None, True),
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, docs + id_edge_cases), FOUR_WORD_MINHASH
    )
    reference = brute_force.find_near_duplicates(docs, 4)
    assert (11, 100, 10, False) in reference and (13, 100, 13, True) in reference
    assert_rows_equal(groups_df, reference + expected_edge_cases)


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(4, 200)
    duplicates = [(5, text), (5, text), (None, text), (6, perturb_text(text, 1, 2))]
    singletons = [(7, None), (8, None), (9, ""), (None, "without an id")]
    docs_df = documents(spark, duplicates + singletons)
    deduped_df = drop_near_duplicates(docs_df)
    assert_rows_equal(deduped_df.select("doc_id", "text"), [(5, text), *singletons])
    assert_other_columns_unchanged(deduped_df, docs_df)


def test_empty_input(spark):
    assert_rows_equal(find_near_duplicate_groups(documents(spark, [])), [])


@pytest.mark.parametrize(
    ("shared", "least", "most"), [(80, 1.0, 1.0), (50, 0.0, 0.002)]
)
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    minhash = MinHashTest(shingle_words=1)
    num_pairs = 1500
    texts = [
        make_numbered_words(100 * n, 100 * n + size)
        for n in range(num_pairs)
        for size in (100, shared)
    ]
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    signatures = signature_matrix(
        pa.Table.from_batches(minhash.sketch([batch]))["signature"]
    )
    left_indices = 2 * np.arange(num_pairs)
    assert (
        least
        <= minhash.survivors(signatures, left_indices, left_indices + 1).mean()
        <= most
    )


def test_higher_miss_probability_prunes_earlier():
    default = MinHashTest()
    aggressive = MinHashTest(miss_probability=0.05)
    assert aggressive.band_rows > default.band_rows
    assert all(
        a > b for a, b in zip(aggressive.least_agreements, default.least_agreements)
    )
