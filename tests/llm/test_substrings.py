"""Tests for substring deduplication against a brute-force index of all word windows."""

import hashlib

import pytest

from corate.llm import jobs, substrings
from tests.building import read_rows
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_other_columns_unchanged,
    documents,
    generate_text,
)

PASSAGE = generate_text(1, 55)


def test_job_removes_all_but_first_occurrence(spark, medium_dir):
    reference = brute_force.remove_duplicate_substrings(
        read_rows(medium_dir, "documents", "doc_id", "text"), 20
    )
    expected = [
        (*fields, hashlib.sha256(text.encode()).hexdigest())
        for *fields, text in reference
    ]
    assert_rows_equal(jobs.substring_dedup(spark, medium_dir).drop("removed"), expected)


@pytest.mark.parametrize("windows_per_line", [2, 4096])
def test_many_blocks_and_saturated_sketch_do_not_affect_results(
    spark, monkeypatch, windows_per_line
):
    sizes = {"PAGE_BYTES": 500, "BLOCK_BYTES": 2000, "WINDOWS_PER_SHARD": 4096}
    for name, value in {**sizes, "WINDOWS_PER_LINE": windows_per_line}.items():
        monkeypatch.setattr(substrings, name, value)
    prefixes = [" ".join(PASSAGE.split()[:length]) for length in (19, 20)]
    texts_with_passage = [
        f"{generate_text(seed, seed % 30)}\n{PASSAGE}  {generate_text(-seed, 5)}"
        for seed in range(2, 90)
    ]
    texts = [
        *prefixes,
        "echo " * 100,
        generate_text(99, 30_000) * 2,
        PASSAGE.upper(),
        *texts_with_passage,
        *EDGE_CASE_TEXTS,
    ]
    docs = [(50 - i, text) for i, text in enumerate(texts)]
    rows = collect_rows(substrings.find_repeated_passages(documents(spark, docs)))
    actual = [
        (doc_id, num_words, num_removed, " ".join(brute_force.words(text)))
        for doc_id, text, num_words, num_removed, _ in rows
    ]
    assert sorted(actual) == brute_force.remove_duplicate_substrings(docs, 20)


def test_null_ids_sort_last_and_identical_rows_count_as_one_document(spark):
    docs = [(None, "x a b c"), (3, "a b c y"), (3, "a b c y"), (4, None)]
    expected = [
        (None, "x", 4, 3, [{"start": 1, "end": 4}]),
        *[(3, "a b c y", 4, 0, [])] * 2,
    ]
    result_df = substrings.find_repeated_passages(documents(spark, docs), window=3)
    assert_rows_equal(result_df, [*expected, (4, None, 0, 0, [])])


def test_preserves_whitespace_and_drops_fully_duplicated_documents(spark):
    unchanged_docs = [(1, f"  {PASSAGE}\n"), (5, None), (6, "")]
    docs_with_passage = [
        (2, f"One\n\ntwo {PASSAGE}\nthree  four"),
        (3, f"é {PASSAGE} ü"),
        (4, PASSAGE),
    ]
    docs_df = documents(spark, unchanged_docs + docs_with_passage)
    deduped_df = substrings.drop_repeated_passages(docs_df)
    expected = [*unchanged_docs, (2, "One\n\ntwo\nthree  four"), (3, "é ü")]
    assert_rows_equal(deduped_df.select("doc_id", "text"), expected)
    assert_other_columns_unchanged(deduped_df, docs_df)


def test_empty_input(spark):
    assert_rows_equal(substrings.find_repeated_passages(documents(spark, [])), [])
