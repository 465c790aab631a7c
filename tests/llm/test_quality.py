"""Tests for quality filtering: exact counts, distances, and classification of synthetic text."""

import math

import pytest
from pyspark.sql import functions as F

from corate.llm import jobs, quality, text_statistics
from tests.building import make_df, read_rows
from tests.comparing import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_other_columns_unchanged,
    documents,
    generate_text,
)

SCHEMA = "doc_id bigint, text string, lang string"


@pytest.fixture(scope="module")
def references(spark):
    clean_docs = [
        (n, generate_text(n, 200, lang), lang)
        for n in range(30)
        for lang in COMMON_WORDS
    ]
    spam_docs = [(99, "BUY NOW $$$ " * 100, "en")] * 200
    return quality.build_language_profiles(
        make_df(spark, clean_docs + spam_docs, SCHEMA)
    )


def test_job_matches_brute_force_counts_and_quality_labels(spark, medium_dir):
    quality_df = jobs.quality_verdicts(spark, medium_dir)
    assert_native_plan(quality_df)
    rows_by_id = {row[0]: row[1:] for row in collect_rows(quality_df)}
    docs = read_rows(medium_dir, "documents", "doc_id", "text")
    assert [rows_by_id[doc_id][:6] for doc_id, _ in docs] == [
        brute_force.quality_counts(t) for _, t in docs
    ]
    labels = read_rows(medium_dir, "labels", "doc_id", "quality")
    correct = [
        rows_by_id[doc_id][6] == is_good
        for doc_id, is_good in labels
        if not rows_by_id[doc_id][5]
    ]
    assert sum(correct) >= 0.99 * len(correct)


def test_counts_for_edge_case_rows(spark):
    multiline = "a b\n \n \na b\r\na b\n\nc #*$%&|<>!\nc #*$%&|<>!"
    half_repeated = " ".join([*map(str, range(30)), *["x"] * 30])
    texts = [
        *EDGE_CASE_TEXTS,
        multiline,
        "a a a",
        "a a a a",
        "a b c x a b c",
        half_repeated,
        f"{half_repeated} x",
    ]
    docs = [
        *enumerate([*texts, generate_text(1, 40_000), "go on " * 40_000]),
        (None, "no id"),
        (1, ""),
    ]
    quality_df = quality.evaluate_quality(documents(spark, docs, lang=None))
    expected = [(doc_id, *brute_force.quality_counts(text)) for doc_id, text in docs]
    assert_rows_equal(
        quality_df.drop("kept", "class_distance", "word_distance"), expected
    )


def test_rejects_low_quality_text_and_keeps_prose(spark, references):
    words = generate_text(100, 300).split()
    no_stop_words = " ".join(
        word for word in words if word.strip(".").lower() not in COMMON_WORDS["en"]
    )
    low_quality = [
        " | ".join(words),
        " ".join(words).upper(),
        "### ".join(words),
        no_stop_words,
    ]
    low_quality += [" ".join(map(str, range(100))), generate_text(101, 300, "de")]
    prose = [
        generate_text(102, 50),
        generate_text(103, 3000),
        f"{generate_text(104, 55)} 4111111111111111",
    ]
    docs = [(text, "en", False) for text in low_quality] + [
        (text, "en", True) for text in prose
    ]
    docs += [
        (no_stop_words, None, True),
        (no_stop_words, "fi", True),
        (low_quality[0], None, False),
        (low_quality[1], "fi", False),
    ]
    docs_df = make_df(spark, [(n, *doc[:2]) for n, doc in enumerate(docs)], SCHEMA)
    quality_df = quality.evaluate_quality(docs_df, references=references).select(
        "doc_id", "kept"
    )
    assert_rows_equal(quality_df, [(n, doc[2]) for n, doc in enumerate(docs)])


def test_short_texts_have_null_distances(spark, references):
    quality_df = quality.evaluate_quality(
        documents(spark, [(1, generate_text(1, 49))]), references=references
    )
    assert_rows_equal(
        quality_df.select("kept", "class_distance", "word_distance"),
        [(False, None, None)],
    )


def test_jensen_shannon_distance(spark):
    pairs = [
        ([1, 3], [2, 6]),
        ([1, 0], [0, 5]),
        ([1, 0], [1, 1]),
        ([0, 0], [1, 1]),
        (None, [1]),
    ]
    df = make_df(spark, pairs, "p array<double>, q array<double>")
    distances_df = df.select(quality.jensen_shannon_distance(F.col("p"), F.col("q")))
    expected_distance = math.sqrt((math.log2(4 / 3) + math.log2(2 / 3) / 2 + 1 / 2) / 2)
    assert_rows_equal(
        distances_df, [(0.0,), (1.0,), (expected_distance,), (None,), (None,)]
    )


def test_drop_low_quality_leaves_passing_rows_unchanged(spark, references):
    clean_docs = [
        (1, generate_text(1, 80)),
        (1, generate_text(1, 80)),
        (None, generate_text(2, 80)),
    ]
    docs_df = documents(spark, [*clean_docs, *enumerate(EDGE_CASE_TEXTS)])
    filtered_df = quality.drop_low_quality(docs_df, references=references)
    assert_rows_equal(filtered_df.select("doc_id", "text"), clean_docs)
    assert_other_columns_unchanged(filtered_df, docs_df)


def test_empty_input(spark):
    assert_rows_equal(quality.evaluate_quality(documents(spark, [])), [])


def test_repeated_word_count_handles_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(text_statistics, "_START_BITS", 60)
    text = f"{generate_text(1, 200)} {generate_text(1, 20)} x x x x"
    words_df = make_df(spark, [(text.split(),)], "words array<string>")
    counts_df = text_statistics.with_repeated_word_count(words_df).drop("words")
    assert_rows_equal(counts_df, [brute_force.quality_counts(text)[4:5]])
