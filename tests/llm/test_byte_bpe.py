"""Tests that tree-reduced BPE matches tiktoken and decodes back to the original text."""

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corate.llm import bpe_monoid, byte_bpe, jobs
from corate.llm.tables import get_tokenizer_path
from tests.building import read_rows
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [*"'srevlmdt  \n\t1é汉😀!\u00a0\x1c", "ing", "aaaa", "<|endoftext|>"]
texts = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(jobs.BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def encoder(path):
    return bpe_monoid.Encoder(bpe_monoid.read_ranks(path))


@pytest.fixture(scope="module")
def true_ids(path):
    ranks = bpe_monoid.read_ranks(path)
    pattern = bpe_monoid.SPLIT_PATTERN
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(reference.encode_ordinary(text or ""), "<u4").tobytes()


def test_job_matches_tiktoken_and_round_trips(spark, small_dir, true_ids):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(data).hexdigest() for data in (ids, text.encode())),
        )
        for doc_id, text in read_rows(small_dir, "documents", "doc_id", "text")
        for ids in [true_ids(text)]
    ]
    assert_rows_equal(jobs.bpe_round_trip(spark, small_dir), expected)


@settings(max_examples=1500)
@given(texts, texts, texts)
def test_join_is_associative_and_matches_full_text_encoding(encoder, true_ids, x, y, z):
    a, b, c = map(encoder.encode, (x, y, z))
    assert encoder.join(encoder.join(a, b), c) == encoder.join(a, encoder.join(b, c))
    assert b"".join(encoder.reduce([a, [], b, c])) == true_ids(x + y + z)


@settings(max_examples=500)
@given(texts | st.text("abcehinst", max_size=200))
def test_minimum_leaf_size_produces_same_token_ids(encoder, true_ids, text):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bpe_monoid, "LEAF_CHARS", 1)
        patch.setattr(bpe_monoid, "LEAF_BYTES", 1)
        encoder.clear()
        assert b"".join(encoder.encode(text)) == true_ids(text)


def test_multi_span_texts_and_edge_cases_round_trip(spark, path, true_ids, monkeypatch):
    monkeypatch.setattr(byte_bpe, "SPAN_CHARS", 1001)
    monkeypatch.setattr(byte_bpe, "FAN_IN", 3)
    long_texts = [
        generate_text(1, 9000),
        "a" * 20_001,
        " " * 5000 + "x",
        "😀é\r\n" * 2000,
    ]
    long_texts.append(generate_text(2, 2000).replace(" ", "").replace(".", ""))
    docs = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        *[(None, long_texts[0])] * 2,
        (3, "one"),
        (3, long_texts[3]),
    ]
    encoded_df = byte_bpe.encode_documents(documents(spark, docs), path)
    expected = [
        (doc_id, true_ids(text), (text or "").encode()) for doc_id, text in docs
    ]
    assert_rows_equal(byte_bpe.decode_documents(encoded_df, path), expected)


def test_decode_skips_unknown_token_ids(spark, path, true_ids):
    unknown_ids = np.array([50256, 2**32 - 1], "<u4").tobytes()
    ids = F.explode(
        F.array(F.lit(true_ids("Hi") + unknown_ids + true_ids("!")), F.lit(None))
    )
    df = spark.range(1).select(ids.alias("ids"), F.lit(0).alias("decoded"))
    assert_rows_equal(
        byte_bpe.decode_documents(df, path).select("decoded"), [(b"Hi!",), (b"",)]
    )


def test_empty_input(spark, path):
    encoded_df = byte_bpe.encode_documents(documents(spark, []), path)
    assert_rows_equal(byte_bpe.decode_documents(encoded_df, path), [])
