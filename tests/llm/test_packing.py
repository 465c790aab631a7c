"""Tests that sequence packing emits every token once, in order, and splits at minimum cost."""

import string
import zlib
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corate.llm import jobs, packing
from corate.llm.packing import PackingCosts, find_optimal_cuts, pack_documents
from corate.llm.tables import get_tokenizer_path
from corate.llm.wordwise import WordwiseTokenizer
from tests.building import read_rows
from tests.comparing import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(jobs.PACKING_TOKENIZER_FILE)


def get_expected_token_ids(path: str, docs: list[tuple]) -> dict:
    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, 1] for (doc_id, _), encoding in zip(docs, encodings)
    }


def assert_packed(
    pieces: list, token_ids: dict, doc_order: list, max_length: int
) -> Counter:
    """Assert that the pieces reconstruct the documents in order. Return each sequence's length."""
    seq_lengths = Counter()
    actual_order = []
    next_start = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.offset, piece.start) == (
            seq_lengths[piece.sequence_id],
            next_start,
        )
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
        assert 0 < piece.length <= piece.doc_tokens - piece.start
        expected = np.array(
            token_ids[piece.doc_id][piece.start :][: piece.length], "<u4"
        ).tobytes()
        assert piece[3] in (expected, zlib.crc32(expected))
        actual_order += [piece.doc_id] * (piece.start == 0)
        seq_lengths[piece.sequence_id] += piece.length
        next_start = (piece.start + piece.length) % piece.doc_tokens
    assert (
        actual_order == doc_order
        and next_start == 0
        and max(seq_lengths.values()) <= max_length
    )
    return seq_lengths


def test_job_packs_all_documents_with_little_padding(spark, small_dir, path):
    token_ids = get_expected_token_ids(
        path, read_rows(small_dir, "documents", "doc_id", "text")
    )
    seq_lengths = assert_packed(
        jobs.packed_pieces(spark, small_dir).collect(),
        token_ids,
        sorted(token_ids),
        2048,
    )
    assert seq_lengths.total() > 0.98 * 2048 * len(seq_lengths)


@pytest.mark.parametrize("name", [jobs.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_rows_across_many_shards(spark, nothing_is_small, monkeypatch, name):
    monkeypatch.setattr(packing, "SHARD_BYTES", 1000)
    extra_edge_cases = [
        "It's <|endoftext|>x<|ENDOFTEXT|> ΟΔΟΣ e\u0301 \u0301e",
        "no end " * 900,
        "x" * 3000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *extra_edge_cases,
        generate_text(0, 8000),
        *(generate_text(n, 30) for n in range(40)),
    ]
    docs = [(None, "no id"), *enumerate(texts), *[(100, generate_text(1, 30))] * 40]
    path = get_tokenizer_path(name)
    costs = PackingCosts(length=100)
    pieces = pack_documents(documents(spark, docs[::-1]), path, 1, costs).collect()
    assert_packed(
        pieces, get_expected_token_ids(path, docs), [doc_id for doc_id, _ in docs], 100
    )


def test_cuts_prefer_document_then_sentence_boundaries(spark, path):
    docs = [(1, "a b c d e f"), (2, "a. b c d"), (3, "a b c d e f g. a b c d e")]
    pieces_df = pack_documents(documents(spark, docs), path, 1, PackingCosts(length=10))
    expected = [(1, 0, 7, 0), (2, 0, 6, 0), (3, 0, 8, 0), (3, 8, 6, 0)]
    assert_rows_equal(pieces_df.select("doc_id", "start", "length", "offset"), expected)


@settings(max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), min_size=1, max_size=9)
)
def test_optimal_cuts_have_minimum_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalty = dict(zip(positions, [0, *(cost for _, cost in steps)]))

    def compute_cost(cuts):
        return sum(
            10 - (b - a) + penalty[b] if b - a <= 10 else 10**6
            for a, b in pairwise(cuts)
        )

    interior = positions[1:-1]
    candidates = (
        cuts
        for size in range(len(interior) + 1)
        for cuts in combinations(interior, size)
    )
    best = find_optimal_cuts(positions, list(penalty.values()), 10)
    assert (best[0], best[-1]) == (0, positions[-1])
    assert compute_cost(best) == min(
        compute_cost([0, *cuts, positions[-1]]) for cuts in candidates
    )


def test_empty_input(spark, path):
    assert_rows_equal(pack_documents(documents(spark, []), path, 1), [])


def test_word_is_encoded_once_regardless_of_trailing_punctuation(path, monkeypatch):
    encoder = WordwiseTokenizer(Tokenizer.from_file(path).to_str())
    encoded_words = []
    encode_words = encoder._encode_words

    def encode_words_spy(words: pa.StringArray) -> pa.ListArray:
        encoded_words.extend(words.to_pylist())
        return encode_words(words)

    monkeypatch.setattr(encoder, "_encode_words", encode_words_spy)
    stems = ["", "It's", "it'", "a1", "é", "ΟΣ", "x.y", "<|endoftext|>", "<|endoftext"]
    punctuation = string.punctuation
    texts = [
        " ".join(stem + a + b for a in punctuation for b in ["", *punctuation])
        for stem in stems
    ]
    texts += ["stem Stem, STEM stem?! stem...", "", " "]
    ids, offsets = encoder.encode(pa.array(texts))
    actual = {
        n: [*ids[start:end].tolist(), 1]
        for n, (start, end) in enumerate(pairwise(offsets))
    }
    assert actual == get_expected_token_ids(path, list(enumerate(texts)))
    assert [word for word in encoded_words if word.lower().startswith("stem")] == [
        "stem"
    ]
