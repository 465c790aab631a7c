"""The array helpers that run inside tasks."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from corate.llm import parcels
from corate.llm.batches import bounded_groups, lengths_to_offsets
from corate.llm.suffix_array import sharing_streams
from corate.llm.words import Words

many_examples = settings(max_examples=200)


@many_examples
@given(st.lists(st.text("ab \n\x0bé\x00", max_size=60), max_size=5), st.integers(1, 6))
def test_windows_have_equal_hashes_exactly_if_their_words_are_equal(texts, width):
    split = [text.encode().split() for text in texts]
    expected = [
        tuple(own[at : at + width])
        for own in split
        for at in range(len(own) - width + 1)
    ]
    words = Words.of([text.encode() for text in texts])
    hashes = words.window_hashes(width)[words.windows(width)].tolist()
    assert words.counts.tolist() == list(map(len, split)) and len(hashes) == len(
        expected
    )
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


def test_every_byte_of_a_long_word_counts():
    variants = [b"x" * at + b"y" + b"x" * (40 - at) for at in range(41)]
    assert len(set(Words.of([*variants, b"x" * 41, b"x" * 40]).hashes())) == 43


@many_examples
@given(st.lists(st.tuples(st.integers(-2, 2), st.integers(-(2**63), 2**63 - 1))))
def test_parcels_hand_every_record_to_its_recipient(records):
    recipients, values = np.array(records, np.int64).reshape(-1, 2).T
    packed = parcels.pack(7, recipients, value=values)
    assert len(packed) == len(set(recipients))
    assert parcels.unpack(packed)["sender"].tolist() == [7] * len(records)
    for row, recipient in enumerate(packed["recipient"].to_pylist()):
        received = parcels.unpack(packed.slice(row, 1))["value"]
        assert received.tolist() == values[recipients == recipient].tolist()


def test_groups_are_cut_at_the_same_rows_in_any_batching():
    rows = pa.table({"key": [1] * 7 + [2, 3, 3], "text": ["abcd"] * 10})
    for batch_rows in (1, 3, 10):
        groups = bounded_groups(rows.to_batches(batch_rows), "key", "text", 15)
        assert [len(group) for group in groups] == [3, 3, 1, 1, 2]


@many_examples
@given(
    st.lists(st.lists(st.integers(100, 102), max_size=15), min_size=1),
    st.integers(1, 5),
)
def test_the_suffix_array_finds_what_streams_share(streams, length):
    holders = defaultdict(set)
    for number, stream in enumerate(streams):
        for at in range(len(stream) - length + 1):
            holders[tuple(stream[at : at + length])].add(number)

    def sharing(stream, place):
        starts = range(max(0, place - length + 1), place + 1)
        return max(1, *(len(holders[tuple(stream[at : at + length])]) for at in starts))

    tokens = np.array(sum(streams, []), np.uint64)
    found = sharing_streams(tokens, lengths_to_offsets(list(map(len, streams))), length)
    assert found.tolist() == [
        sharing(own, place) for own in streams for place in range(len(own))
    ]
