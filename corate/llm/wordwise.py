"""Cached tokenization that runs a ``tokenizers`` model once per distinct word."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from corate.llm.batches import lengths_to_offsets

# Size limit of the per-task word cache. The cache is cleared once it exceeds this limit.
CACHE_BYTES = 64 * 2**20

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 512
_PROBE_TEXT = " It's a  test,\tof 12 white\n\nspaces. "
_IS_LETTER = np.array([chr(byte) in string.ascii_letters for byte in range(256)])


class WordwiseTokenizer:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A model that drops whitespace encodes each word independently, so its token ids can be cached.
    If it also splits punctuation from letters, "word," and "word." share the cache entry of
    "word", as does "Word" if it is case-insensitive. Any other model is run on whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        per_word_ids = [
            token for word in _PROBE_TEXT.split() for token in self._encode_text(word)
        ]
        self._drops_white_space = per_word_ids == self._encode_text(_PROBE_TEXT)
        # Added tokens are matched before a text is normalized or split.
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = self._separate_marks(added_tokens)
        normalizer = self.tokenizer.normalizer
        letters = string.ascii_letters
        lowercases = (
            normalizer is not None
            and normalizer.normalize_str(letters) == letters.lower()
        )
        self._ignores_case = lowercases and not any(
            token.isalpha() for token in added_tokens
        )
        self._forget()

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, including the final end offset."""
        if not self._drops_white_space:
            encoded = pa.array(
                map(self._encode_text, texts.to_pylist()), _TOKEN_IDS_TYPE
            )
            return encoded.values.to_numpy(), encoded.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        encoded = self._by_parts(dict_array.dictionary).take(dict_array.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _separate_marks(self, added_tokens: list[str]) -> str:
        """Return the punctuation that the model encodes separately from any preceding letter."""

        def is_separate(letter: str, mark: str) -> bool:
            combined = self.tokenizer.encode(letter + mark, add_special_tokens=False)
            separate_ids = self._encode_text(letter) + self._encode_text(mark)
            return len(set(combined.word_ids)) == 2 and combined.ids == separate_ids

        # Added tokens with single_word set treat "_" as a word character.
        candidates = set(string.punctuation).difference("_", *added_tokens)
        return "".join(
            m
            for m in candidates
            if all(is_separate(c, m) for c in string.ascii_letters)
        )

    def _by_parts(self, words: pa.StringArray) -> pa.ListArray:
        """Encode each word as its stem plus any trailing punctuation that follows a letter."""
        lengths = pc.binary_length(words).to_numpy()
        if not self._marks or not lengths.any():
            return self._look_up(words)
        _, offsets, data = words.buffers()
        starts = np.frombuffer(offsets, np.int32)[words.offset :][: len(words) + 1]
        stem_lengths = pc.binary_length(pc.ascii_rtrim(words, self._marks)).to_numpy()
        stem_ends = starts[:-1] + stem_lengths
        ends_in_letter = (stem_lengths > 0) & _IS_LETTER[
            np.frombuffer(data, np.uint8)[stem_ends - 1]
        ]
        part_offsets = np.repeat(starts, 2)[1:]
        part_offsets[1::2] = np.where(ends_in_letter, stem_ends, starts[1:])
        parts = pa.StringArray.from_buffers(
            2 * len(words), pa.py_buffer(part_offsets), data
        )
        if self._ignores_case:
            parts = pc.if_else(pc.ascii_is_alpha(parts), pc.ascii_lower(parts), parts)
        dict_array = parts.dictionary_encode()
        encoded = self._look_up(dict_array.dictionary).take(dict_array.indices)
        return pa.ListArray.from_arrays(encoded.offsets.to_numpy()[::2], encoded.values)

    def _look_up(self, words: pa.StringArray) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        hits = np.flatnonzero(word_indices >= 0)
        cache_indices[word_indices[hits]] = hits
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached.slice(start, _WORDS_PER_CALL)
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, uncached])
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        encoding = self.tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), np.array(encoding.ids, np.uint32)
        )
