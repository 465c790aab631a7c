"""Exact counts over the words, lines and characters of a text, with built-in functions only.

Everything is computed within the row, in time that grows as ``n log n`` with its length.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.columns import bind, let

CHARACTER_CLASSES = 6

# Most of a text is small letters and spaces. The other classes are counted in what is left.
# Java looks up a class that is spelled out in one table, which is quicker than testing a range.
_COMMON_ASCII = f"[{string.ascii_lowercase} ]+"
_SMALL_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_CAPITALS = r"\p{Lu}\p{Lt}"
_PROSE_PUNCTUATION = r""".,;:?'"()\p{Pd}\p{Pi}\p{Pf}、。，"""
_START_BITS = 31


def tokenize_on_whitespace(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.array_remove(F.split(text, r"\s+"), "")


def with_character_counts(rows: DataFrame, text: Column) -> DataFrame:
    """Add ``word_chars``, ``n_symbols`` and the histogram ``class_counts``.

    Its classes are small or caseless letters, white space, capitals, the punctuation of prose,
    numbers and everything else. A run of digits counts once, so that one long account number
    does not outweigh a short text.
    """
    uncommon = F.regexp_replace(
        F.regexp_replace(text, _COMMON_ASCII, ""), _SMALL_LETTERS, ""
    )

    def count(characters: str) -> Column:
        return F.length(F.regexp_replace("rare", f"[^{characters}]+", ""))

    tallies = [
        F.length(text),
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))),
        F.length("rare"),
        *map(count, (r"\s", _CAPITALS, _PROSE_PUNCTUATION, r"\pN")),
    ]
    rows = bind(bind(rows, rare=uncommon), tallies=F.array(*tallies))
    length, spaces, rare, breaks, capitals, punctuation, digits = (
        F.col("tallies")[place] for place in range(len(tallies))
    )
    numbers = F.when(digits > 0, F.regexp_count(text, F.lit(r"\pN+"))).otherwise(0)
    others = rare - breaks - capitals - punctuation - digits
    letters = length - spaces - rare
    white_space = spaces + breaks
    return bind(
        rows,
        word_chars=(length - white_space).cast("bigint"),
        n_symbols=F.when(others > 0, count("#*$%&|<>")).otherwise(0).cast("bigint"),
        class_counts=F.array(
            letters, white_space, capitals, punctuation, numbers, others
        ),
    ).drop("rare", "tallies")


def count_duplicate_lines(text: Column) -> Column:
    """How many lines hold a word and equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast(
        "bigint"
    )


def with_repeated_word_count(rows: DataFrame, width: int = 3) -> DataFrame:
    """Add ``n_repeat_words``: the ``words`` inside windows that occur twice or more.

    The windows are sorted as numbers, a hash above the start. Only those that share their hash
    with another, few in ordinary text, are spelled out, and sorted by their words in the rare case
    that different ones have the same hash. The last windows are cut short, so they equal no other.
    """

    def window(start: Column) -> list[Column]:
        return [F.get("words", start + offset) for offset in range(width)]

    def as_number(word: Column, start: Column) -> Column:
        return F.shiftleft(F.xxhash64(word, *window(start)[1:]), _START_BITS).bitwiseOR(
            start
        )

    def same_hash(left: Column, right: Column) -> Column:
        return F.shiftright(left.bitwiseXOR(right), _START_BITS) == 0

    def start_of(number: Column) -> Column:
        return number.bitwiseAND(2**_START_BITS - 1).cast("int")

    def spelled(start: Column) -> Column:
        return F.concat_ws(" ", *window(start))

    def confirmed(firsts: Column) -> Column:
        texts = F.transform(firsts, spelled)
        hashes = F.transform(
            "suspects", lambda number: F.shiftright(number, _START_BITS)
        )
        has_collision = F.size(F.array_distinct(texts)) > F.size(
            F.array_distinct(hashes)
        )
        by_text = F.sort_array(F.arrays_zip(texts.alias("text"), firsts.alias("start")))
        alike = let(
            by_text,
            lambda own: _find_adjacent_matches(own, lambda a, b: a.text == b.text),
        )
        return F.when(has_collision, F.array_distinct(alike["start"])).otherwise(firsts)

    def covered(firsts: Column) -> Column:
        new = F.transform(
            firsts, lambda at, i: F.least(at - F.get(firsts, i - 1), F.lit(width))
        )
        return F.aggregate(
            new, F.lit(0).cast("bigint"), lambda so_far, more: so_far + more
        )

    rows = bind(rows, numbers=F.transform("words", as_number))
    rows = bind(rows, by_hash=F.sort_array("numbers"))
    rows = bind(
        rows,
        suspects=F.array_distinct(_find_adjacent_matches(F.col("by_hash"), same_hash)),
    )
    rows = bind(rows, repeated=let(F.transform("suspects", start_of), confirmed))
    rows = bind(rows, n_repeat_words=let(F.sort_array("repeated"), covered))
    return rows.drop("numbers", "by_hash", "suspects", "repeated")


def _find_adjacent_matches(
    entries: Column, are_alike: Callable[[Column, Column], Column]
) -> Column:
    """The entries that are like the one before or after them, once for each such neighbour."""

    def place_or_zero(entry: Column, place: Column) -> Column:
        return F.call_function(
            "if", are_alike(entry, F.get(entries, place - 1)), place, F.lit(0)
        )

    seconds = F.array_remove(F.transform(entries, place_or_zero), 0)
    return F.flatten(
        F.transform(seconds, lambda at: F.array(entries[at - 1], entries[at]))
    )
