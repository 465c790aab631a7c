"""Detect licenses in text with ordered signature rules, using only built-in Spark functions.

A single set intersection finds the keywords in each text. A rule is evaluated only if all of its
keywords are present, so most texts skip every rule. Overlapping detections are then resolved. All
of this is row-local, so the scan needs no shuffle and is not affected by key skew.
"""

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.columns import bind, let, text_or_empty
from corate.llm.license_rules import BASE_RULES, RULES, Rule

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = (
    "ARRAY<STRUCT<label: STRING, pattern: STRING, keywords: ARRAY<STRING>, priority: INT,"
    " confidence: DOUBLE, number: INT>>"
)


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the license detections for each ``(doc_id, text)`` row, ignoring other columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, indexed from 0.
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarize all matches of the base
    rules. ``detections`` holds the ``(start, end, label, confidence)`` of the matches from all
    rules that remain after overlap resolution: a match is dropped if it overlaps one of higher
    priority or is contained in one of equal priority. ``labels`` combines the remaining labels
    with the base labels, and ``score`` is the highest confidence in ``detections``.

    A text with no matches, including a null or empty one, has null ``first_word`` and
    ``last_word``, empty labels and a score of 0. Each row is scanned independently and in full.
    """
    rules = [*BASE_RULES, *rules]
    rules_json = json.dumps(
        [rule._asdict() | {"number": i} for i, rule in enumerate(rules)]
    )
    keywords = " ".join(
        sorted({keyword for rule in rules for keyword in rule.keywords})
    )

    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.array_remove(F.split(lowercase_text, _SEPARATORS), "")
    df = bind(docs.select("doc_id", "text"), words=words)
    df = bind(
        df,
        n_words=F.size("words").cast("bigint"),
        spaced=F.concat_ws(" ", "words"),
        keywords=F.array_intersect("words", F.split(F.lit(keywords), " ")),
    )
    active_rules = F.filter(
        F.from_json(F.lit(rules_json), _RULES_SCHEMA),
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains("keywords", word)
        ),
    )
    df = bind(
        df, found=F.sort_array(F.flatten(F.transform(active_rules, _find_rule_matches)))
    )
    df = bind(
        df,
        base=F.filter("found", lambda match: match["number"] < len(BASE_RULES)),
        kept=_drop_suppressed_matches(F.col("found")),
    )
    fields = ("start", "end", "label", "confidence")
    return df.select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _concat_distinct_labels(F.col("base.label")).alias("base_labels"),
        _concat_distinct_labels(F.concat("base.label", "kept.label")).alias("labels"),
        F.coalesce(F.array_max("kept.confidence"), F.lit(0.0)).alias("score"),
        F.transform(
            "kept", lambda m: F.struct(*(m[name].alias(name) for name in fields))
        ).alias("detections"),
    )


def _concat_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _find_rule_matches(rule: Column) -> Column:
    """Return a rule's matches in ``spaced`` as half-open ranges of word indices.

    Spark does not return the positions of all matches, so each match is wrapped in angle brackets,
    which never occur in a word, and then located by the words that contain a bracket.
    """
    whole_word_pattern = F.concat(
        F.lit("(?<![^ ])(?:"), rule["pattern"], F.lit(")(?![^ ])")
    )
    marked_words = F.split(
        F.regexp_replace("spaced", whole_word_pattern, F.lit("<$0>")), " "
    )

    def locate(words: Column, marker: str) -> Column:
        indices = F.transform(
            words, lambda word, index: F.when(word.contains(marker), index)
        )
        return F.filter(indices, lambda index: index.isNotNull()).cast("array<bigint>")

    def build_match(first: Column, last: Column) -> Column:
        fields = (
            rule[name].alias(name)
            for name in ("priority", "number", "label", "confidence")
        )
        return F.struct(first.alias("start"), (last + 1).alias("end"), *fields)

    return let(
        marked_words,
        lambda words: F.zip_with(locate(words, "<"), locate(words, ">"), build_match),
    )


def _drop_suppressed_matches(matches: Column) -> Column:
    """Filter a sorted array of matches to those that no other match suppresses.

    Matches of the same rule are disjoint, so overlapping matches fall within a window of the
    array whose size does not grow with the length of the text.
    """
    max_length = F.array_max(
        F.transform(matches, lambda match: match["end"] - match["start"])
    )
    search_radius = (max_length * F.size(F.array_distinct(matches["number"]))).cast(
        "int"
    )

    def is_suppressed(match: Column, index: Column, radius: Column) -> Column:
        first = F.greatest(index - radius, F.lit(0))
        last = F.least(index + radius, F.size(matches) - 1)
        neighbor_indices = F.sequence(first, last)
        return F.exists(
            neighbor_indices, lambda i: _suppresses(F.get(matches, i), match)
        )

    return let(
        search_radius,
        lambda radius: F.filter(matches, lambda m, i: ~is_suppressed(m, i, radius)),
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tie = contains & (is_longer | (other["number"] < match["number"]))
    priority_diff = other["priority"] - match["priority"]
    return overlaps & ((priority_diff > 0) | (priority_diff == 0) & wins_tie)
