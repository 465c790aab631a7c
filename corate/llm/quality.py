"""Quality rules by distribution divergence, with built-in functions only.

Prose in one language has a stable mix of character classes and of common words. Menus, symbol
noise, shouting and keyword lists do not. A document's two histograms are compared with those of
its language by the Jensen-Shannon distance (Lin, 1991; Endres and Schindelin, 2003).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corate.llm.columns import bind, let, text_or_empty, total, pack_row
from corate.llm.text_statistics import (
    CHARACTER_CLASSES,
    count_duplicate_lines,
    with_character_counts,
    with_repeated_word_count,
    tokenize_on_whitespace,
)
from corate.scale.lookup import lookup_join
from corate.scale.scratch import materialize, materialize_scoped

# A text with more copies than this, and than this share of all rows, shapes no reference.
_MASS_DUPLICATE_MIN_COUNT = 10
_MASS_DUPLICATE_MIN_FRACTION = 0.001
# For the histogram of common words, a word stands for the letters that it starts with.
_LETTER = r"[\pL\pM]"


@dataclass(frozen=True)
class QualityRules:
    """What a document must meet.

    The base rules ask for ``min_words`` words, of which at most ``max_repeat_percent`` lie in
    repeated three-word windows. Distances run from 0 to 1. Their limits hold for long texts and
    widen for short ones, by ``noise_margin`` times what sampling alone adds to the divergence.
    A histogram of fewer than ``min_words`` words is not judged, and a language needs
    ``min_reference_words`` to have references of its own.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.14
    max_word_distance: float = 0.25
    noise_margin: float = 2.0
    common_words: int = 16
    min_reference_words: int = 2000


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """A stored ``(lang, class_shares, common_words, word_counts)`` from all of ``(text, lang)``.

    ``class_shares`` are medians over documents, which junk does not move. ``word_counts`` are
    those of ``common_words`` and then of all other words. The row with a null ``lang`` pools the
    class shares of all languages. Texts that are copied en masse are left out.
    """
    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    return materialize_scoped(
        docs.sparkSession, lambda: _compute_language_profiles(texts, rules)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """The counts, distances and verdict for every row of ``(doc_id, text, lang)``.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept``, ``class_distance`` and ``word_distance``.
    ``references`` are :func:`language_references` of a trusted corpus, by default of this one.

    A null or empty text has no words and fails the base rules. If the language is null or has no
    reference, only character classes are judged, against the pooled reference. A distance that is
    not judged is null. Each row is judged whole and on its own, whatever its id or other columns.
    """
    return _apply_quality_rules(
        docs.select("doc_id", "text", "lang"), rules, references
    ).select(
        "row.doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "class_distance", "word_distance"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """The rows that :func:`judge_quality` keeps, with all their columns."""
    return _apply_quality_rules(docs, rules, references).filter("kept").select("row.*")


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """The distance, from 0 to 1, between two histograms; null if one is null or all zeros."""

    def shares(counts: Column) -> Column:
        return let(
            total(counts), lambda of: F.transform(counts, lambda n: F.try_divide(n, of))
        )

    def term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        shares(left), shares(right), lambda p, q: term(p, q) + term(q, p)
    )
    divergence = total(terms)
    return F.sqrt(F.abs(divergence) / 2)


def _compute_language_profiles(texts: DataFrame, rules: QualityRules) -> DataFrame:
    limit = max(_MASS_DUPLICATE_MIN_COUNT, _MASS_DUPLICATE_MIN_FRACTION * texts.count())
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    mass_copied = materialize(
        texts.groupBy("text_hash").count().filter(F.col("count") > limit)
    )
    # There are fewer than 1 / _MASS_SHARE of these.
    texts = texts.join(F.broadcast(mass_copied), "text_hash", "left_anti")
    both = _compute_char_class_ratios(texts, rules).join(
        _find_common_words(texts, rules), "lang", "left"
    )
    return both.filter(F.col("lang").isNull() | F.col("common_words").isNotNull())


def _compute_char_class_ratios(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Shares are rounded first, so an exact median keeps a bounded table of values."""
    gaps = F.length("text") - F.col("word_chars")
    counted = with_character_counts(texts, F.col("text")).filter(
        gaps + 1 >= rules.min_words
    )
    names = [f"share_{place}" for place in range(CHARACTER_CLASSES)]
    shares = (
        F.round(F.try_divide(F.col("class_counts")[place], F.length("text")), 4).alias(
            name
        )
        for place, name in enumerate(names)
    )
    own_and_pooled = F.explode(F.array_distinct(F.array("lang", F.lit(None)))).alias(
        "lang"
    )
    medians = F.array(*map(F.median, names)).alias("class_shares")
    return counted.select(own_and_pooled, *shares).groupBy("lang").agg(medians)


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    starts = F.regexp_extract_all(
        F.lower("text"), F.lit(rf"(?=\S)({_LETTER}*+)\S*+"), 1
    )
    words = texts.dropna(subset="lang").select("lang", F.explode(starts).alias("word"))
    counts = materialize(words.groupBy("lang", "word").count())
    place = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    charts = (
        counts.filter(F.col("word") != "")
        .withColumn("place", place)
        .filter(F.col("place") <= rules.common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "word", "count"))).alias(
                "chart"
            ),
            F.sum("count").alias("charted"),
        )
    )
    totals = counts.groupBy("lang").agg(F.sum("count").alias("all"))
    return charts.join(
        totals.filter(F.col("all") >= rules.min_reference_words), "lang"
    ).select(
        "lang",
        F.col("chart.word").alias("common_words"),
        F.array_append("chart.count", F.col("all") - F.col("charted")).alias(
            "word_counts"
        ),
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    if references is None:
        references = build_language_profiles(docs, rules)
    pooled = references.filter(F.col("lang").isNull()).first()
    pooled_shares = F.lit(pooled and pooled["class_shares"]).cast("array<double>")

    text = text_or_empty("row.text")
    rows = docs.select(pack_row(), F.col("lang").cast("string"))
    rows = lookup_join(rows, references, "lang", how="left")
    rows = with_repeated_word_count(
        bind(with_character_counts(rows, text), words=tokenize_on_whitespace(text))
    )
    rows = bind(
        rows,
        n_words=F.size("words").cast("bigint"),
        n_dup_lines=count_duplicate_lines(text),
        common=_count_common_words(text),
    )
    class_shares = F.coalesce("class_shares", pooled_shares)
    class_distance = jensen_shannon_distance(F.col("class_counts"), class_shares)
    word_distance = jensen_shannon_distance(F.col("common"), F.col("word_counts"))
    n_words = F.col("n_words")
    rows = bind(
        rows,
        base_failed=(n_words < rules.min_words)
        | (100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words),
        class_distance=F.when(n_words >= rules.min_words, class_distance),
        word_distance=F.when(n_words >= rules.min_words, word_distance),
    )

    def diverges(distance: str, limit: float, histogram: Column) -> Column:
        """A sample of ``n`` from the reference diverges by ``(bins - 1) / (8 n ln 2)`` or so."""
        noise = F.try_divide(
            F.size(histogram) - 1, total(histogram) * (8 * math.log(2))
        )
        return (
            F.col(distance) ** 2 > limit**2 + rules.noise_margin * noise
        ).eqNullSafe(True)

    return rows.withColumn(
        "kept",
        ~F.col("base_failed")
        & ~diverges("class_distance", rules.max_class_distance, F.col("class_counts"))
        & ~diverges("word_distance", rules.max_word_distance, F.col("common")),
    )


def _count_common_words(text: Column) -> Column:
    """How often each of ``common_words`` occurs, and then how many other ``words`` there are."""
    choices = F.array_join("common_words", "|")
    pattern = F.concat(F.lit(r"\s("), choices, F.lit(f")(?!{_LETTER})"))

    def histogram(found: Column) -> Column:
        counts = F.transform(
            "common_words",
            lambda word: F.size(found) - F.size(F.array_remove(found, word)),
        )
        return F.array_append(counts, F.size("words") - F.size(found))

    return let(
        F.regexp_extract_all(F.concat(F.lit(" "), F.lower(text)), pattern, 1), histogram
    )
