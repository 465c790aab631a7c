"""Small synthetic corpora and shared assertions for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
# Column names that the operators use internally, to test for name collisions.
CONFLICTING_COLUMNS = "row key words n_words kept count node score ids new found shard rank text_hash".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÄÖ İstanbul no\u00a0break\u2003wide \x1c\x85 😀 汉字 \x00 end",
    "  Two   words\n",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random sentences in which roughly a third of the words are stop words."""
    rng, words = random.Random(str(seed)), []
    for i in range(num_words):
        if rng.random() < 0.35:
            word = rng.choices(COMMON_WORDS[lang], [1 / rank for rank in range(1, 17)])[
                0
            ]
        else:
            word = "".join(rng.choices("abdeghiklmnoprstu", k=rng.randint(4, 8)))
        words.append(word.capitalize() if i % 12 == 0 else word + "." * (i % 12 == 11))
    return " ".join(words)


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Randomly replace or delete ``num_edits`` words in the text."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["", "changed", f"w{seed}"])
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], lang: str | None = "en"
) -> DataFrame:
    """Build a corpus DataFrame from ``(doc_id, text)`` rows, including ``CONFLICTING_COLUMNS``."""
    return make_df(spark, rows, "doc_id bigint, text string").select(
        "*",
        F.lit(lang).cast("string").alias("lang"),
        F.lit(None).cast("string").alias("source"),
        F.length("text").cast("bigint").alias("n_chars"),
        *(F.lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMNS),
    )


def assert_other_columns_unchanged(result_df: DataFrame, input_df: DataFrame) -> None:
    assert result_df.dtypes == input_df.dtypes
    for row in result_df.collect():
        assert row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        assert all(row[name] == f"my {name}" for name in CONFLICTING_COLUMNS)


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan for node in ("EvalPython", "InArrow", "InPandas", "Cartesian")
    )
