"""Replacing personal data by keyed pseudonyms of the same format, with built-in functions only.

A value is validated, read as digits, permuted by :mod:`~corate.llm.feistel` and written back, so
its pseudonym has its layout and is as valid. Equal values get equal pseudonyms and different
ones different pseudonyms, in all documents, without a table of values or a shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.llm.columns import bind, let, unpack_with_text, text_or_empty, pack_row
from corate.llm.feistel import permute
from corate.llm.pii_formats import FORMATS, Format


def find_pseudonyms(
    docs: DataFrame,
    key: str,
    formats: Sequence[Format] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """``(doc_id, text, n_replaced, pseudonyms)`` for every row of ``(doc_id, text)``.

    ``text`` is the rewritten text, and ``pseudonyms`` lists the ``(kind, value)`` put into it.
    Whoever has the key can undo the change with ``inverse``. The key is part of the query plan,
    so guard event logs like the key itself. Other input columns are ignored.

    Candidates that fail their check, such as a wrong check digit or a 30th of February, stay as
    they are. So do null and empty texts. Each row is rewritten whole and on its own.
    """
    rows = _replace_pii(docs.select("doc_id", "text"), key, formats, inverse)
    count = F.size("pseudonyms").cast("bigint").alias("n_replaced")
    return rows.select("row.doc_id", "text", count, "pseudonyms")


def pseudonymise(
    docs: DataFrame, key: str, formats: Sequence[Format] = FORMATS
) -> DataFrame:
    """All rows with all their columns, and the text of :func:`find_pseudonyms`."""
    rows = _replace_pii(docs, key, formats, inverse=False)
    return unpack_with_text(rows, F.col("text"), F.size("pseudonyms") > 0)


def _replace_pii(
    docs: DataFrame, key: str, formats: Sequence[Format], inverse: bool
) -> DataFrame:
    if not key:
        raise ValueError("Pseudonyms need a key")
    # A candidate is no part of a longer word or of a longer dotted number.
    candidate = (
        rf"(?<!\w)(?<!\d\.)(?:{'|'.join(one.pattern for one in formats)})(?!\w|\.\d)"
    )
    text = F.col("row.text")

    def classify(value: Column) -> Column:
        fits = (
            F.when(
                value.rlike(f"^(?:{one.pattern})$"), F.when(one.is_valid(value), number)
            )
            for number, one in enumerate(formats)
        )
        return F.struct(value.alias("value"), F.coalesce(*fits).alias("format"))

    def replace(found: Column) -> Column:
        def by_format(result: Callable[[Format], Column]) -> Column:
            cases = (
                (found["format"] == number, result(one))
                for number, one in enumerate(formats)
            )
            return reduce(lambda so_far, case: so_far.when(*case), cases, F)

        value = found["value"]
        kind = by_format(lambda one: F.lit(one.kind))
        permuted = let(
            by_format(lambda one: one.digits(value)),
            lambda digits: permute(digits, F.concat_ws("|", F.lit(key), kind), inverse),
        )
        written = let(
            permuted, lambda numbers: by_format(lambda one: one.write(value, numbers))
        )
        return F.struct(kind.alias("kind"), F.coalesce(written, value).alias("value"))

    candidates = F.regexp_extract_all(text_or_empty("row.text"), F.lit(candidate), 0)
    replaced = F.transform(F.transform(candidates, classify), replace)
    rows = bind(docs.select(pack_row()), new=replaced)
    rows = bind(rows, pseudonyms=F.filter("new", lambda one: one["kind"].isNotNull()))
    parts = F.zip_with(
        F.split(text, candidate), "new.value", lambda a, b: F.concat_ws("", a, b)
    )
    rewritten = F.when(F.size("pseudonyms") > 0, F.array_join(parts, "")).otherwise(
        text
    )
    return bind(rows, text=rewritten).drop("new")
