"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Build a join key from the document id and text hash that works even if the id is null."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def pack_row() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_with_text(df: DataFrame, text: Column, is_changed: Column) -> DataFrame:
    """Unpack :func:`pack_row`, updating ``text`` and ``n_chars`` (if present) in changed rows."""
    updated = F.col("row").withField("text", text)
    schema = df.schema["row"].dataType
    if "n_chars" in schema.names:
        updated = updated.withField(
            "n_chars", F.length(text).cast(schema["n_chars"].dataType)
        )
    return df.select(
        F.inline(F.array(F.when(is_changed, updated).otherwise(F.col("row"))))
    )


def bind(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced.

    The optimizer inlines a regular column's expression into downstream filters and lambdas, where
    it would be re-evaluated for every array element. A generator acts as an optimization barrier.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. The expression form of :func:`bind`."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)
