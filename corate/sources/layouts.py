r"""Line layouts of rating files and stage files, with parsers that produce typed rows.

==============  ===================================
ratings         ``user,item,rating``
histories       ``user\titem:rating,item:rating``
co-occurrence   ``a:b\tcount``
contributions   ``user:item\tweighted,count``
predictions     ``user\titem:score``
==============  ===================================

Each parser takes a DataFrame with a ``line`` column and preserves its other columns. Lines and
fields are trimmed, quotes are literal characters, and ids remain strings: ``7`` is not ``007``.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corate.functions.text import (
    substring_after,
    before,
    is_storable_id,
    parse_decimal,
    parse_integer,
    strip_padding,
    trim,
)

# Reject reasons for rating lines, in the order they are checked.
RATING_REJECT_REASONS = ("blank", "too_short", "empty_id", "bad_rating")
# Field separator for each rating dump layout.
DUMP_SEPARATORS = {"tab": "\t", "colons": "::"}


def _with_fields(lines: DataFrame, *steps: dict[str, Column]) -> DataFrame:
    """Add or replace columns step by step, evaluating each once per line.

    Catalyst inlines the expressions of a plain projection into every filter that uses them,
    which would parse each line many times. A generator acts as an optimization barrier.
    """
    fields_df = reduce(lambda df, step: df.withColumns(step), steps, lines)
    added_cols = [name for name in fields_df.columns if name not in lines.columns]
    return fields_df.select(*lines.columns, F.inline(F.array(F.struct(*added_cols))))


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(F.col("reason").isNull())


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, as ``(file_name, line, reason)``."""
    return parsed_df.filter(F.col("reason").isNotNull()).select(
        "file_name", "line", "reason"
    )


def parse_rating_lines(lines: DataFrame, separator: str | None = ",") -> DataFrame:
    """Add ``user_id``, ``item_id``, ``rating_text``, ``rating`` and ``reason`` to rating lines.

    ``reason`` is the first of ``RATING_REJECT_REASONS`` that applies, or null for a valid line.
    Extra fields are ignored and the rating's range is not checked. Without a separator, the
    reason is ``unknown_layout``.
    """
    line = F.col("line")
    parts = F.split(line, F.lit(separator and re.escape(separator)), 4)
    names = ("user_id", "item_id", "rating_text")
    fields_df = _with_fields(
        lines,
        {
            "field_count": F.size(parts),
            **{name: F.get(parts, n) for n, name in enumerate(names)},
        },
        {name: trim(F.col(name)) for name in names},
        {"rating": parse_decimal(F.col("rating_text"))},
    )
    has_ids = (F.col("user_id") != "") & (F.col("item_id") != "")
    reason = (
        F.when(has_ids & F.col("rating").isNotNull(), None)
        .when(F.lit(separator is None), "unknown_layout")
        .when(trim(line) == "", "blank")
        .when(F.col("field_count") < 3, "too_short")
        .when(~has_ids, "empty_id")
        .otherwise("bad_rating")
    )
    return fields_df.withColumn("reason", reason).drop("field_count")


def filter_storable_ids(ratings: DataFrame) -> DataFrame:
    """Keep the parsed ratings whose ids can be written to stage files."""
    return ratings.filter(
        is_storable_id(F.col("user_id")) & is_storable_id(F.col("item_id"))
    )


def split_history_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Replace ``line`` with ``user_id`` and ``entries``, an array of unparsed entries.

    Lines without a tab are dropped. Text after a second tab is ignored, unless ``strict`` is
    set, in which case the line is dropped.
    """
    fields = F.col("fields")
    return (
        _with_fields(lines, {"fields": F.split(trim(F.col("line")), "\t")})
        .filter(F.size(fields) == 2 if strict else F.size(fields) >= 2)
        .withColumns(
            {"user_id": trim(fields[0]), "entries": F.split(F.get(fields, 1), ",")}
        )
        .drop("line", "fields")
    )


def parse_history_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Explode history lines into one row per entry with a non-empty item id.

    Adds ``user_id``, ``entry_no`` (1-based, counting skipped entries), ``item_id``,
    ``rating_text`` and ``rating``, which is null unless it is a finite decimal.
    """
    entries_df = split_history_lines(lines, strict).select(
        "*", F.posexplode("entries").alias("position", "entry")
    )
    entry = F.col("entry")
    names = ("item_id", "rating_text")
    fields_df = _with_fields(
        entries_df,
        {"item_id": before(entry, ":"), "rating_text": substring_after(entry, ":")},
        {name: trim(F.col(name)) for name in names},
    )
    return (
        fields_df.filter(F.col("item_id") != "")
        .withColumn("entry_no", F.col("position").cast("bigint") + 1)
        .withColumn("rating", parse_decimal(F.col("rating_text")))
        .drop("entries", "position", "entry")
    )


@dataclass(frozen=True)
class FieldType:
    """The SQL type and validation rules of a stage file field.

    ``usual`` is a regex for the canonical format this library writes; any match is valid.
    ``is_valid`` validates any other trimmed value.
    """

    sql_type: str
    usual: str
    is_valid: Callable[[Column], Column]


ID = FieldType("string", r"[^\x00-\x20:,]++", lambda text: text != "")
COUNT = FieldType("bigint", "[1-9][0-9]{0,17}+", lambda text: parse_integer(text) > 0)
AMOUNT = FieldType(
    "double", r"[0-9]{1,18}+\.[0-9]++", lambda text: parse_decimal(text).isNotNull()
)


@dataclass(frozen=True)
class Layout:
    """A line format with a fixed field list and a distinct separator between adjacent fields."""

    fields: dict[str, FieldType]
    separators: str

    def parse(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields and ``reason``: null, ``bad_layout`` or ``bad_value``."""
        reason = F.when(self._has_separators, "bad_value").otherwise("bad_layout")
        columns = {
            **self._typed_fields,
            "reason": F.when(F.col("tidy").isNull(), reason),
        }
        return (
            _with_fields(lines, {"tidy": self._tidy}).withColumns(columns).drop("tidy")
        )

    def rows(self, lines: DataFrame, *extra_cols: str) -> DataFrame:
        """Return the typed fields of valid lines, followed by ``extra_cols``."""
        valid_df = _with_fields(lines, {"tidy": self._tidy}).filter(
            F.col("tidy").isNotNull()
        )
        return valid_df.withColumns(self._typed_fields).select(
            *self.fields, *extra_cols
        )

    def line(self) -> Column:
        """Serialize a row's fields as a line in this layout."""
        fields = [F.col(name).cast("string") for name in self.fields]
        return self._join(fields).alias("line")

    def _cut(self, line: Column) -> list[Column]:
        prefixes = [*(before(line, separator) for separator in self.separators), line]
        remaining = (
            F.substring_index(*args, -1) for args in zip(prefixes[1:], self.separators)
        )
        return [prefixes[0], *remaining]

    def _join(self, fields: list[Column]) -> Column:
        parts = chain.from_iterable(zip(map(F.lit, self.separators), fields[1:]))
        return F.concat(fields[0], *parts)

    @cached_property
    def _has_separators(self) -> Column:
        return (
            F.regexp_replace(strip_padding(F.col("line")), r"[^\t:,]++", "")
            == self.separators
        )

    @cached_property
    def _tidy(self) -> Column:
        """The line with its padding stripped, or null if it is invalid.

        Stage files are huge and nearly all their lines are canonical, so a single regex serves
        as a fast path. Only the remaining lines are split and validated field by field.
        """
        line, specs = F.col("line"), self.fields.values()
        pattern = "".join(
            spec.usual + end for spec, end in zip(specs, [*self.separators, r"\z"])
        )
        fields = [strip_padding(field) for field in self._cut(strip_padding(line))]
        checks = (spec.is_valid(field) for spec, field in zip(specs, fields))
        is_valid = reduce(and_, checks, self._has_separators)
        return F.when(line.rlike(rf"\A{pattern}"), line).when(
            is_valid, self._join(fields)
        )

    @cached_property
    def _typed_fields(self) -> dict[str, Column]:
        raw_fields = zip(self.fields.items(), self._cut(F.col("tidy")))
        return {name: text.try_cast(spec.sql_type) for (name, spec), text in raw_fields}


COOCCURRENCE = Layout({"item_a": ID, "item_b": ID, "cooc": COUNT}, ":\t")
CONTRIBUTIONS = Layout(
    {"user_id": ID, "item_id": ID, "weighted": AMOUNT, "cooc": COUNT}, ":\t,"
)
PREDICTIONS = Layout({"user_id": ID, "item_id": ID, "score": AMOUNT}, "\t:")
