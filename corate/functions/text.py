"""Column expressions for parsing and formatting delimited text fields."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"
_TRIM_CHARS = "".join(chr(code) for code in range(0x21))


def strip_padding(text: Column) -> Column:
    """Strip characters up to U+0020 from both ends. Non-breaking spaces are preserved."""
    return F.btrim(text, F.lit(_TRIM_CHARS))


def trim(text: Column) -> Column:
    """Apply :func:`strip_padding` only where needed, which is much cheaper if padding is rare."""
    is_trimmed = (text >= "!") & (F.substring(text, -1, 1) >= "!")
    return F.when(is_trimmed, text).otherwise(strip_padding(text))


def before(text: Column, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first separator, or null if there is none."""
    position = F.instr(text, separator)
    return F.when(position > 0, F.substr(text, position + len(separator)))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal, returning null for other input such as ``NaN``, ``1e999`` or ``4d``."""
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL), F.when(F.abs(value) < math.inf, value))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null for malformed or out-of-range input."""
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def is_storable_id(text: Column) -> Column:
    """Check that a trimmed field is non-empty and contains no stage file delimiters."""
    return (text != "") & ~(
        text.contains("\t") | text.contains(":") | text.contains(",")
    )


def validate_id(identifier: Column) -> Column:
    """Cast an id to a string, failing the job if it would not round-trip through a text file."""
    text = identifier.cast("string")
    is_valid = is_storable_id(text) & (trim(text) == text) & ~text.rlike(r"[\r\n]")
    error_message = F.format_string("The id '%s' cannot be stored in a text file", text)
    return F.when(is_valid, text).otherwise(F.raise_error(error_message))
