"""Numeric column expressions for ratings and scores."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = 1000.0
# Veltkamp constant: splits a double into high and low parts whose products with _SCALE are exact.
_SPLITTER = 2.0**27 + 1
# At or above this magnitude, adjacent doubles are more than 0.001 apart.
_ALREADY_ROUNDED = 2.0**43


def is_finite(value: Column) -> Column:
    """Check that a double is neither NaN nor infinite. Supports Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def round_to_thousandths(value: Column) -> Column:
    """Round to three decimals, half-even on the exact binary value of the double.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 201/80
    as a tie although the double is just above 2.5125. Scaling by 1000 creates the same false ties.
    These are broken by the sign of the multiplication's rounding error, which Dekker's product
    (Numerische Mathematik 18, 1971) recovers exactly.
    """
    scaled = value * _SCALE
    nearest = F.rint(scaled)
    split_product = value * _SPLITTER
    high = split_product - (split_product - value)
    error = (high * _SCALE - scaled) + (value - high) * _SCALE
    return (
        F.when(F.abs(value) >= _ALREADY_ROUNDED, value)
        .when(
            F.abs(scaled - nearest) == 0.5,
            F.rint(scaled + F.signum(error) / 2) / _SCALE,
        )
        .otherwise(nearest / _SCALE)
    )


def round_up(value: Column) -> Column:
    """Return the ceiling as a double. Spark's ``ceil`` would cast NaN and infinity to integers."""
    nearest = F.rint(value)
    return F.when(nearest < value, nearest + 1).otherwise(nearest)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp a non-null value to the range ``[lower, upper]``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace floating-point noise within ``tolerance`` of zero with zero."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def hash_bucket(num_buckets: int | Column, *keys: Column | str) -> Column:
    """Hash keys uniformly into ``0 .. num_buckets - 1``, deterministically across task retries."""
    if isinstance(num_buckets, int) and num_buckets == 1:
        return F.lit(0)
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
