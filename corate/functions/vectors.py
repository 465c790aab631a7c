"""Column expressions for short, fixed-length vectors stored as arrays of doubles.

The arithmetic is unrolled per element because these expressions support code generation,
whereas higher-order array functions are interpreted.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, length: int, start: int = 0) -> Column:
    """Compute the dot product of two array columns, starting at index ``start``."""
    return F.expr(
        " + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(start, length))
    )


def norm(vector: str, length: int) -> Column:
    """Compute the Euclidean (L2) norm of an array column."""
    return F.sqrt(dot(vector, vector, length))


def vector_mean(vector: str, length: int) -> Column:
    """Aggregate an array column into its element-wise mean."""
    return _array(f"avg({vector}[{i}])" for i in range(length))


def weighted_sum(vector: str, weight: str, length: int) -> Column:
    """Aggregate an array column into its element-wise sum, weighted by a numeric column."""
    return _array(f"sum({vector}[{i}] * {weight})" for i in range(length))


def gram_sum(vector: str, length: int) -> Column:
    """Sum the vectors' outer products into a Gram matrix, packed as a row-major upper triangle."""
    sums = (
        f"sum({vector}[{i}] * {vector}[{j}])"
        for i in range(length)
        for j in range(i, length)
    )
    return _array(sums)


def hashed_vector(key: str, length: int, scale: float) -> Column:
    """Generate a deterministic pseudo-random vector per key, with values in ``[-scale, scale]``."""
    return _array(f"xxhash64({key}, {i}) * {scale / 2**63}D" for i in range(length))


def _array(elements: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(elements)})")
