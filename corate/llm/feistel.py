"""A keyed permutation of mixed-radix numbers, implemented as a column expression.

This is an alternating Feistel network with digit-wise addition (Bellare, Rogaway and Spies, "The
FFX mode of operation", 2010), with SHA-256 in the round function. Every digit stays below its
radix, so no cycle walking is needed. It is not a certified cipher.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from corate.llm.columns import let

ROUNDS = 10


def permute(digits: Column, key: Column, inverse: bool = False) -> Column:
    """Return the permuted values of two or more ``(value, radix)`` digits; ``inverse`` undoes it."""
    radices = digits["radix"]
    midpoint = F.shiftright(F.size(digits), 1)

    def apply_round(values: Column, round_index: Column) -> Column:
        def is_in_active_half(index: Column) -> Column:
            return (index < midpoint) == (round_index % 2 == 0)

        def shift_digits(digest: Column) -> Column:
            def shift_digit(value: Column, index: Column) -> Column:
                radix = F.get(digits, index)["radix"]
                shift = F.pmod(F.xxhash64(digest, index), radix).cast("int")
                shifted = F.pmod(value - shift if inverse else value + shift, radix)
                return F.when(is_in_active_half(index), shifted).otherwise(value)

            return F.transform(values, shift_digit)

        fixed_half = F.filter(values, lambda _, index: ~is_in_active_half(index))
        parts = (part.cast("string") for part in (round_index, radices, fixed_half))
        return let(F.sha2(F.concat_ws("|", key, *parts), 256), shift_digits)

    first, last = (ROUNDS - 1, 0) if inverse else (0, ROUNDS - 1)
    return F.aggregate(
        F.sequence(F.lit(first), F.lit(last)), digits["value"], apply_round
    )
