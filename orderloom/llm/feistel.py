"""A keyed permutation of mixed-radix numbers, as a column expression.

A value is an array of (digit, radix) structs. The even and odd positions form the two halves of a
Feistel network: each round shifts every digit of one half, modulo its radix, by an offset derived
with SHA-256 from the key and the other half. Rounds are invertible, so distinct values never
collide, and digits stay in range, so no cycle walking is needed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.llm.columns import let

ROUNDS = 10


def place(digit: Column, radix: Column | int) -> Column:
    """Build the (digit, radix) struct for one position, with a digit from 0 to ``radix - 1``."""
    return F.struct(
        digit.cast("long").alias("digit"), F.lit(radix).cast("long").alias("radix")
    )


def permute(
    places: Column, key: str, tweak: Column, *, inverse: bool = False
) -> Column:
    """Return the digits ``places`` maps to under ``key``, permuted independently per ``tweak``."""
    rounds = F.lit(sorted(range(ROUNDS), reverse=inverse))

    def apply_rounds(digits: Column, radices: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def in_active_half(index: Column) -> Column:
                return (index + round_index) % 2 == 0

            def shift_digit(digit: Column, index: Column, digest: Column) -> Column:
                offset = F.pmod(F.xxhash64(digest, index), radices[index])
                shifted = F.pmod(
                    digit - offset if inverse else digit + offset, radices[index]
                )
                return F.when(in_active_half(index), shifted).otherwise(digit)

            other_half = F.filter(state, lambda _, index: ~in_active_half(index))
            hash_inputs = [
                F.lit(key),
                tweak,
                round_index,
                radices.cast("string"),
                other_half.cast("string"),
            ]
            return let(
                F.sha2(F.concat_ws("|", *hash_inputs), 256),
                lambda digest: F.transform(
                    state, lambda digit, i: shift_digit(digit, i, digest)
                ),
            )

        return F.aggregate(rounds, digits, apply_round)

    return let(
        places,
        lambda p: let(p["radix"], lambda radices: apply_rounds(p["digit"], radices)),
    )
