"""A keyed permutation of mixed-radix numbers, implemented with built-in Spark expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat_ws,
    lit,
    pmod,
    sequence,
    sha2,
    transform,
    when,
    xxhash64,
)

NUM_ROUNDS = 10


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating it once. Spark does not reuse subexpressions in lambdas or conditionals."""
    return transform(array(value), lambda bound: body(bound))[0]


def permute(symbols: Column, radices: Column, key: Column) -> Column:
    """Map an array of integers, each below its radix, bijectively to another such array.

    This is an alternating Feistel network whose halves are the even and odd positions. Each round shifts one half by
    offsets derived from the SHA-256 of the key and the other half, so it is invertible given the key.
    """

    def apply_round(state: Column, round_number: Column, bases: Column) -> Column:
        fixed_half = F.filter(state, lambda _, index: (index + round_number) % 2 == 1)
        digest = sha2(
            concat_ws(
                "|", key, round_number, bases.cast("string"), fixed_half.cast("string")
            ),
            256,
        )

        def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
            shifted = (symbol + pmod(xxhash64(seed, index), bases[index])) % bases[
                index
            ]
            return when((index + round_number) % 2 == 0, shifted.cast("int")).otherwise(
                symbol
            )

        return bind_once(
            digest,
            lambda seed: transform(
                state, lambda symbol, index: shift_symbol(seed, symbol, index)
            ),
        )

    round_numbers = sequence(lit(1), lit(NUM_ROUNDS))
    initial_state = symbols.cast("array<int>")
    return bind_once(
        radices,
        lambda bases: aggregate(
            round_numbers, initial_state, lambda state, n: apply_round(state, n, bases)
        ),
    )
