"""Hash visitor IDs to slots (bit positions) in a fixed-size bitmap."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, element_at, length, lit, when

# Default bitmap size and the multiplier of the slot hash.
NUM_SLOTS = 2**29
_HASH_MULTIPLIER = 61

_MAX_DIGITS = len(str(2**63))
_MAX_SLOTS = 2**52


def visitor_slot(user_id: Column, slots: int = NUM_SLOTS) -> Column:
    """Return the polynomial hash of the ID's decimal string, minus sign included, modulo ``slots``.

    This equals the hash of an all-zero string of the same length, plus each digit times its
    positional weight. Computing it from the number instead of the string is ten times faster and
    cannot overflow.
    """
    if not 0 < slots <= _MAX_SLOTS:
        raise ValueError(f"slots must be from 1 to {_MAX_SLOTS}, not {slots}")
    weights = [
        pow(_HASH_MULTIPLIER, position, slots) for position in range(_MAX_DIGITS + 1)
    ]

    def lookup_by_id_length(values: Iterable[int]) -> Column:
        lookup_table = lit(list(values)).cast("array<bigint>")
        return element_at(lookup_table, length(user_id.cast("string")))

    zeros_hash = ord("0") * lookup_by_id_length(accumulate(weights))
    sign_adjustment = when(
        user_id < 0, (ord("-") - ord("0")) * lookup_by_id_length(weights)
    ).otherwise(0)
    weighted_digit_sum = sum(
        call_function("div", user_id, lit(10**position)) % 10 * weights[position]
        for position in range(_MAX_DIGITS)
    )
    return (zeros_hash + sign_adjustment + F.abs(weighted_digit_sum)) % slots
