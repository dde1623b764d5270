"""Hash functions for deterministic row ordering. Both are collision-free on 64-bit ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from plaintscope.functions.columns import ColumnOrName, as_column

# The SplitMix64 finalizer (Steele, Lea and Flood, 2014): three shifts and two multipliers.
_SHIFTS = (30, 27, 31)
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_SIGN_BIT = -(2**63)


def _to_int32(value: int) -> int:
    return (value + 2**31) % 2**32 - 2**31


def _low_32_bits(value: Column) -> Column:
    return value.bitwiseAND(2**32 - 1)


def _wrapping_multiply(value: Column, constant: int) -> Column:
    """Multiply modulo 2^64, using 32-bit halves to avoid overflow errors in ANSI mode."""
    constant_low = _to_int32(constant)
    constant_high = _to_int32((constant - constant_low) >> 32)
    low = _low_32_bits(value)
    high = shiftright(value, 32)
    low_product = low * constant_low
    cross_terms = _low_32_bits(high * constant_low) + _low_32_bits(low * constant_high)
    return shiftleft(cross_terms + shiftright(low_product, 32), 32).bitwiseOR(
        _low_32_bits(low_product)
    )


def splitmix_steps(col_name: str) -> list[Column]:
    """Return expressions that compute the SplitMix64 hash when assigned to ``col_name`` in order.

    The last step flips the sign bit so that Spark's signed ordering matches the unsigned hash order.
    Each step references its input several times, so nesting them would bloat the expression tree.
    """
    value = col(col_name)
    xorshift1, xorshift2, xorshift3 = (
        value.bitwiseXOR(shiftrightunsigned(value, bits)) for bits in _SHIFTS
    )
    return [
        xorshift1,
        _wrapping_multiply(value, _MULTIPLIERS[0]),
        xorshift2,
        _wrapping_multiply(value, _MULTIPLIERS[1]),
        xorshift3.bitwiseXOR(_SIGN_BIT),
    ]


def to_unsigned(ordered_hash: ColumnOrName) -> Column:
    """Convert a :func:`splitmix_steps` result to its unsigned value in [0, 2^64 - 1]."""
    return (as_column(ordered_hash).cast("decimal(19, 0)") - _SIGN_BIT).cast(
        "decimal(20, 0)"
    )


def unsigned_mod(ordered_hash: ColumnOrName, modulus: int) -> Column:
    """Compute :func:`to_unsigned` modulo a small integer without decimal arithmetic."""
    return ((pmod(ordered_hash, lit(modulus)) + 2**63 % modulus) % modulus).cast("int")


def seeded_hash(key: ColumnOrName, seed: int, salt: str) -> Column:
    """Hash ids for reproducible random ordering. Each ``salt`` gives an independent ordering."""
    return xxhash64(lit(f"{salt}:{seed}"), key)
