"""Exact rounding of integer ratios.

Floating-point division can round ties incorrectly: 201 / 20,000 is exactly 1.005%, which a double
cannot represent. These functions convert to double only after rounding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, nullifzero, signum

from plaintscope.functions.columns import ColumnOrName, as_column


def to_wide_decimal(col: ColumnOrName) -> Column:
    """Cast an integer to ``decimal(38, 0)`` so that products of counts cannot overflow."""
    return as_column(col).cast("decimal(38, 0)")


def rounded_ratio(
    numerator: ColumnOrName,
    denominator: ColumnOrName,
    places: int,
    *,
    half_even: bool = False
) -> Column:
    """Round ``numerator / denominator`` to ``places`` decimals; null if the denominator is 0.

    Ties round away from zero, or to the even digit if ``half_even`` is set. The denominator is
    assumed to be a non-negative count.
    """
    scale = 10**places
    divisor = nullifzero(to_wide_decimal(denominator))
    # Rounding a / b half up is equivalent to the integer division of (2a + b) by 2b.
    dividend = 2 * scale * F.abs(to_wide_decimal(numerator)) + divisor
    quotient = call_function("div", dividend, 2 * divisor)
    if half_even:
        is_tie_rounded_to_odd = dividend % (4 * divisor) == 2 * divisor
        quotient -= is_tie_rounded_to_odd.cast("int")
    return signum(numerator).cast("int") * quotient / scale


def percent(
    part: ColumnOrName, total: ColumnOrName, places: int = 2, *, half_even: bool = False
) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded with :func:`rounded_ratio`."""
    return rounded_ratio(
        100 * to_wide_decimal(part), total, places, half_even=half_even
    )
