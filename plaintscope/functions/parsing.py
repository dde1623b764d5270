"""Lenient parsing of raw ids and dates. Invalid values become null instead of raising errors."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rtrim,
    trim,
    try_to_date,
    when,
    zeroifnull,
)

from plaintscope.functions.columns import ColumnOrName, as_column

_PLAIN_ID = r"\A[0-9]{1,18}\z"
# Capture groups: integer part, fractional part and exponent.
_NUMBER = r"\A *[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]+))? *\z"
_LONG_DIGITS = 19

_YEAR = r"(?!0000)\d\d\d\d"
_TIME = r"\d\d?:\d\d(?::\d\d(?:[.,]\d+)?)?(?: ?[AaPp][Mm])?"
_TIMEZONE = r"(?: ?(?:Z|UTC|[+-]\d\d(?::?\d\d)?))?"
_ISO_DATE = rf"\A *{_YEAR}-\d\d-\d\d(?:[ T]{_TIME}{_TIMEZONE})? *\z"
_US_DATE = rf"\A *(\d\d)/(\d\d)/({_YEAR}) *\z"


def parse_id(text: ColumnOrName) -> Column:
    """Parse a numeric string as a 64-bit integer. ``202``, ``202.0`` and ``2.02E+2`` all give 202.

    Non-integers are detected from the digits, because a cast would round away a long fraction.
    """
    text = as_column(text)
    int_part, frac_part, exp_part = (
        regexp_extract(text, _NUMBER, group) for group in (1, 2, 3)
    )
    last_nonzero_pos = length(rtrim(concat(int_part, frac_part), lit("0")))
    exponent = zeroifnull(exp_part.try_cast("double"))
    parsed_id = text.try_cast("decimal(38, 0)").try_cast("bigint")
    return (
        when(text.rlike(_PLAIN_ID), text.try_cast("bigint"))
        .when(~text.rlike(_NUMBER), None)
        .when(last_nonzero_pos == 0, 0)
        .when(exponent > length(text) + _LONG_DIGITS, None)
        .when(last_nonzero_pos <= length(int_part) + exponent, parsed_id)
    )


def parse_date(text: ColumnOrName, other_formats: Sequence[str] = ()) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` (with an optional time) or ``MM/dd/yyyy`` format.

    ``other_formats`` are fallback Spark datetime patterns, tried in order.
    """
    text = as_column(text)
    us_as_iso = regexp_replace(text, _US_DATE, "$3-$1-$2")
    iso_text = when(text.rlike(_ISO_DATE), text).when(text.rlike(_US_DATE), us_as_iso)
    fallbacks = (try_to_date(trim(text), pattern) for pattern in other_formats)
    return coalesce(iso_text.try_cast("date"), *fallbacks)
