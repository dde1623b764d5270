"""String functions for whitespace, word splitting and missing-value markers."""

from functools import cache
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    substring,
    when,
    zeroifnull,
)

from plaintscope.functions.columns import ColumnOrName, as_column

# Unicode White_Space and the four ASCII separators U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
# The visible ASCII range is listed first purely as a fast path.
WORD = r"(?U)[!-~[^\s\x1c-\x1f]]+"

# Whole-field values that spreadsheets and data tools use to represent null.
MISSING_MARKERS = (
    "",
    "None",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_MAX_MARKER_LENGTH = max(map(len, MISSING_MARKERS))


@cache
def _marker_literals() -> list[Column]:
    return [lit(marker) for marker in MISSING_MARKERS]


def null_if_missing(text: ColumnOrName) -> Column:
    """Replace empty strings and missing-value markers with null (exact match, no trimming)."""
    text = as_column(text)
    return when(
        (octet_length(text) > _MAX_MARKER_LENGTH) | ~text.isin(_marker_literals()), text
    )


def strip(text: ColumnOrName) -> Column:
    """Strip all leading and trailing whitespace. Spark's ``trim`` only removes spaces.

    ``btrim`` decodes its entire input, so it is skipped when both ends are visible ASCII.
    """
    text = as_column(text)
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITE_SPACE)))


def words(text: ColumnOrName) -> Column:
    """Split text on whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD), 0)


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD)))


def equals_ignore_case(text: ColumnOrName, word: str) -> Column:
    """Compare text to a short ASCII ``word`` case-insensitively, returning false for null.

    Enumerating the case variants avoids allocating a lowercase copy of every value.
    """
    case_variants = map("".join, product(*zip(word.lower(), word.upper())))
    return coalesce(as_column(text).isin(*case_variants), lit(False))
