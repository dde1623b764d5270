"""Date expressions that are independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    unix_micros,
)

from plaintscope.functions.columns import ColumnOrName

DateLike = date | str | Column | None

_MICROSECONDS_PER_DAY = 86_400_000_000


def as_date_column(value: DateLike) -> Column:
    """Convert a date, ISO string or None to a date literal. Columns are returned unchanged."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = date.fromisoformat(value)
    return lit(value and value.isoformat()).cast("date")


def year_month(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(day, "yyyy-MM")


def to_utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(
        unix_micros(instant).cast("decimal(19, 0)") / _MICROSECONDS_PER_DAY
    )
    return date_from_unix_date(epoch_days.cast("int"))
