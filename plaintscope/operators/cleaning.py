"""Parse, validate and deduplicate raw complaint exports."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    expr,
    format_string,
    isnotnull,
    raise_error,
)

from plaintscope.functions.columns import quote_identifier
from plaintscope.functions.dates import DateLike, as_date_column, year_month
from plaintscope.functions.parsing import parse_date, parse_id
from plaintscope.functions.text import (
    null_if_missing,
    equals_ignore_case,
    strip,
    word_count,
)
from plaintscope.operators.barrier import with_pushdown_barrier
from plaintscope.operators.keyed import first_per_key
from plaintscope.schema import (
    DATE_FIELDS,
    DERIVED_FIELDS,
    FIELDS,
    REQUIRED_FIELDS,
    TABLE_FIELDS,
    TRIMMED_FIELDS,
    normalize_header,
    to_stored_name,
)

START_DATE = date(2024, 1, 1)

_TEXT_FIELDS = tuple(
    name for name in FIELDS if name not in ("complaint_id", *DATE_FIELDS)
)

# Maps each derived column to its source field and transformation.
_DERIVATIONS: dict[str, tuple[str, Callable[[str], Column]]] = {
    "year_month": ("date_received", year_month),
    "response_days": (
        "date_sent_to_company",
        lambda column: datediff(column, "date_received"),
    ),
    "is_timely": (
        "timely_response",
        lambda column: equals_ignore_case(column, "yes").cast("tinyint"),
    ),
    "has_narrative": ("narrative", lambda column: isnotnull(column).cast("tinyint")),
    "narrative_word_count": ("narrative", word_count),
}


def normalize_headers(raw_df: DataFrame) -> DataFrame:
    """Convert all column names to snake case."""
    return raw_df.toDF(*map(normalize_header, raw_df.columns))


def conform_schema(raw_df: DataFrame) -> DataFrame:
    """Select the 18 fields as strings under their stored names, then pass through extra columns.

    Missing fields are null. If multiple headers map to the same name, the first is used.
    """
    positional_names = [f"_{position}" for position in range(len(raw_df.columns))]
    source_by_name: dict[str, str] = {}
    for header, source in zip(raw_df.columns, positional_names):
        source_by_name.setdefault(to_stored_name(header), source)
    field_exprs = [
        f"cast({source_by_name.pop(name, 'NULL')} AS STRING) AS {name}"
        for name in FIELDS
    ]
    extra_exprs = [
        f"{source} AS {quote_identifier(name)}"
        for name, source in source_by_name.items()
    ]
    return raw_df.toDF(*positional_names).selectExpr(*field_exprs, *extra_exprs)


def nullify_placeholders(
    df: DataFrame, columns: Sequence[str] = _TEXT_FIELDS
) -> DataFrame:
    """Replace empty strings and placeholders such as ``N/A`` with null."""
    return df.withColumns(
        {name: null_if_missing(quote_identifier(name)) for name in columns}
    )


def coerce_id(df: DataFrame, column: str = "complaint_id") -> DataFrame:
    """Parse a string column as a 64-bit ID. Invalid values become null."""
    return df.withColumn(column, parse_id(column))


def coerce_dates(
    df: DataFrame,
    columns: Sequence[str] = DATE_FIELDS,
    other_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse string columns as dates. Invalid values become null."""
    return df.withColumns({name: parse_date(name, other_formats) for name in columns})


def parse_fields(raw_df: DataFrame, date_formats: Sequence[str] = ()) -> DataFrame:
    """Rename and cast the 18 raw fields without dropping rows or failing on invalid values."""
    normalized_df = nullify_placeholders(conform_schema(raw_df))
    typed_df = coerce_dates(coerce_id(normalized_df), other_formats=date_formats)
    return with_pushdown_barrier(typed_df, REQUIRED_FIELDS)


def is_complete(required_fields: Sequence[str] = REQUIRED_FIELDS) -> Column:
    """Return a predicate that is true when all required fields are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in required_fields))


def drop_incomplete(
    df: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Drop rows with a null in any required field."""
    return df.filter(is_complete(required_fields))


def deduplicate_complaints(
    df: DataFrame, source_order: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per complaint. The default order uses field values to be deterministic."""
    return first_per_key(df, ["complaint_id"], source_order or FIELDS[1:])


def trim_text(df: DataFrame, columns: Sequence[str] = TRIMMED_FIELDS) -> DataFrame:
    """Trim leading and trailing whitespace. Blank values become empty strings, not null."""
    return df.withColumns({name: strip(name) for name in columns})


def with_derived_columns(complaints: DataFrame, *names: str) -> DataFrame:
    """Add the named derived columns if missing, defaulting to all whose source field is present.

    - ``year_month``: the month of receipt.
    - ``response_days``: days from receipt to forwarding; may be negative or null.
    - ``is_timely``: 1 if ``timely_response`` is yes (case-insensitive); null counts as untimely.
    - ``has_narrative``: 1 if the narrative is non-null, even if empty.
    - ``narrative_word_count``: the number of words in the narrative.
    """
    existing_cols = complaints.columns
    derived_cols = {
        name: derive(field)
        for name, (field, derive) in _DERIVATIONS.items()
        if name not in existing_cols
        and (name in names if names else field in existing_cols)
    }
    return complaints.withColumns(derived_cols) if derived_cols else complaints


def reorder_columns(complaints: DataFrame) -> DataFrame:
    """Order columns to match the table schema, with extra columns last."""
    table_cols = [name for name in TABLE_FIELDS if name in complaints.columns]
    extra_cols = [
        quote_identifier(name)
        for name in complaints.columns
        if name not in TABLE_FIELDS
    ]
    return complaints.selectExpr(*table_cols, *extra_cols)


def clean_complaints(
    raw_df: DataFrame,
    source_order: Sequence[str] = (),
    *,
    start: DateLike = None,
    date_formats: Sequence[str] = (),
    require_timeliness: bool = False,
) -> DataFrame:
    """Parse, validate, deduplicate, filter by ``start``, trim and derive columns with one shuffle.

    Step order matters: an invalid first record does not displace a valid later duplicate, an ID is
    dropped if its first valid record predates ``start``, and a blank product is kept as an empty
    string. With ``require_timeliness``, a retained row with a null ``timely_response`` fails the
    job instead of counting as untimely.
    """
    valid_df = drop_incomplete(parse_fields(raw_df, date_formats)).drop(*DERIVED_FIELDS)
    # Derive the flag first so queries that don't need the text can prune it before the shuffle.
    deduped_df = deduplicate_complaints(
        with_derived_columns(valid_df, "has_narrative"), source_order
    )
    if start is not None:
        deduped_df = received_since(deduped_df, start)
    if require_timeliness:
        error_message = format_string(
            "Complaint %d has no timely_response", "complaint_id"
        )
        validated_response = coalesce("timely_response", raise_error(error_message))
        deduped_df = deduped_df.withColumn("timely_response", validated_response)
    return reorder_columns(with_derived_columns(trim_text(deduped_df)))


def clean_feed(feed: DataFrame, start: DateLike = None) -> DataFrame:
    """Apply :func:`clean_complaints` to a feed in source order and select the 23 table columns."""
    return clean_complaints(feed, ["feed_row"], start=start).selectExpr(*TABLE_FIELDS)


def received_since(complaints: DataFrame, start: DateLike = START_DATE) -> DataFrame:
    """Filter to complaints received on or after ``start``, pruning earlier month partitions."""
    start_date = as_date_column(start)
    if "year_month" in complaints.columns:
        complaints = complaints.filter(col("year_month") >= year_month(start_date))
    return complaints.filter(col("date_received") >= start_date)


def filter_received_until(complaints: DataFrame, end: DateLike) -> DataFrame:
    """Filter to complaints received on or before ``end``, pruning later month partitions."""
    end_date = as_date_column(end)
    if "year_month" in complaints.columns:
        complaints = complaints.filter(col("year_month") <= year_month(end_date))
    return complaints.filter(col("date_received") <= end_date)
