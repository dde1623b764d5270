"""Complaint field names and types, and the schemas of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def project_schema(schema: StructType, *names: str) -> StructType:
    """Select the named fields from a schema in the given order, ignoring duplicate names."""
    return StructType([schema[name] for name in dict.fromkeys(names)])


_FIELD_TYPES = {
    "complaint_id": LongType(),
    "date_received": DateType(),
    "product": StringType(),
    "sub_product": StringType(),
    "issue": StringType(),
    "sub_issue": StringType(),
    "narrative": StringType(),
    "company_public_response": StringType(),
    "company": StringType(),
    "state": StringType(),
    "zip_code": StringType(),
    "tags": StringType(),
    "consumer_consent": StringType(),
    "submitted_via": StringType(),
    "date_sent_to_company": DateType(),
    "company_response": StringType(),
    "timely_response": StringType(),
    "consumer_disputed": StringType(),
}
_DERIVED_TYPES = {
    "year_month": StringType(),
    "response_days": IntegerType(),
    "is_timely": ByteType(),
    "has_narrative": ByteType(),
    "narrative_word_count": IntegerType(),
}

FIELDS = tuple(_FIELD_TYPES)
DERIVED_FIELDS = tuple(_DERIVED_TYPES)
TABLE_FIELDS = FIELDS + DERIVED_FIELDS
DATE_FIELDS = ("date_received", "date_sent_to_company")

# A row missing any of these cannot be keyed, dated or attributed, and is never stored.
REQUIRED_FIELDS = ("complaint_id", "date_received", "product", "company")

# String fields whose leading and trailing whitespace is trimmed on ingest.
TRIMMED_FIELDS = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "narrative",
    "company",
    "state",
    "tags",
    "submitted_via",
    "company_response",
    "timely_response",
)

# Maps stored column names to export column names, for the three fields where they differ.
EXPORT_NAMES = {
    "narrative": "consumer_complaint_narrative",
    "consumer_consent": "consumer_consent_provided",
    "company_response": "company_response_to_consumer",
}
EXPORT_FIELDS = tuple(EXPORT_NAMES.get(name, name) for name in FIELDS)

COMPLAINT_SCHEMA = build_schema(**_FIELD_TYPES)
TABLE_SCHEMA = build_schema(**_FIELD_TYPES, **_DERIVED_TYPES)
FEED_SCHEMA = build_schema(
    feed_row=LongType(),
    source_file=StringType(),
    **dict.fromkeys(EXPORT_FIELDS, StringType())
)
ARCHIVE_SCHEMA = build_schema(
    archive_id=LongType(),
    file_name=StringType(),
    fetched_at=TimestampType(),
    content=BinaryType(),
)
UPDATE_SCHEMA = build_schema(
    update_id=LongType(),
    delivery_date=DateType(),
    revised_at=TimestampType(),
    **_FIELD_TYPES
)
PREDICTION_SCHEMA = build_schema(
    prediction_id=LongType(),
    complaint_id=LongType(),
    model_version=StringType(),
    scored_at=TimestampType(),
    probability=DoubleType(),
)
EXPOSURE_SCHEMA = build_schema(
    filing_id=LongType(),
    company=StringType(),
    product=StringType(),
    as_of_date=DateType(),
    accounts=LongType(),
)
VIEW_SCHEMA = build_schema(
    view_id=LongType(),
    view_name=StringType(),
    products=ArrayType(StringType()),
    states=ArrayType(StringType()),
    date_from=DateType(),
    date_to=DateType(),
)

_HEADER_PUNCTUATION = str.maketrans(" -/", "___", "?")
_STORED_NAMES = {export: stored for stored, export in EXPORT_NAMES.items()}


def normalize_header(header: str) -> str:
    """Convert an export header to snake case: ``Timely response?`` becomes ``timely_response``."""
    return header.strip().lower().translate(_HEADER_PUNCTUATION)


def to_stored_name(header: str) -> str:
    """Map an export header to its stored column name. Unknown headers are only normalised."""
    name = normalize_header(header)
    return _STORED_NAMES.get(name, name)
