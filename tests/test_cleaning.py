"""Tests for cleaning raw rows and auditing the dropped rows."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from plaintscope.operators import cleaning, quality
from plaintscope.runtime.session import create_local_df
from plaintscope.schema import (
    TABLE_FIELDS,
    TABLE_SCHEMA,
    normalize_header,
    to_stored_name,
)
from tests.builders import feed, make_input_df
from tests.comparing import assert_same_rows


def eligible_complaints(feed_df, start_date=cleaning.START_DATE):
    return cleaning.clean_feed(feed_df, start_date)


def test_headers_are_normalized_and_renamed(spark):
    assert normalize_header(" Intake desk / Shift? ") == "intake_desk___shift"
    assert to_stored_name("Consumer consent provided?") == "consumer_consent"
    raw_df = create_local_df(spark, [], "`Sub-product` STRING, `ZIP code` STRING")
    assert cleaning.normalize_headers(raw_df).columns == ["sub_product", "zip_code"]


def test_cleaning_adds_missing_columns_and_preserves_extra_columns(spark):
    raw_df = create_local_df(
        spark,
        [
            (
                11,
                "2025-03-30",
                "Card",
                "Acme",
                "2025-04-02",
                " YES ",
                "Charged twice",
                "A",
                "x",
            ),
            (12, "someday", "Loan", "Acme", "2025-04-02", "No", None, "B", "x"),
            (13, "04/01/2025", "Loan", "Zenith", "2025-03-31", None, None, "C", "x"),
        ],
        """`Complaint ID` BIGINT, `Date received` STRING, Product STRING, Company STRING,
        `Date sent to company` STRING, `Timely response?` STRING,
        `Consumer complaint narrative` STRING, `Desk no.` STRING, ` PRODUCT` STRING""",
    )
    cleaned_df = cleaning.clean_complaints(raw_df)

    assert cleaned_df.columns == [*TABLE_FIELDS, "desk_no."]
    assert [f.dataType for f in cleaned_df.schema][:-1] == [
        f.dataType for f in TABLE_SCHEMA
    ]
    assert_same_rows(
        cleaned_df.select("complaint_id", "product", *TABLE_FIELDS[-5:], "`desk_no.`"),
        [
            (11, "Card", "2025-03", 3, 1, 1, 2, "A"),
            (13, "Loan", "2025-04", -1, 0, 0, 0, "C"),
        ],
    )


def test_missing_value_markers_are_nulled_before_trimming(spark):
    narrative_col = "consumer_complaint_narrative"
    rows = feed(
        {"product": " \t", "issue": " N/A ", narrative_col: "  ", "zip_code": " 012"},
        {"product": "\xa0Card\n", "issue": "N/A", narrative_col: ""},
        {"company": "None"},
    )
    cleaned_df = eligible_complaints(make_input_df(spark, "complaint_feed", rows))
    assert_same_rows(
        cleaned_df.select(
            "complaint_id", "product", "issue", "has_narrative", "zip_code"
        ),
        [(1, "", "N/A", 1, " 012"), (2, "Card", None, 0, None)],
    )


FEED_WITH_DUPLICATES = feed(
    {"complaint_id": "1", "issue": "first"},
    {"complaint_id": "1.0", "issue": "second", "source_file": "b.csv"},
    {"complaint_id": "2", "issue": "broken", "date_received": "2025-02-30"},
    {"complaint_id": "2", "issue": "mended", "date_received": "2024-01-01"},
    {"complaint_id": "3", "date_received": "2023-12-31"},
    {"complaint_id": "3", "date_received": "2024-01-02"},
    {"complaint_id": "4.5", "product": None},
    {"complaint_id": "1", "issue": "first"},
)


def test_deduplication_keeps_first_valid_row_before_start_date_filter(spark):
    eligible_df = eligible_complaints(
        make_input_df(spark, "complaint_feed", FEED_WITH_DUPLICATES[::-1])
    )
    assert_same_rows(
        eligible_df.select("complaint_id", "issue"), [(1, "first"), (2, "mended")]
    )


def test_quarantine_reason_is_first_failed_rule(spark):
    quarantined_df = quality.quarantine_rows(
        make_input_df(spark, "complaint_feed", FEED_WITH_DUPLICATES)
    )
    assert_same_rows(
        quarantined_df.select("feed_row", "complaint_id", "reason", "first_feed_row"),
        [
            (2, "1.0", "duplicate", 1),
            (3, "2", "bad_date", None),
            (5, "3", "before_start", None),
            (6, "3", "duplicate", 5),
            (7, "4.5", "bad_id", None),
            (8, "1", "duplicate", 1),
        ],
    )


def test_variant_count_distinguishes_nulls_empty_strings_and_columns(spark):
    variants = [
        {},
        {},
        {"issue": ""},
        {"issue": "x"},
        {"sub_issue": "x"},
        {"issue": "X"},
    ]
    rows = feed(*({"complaint_id": "9", **variant} for variant in variants), {})
    assert_same_rows(
        quality.summarize_duplicate_keys(make_input_df(spark, "complaint_feed", rows)),
        [(9, 6, 1, 5, 1, 6)],
    )


def test_deduplication_is_deterministic_without_source_order(spark):
    rows = feed(*({"complaint_id": "1", "issue": issue} for issue in "cab"))
    for ordered_rows in (rows, rows[::-1]):
        raw_df = make_input_df(spark, "complaint_feed", ordered_rows).drop("feed_row")
        assert [row.issue for row in cleaning.clean_complaints(raw_df).collect()] == [
            "a"
        ]


def test_missing_timely_response_raises_when_required(spark):
    raw_df = make_input_df(
        spark, "complaint_feed", feed({"timely_response": "Yes"}, {})
    )
    with pytest.raises(
        SparkRuntimeException, match="Complaint 2 has no timely_response"
    ):
        cleaning.clean_complaints(raw_df, require_timeliness=True).collect()


def test_start_date_filter_supports_mid_month_dates(spark):
    rows = feed({"date_received": "2025-01-14"}, {"date_received": "2025-01-15"})
    eligible_df = eligible_complaints(
        make_input_df(spark, "complaint_feed", rows), "2025-01-15"
    )
    assert [row.date_received for row in eligible_df.collect()] == [date(2025, 1, 15)]
