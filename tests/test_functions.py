"""Tests for column functions against Python's exact arithmetic and string handling."""

from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plaintscope.functions import dates, parsing, rounding, text
from plaintscope.runtime.session import create_local_df

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, values, sql_type, column_fn):
    df = create_local_df(spark, zip(values), f"x {sql_type}")
    return [row[0] for row in df.select(column_fn("x")).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_id_accepts_only_64_bit_integers(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["202", "202.0", "202.", " 202 ", "+000202", "2.02E+2", "2020e-1", ".202e3"]
    valid += ["0" * 60 + "202", "202." + "0" * 60, "0." + "0" * 50 + "202e53"]
    invalid = [
        None,
        "",
        ".",
        "-",
        "e5",
        "202.5",
        "ref-202",
        "2 02",
        "202\n",
        "0x10",
        "1_0",
        "202d",
    ]
    invalid += [
        "Infinity",
        "202." + "0" * 50 + "1",
        str(2**63),
        "1e2147483647",
        "1e-999999999",
    ]
    expected = {
        **dict.fromkeys(valid, 202),
        **dict.fromkeys(invalid),
        **dict.fromkeys(["0", "-0.0", "0e999999999999"], 0),
        **{str(number): number for number in (-5, -(2**63), 2**63 - 1)},
    }
    assert (
        dict(zip(expected, evaluate(spark, expected, "STRING", parsing.parse_id)))
        == expected
    )


@few_examples
@given(
    st.lists(
        st.from_regex(r"\A[+-]?[019]{1,20}(\.[05]{0,4})?(e[+-]?[0-9])?\Z"), min_size=40
    )
)
def test_parse_id_matches_decimal_arithmetic(spark, texts):
    numbers = [Fraction(Decimal(number)) for number in texts]
    expected = [
        int(n) if n.denominator == 1 and -(2**63) <= n < 2**63 else None
        for n in numbers
    ]
    assert evaluate(spark, texts, "STRING", parsing.parse_id) == expected


def test_parse_date_accepts_only_valid_dates_in_supported_formats(spark):
    valid = [
        "2024-02-29",
        " 2024-02-29 ",
        "02/29/2024",
        " 02/29/2024",
        "2024-02-29 23:59:59",
    ]
    valid += ["2024-02-29T09:30", "2024-02-29T23:30:00.5-11:00", "2024-02-29T00:00:00Z"]
    invalid = [
        None,
        "",
        "2025-02-29",
        "31/12/2025",
        "2024-2-9",
        "2024",
        "2024-02",
        "0000-01-01",
    ]
    invalid += [
        "2024-02-29 noon",
        "02/29/2024 10:00",
        "20240229",
        "today",
        "2024-02-29\n",
    ]
    expected = {**dict.fromkeys(valid, date(2024, 2, 29)), **dict.fromkeys(invalid)}
    assert (
        dict(zip(expected, evaluate(spark, expected, "STRING", parsing.parse_date)))
        == expected
    )


def test_parse_date_supports_additional_formats(spark):
    texts = ["05.01.2025", "2025-01-06", "never"]
    parsed = evaluate(
        spark, texts, "STRING", lambda x: parsing.parse_date(x, ["dd.MM.yyyy"])
    )
    assert parsed == [date(2025, 1, 5), date(2025, 1, 6), None]


@few_examples
@given(
    st.lists(
        st.text(text.WHITE_SPACE + "ab \x00\u200b\u180e\U0001f4b3" * 4), min_size=60
    )
)
def test_whitespace_handling_matches_python(spark, texts):
    assert evaluate(spark, texts, "STRING", text.strip) == [
        value.strip() for value in texts
    ]
    assert evaluate(spark, texts, "STRING", text.words) == [
        value.split() for value in texts
    ]
    counts = evaluate(spark, texts, "STRING", text.word_count)
    assert counts == [len(value.split()) for value in texts]


def test_word_count_does_not_truncate_long_text(spark):
    texts = ["word " * 200_000, "word\n" * 50_000, " " * 500_000, "x" * 500_000, None]
    assert evaluate(spark, texts, "STRING", text.word_count) == [
        200_000,
        50_000,
        0,
        1,
        0,
    ]


def test_missing_value_markers_require_exact_match(spark):
    non_markers = [" N/A", "NONE", "na", " ", "0"]
    actual = evaluate(
        spark, [*text.MISSING_MARKERS, *non_markers], "STRING", text.null_if_missing
    )
    assert actual == [None] * len(text.MISSING_MARKERS) + non_markers


def test_equals_ignore_case_matches_any_case_without_trimming(spark):
    values = ["yes", "YES", "yEs", " yes", "yess", None]
    matches = evaluate(
        spark, values, "STRING", lambda x: text.equals_ignore_case(x, "yes")
    )
    assert matches == [True, True, True, False, False, False]


@pytest.mark.parametrize("places", [1, 2, 4])
def test_rounded_ratio_matches_exact_arithmetic(spark, places):
    pairs = [(a, b) for a in range(-210, 211) for b in (1, 3, 8, 20, 160, 200, 20_000)]
    pairs += [(2**62 + 1, 2**63 - 1), (10**17 + 5 * 10**14, 10**17)]
    ratios_df = create_local_df(
        spark, [*pairs, (1, 0), (None, 1)], "a BIGINT, b BIGINT"
    ).select(
        rounding.rounded_ratio("a", "b", places),
        rounding.rounded_ratio("a", "b", places, half_even=True),
    )

    def round_half_up(value):
        units = floor(abs(value) * 10**places + Fraction(1, 2))
        return (units if value >= 0 else -units) / 10**places

    exact_ratios = [Fraction(*pair) for pair in pairs]
    expected = [
        (round_half_up(value), float(round(value, places))) for value in exact_ratios
    ]
    assert [tuple(row) for row in ratios_df.collect()] == [
        *expected,
        (None, None),
        (None, None),
    ]


def test_to_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(year, 12, 31, 23, 59, 59, 999_999, UTC) for year in (1969, 2025)
    ]
    assert evaluate(spark, timestamps, "TIMESTAMP", dates.to_utc_date) == [
        ts.date() for ts in timestamps
    ]
