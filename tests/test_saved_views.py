"""Tests for saved views that filter only by date range."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from plaintscope.operators.dashboard import select_views, build_view_index
from plaintscope.runtime.session import create_local_df

VIEWS_SCHEMA = "view_id long, products array<string>, states array<string>, date_from date, date_to date"
COMPLAINTS_SCHEMA = (
    "complaint_id long, product string, state string, date_received date"
)

MONTH_RANGES = [
    (date(year, month, 1), date(year, month, 28))
    for year in range(1965, 1975)
    for month in range(1, 13)
]


def make_views_df(spark, date_ranges):
    return create_local_df(
        spark,
        [(n, [], None, *bounds) for n, bounds in enumerate(date_ranges)],
        VIEWS_SCHEMA,
    )


def test_date_ranges_of_any_length_select_matching_complaints(spark):
    epoch = date(1970, 1, 1)
    date_ranges = [
        (date.min, date.max),
        (date.max, date.min),
        (epoch, epoch),
        *MONTH_RANGES,
    ]
    date_ranges += [(None, epoch), (epoch, None), (None, None)]
    days = [None, *(epoch + timedelta(offset) for offset in range(-14_000, 14_000, 28))]
    complaints_df = create_local_df(
        spark, [(n, "P", None, day) for n, day in enumerate(days)], COMPLAINTS_SCHEMA
    )
    selected_df = select_views(complaints_df, make_views_df(spark, date_ranges)).select(
        "view_id", "complaint_id"
    )
    assert sorted(selected_df.collect()) == [
        (view_id, complaint_id)
        for view_id, (date_from, date_to) in enumerate(date_ranges)
        for complaint_id, day in enumerate(days)
        if not (date_from and date_to) or (day and date_from <= day <= date_to)
    ]


def test_view_index_limits_views_per_date_bucket(spark):
    entry_counts_df = (
        build_view_index(make_views_df(spark, MONTH_RANGES)).groupBy("_entry").count()
    )
    assert entry_counts_df.agg(F.max("count")).first()[0] <= 3
