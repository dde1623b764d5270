"""Tests for reports, risk scores and dashboard panels against hand-calculated values."""

from datetime import date, timedelta

import pytest

from plaintscope.operators import (
    dashboard,
    exposure,
    preview,
    reports,
    risk,
    routing,
    volume,
)
from plaintscope.runtime.session import create_local_df
from plaintscope.sources.catalog import load
from tests.builders import make_input_df, make_complaint_rows, read_input
from tests.comparing import as_tuples, assert_same_rows, run_reference_query

LATEST_DATE = date(2025, 6, 30)


def table(spark, *groups):
    return make_input_df(spark, "complaints", make_complaint_rows(groups))


def days_ago(days):
    return {"date_received": LATEST_DATE - timedelta(days=days)}


def make_issue_history(issue, recent_count, prior_count, untimely_count, offset_days=0):
    return [
        (recent_count - untimely_count, {"issue": issue, **days_ago(offset_days)}),
        (
            untimely_count,
            {"issue": issue, "timely_response": None, **days_ago(offset_days + 89)},
        ),
        (
            prior_count,
            {"issue": issue, "timely_response": "No", **days_ago(offset_days + 90)},
        ),
    ]


@pytest.mark.parametrize("shift", [0, 400])
def test_risk_score_combines_volume_growth_and_untimely_rate(spark, shift):
    cases = {
        "volume only": (100, 100, 0),
        None: (50, 25, 1),
        "new": (25, 0, 0),
        "shrinking but late": (40, 80, 4),
        "too small": (24, 0, 24),
    }
    histories = (
        make_issue_history(issue, *case, shift) for issue, case in cases.items()
    )
    groups = [group for history in histories for group in history]
    assert as_tuples(risk.emerging_risks(table(spark, *groups)).drop("product")) == [
        ("volume only", 100, 100, 0.0, 0.0, 50.0),
        (None, 50, 25, 100.0, 2.0, 48.0),
        ("new", 25, 0, 250.0, 0.0, 42.5),
        ("shrinking but late", 40, 80, -50.0, 10.0, 40.0),
    ]


def test_risk_scores_are_exact_for_very_large_counts(spark):
    scale = 10**8
    counts = [
        (2000 * scale, 2000 * scale, 0),
        (402 * scale, 2000 * scale, 0),
        (402 * scale - 1, 0, 0),
    ]
    counts_df = create_local_df(
        spark, counts, "recent_90d BIGINT, prior_90d BIGINT, untimely BIGINT"
    )
    assert [row.risk_score for row in risk.score_groups(counts_df).collect()] == [
        50.0,
        10.1,
        40.0,
    ]


def test_emerging_risks_breaks_ties_by_name_with_nulls_first(spark):
    groups = [(25, {"issue": issue}) for issue in ("b", "a", None, "B")]
    risks_df = risk.emerging_risks(table(spark, *groups), limit=3)
    assert [row.issue for row in risks_df.collect()] == [None, "B", "a"]


def test_period_boundaries_are_inclusive(spark):
    counts_by_age = {0: 1, 89: 2, 90: 4, 179: 8, 180: 16}
    counts_df = risk.compute_period_counts(
        table(spark, *((n, days_ago(age)) for age, n in counts_by_age.items()))
    )
    bounds = (date(2025, 4, 2), date(2025, 1, 2), date(2025, 4, 1))
    assert as_tuples(counts_df) == [("Card", None, *bounds, 3, 12, 0.0)]


def test_previous_position_is_null_when_risk_reenters_ranking(spark):
    counts = {(1, 31): 30, (2, 1): 1, (7, 28): 25, (6, 9): 1}
    counts_by_date = {
        date(2024, *month_day): count for month_day, count in counts.items()
    }
    history_df = risk.build_risk_score_history(
        table(
            spark,
            *((count, {"date_received": day}) for day, count in counts_by_date.items()),
        )
    )
    assert_same_rows(
        history_df.select("as_of_date", "recent_90d", "prior_90d", "previous_position"),
        [
            (date(2024, 1, 31), 30, 0, None),
            (date(2024, 2, 1), 31, 0, 1),
            (date(2024, 7, 28), 26, 31, None),
        ],
    )


def test_tied_issues_share_a_rank(spark):
    counts = [9, 9, 8, 7, 6, 5, 5, 4]
    complaints_df = table(
        spark, *((count, {"issue": str(n)}) for n, count in enumerate(counts))
    )
    top_issues = reports.top_issues_per_product(complaints_df).collect()
    assert [row.complaints for row in top_issues] == counts[:7]


def test_reports_round_half_up_and_dashboard_rounds_half_even(spark):
    sent_early = {
        "date_sent_to_company": LATEST_DATE - timedelta(days=1),
        "timely_response": "No",
    }
    sent_same_day = {"date_sent_to_company": LATEST_DATE, "timely_response": "No"}
    complaints_df = table(
        spark,
        (1, {}),
        (1, sent_early),
        (7, sent_same_day),
        (151, {"timely_response": ""}),
    )
    scorecard_df = reports.company_response_scorecard(complaints_df)
    assert as_tuples(scorecard_df) == [("Acme", 160, 0.63, -0.13, 0.0)]
    assert as_tuples(dashboard.top_companies(complaints_df)) == [("Acme", 160, 0.62, 1)]


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (reports.monthly_product_trends, lambda row: (row.year_month, -row.complaints)),
        (
            reports.compute_monthly_product_timeliness,
            lambda row: (row.year_month, -row.complaints),
        ),
        (reports.company_response_scorecard, lambda row: -row.complaints),
        (reports.build_company_routing_scorecard, lambda row: -row.complaints),
        (reports.state_product_mix, lambda row: -row.complaints),
        (reports.top_issues_per_product, lambda row: (row["product"], -row.complaints)),
        (risk.compute_issue_growth, lambda row: -row.growth_pct),
        (dashboard.monthly_volume, lambda row: row.year_month),
    ],
)
def test_report_rows_are_sorted(spark, small_data, report, order):
    rows = report(load(spark, small_data, "complaints")).collect()
    assert len(rows) > 5 and rows == sorted(rows, key=order)


def test_spike_requires_minimum_volume_threefold_increase_and_sufficient_history(spark):
    def make_daily_group(company, count, age_days):
        return count, {"company": company, **days_ago(age_days)}

    complaints_df = table(
        spark,
        *(
            make_daily_group("at the edge", 750, 90),
            make_daily_group("at the edge", 25, 0),
        ),
        *(
            make_daily_group("just short", 751, 1),
            make_daily_group("just short", 25, 0),
        ),
        make_daily_group("small", 24, 0),
    )
    spikes_df = volume.detect_daily_volume_spikes(complaints_df).filter("is_spike")
    assert as_tuples(spikes_df) == [("at the edge", LATEST_DATE, 25, 750, 3.0, True)]


def test_backlog_fills_date_gaps_and_is_never_negative(spark):
    def sent_days_ago(days):
        return {"date_sent_to_company": LATEST_DATE - timedelta(days=days)}

    complaints_df = table(
        spark,
        (1, days_ago(3)),
        (2, days_ago(3) | sent_days_ago(1)),
        (4, days_ago(3) | sent_days_ago(9)),
        (8, sent_days_ago(-5)),
    )
    backlog_df = (
        routing.compute_routing_backlog(complaints_df)
        .orderBy("day")
        .drop("product", "day")
    )
    assert as_tuples(backlog_df) == [(7, 4, 3), (0, 0, 3), (0, 2, 1), (8, 0, 9)]


def test_exposure_rates_use_latest_valid_filing_as_of_quarter_end(spark):
    filings = [
        (1, LATEST_DATE, 100),
        (2, LATEST_DATE, 400),
        (3, LATEST_DATE, 0),
        (4, date(2025, 7, 1), 9),
    ]
    rows = [
        dict(
            filing_id=filing_id,
            company="Acme",
            product="Card",
            as_of_date=day,
            accounts=accounts,
        )
        for filing_id, day, accounts in filings
    ]
    complaints_df = table(spark, (2, days_ago(90)), (1, days_ago(91)))
    rates_df = exposure.compute_exposure_adjusted_rates(
        complaints_df, make_input_df(spark, "company_exposure", rows)
    )
    assert_same_rows(
        rates_df.select("complaints", "per_100k_accounts"), [(2, 500.0), (1, None)]
    )


def test_filter_view_panels_match_saved_view(spark, odd_data):
    complaints_df = load(spark, odd_data, "complaints")
    panels = {
        "view_kpis": dashboard.view_kpis,
        "monthly_volume": dashboard.monthly_volume,
        "top_values": dashboard.top_values,
        "top_companies": dashboard.top_companies,
    }
    expected = {name: as_tuples(run_reference_query(odd_data, name)) for name in panels}
    for view in read_input(odd_data, "dashboard_views"):
        date_range = (view["date_from"], view["date_to"])
        filtered_df = dashboard.filter_view(
            complaints_df, view["products"], view["states"], date_range
        )
        for name in panels if view["view_id"] < 2 else ["view_kpis"]:
            expected_rows = [
                row[1:] for row in expected[name] if row[0] == view["view_id"]
            ]
            assert_same_rows(panels[name](filtered_df), expected_rows)


def test_charts_truncate_labels_and_sort_by_ascending_value(spark):
    long_name = "Consumer file keeping or other personal record services"
    complaints_df = table(
        spark,
        (40, {"product": long_name, "issue": "x" * 31}),
        (30, {"product": " Card\tloan"}),
    )
    assert as_tuples(preview.build_top_products_chart(complaints_df)) == [
        (1, " Card\tloan", 30.0),
        (2, "Consumer file keeping", 40.0),
    ]
    assert as_tuples(
        preview.build_top_risks_chart(risk.emerging_risks(complaints_df))
    ) == [
        (1, None, 67.5),
        (2, "Consumer file keeping \N{EM DASH} " + "x" * 30, 80.0),
    ]
