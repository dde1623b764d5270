"""Tests for volume forecasts: counts, backtest accuracy and absence of data leakage."""

from collections import Counter
from datetime import date, timedelta

from plaintscope.operators.forecast import forecast_volume
from plaintscope.plans import analysis
from plaintscope.queries import reports as queries
from plaintscope.sources import files
from plaintscope.sources.catalog import get_table_path
from tests.builders import make_input_df, make_complaint_rows, read_input
from tests.comparing import assert_same_rows


def test_baselines_and_actuals_match_reference_implementation(
    spark, odd_data, as_if_large
):
    complaints = read_input(odd_data, "complaints")
    latest_date = max(row["date_received"] for row in complaints)
    expected = []
    for origin in (latest_date - timedelta(28), latest_date):
        weekly_counts = Counter(
            (
                row["company"],
                row["product"],
                ((row["date_received"] - origin).days + 6) // 7,
            )
            for row in complaints
        )
        for series_key in {key[:2] for key in weekly_counts if key[2] <= 0}:
            baseline = sum(weekly_counts[*series_key, -lag] for lag in range(4)) / 4
            for week in (1, 2, 3, 4):
                actual = (
                    weekly_counts[*series_key, week] if origin < latest_date else None
                )
                expected.append((origin, *series_key, week, baseline, actual))
    forecast_df = queries.forecast_complaint_volume(spark, odd_data).filter(
        "forecast >= 0"
    )
    assert_same_rows(forecast_df.drop("forecast"), expected)


def test_backtest_error_is_no_worse_than_baseline(spark, small_data, tmp_path):
    analysis.forecast_volume(spark, get_table_path(small_data, "complaints"), tmp_path)
    errors = files.read_report_csv(spark, tmp_path / "backtest_errors").collect()
    assert len(errors) == 2
    assert all(
        float(row.forecast_error) <= 1.01 * float(row.baseline_error) for row in errors
    )


def test_future_complaints_do_not_leak_into_forecast(spark, empty_data):
    def run_backtest(future_groups):
        past_groups = [(8, {"date_received": date(2025, 5, 20)})]
        past_groups += [(5, {"date_received": date(2025, 3, 1), "company": "Other"})]
        forecast_df = forecast_volume(
            make_input_df(
                spark, "complaints", make_complaint_rows([*past_groups, *future_groups])
            )
        )
        return forecast_df.filter("actual IS NOT NULL").drop("actual")

    assert_same_rows(
        run_backtest([(1, {})]), run_backtest([(90, {}), (9, {"company": "New"})])
    )
    assert queries.forecast_complaint_volume(spark, empty_data).count() == 0
