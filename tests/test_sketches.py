"""Tests that approximate aggregates stay within their error bounds."""

import pytest
from pyspark.sql.functions import expr

from plaintscope.operators import sketches
from plaintscope.queries import reports as queries
from plaintscope.queries.sql import duckdb_sql
from tests.comparing import as_tuples, run_duckdb


@pytest.fixture(params=["small_data", "odd_data", "empty_data"])
def data_dir(request):
    if request.param == "odd_data":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent_at_every_level(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        """SELECT ['month_product', 'month', 'product', 'total'][grouping(month, product) + 1],
            month, product, count(*), count(DISTINCT company), count(DISTINCT zip_code)
        FROM (SELECT *, strftime(date_received, '%Y-%m') AS month FROM complaints)
        GROUP BY CUBE (month, product) HAVING count(*) > 0""",
    )
    coverage = as_tuples(queries.approx_distinct_coverage(spark, data_dir))
    estimates = {row[:3]: row[3:] for row in coverage}
    assert len(estimates) == exact.num_rows
    for row in as_tuples(exact):
        assert estimates[row[:3]][0] == row[3]
        assert estimates[row[:3]][1:] == pytest.approx(row[4:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        f"""WITH derived AS ({duckdb_sql("derived_complaints")})
        SELECT product, 'response_days', list(response_days)
        FROM derived WHERE response_days IS NOT NULL GROUP BY product
        UNION ALL SELECT product, 'narrative_word_count', list(narrative_word_count)
        FROM derived WHERE narrative IS NOT NULL GROUP BY product""",
    )
    values_by_group = {row[:2]: row[2] for row in as_tuples(exact)}
    result = as_tuples(queries.approx_quantiles(spark, data_dir))
    expected_keys = {
        (*group, quantile) for group in values_by_group for quantile in (0.5, 0.9, 0.99)
    }
    assert {row[:3] for row in result} == expected_keys
    for product, measure, quantile, count, estimate in result:
        values = values_by_group[product, measure]
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values) <= (quantile + 0.005) * count + 1
        )
        assert (
            sum(value <= estimate for value in values) >= (quantile - 0.005) * count - 1
        )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    estimates = {row[:-2]: row[-2] for row in result}
    assert {row[-1] for row in result} <= {total}
    assert {
        key for key, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.0005 * total
            and abs(estimate - exact_counts[key]) <= 0.0005 * total
        )


def test_approx_top_drivers_finds_heavy_hitters(spark, data_dir):
    exact = run_duckdb(
        data_dir,
        "SELECT company, product, issue, state, count(*) FROM complaints GROUP BY ALL",
    )
    exact_counts = {row[:4]: row[4] for row in as_tuples(exact)}
    assert_heavy_hitters(
        as_tuples(queries.approx_top_drivers(spark, data_dir)), exact_counts
    )


def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark):
    company_expr = "if(id % 3 = 0, string(floor(sqrt(id / 3))), 'one-off ' || id)"
    df = spark.range(300_000, numPartitions=5).select(
        expr(company_expr).alias("company")
    )
    exact_counts = {row[:1]: row[1] for row in as_tuples(df.groupBy("company").count())}
    result = as_tuples(sketches.approx_top_drivers(df, ["company"]))
    assert len(result) > 100
    assert_heavy_hitters(result, exact_counts)
