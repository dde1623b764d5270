"""Tests that each query with DuckDB reference SQL matches the reference result."""

from importlib import resources

import pytest

from plaintscope.model.labels import SingleClassError
from plaintscope.queries import get_builtin_queries, sql
from tests.comparing import assert_same_rows, run_reference_query

_STATEMENTS = {
    path.name.removesuffix(".sql") for path in resources.files(sql).iterdir()
}
QUERIES = {
    name: query for name, query in get_builtin_queries().items() if name in _STATEMENTS
}
QUERIES_REQUIRING_BOTH_CLASSES = ("class_balance", "balanced_weights")


def check(spark, data_dir, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = run_reference_query(data_dir, name)
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_small_dataset(spark, small_data, name):
    check(spark, small_data, name)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_on_edge_cases_with_large_data_plans(
    spark, odd_data, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    check(spark, odd_data, name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_BOTH_CLASSES]
)
def test_matches_reference_on_empty_tables(spark, empty_data, name):
    check(spark, empty_data, name)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_BOTH_CLASSES)
def test_class_weights_require_both_classes(spark, empty_data, name):
    with pytest.raises(SingleClassError):
        QUERIES[name](spark, empty_data)
