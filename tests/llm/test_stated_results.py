"""Test the deduplication queries against DuckDB reference SQL on the shared test documents."""

import pytest

from plaintscope.llm import queries, statements
from tests.comparing import assert_same_rows, run_duckdb

REFERENCE_SQL = {
    queries.substring_dedup: statements.REPEATED_WORDS_SQL,
    queries.suffix_dedup: statements.REPEATED_BYTES_SQL,
    queries.near_dedup: statements.NEAR_DUPLICATE_GROUPS_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_data, query):
    expected = run_duckdb(small_data, REFERENCE_SQL[query])
    result = query(spark, small_data).toArrow()
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_same_rows(result, expected)
