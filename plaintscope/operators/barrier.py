"""A predicate pushdown barrier that prevents recomputation of expensive columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from plaintscope.functions.columns import quote_identifier


def with_pushdown_barrier(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Block predicate pushdown on ``columns`` so downstream filters reuse their computed values.

    Spark pushes a filter below a projection by inlining the projected expression at every
    reference. It cannot do so for generator output, and a single-row generator changes no data.
    """
    columns_sql = ", ".join(columns)
    barrier_df = df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )
    return barrier_df.selectExpr(*map(quote_identifier, df.columns))
