"""Feature drift detection using the population stability index (PSI)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff, expr

from plaintscope.model.labels import FEATURES
from plaintscope.operators.risk import PERIOD_DAYS, get_latest_received_date
from plaintscope.runtime.session import create_local_df


def population_stability_index(
    df: DataFrame, columns: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each column's PSI between recent and baseline rows, as flagged by ``is_recent``.

    Counts use add-one smoothing. PSI is the sum of ``(p - q) * ln(p / q)`` over categories. Because
    both distributions sum to 1, their totals cancel out of the logarithm, so the category counts
    need only one more aggregation and no join to their totals.
    """
    counts = (
        df.unpivot("is_recent", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(is_recent) AS recent"),
            expr("count_if(NOT is_recent) AS baseline"),
        )
    )
    column_names_df = create_local_df(
        df.sparkSession, zip(columns), "column_name STRING"
    )
    log_ratio = "ln((recent + 1) / (baseline + 1))"
    psi_expr = f"""sum((recent + 1) * {log_ratio}) / sum(recent + 1)
        - sum((baseline + 1) * {log_ratio}) / sum(baseline + 1)"""
    return (
        counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            expr("coalesce(sum(baseline), 0) AS baseline_rows"),
            expr("coalesce(sum(recent), 0) AS recent_rows"),
            expr("count(recent) AS categories"),
            expr("sum(if(baseline = 0, recent, 0)) AS unseen_rows"),
            expr(
                f"if(sum(baseline) > 0 AND sum(recent) > 0, greatest({psi_expr}, 0), NULL) AS psi"
            ),
        )
    )


def feature_drift(complaints: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Compute each feature's PSI for the last ``days`` of data against all earlier days."""
    is_recent = datediff(get_latest_received_date(complaints), "date_received") < days
    return population_stability_index(complaints.withColumn("is_recent", is_recent))


def find_max_drift(
    baseline: DataFrame, recent: DataFrame
) -> tuple[str | None, float | None]:
    """Return the feature with the most drift and its PSI, corrected for sampling noise.

    Two samples of the same population have an expected PSI of about ``(K - 1) * (1/m + 1/n)``.
    Without this correction, high-cardinality features would always appear to drift.
    """
    combined_df = baseline.selectExpr(*FEATURES, "false AS is_recent").union(
        recent.selectExpr(*FEATURES, "true")
    )
    expected_psi = "(categories - 1) * (1 / baseline_rows + 1 / recent_rows)"
    drift_df = (
        population_stability_index(combined_df)
        .dropna()
        .selectExpr("column_name", f"psi - {expected_psi}")
    )
    return max(
        map(tuple, drift_df.collect()), key=lambda row: row[::-1], default=(None, None)
    )
