"""Complaint volume drivers and spike detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    grouping_id,
    unix_date,
    zeroifnull,
)

from plaintscope.operators.cleaning import with_derived_columns
from plaintscope.operators.risk import GROWTH_FLOOR, PERIOD_DAYS


def compute_volume_drivers(
    complaints: DataFrame,
    dimensions: Sequence[str] = ("product", "issue", "company", "state"),
    min_complaints: int = 25,
) -> DataFrame:
    """Count complaints over a cube of ``dimensions``, keeping groups that meet ``min_complaints``.

    ``grain`` is a bitmask of the rolled-up dimensions, with the last dimension in the lowest bit.
    The cube replicates its input per grouping set, so rows are pre-aggregated at the finest grain.
    """
    base_counts = (
        with_derived_columns(complaints, "is_timely")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("complaints"), expr("count_if(is_timely = 0) AS untimely")
        )
    )
    total = complaints.agg(count("*")).scalar()
    return (
        base_counts.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("grain"),
            F.sum("complaints").alias("complaints"),
            F.sum("untimely").alias("untimely"),
        )
        .filter(col("complaints") >= min_complaints)
        .select("grain", *dimensions, "complaints", "untimely")
        .withColumn("share", col("complaints") / total)
    )


def detect_daily_volume_spikes(
    complaints: DataFrame,
    days: int = PERIOD_DAYS,
    min_complaints: int = 25,
    factor: int = 3,
) -> DataFrame:
    """Compare each company's daily count with its trailing average over the preceding ``days``.

    A day is a spike if its count reaches both ``min_complaints`` and ``factor`` times that average,
    and the table covers the full lookback period. Window partitions have at most one row per day.
    """
    daily_counts = complaints.groupBy("company", "date_received").agg(
        count("*").alias("complaints")
    )
    company_window = Window.partitionBy("company").orderBy(unix_date("date_received"))

    # Subtracting two cumulative sums costs O(1) per row; a sliding sum would cost O(days).
    total_before_day, total_before_baseline = (
        zeroifnull(
            F.sum("complaints").over(
                company_window.rangeBetween(Window.unboundedPreceding, end)
            )
        )
        for end in (-1, -days - 1)
    )
    first_day = complaints.agg(F.min("date_received")).scalar()
    baseline_expr = f"greatest(baseline_90d, {GROWTH_FLOOR})"
    meets_thresholds = expr(
        f"complaints >= {min_complaints} AND {days} * complaints >= {factor} * {baseline_expr}"
    )
    return daily_counts.withColumn(
        "baseline_90d", total_before_day - total_before_baseline
    ).withColumns(
        {
            "ratio": expr(f"{days} * complaints / {baseline_expr}"),
            "is_spike": meets_thresholds
            & (datediff("date_received", first_day) >= days),
        }
    )
