"""Standard reports on the complaint table.

Each uses one pruned scan and a partial aggregation, so skew adds no cost, even if one company or
product has a third of all rows. Every sort breaks ties by the grouping columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    expr,
    trunc,
    zeroifnull,
)

from plaintscope.functions.dates import year_month
from plaintscope.functions.rounding import percent, rounded_ratio
from plaintscope.operators.cleaning import with_derived_columns

SCORECARD_MIN_COMPLAINTS = 100


def compute_table_totals(complaints: DataFrame) -> DataFrame:
    """Return the table's exact counts and date range as one row."""
    company_product_totals = (
        with_derived_columns(complaints, "is_timely", "has_narrative")
        .groupBy("company", "product")
        .agg(
            count("*").alias("complaints"),
            F.sum("is_timely").alias("timely"),
            F.sum("has_narrative").alias("narratives"),
            F.min("date_received").alias("min_date"),
            F.max("date_received").alias("max_date"),
        )
    )
    return company_product_totals.agg(
        zeroifnull(F.sum("complaints")).alias("complaints"),
        count_distinct("company").alias("companies"),
        count_distinct("product").alias("products"),
        F.sum("timely").alias("timely"),
        F.sum("narratives").alias("narratives"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


def overview(complaints: DataFrame) -> DataFrame:
    """Return summary metrics for the whole table as one row."""
    return compute_table_totals(complaints).select(
        "complaints",
        "companies",
        "products",
        percent("timely", "complaints").alias("timely_pct"),
        percent("narratives", "complaints").alias("narrative_pct"),
        "min_date",
        "max_date",
    )


def _compute_monthly_share(
    complaints: DataFrame, share: Column, weight: str = "1"
) -> DataFrame:
    counts = (
        with_derived_columns(complaints, "is_timely")
        .groupBy(trunc("date_received", "month").alias("month"), "product")
        .agg(
            expr(f"sum({weight}) AS complaints"),
            expr(f"sum({weight} * is_timely) AS timely"),
        )
    )
    return counts.select(
        year_month("month").alias("year_month"), "product", "complaints", share
    ).orderBy("year_month", desc("complaints"), "product")


def monthly_product_trends(complaints: DataFrame, weight: str = "1") -> DataFrame:
    """Compute volume and untimely share per month and product, weighting rows by ``weight``."""
    untimely = col("complaints") - col("timely")
    return _compute_monthly_share(
        complaints, percent(untimely, "complaints").alias("untimely_pct"), weight
    )


def compute_monthly_product_timeliness(complaints: DataFrame) -> DataFrame:
    """Compute volume and timely share per month and product."""
    return _compute_monthly_share(
        complaints, percent("timely", "complaints").alias("timely_response_pct")
    )


def company_response_scorecard(
    complaints: DataFrame, min_complaints: int = SCORECARD_MIN_COMPLAINTS
) -> DataFrame:
    """Compute timeliness, routing delay and narrative share per company.

    Companies with fewer than ``min_complaints`` complaints are excluded as too small to assess.
    """
    totals = (
        with_derived_columns(complaints, "is_timely", "response_days", "has_narrative")
        .groupBy("company")
        .agg(
            count("*").alias("complaints"),
            F.sum("is_timely").alias("timely"),
            F.sum("response_days").alias("days"),
            count("response_days").alias("routed"),
            F.sum("has_narrative").alias("narratives"),
        )
    )
    return (
        totals.filter(col("complaints") >= min_complaints)
        .select(
            "company",
            "complaints",
            percent("timely", "complaints").alias("timely_pct"),
            rounded_ratio("days", "routed", 2).alias("avg_days_to_route"),
            percent("narratives", "complaints").alias("narrative_pct"),
        )
        .orderBy(desc("complaints"), "company")
    )


def build_company_routing_scorecard(
    complaints: DataFrame, min_complaints: int = SCORECARD_MIN_COMPLAINTS
) -> DataFrame:
    """Build the scorecard without narrative share, so the scan prunes the largest column."""
    return company_response_scorecard(complaints, min_complaints).selectExpr(
        "company",
        "complaints",
        "timely_pct AS timely_response_pct",
        "avg_days_to_route AS average_days_to_route",
    )


def state_product_mix(complaints: DataFrame) -> DataFrame:
    """Count complaints per state and product, excluding null states."""
    return (
        complaints.filter("state IS NOT NULL")
        .groupBy("state", "product")
        .agg(count("*").alias("complaints"))
        .orderBy(desc("complaints"), "state", "product")
    )


def top_issues_per_product(complaints: DataFrame, ranks: int = 5) -> DataFrame:
    """Return each product's issues in the top ``ranks`` dense ranks by count, including ties."""
    counts = complaints.groupBy("product", "issue").agg(count("*").alias("complaints"))
    rank = dense_rank().over(Window.partitionBy("product").orderBy(desc("complaints")))
    return (
        counts.withColumn("rank", rank)
        .filter(col("rank") <= ranks)
        .drop("rank")
        .orderBy("product", desc("complaints"), "issue")
    )
