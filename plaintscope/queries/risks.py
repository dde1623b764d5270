"""Emerging risk queries based on complaint volume, growth and untimely responses."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import risk, risk_terms
from plaintscope.sources.catalog import load


def with_period_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's received date with the bounds of the recent and prior periods."""
    complaints_df = load(spark, data_dir, "complaints")
    return risk.with_period_bounds(
        complaints_df.select("complaint_id", "date_received")
    )


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recent and prior 90-day volume and recent untimely rate per product-issue pair."""
    return risk.compute_period_counts(load(spark, data_dir, "complaints"))


def issue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the growth of each high-volume product-issue pair against the previous 90 days."""
    return risk.compute_issue_growth(load(spark, data_dir, "complaints"))


def emerging_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 product-issue pairs, scored on volume, growth and untimely responses."""
    return risk.emerging_risks(load(spark, data_dir, "complaints"))


def company_emerging_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk score of each recently active company, product and issue combination."""
    return risk.score_company_emerging_risks(load(spark, data_dir, "complaints"))


def risk_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five companies and states that contribute most to each emerging risk's growth."""
    return risk.find_risk_drivers(load(spark, data_dir, "complaints"))


def risk_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the risk ranking as of each month end."""
    return risk.build_risk_score_history(load(spark, data_dir, "complaints"))


def risk_narrative_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive terms in each emerging risk's recent narratives."""
    return risk_terms.find_risk_narrative_terms(load(spark, data_dir, "complaints"))
