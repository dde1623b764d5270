"""Complaint rates normalised by account count, so company size is not mistaken for risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, trunc

from plaintscope.operators.cleaning import received_since
from plaintscope.operators.risk import PERIOD_DAYS, get_latest_received_date
from plaintscope.runtime.scratch import materialize

_EXPOSURE_KEYS = ("company", "product")


def _get_latest_filings(exposure: DataFrame, *extra_keys: Column) -> DataFrame:
    """Return the latest valid filing per company and product. Restatements supersede originals."""
    return (
        exposure.filter("accounts > 0")
        .groupBy(*_EXPOSURE_KEYS, *extra_keys)
        .agg(expr("max(struct(as_of_date, filing_id, accounts)) AS filing"))
    )


def compute_exposure_adjusted_rates(
    complaints: DataFrame, exposure: DataFrame
) -> DataFrame:
    """Compute quarterly complaints per 100,000 accounts using the latest filing as of quarter end.

    The as-of join unions both sides by quarter and forward-fills filings, which avoids joining
    each quarter to all earlier filings.
    """
    counts = complaints.groupBy(
        *_EXPOSURE_KEYS, trunc("date_received", "quarter").alias("quarter_start")
    ).agg(count("*").alias("complaints"))
    filings = _get_latest_filings(
        exposure, trunc("as_of_date", "quarter").alias("quarter_start")
    )

    as_of_window = (
        Window.partitionBy(*_EXPOSURE_KEYS)
        .orderBy("quarter_start")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        counts.unionByName(filings, allowMissingColumns=True)
        .withColumn("filing", F.max("filing").over(as_of_window))
        .filter("complaints IS NOT NULL")
        .selectExpr(
            *_EXPOSURE_KEYS,
            "quarter_start",
            "complaints",
            "filing.as_of_date",
            "filing.accounts",
            "100000D * complaints / filing.accounts AS per_100k_accounts",
        )
    )


def compute_market_share_index(
    complaints: DataFrame, exposure: DataFrame, lookback_days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute the ratio of recent complaint share to account share per product and filing company."""
    latest_date = get_latest_received_date(complaints)
    recent_counts = (
        received_since(complaints, date_sub(latest_date, lookback_days - 1))
        .groupBy(*_EXPOSURE_KEYS)
        .count()
    )
    company_exposure = materialize(
        _get_latest_filings(exposure.filter(col("as_of_date") <= latest_date))
        .join(recent_counts, list(_EXPOSURE_KEYS), "left")
        .selectExpr(
            *_EXPOSURE_KEYS, "filing.accounts", "coalesce(count, 0) AS recent_90d"
        )
    )
    product_totals = company_exposure.groupBy("product").agg(
        expr("double(sum(cast(accounts AS DECIMAL(19, 0)))) AS all_accounts"),
        F.sum("recent_90d").alias("all_recent"),
    )
    return (
        company_exposure.join(product_totals, "product")
        .selectExpr(
            "product",
            "company",
            "accounts",
            "recent_90d",
            "accounts / all_accounts AS market_share",
            "try_divide(recent_90d, all_recent) AS complaint_share",
        )
        .withColumn("share_index", expr("complaint_share / market_share"))
    )
