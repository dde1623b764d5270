"""Top-down forecasts of weekly complaint volume per company and product.

Most company-product pairs are too sparse to forecast individually. Volume is estimated per product
from the last four weeks, then allocated to companies by their exponentially weighted shares over a
longer history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_sub,
    datediff,
    explode,
    expr,
    struct,
    when,
)

from plaintscope.operators.lookup import lookup_join
from plaintscope.operators.risk import get_latest_received_date
from plaintscope.runtime.scratch import materialize

WEEKS = 4
HALF_LIFE_DAYS = 28

_KEYS = ("origin", "company", "product")


def forecast_volume(
    complaints: DataFrame, weeks: int = WEEKS, half_life_days: float = HALF_LIFE_DAYS
) -> DataFrame:
    """Forecast from the latest date, and from ``weeks`` earlier with ``actual`` counts to backtest.

    Each forecast uses only complaints received up to its origin. ``baseline`` is the
    company-product pair's weekly mean over the last ``weeks``. The forecast averages that baseline
    and the pair's allocated share of the product baseline.
    """
    latest_date = get_latest_received_date(complaints)
    horizon_days = 7 * weeks
    age_days = datediff("origin", "date_received")
    count = col("count")
    week_conditions = [
        age_days.between(-7 * week - 7, -7 * week - 1) for week in range(weeks)
    ]
    volume_stats = materialize(
        complaints.groupBy("company", "product", "date_received")
        .count()
        .withColumn(
            "origin", explode(array(date_sub(latest_date, horizon_days), latest_date))
        )
        .groupBy(*_KEYS)
        .agg(
            F.sum(
                when(age_days >= 0, count * F.pow(0.5, age_days / half_life_days))
            ).alias("memory"),
            (
                F.sum(count * age_days.between(0, horizon_days - 1).cast("int")) / weeks
            ).alias("baseline"),
            array(
                *(F.sum(count * in_week.cast("int")) for in_week in week_conditions)
            ).alias("actuals"),
        )
        .filter("memory IS NOT NULL")
        .withColumn("market", struct("origin", "product"))
    )
    scale_factors = volume_stats.groupBy("market").agg(
        expr("try_divide(sum(baseline), sum(memory)) AS scale")
    )
    return (
        lookup_join(volume_stats, scale_factors, "market", spread_by=["company"])
        .selectExpr("*", "posexplode(actuals) AS (weeks_before, actual)")
        .select(
            *_KEYS,
            expr("weeks_before + 1 AS week"),
            expr("(baseline + memory * coalesce(scale, 0)) / 2 AS forecast"),
            "baseline",
            when(col("origin") < latest_date, col("actual")).alias("actual"),
        )
    )


def backtest_errors(forecasts: DataFrame) -> DataFrame:
    """Sum absolute forecast and baseline errors at the company-product and product grains."""
    measures = ("actual", "forecast", "baseline")
    backtest_df = forecasts.filter("actual IS NOT NULL")
    product_totals = backtest_df.groupBy("product", "week").agg(
        *(F.sum(name).alias(name) for name in measures)
    )

    def sum_errors(df: DataFrame, grain: str) -> DataFrame:
        error_exprs = (
            f"sum(abs({name} - actual)) AS {name}_error" for name in measures[1:]
        )
        return df.selectExpr(
            f"'{grain}' AS grain", "sum(actual) AS actual", *error_exprs
        )

    return sum_errors(backtest_df, "company and product").union(
        sum_errors(product_totals, "product")
    )
