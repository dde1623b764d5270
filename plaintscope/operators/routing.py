"""Delay and backlog metrics for routing complaints to companies.

Both operators pre-aggregate by day, so window partition sizes are bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
)

from plaintscope.functions.dates import as_date_column
from plaintscope.operators.cleaning import with_derived_columns
from plaintscope.operators.reports import SCORECARD_MIN_COMPLAINTS
from plaintscope.runtime.scratch import materialize


def compute_routing_delay_percentiles(
    complaints: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    min_complaints: int = SCORECARD_MIN_COMPLAINTS,
) -> DataFrame:
    """Compute exact nearest-rank delay percentiles per company that meets ``min_complaints``."""
    histogram = (
        with_derived_columns(complaints, "response_days")
        .groupBy("company", "response_days")
        .agg(count("*").alias("complaints"), count("response_days").alias("routed"))
    )
    company_window = Window.partitionBy("company")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("routed").over(company_window.orderBy("response_days")),
            "all_routed": F.sum("routed").over(company_window),
        }
    )
    percentile_exprs = (
        expr(
            f"min(if(100 * reached >= {p} * all_routed, response_days, NULL)) AS p{p}_days"
        )
        for p in percentiles
    )
    return (
        cumulative.groupBy("company")
        .agg(
            F.sum("complaints").alias("complaints"),
            F.sum("routed").alias("routed"),
            *percentile_exprs,
            F.max("response_days").alias("max_days"),
        )
        .filter(col("complaints") >= min_complaints)
    )


def compute_routing_backlog(complaints: DataFrame) -> DataFrame:
    """Count received, forwarded and pending complaints per product and calendar day.

    Each complaint produces two events, received and forwarded, regardless of its delay. A sent
    date earlier than the received date is clamped to it, and a complaint with no sent date stays
    in the backlog indefinitely.
    """
    events = complaints.selectExpr(
        "product",
        """stack(
            2,
            date_received, 1, 0,
            greatest(date_received, date_sent_to_company), 0, int(date_sent_to_company IS NOT NULL)
        ) AS (day, received, forwarded)""",
    )
    daily_counts = materialize(
        events.groupBy("product", "day").agg(
            F.sum("received").alias("received"), F.sum("forwarded").alias("forwarded")
        )
    )
    first_day, last_day = (
        daily_counts.filter("received > 0").agg(F.min("day"), F.max("day")).first()
    )
    offsets = sequence(
        lit(0), datediff(as_date_column(last_day), as_date_column(first_day))
    )
    date_spine = (
        daily_counts.select("product")
        .distinct()
        .withColumn("offset", explode(offsets))
        .select("product", date_add(as_date_column(first_day), "offset").alias("day"))
    )
    cumulative_window = Window.partitionBy("product").orderBy("day")
    return (
        date_spine.join(daily_counts, ["product", "day"], "left")
        .fillna(0)
        .withColumn(
            "backlog", F.sum(expr("received - forwarded")).over(cumulative_window)
        )
    )
