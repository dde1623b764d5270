"""Observed relief rates: by attribute, adjusted for case mix, and bounded for open complaints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    struct,
    trunc,
    try_divide,
)

from plaintscope.functions.dates import year_month
from plaintscope.functions.rounding import percent
from plaintscope.model.labels import (
    FEATURES,
    LABEL,
    MONETARY_RELIEF,
    OPEN_RESPONSE,
    label_closed_complaints,
    label_outcomes,
    relief_label,
)
from plaintscope.operators.lookup import lookup_join
from plaintscope.operators.reports import SCORECARD_MIN_COMPLAINTS
from plaintscope.runtime.scratch import materialize


def compute_relief_rates(complaints: DataFrame, min_closed: int = 20) -> DataFrame:
    """Compute the relief rate for each feature value and its lift over the overall rate."""
    overall_rate = label_closed_complaints(complaints).agg(avg(LABEL)).scalar()
    return (
        label_outcomes(complaints, keep=["company_response"])
        .withColumn("is_monetary", col("company_response") == MONETARY_RELIEF)
        .unpivot([LABEL, "is_monetary"], list(FEATURES), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            count("*").alias("closed"),
            F.sum(LABEL).alias("relief"),
            count_if("is_monetary").alias("monetary"),
        )
        .filter(col("closed") >= min_closed)
        .withColumn("relief_rate", expr("relief / closed"))
        .withColumn("lift", try_divide("relief_rate", overall_rate))
    )


def compute_case_mix_relief(
    complaints: DataFrame, min_closed: int = SCORECARD_MIN_COMPLAINTS
) -> DataFrame:
    """Compare each company's observed relief with that expected for its product and issue mix.

    Only companies with at least ``min_closed`` closed complaints are included. ``expected_relief``
    sums the overall relief rate for each closed complaint's product and issue. ``relief_index`` is
    the observed-to-expected ratio, and ``z_score`` is the difference in standard deviations.
    """
    segment_counts = materialize(
        label_closed_complaints(complaints)
        .groupBy("company", "product", "issue")
        .agg(count("*").alias("closed"), F.sum(LABEL).alias("relief"))
        .select("company", struct("product", "issue").alias("kind"), "closed", "relief")
    )
    rates = materialize(
        segment_counts.groupBy("kind").agg(expr("sum(relief) / sum(closed) AS rate"))
    )
    return (
        lookup_join(segment_counts, rates, "kind", spread_by=["company"])
        .groupBy("company")
        .agg(
            F.sum("closed").alias("closed"),
            F.sum("relief").alias("relief"),
            expr("sum(closed * rate) AS expected_relief"),
            expr("sum(closed * rate * (1 - rate)) AS variance"),
        )
        .filter(col("closed") >= min_closed)
        .selectExpr(
            "* EXCEPT (variance)",
            "try_divide(relief, expected_relief) AS relief_index",
            "try_divide(relief - expected_relief, sqrt(variance)) AS z_score",
        )
    )


def compute_outcome_maturity(complaints: DataFrame) -> DataFrame:
    """Compute the current relief rate and bounds on the final rate per month and product.

    The lower bound assumes no open complaints end in relief; the upper bound assumes all do.
    """
    counts = complaints.groupBy(
        trunc("date_received", "month").alias("month"), "product"
    ).agg(
        count(relief_label()).alias("closed"),
        count_if(relief_label() == 1).alias("relief"),
        count_if(col("company_response") == OPEN_RESPONSE).alias("still_open"),
    )
    total_count = col("closed") + col("still_open")
    return counts.select(
        year_month("month").alias("year_month"),
        "product",
        "closed",
        "still_open",
        percent("relief", "closed").alias("relief_pct"),
        percent("relief", total_count).alias("lowest_relief_pct"),
        percent(col("relief") + col("still_open"), total_count).alias(
            "highest_relief_pct"
        ),
    )
