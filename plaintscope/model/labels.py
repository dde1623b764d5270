"""Training data for the relief model: eight features known at intake and the outcome label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from plaintscope.functions.rounding import rounded_ratio
from plaintscope.operators.cleaning import nullify_placeholders
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import create_local_df

FEATURES = (
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state",
    "submitted_via",
    "tags",
)
LABEL = "received_relief"

# Company responses for closed complaints, mapped to their labels, and the response for open ones.
MONETARY_RELIEF = "Closed with monetary relief"
RESPONSE_LABELS = {
    "Closed with explanation": 0,
    "Closed with non-monetary relief": 1,
    MONETARY_RELIEF: 1,
}
OPEN_RESPONSE = "Awaiting reply"

DECISION_THRESHOLD = 0.5


class SingleClassError(ValueError):
    """Raised when the labelled data does not contain both classes."""


def relief_label() -> Column:
    """Return 1 for relief, 0 for an explanation only, and null for any other response."""
    when_clauses = " ".join(
        f"WHEN '{response}' THEN {label}Y"
        for response, label in RESPONSE_LABELS.items()
    )
    return expr(f"CASE company_response {when_clauses} END")


def prediction() -> Column:
    """Return the predicted class for ``probability``. Exactly 0.5 predicts no relief."""
    return expr(f"tinyint(probability > {DECISION_THRESHOLD}D)")


def label_closed_complaints(complaints: DataFrame) -> DataFrame:
    """Filter to complaints with a known outcome and add the label column."""
    closed_df = complaints.filter(col("company_response").isin(list(RESPONSE_LABELS)))
    return closed_df.withColumn(LABEL, relief_label())


def open_complaints(complaints: DataFrame) -> DataFrame:
    """Filter to complaints that are still awaiting a company response."""
    return complaints.filter(col("company_response") == OPEN_RESPONSE)


def label_outcomes(
    complaints: DataFrame, keep: Sequence[str] = ("complaint_id",)
) -> DataFrame:
    """Select the features and label of closed complaints.

    Feature placeholders such as ``N/A`` become null. The ``keep`` columns are passed through but
    never used as features.
    """
    return nullify_placeholders(
        label_closed_complaints(complaints).select(*keep, *FEATURES, LABEL), FEATURES
    )


def count_patterns(labelled_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate to one row per distinct combination of features and label, with its ``row_count``.

    Identical rows contribute identical loss terms, so fitting on these weighted patterns is exact.
    The result is materialized, so complaints are read once for all later passes and experiments.
    """
    return materialize(
        labelled_df.groupBy(*by, *FEATURES, LABEL).agg(count("*").alias("row_count"))
    )


def class_sizes(labelled_df: DataFrame, weight: str = "1") -> tuple[int, int]:
    """Return the negative and positive counts. Raises :class:`SingleClassError` if either is 0."""
    sizes = dict(labelled_df.groupBy(LABEL).agg(expr(f"sum({weight})")).collect())
    if not (sizes.get(0) and sizes.get(1)):
        raise SingleClassError(
            f"Both outcomes are needed, but the class sizes are {sizes}"
        )
    return sizes[0], sizes[1]


def class_weight(sizes: Sequence[int]) -> Column:
    """Return the row weight that gives each class half of the total weight."""
    return sum(sizes) / 2 / when(col(LABEL) == 1, sizes[1]).otherwise(sizes[0])


def positive_rate(sizes: Sequence[int]) -> Column:
    """Return the fraction of rows with relief, rounded to four decimal places."""
    return rounded_ratio(lit(sizes[1]), lit(sum(sizes)), 4, half_even=True)


def balanced_weights(labelled_df: DataFrame) -> DataFrame:
    """Add a class-balanced training ``weight`` column."""
    return labelled_df.withColumn("weight", class_weight(class_sizes(labelled_df)))


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return the size, share and training weight of each class, with the overall relief rate."""
    sizes = class_sizes(labelled_df)
    class_counts = create_local_df(
        labelled_df.sparkSession, enumerate(sizes), f"{LABEL} TINYINT, row_count BIGINT"
    )
    return class_counts.withColumns(
        {
            "share": col("row_count") / sum(sizes),
            "weight": class_weight(sizes),
            "positive_rate": positive_rate(sizes),
        }
    )
