"""Metrics derived from complaint version history: restatements, intake features and time to close.

A complaint's stored row is its first version, and has neither ``revised_at`` nor ``update_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    product,
    struct,
    when,
    zeroifnull,
)

from plaintscope.functions.dates import as_date_column, to_utc_date
from plaintscope.model.labels import FEATURES, LABEL, label_outcomes, relief_label
from plaintscope.operators.cleaning import nullify_placeholders, with_derived_columns
from plaintscope.operators.keyed import semi_join, anti_join
from plaintscope.operators.revisions import (
    VERSION_ORDER,
    build_response_history,
    usable_updates,
)

_KEY = "complaint_id"
_GROUP = ("year_month", "product")
_MEASURES = ("complaints", "untimely", "relief")


def _versions(
    complaints: DataFrame, updates: DataFrame, columns: Sequence[str]
) -> DataFrame:
    revisions = usable_updates(updates).select(
        _KEY, *columns, *VERSION_ORDER, "delivery_date"
    )
    return revisions.unionByName(
        complaints.select(_KEY, *columns), allowMissingColumns=True
    )


def _with_measures(df: DataFrame) -> DataFrame:
    return with_derived_columns(df, "year_month", "is_timely").withColumns(
        {
            "complaints": lit(1),
            "untimely": 1 - col("is_timely"),
            "relief": zeroifnull(relief_label()),
        }
    )


def restatements(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute the deltas and restated totals per month and product for each delivery date.

    Versions are first deduplicated to the latest per complaint and delivery date, so every window
    partition holds at most one row per calendar day.
    """
    stored = semi_join(complaints, usable_updates(updates), _KEY)
    columns = ("date_received", "product", "timely_response", "company_response")
    version = struct(*VERSION_ORDER, struct(*_GROUP, *_MEASURES).alias("share"))
    delivery_window = Window.partitionBy(_KEY).orderBy("delivery_date")
    deltas = (
        _with_measures(_versions(stored, updates, columns))
        .groupBy(_KEY, "delivery_date")
        .agg(F.max(version).alias("new"))
        .withColumn(
            "old",
            F.max("new").over(
                delivery_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter("delivery_date IS NOT NULL AND (old IS NULL OR new > old)")
        .selectExpr(
            "delivery_date", "stack(2, 1, new.share, -1, old.share) AS (sign, share)"
        )
        .filter("share IS NOT NULL")
        .select("delivery_date", "sign", "share.*")
    )
    baseline = _with_measures(complaints).selectExpr("NULL", "1", *_GROUP, *_MEASURES)

    change_cols = [f"{name}_change" for name in _MEASURES]
    running_window = Window.partitionBy(*_GROUP).orderBy("delivery_date")
    return (
        deltas.union(baseline)
        .groupBy("delivery_date", *_GROUP)
        .agg(*(expr(f"sum(sign * {name}) AS {name}_change") for name in _MEASURES))
        .withColumns(
            {name: F.sum(f"{name}_change").over(running_window) for name in _MEASURES}
        )
        .filter("delivery_date IS NOT NULL")
        .filter(" OR ".join(f"{name} != 0" for name in change_cols))
        .select("delivery_date", *_GROUP, *_MEASURES, *change_cols)
    )


def build_intake_snapshot(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each closed complaint's features as of intake, with its final label.

    Using the first version prevents target leakage from revisions made after the outcome.
    ``changed_features`` lists the features revised since intake. ``outcome_at`` is the time of the
    final response, or null if the response has not changed since the stored row.
    """
    valid_updates = usable_updates(updates)
    stored = semi_join(complaints, valid_updates, _KEY)
    versions = nullify_placeholders(
        _versions(stored, updates, [*FEATURES, "company_response"]), FEATURES
    )
    version = struct(*VERSION_ORDER, *FEATURES, relief_label().alias(LABEL))
    diff_exprs = (
        f"if(first.{name} <=> last.{name}, NULL, '{name}')" for name in sorted(FEATURES)
    )
    current_spells = build_response_history(stored, updates).filter("valid_to IS NULL")
    revised = (
        versions.groupBy(_KEY)
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(f"last.{LABEL} IS NOT NULL")
        .join(current_spells, _KEY)
        .selectExpr(
            _KEY,
            *(f"first.{name}" for name in FEATURES),
            f"last.{LABEL}",
            f"concat_ws(',', {', '.join(diff_exprs)}) AS changed_features",
            "valid_from AS outcome_at",
        )
    )
    unrevised = label_outcomes(anti_join(complaints, valid_updates, _KEY))
    return revised.union(unrevised.selectExpr("*", "''", "NULL"))


def estimate_time_to_close(complaints: DataFrame, updates: DataFrame) -> DataFrame:
    """Estimate each product's Kaplan-Meier curve: the share of complaints open by age in days.

    The observation period runs from the first update date to the last. Complaints received earlier
    are left-truncated: they enter the risk set at their age when the period starts. Complaints
    still open at the end are right-censored.
    """
    revision_date = to_utc_date("revised_at")
    start_date, end_date = map(
        as_date_column, updates.agg(F.min(revision_date), F.max(revision_date)).first()
    )
    is_closed = relief_label().isNotNull()
    entry_age = greatest(lit(0), datediff(start_date, "first.date_received"))
    exit_age = datediff(
        coalesce(to_utc_date("closed_at"), end_date), "first.date_received"
    )
    events = (
        _versions(complaints, updates, ["product", "date_received", "company_response"])
        .groupBy(_KEY)
        .agg(
            F.min(struct(*VERSION_ORDER, "product", "date_received")).alias("first"),
            F.min(when(is_closed, col("revised_at"))).alias("closed_at"),
            bool_or(is_closed & isnull("update_id")).alias("stored_closed"),
        )
        .filter(~col("stored_closed") & end_date.isNotNull())
        .withColumns({"entry": entry_age, "exit": greatest(entry_age, exit_age)})
        .selectExpr(
            "first.product",
            "closed_at",
            "stack(2, entry, false, exit, true) AS (days, leaves)",
        )
    )
    running_window = Window.partitionBy("product").orderBy("days")
    exit_count = col("closed") + col("censored")
    return (
        events.groupBy("product", "days")
        .agg(
            expr("count_if(NOT leaves) AS entered"),
            expr("count_if(leaves AND closed_at IS NOT NULL) AS closed"),
            expr("count_if(leaves AND closed_at IS NULL) AS censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(col("entered") - exit_count).over(running_window) + exit_count,
        )
        .filter(exit_count > 0)
        .withColumn(
            "open_share", product(expr("1 - closed / at_risk")).over(running_window)
        )
        .select("product", "days", "at_risk", "closed", "censored", "open_share")
    )
