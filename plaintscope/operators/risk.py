"""Emerging risk scoring for complaint groups with high volume, growth or untimely responses.

Compares two consecutive 90-day periods ending on the table's latest received date, not the current
date. A group scores up to 50 points for recent volume relative to the largest group, up to 30 for
growth (capped at +200%) and up to 20 for untimely responses (capped at 5%). The score prioritizes
groups for review; it does not estimate harm.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    months_between,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from plaintscope.functions.dates import as_date_column
from plaintscope.functions.rounding import percent, rounded_ratio, to_wide_decimal
from plaintscope.operators.cleaning import received_since, with_derived_columns
from plaintscope.operators.keyed import top_per_group
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import create_local_df

PERIOD_DAYS = 90
MIN_RECENT = 25
TOP_N_RISKS = 25

# Minimum denominator for growth, so that a small prior count does not inflate the rate.
GROWTH_FLOOR = 10

# Maximum points per score component. Growth is capped at an increase of twice the prior volume,
# and the untimely rate at one response in 20.
VOLUME_POINTS = 50
GROWTH_POINTS = 30
UNTIMELY_POINTS = 20
FULL_GROWTH_FACTOR, FULL_UNTIMELY_ONE_IN = 2, 20

RISK_KEYS = ("product", "issue")
MEASURES = ("recent_90d", "prior_90d", "growth_pct", "untimely_pct", "risk_score")


def get_latest_received_date(complaints: DataFrame) -> Column:
    """Return the latest received date as a literal, to allow predicate pushdown."""
    return as_date_column(complaints.agg(F.max("date_received")).first()[0])


def _period_bounds(end_date: Column, days: int) -> dict[str, Column]:
    return {
        "recent_start": date_sub(end_date, days - 1),
        "prior_start": date_sub(end_date, 2 * days - 1),
        "prior_end": date_sub(end_date, days),
    }


def with_period_bounds(complaints: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Add the constant columns ``recent_start``, ``prior_start`` and ``prior_end``."""
    return complaints.withColumns(
        _period_bounds(get_latest_received_date(complaints), days)
    )


def _count_periods(
    df: DataFrame, keys: Sequence[str], end_date: Column, days: int, weight: str = "1"
) -> DataFrame:
    with_age = with_derived_columns(df, "is_timely").withColumn(
        "age", datediff(end_date, "date_received")
    )
    return with_age.groupBy(*keys).agg(
        expr(f"sum(if(age < {days}, {weight}, 0)) AS recent_90d"),
        expr(f"sum(if(age >= {days} AND age < {2 * days}, {weight}, 0)) AS prior_90d"),
        expr(f"sum(if(age < {days} AND is_timely = 0, {weight}, 0)) AS untimely"),
    )


def _filter_comparison_periods(df: DataFrame, end_date: Column, days: int) -> DataFrame:
    return received_since(df, date_sub(end_date, 2 * days - 1))


def _get_active_groups(
    complaints: DataFrame,
    keys: Sequence[str],
    days: int,
    min_recent: int,
    weight: str = "1",
) -> DataFrame:
    end_date = get_latest_received_date(complaints)
    counts = _count_periods(
        _filter_comparison_periods(complaints, end_date, days),
        keys,
        end_date,
        days,
        weight,
    )
    return counts.filter(col("recent_90d") >= min_recent)


def _growth(floor: int = GROWTH_FLOOR) -> tuple[Column, Column]:
    """Return the numerator and denominator of a group's growth rate."""
    return col("recent_90d") - col("prior_90d"), greatest("prior_90d", lit(floor))


def _growth_pct(floor: int = GROWTH_FLOOR) -> Column:
    return percent(*_growth(floor), places=1)


@cache
def _risk_score() -> Column:
    """Sum the three components as exact fractions, since ranking depends on the rounded score."""
    recent, (increase, baseline) = col("recent_90d"), _growth()
    # Each component is (maximum points, observed value, value that earns the maximum).
    components = (
        (VOLUME_POINTS, recent, col("busiest")),
        (GROWTH_POINTS, greatest(increase, lit(0)), FULL_GROWTH_FACTOR * baseline),
        (UNTIMELY_POINTS, FULL_UNTIMELY_ONE_IN * col("untimely"), recent),
    )
    numerator = to_wide_decimal(lit(0))
    denominator = to_wide_decimal(lit(1))
    for max_points, value, cap in components:
        numerator = numerator * cap + denominator * max_points * least(value, cap)
        denominator *= cap
    return rounded_ratio(numerator, denominator, 1)


def _with_measures(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "growth_pct": _growth_pct(),
            "untimely_pct": percent("untimely", "recent_90d"),
            "risk_score": _risk_score(),
        }
    )


def score_groups(counts: DataFrame) -> DataFrame:
    """Score groups from their ``recent_90d``, ``prior_90d`` and recent ``untimely`` counts."""
    # Referencing all three counts gives the subquery the same plan as the main query, so Spark
    # reuses the shuffle instead of scanning the table again.
    max_recent = counts.agg(
        expr("max(struct(recent_90d, prior_90d, untimely)).recent_90d")
    )
    return _with_measures(counts.withColumn("busiest", max_recent.scalar()))


def risk_order(keys: Sequence[str] = RISK_KEYS) -> list[Column | str]:
    """Return the sort order for risks: rounded score descending, then ``keys``."""
    return [desc("risk_score"), *keys]


def compute_period_counts(
    complaints: DataFrame, keys: Sequence[str] = RISK_KEYS, days: int = PERIOD_DAYS
) -> DataFrame:
    """Compute period counts and the recent untimely rate per group, including inactive groups."""
    end_date = get_latest_received_date(complaints)
    return _count_periods(complaints, keys, end_date, days).select(
        *keys,
        *(bound.alias(name) for name, bound in _period_bounds(end_date, days).items()),
        "recent_90d",
        "prior_90d",
        try_divide("untimely", "recent_90d").alias("recent_untimely_rate"),
    )


def compute_issue_growth(
    complaints: DataFrame,
    days: int = PERIOD_DAYS,
    min_recent: int = MIN_RECENT,
    floor: int = GROWTH_FLOOR,
) -> DataFrame:
    """Compute growth per product-issue pair that meets ``min_recent``, in descending order."""
    return (
        _get_active_groups(complaints, RISK_KEYS, days, min_recent)
        .select(
            *RISK_KEYS,
            "recent_90d",
            "prior_90d",
            _growth_pct(floor).alias("growth_pct"),
        )
        .orderBy(desc("growth_pct"), *RISK_KEYS)
    )


def emerging_risks(
    complaints: DataFrame,
    days: int = PERIOD_DAYS,
    min_recent: int = MIN_RECENT,
    limit: int = TOP_N_RISKS,
    weight: str = "1",
) -> DataFrame:
    """Return the top-scoring product-issue pairs. Input rows count as ``weight`` complaints each."""
    scored = score_groups(
        _get_active_groups(complaints, RISK_KEYS, days, min_recent, weight)
    )
    return scored.select(*RISK_KEYS, *MEASURES).orderBy(*risk_order()).limit(limit)


def score_company_emerging_risks(
    complaints: DataFrame, days: int = PERIOD_DAYS, min_recent: int = MIN_RECENT
) -> DataFrame:
    """Score recently active company-product-issue groups. Scores are null below ``min_recent``."""
    keys = ("company", *RISK_KEYS)
    scored = score_groups(_get_active_groups(complaints, keys, days, 1))
    score_or_null = when(col("recent_90d") >= min_recent, col("risk_score"))
    return scored.withColumn("risk_score", score_or_null).select(*keys, *MEASURES)


def find_risk_drivers(
    complaints: DataFrame,
    dimensions: Sequence[str] = ("company", "state"),
    n: int = 5,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return the top ``n`` contributors to growth for each emerging risk and dimension."""
    end_date = get_latest_received_date(complaints)
    period_complaints = with_derived_columns(
        _filter_comparison_periods(complaints, end_date, days), "is_timely"
    )
    eligible_groups = _count_periods(
        period_complaints, RISK_KEYS, end_date, days
    ).filter(f"recent_90d >= {MIN_RECENT}")
    # A struct join key is null-safe for missing issues. The limit bounds the broadcast size.
    top_risks = (
        score_groups(eligible_groups)
        .orderBy(*risk_order())
        .limit(TOP_N_RISKS)
        .select(
            struct(*RISK_KEYS).alias("pair"), col("recent_90d").alias("pair_recent")
        )
    )
    unpivoted = (
        period_complaints.withColumn("pair", struct(*RISK_KEYS))
        .join(broadcast(top_risks), "pair")
        .unpivot(
            [*RISK_KEYS, "pair_recent", "date_received", "is_timely"],
            list(dimensions),
            "dimension",
            "value",
        )
    )
    counts = (
        _count_periods(
            unpivoted, [*RISK_KEYS, "pair_recent", "dimension", "value"], end_date, days
        )
        .filter("recent_90d > 0")
        .withColumn("increase", expr("recent_90d - prior_90d"))
    )
    return top_per_group(
        counts, [*RISK_KEYS, "dimension"], [desc("increase"), "value"], n
    ).selectExpr(
        *RISK_KEYS,
        "dimension",
        "position",
        "value",
        "recent_90d",
        "prior_90d",
        "increase",
        "recent_90d / pair_recent AS recent_share",
    )


def build_risk_score_history(
    complaints: DataFrame,
    days: int = PERIOD_DAYS,
    min_recent: int = MIN_RECENT,
    limit: int = TOP_N_RISKS,
) -> DataFrame:
    """Build monthly snapshots of the risk ranking, including each pair's previous position.

    Each snapshot is as of the month's last day with complaints. The table is scanned once and
    aggregated to daily counts. Each day is then joined only to the few month ends whose periods
    can include it, which avoids a cost quadratic in the length of the history.
    """
    daily_counts = materialize(
        with_derived_columns(complaints, "is_timely")
        .groupBy(*RISK_KEYS, "date_received", "is_timely")
        .agg(count("*").alias("complaints"))
    )
    month = trunc("date_received", "month")
    # One row per calendar month, so the result is small enough to collect and broadcast.
    months = sorted(daily_counts.groupBy(month).agg(F.max("date_received")).collect())
    month_ends = create_local_df(
        complaints.sparkSession,
        [(*row, snapshot_index) for snapshot_index, row in enumerate(months)],
        "month DATE, as_of_date DATE, edition INT",
    )

    last_affected_month = trunc(date_add("date_received", 2 * days - 1), "month")
    month_offsets = sequence(
        lit(0), months_between(last_affected_month, month).cast("int")
    )
    daily_by_snapshot = (
        daily_counts.withColumn("months_ahead", explode(month_offsets))
        .withColumn("month", add_months(month, "months_ahead"))
        .join(broadcast(month_ends), "month")
    )
    keys = ["edition", "as_of_date", *RISK_KEYS]
    counts = _count_periods(
        daily_by_snapshot, keys, col("as_of_date"), days, "complaints"
    )
    eligible_groups = materialize(counts.filter(col("recent_90d") >= min_recent))
    max_recent = eligible_groups.groupBy("edition").agg(
        F.max("recent_90d").alias("busiest")
    )
    scored = _with_measures(eligible_groups.join(max_recent, "edition"))

    history_window = Window.partitionBy(*RISK_KEYS).orderBy("edition")
    in_previous_snapshot = lag("edition").over(history_window) == col("edition") - 1
    return top_per_group(scored, ["edition"], risk_order(), limit).select(
        "as_of_date",
        *RISK_KEYS,
        *MEASURES,
        "position",
        when(in_previous_snapshot, lag("position").over(history_window)).alias(
            "previous_position"
        ),
    )
