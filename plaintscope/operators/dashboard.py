"""Dashboard filters and panels.

Each panel function aggregates its input rows. Pass it the output of :func:`filter_view` for a
single selection, or the output of :func:`select_views` with ``by=VIEW_KEYS`` to compute all saved
views in a single scan.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, trunc

from plaintscope.functions.dates import DateLike, year_month
from plaintscope.functions.rounding import percent
from plaintscope.operators.cleaning import (
    received_since,
    filter_received_until,
    with_derived_columns,
)
from plaintscope.operators.keyed import top_per_group
from plaintscope.operators.lookup import lookup_join
from plaintscope.operators.ordered import with_running_totals
from plaintscope.runtime.scratch import materialize

VIEW_KEYS = ("view_id",)
DASHBOARD_COLUMNS = (
    "date_received",
    "year_month",
    "product",
    "issue",
    "company",
    "state",
    "submitted_via",
    "is_timely",
    "has_narrative",
)

TOP_N_VALUES = 12
TOP_N_COMPANIES = 25
COMPANY_MIN_COMPLAINTS = 25

_PERIOD_DAYS = 32
_PERIOD_BUCKETS = 256


def filter_options(complaints: DataFrame) -> DataFrame:
    """Return filter options: distinct products and states with sort positions, and date bounds."""
    date_bounds = complaints.groupBy("product", "state").agg(
        F.min("date_received").cast("string").alias("min_date"),
        F.max("date_received").cast("string").alias("max_date"),
    )
    # Group products and states by value, but aggregate each date field to a single value.
    options = (
        date_bounds.unpivot([], date_bounds.columns, "field", "value")
        .filter("value IS NOT NULL")
        .groupBy("field", expr("if(field IN ('product', 'state'), value, NULL)"))
        .agg(expr("if(field = 'max_date', max(value), min(value)) AS value"))
        .selectExpr("field", "value", "1 AS choices")
    )
    ranked_options = with_running_totals(options, ["field"], "value", ["choices"])
    return ranked_options.selectExpr(
        "field", "value", "int(choices_so_far) AS position"
    )


def filter_view(
    complaints: DataFrame,
    products: Sequence[str | None] | None = (),
    states: Sequence[str | None] | None = (),
    date_range: Sequence[DateLike] = (),
) -> DataFrame:
    """Filter complaints by product, state and date, ignoring empty lists and incomplete ranges."""
    if products:
        complaints = complaints.filter(col("product").isin(list(products)))
    if states:
        complaints = complaints.filter(col("state").isin(list(states)))
    bounds = [day for day in date_range if day is not None]
    if len(bounds) == 2:
        complaints = filter_received_until(
            received_since(complaints, bounds[0]), bounds[1]
        )
    return complaints


def select_views(complaints: DataFrame, views: DataFrame) -> DataFrame:
    """Return one row per complaint and matching saved view, tagged with its ``view_id``.

    Each complaint's product, state and period are join keys into :func:`build_view_index`, so this
    is an equi-join regardless of the number of views.
    """
    period_key = (
        f"'period:' || pmod(coalesce({_period('date_received')}, 0), {_PERIOD_BUCKETS})"
    )
    keyed_df = complaints.selectExpr(
        "*",
        f"explode(array('product:' || product, 'state:' || state, {period_key})) AS _entry",
    )
    return (
        lookup_join(
            keyed_df,
            build_view_index(views),
            "_entry",
            "inner",
            spread_by=["complaint_id"],
        )
        .filter("_states IS NULL OR array_contains(_states, state)")
        .filter("_from IS NULL OR date_received BETWEEN _from AND _to")
        .drop("_entry", "_states", "_from", "_to")
    )


def build_view_index(views: DataFrame) -> DataFrame:
    """Index each view by its products, falling back to its states and then its date periods.

    Periods wrap modulo the bucket count, capping the entries for long or unbounded date ranges.
    """
    normalized_views = views.withColumn(
        "_from", expr("if(date_to IS NULL, NULL, date_from)")
    )
    start_period = _period("_from")
    max_offset = f"greatest(least({_period('date_to')} - {start_period}, {_PERIOD_BUCKETS - 1}), 0)"
    join_keys = f"""CASE
        WHEN size(products) > 0 THEN transform(products, name -> 'product:' || name)
        WHEN size(states) > 0 THEN transform(states, name -> 'state:' || name)
        ELSE transform(
            sequence(0, {max_offset}),
            step -> 'period:' || pmod(coalesce({start_period}, 0) + step, {_PERIOD_BUCKETS}))
    END"""
    return normalized_views.selectExpr(
        f"explode(array_distinct({join_keys})) AS _entry",
        "view_id",
        "if(size(states) > 0, states, NULL) AS _states",
        "_from",
        "date_to AS _to",
    )


def _period(date_col: str) -> str:
    return f"floor(unix_date(date({date_col})) / {_PERIOD_DAYS})"


def _count_values(
    rows: DataFrame, fields: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Count complaints and timely responses per group, field and non-null value."""
    return (
        with_derived_columns(rows, "is_timely")
        .unpivot([*by, "is_timely"], list(fields), "field", "value")
        .filter("value IS NOT NULL")
        .groupBy(*by, "field", "value")
        .agg(count("*").alias("complaints"), F.sum("is_timely").alias("timely"))
    )


def _compute_kpis(counts: DataFrame, views: DataFrame | None) -> DataFrame:
    by = () if views is None else VIEW_KEYS
    if views is not None:
        counts = counts.unionByName(views.select(*by), allowMissingColumns=True)
    totals = counts.groupBy(*by).agg(
        expr("coalesce(sum(if(field = 'product', complaints, 0)), 0) AS complaints"),
        expr("sum(if(field = 'product', timely, 0)) AS timely"),
        expr("count_if(field = 'company') AS companies"),
        expr("count_if(field = 'product') AS products"),
    )
    timely_pct = percent("timely", "complaints", 1, half_even=True).alias("timely_pct")
    return totals.select(*by, "complaints", "companies", timely_pct, "products")


def _top_values(counts: DataFrame, n: int, by: Sequence[str]) -> DataFrame:
    return top_per_group(
        counts.drop("timely"), [*by, "field"], [desc("complaints"), "value"], n
    )


def _top_companies(
    counts: DataFrame, min_complaints: int, n: int, by: Sequence[str]
) -> DataFrame:
    eligible_df = counts.filter(f"field = 'company' AND complaints >= {min_complaints}")
    return top_per_group(eligible_df, by, [desc("complaints"), "value"], n).select(
        *by,
        col("value").alias("company"),
        "complaints",
        percent("timely", "complaints", half_even=True).alias("timely_pct"),
        "position",
    )


def view_kpis(rows: DataFrame, views: DataFrame | None = None) -> DataFrame:
    """Compute the four KPIs overall, or per view (including empty ones) if ``views`` is given."""
    by = () if views is None else VIEW_KEYS
    return _compute_kpis(_count_values(rows, ("company", "product"), by), views)


def monthly_volume(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count complaints per month received, in order. Months without complaints are omitted."""
    return (
        rows.groupBy(*by, trunc("date_received", "month").alias("month"))
        .agg(count("*").alias("complaints"))
        .select(*by, year_month("month").alias("year_month"), "complaints")
        .orderBy(*by, "year_month")
    )


def top_values(
    rows: DataFrame,
    fields: Sequence[str] = ("product", "issue"),
    n: int = TOP_N_VALUES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``n`` most frequent non-null values of each field."""
    return _top_values(_count_values(rows, fields, by), n, by)


def top_companies(
    rows: DataFrame,
    min_complaints: int = COMPANY_MIN_COMPLAINTS,
    n: int = TOP_N_COMPANIES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` companies by volume (at least ``min_complaints``) with timely rates."""
    return _top_companies(_count_values(rows, ("company",), by), min_complaints, n, by)


def build_dashboard_panels(complaints: DataFrame, views: DataFrame) -> DataFrame:
    """Build all panels for all saved views in one scan, with one row per view, panel and label."""
    return _build_panels(
        select_views(
            with_derived_columns(complaints, "year_month", "is_timely"), views
        ),
        views,
    )


def build_selection_panels(filtered_df: DataFrame) -> DataFrame:
    """Build all panels for one :func:`filter_view` result, with filters pushed down to the scan."""
    single_view = filtered_df.sparkSession.range(1).toDF(*VIEW_KEYS)
    tagged_df = with_derived_columns(filtered_df, "year_month").withColumn(
        *VIEW_KEYS, lit(0)
    )
    return _build_panels(tagged_df, single_view).drop(*VIEW_KEYS)


def _build_panels(filtered_df: DataFrame, views: DataFrame) -> DataFrame:
    fields = ("year_month", "product", "issue", "company")
    counts = materialize(_count_values(filtered_df, fields, VIEW_KEYS))

    trend = counts.filter("field = 'year_month'")
    top_values_df = _top_values(
        counts.filter("field IN ('product', 'issue')"), TOP_N_VALUES, VIEW_KEYS
    )
    companies = _top_companies(
        counts, COMPANY_MIN_COMPLAINTS, TOP_N_COMPANIES, VIEW_KEYS
    )
    panels = (
        trend.selectExpr("view_id", "'trend' AS panel", "value AS label", "complaints"),
        top_values_df.selectExpr(
            "view_id", "field AS panel", "value AS label", "complaints"
        ),
        companies.selectExpr(
            "view_id",
            "'company' AS panel",
            "company AS label",
            "complaints",
            "timely_pct",
        ),
        _compute_kpis(counts, views).withColumn("panel", lit("kpis")),
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), panels)
