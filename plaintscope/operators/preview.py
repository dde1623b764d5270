"""Chart tables for the one-page summary. Each has the columns ``position, label, value``.

Bar charts are drawn from the bottom up, so the top-ranked item takes the last position.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    count,
    desc,
    lit,
    replace,
    row_number,
    substring,
)

from plaintscope.functions.text import words
from plaintscope.operators.dashboard import monthly_volume
from plaintscope.operators.risk import risk_order

MAX_BARS = 7
MAX_PRODUCT_WORDS = 3
MAX_ISSUE_CHARS = 30

# Display labels for product names that are too long for a chart axis.
SUMMARY_PRODUCT_NAMES = {
    "Consumer file keeping or other personal record services": "Consumer file keeping",
}
SHORT_PRODUCT_NAMES = {
    **SUMMARY_PRODUCT_NAMES,
    "Credit reporting or other personal consumer reports": "Credit reporting",
}

# The model metrics in chart order, with their captions.
METRIC_CAPTIONS = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall",
    "f1": "F1",
    "roc_auc": "ROC AUC",
}


def _build_chart(
    points: DataFrame, order_by: Sequence[Column | str], label: Column, value_col: str
) -> DataFrame:
    """Build a numbered chart table from a small input: a few bars, or one point per month."""
    return points.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"),
        label.alias("label"),
        col(value_col).cast("double").alias("value"),
    )


def build_monthly_volume_chart(complaints: DataFrame) -> DataFrame:
    """Build the chart of complaint volume by month."""
    return _build_chart(
        monthly_volume(complaints), ["year_month"], col("year_month"), "complaints"
    )


def build_top_products_chart(
    complaints: DataFrame,
    n: int = MAX_BARS,
    short_names: Mapping[str, str] = SHORT_PRODUCT_NAMES,
) -> DataFrame:
    """Build the chart of the top ``n`` products by volume. Names are shortened after counting."""
    counts = complaints.groupBy("product").agg(count("*").alias("complaints"))
    top_products = counts.orderBy(desc("complaints"), "product").limit(n)
    label = col("product")
    for name, short_name in short_names.items():
        label = replace(label, lit(name), lit(short_name))
    return _build_chart(
        top_products, ["complaints", desc("product")], label, "complaints"
    )


def build_top_risks_chart(risks: DataFrame, n: int = MAX_BARS) -> DataFrame:
    """Build the chart of a risk report's top ``n`` rows. The label is null if the issue is null."""
    label = concat(
        array_join(F.slice(words("product"), 1, MAX_PRODUCT_WORDS), " "),
        lit(" \N{EM DASH} "),
        substring("issue", 1, MAX_ISSUE_CHARS),
    )
    top_risks = risks.orderBy(*risk_order()).limit(n)
    return _build_chart(
        top_risks, ["risk_score", desc("product"), desc("issue")], label, "risk_score"
    )


def build_metrics_chart(metrics: DataFrame) -> DataFrame:
    """Build the chart of the five evaluation metrics from a one-row model summary."""
    bar_exprs = (
        f"struct({position} AS position, '{caption}' AS label, double({name}) AS value)"
        for position, (name, caption) in enumerate(METRIC_CAPTIONS.items(), start=1)
    )
    return metrics.selectExpr(f"inline(array({', '.join(bar_exprs)}))")


def build_kpi_cards(
    profile: DataFrame, overview: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Build the four KPI cards above the charts from one-row ingest, table and model summaries."""
    cards = (
        (profile, "rows_scanned", "Rows scanned"),
        (overview, "companies", "Companies"),
        (overview, "timely_pct", "Timely, in percent"),
        (metrics, "roc_auc", METRIC_CAPTIONS["roc_auc"]),
    )
    card_dfs = (
        summary.selectExpr(str(position), f"'{caption}'", f"double({name})")
        for position, (summary, name, caption) in enumerate(cards, start=1)
    )
    return reduce(DataFrame.union, card_dfs).toDF("position", "label", "value")


def build_preview_charts(
    complaints: DataFrame, risks: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Union all four charts into one table, with a ``panel`` column identifying each chart."""
    charts = {
        "monthly": build_monthly_volume_chart(complaints),
        "products": build_top_products_chart(
            complaints, short_names=SUMMARY_PRODUCT_NAMES
        ),
        "risks": build_top_risks_chart(risks),
        "model": build_metrics_chart(metrics),
    }
    panels = (
        chart.selectExpr(f"'{name}' AS panel", "*") for name, chart in charts.items()
    )
    return reduce(DataFrame.unionByName, panels)
