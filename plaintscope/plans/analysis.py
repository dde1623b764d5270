"""Jobs that publish reports from the stored table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plaintscope.functions.dates import DateLike
from plaintscope.model.evaluation import METRICS
from plaintscope.operators import dashboard, forecast, preview, reports, risk
from plaintscope.runtime.filesystem import PathType, exists, join
from plaintscope.runtime.session import run_concurrently
from plaintscope.schema import VIEW_SCHEMA
from plaintscope.sources import files
from plaintscope.sources.tables import read_table
from plaintscope.sources.versioned import VersionedTable

RISKS = "emerging_risks"
OVERVIEW = "overview"
CSV_REPORTS = {
    "monthly_product_trends": reports.monthly_product_trends,
    "company_response_scorecard": reports.company_response_scorecard,
    "state_product_mix": reports.state_product_mix,
    RISKS: risk.emerging_risks,
}

_RISKS_SCHEMA = """product STRING, issue STRING, recent_90d BIGINT, prior_90d BIGINT,
    growth_pct DOUBLE, untimely_pct DOUBLE, risk_score DOUBLE"""
_METRICS_SCHEMA = ", ".join(f"{name} DOUBLE" for name in METRICS)


def run_reports(
    spark: SparkSession, table: PathType, out: PathType
) -> dict[str, DataFrame]:
    """Write the four sorted CSV reports and the JSON overview to ``out/<name>``."""
    complaints = read_table(spark, table)

    def publish(name: str) -> DataFrame:
        if name == OVERVIEW:
            return files.write_summary_json(
                reports.overview(complaints), join(out, name)
            )
        return files.write_report_csv(CSV_REPORTS[name](complaints), join(out, name))

    names = [*CSV_REPORTS, OVERVIEW]
    return dict(
        zip(names, run_concurrently(spark, *(partial(publish, name) for name in names)))
    )


def forecast_volume(spark: SparkSession, table: PathType, out: PathType) -> DataFrame:
    """Write weekly ``forecasts`` by company and product, and their ``backtest_errors``."""
    forecasts = forecast.forecast_volume(read_table(spark, table))
    forecasts = files.write_parquet(forecasts, join(out, "forecasts"))
    files.write_report_csv(
        forecast.backtest_errors(forecasts), join(out, "backtest_errors")
    )
    return forecasts


def build_preview(
    spark: SparkSession,
    table: PathType,
    risks: PathType,
    metrics: PathType,
    path: PathType,
) -> DataFrame:
    """Write the preview chart data from the table, a saved risk report and saved metrics."""
    charts = preview.build_preview_charts(
        read_table(spark, table),
        files.read_report_csv(spark, risks, _RISKS_SCHEMA),
        files.read_summary_json(spark, metrics, _METRICS_SCHEMA),
    )
    return files.write_report_csv(charts, path)


def write_cards(
    spark: SparkSession,
    profile: PathType,
    overview: PathType,
    metrics: PathType,
    path: PathType,
) -> DataFrame:
    """Write the preview KPI cards from the three saved JSON summaries."""
    cards = preview.build_kpi_cards(
        files.read_summary_json(spark, profile, "rows_scanned BIGINT"),
        files.read_summary_json(spark, overview, "companies BIGINT, timely_pct DOUBLE"),
        files.read_summary_json(spark, metrics, _METRICS_SCHEMA),
    )
    return files.write_report_csv(cards.orderBy("position"), path)


def write_selection_panels(
    spark: SparkSession,
    table: PathType,
    path: PathType,
    products: Sequence[str] = (),
    states: Sequence[str] = (),
    date_range: Sequence[DateLike] = (),
) -> DataFrame:
    """Write the dashboard panels filtered by product, state and date range."""
    filtered = dashboard.filter_view(
        read_table(spark, table), products, states, date_range
    )
    return files.write_parquet(dashboard.build_selection_panels(filtered), path)


def refresh_dashboard(
    spark: SparkSession,
    table: PathType,
    views: PathType,
    out: PathType,
    metrics: PathType | None = None,
) -> dict[str, DataFrame]:
    """Publish ``panels`` for every saved view, plus filter options and risks for the full table.

    If model ``metrics`` have been saved, their ``model_summary`` is published too. Each output is
    a :class:`VersionedTable` under ``out``, so a dashboard can keep reading during the refresh.
    """
    complaints = read_table(spark, table)
    saved_views = files.read_parquet(spark, views, VIEW_SCHEMA)
    builders = {
        "panels": partial(dashboard.build_dashboard_panels, complaints, saved_views),
        "filter_options": partial(dashboard.filter_options, complaints),
        RISKS: partial(risk.emerging_risks, complaints),
    }
    if metrics is not None and exists(spark, metrics):
        summary_schema = "test_rows BIGINT, roc_auc DOUBLE, f1 DOUBLE"
        builders["model_summary"] = partial(
            files.read_summary_json, spark, metrics, summary_schema
        )

    def publish(name: str) -> DataFrame:
        output_table = VersionedTable(spark, join(out, name))
        output_table.replace(builders[name]())
        return output_table.read()

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(publish, name) for name in builders)),
        )
    )
