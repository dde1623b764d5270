"""Queries for each saved view's dashboard panels and for the one-page summary charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from plaintscope.model.evaluation import compute_latest_version_metrics
from plaintscope.operators import dashboard, preview, reports
from plaintscope.operators.cleaning import with_derived_columns
from plaintscope.operators.dashboard import DASHBOARD_COLUMNS, VIEW_KEYS
from plaintscope.operators.risk import emerging_risks
from plaintscope.plans import analysis
from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import materialize, new_scratch_path
from plaintscope.runtime.session import run_concurrently
from plaintscope.sources import files
from plaintscope.sources.catalog import load, get_table_path


def _load_view_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    complaints_df = with_derived_columns(load(spark, data_dir, "complaints"))
    return dashboard.select_views(
        complaints_df, load(spark, data_dir, "dashboard_views")
    )


def _load_latest_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions_df = load(spark, data_dir, "prediction_log")
    complaints_df = load(spark, data_dir, "complaints")
    return compute_latest_version_metrics(predictions_df, complaints_df)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products, states and date range available in the dashboard filters."""
    return dashboard.filter_options(load(spark, data_dir, "complaints"))


def filter_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard columns for the complaints matching each saved view."""
    return _load_view_complaints(spark, data_dir).select(
        "view_id", "complaint_id", *DASHBOARD_COLUMNS
    )


def view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four KPIs for each saved view."""
    return dashboard.view_kpis(
        _load_view_complaints(spark, data_dir), load(spark, data_dir, "dashboard_views")
    )


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly complaint volume for each saved view."""
    return dashboard.monthly_volume(
        _load_view_complaints(spark, data_dir), by=VIEW_KEYS
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12 most frequent products and issues for each saved view."""
    return dashboard.top_values(_load_view_complaints(spark, data_dir), by=VIEW_KEYS)


def top_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's top 25 companies by complaint count, with timely response rates."""
    return dashboard.top_companies(_load_view_complaints(spark, data_dir), by=VIEW_KEYS)


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard datasets and return the panels for all saved views."""
    table_path = get_table_path(data_dir, "complaints")
    views_path = get_table_path(data_dir, "dashboard_views")
    outputs = analysis.refresh_dashboard(
        spark, table_path, views_path, new_scratch_path(spark, "dashboard")
    )
    return outputs["panels"]


def leading_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top seven products by complaint count."""
    return preview.build_top_products_chart(load(spark, data_dir, "complaints"))


def leading_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data for the top seven emerging risks."""
    return preview.build_top_risks_chart(
        emerging_risks(load(spark, data_dir, "complaints"))
    )


def preview_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary KPI cards: rows scanned, companies, timeliness and model quality."""
    profile_df = load(spark, data_dir, "complaint_feed").agg(
        count("*").alias("rows_scanned")
    )
    overview_df, metrics_df = run_concurrently(
        spark,
        lambda: materialize(reports.overview(load(spark, data_dir, "complaints"))),
        lambda: _load_latest_model_metrics(spark, data_dir),
    )
    return preview.build_kpi_cards(profile_df, overview_df, metrics_df)


def build_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the emerging risks and the latest logged model's metrics, then the summary charts."""
    output_dir = new_scratch_path(spark, "preview")
    risks_path, metrics_path, charts_path = (
        join(output_dir, name) for name in ("risks", "metrics", "charts")
    )
    complaints_df = load(spark, data_dir, "complaints")
    run_concurrently(
        spark,
        lambda: files.write_summary_json(
            _load_latest_model_metrics(spark, data_dir), metrics_path
        ),
        lambda: files.write_report_csv(emerging_risks(complaints_df), risks_path),
    )
    return analysis.build_preview(
        spark,
        get_table_path(data_dir, "complaints"),
        risks_path,
        metrics_path,
        charts_path,
    )
