"""Reports on volume, timeliness, routing and exposure."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from plaintscope.operators import exposure, reports, routing, sketches, volume
from plaintscope.plans import adhoc, analysis
from plaintscope.runtime.scratch import new_scratch_path
from plaintscope.sources.catalog import load, get_table_path
from plaintscope.sources.files import write_parquet

# The two grouping columns, count column and primary metric of each published report.
_REPORT_SUMMARY_COLUMNS = {
    "monthly_product_trends": ("year_month", "product", "complaints", "untimely_pct"),
    "company_response_scorecard": ("company", "NULL", "complaints", "timely_pct"),
    "state_product_mix": ("state", "product", "complaints", "NULL"),
    "emerging_risks": ("product", "issue", "recent_90d", "risk_score"),
    "overview": ("NULL", "NULL", "complaints", "timely_pct"),
}


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary metrics for the full table."""
    return reports.overview(load(spark, data_dir, "complaints"))


def monthly_product_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and untimely response rate by product."""
    return reports.monthly_product_trends(load(spark, data_dir, "complaints"))


def monthly_product_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and timely response rate by product."""
    return reports.compute_monthly_product_timeliness(
        load(spark, data_dir, "complaints")
    )


def company_response_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeliness, routing delay and narrative share for companies with 100+ complaints."""
    return reports.company_response_scorecard(load(spark, data_dir, "complaints"))


def company_routing_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeliness and routing delay for companies with 100+ complaints."""
    return reports.build_company_routing_scorecard(load(spark, data_dir, "complaints"))


def state_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by state and product."""
    return reports.state_product_mix(load(spark, data_dir, "complaints"))


def top_issues_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issues in the top five ranks for each product, including ties."""
    return reports.top_issues_per_product(load(spark, data_dir, "complaints"))


def volume_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints for each high-volume combination of product, issue, company and state."""
    return volume.compute_volume_drivers(load(spark, data_dir, "complaints"))


def daily_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily complaints per company and flag spikes above its recent baseline."""
    return volume.detect_daily_volume_spikes(load(spark, data_dir, "complaints"))


def forecast_complaint_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write four-week forecasts by company and product, and a backtest on the last four weeks."""
    table_path = get_table_path(data_dir, "complaints")
    return analysis.forecast_volume(
        spark, table_path, new_scratch_path(spark, "forecast")
    )


def exposure_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly complaints per 100,000 accounts by company and product."""
    filings_df = load(spark, data_dir, "company_exposure")
    return exposure.compute_exposure_adjusted_rates(
        load(spark, data_dir, "complaints"), filings_df
    )


def market_share_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's share of a product's recent complaints with its share of accounts."""
    filings_df = load(spark, data_dir, "company_exposure")
    return exposure.compute_market_share_index(
        load(spark, data_dir, "complaints"), filings_df
    )


def routing_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and tail percentiles of routing delay for scorecard companies."""
    return routing.compute_routing_delay_percentiles(
        load(spark, data_dir, "complaints")
    )


def routing_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of complaints not yet forwarded, by product."""
    return routing.compute_routing_backlog(load(spark, data_dir, "complaints"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per month and product, then estimate distinct counts at every rollup level."""
    sketches_df = sketches.build_coverage_sketches(load(spark, data_dir, "complaints"))
    return sketches.estimate_coverage(
        write_parquet(sketches_df, new_scratch_path(spark, "sketches"))
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of routing delay and narrative length by product."""
    return sketches.approx_quantiles(load(spark, data_dir, "complaints"))


def approx_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company, product, issue and state combinations with at least 0.1% of all complaints."""
    return sketches.approx_top_drivers(load(spark, data_dir, "complaints"))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five standard reports and return the summary columns of every written row."""
    table_path = get_table_path(data_dir, "complaints")
    reports_by_name = analysis.run_reports(
        spark, table_path, new_scratch_path(spark, "reports")
    )
    summary_dfs = (
        reports_by_name[name].selectExpr(f"'{name}'", *columns)
        for name, columns in _REPORT_SUMMARY_COLUMNS.items()
    )
    output_columns = ("report", "group_1", "group_2", "complaints", "measure")
    return reduce(DataFrame.union, summary_dfs).toDF(*output_columns)


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the default SQL script and return every row of its output reports as JSON."""
    table_path = get_table_path(data_dir, "complaints")
    reports_by_name = adhoc.run_script(
        spark, table_path, adhoc.load_default_script(), new_scratch_path(spark, "adhoc")
    )
    json_dfs = (
        report_df.select(
            lit(name).alias("report"), to_json(struct("*")).alias("record")
        )
        for name, report_df in reports_by_name.items()
    )
    return reduce(DataFrame.union, json_dfs)
