"""End-to-end table lifecycle: build, overwrite, upsert, publish and apply retention."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from plaintscope.model.evaluation import compute_latest_version_metrics
from plaintscope.model.labels import OPEN_RESPONSE
from plaintscope.operators.risk import emerging_risks
from plaintscope.plans import analysis, maintenance
from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import new_scratch_path
from plaintscope.runtime.session import run_concurrently
from plaintscope.sources import files
from plaintscope.sources.catalog import load, get_table_path
from plaintscope.sources.tables import register_view, write_table

CARD_PRODUCTS = ("Revolving card account", "Stored-value card")
SELECTED_DATES = ("2025-11-17", "2026-08-11")


def _aggregate_by_month(df: DataFrame) -> DataFrame:
    return df.groupBy("year_month").agg(
        count("*").alias("complaints"),
        F.sum("is_timely").alias("timely"),
        count_if(col("company_response") == OPEN_RESPONSE).alias("awaiting"),
    )


def publish_current_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the merged table and return monthly counts via Parquet, SQL, selection and report."""
    output_dir = new_scratch_path(spark, "publish")
    table_path, published_path, risks_path, metrics_path = (
        join(output_dir, name) for name in ("table", "published", "risks", "metrics")
    )
    maintenance.clone_table(spark, get_table_path(data_dir, "complaints"), table_path)
    write_table(load(spark, data_dir, "complaints"), table_path)
    updates_path = get_table_path(data_dir, "complaint_updates")
    predictions_df = load(spark, data_dir, "prediction_log")
    current_df = maintenance.upsert_updates(
        spark, updates_path, table_path, join(output_dir, "aside"), rewrite=True
    )

    panels_df, *_ = run_concurrently(
        spark,
        lambda: analysis.write_selection_panels(
            spark,
            table_path,
            join(output_dir, "selection"),
            CARD_PRODUCTS,
            date_range=SELECTED_DATES,
        ),
        lambda: maintenance.publish_table(spark, table_path, published_path),
        lambda: files.write_report_csv(emerging_risks(current_df), risks_path),
        lambda: files.write_summary_json(
            compute_latest_version_metrics(predictions_df, current_df), metrics_path
        ),
    )
    charts_df = analysis.build_preview(
        spark, table_path, risks_path, metrics_path, join(output_dir, "preview")
    )
    register_view(spark, table_path)
    maintenance.apply_retention(spark, table_path)

    month_expr = "label AS year_month"
    counts_by_reader = {
        "files": _aggregate_by_month(spark.read.parquet(published_path)),
        "sql": _aggregate_by_month(spark.sql("SELECT * FROM complaints")),
        "selection": panels_df.filter("panel = 'trend'").selectExpr(
            month_expr, "complaints"
        ),
        "report": charts_df.filter("panel = 'monthly'").selectExpr(
            month_expr, "bigint(value) complaints"
        ),
    }
    tagged_dfs = (
        df.selectExpr(f"'{name}' AS reader", "*")
        for name, df in counts_by_reader.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
