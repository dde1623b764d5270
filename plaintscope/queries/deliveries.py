"""Incremental updates to the complaints table and its reports. Each query uses its own copy."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import lifecycle, revisions
from plaintscope.operators.cleaning import START_DATE, clean_feed
from plaintscope.plans import ingest, maintenance
from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import new_scratch_path
from plaintscope.schema import FIELDS
from plaintscope.sources.catalog import load, get_table_path
from plaintscope.sources.files import write_parquet


def with_was_stored(df: DataFrame, data_dir: str) -> DataFrame:
    """Add ``was_stored``: true if the id is in the original table, and null if it is new."""
    stored_df = load(df.sparkSession, data_dir, "complaints")
    stored_ids_df = stored_df.selectExpr("complaint_id", "true AS was_stored")
    return df.join(stored_ids_df, "complaint_id", "left")


def upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates and return the merged table with each row's source ``update_id``."""
    output_dir = new_scratch_path(spark, "upsert")
    table = maintenance.clone_table(
        spark, get_table_path(data_dir, "complaints"), join(output_dir, "table")
    )
    updates_path = get_table_path(data_dir, "complaint_updates")
    quarantine_path = join(output_dir, "quarantine")
    merged_df = maintenance.upsert_updates(
        spark, updates_path, table.path, quarantine_path, rewrite=True
    )
    return merged_df.selectExpr(*FIELDS, "update_id")


def append_new_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed complaints missing from the table and return every row with its origin."""
    target_path = new_scratch_path(spark, "append")
    maintenance.clone_table(spark, get_table_path(data_dir, "complaints"), target_path)
    complaints_df = ingest.append_new_complaints(
        spark, get_table_path(data_dir, "complaint_feed"), target_path
    )
    return with_was_stored(complaints_df, data_dir).selectExpr(
        "complaint_id",
        "date_received",
        "product",
        "company",
        "company_response",
        "if(was_stored, 'stored', 'inserted') AS origin",
    )


def reconcile_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the cleaned feed against the table and return added, changed and removed complaints."""
    export_df = clean_feed(load(spark, data_dir, "complaint_feed"), START_DATE)
    return revisions.reconcile(load(spark, data_dir, "complaints"), export_df)


def refresh_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the trend report, merge the updates, and rewrite only the affected months."""
    output_dir = new_scratch_path(spark, "trends")
    table_path = join(output_dir, "table")
    report_path = join(output_dir, "report")
    maintenance.clone_table(spark, get_table_path(data_dir, "complaints"), table_path)
    maintenance.save_monthly_trends(spark, table_path, report_path)
    updates_path = get_table_path(data_dir, "complaint_updates")
    return maintenance.refresh_monthly_trends(
        spark, updates_path, table_path, report_path
    )


def response_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each complaint's response status history, with a validity interval per status."""
    updates_df = load(spark, data_dir, "complaint_updates")
    history_df = revisions.build_response_history(
        load(spark, data_dir, "complaints"), updates_df
    )
    return write_parquet(history_df, new_scratch_path(spark, "history"))


def response_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and elapsed time of each response status transition."""
    updates_df = load(spark, data_dir, "complaint_updates")
    history_df = revisions.build_response_history(
        load(spark, data_dir, "complaints"), updates_df
    )
    return revisions.count_response_transitions(history_df)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the restatements caused by each daily update batch, by month and product."""
    updates_df = load(spark, data_dir, "complaint_updates")
    restatements_df = lifecycle.restatements(
        load(spark, data_dir, "complaints"), updates_df
    )
    return write_parquet(restatements_df, new_scratch_path(spark, "restatements"))


def intake_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each closed complaint's features as of intake, with its final outcome."""
    updates_df = load(spark, data_dir, "complaint_updates")
    snapshot_df = lifecycle.build_intake_snapshot(
        load(spark, data_dir, "complaints"), updates_df
    )
    return write_parquet(snapshot_df, new_scratch_path(spark, "intake"))


def time_to_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to close by product, accounting for complaints that are still open."""
    updates_df = load(spark, data_dir, "complaint_updates")
    return lifecycle.estimate_time_to_close(
        load(spark, data_dir, "complaints"), updates_df
    )
