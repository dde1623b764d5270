"""Ingestion, cleaning and data quality queries for fetched archives and raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import cleaning, quality
from plaintscope.operators.dashboard import DASHBOARD_COLUMNS
from plaintscope.plans import ingest, landing
from plaintscope.plans.stages import StagedRun
from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import new_scratch_path
from plaintscope.schema import DERIVED_FIELDS, TABLE_FIELDS
from plaintscope.sources import archives, files, tables
from plaintscope.sources.catalog import load, get_table_path


def land_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each valid archive once to a landing directory and return each fetch's status."""
    source_path = get_table_path(data_dir, "complaint_archives")
    return landing.land_archives(
        spark, source_path, new_scratch_path(spark, "landing")
    ).drop("landed_name")


def read_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from all archives into a common schema and report unreadable archives."""
    output_dir = new_scratch_path(spark, "archives")
    archives_df = load(spark, data_dir, "complaint_archives")
    unpacked = archives.unpack_archives(archives_df, join(output_dir, "unpacked"))
    ingest.report_rejected(unpacked, join(output_dir, ingest.REJECTED_ARCHIVES))
    return unpacked.records()


def conform_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the renamed, missing and unknown columns of each archive."""
    return archives.conform_headers(load(spark, data_dir, "complaint_archives"))


def unzip_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archives' records as one raw feed in source order, ready for the feed audits."""
    output_dir = new_scratch_path(spark, "feed")
    source_path = get_table_path(data_dir, "complaint_archives")
    return ingest.unzip_to_feed(
        spark, source_path, join(output_dir, "feed"), join(output_dir, "rejected")
    )


def parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed row's id and dates, and flag whether all required fields are present."""
    return cleaning.parse_fields(load(spark, data_dir, "complaint_feed")).select(
        "feed_row",
        "complaint_id",
        "date_received",
        "date_sent_to_company",
        "product",
        "company",
        cleaning.is_complete().alias("complete"),
    )


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate the feed without applying a date filter."""
    return cleaning.clean_feed(load(spark, data_dir, "complaint_feed"))


def received_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned feed complaints received since ``START_DATE``."""
    return cleaning.clean_feed(
        load(spark, data_dir, "complaint_feed"), cleaning.START_DATE
    )


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive month, routing delay, timeliness and narrative indicators for stored complaints."""
    complaints_df = load(spark, data_dir, "complaints")
    return cleaning.with_derived_columns(complaints_df).select(
        "complaint_id", *DERIVED_FIELDS
    )


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed rows dropped by ingestion and return the first rule each one fails."""
    rejected_df = quality.quarantine_rows(load(spark, data_dir, "complaint_feed"))
    return files.write_parquet(
        rejected_df, new_scratch_path(spark, "quarantine")
    ).selectExpr(
        "feed_row",
        "source_file",
        "parsed_id AS complaint_id",
        "reason",
        "first_feed_row",
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate ids in the feed, distinguishing exact duplicates from conflicts."""
    return quality.summarize_duplicate_keys(load(spark, data_dir, "complaint_feed"))


def validate_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report of validation failures by rule and export file."""
    failures_df = quality.validate_feed(load(spark, data_dir, "complaint_feed"))
    return files.write_report_csv(failures_df, new_scratch_path(spark, "validation"))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality, length and most frequent value of each raw column."""
    return quality.profile_columns(load(spark, data_dir, "complaint_feed"))


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed's ingestion audit profile and return its metrics."""
    source_path = get_table_path(data_dir, "complaint_feed")
    profile_df = ingest.profile_feed(
        spark, source_path, new_scratch_path(spark, "profile")
    )
    return profile_df.drop("source", "source_url", "pipeline_run_utc", "sample_method")


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored complaints as sorted gzip CSV, and read the export back."""
    path = new_scratch_path(spark, "export")
    files.write_clean_csv(load(spark, data_dir, "complaints"), path)
    return files.read_clean_csv(spark, path)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complaints partitioned by month, and read back only the dashboard columns."""
    path = new_scratch_path(spark, "table")
    tables.write_table(load(spark, data_dir, "complaints"), path)
    return tables.read_table(spark, path, ["complaint_id", *DASHBOARD_COLUMNS])


def build_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full ingestion pipeline on zipped exports and return the sampled table it writes."""
    source_path = get_table_path(data_dir, "complaint_archives")
    sample_df = ingest.build_dataset(
        spark, source_path, new_scratch_path(spark, "dataset")
    )
    return sample_df.selectExpr(*TABLE_FIELDS)


def build_full_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every eligible complaint in the feed and return monthly control totals."""
    output_dir = new_scratch_path(spark, "full-table")
    source_path = get_table_path(data_dir, "complaint_feed")
    return ingest.build_full_table(
        spark, source_path, join(output_dir, "table"), join(output_dir, "quarantine")
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the build, analyze, model and report stages and return each output's row count."""
    source_path = get_table_path(data_dir, "complaint_archives")
    return StagedRun(spark, source_path, new_scratch_path(spark, "stages")).run()
