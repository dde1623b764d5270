"""Streaming jobs that run until all available files in the data directory are processed."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.plans.maintenance import clone_table
from plaintscope.plans.training import train_model
from plaintscope.queries.deliveries import with_was_stored
from plaintscope.queries.samples import SAMPLE_SIZES
from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import new_scratch_path
from plaintscope.schema import FIELDS, TABLE_FIELDS
from plaintscope.sources.catalog import get_table_path
from plaintscope.sources.files import read_parquet
from plaintscope.sources.tables import read_table
from plaintscope.sources.versioned import VersionedTable
from plaintscope.streaming import reports, scoring, tables
from plaintscope.streaming.source import FileStreamSource


def _init_stream_job(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[FileStreamSource, str, str]:
    """Return a stream source with a new checkpoint, an output path and an auxiliary data path."""
    output_dir = new_scratch_path(spark, "stream")
    source = FileStreamSource(
        get_table_path(data_dir, table_name), join(output_dir, "checkpoint")
    )
    return source, join(output_dir, "result"), join(output_dir, "side")


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they arrive and return the table with each record's ``archive_id``."""
    source, target_path, rejected_path = _init_stream_job(
        spark, data_dir, "complaint_archives"
    )
    tables.ingest_archives(spark, source, target_path, rejected_path).awaitTermination()
    return read_table(spark, target_path).selectExpr(*TABLE_FIELDS, "archive_id")


def stream_upsert_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming updates into a copy of the table and return the changed rows."""
    source, target_path, quarantine_path = _init_stream_job(
        spark, data_dir, "complaint_updates"
    )
    table = clone_table(spark, get_table_path(data_dir, "complaints"), target_path)
    tables.upsert_updates(
        spark, source, target_path, quarantine_path
    ).awaitTermination()
    return with_was_stored(
        table.read().filter("update_id IS NOT NULL"), data_dir
    ).selectExpr(
        *FIELDS, "update_id", "if(was_stored, 'replaced', 'inserted') AS change"
    )


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume and untimely rate from the update stream, accounting for revisions."""
    source, target_path, _ = _init_stream_job(spark, data_dir, "complaint_updates")
    reports.monthly_trends(spark, source, target_path).awaitTermination()
    return VersionedTable(spark, target_path).read()


def stream_emerging_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the risk ranking of the stored complaints as updates arrive."""
    source, target_path, _ = _init_stream_job(spark, data_dir, "complaint_updates")
    complaints_path = get_table_path(data_dir, "complaints")
    reports.emerging_risks(
        spark, source, target_path, complaints_path
    ).awaitTermination()
    return VersionedTable(spark, target_path).read()


def stream_stable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hash samples of the update stream, keeping each complaint's latest version."""
    source, target_path, _ = _init_stream_job(spark, data_dir, "complaint_updates")
    columns = ("date_received", "product", "company", "company_response")
    query = tables.maintain_sample(
        spark, source, target_path, SAMPLE_SIZES, ["complaint_id", *columns]
    )
    query.awaitTermination()
    sample_df = VersionedTable(spark, target_path).read()
    return sample_df.select(
        "max_rows", "complaint_id", "sample_key", "update_id", *columns
    )


def stream_score_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed complaint version with the saved relief model, writing exactly once."""
    source, target_path, model_path = _init_stream_job(
        spark, data_dir, "complaint_updates"
    )
    train_model(spark, get_table_path(data_dir, "complaints"), model_path)
    scoring.score_updates(spark, source, model_path, target_path).awaitTermination()
    return read_parquet(spark, target_path, scoring.SCORE_SCHEMA)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count versions, complaints, invalid rows and late arrivals by revision date and product."""
    source, target_path, _ = _init_stream_job(spark, data_dir, "complaint_updates")
    reports.daily_activity(spark, source, target_path).awaitTermination()
    return VersionedTable(spark, target_path).read()
