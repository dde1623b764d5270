"""Ingestion jobs that load raw exports into the complaint table."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from plaintscope.functions.dates import DateLike
from plaintscope.functions.parsing import parse_id
from plaintscope.operators import cleaning, quality
from plaintscope.operators.cleaning import START_DATE
from plaintscope.operators.sampling import SAMPLE_ROWS, filter_by_sample_cutoff
from plaintscope.runtime.filesystem import PathType, to_qualified_uri, join
from plaintscope.runtime.scratch import materialize, temporary_dir
from plaintscope.runtime.session import run_concurrently
from plaintscope.schema import FEED_SCHEMA, FIELDS, REQUIRED_FIELDS
from plaintscope.sources import files
from plaintscope.sources.archives import (
    SOURCE_ORDER,
    UnpackedArchives,
    read_archives,
    unpack_archives,
)
from plaintscope.sources.tables import ComplaintTable, write_table

TABLE = "complaints_table"
EXPORT = "complaints_csv"
PROFILE = "data_profile"
REJECTED_ARCHIVES = "rejected_archives"

_PROFILE_COLUMNS = (
    "complaint_id",
    "date_received",
    "product",
    "company",
    "is_timely",
    "has_narrative",
)

_log = logging.getLogger(__name__)


def report_rejected(unpacked: UnpackedArchives, path: PathType) -> None:
    """Write a report of rejected archives and log a warning if there are any."""
    files.write_report_csv(unpacked.rejected().hint("rebalance"), path)
    if count := unpacked.rejected_count():
        _log.warning(
            "Skipped %d archive(s) without a readable CSV; see %s", count, path
        )


def _get_eligible_complaints(records: DataFrame, start: DateLike) -> DataFrame:
    return cleaning.clean_complaints(records, SOURCE_ORDER, start=start).drop(
        *SOURCE_ORDER
    )


def _write_complaints(
    unpacked: UnpackedArchives, path: PathType, start: DateLike, max_rows: int | None
) -> tuple[DataFrame, int]:
    """Write eligible complaints, sampling if needed. Return the table and eligible row count."""
    if max_rows is None or unpacked.record_count() <= max_rows:
        table_df = write_table(
            _get_eligible_complaints(unpacked.records(), start), path
        )
        return table_df, table_df.count()
    # Sample on IDs alone so that full rows are shuffled only for the sampled complaints.
    eligible_df = _get_eligible_complaints(unpacked.records(REQUIRED_FIELDS), start)
    ids_df = materialize(eligible_df.selectExpr("complaint_id AS parsed_id"))
    records = unpacked.records().withColumn("parsed_id", parse_id("complaint_id"))
    sample_df = filter_by_sample_cutoff(records, ids_df, max_rows, "parsed_id").drop(
        "parsed_id"
    )
    return write_table(_get_eligible_complaints(sample_df, start), path), ids_df.count()


def _write_profile(
    profile_df: DataFrame, source: PathType, max_rows: int | None, path: PathType
) -> DataFrame:
    sample_method = (
        "none" if max_rows is None else f"the {max_rows} lowest hashes of complaint_id"
    )
    summary_df = profile_df.select(
        lit(str(source)).alias("source"),
        lit(to_qualified_uri(profile_df.sparkSession, source)).alias("source_url"),
        lit(datetime.now(UTC).isoformat()).alias("pipeline_run_utc"),
        lit(sample_method).alias("sample_method"),
        "*",
    )
    return files.write_summary_json(summary_df, path)


def build_dataset(
    spark: SparkSession,
    source: PathType,
    out: PathType,
    start: DateLike = START_DATE,
    max_rows: int | None = SAMPLE_ROWS,
    *,
    strict: bool = False,
) -> DataFrame:
    """Build the complaint table, its CSV export and a data profile from zipped CSV exports.

    Keeps a deterministic sample of ``max_rows`` complaints received on or after ``start``, or all
    of them if ``max_rows`` is ``None``. Unknown source columns are stored in the ``extras`` map.
    Archives without a readable CSV are reported and skipped, or fail the job if ``strict`` is set.
    Returns the written table.
    """
    with temporary_dir(spark, "ingest") as temp_dir:
        unpacked = unpack_archives(
            read_archives(spark, source), join(temp_dir, "unpacked")
        )
        if strict:
            unpacked.require_readable()
        (table_df, eligible_rows), _ = run_concurrently(
            spark,
            lambda: _write_complaints(unpacked, join(out, TABLE), start, max_rows),
            lambda: report_rejected(unpacked, join(out, REJECTED_ARCHIVES)),
        )
        profile_df = quality.data_profile(
            table_df, unpacked.record_count(), eligible_rows, start
        )

    run_concurrently(
        spark,
        lambda: files.write_clean_csv(table_df, join(out, EXPORT)),
        lambda: _write_profile(profile_df, source, max_rows, join(out, PROFILE)),
    )
    return table_df


def unzip_to_feed(
    spark: SparkSession, source: PathType, target: PathType, rejected: PathType
) -> DataFrame:
    """Extract zipped exports into a feed table for the audit and append jobs.

    Archives without a readable CSV are reported at ``rejected``. Missing fields are written as null.
    """
    with temporary_dir(spark, "ingest") as temp_dir:
        unpacked = unpack_archives(
            read_archives(spark, source), join(temp_dir, "unpacked")
        )
        feed_df, _ = run_concurrently(
            spark,
            lambda: files.write_parquet(unpacked.feed(), target),
            lambda: report_rejected(unpacked, rejected),
        )
    return feed_df


def build_full_table(
    spark: SparkSession,
    source: PathType,
    target: PathType,
    quarantine: PathType,
    start: DateLike = START_DATE,
) -> DataFrame:
    """Overwrite the table at ``target`` with all eligible complaints from a feed.

    All other rows are written unchanged to ``quarantine`` with their rejection reason.
    Returns monthly control totals computed from the written table.
    """
    flagged_df = quality.with_rejection_reason(
        files.read_parquet(spark, source, FEED_SCHEMA), start
    )
    valid_df = cleaning.parse_fields(flagged_df.filter("reason IS NULL")).selectExpr(
        *FIELDS
    )
    table_df, _ = run_concurrently(
        spark,
        lambda: write_table(cleaning.trim_text(valid_df), target),
        lambda: files.write_parquet(
            flagged_df.filter("reason IS NOT NULL"), quarantine
        ),
    )
    return table_df.groupBy("year_month").agg(
        F.count("*").alias("complaints"),
        count_distinct("company").alias("companies"),
        F.sum("is_timely").alias("timely"),
        F.sum("has_narrative").alias("narratives"),
        F.sum("narrative_word_count").alias("words"),
        F.min("complaint_id").alias("min_id"),
        F.max("complaint_id").alias("max_id"),
    )


def profile_feed(
    spark: SparkSession,
    source: PathType,
    path: PathType,
    start: DateLike = START_DATE,
    max_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Write the data profile that ingesting a feed would produce, without writing the table."""
    feed_df = files.read_parquet(spark, source, FEED_SCHEMA)
    eligible_df = materialize(
        cleaning.clean_feed(feed_df, start).select(*_PROFILE_COLUMNS)
    )
    rows_scanned, eligible_rows = run_concurrently(
        spark, feed_df.count, eligible_df.count
    )
    sample_df = (
        filter_by_sample_cutoff(eligible_df, eligible_df, max_rows)
        if eligible_rows > max_rows
        else eligible_df
    )
    profile_df = quality.data_profile(sample_df, rows_scanned, eligible_rows, start)
    return _write_profile(profile_df, source, max_rows, path)


def append_new_complaints(
    spark: SparkSession,
    source: PathType,
    target: PathType,
    start: DateLike = START_DATE,
) -> DataFrame:
    """Append a feed's new complaints to the table at ``target``, leaving existing rows unchanged.

    The append is atomic, so an interrupted run is safe to retry.
    """
    table = ComplaintTable(spark, target)
    existing_ids_df = table.read(with_hidden=True).select("complaint_id")
    incoming_df = cleaning.clean_feed(
        files.read_parquet(spark, source, FEED_SCHEMA), start
    )
    table.put(
        incoming_df.selectExpr(*FIELDS).join(existing_ids_df, "complaint_id", "anti")
    )
    table.compact_if_due()
    return table.read()
