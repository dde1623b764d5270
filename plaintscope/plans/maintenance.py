"""Jobs that incrementally update the complaint table and its saved reports.

Duplicate, stale and already merged updates are no-ops, so updates can be applied in any order
and batching, and an interrupted run is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, LongType, StringType

from plaintscope.functions.dates import year_month
from plaintscope.operators import reports, revisions
from plaintscope.operators.cleaning import with_derived_columns
from plaintscope.operators.keyed import upsert_by_key
from plaintscope.runtime.filesystem import PathType, qualify_path
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import run_concurrently, create_local_df
from plaintscope.schema import TABLE_FIELDS, UPDATE_SCHEMA, build_schema
from plaintscope.sources import files
from plaintscope.sources.tables import KEY, ComplaintTable, read_table
from plaintscope.sources.versioned import VersionedTable

_TREND_KEYS = ["year_month", "product"]
_TREND_SCHEMA = build_schema(
    year_month=StringType(),
    product=StringType(),
    complaints=LongType(),
    untimely_pct=DoubleType(),
)


def clone_table(
    spark: SparkSession, source: PathType, target: PathType
) -> ComplaintTable:
    """Create the table at ``target`` from plain Parquet complaints if it does not exist."""
    table = ComplaintTable(spark, target)
    table.clone(source)
    return table


def compact_table(spark: SparkSession, target: PathType) -> None:
    """Compact the table at ``target`` into a new snapshot and validate its IDs."""
    ComplaintTable(spark, target).compact()


def apply_update_batch(
    table: ComplaintTable, updates: DataFrame, quarantine: PathType
) -> None:
    """Upsert each complaint's latest valid version and quarantine each invalid update once."""
    run_concurrently(
        table.spark,
        lambda: table.put(
            revisions.get_newer_versions(table.read(among=updates), updates)
        ),
        lambda: files.append_if_absent(
            revisions.get_invalid_updates(updates), quarantine, "update_id"
        ),
    )


def upsert_updates(
    spark: SparkSession,
    updates: PathType,
    target: PathType,
    quarantine: PathType,
    *,
    rewrite: bool = False,
) -> DataFrame:
    """Merge updates into the table at ``target`` and return the updated table.

    Only changed rows are written until compaction is due, which suits daily batches. If
    ``rewrite`` is set, the table is compacted into a validated snapshot immediately.
    """
    table = ComplaintTable(spark, target)
    table.require()
    apply_update_batch(
        table, files.read_parquet(spark, updates, UPDATE_SCHEMA), quarantine
    )
    if rewrite:
        table.compact()
    else:
        table.compact_if_due()
    return table.read()


def publish_table(spark: SparkSession, table: PathType, path: PathType) -> DataFrame:
    """Export the table's current rows to a fixed directory that any Parquet reader can open.

    The directory is overwritten in place, so publish only when it has no active readers.
    """
    source, target = (f"{qualify_path(spark, folder)}/" for folder in (table, path))
    if source.startswith(target) or target.startswith(source):
        raise ValueError("The published folder must lie apart from the table")
    return files.write_parquet(read_table(spark, table, TABLE_FIELDS), path)


def apply_retention(spark: SparkSession, target: PathType) -> DataFrame:
    """List a table's superseded versions and delete those written by this run.

    Versions from earlier runs may still have readers, so they are left to the deployment's storage
    lifecycle policy. Any listed ``folder`` can be deleted without affecting current rows.
    """
    removal_status = VersionedTable(spark, target).remove_superseded()
    return create_local_df(
        spark, removal_status.items(), "folder STRING, removed BOOLEAN"
    )


def save_monthly_trends(
    spark: SparkSession, table: PathType, report: PathType
) -> DataFrame:
    """Write a table's monthly trends report, partitioned by month."""
    trends_df = reports.monthly_product_trends(read_table(spark, table))
    return files.write_parquet(_repartition_by_month(trends_df), report, ["year_month"])


def read_monthly_trends(spark: SparkSession, report: PathType) -> DataFrame:
    """Read the saved monthly trends, excluding groups with no complaints."""
    return files.read_parquet(spark, report, _TREND_SCHEMA).filter("complaints > 0")


def refresh_monthly_trends(
    spark: SparkSession, updates: PathType, target: PathType, report: PathType
) -> DataFrame:
    """Merge updates into a table and overwrite the affected partitions of its trends report.

    Returns the full report, with each group's ``previous_complaints`` and whether its month was
    ``refreshed``. The table is updated last, so retrying an interrupted run finds the same months.
    """
    table = ComplaintTable(spark, target)
    existing_df = table.read()
    updates_df = files.read_parquet(spark, updates, UPDATE_SCHEMA)
    saved_trends_df = read_monthly_trends(spark, report)
    upserts_df, previous_counts_df = run_concurrently(
        spark,
        lambda: materialize(revisions.get_newer_versions(existing_df, updates_df)),
        lambda: materialize(
            saved_trends_df.selectExpr(
                *_TREND_KEYS, "complaints AS previous_complaints"
            )
        ),
    )

    # At most one row per calendar month is collected to the driver.
    deltas_df = revisions.compute_row_deltas(existing_df, upserts_df, ["date_received"])
    affected_months = deltas_df.select(year_month("date_received")).distinct().collect()
    is_affected = col("year_month").isin([month for (month,) in affected_months])
    merged_df = upsert_by_key(
        with_derived_columns(existing_df).filter(is_affected),
        with_derived_columns(upserts_df),
        KEY,
    )
    # Write a zero count for emptied groups so that months with no rows left are also overwritten.
    trends_df = (
        reports.monthly_product_trends(merged_df)
        .join(
            previous_counts_df.filter(is_affected).select(*_TREND_KEYS),
            _TREND_KEYS,
            "full",
        )
        .fillna({"complaints": 0})
    )
    files.write_partitions(_repartition_by_month(trends_df), report, "year_month")
    table.put(upserts_df)
    table.compact_if_due()
    return (
        read_monthly_trends(spark, report)
        .join(previous_counts_df, _TREND_KEYS, "left")
        .fillna({"previous_complaints": 0})
        .withColumn("refreshed", is_affected)
    )


def _repartition_by_month(trends_df: DataFrame) -> DataFrame:
    """Repartition by month to write one file per month, in parallel."""
    return trends_df.repartition(
        trends_df.sparkSession.sparkContext.defaultParallelism, "year_month"
    )
