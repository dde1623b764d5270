"""Streaming jobs that incrementally update stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, IntegerType, LongType, StructType

from plaintscope.functions.dates import DateLike, as_date_column
from plaintscope.operators import cleaning, revisions, sampling
from plaintscope.operators.cleaning import START_DATE
from plaintscope.operators.keyed import filter_superseding_rows
from plaintscope.plans.maintenance import apply_update_batch
from plaintscope.runtime.filesystem import PathType, join
from plaintscope.runtime.scratch import stash, temporary_dir
from plaintscope.runtime.session import run_concurrently
from plaintscope.schema import (
    ARCHIVE_SCHEMA,
    FIELDS,
    REQUIRED_FIELDS,
    TABLE_SCHEMA,
    UPDATE_SCHEMA,
    project_schema,
    build_schema,
)
from plaintscope.sources.archives import SOURCE_ORDER, unpack_archives
from plaintscope.sources.files import append_if_absent
from plaintscope.sources.tables import HIDDEN, KEY, ComplaintTable
from plaintscope.sources.versioned import VersionedTable
from plaintscope.streaming.source import FileStreamSource

_SOURCE_ORDER_SCHEMA = build_schema(**dict.fromkeys(SOURCE_ORDER, LongType()))


def _upsert_earliest_records(
    table: ComplaintTable, df: DataFrame, scratch_dir: PathType
) -> None:
    """Upsert records that are new or precede their complaint's existing row in source order."""
    if not table.is_blank():
        df = stash(df, scratch_dir)
        existing_df = table.read(with_hidden=True, among=df)
        # Bulk-loaded rows have no source order columns, so they get nulls and sort first.
        missing_cols = (
            name for name in SOURCE_ORDER if name not in existing_df.columns
        )
        existing_df = existing_df.withColumns(
            dict.fromkeys(missing_cols, lit(None).cast("bigint"))
        )
        df = filter_superseding_rows(
            df, existing_df, KEY, SOURCE_ORDER, first_wins=True
        )
    table.put(df)


def ingest_archives(
    spark: SparkSession,
    archives: FileStreamSource,
    target: PathType,
    rejected: PathType,
    start: DateLike = START_DATE,
) -> StreamingQuery:
    """Clean archives as they arrive, keeping each complaint's first valid record in source order.

    Records received before ``start`` are stored as hidden rows so that later duplicates of their
    IDs are still dropped. Archives without a readable CSV are logged as Parquet to ``rejected``.
    """
    table = ComplaintTable(spark, target)
    table.create(StructType([*TABLE_SCHEMA, *_SOURCE_ORDER_SCHEMA]))

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with temporary_dir(spark, "archive-batch") as scratch_dir:
            unpacked = unpack_archives(batch_df, join(scratch_dir, "unpacked"))
            cleaned_df = cleaning.clean_complaints(unpacked.records(), SOURCE_ORDER)
            records_df = cleaned_df.withColumn(
                HIDDEN, col("date_received") < as_date_column(start)
            )
            run_concurrently(
                spark,
                lambda: _upsert_earliest_records(
                    table, records_df, join(scratch_dir, "records")
                ),
                lambda: append_if_absent(unpacked.rejected(), rejected, "archive_id"),
            )
        table.compact_if_due()

    return archives.for_each_batch(spark, ARCHIVE_SCHEMA, ingest_batch)


def upsert_updates(
    spark: SparkSession,
    updates: FileStreamSource,
    target: PathType,
    quarantine: PathType,
) -> StreamingQuery:
    """Upsert each micro-batch of updates into the target table and quarantine unusable rows."""
    table = ComplaintTable(spark, target)
    table.require()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        apply_update_batch(table, batch_df, quarantine)
        table.compact_if_due()

    return updates.for_each_batch(spark, UPDATE_SCHEMA, upsert_batch)


def maintain_sample(
    spark: SparkSession,
    updates: FileStreamSource,
    target: PathType,
    sizes: Sequence[int] = (sampling.SAMPLE_ROWS,),
    fields: Sequence[str] = FIELDS,
) -> StreamingQuery:
    """Maintain a stable sample of all delivered complaints, keeping the latest version of each.

    The sample is the only state needed. Its hash threshold never increases, so a sampled complaint
    has been included since its first version, and an evicted complaint never re-enters.
    """
    columns = [*fields, *revisions.VERSION_ORDER]
    sample_table = VersionedTable(spark, target)
    metadata_schema = build_schema(
        max_rows=IntegerType(), sample_key=DecimalType(20, 0)
    )
    sample_table.create(
        StructType([*project_schema(UPDATE_SCHEMA, *columns), *metadata_schema])
    )

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        sample_df = (
            sample_table.read().filter(col("max_rows") == max(sizes)).select(*columns)
        )
        usable_df = revisions.usable_updates(batch_df).select(*columns)
        candidates_df = sample_df.unionByName(
            sampling.filter_sample_candidates(usable_df, sample_df, max(sizes))
        )
        with temporary_dir(spark, "sample-batch") as scratch_dir:
            latest_df = stash(
                revisions.get_latest_versions(candidates_df),
                join(scratch_dir, "latest"),
            )
            sample_table.replace(sampling.stable_samples(latest_df, sizes))

    read_schema = project_schema(UPDATE_SCHEMA, *columns, *REQUIRED_FIELDS)
    return updates.for_each_batch(spark, read_schema, merge_batch)
