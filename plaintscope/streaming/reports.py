"""Streaming jobs that publish a report to a :class:`VersionedTable` after each micro-batch."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from plaintscope.functions.dates import to_utc_date
from plaintscope.operators import reports, revisions, risk
from plaintscope.operators.cleaning import is_complete, with_derived_columns
from plaintscope.operators.revisions import VERSION_ORDER
from plaintscope.runtime.filesystem import PathType, join
from plaintscope.runtime.scratch import stash, temporary_dir
from plaintscope.runtime.session import run_concurrently
from plaintscope.schema import REQUIRED_FIELDS, UPDATE_SCHEMA, project_schema
from plaintscope.sources.tables import ComplaintTable, read_table
from plaintscope.sources.versioned import VersionedTable
from plaintscope.streaming.source import FileStreamSource
from plaintscope.streaming.state import deduplicate_stream, create_stateful_session

ON_TIME_LAG_DAYS = 1

# Complaint fields the streaming reports depend on, and the schemas used to store and update them.
_TRACKED_FIELDS = ("date_received", "product", "issue", "timely_response")
_VERSIONS_SCHEMA = project_schema(UPDATE_SCHEMA, "complaint_id", *_TRACKED_FIELDS)
_BATCH_SCHEMA = project_schema(
    UPDATE_SCHEMA, *VERSION_ORDER, *REQUIRED_FIELDS, *_TRACKED_FIELDS
)


class _IncrementalDailyCounts:
    """Daily counts over the latest version of each complaint, persisted under ``state``.

    A revision can move a complaint to another group, and streaming aggregations cannot retract
    rows. Instead, the tracked fields of each latest version are stored, and each batch adds its new
    rows and retracts the rows they supersede. The full table is never re-aggregated.
    """

    def __init__(self, spark: SparkSession, state: PathType):
        self._spark = spark
        self._versions = ComplaintTable(spark, join(state, "versions"))
        self._counts = VersionedTable(spark, join(state, "daily_counts"))

    def start_from(self, complaints: PathType | None) -> None:
        """Initialise the state from ``complaints`` (empty if ``None``) unless it already exists."""
        if self._counts.exists():
            return
        if complaints is None:
            self._versions.create(_VERSIONS_SCHEMA)
        elif ComplaintTable(self._spark, complaints).exists():
            existing_df = read_table(self._spark, complaints)
            version_cols = (
                name for name in VERSION_ORDER if name in existing_df.columns
            )
            self._versions.replace(
                existing_df.select(*_VERSIONS_SCHEMA.names, *version_cols)
            )
        else:
            self._versions.clone(complaints, _VERSIONS_SCHEMA)
        self._counts.replace(
            _aggregate_daily_totals(self._versions.read().withColumn("weight", lit(1)))
        )

    def read(self) -> DataFrame:
        """Return the daily counts, held in the ``weight`` column."""
        return self._counts.read()

    def advance(
        self, batch_df: DataFrame, batch_id: int, publish: Callable[[], None]
    ) -> None:
        """Apply a micro-batch of updates to the counts, then call ``publish``.

        The counts are committed first, with their batch ID, so a replay is not double-counted.
        """
        existing_df = self._versions.read(among=batch_df)
        snapshot = self._counts.current()
        with temporary_dir(self._spark, "update-batch") as scratch_dir:
            newer_df = stash(
                revisions.get_newer_versions(existing_df, batch_df),
                join(scratch_dir, "winners"),
            )
            if snapshot.notes.get("batch_id") != batch_id:
                deltas_df = with_derived_columns(
                    revisions.compute_row_deltas(
                        existing_df, newer_df, _TRACKED_FIELDS
                    ),
                    "is_timely",
                )
                totals_df = _aggregate_daily_totals(
                    snapshot.rows.union(deltas_df.select(*snapshot.rows.columns))
                )
                self._counts.replace(totals_df, notes={"batch_id": batch_id})
            run_concurrently(
                self._spark, partial(self._versions.put, newer_df), publish
            )
        self._versions.compact_if_due()


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return (
        with_derived_columns(df, "is_timely")
        .groupBy("date_received", "product", "issue", "is_timely")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )


def _start_report_stream(
    spark: SparkSession,
    updates: FileStreamSource,
    target: PathType,
    complaints: PathType | None,
    build_report: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Start a query that applies ``build_report`` to the daily counts and publishes the result.

    The counts are stored in the checkpoint directory because they depend on its batch IDs.
    """
    counts = _IncrementalDailyCounts(spark, join(updates.checkpoint, "live_counts"))
    counts.start_from(complaints)
    report_table = VersionedTable(spark, target)

    def publish() -> None:
        report_table.replace(build_report(counts.read()))

    if not report_table.exists():
        publish()
    return updates.for_each_batch(
        spark, _BATCH_SCHEMA, partial(counts.advance, publish=publish)
    )


def monthly_trends(
    spark: SparkSession,
    updates: FileStreamSource,
    target: PathType,
    complaints: PathType | None = None,
) -> StreamingQuery:
    """Maintain volume and untimely share by month and product, seeded from ``complaints`` if set."""
    build_report = partial(reports.monthly_product_trends, weight="weight")
    return _start_report_stream(spark, updates, target, complaints, build_report)


def emerging_risks(
    spark: SparkSession,
    updates: FileStreamSource,
    target: PathType,
    complaints: PathType | None = None,
) -> StreamingQuery:
    """Maintain the risk ranking. Its windows slide with the latest date in the current versions."""
    build_report = partial(risk.emerging_risks, weight="weight")
    return _start_report_stream(spark, updates, target, complaints, build_report)


def daily_activity(
    spark: SparkSession, updates: FileStreamSource, target: PathType
) -> StreamingQuery:
    """Count updates, distinct complaints, unusable rows and late arrivals per UTC day and product.

    Structured Streaming does not support distinct aggregations, so each row is unpivoted into a
    version event and a complaint event, which are deduplicated statefully and then counted.
    """
    updates_df = updates.read(
        create_stateful_session(spark), UPDATE_SCHEMA
    ).withColumns(
        {"revised_day": to_utc_date("revised_at"), "is_usable": is_complete()}
    )
    events_df = updates_df.selectExpr(
        "revised_day",
        "product",
        """stack(
            2,
            'version', update_id, is_usable, datediff(delivery_date, revised_day),
            'complaint', complaint_id, NULL, NULL
        ) AS (kind, id, is_usable, lag_days)""",
    )
    activity_df = (
        deduplicate_stream(
            events_df.filter("id IS NOT NULL"), ["revised_day", "product", "kind", "id"]
        )
        .groupBy("revised_day", "product")
        .agg(
            expr("count_if(kind = 'version') AS updates"),
            expr("count_if(kind = 'complaint') AS complaints"),
            expr("count_if(NOT is_usable) AS unusable"),
            expr(f"count_if(lag_days > {ON_TIME_LAG_DAYS}) AS late"),
            expr("max(lag_days) AS max_lag_days"),
        )
    )
    report_table = VersionedTable(spark, target)
    report_table.create(activity_df.schema)
    writer = activity_df.writeStream.outputMode("complete")
    return updates.start(
        writer.foreachBatch(lambda counts_df, _: report_table.replace(counts_df))
    )
