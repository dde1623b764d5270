"""Data source for zipped CSV exports.

A ZIP member is not splittable, so a single task has to decompress it. That task does minimal work:
it streams the member into blocks of complete records and writes them to Parquet. Downstream stages
process those blocks in parallel, even if a single archive holds most of the data.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from plaintscope.operators.lookup import lookup_join
from plaintscope.operators.ordered import with_running_totals
from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import (
    register_pickle_by_value,
    create_local_df,
    repartition_if_small,
)
from plaintscope.schema import ARCHIVE_SCHEMA, FEED_SCHEMA, FIELDS
from plaintscope.sources import zip_tasks

SOURCE_ORDER = ("archive_id", "record_no")

_ROW_GROUP_BYTES = 4 * 2**20
_FIELD_NAMES = "array(" + ", ".join(f"'{name}'" for name in FIELDS) + ")"

_IS_BLOCK = "status IS NULL"
_IS_READABLE = f"status = '{zip_tasks.OK}'"
_IS_REJECTED = f"status != '{zip_tasks.OK}'"
# Corruption may only be detected at the end of a member, after earlier blocks have been written.
_IS_PARTIALLY_READ = f"{_IS_REJECTED} AND record_count > 0"


class RejectedArchiveError(ValueError):
    """Raised when a required archive is corrupt or contains no CSV file."""


def run_zip_task(df: DataFrame, task: Callable, schema: pa.Schema) -> DataFrame:
    """Apply a function from :mod:`~plaintscope.sources.zip_tasks` using ``mapInArrow``."""
    register_pickle_by_value()
    return df.mapInArrow(task, from_arrow_schema(schema))


def read_archives(spark: SparkSession, source: PathType) -> DataFrame:
    """Read archives from a ZIP file, a directory of ZIP files, or a Parquet table of their bytes.

    Files are numbered in path order, and each gets a status when unpacked, even if it is empty.
    Only marker and temporary files (non-ZIP names starting with ``_`` or ``.``) are skipped.
    Executors stream the files, so there is no size limit.
    """
    filesystem.require(spark, source, "archive source")
    is_zip = str(source).lower().endswith(".zip")
    if not is_zip and not filesystem.count_glob_matches(
        spark, source, "*.[zZ][iI][pP]"
    ):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(str(source))
    files = sorted(
        file
        for file in filesystem.list_files(spark, source)
        if file.name.lower().endswith(".zip") or not file.name.startswith(("_", "."))
    )
    files_df = create_local_df(
        spark,
        ((archive_id, *file) for archive_id, file in enumerate(files, start=1)),
        "archive_id BIGINT, path STRING, file_name STRING, size BIGINT, millis BIGINT",
    ).selectExpr(
        "archive_id", "file_name", "timestamp_millis(millis) AS fetched_at", "path"
    )
    return files_df.repartition(4 * spark.sparkContext.defaultParallelism, "archive_id")


def conform_headers(archives: DataFrame) -> DataFrame:
    """Return the mapping from each readable archive's header to the stored columns.

    ``status`` is ``canonical``, ``extra`` for an unknown column, or ``added`` for a missing one.
    """
    return (
        run_zip_task(
            archives.drop("fetched_at"), zip_tasks.verdicts, zip_tasks.UNPACKED_SCHEMA
        )
        .where(_IS_READABLE)
        .selectExpr(
            "*", f"explode(array_union(columns, {_FIELD_NAMES})) AS column_name"
        )
        .selectExpr(
            "*", "int(nullif(array_position(columns, column_name), 0)) AS position"
        )
        .selectExpr(
            "archive_id",
            "column_name",
            f"""CASE
                WHEN position IS NULL THEN 'added'
                WHEN array_contains({_FIELD_NAMES}, column_name) THEN 'canonical'
                ELSE 'extra'
            END AS status""",
            "get(header, position - 1) AS raw_header",
            "position",
        )
    )


class UnpackedArchives:
    """The record blocks and status rows persisted after decompressing each archive once."""

    def __init__(self, df: DataFrame):
        self._rows = df

    @cached_property
    def _tally(self) -> Row:
        return self._rows.selectExpr(
            f"coalesce(sum(record_count) FILTER (WHERE {_IS_READABLE}), 0) AS records",
            f"count_if({_IS_REJECTED}) AS rejected",
            f"count_if({_IS_PARTIALLY_READ}) AS broke_off",
        ).first()

    @property
    def verdicts(self) -> DataFrame:
        """One row per archive, whose ``status`` is ``ok``, ``no_csv`` or ``unreadable``."""
        return self._rows.where(f"NOT {_IS_BLOCK}").drop("records")

    def rejected(self) -> DataFrame:
        """Return the archives that are corrupt or contain no CSV, with the rejection reason."""
        return self._rows.where(_IS_REJECTED).select(
            "archive_id", "file_name", "status", "problem"
        )

    def rejected_count(self) -> int:
        """Return the row count of :meth:`rejected`."""
        return self._tally.rejected

    def require_readable(self) -> None:
        """Raise :class:`RejectedArchiveError` if any archive was rejected."""
        if self.rejected_count():
            first_rejected = self.rejected().orderBy("archive_id").first()
            raise RejectedArchiveError(
                f"{first_rejected.file_name}: {first_rejected.problem}"
            )

    def record_count(self) -> int:
        """Return the row count of :meth:`records` without parsing any records."""
        return self._tally.records

    def records(self, fields: Sequence[str] = (*FIELDS, "extras")) -> DataFrame:
        """Return each record's source position and raw ``fields``.

        Unknown columns go in the ``extras`` map. Absent columns and missing values are null.
        Values are not cast or trimmed.
        """
        blocks = self._rows.where(_IS_BLOCK)
        blocks = repartition_if_small(
            blocks.select("archive_id", "record_count", "columns", "records")
        )
        if self._tally.broke_off:
            corrupt_ids = self._rows.where(_IS_PARTIALLY_READ).select("archive_id")
            blocks = lookup_join(
                blocks, corrupt_ids, "archive_id", "anti", spread_by=["record_count"]
            )
        schema = pa.schema(
            map(zip_tasks.RECORDS_SCHEMA.field, (*SOURCE_ORDER, *fields))
        )
        return run_zip_task(
            blocks, partial(zip_tasks.split_fields, schema=schema), schema
        )

    def feed(self) -> DataFrame:
        """Return the records as a raw feed, numbered from 1 across archives, without ``extras``."""
        counts = self._rows.where(_IS_READABLE).select(
            "archive_id", "file_name", "record_count"
        )
        offsets = with_running_totals(
            counts, [], "archive_id", ["record_count"]
        ).selectExpr(
            "archive_id",
            "file_name",
            "record_count_so_far - record_count AS records_before",
        )
        joined_df = lookup_join(
            self.records(FIELDS),
            materialize(offsets),
            "archive_id",
            spread_by=["record_no"],
        )
        feed_df = joined_df.selectExpr(
            "records_before + record_no", "file_name", *FIELDS
        )
        return feed_df.toDF(*FEED_SCHEMA.names)


def unpack_archives(archives: DataFrame, path: PathType) -> UnpackedArchives:
    """Decompress the first CSV member of each archive to Parquet in the new directory ``path``."""
    df = run_zip_task(
        archives.drop("fetched_at"), zip_tasks.unpack, zip_tasks.UNPACKED_SCHEMA
    )
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(str(path))
    return UnpackedArchives(
        archives.sparkSession.read.schema(df.schema).parquet(str(path))
    )
