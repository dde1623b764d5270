"""The stored complaint table: a snapshot partitioned by month, plus a merge-on-read change log.

Revisions affect nearly every month, so rewriting the partitions that a delivery touches would
rewrite the whole table. Instead, changed rows are written alongside the snapshot, merged with it
at read time, and periodically compacted into a new snapshot.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from plaintscope.operators.cleaning import reorder_columns, with_derived_columns
from plaintscope.operators.keyed import (
    first_per_key,
    build_key_filter,
    upsert_by_key,
    require_unique,
)
from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType, join
from plaintscope.schema import COMPLAINT_SCHEMA, DERIVED_FIELDS
from plaintscope.sources.files import read_parquet
from plaintscope.sources.versioned import Version, VersionedTable

KEY = "complaint_id"

# Boolean soft-delete column. Flagged rows retain their id but are hidden from readers.
HIDDEN = "is_hidden"


class ComplaintTable:
    """A table with one row per complaint. Every write is atomic."""

    # Compact after this many writes, if they contain at least this fraction of the snapshot's rows.
    COMPACT_AFTER_WRITES = 10
    COMPACT_AT_SHARE = 0.05

    def __init__(self, spark: SparkSession, path: PathType):
        self.spark = spark
        self.path = str(path)
        self._snapshots = VersionedTable(spark, path)

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._snapshots.exists()

    def require(self) -> None:
        """Raise ``FileNotFoundError`` if the table does not exist."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no stored complaint table at {self.path}"
            )

    def is_blank(self) -> bool:
        """Return whether the table was created empty and has not been written to since."""
        snapshot = self._snapshots.current()
        return snapshot.is_blank and not self._changes(snapshot).exists()

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if the table does not exist."""
        self._snapshots.create(schema)

    def clone(self, source: PathType, schema: StructType = COMPLAINT_SCHEMA) -> None:
        """Create the table as a shallow clone of plain Parquet files if it does not exist.

        The source files are never modified. They must stay in place until the next compaction.
        """
        if not self.exists():
            require_unique(read_parquet(self.spark, source, schema), KEY)
            self._snapshots.create(schema, source)

    def read(
        self, *, with_hidden: bool = False, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows by merging the change log into the snapshot.

        If ``among`` is given, return only rows whose id appears in it. The filter is applied before
        changes are deduplicated and merged, so a small batch avoids shuffling the full snapshot or
        change log.
        """
        snapshot = self._snapshots.current()
        key_filter = (lambda df: df) if among is None else build_key_filter(among, KEY)
        df = key_filter(snapshot.rows)
        if (changes_df := self._changed_rows(snapshot, key_filter)) is not None:
            df = upsert_by_key(df, changes_df, KEY)
        if with_hidden or HIDDEN not in df.columns:
            return df
        return df.filter(f"{HIDDEN} IS NOT TRUE").drop(HIDDEN)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df`` and its derived columns.

        Fails on duplicate ids, leaving the existing rows unchanged.
        """
        # Rebalancing coalesces small months into few files and splits skewed months across tasks.
        rebalanced_df = with_derived_columns(df, "year_month").hint(
            "rebalance", "year_month"
        )
        output_df = reorder_columns(with_derived_columns(rebalanced_df))
        self._snapshots.replace(
            output_df.sortWithinPartitions("year_month", "date_received"),
            partition_by=["year_month"],
            check=partial(require_unique, key=KEY),
        )

    def put(self, df: DataFrame) -> None:
        """Upsert rows by id. The ids in ``df`` must be unique."""
        snapshot = self._snapshots.current()
        change_log = self._changes(snapshot)
        if derived_columns := [
            name for name in DERIVED_FIELDS if name in snapshot.rows.columns
        ]:
            df = with_derived_columns(df, *derived_columns)
        if change_log.exists():
            # Each write keeps the previous write's columns, so the latest schema covers all writes.
            df = df.unionByName(change_log.read().limit(0), allowMissingColumns=True)
        change_log.add(df)

    def compact(self) -> None:
        """Merge any changed rows into a new snapshot."""
        if self._changes(self._snapshots.current()).exists():
            self.replace(self.read(with_hidden=True))

    def compact_if_due(self) -> None:
        """Compact once enough has changed that rewriting is cheaper than merging on read."""
        snapshot = self._snapshots.current()
        change_dirs = self._changes(snapshot).folders()
        if change_dirs and len(change_dirs) % self.COMPACT_AFTER_WRITES == 0:
            change_count = self.spark.read.parquet(*change_dirs).count()
            if change_count >= self.COMPACT_AT_SHARE * snapshot.rows.count():
                self.compact()

    def _changes(self, snapshot: Version) -> VersionedTable:
        return VersionedTable(self.spark, join(snapshot.folder, "_changes"))

    def _changed_rows(
        self, snapshot: Version, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Return the latest change per id since the snapshot, or ``None`` if nothing was written."""
        change_log = self._changes(snapshot)
        change_dirs = change_log.folders()
        if not change_dirs:
            return None
        df = self.spark.read.schema(change_log.read().schema).parquet(*change_dirs)
        if len(change_dirs) == 1:
            return key_filter(df)
        with_file_df = key_filter(df.withColumn("_file", col("_metadata.file_path")))
        return first_per_key(with_file_df, [KEY], [desc("_file")]).drop("_file")


def write_table(complaints: DataFrame, path: PathType) -> DataFrame:
    """Overwrite the complaint table at ``path``, including derived columns, and read it back."""
    table = ComplaintTable(complaints.sparkSession, path)
    table.replace(complaints)
    return table.read()


def read_table(
    spark: SparkSession, path: PathType, columns: Sequence[str] = ()
) -> DataFrame:
    """Read complaints from a stored table or plain Parquet at ``path``.

    ``columns`` prunes the scan, and may include derived columns that are not stored.
    """
    filesystem.require(spark, path, "stored complaint table")
    if VersionedTable(spark, path).is_begun():
        complaints = ComplaintTable(spark, path).read()
    else:
        complaints = spark.read.parquet(str(path))
    return with_derived_columns(complaints).select(*columns) if columns else complaints


def register_view(
    spark: SparkSession, path: PathType, view_name: str = "complaints"
) -> None:
    """Register the table's current rows, with derived columns, as a temporary view.

    The view does not reflect later changes to the table; call again to refresh it.
    """
    with_derived_columns(read_table(spark, path)).createOrReplaceTempView(view_name)
