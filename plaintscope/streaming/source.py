"""File stream source with its checkpoint and trigger configuration."""

import posixpath
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType

# By default Spark ignores files that are a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class FileStreamSource:
    """A stream of Parquet files at ``path``, with a ``checkpoint`` tracking one query's progress.

    With a trigger ``interval`` such as ``"10 minutes"``, the query runs indefinitely. Otherwise it
    processes the available files, ``bytes_per_batch`` at a time, and stops.
    """

    path: PathType
    checkpoint: PathType
    interval: str | None = None
    bytes_per_batch: int = 16 * 2**30

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the files as a streaming DataFrame."""
        filesystem.require(spark, self.path, "stream source")
        path = str(self.path)
        if filesystem.is_file(spark, path):
            # The file source requires a directory or a glob, so express a single file as a glob.
            parent_dir, file_name = posixpath.split(path)
            path = posixpath.join(parent_dir, "{" + file_name + "}")
        reader = spark.readStream.options(
            maxBytesPerTrigger=self.bytes_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        return reader.schema(schema).parquet(path)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a query with this source's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", str(self.checkpoint))
            .trigger(**trigger)
            .start()
        )

    def for_each_batch(
        self,
        spark: SparkSession,
        schema: StructType,
        batch_fn: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``batch_fn`` with each micro-batch and its batch ID.

        ``batch_fn`` must be idempotent, because Spark may replay the last batch after a restart.
        """
        return self.start(self.read(spark, schema).writeStream.foreachBatch(batch_fn))
