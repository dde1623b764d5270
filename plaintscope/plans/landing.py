"""Publish fetched archives to a landing directory for ingestion."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, octet_length

from plaintscope.operators.keyed import first_per_key
from plaintscope.operators.lookup import broadcast_if_small
from plaintscope.runtime import filesystem
from plaintscope.runtime.filesystem import PathType
from plaintscope.runtime.scratch import materialize
from plaintscope.schema import ARCHIVE_SCHEMA
from plaintscope.sources import zip_tasks
from plaintscope.sources.archives import run_zip_task
from plaintscope.sources.files import read_parquet

_PLAIN_NAME = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,199}\z"


def landed_name(file_name_col: str) -> Column:
    """Return the sanitized file name to use for an archive in the landing directory.

    File names are untrusted input. A name that could allow path traversal, create a hidden file
    or be rejected by the filesystem is replaced with its SHA-256 hash.
    """
    hashed_name_sql = f"'@' || sha2({file_name_col}, 256) || '.zip'"
    return expr(
        f"if({file_name_col} RLIKE r'{_PLAIN_NAME}', {file_name_col}, {hashed_name_sql})"
    )


def land_archives(
    spark: SparkSession, source: PathType, folder: PathType, *, force: bool = False
) -> DataFrame:
    """Write the earliest valid fetch of each file name to ``folder`` directly from the executors.

    Existing files are overwritten only if ``force`` is set. Returns every fetch with its
    ``status``: ``landed``, ``skipped`` (a later valid fetch) or ``invalid`` (not a ZIP file).
    """
    fetches_df = read_parquet(spark, source, ARCHIVE_SCHEMA)
    with_size_df = fetches_df.withColumn("size_bytes", octet_length("content"))
    inspected_df = materialize(
        run_zip_task(with_size_df, zip_tasks.inspect, zip_tasks.INSPECTED_SCHEMA)
    )
    earliest_df = first_per_key(
        inspected_df.filter("is_zip"), ["file_name"], ["fetched_at", "archive_id"]
    )
    landed_names_df = broadcast_if_small(
        materialize(
            earliest_df.select(
                "archive_id", landed_name("file_name").alias("landed_name")
            )
        )
    )

    filesystem.make_dirs(spark, folder)
    publish = partial(
        zip_tasks.publish,
        folder_uri=filesystem.to_qualified_uri(spark, folder),
        force=force,
    )
    to_publish_df = fetches_df.join(landed_names_df, "archive_id").select(
        "landed_name", "content"
    )
    run_zip_task(to_publish_df, publish, zip_tasks.PUBLISHED_SCHEMA).count()

    return inspected_df.join(landed_names_df, "archive_id", "left").selectExpr(
        "archive_id",
        "file_name",
        "if(is_zip, if(landed_name IS NULL, 'skipped', 'landed'), 'invalid') AS status",
        "size_bytes",
        "csv_member",
        "landed_name",
    )
