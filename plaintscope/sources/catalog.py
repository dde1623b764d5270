"""Catalog of input tables. Each is a ``<name>.parquet`` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope import schema
from plaintscope.runtime.filesystem import PathType, join

SCHEMAS = {
    "complaints": schema.COMPLAINT_SCHEMA,
    "complaint_feed": schema.FEED_SCHEMA,
    "complaint_archives": schema.ARCHIVE_SCHEMA,
    "complaint_updates": schema.UPDATE_SCHEMA,
    "prediction_log": schema.PREDICTION_SCHEMA,
    "company_exposure": schema.EXPOSURE_SCHEMA,
    "dashboard_views": schema.VIEW_SCHEMA,
}


def get_table_path(data_dir: PathType, table_name: str) -> str:
    """Return the path of an input table."""
    return join(data_dir, f"{table_name}.parquet")


def load(spark: SparkSession, data_dir: PathType, table_name: str) -> DataFrame:
    """Load an input table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )
