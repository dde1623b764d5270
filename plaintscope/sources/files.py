"""Read and write reports, summaries and exports as directories of CSV, JSON or Parquet part files.

Writers overwrite the output of a previous run, and fail if the path contains anything else.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, to_json
from pyspark.sql.types import ArrayType, DoubleType, MapType, StringType, StructType

from plaintscope.functions.columns import quote_identifier
from plaintscope.operators.cleaning import (
    nullify_placeholders,
    reorder_columns,
    with_derived_columns,
)
from plaintscope.runtime.filesystem import (
    PathType,
    count_glob_matches,
    exists,
    is_file,
    require,
)
from plaintscope.schema import TABLE_SCHEMA, build_schema

# RFC 4180 quoting, with text preserved exactly.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as "". Spark reads both as null unless
# nullValue is set to something else. Only single-column reports write this sentinel, because
# readers skip empty lines.
_NULL_SENTINEL = "\uffff<null>\uffff"

_SPARK_OUTPUT_GLOB = "{part-*,_*,.*,*=*}"

# Spark pads part numbers to five digits, so only this many files sort correctly by name.
MAX_ORDERED_FILES = 100_000


def _get_overwrite_writer(df: DataFrame, path: PathType) -> DataFrameWriter:
    spark = df.sparkSession
    num_unexpected = count_glob_matches(spark, path) - count_glob_matches(
        spark, path, _SPARK_OUTPUT_GLOB
    )
    if num_unexpected or is_file(spark, path):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return df.write.mode("overwrite")


def _nested_columns_to_json(df: DataFrame) -> DataFrame:
    """Serialise nested columns to JSON strings so they can be written to CSV."""
    nested_types = (ArrayType, MapType, StructType)
    nested_columns = (
        field.name for field in df.schema if isinstance(field.dataType, nested_types)
    )
    return df.withColumns(
        {name: to_json(quote_identifier(name)) for name in nested_columns}
    )


def write_parquet(
    df: DataFrame, path: PathType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back."""
    writer = _get_overwrite_writer(df, path).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(str(path))
    return read_parquet(df.sparkSession, path, df.schema)


def write_partitions(df: DataFrame, path: PathType, partition_by: str) -> None:
    """Overwrite only the Parquet partitions present in ``df`` (dynamic partition overwrite)."""
    writer = _get_overwrite_writer(df, path).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_by).parquet(str(path))


def append_if_absent(df: DataFrame, path: PathType, key: str) -> None:
    """Idempotently append one row for each ``key`` that is not already in the Parquet dataset."""
    spark = df.sparkSession
    new_df = df.dropDuplicates([key])
    if exists(spark, path):
        new_df = new_df.join(
            read_parquet(spark, path, df.schema).select(key), key, "anti"
        )
    new_df.write.mode("append").parquet(str(path))


def read_parquet(spark: SparkSession, path: PathType, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, keeping partition columns in schema order."""
    require(spark, path, "Parquet input")
    return (
        spark.read.schema(schema)
        .parquet(str(path))
        .selectExpr(*map(quote_identifier, schema.names))
    )


def write_report_csv(report: DataFrame, path: PathType) -> DataFrame:
    """Write a report as CSV with a header and read it back. File name order preserves row order."""
    flat_df = _nested_columns_to_json(report)
    null_value = _NULL_SENTINEL if len(flat_df.columns) == 1 else ""
    _get_overwrite_writer(flat_df, path).options(**_CSV_DIALECT).csv(
        str(path), nullValue=null_value
    )
    return read_report_csv(report.sparkSession, path, flat_df.schema)


def read_report_csv(
    spark: SparkSession, path: PathType, schema: StructType | str | None = None
) -> DataFrame:
    """Read plain or gzip CSV written by this module, preserving text and empty strings.

    Without a schema, every column is a string. With one, a mismatched header or malformed value
    fails the job.
    """
    require(spark, path, "CSV input")
    return spark.read.options(**_CSV_DIALECT).csv(
        str(path),
        schema=schema,
        multiLine=True,
        nullValue=_NULL_SENTINEL,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_clean_csv(complaints: DataFrame, path: PathType) -> None:
    """Export complaints as gzip CSV, globally sorted by date received across files in name order.

    The id is part of the sort key so that a skewed date can be split across multiple files.
    """
    sort_keys = ("date_received", "complaint_id")
    conf = complaints.sparkSession.conf
    initial_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_FILES
    ):
        partitioned_df = complaints.repartitionByRange(MAX_ORDERED_FILES, *sort_keys)
        sorted_df = partitioned_df.sortWithinPartitions(*sort_keys)
    else:
        sorted_df = complaints.orderBy(*sort_keys)
    export_df = _nested_columns_to_json(
        reorder_columns(with_derived_columns(sorted_df))
    )
    _get_overwrite_writer(export_df, path).options(**_CSV_DIALECT).csv(
        str(path), compression="gzip"
    )


def read_clean_csv(spark: SparkSession, path: PathType) -> DataFrame:
    """Read an export with the table's declared types. Empty strings and placeholders become null."""
    declared_types = {field.name: field.dataType for field in TABLE_SCHEMA}
    # Other tools write integer columns that contain nulls as floats, e.g. 2.0.
    csv_types = {**declared_types, "response_days": DoubleType()}
    header = read_report_csv(spark, path).columns
    schema = build_schema(
        **{name: csv_types.get(name, StringType()) for name in header}
    )
    df = read_report_csv(spark, path, schema)
    if "response_days" in header:
        df = df.withColumn("response_days", expr("int(response_days)"))
    return nullify_placeholders(
        df, [name for name, dtype in df.dtypes if dtype == "string"]
    )


def write_summary_json(summary: DataFrame, path: PathType) -> DataFrame:
    """Write a one-row summary as a flat JSON object, including nulls, and read it back."""
    _get_overwrite_writer(summary, path).json(str(path), ignoreNullFields=False)
    return read_summary_json(summary.sparkSession, path, summary.schema)


def read_summary_json(
    spark: SparkSession, path: PathType, schema: StructType | str
) -> DataFrame:
    """Read the declared fields of a saved summary."""
    require(spark, path, "JSON summary")
    return spark.read.json(str(path), schema=schema, mode="FAILFAST")
