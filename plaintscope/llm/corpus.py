"""Shared helpers for document operators: row keys, joins, materialization and Arrow UDFs."""

from collections.abc import Callable, Iterable, Iterator
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, lpad, unhex, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaintscope.runtime.filesystem import join
from plaintscope.runtime.scratch import (
    get_scratch_root,
    stash,
    temporary_dir,
    make_unique_name,
)
from plaintscope.runtime.session import register_pickle_by_value

Batches = Iterator[pa.RecordBatch]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_work_folder: ContextVar[str | None] = ContextVar("work_folder", default=None)


def row_key(docs: DataFrame) -> Column:
    """Build a non-null 16-byte key from the document id and a hash of its text.

    The hash distinguishes rows with null or duplicate ids, so only duplicate rows share a key.
    Keys are deterministic across task retries.
    """
    doc_id = docs["doc_id"].cast("long")
    key_parts = coalesce(doc_id, lit(0)), xxhash64(doc_id.isNull(), docs["text"])
    return unhex(concat(*(lpad(F.hex(part), 16, "0") for part in key_parts)))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``key``, ``doc_id`` and ``text`` to avoid collisions with temporary columns."""
    return docs.select(
        row_key(docs).alias("key"),
        docs["doc_id"].cast("long").alias("doc_id"),
        coalesce(docs["text"], lit("")).alias("text"),
    )


def left_join_by_key(docs: DataFrame, attributes_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``attributes_df``, which must have at most one row per ``key``.

    Joined columns replace existing columns of the same name and are null for unmatched documents.
    """
    base_df = docs.drop(*(name for name in attributes_df.columns if name != "key"))
    # Compute the join key as a column so that unused text can be pruned before the shuffle.
    join_key = make_unique_name("key")
    keyed_df = base_df.withColumn(join_key, row_key(base_df))
    return keyed_df.join(
        attributes_df.withColumnRenamed("key", join_key), join_key, "left"
    ).drop(join_key)


def filter_by_key(docs: DataFrame, keys_df: DataFrame, how: str = "semi") -> DataFrame:
    """Keep documents whose ``key`` is present in (``semi``) or absent from (``anti``) ``keys_df``."""
    return docs.join(keys_df, row_key(docs) == keys_df["key"], how)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in shared scratch storage so that it survives executor loss.

    The upstream shuffle files are no longer needed, so Spark is told to clean them up immediately.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        return stash(
            df,
            join(
                _work_folder.get() or get_scratch_root(spark), make_unique_name(label)
            ),
        )
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Run ``step``, materialize its result with :func:`saved` and delete its intermediate tables.

    A pipeline therefore only needs space for one step's intermediate tables at a time.
    """
    with temporary_dir(spark, "work") as work_dir:
        token = _work_folder.set(work_dir)
        try:
            result_df = step()
        finally:
            _work_folder.reset(token)
        return saved(result_df, label)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition. Each item it yields holds one array per ``schema`` column."""
    return df.mapInArrow(_wrap_with_schema(func, schema), schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[Batches], Iterable],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group's iterator of record batches, as in :func:`map_batches`."""
    return df.groupBy(*group_cols).applyInArrow(_wrap_with_schema(func, schema), schema)


def _wrap_with_schema(
    func: Callable[[Batches], Iterable], schema: str
) -> Callable[[Batches], Batches]:
    register_pickle_by_value()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Spark keeps idle workers alive, and each would otherwise retain its largest batch's memory.
        pa.default_memory_pool().release_unused()

    return wrapper
