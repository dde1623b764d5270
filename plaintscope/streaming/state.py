"""Stateful stream deduplication that handles arbitrarily late duplicates."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plaintscope.runtime.session import create_child_session, register_pickle_by_value

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_stateful_session(spark: SparkSession) -> SparkSession:
    """Create a session that stores state in RocksDB, since state is unbounded without a watermark.

    Defaults to one state store per core unless ``spark`` sets the number of shuffle partitions.
    """
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    return create_child_session(spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings)


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grouped = pa.Table.from_batches([batch]).group_by(
            batch.schema.names, use_threads=False
        )
        yield from grouped.aggregate([]).to_batches()


def deduplicate_map_side(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle."""
    register_pickle_by_value()
    return df.mapInArrow(_deduplicate_batches, df.schema)


def deduplicate_stream(stream_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep the first row for each key. Rows that share a key must be identical.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle, so all duplicates
    of a hot key would go to one task. Deduplicating map-side first reduces this skew.
    """
    return deduplicate_map_side(stream_df).dropDuplicates(list(key))
