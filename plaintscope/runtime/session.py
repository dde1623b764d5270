"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import plaintscope

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the application's session, with ``settings`` overriding the defaults."""
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("plaintscope").config(map=options).getOrCreate()


def create_child_session(
    spark: SparkSession, defaults: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the configuration of ``spark`` but isolated temp views and settings.

    ``defaults`` apply only to keys that are not set on ``spark``.
    """
    child = spark.newSession()
    inherited_conf = child.conf.getAll
    for key, value in {**(defaults or {}), **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            child.conf.set(key, value)
    return child


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory rows, with exact size statistics for the planner."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Large scans are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to improve cluster utilisation.

    Returns their results in order. The first failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value() -> None:
    """Serialise this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(plaintscope)
