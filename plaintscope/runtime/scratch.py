"""Scratch storage for intermediate results that must survive executor loss.

All data is written under ``spark.checkpoint.dir``, a directory shared across the cluster.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plaintscope.runtime.filesystem import OwnFolder, join

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_root_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch root. ``spark.checkpoint.dir`` is optional only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _root_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_local_scratch_root(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_local_scratch_root(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="plaintscope-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def make_unique_name(label: str) -> str:
    """Return a unique file or directory name prefixed with ``label``."""
    return f"{label}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch space."""
    return join(get_scratch_root(spark), make_unique_name(label))


@contextmanager
def temporary_dir(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory in shared scratch space and delete it on exit."""
    temp_dir = OwnFolder(spark, new_scratch_path(spark, label))
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint. Intended for narrow or aggregated data."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stash(rows: DataFrame, path: str) -> DataFrame:
    """Materialize ``rows`` to a new Parquet directory, so later scans can prune unused columns."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the block. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
