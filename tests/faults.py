"""Fault injection helpers for simulating job failures and executor loss."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from pyspark.sql import SparkSession

from plaintscope.runtime import filesystem


class Stopped(Exception):
    """A job failure injected by a test."""


@contextmanager
def fail_on_call(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Patch a function or method to raise :class:`Stopped` on invocation number ``call``."""
    original = getattr(owner, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise Stopped(name)
        return original(*args, **kwargs)

    with patch.object(owner, name, wrapper):
        yield


def fail_before_commit(commit_number: int = 1) -> AbstractContextManager[None]:
    """Fail a job after it writes a table's data but before it writes the commit marker."""
    return fail_on_call(filesystem, "create_text", commit_number)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate executor loss in a local session by dropping all shuffle output and cached blocks."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)
