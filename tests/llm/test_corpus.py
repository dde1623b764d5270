"""Tests for scratch table cleanup after a pipeline step."""

from pathlib import Path

import pytest

from plaintscope.llm.corpus import saved, materialize_step
from plaintscope.runtime.scratch import get_scratch_root


def list_scratch_tables(spark):
    return {
        marker.parent.name for marker in Path(get_scratch_root(spark)).rglob("_SUCCESS")
    }


def test_step_keeps_only_result_and_existing_tables(spark):
    numbers_df = saved(spark.range(5), "numbers")
    tables_before = list_scratch_tables(spark)
    result_df = materialize_step(
        spark, lambda: saved(numbers_df, "copy").filter("id > 1"), "result"
    )
    assert [
        name.split("-")[0] for name in list_scratch_tables(spark) ^ tables_before
    ] == ["result"]
    assert (result_df.count(), numbers_df.count()) == (3, 5)


def test_failed_step_cleans_up_intermediate_tables(spark):
    def failing_step():
        saved(spark.range(5), "copy")
        raise RuntimeError("stopped")

    tables_before = list_scratch_tables(spark)
    with pytest.raises(RuntimeError, match="stopped"):
        materialize_step(spark, failing_step, "result")
    assert list_scratch_tables(spark) == tables_before
