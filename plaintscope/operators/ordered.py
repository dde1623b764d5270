"""Order-dependent operations on groups that are too large for one task.

A window sends each group to a single task. Here the rows are first range-partitioned into slices
of roughly equal size. Windows then run within each slice, and only one summary row per slice is
exchanged between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id, struct, zeroifnull

from plaintscope.runtime.scratch import materialize

SLICE = "slice"


def with_range_slices(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition by ``order_by`` and add the non-decreasing partition id as ``slice``.

    The range boundaries are sampled and differ between evaluations. Checkpoint the result if it
    is read more than once, so that all consumers see the same slices.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column | str,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a per-group running sum ``<col>_so_far`` and total ``<col>_total`` for each value column.

    The running sum includes the current row. ``order_by`` must be unique within a group.
    """
    sliced = materialize(with_range_slices(df, *group_cols, order_by)).withColumn(
        "_piece", struct(*group_cols, SLICE)
    )

    group_window = Window.partitionBy(*(f"_piece.{name}" for name in group_cols))
    preceding_slices = group_window.orderBy(f"_piece.{SLICE}").rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_offsets = (
        sliced.groupBy("_piece")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .select(
            "_piece",
            *(
                F.sum(name).over(preceding_slices).alias(f"{name}_carried")
                for name in value_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in value_cols
            ),
        )
    )

    running_window = (
        Window.partitionBy("_piece")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(slice_offsets, "_piece").select(
        *df.columns,
        *(
            (zeroifnull(f"{name}_carried") + F.sum(name).over(running_window)).alias(
                f"{name}_so_far"
            )
            for name in value_cols
        ),
        *(f"{name}_total" for name in value_cols),
    )
