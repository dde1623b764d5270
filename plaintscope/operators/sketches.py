"""Approximate aggregations whose shuffle size does not grow with cardinality."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    expr,
    from_json,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_json,
    trunc,
)

from plaintscope.functions.dates import year_month
from plaintscope.operators.cleaning import with_derived_columns

# 2^14 HyperLogLog registers have a standard error of 0.8%.
_REGISTER_BITS = 14
_COVERAGE = {"companies": "company", "zip_codes": "zip_code"}

# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
_COUNTERS_PER_INVERSE_SHARE = 16
_MERGE_BUCKETS = 256


def build_coverage_sketches(complaints: DataFrame) -> DataFrame:
    """Build row counts and mergeable company and ZIP code HLL sketches per month and product."""
    # The sketch ignores empty strings, so add a prefix to count them as a distinct value.
    sketches = (
        expr(f"hll_sketch_agg('=' || {column}, {_REGISTER_BITS}) AS {name}")
        for name, column in _COVERAGE.items()
    )
    return (
        complaints.groupBy(trunc("date_received", "month").alias("month"), "product")
        .agg(count("*").alias("complaints"), *sketches)
        .select(
            year_month("month").alias("year_month"), "product", "complaints", *_COVERAGE
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct company and ZIP code counts over a cube of month and product."""
    grain = "elt(int(grouping_id()) + 1, 'month_product', 'month', 'product', 'total')"
    return (
        sketches.cube("year_month", "product")
        .agg(
            expr(grain).alias("grain"),
            F.sum("complaints").alias("complaints"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _COVERAGE
            ),
        )
        .select("grain", "year_month", "product", "complaints", *_COVERAGE)
    )


def approx_quantiles(
    complaints: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate routing delay and narrative length quantiles per product, within ``rank_error``."""
    probabilities = lit([float(quantile) for quantile in quantiles])
    return (
        with_derived_columns(
            complaints, "response_days", "has_narrative", "narrative_word_count"
        )
        .withColumn(
            "narrative_word_count",
            expr("if(has_narrative = 1, narrative_word_count, NULL)"),
        )
        .unpivot(
            "product", ["response_days", "narrative_word_count"], "measure", "value"
        )
        .filter("value IS NOT NULL")
        .groupBy("product", "measure")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("value", probabilities, ceil(1 / rank_error)).alias(
                "estimate"
            ),
            probabilities.alias("quantile"),
        )
        .select(
            "product",
            "measure",
            "row_count",
            inline(arrays_zip("quantile", "estimate")),
        )
        .select("product", "measure", "quantile", "row_count", "estimate")
    )


def approx_top_drivers(
    complaints: DataFrame,
    dimensions: Sequence[str] = ("company", "product", "issue", "state"),
    min_share: float = 0.001,
) -> DataFrame:
    """Find the most frequent value combinations (heavy hitters) in one pass with fixed memory.

    The count error is below ``min_share / 4`` of all rows, so every combination with a share of
    at least ``min_share`` is reported, and none with less than half of that.
    """
    num_counters = ceil(_COUNTERS_PER_INVERSE_SHARE / min_share)
    max_candidates = ceil(2 / min_share)
    items = complaints.select(to_json(struct(*dimensions)).alias("item"))
    # Combining zero sketches raises an error, so add a null item to guarantee at least one.
    null_row = complaints.sparkSession.range(1, numPartitions=1).select(lit(None))

    # Merge sketches in two stages, so that no task receives one from every input partition.
    partial_sketches = (
        items.union(null_row)
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters}) AS sketch"),
            count("item").alias("complaints"),
        )
    )
    # Spark's combiner also fails on an empty partition, so use one partition for these few rows.
    merged = partial_sketches.repartition(1).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("complaints").alias("total_complaints"),
    )
    return (
        merged.selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {max_candidates}))"
        )
        .filter(f"item IS NOT NULL AND count >= {0.75 * min_share}D * total_complaints")
        .withColumn("item", from_json("item", complaints.select(*dimensions).schema))
        .selectExpr("item.*", "count AS estimated_complaints", "total_complaints")
    )
