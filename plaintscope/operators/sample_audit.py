"""Checks that the stable sample is representative of the full table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, struct

from plaintscope.operators.cleaning import with_derived_columns
from plaintscope.operators.keyed import top_per_group
from plaintscope.operators.risk import (
    TOP_N_RISKS,
    RISK_KEYS,
    emerging_risks,
    risk_order,
)
from plaintscope.operators.sampling import (
    HASH,
    SAMPLE_ROWS,
    stable_samples,
    with_sample_hash,
)
from plaintscope.operators.selection import KeyRanks
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import run_concurrently


def measure_sample_representativeness(
    complaints: DataFrame,
    sizes: Sequence[int] = (SAMPLE_ROWS,),
    fields: Sequence[str] = ("product", "state", "year_month"),
) -> DataFrame:
    """Compute each value's share of the table and the stable sample, and its extrapolated count."""
    hashed = with_sample_hash(with_derived_columns(complaints, "year_month"))
    ranks = KeyRanks(hashed, HASH)
    total_rows = ranks.total
    cutoff_sizes = [size for size in sizes if size < total_rows]
    cutoffs = dict(
        zip(cutoff_sizes, ranks.cutoffs([(None, size) for size in cutoff_sizes]))
    )

    def build_sample_count_expr(size: int) -> str:
        in_sample = f"{HASH} <= {cutoffs[size].key}L" if size in cutoffs else "true"
        return f"struct({size} AS max_rows, count_if({in_sample}) AS sample_rows)"

    counts = (
        hashed.unpivot(HASH, list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(
            count("*").alias("table_rows"),
            expr(f"array({', '.join(map(build_sample_count_expr, sizes))}) AS samples"),
        )
    )
    sample_size_expr = f"least(max_rows, {total_rows}L)"
    return counts.select("*", inline("samples")).selectExpr(
        "max_rows",
        "field",
        "value",
        "table_rows",
        "sample_rows",
        f"table_rows / {total_rows}L AS table_share",
        f"sample_rows / {sample_size_expr} AS sample_share",
        f"sample_rows * {total_rows}D / {sample_size_expr} AS estimated_rows",
    )


def _rank_risks(complaints: DataFrame, prefix: str) -> DataFrame:
    ranked = top_per_group(emerging_risks(complaints), [], risk_order(), TOP_N_RISKS)
    return ranked.select(
        struct(*RISK_KEYS).alias("pair"),
        col("position").alias(f"{prefix}_position"),
        col("risk_score").alias(f"{prefix}_score"),
    )


def compare_sample_risks(
    complaints: DataFrame, sizes: Sequence[int] = (SAMPLE_ROWS,)
) -> DataFrame:
    """Compare emerging risks between the full table and its sample, for each sample size.

    A risk that appears in only one ranking has a null position and score for the other.
    """
    scoring_input = with_derived_columns(complaints, "is_timely").select(
        "complaint_id", "date_received", *RISK_KEYS, "is_timely"
    )
    table_risks, samples = run_concurrently(
        complaints.sparkSession,
        lambda: materialize(_rank_risks(complaints, "table")),
        lambda: materialize(stable_samples(scoring_input, sizes)),
    )

    def compare_at_size(size: int) -> DataFrame:
        sample_risks = _rank_risks(samples.filter(col("max_rows") == size), "sample")
        joined = table_risks.join(sample_risks, "pair", "full")
        return joined.selectExpr(f"{size} AS max_rows", "pair.*", "* EXCEPT (pair)")

    return reduce(DataFrame.union, map(compare_at_size, sizes))
