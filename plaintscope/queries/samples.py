"""Reproducible hash samples at the standard size and a smaller size for quick exploration."""

from pyspark.sql import DataFrame, SparkSession

from plaintscope.operators import sample_audit, sampling
from plaintscope.operators.cleaning import START_DATE, clean_feed
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import run_concurrently
from plaintscope.sources.catalog import load

SMALL_SAMPLE_ROWS = 1000
SAMPLE_SIZES = (sampling.SAMPLE_ROWS, SMALL_SAMPLE_ROWS)


def stable_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complaints with the lowest id hashes for each sample size."""
    return sampling.stable_samples(
        load(spark, data_dir, "complaints"), SAMPLE_SIZES
    ).select(
        "max_rows", "complaint_id", "sample_key", "date_received", "product", "company"
    )


def merge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned feed into the stored table's sample."""
    columns = ("date_received", "company", "company_response")
    stored_df = load(spark, data_dir, "complaints").select("complaint_id", *columns)
    feed_df = load(spark, data_dir, "complaint_feed")
    batch_df, existing_sample_df = run_concurrently(
        spark,
        lambda: clean_feed(feed_df, START_DATE).select(*stored_df.columns),
        lambda: materialize(sampling.stable_sample(stored_df, max(SAMPLE_SIZES))),
    )
    return sampling.merge_samples(batch_df, existing_sample_df, SAMPLE_SIZES).select(
        "max_rows", "complaint_id", "origin", "sample_key", *columns
    )


def sample_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sample's product, state and month distributions with the full table."""
    return sample_audit.measure_sample_representativeness(
        load(spark, data_dir, "complaints"), SAMPLE_SIZES
    )


def sample_risk_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the emerging risks that each sample matches, misses or adds versus the full table."""
    return sample_audit.compare_sample_risks(
        load(spark, data_dir, "complaints"), SAMPLE_SIZES
    )
