"""Data quality checks on a raw feed: rejected rows, duplicates and field completeness.

A feed holds the 18 raw fields as strings, plus ``feed_row`` (source order) and ``source_file``.
Checks that involve duplicates find the duplicate ids without reading the wide fields and join only
those ids back to the feed.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    isnull,
    left,
    length,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from plaintscope.functions.dates import DateLike, as_date_column
from plaintscope.functions.parsing import parse_date, parse_id
from plaintscope.functions.rounding import rounded_ratio
from plaintscope.functions.text import null_if_missing, equals_ignore_case, strip
from plaintscope.operators.barrier import with_pushdown_barrier
from plaintscope.operators.cleaning import START_DATE, coerce_id, parse_fields
from plaintscope.operators.keyed import find_duplicate_keys
from plaintscope.operators.lookup import fits_broadcast, lookup_join, measure
from plaintscope.operators.membership import split_by_keys
from plaintscope.operators.reports import compute_table_totals
from plaintscope.runtime.scratch import materialize
from plaintscope.runtime.session import create_local_df
from plaintscope.schema import EXPORT_FIELDS

# Values at least this long are profiled by their prefix and a digest.
_PREFIX_LENGTH = 64


def with_rejection_reason(feed: DataFrame, start: DateLike = START_DATE) -> DataFrame:
    """Add ``parsed_id``, ``reason`` and ``first_feed_row``, leaving the raw fields unchanged.

    ``reason`` is the first rule that rejects the row, or null if the row is accepted:
    ``bad_id``, ``bad_date``, ``no_product``, ``no_company``, ``duplicate``, ``before_start``.
    For a duplicate, ``first_feed_row`` identifies the first valid occurrence of its id.
    """
    parsed = feed.withColumns(
        {
            "parsed_id": parse_id("complaint_id"),
            "_received": parse_date("date_received"),
        }
    )
    validation_error = (
        when(isnull("parsed_id"), "bad_id")
        .when(isnull("_received"), "bad_date")
        .when(null_if_missing("product").isNull(), "no_product")
        .when(null_if_missing("company").isNull(), "no_company")
    )
    checked = with_pushdown_barrier(
        parsed.withColumn("_defect", validation_error),
        ["parsed_id", "_received", "_defect"],
    ).withColumn("_valid_id", expr("if(_defect IS NULL, parsed_id, NULL)"))

    is_duplicate = col("feed_row") > col("first_feed_row")
    cutoff_reason = when(col("_received") < as_date_column(start), "before_start")
    return _with_first_feed_row(checked, "_valid_id").select(
        *feed.columns,
        "parsed_id",
        coalesce("_defect", when(is_duplicate, "duplicate"), cutoff_reason).alias(
            "reason"
        ),
        when(is_duplicate, col("first_feed_row")).alias("first_feed_row"),
    )


def _with_first_feed_row(df: DataFrame, key: str) -> DataFrame:
    """Add ``first_feed_row``, the position of each duplicate key's first occurrence.

    Only candidate duplicates are ever shuffled. That join is materialized, so it runs once
    regardless of how many outputs are derived from the result.
    """
    duplicates = find_duplicate_keys(df, key, "feed_row")
    first_seen = duplicates.drop("count")
    size_bytes = measure(duplicates)
    if fits_broadcast(df.sparkSession, size_bytes):
        return df.join(broadcast(first_seen), key, "left")
    non_duplicates, candidates = split_by_keys(df, duplicates, key)
    joined = lookup_join(
        candidates,
        first_seen,
        key,
        spread_by=["feed_row"],
        lookup_bytes=size_bytes,
        key_counts=duplicates,
    )
    return non_duplicates.unionByName(materialize(joined), allowMissingColumns=True)


def quarantine_rows(feed: DataFrame, start: DateLike = START_DATE) -> DataFrame:
    """Return the rows that :func:`with_rejection_reason` marks as rejected."""
    return with_rejection_reason(feed, start).filter("reason IS NOT NULL")


def _find_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Return the parsed ids that occur more than once, counting both valid and invalid rows."""
    return find_duplicate_keys(coerce_id(feed), "complaint_id", "feed_row")


def summarize_duplicate_keys(feed: DataFrame) -> DataFrame:
    """Count the copies, source files and distinct variants of each duplicate id.

    Variants are compared by a SHA-256 digest of the raw fields to avoid shuffling narratives.
    """
    digest = unhex(sha2(to_json(struct(*EXPORT_FIELDS[1:])), 256))
    key = "complaint_id"
    duplicates = _find_duplicate_ids(feed)
    _, candidates = split_by_keys(
        with_pushdown_barrier(coerce_id(feed), [key]), duplicates, key
    )
    hashed = candidates.select(key, "feed_row", "source_file", digest.alias("variant"))
    return (
        lookup_join(
            hashed,
            duplicates,
            key,
            "semi",
            spread_by=["feed_row"],
            key_counts=duplicates,
        )
        .groupBy("complaint_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("source_file").alias("files"),
            count_distinct("variant").alias("variants"),
            F.min("feed_row").alias("first_feed_row"),
            F.max("feed_row").alias("last_feed_row"),
        )
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Count the failures of each validation rule per source file. A row may fail several rules."""
    has_sent_date = null_if_missing("date_sent_to_company").isNotNull()
    parsed = parse_fields(feed.withColumn("has_sent_date", has_sent_date)).withColumn(
        "answer", strip("timely_response")
    )
    row_rules = {
        "bad_id": isnull("complaint_id"),
        "bad_date": isnull("date_received"),
        "no_product": isnull("product"),
        "no_company": isnull("company"),
        "blank_required": (strip("product") == "") | (strip("company") == ""),
        "bad_sent_date": expr("has_sent_date AND date_sent_to_company IS NULL"),
        "sent_before_received": expr("date_sent_to_company < date_received"),
        "bad_timely": ~(
            equals_ignore_case("answer", "yes") | equals_ignore_case("answer", "no")
        ),
    }
    checked = parsed.withColumns(row_rules)
    rule_names = [*row_rules, "repeated_id"]
    duplicates = _find_duplicate_ids(feed)
    return (
        lookup_join(
            checked,
            duplicates,
            "complaint_id",
            spread_by=["feed_row"],
            key_counts=duplicates,
        )
        .withColumn("repeated_id", col("feed_row") > col("first_feed_row"))
        .groupBy("source_file")
        .agg(
            count("*").alias("row_count"),
            *(count_if(rule).alias(rule) for rule in rule_names),
        )
        .unpivot(["source_file", "row_count"], rule_names, "rule", "failures")
        .selectExpr(
            "source_file",
            "rule",
            "row_count",
            "failures",
            "failures / row_count AS failure_rate",
        )
    )


def profile_columns(
    feed: DataFrame, columns: Sequence[str] = EXPORT_FIELDS
) -> DataFrame:
    """Profile each raw column's completeness, exact cardinality, maximum length and mode.

    Long values are grouped by prefix and SHA-256 digest, so narratives are never shuffle keys.
    If a column's most frequent value is long, a second, filtered scan fetches it in full.
    """
    prefix = left("value", lit(_PREFIX_LENGTH))
    is_long_value = length("head") == _PREFIX_LENGTH
    digest = unhex(sha2(concat_ws("=", "column_name", "value"), 256))
    values = (
        feed.unpivot([], list(columns), "column_name", "raw")
        .select("column_name", null_if_missing("raw").alias("value"))
        .withColumn("head", prefix)
        .withColumn("digest", when(is_long_value, digest))
    )
    value_counts = materialize(
        values.groupBy("column_name", "head", "digest").agg(
            count("*").alias("n"), F.max(length("value")).alias("length")
        )
    )
    # Add a zero count for each column so that it still gets a row when the feed is empty.
    column_names = create_local_df(
        feed.sparkSession, zip(columns), "column_name STRING"
    )
    profile = materialize(
        value_counts.unionByName(
            column_names.withColumn("n", lit(0)), allowMissingColumns=True
        )
        .groupBy("column_name")
        .agg(
            expr("sum(n) AS row_count"),
            expr("sum(if(head IS NULL, n, 0)) AS missing"),
            expr("count(head) AS distinct_values"),
            expr("max(length) AS max_length"),
            expr("min(if(head IS NULL, NULL, struct(-n, head))).head AS head"),
            expr("max(if(head IS NULL, NULL, n)) AS n"),
        )
    )

    # Safe to broadcast: the profile has only one row per column.
    top_prefixes = broadcast(profile.filter(is_long_value))
    top_digests = value_counts.join(
        top_prefixes, ["column_name", "head", "n"], "semi"
    ).select("digest")
    full_top_values = (
        values.drop("digest")
        .join(top_prefixes, ["column_name", "head"], "semi")
        .groupBy("column_name", digest.alias("digest"))
        .agg(first("value").alias("value"))
        .join(top_digests, "digest", "semi")
        .groupBy("column_name")
        .agg(F.min("value").alias("value"))
    )
    return profile.join(full_top_values, "column_name", "left").selectExpr(
        "* EXCEPT (head, n, value)",
        "coalesce(value, head) AS top_value",
        "n AS top_count",
    )


def data_profile(
    sample: DataFrame,
    rows_scanned: int,
    eligible_rows: int,
    start: DateLike = START_DATE,
) -> DataFrame:
    """Return a one-row audit of an ingest run: its row counts and the stored sample's coverage."""
    return compute_table_totals(sample).select(
        as_date_column(start).alias("start_date_filter"),
        lit(rows_scanned).cast("bigint").alias("rows_scanned"),
        lit(eligible_rows).cast("bigint").alias("eligible_rows"),
        col("complaints").alias("sample_rows"),
        "min_date",
        "max_date",
        col("products").alias("unique_products"),
        col("companies").alias("unique_companies"),
        rounded_ratio("narratives", "complaints", 4, half_even=True).alias(
            "narrative_share"
        ),
        rounded_ratio("timely", "complaints", 4, half_even=True).alias(
            "timely_response_share"
        ),
    )
