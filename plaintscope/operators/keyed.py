"""Skew-safe ranking, deduplication and filtering by key.

Spark evaluates ``row_number() <= n`` as a group limit on both sides of the shuffle, so each map
task emits at most ``n`` rows per key, regardless of how many rows the key has.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, struct

from plaintscope.operators.lookup import fits_broadcast, measure, estimate_size_bytes
from plaintscope.operators.membership import split_by_keys
from plaintscope.runtime.scratch import materialize


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def top_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    if not by:
        rows = rows.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``."""
    return top_per_group(rows, key, order_by, 1, "_place").drop("_place")


def find_duplicate_keys(rows: DataFrame, key: str, position_col: str) -> DataFrame:
    """Return duplicate non-null keys with their ``count`` and ``first_<position_col>``.

    The result is checkpointed because it is meant to be sized and then joined back.
    """
    key_counts = rows.groupBy(key).agg(
        F.min(position_col).alias(f"first_{position_col}"), F.count(key).alias("count")
    )
    return materialize(key_counts.filter("count > 1"))


def build_key_filter(other_df: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Build a function that keeps rows whose key occurs in ``other_df``.

    Small key sets are broadcast to avoid a shuffle. A min/max key filter is also applied so that
    Parquet scans can skip data outside that range.
    """
    keys = other_df.select(key)
    size_bytes, min_key, max_key = keys.agg(
        estimate_size_bytes(keys), F.min(key), F.max(key)
    ).first()
    if fits_broadcast(other_df.sparkSession, size_bytes):
        keys = broadcast(keys)
    return lambda rows: rows.filter(col(key).between(min_key, max_key)).join(
        keys, key, "semi"
    )


def semi_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key is in ``other_df``, using :func:`build_key_filter`."""
    return build_key_filter(other_df, key)(rows)


def anti_join(rows: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose key is not in ``other_df``, shuffling at most candidate matches."""
    keys = other_df.select(key)
    if fits_broadcast(rows.sparkSession, measure(keys)):
        return rows.join(broadcast(keys), key, "anti")
    unmatched_df, candidates_df = split_by_keys(rows, keys, key)
    return candidates_df.join(keys, key, "anti").unionByName(unmatched_df)


def upsert_by_key(rows: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Upsert ``updates_df`` into ``rows``, replacing rows with a matching key."""
    return anti_join(rows, updates_df, key).unionByName(
        updates_df, allowMissingColumns=True
    )


def filter_superseding_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    *,
    first_wins: bool = False,
) -> DataFrame:
    """Return incoming rows that have a new key or sort after the existing row by ``order_by``.

    With ``first_wins``, they must sort before it instead. Both inputs must have one row per key.
    """
    sort_key = struct(*order_by)
    matched_df = semi_join(existing_df, incoming_df, key).select(
        key, sort_key.alias("_rival")
    )
    supersedes = sort_key < col("_rival") if first_wins else sort_key > col("_rival")
    return (
        incoming_df.join(matched_df, key, "left")
        .filter(isnull("_rival") | supersedes)
        .drop("_rival")
    )


def require_unique(rows: DataFrame, key: str) -> None:
    """Raise :class:`DuplicateKeyError` if ``key`` has duplicate values."""
    duplicates_df = rows.groupBy(key).count().filter("count > 1")
    count, example_key = duplicates_df.agg(F.count("*"), F.min(key)).first()
    if count:
        raise DuplicateKeyError(
            f"{count} value(s) of {key} are stored twice, such as {example_key}"
        )
