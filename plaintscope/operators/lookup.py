"""Size-aware lookup joins: broadcast when the lookup table is small, salted shuffle otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from plaintscope.functions.columns import quote_identifier
from plaintscope.runtime.scratch import materialize

BROADCAST_SETTING = "spark.plaintscope.maxBroadcastBytes"
HOT_KEY_SETTING = "spark.plaintscope.hotKeyRows"

_DEFAULT_BROADCAST_BYTES = 64 * 2**20
_DEFAULT_HOT_KEY_ROWS = 500_000
_HASH_ENTRY_BYTES = 32
_FIELD_BYTES = 8
_SALT_TABLE_ROWS = 100_000


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= get_broadcast_limit(spark)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in a hash table."""
    size_exprs = [str(_HASH_ENTRY_BYTES + _FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        if not isinstance(field.dataType, NumericType | DatetimeType | BooleanType):
            size_exprs.append(
                f"coalesce(octet_length(string({quote_identifier(field.name)})), 0)"
            )
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def measure(df: DataFrame) -> int:
    """Evaluate :func:`estimate_size_bytes`. This runs a job, so ``df`` should be cheap to read."""
    return df.agg(estimate_size_bytes(df)).first()[0]


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast limit."""
    return broadcast(df) if fits_broadcast(df.sparkSession, measure(df)) else df


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: Sequence[str],
    lookup_bytes: int | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` by broadcast if it is small enough, or else by a salted shuffle.

    ``how`` is inner, left, semi or anti. ``spread_by`` lists the columns hashed into the salt. They
    should vary within a join key, as an id does. The lookup's size is measured unless
    ``lookup_bytes`` is given. ``key_counts`` supplies the fact row ``count`` for each potentially
    hot key, which avoids an extra scan.
    """
    size_bytes = measure(lookup) if lookup_bytes is None else lookup_bytes
    if fits_broadcast(facts.sparkSession, size_bytes):
        return facts.join(broadcast(lookup), key, how)
    if facts.isStreaming:
        raise ValueError(
            "A stream's hot keys are not known in advance; join each of its batches"
        )
    counts = facts.groupBy(key).count() if key_counts is None else key_counts
    return _salted_join(facts, lookup, key, how, spread_by, counts)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    spread_by: Sequence[str],
    key_counts: DataFrame,
) -> DataFrame:
    """Join with hot keys salted in proportion to their counts, replicating only their lookup rows.

    Keys outside the top ``_SALT_TABLE_ROWS`` each have a negligible share of rows and are unsalted.
    The salt is a deterministic hash, so a retried task sends every row to the same partition.
    """
    rows_per_task = int(
        facts.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    key_hash = xxhash64(key)
    hot_keys = materialize(
        key_counts.filter(col("count") > rows_per_task)
        .groupBy(key_hash.alias("_key_hash"))
        .agg(ceil(F.sum("count") / rows_per_task).alias("_salts"))
        .orderBy(desc("_salts"), "_key_hash")
        .limit(_SALT_TABLE_ROWS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", key_hash).join(
            broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    num_salts = expr("coalesce(_salts, 1L)")
    salted_facts = with_salt(facts, pmod(xxhash64(*spread_by), num_salts))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
