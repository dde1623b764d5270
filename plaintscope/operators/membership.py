"""Prefilter rows against a key set that is too large to broadcast, without shuffling the rows.

The keys are reduced to a Bloom filter, stored as a table of 64-bit words. Each key sets three bits
of one word. The filter is sized to the broadcast limit, so more keys only raise its false positive
rate.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from plaintscope.operators.lookup import get_broadcast_limit
from plaintscope.runtime.scratch import materialize

_BYTES_PER_WORD = 48
_MIN_WORDS = 1024


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is null or definitely not in ``keys``, and possible matches."""
    num_words = max(get_broadcast_limit(df.sparkSession) // _BYTES_PER_WORD, _MIN_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words)).alias("_word")
    bit_masks = (expr(f"shiftleft(1L, hash({key}, {seed}) & 63)") for seed in range(3))
    key_mask = reduce(Column.bitwiseOR, bit_masks)
    bloom_filter = materialize(
        keys.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    )

    probed = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_match = isnotnull(key) & key_mask.bitwiseAND(col("_bits")).eqNullSafe(
        key_mask
    )
    unmatched, candidates = (
        probed.filter(cond).drop("_word", "_bits")
        for cond in (~might_match, might_match)
    )
    return unmatched, candidates
