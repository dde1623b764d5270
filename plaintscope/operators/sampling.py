"""Deterministic, exact-size sampling by hashed id, independent of row order and partitioning."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from plaintscope.functions.hashing import (
    seeded_hash,
    splitmix_steps,
    to_unsigned,
    unsigned_mod,
)
from plaintscope.operators.barrier import with_pushdown_barrier
from plaintscope.operators.selection import KeyRanks, keep_lowest
from plaintscope.runtime.scratch import materialize

SAMPLE_ROWS = 250_000
TRAINING_ROWS = 150_000
SEED = 42

HASH = "_sample_hash"


def with_sample_hash(df: DataFrame, key: str = "complaint_id") -> DataFrame:
    """Add :data:`HASH`, a bigint column with the same ordering as the id's unsigned sample key."""
    df = df.withColumn(HASH, expr(f"cast({key} AS BIGINT)"))
    for step in splitmix_steps(HASH):
        df = df.withColumn(HASH, step)
    return with_pushdown_barrier(df, [HASH])


def with_fold(df: DataFrame, num_folds: int, key: str = "complaint_id") -> DataFrame:
    """Add ``fold``, the sample key modulo ``num_folds``. Assignments are stable as data grows."""
    hashed = with_sample_hash(df, key)
    return hashed.withColumn("fold", unsigned_mod(HASH, num_folds)).drop(HASH)


def _with_sample_key(df: DataFrame) -> DataFrame:
    return df.withColumn("sample_key", to_unsigned(HASH)).drop(HASH)


def stable_samples(
    df: DataFrame, sizes: Sequence[int], key: str = "complaint_id"
) -> DataFrame:
    """Return nested lowest-hash samples, one per size, adding ``max_rows`` and ``sample_key``."""
    return _with_sample_key(keep_lowest(with_sample_hash(df, key), HASH, sizes))


def stable_sample(
    df: DataFrame, max_rows: int = SAMPLE_ROWS, key: str = "complaint_id"
) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest id hashes, or all rows if there are fewer."""
    return stable_samples(df, [max_rows], key).drop("max_rows", "sample_key")


def _filter_by_max_hash(df: DataFrame, max_hash: int, key: str) -> DataFrame:
    return with_sample_hash(df, key).filter(f"{HASH} <= {max_hash}L").drop(HASH)


def filter_by_sample_cutoff(
    df: DataFrame, population: DataFrame, max_rows: int, key: str = "complaint_id"
) -> DataFrame:
    """Filter ``df`` to rows at or below the hash cutoff of the stable sample of ``population``.

    This allows the cutoff to be computed from ids alone, then applied to wide rows as a filter.
    """
    if max_rows < 1:
        return df.limit(0)
    ranks = KeyRanks(with_sample_hash(population, key), HASH)
    if ranks.total <= max_rows:
        return df
    (cutoff,) = ranks.cutoffs([(None, max_rows)])
    return _filter_by_max_hash(df, cutoff.key, key)


def filter_sample_candidates(
    batch: DataFrame, sample: DataFrame, max_rows: int, key: str = "complaint_id"
) -> DataFrame:
    """Drop ``batch`` rows whose hash exceeds the maximum in ``sample``, if the sample is full."""
    sample_size, max_hash = (
        with_sample_hash(sample, key).agg(count("*"), F.max(HASH)).first()
    )
    return (
        batch
        if sample_size < max(max_rows, 1)
        else _filter_by_max_hash(batch, max_hash, key)
    )


def merge_samples(
    batch: DataFrame,
    existing: DataFrame,
    sizes: Sequence[int],
    key: str = "complaint_id",
) -> DataFrame:
    """Merge a batch into a sample of each size, adding ``max_rows``, ``origin`` and ``sample_key``.

    ``existing`` is the largest sample, a superset of the smaller ones. See :func:`merge_sample`.
    """
    candidates = filter_sample_candidates(batch, existing, max(sizes), key).withColumn(
        "origin", lit("batch")
    )
    combined = existing.withColumn("origin", lit("existing")).unionByName(
        candidates, allowMissingColumns=True
    )
    hashed = materialize(with_sample_hash(combined, key))
    return _with_sample_key(
        keep_lowest(hashed, HASH, sizes, [expr("origin != 'existing'")])
    )


def merge_sample(
    batch: DataFrame,
    existing: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    key: str = "complaint_id",
) -> DataFrame:
    """Merge a batch into a sample. For disjoint ids this is equivalent to sampling all the data.

    Ids present in both inputs are not deduplicated. The existing row wins a tie at the cutoff.
    """
    return merge_samples(batch, existing, [max_rows], key).drop(
        "max_rows", "origin", "sample_key"
    )


def random_samples(
    df: DataFrame, sizes: Sequence[int], seed: int = SEED, key: str = "complaint_id"
) -> DataFrame:
    """Draw a seeded uniform sample without replacement per size, identified by ``max_rows``."""
    hashed = df.withColumn("_draw", seeded_hash(key, seed, "sample"))
    return keep_lowest(hashed, "_draw", sizes).drop("_draw")


def cap_rows(
    df: DataFrame,
    max_rows: int = TRAINING_ROWS,
    seed: int = SEED,
    key: str = "complaint_id",
) -> DataFrame:
    """Draw a seeded uniform sample of exactly ``max_rows`` rows, or all rows if there are fewer."""
    return random_samples(df, [max_rows], seed, key).drop("max_rows")


def allocate_proportionally(
    sample_size: int, class_sizes: dict[int, int]
) -> dict[int, int]:
    """Allocate ``sample_size`` proportionally across classes with the largest remainder method."""
    total = sum(class_sizes.values())
    quotas = {label: sample_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total), label),
    )
    for label in by_remainder[: sample_size - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def stratified_split(
    df: DataFrame,
    label_col: str,
    test_fraction: float = 0.2,
    seed: int = SEED,
    key: str = "complaint_id",
) -> DataFrame:
    """Add ``split``: exactly ``ceil(test_fraction * n)`` rows are ``test`` and the rest ``train``.

    Class proportions are preserved. Each row is compared with its class's hash cutoff, so the rows
    themselves are neither sorted nor shuffled.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not {test_fraction}"
        )
    hashed = df.withColumn("_draw", seeded_hash(key, seed, "split"))
    ranks = KeyRanks(hashed, "_draw", label_col)
    test_rows = ceil(Fraction(str(test_fraction)) * sum(ranks.sizes.values()))
    quotas = [
        (label, quota)
        for label, quota in allocate_proportionally(test_rows, ranks.sizes).items()
        if quota
    ]

    is_test = lit(False)
    for (label, _), cutoff in zip(quotas, ranks.cutoffs(quotas)):
        is_test |= (col(label_col) == label) & expr(f"_draw <= {cutoff.key}L")
    return hashed.withColumn("split", when(is_test, "test").otherwise("train")).drop(
        "_draw"
    )
