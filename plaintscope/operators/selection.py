"""Exact selection of the k-th smallest 64-bit key, without sorting.

``orderBy().limit(k)`` sends up to k rows from every partition to one task. Radix selection instead
counts keys by their leading bits and narrows to the bucket containing the target rank. Each
pass reads only the key and returns a bounded histogram; three passes cover 10^11 hashed rows.
"""

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    expr,
    inline,
    lit,
    when,
)

_KEY_BITS = 64
_RADIX_BITS = 12
_MAX_COLLECT_ROWS = 2**14


@dataclass(frozen=True)
class Cutoff:
    """The key at a target rank. Of the ``holders`` rows tied on it, ``places`` are selected."""

    key: int
    holders: int
    places: int


@dataclass(frozen=True)
class _Bucket:
    """A radix bucket of ``size`` keys sharing a group and ``prefix``, with its target ``rank``."""

    group: Hashable
    prefix: int
    open_bits: int
    size: int
    rank: int

    @property
    def next_open_bits(self) -> int:
        return (
            0
            if self.size <= _MAX_COLLECT_ROWS
            else max(self.open_bits - _RADIX_BITS, 0)
        )


def _find_bucket_at_rank(
    histogram: dict[int, int], remaining_bits: int, group: Hashable, rank: int
) -> _Bucket:
    for prefix, size in sorted(histogram.items()):
        if 0 < rank <= size:
            return _Bucket(group, prefix, remaining_bits, size, rank)
        rank -= size
    raise ValueError(
        "The rank lies outside the group, or the rows changed between two passes"
    )


def _build_histograms(prefixes: DataFrame) -> dict[Hashable, dict[int, int]]:
    histograms = defaultdict(dict)
    for group, prefix, size in prefixes.groupBy("owner", "prefix").count().collect():
        histograms[group][prefix] = size
    return histograms


class KeyRanks:
    """Rank queries on a non-null bigint column, globally or by a low-cardinality group column."""

    def __init__(self, df: DataFrame, key: str, group_col: str | None = None):
        self._keys = df.selectExpr(f"{group_col or 'NULL'} AS owner", f"{key} AS key")
        prefix_expr = f"shiftright(key, {_KEY_BITS - _RADIX_BITS}) AS prefix"
        self._top_level = _build_histograms(self._keys.selectExpr("owner", prefix_expr))

    @property
    def sizes(self) -> dict[Hashable, int]:
        """Row count per group. Without a group column the only group is ``None``."""
        return {
            group: sum(counts.values()) for group, counts in self._top_level.items()
        }

    @property
    def total(self) -> int:
        """Total row count across all groups."""
        return sum(self.sizes.values())

    def cutoffs(self, targets: Sequence[tuple[Hashable, int]]) -> list[Cutoff]:
        """Return the cutoff for each ``(group, rank)``. Ranks are 1-based; targets share scans."""
        buckets = [
            _find_bucket_at_rank(
                self._top_level.get(group, {}), _KEY_BITS - _RADIX_BITS, group, rank
            )
            for group, rank in targets
        ]
        while unresolved := {
            i: bucket for i, bucket in enumerate(buckets) if bucket.open_bits
        }:
            histograms = self._look_inside(unresolved)
            for i, bucket in unresolved.items():
                buckets[i] = _find_bucket_at_rank(
                    histograms[i], bucket.next_open_bits, bucket.group, bucket.rank
                )
        return [Cutoff(bucket.prefix, bucket.size, bucket.rank) for bucket in buckets]

    def _look_inside(self, buckets: dict[int, _Bucket]) -> dict[int, dict[int, int]]:
        predicates, prefix_exprs = [], []
        for bucket_id, bucket in buckets.items():
            in_bucket = col("owner").eqNullSafe(bucket.group) & expr(
                f"shiftright(key, {bucket.open_bits}) = {bucket.prefix}L"
            )
            prefix_expr = f"struct({bucket_id} AS owner, shiftright(key, {bucket.next_open_bits}) AS prefix)"
            predicates.append(in_bucket)
            prefix_exprs.append(when(in_bucket, expr(prefix_expr)))
        matching_keys = self._keys.filter(reduce(or_, predicates))
        return _build_histograms(
            matching_keys.select(inline(array_compact(array(*prefix_exprs))))
        )


def keep_lowest(
    df: DataFrame,
    key: str,
    sizes: Sequence[int],
    tie_break: Sequence[Column | str] = (),
) -> DataFrame:
    """For each size, return exactly that many rows with the smallest ``key``, or all if fewer.

    The ``max_rows`` column identifies each selection. ``df`` is scanned several times, so it
    should be a stored table or a cheap projection of one.
    """
    sizes = sorted(set(sizes))
    if not sizes or sizes[0] < 0:
        raise ValueError(f"Expected sample sizes of 0 or more, not {sizes}")
    ranks = KeyRanks(df, key)
    total_rows = ranks.total
    cutoff_sizes = [size for size in sizes if 0 < size < total_rows]

    predicates = [f"max_rows >= {total_rows}"]
    selected_ties = []
    for size, cutoff in zip(
        cutoff_sizes, ranks.cutoffs([(None, size) for size in cutoff_sizes])
    ):
        if cutoff.places == cutoff.holders:
            predicates.append(f"max_rows = {size} AND {key} <= {cutoff.key}L")
        else:
            predicates.append(f"max_rows = {size} AND {key} < {cutoff.key}L")
            tied_rows = df.filter(f"{key} = {cutoff.key}L").orderBy(key, *tie_break)
            selected_ties.append(
                tied_rows.limit(cutoff.places).withColumn("max_rows", lit(size))
            )

    exploded = df.withColumn("max_rows", explode(array(*map(lit, sizes))))
    return reduce(
        DataFrame.unionByName, selected_ties, exploded.filter(" OR ".join(predicates))
    )
