"""Near-duplicate document clustering with SuperMinHash, LSH banding, verification and union-find.

No step materialises all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each member of an LSH bucket is verified against the bucket's pivot, its most central node.
   This alone connects a cluster of near-identical documents of any size.
3. Buckets that still span multiple components are searched exhaustively, in block pairs of bounded
   size. Members that share too few shingles with other components to match are pruned first,
   which eliminates the buckets caused by common boilerplate.

Both sides of every join on a potentially skewed key are materialised tables, so that adaptive query
execution can split the skewed partitions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    max_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from plaintscope.llm import arrays
from plaintscope.llm.components import connected_components, with_component
from plaintscope.llm.corpus import (
    Batches,
    select_keyed_texts,
    map_batches,
    map_groups,
    row_key,
    saved,
)
from plaintscope.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from plaintscope.runtime.session import repartition_if_small

_SKETCH_BYTES = 2**19
# Fixed overhead added to each member's shingle count, so that blocks of tiny texts are bounded too.
_MEMBER_WEIGHT = 100


@dataclass(frozen=True)
class SimilarityConfig:
    """The similarity threshold and the LSH parameters used to generate candidates.

    A pair with Jaccard similarity ``s`` shares no band with probability of about
    ``(1 - s ** band_slots) ** bands``: one in eight million at 0.8, and far less above it.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_slots: int = 5
    block_shingles: int = 200_000

    def links(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity of two sets is at least ``min_percent``."""
        return 100 * intersection_size >= self.min_percent * (
            size + other_size - intersection_size
        )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``kept_key`` per input row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, whose edges are all
    verified on the full shingle sets. ``kept`` is true if it equals the row's own ``doc_id``, and
    ``kept_key`` is the row key of that representative document.

    A null or wordless text has no shingles and matches nothing. Duplicate rows are all returned
    with the same result. Rows that share a ``doc_id`` are grouped by their own texts. A null
    ``doc_id`` is included but sorts last, so ``component_id`` is null only if the group has no ids.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    sketches = map_batches(
        repartition_if_small(texts),
        partial(_compute_sketches, similarity),
        "key binary, doc_id long, n_shingles long, set_id binary, bands array<long>",
    )
    sketches = saved(sketches, "sketches").withColumn(
        "own", struct(isnull("doc_id").alias("unnamed"), "doc_id", "key")
    )
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles")
        .agg(F.min("own").alias("first"), first("bands").alias("bands"))
        .withColumn("node", monotonically_increasing_id())
    )
    shingle_sets = saved(shingle_sets, "sets")

    clustered = with_component(
        shingle_sets.select("set_id", "node", "first"),
        _cluster_shingle_sets(shingle_sets, texts, similarity),
    )
    representatives = saved(
        clustered.groupBy("component").agg(F.min("first").alias("leader")), "leaders"
    )
    set_representatives = clustered.join(representatives, "component").select(
        "set_id", "leader"
    )
    representative = coalesce("leader", "own")
    return sketches.join(set_representatives, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        representative["doc_id"].eqNullSafe(col("doc_id")).alias("kept"),
        representative["key"].alias("kept_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`find_near_duplicate_groups`."""
    representatives = (
        find_near_duplicate_groups(docs, similarity)
        .filter("kept")
        .selectExpr("kept_key AS key")
    )
    keyed_docs = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    return (
        keyed_docs.join(representatives, "key", "semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def _cluster_shingle_sets(
    shingle_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``component`` for each shingle set that has at least one match."""
    banded = shingle_sets.select("node", explode("bands").alias("bucket"))
    candidate_buckets = (
        banded.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    members = saved(
        banded.join(saved(candidate_buckets, "buckets"), "bucket"), "members"
    )
    # Texts nearer the centre of a cluster fall into larger buckets, so bucket size estimates centrality.
    centrality = members.groupBy("node").agg(F.sum("size").alias("mates"))
    candidates = (
        shingle_sets.join(centrality, "node")
        .select("node", "n_shingles", "mates", "first.key")
        .join(texts, "key")
        .dropDuplicates(["key"])
    )
    candidates = saved(
        candidates.select("node", "n_shingles", "mates", "text"), "candidates"
    )
    pivots = (
        members.join(candidates.select("node", "mates"), "node")
        .groupBy("bucket")
        .agg(F.max(struct("mates", "node"))["node"].alias("pivot"))
    )

    pairs = (
        members.join(saved(pivots, "pivots"), "bucket")
        .filter("node != pivot")
        .select("node", "pivot")
        .distinct()
        .join(candidates.select("node", "text"), "node")
        .join(candidates.selectExpr("node AS pivot", "text AS pivot_text"), "pivot")
    )
    pivot_components = connected_components(
        map_batches(
            pairs, partial(_verify_candidate_pairs, similarity), "a long, b long"
        )
    )

    unresolved = _filter_multi_component_buckets(
        with_component(
            members.filter("size > 2").select("bucket", "node"), pivot_components
        )
    )
    eligible_nodes = _prune_candidates(unresolved, candidates, similarity)
    block_pairs = _assign_block_pairs(
        saved(unresolved.join(eligible_nodes, "node"), "viable"),
        similarity.block_shingles,
    )
    cross_component_edges = map_groups(
        block_pairs.join(candidates.select("node", "text"), "node"),
        ["bucket", "low", "high"],
        partial(_find_block_pair_edges, similarity),
        "a long, b long",
    )
    return connected_components(
        cross_component_edges.union(pivot_components.filter("node != component"))
    )


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that contain more than one component."""
    mixed_buckets = members.groupBy("bucket").agg(
        (F.min("component") < F.max("component")).alias("mixed")
    )
    mixed_buckets = saved(mixed_buckets.filter("mixed"), "mixed")
    return saved(members.join(mixed_buckets, "bucket", "semi"), "unsettled")


def _prune_candidates(
    members: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node`` and ``n_shingles`` for members that could match a node in another component.

    A match requires ``min_percent`` of a node's shingles to occur in the other node, so at least
    that many must occur outside its own component.
    """
    nodes = candidates.join(members.select("node", "component").distinct(), "node")
    shingles = map_batches(
        nodes.drop("n_shingles"),
        partial(_explode_shingles, similarity),
        "node long, component long, shingle long",
    )
    cross_component_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("component") < F.max("component")).alias("crosses"))
        .filter("crosses")
    )
    return (
        shingles.join(saved(cross_component_shingles, "crossing"), "shingle", "semi")
        .groupBy("node")
        .count()
        .join(candidates.select("node", "n_shingles"), "node")
        .filter(100 * col("count") >= similarity.min_percent * col("n_shingles"))
        .drop("count")
    )


def _assign_block_pairs(members: DataFrame, block_shingles: int) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate each member to its block pairs.

    A bucket's largest component by weight gets dedicated blocks, which need not be compared with
    each other. Buckets with identical members, common across bands, are deduplicated.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum(col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
        bit_xor(xxhash64("node")).alias("roll"),
    )
    layouts = (
        component_stats.groupBy("bucket")
        .agg(
            max_by("component", "weight").alias("major"),
            ceil(F.max("weight") / block_shingles).alias("major_blocks"),
            ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "minor_blocks"
            ),
            bit_xor("roll").alias("roll"),
        )
        .filter("minor_blocks > 0")
        .dropDuplicates(["major", "roll"])
    )
    return (
        members.join(saved(layouts, "layouts"), "bucket")
        .withColumn("minor", expr("component != major"))
        .selectExpr(
            "*",
            """IF(minor, pmod(hash(node), minor_blocks),
                  minor_blocks + pmod(hash(node), major_blocks)) AS block""",
            "explode(sequence(0, minor_blocks + IF(minor, major_blocks, 0) - 1)) AS other",
        )
        .filter("block != other")
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .select("bucket", "low", "high", "node", "component", "minor")
    )


def _compute_sketches(similarity: SimilarityConfig, batches: Batches) -> Iterator:
    num_bands = similarity.bands
    for batch in arrays.split_batches(batches, _SKETCH_BYTES):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        band_keys = compute_band_keys(
            compute_signatures(shingle_sets, num_bands * similarity.band_slots),
            num_bands,
        )
        band_lists = pa.ListArray.from_arrays(
            num_bands * np.arange(len(shingle_sets) + 1), band_keys.ravel()
        )
        set_ids = [
            xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
        ]
        yield batch["key"], batch["doc_id"], list(
            map(len, shingle_sets)
        ), set_ids, band_lists


def _verify_candidate_pairs(similarity: SimilarityConfig, batches: Batches) -> Iterator:
    for batch in batches:
        sizes = arrays.byte_sizes(batch["text"]) + arrays.byte_sizes(
            batch["pivot_text"]
        )
        for batch_slice in arrays.balanced_slices(sizes, arrays.BATCH_BYTES):
            pairs = batch[batch_slice]
            pivots = pairs["pivot_text"].dictionary_encode()
            distinct_pivot_sets = build_shingle_sets(
                pivots.dictionary, similarity.shingle_words
            )
            pivot_sets = (distinct_pivot_sets[idx] for idx in pivots.indices.to_numpy())
            is_match = [
                similarity.links(
                    len(np.intersect1d(node_set, pivot_set, True)),
                    len(node_set),
                    len(pivot_set),
                )
                for node_set, pivot_set in zip(
                    build_shingle_sets(pairs["text"], similarity.shingle_words),
                    pivot_sets,
                )
            ]
            yield pairs.select(["node", "pivot"]).filter(is_match).columns


def _explode_shingles(similarity: SimilarityConfig, batches: Batches) -> Iterator:
    for batch in arrays.split_batches(batches):
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        row_idx = arrays.parent_indices(list(map(len, shingle_sets)))
        shingles = np.concatenate(shingle_sets).view(np.int64)
        yield batch["node"].take(row_idx), batch["component"].take(row_idx), shingles


def _find_block_pair_edges(similarity: SimilarityConfig, batches: Batches) -> Iterator:
    """Yield edges between components with matching members in a block pair, one edge per merge."""
    block_pair = pa.concat_batches(list(batches))
    shingle_sets = build_shingle_sets(block_pair["text"], similarity.shingle_words)
    sizes = np.array(list(map(len, shingle_sets)))
    offsets = arrays.sizes_to_offsets(sizes)
    distinct_shingles, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    components = block_pair["component"].to_numpy().copy()
    sources, targets = [], []
    for member in np.flatnonzero(block_pair["minor"].to_numpy(zero_copy_only=False)):
        shingle_mask = np.zeros(len(distinct_shingles), bool)
        shingle_mask[shingle_ids[offsets[member] : offsets[member + 1]]] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask.take(shingle_ids), offsets[:-1], dtype=np.int64
        )
        is_match = similarity.links(intersection_sizes, sizes[member], sizes) & (
            components != components[member]
        )
        if is_match.any():
            matched_components = np.unique(components[is_match])
            sources += [components[member]] * len(matched_components)
            targets += matched_components.tolist()
            components[np.isin(components, matched_components)] = components[member]
    if sources:
        yield sources, targets
