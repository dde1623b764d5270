"""Repeated-window detection across a corpus using super-k-mer partitioning.

A window is a fixed number of consecutive symbols (words or bytes). Its minimiser is the minimum
hash of the n-grams it contains, so identical windows have the same minimiser. Consecutive windows
usually share a minimiser and are shuffled to its bucket as one string, a super-k-mer. This shuffles
about three times the text size instead of a copy of every window. Hashes are only used for
partitioning; each bucket compares the actual text.

Three techniques limit skew, even when a third of the corpus shares a line or a whole text:

* Frequent n-grams rank last, so a window is partitioned by its rare content if it has any.
* Super-k-mers are deduplicated before and after the shuffle. Only one copy keeps its text.
* Bins that are still skewed are evicted from memory and repartitioned using longer n-grams.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, isnotnull, isnull, lit, struct

from plaintscope.llm import arrays
from plaintscope.llm.corpus import (
    Batches,
    select_keyed_texts,
    map_batches,
    map_groups,
    saved,
)
from plaintscope.runtime.session import repartition_if_small

BUCKET_BYTES = 8 * 2**20
FREQUENT_GRAM_COUNT = 1000

_NUM_BINS = 256
_GRAM_GROWTH = 4
_SHUFFLE_BUFFER_BYTES = 24 * 2**20
_SORT_BYTES = 2**19
_SLICE_SYMBOLS = 2**19
_MAX_RUN_LENGTH = 1024
_MAX_FREQUENT_GRAMS = 2**20
_LAST_RANK = 1 << 63

# One row per super-k-mer: target bucket and bin, document key, first window offset and window count.
# A null text means that all of its windows are already known to be duplicates.
_SUPERKMER_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "bin": pa.uint8(),
        "key": pa.binary(),
        "first": pa.int32(),
        "count": pa.int16(),
        "text": pa.binary(),
    }
)


class SymbolBatch(NamedTuple):
    """A batch of texts flattened into one sequence of symbols."""

    codes: np.ndarray
    bounds: np.ndarray
    data: bytes
    byte_offsets: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class WindowConfig:
    """Window and n-gram sizes, with the callbacks that tokenise texts and compare windows.

    ``find_repeats(texts, counts, width)`` takes super-k-mers and their window counts, and returns
    a boolean mask, in window order, of the windows that occur more than once.
    """

    width: int
    gram: int
    read: Callable[[pa.Array], SymbolBatch]
    find_repeats: Callable[[pa.Array, np.ndarray, int], np.ndarray]

    def __post_init__(self):
        if self.width < 1:
            raise ValueError("A window must hold at least one symbol")

    @property
    def expansion(self) -> float:
        """The expected ratio of total super-k-mer size to input text size."""
        return 1 + 2 * (self.width - 1) / (self.width - self.gram + 2)


def find_repeated_spans(
    docs: DataFrame,
    windows: WindowConfig,
    bucket_bytes: int = BUCKET_BYTES,
    frequent_count: int = FREQUENT_GRAM_COUNT,
) -> DataFrame:
    """Return ``key`` and ``removed_spans`` for each document that contains a repeated window.

    Spans are ``(start, stop)`` symbol positions. They are unordered and may overlap.
    """
    texts = select_keyed_texts(docs).select("key", lit(0).alias("start"), "text")
    span_dfs = []
    while True:
        payloads = super_kmers(texts, windows, bucket_bytes, frequent_count)
        # Buckets are evenly sized, so round-robin assignment balances tasks better than hashing.
        partitioned = payloads.repartitionById(_get_shuffle_partitions(docs), "bucket")
        # Once n-grams span a whole window, only identical windows share one, so deduplication suffices.
        crowd_bytes = bucket_bytes / 4 if windows.gram < windows.width else math.inf
        search = partial(_search_bucket, windows, crowd_bytes)
        results = map_groups(
            partitioned,
            ["bucket"],
            search,
            "key binary, start int, stop int, text binary",
        )
        results = saved(results, "repeats")
        span_dfs.append(results.filter("text IS NULL"))
        texts = results.filter("text IS NOT NULL").drop("stop")
        if not texts.count():
            break
        windows = replace(windows, gram=min(_GRAM_GROWTH * windows.gram, windows.width))
    spans_agg = collect_set(struct("start", "stop")).alias("removed_spans")
    return reduce(DataFrame.union, span_dfs).groupBy("key").agg(spans_agg)


def super_kmers(
    texts: DataFrame, windows: WindowConfig, bucket_bytes: int, frequent_count: int
) -> DataFrame:
    """Split texts into super-k-mers and assign them to buckets of about ``bucket_bytes`` each.

    ``texts`` must have ``key``, ``text`` and ``start`` (the text's offset within its document).
    The result has ``bucket`` and ``parcel`` (a compressed batch of super-k-mers).
    """
    texts = repartition_if_small(texts)
    total_bytes, frequent = _profile_corpus(texts, windows, frequent_count)
    min_buckets = math.ceil(total_bytes * windows.expansion / bucket_bytes)
    buckets = max(min_buckets, _get_shuffle_partitions(texts))
    emit = partial(
        _emit_bucket_payloads,
        windows,
        texts.sparkSession.sparkContext.broadcast(frequent),
        buckets,
    )
    return map_batches(texts, emit, "bucket int, parcel binary")


def covered(spans: pa.Array, bounds: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return a mask of the symbols covered by ``spans``, and each document's merged spans."""
    flat_spans, doc_idx = spans.flatten(), spans.value_parent_indices().to_numpy()
    # Pad each document by one position so that spans of adjacent documents are not merged.
    doc_offsets = bounds + np.arange(len(bounds))
    starts = np.sort(flat_spans.field("start").to_numpy() + doc_offsets[doc_idx])
    stops = np.sort(flat_spans.field("stop").to_numpy() + doc_offsets[doc_idx])
    overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
    starts, stops = np.delete(starts, overlaps + 1), np.delete(stops, overlaps)
    offsets = starts.searchsorted(doc_offsets)
    doc_idx = arrays.parent_indices(np.diff(offsets))
    edges = np.column_stack([starts - doc_idx, stops - doc_idx]).ravel()
    run_lengths = np.diff(edges, prepend=0, append=bounds[-1])
    mask = np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)
    relative_edges = [
        (edge - doc_offsets[doc_idx]).astype(np.int32) for edge in (starts, stops)
    ]
    merged = pa.StructArray.from_arrays(relative_edges, ["start", "stop"])
    return mask, pa.ListArray.from_arrays(offsets, merged)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _profile_corpus(
    texts: DataFrame, windows: WindowConfig, frequent_count: int
) -> tuple[int, np.ndarray]:
    """Return the corpus size in bytes and its most frequent n-grams. Both only affect partitioning."""

    def count_grams(batches: Batches) -> Iterator:
        for batch in arrays.split_batches(batches):
            yield [None], [int(arrays.byte_sizes(batch["text"]).sum())]
            for _, grams in _iter_gram_hashes(windows.read(batch["text"]), windows):
                grams.sort()
                starts, stops = arrays.find_true_runs(grams[3:] == grams[:-3])
                yield grams[starts].view(np.int64), stops - starts + 3

    counts = (
        map_batches(texts.select("text"), count_grams, "gram long, n long")
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
        .filter(isnull("gram") | (col("n") >= frequent_count))
        .orderBy(isnotnull("gram"), desc("n"), "gram")
        .limit(1 + _MAX_FREQUENT_GRAMS)
        .toArrow()
    )
    return sum(counts["n"][:1].to_pylist()), counts["gram"][1:].to_numpy().astype(
        np.uint64
    )


def _iter_gram_hashes(
    symbols: SymbolBatch, windows: WindowConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield 63-bit n-gram hashes in overlapping slices to bound memory use on long texts."""
    for offset in range(0, len(symbols.codes) - windows.width + 1, _SLICE_SYMBOLS):
        codes = symbols.codes[offset : offset + _SLICE_SYMBOLS + windows.width - 1]
        yield offset, arrays.hash_windows(codes, windows.gram) >> 1


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_superkmers(
    batch: pa.RecordBatch, windows: WindowConfig, frequent: arrays.HashSet, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the batch's super-k-mers. Every window belongs to exactly one of them."""
    symbols = windows.read(batch["text"])
    bounds = symbols.bounds
    window_stops = bounds[1:] - windows.width + 1
    for offset, grams in _iter_gram_hashes(symbols, windows):
        grams[frequent.find(grams)] |= _LAST_RANK
        minimisers = _sliding_minimum(grams, windows.width - windows.gram + 1)
        changes = offset + 1 + np.flatnonzero(minimisers[1:] != minimisers[:-1])
        edges = np.concatenate([changes, bounds, window_stops])
        edges = np.unique(edges.clip(offset, offset + len(minimisers)))
        num_splits = -(-np.diff(edges) // _MAX_RUN_LENGTH)
        starts = np.repeat(
            edges[:-1], num_splits
        ) + _MAX_RUN_LENGTH * arrays.concat_ranges(0, num_splits)
        counts = np.diff(starts, append=edges[-1])
        doc_idx = bounds.searchsorted(starts, "right") - 1
        in_bounds = starts < window_stops[doc_idx]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        doc_idx = doc_idx[in_bounds]
        hashes = arrays.mix64(minimisers[starts - offset])
        byte_starts = symbols.byte_offsets(starts).tolist()
        byte_stops = symbols.byte_offsets(starts + counts + windows.width - 1).tolist()
        texts = [
            symbols.data[start:stop] for start, stop in zip(byte_starts, byte_stops)
        ]
        first_windows = batch["start"].to_numpy()[doc_idx] + starts - bounds[doc_idx]
        location_cols = [
            hashes % buckets,
            hashes // buckets % _NUM_BINS,
            batch["key"].take(doc_idx),
            first_windows,
        ]
        yield pa.record_batch([*location_cols, counts, texts], schema=_SUPERKMER_SCHEMA)


def _deduplicate_superkmers(
    runs: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the distinct super-k-mers, and every occurrence of a duplicate with its text nulled."""
    codes = runs["text"].dictionary_encode().indices.fill_null(-1).to_numpy()
    values, first_idx, inverse, counts = np.unique(codes, True, True, True)
    duplicates = runs.drop_columns("text").filter((codes < 0) | (counts[inverse] > 1))
    duplicate_markers = duplicates.append_column(
        "text", pa.nulls(len(duplicates), pa.binary())
    )
    distinct_idx = first_idx[values >= 0]
    order = np.lexsort(
        [runs[name].to_numpy()[distinct_idx] for name in ("bin", "bucket")]
    )
    return runs.take(distinct_idx[order]), duplicate_markers


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffer_bytes += batch.get_total_buffer_size()
        if buffer_bytes >= _SHUFFLE_BUFFER_BYTES:
            buffer = [pa.concat_batches(buffer)]
            buffer_bytes = 0
            yield buffer.pop()
    if buffer:
        yield pa.concat_batches(buffer)


def _emit_bucket_payloads(
    windows: WindowConfig, frequent: Broadcast, buckets: int, batches: Batches
) -> Iterator:
    frequent_grams = arrays.HashSet(frequent.value)
    superkmers = (
        runs
        for batch in arrays.split_batches(batches)
        for runs in _extract_superkmers(batch, windows, frequent_grams, buckets)
    )
    for distinct, duplicates in map(
        _deduplicate_superkmers, _coalesce_batches(superkmers)
    ):
        bucket_ids, starts, sizes = np.unique(
            distinct["bucket"], True, return_counts=True
        )
        yield bucket_ids, [
            _serialize_batch(distinct.slice(start, size))
            for start, size in zip(starts, sizes)
        ]
        if len(duplicates):
            # Known duplicates need no further comparison, so they can pass through any bucket.
            yield arrays.hash_strings(duplicates["key"][:1]) % buckets, [
                _serialize_batch(duplicates)
            ]


def _serialize_batch(runs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, runs.schema, options=options) as writer:
        writer.write_batch(runs)
    return sink.getvalue().to_pybytes()


def _search_bucket(
    windows: WindowConfig, crowd_bytes: float, batches: Batches
) -> Iterator:
    """Yield a bucket's repeated spans (null text) and the super-k-mers of its skewed bins (with text).

    Bins subdivide a bucket by minimiser so that each sort fits in the CPU cache. A bin is skewed
    once its text exceeds ``crowd_bytes``.
    """
    options = pa.ipc.IpcReadOptions(use_threads=False)
    superkmers = (
        pa.ipc.open_stream(payload.as_buffer(), options=options).read_next_batch()
        for batch in batches
        for payload in batch["parcel"]
    )
    distinct = pa.RecordBatch.from_pylist([], _SUPERKMER_SCHEMA)
    skewed_bins = np.zeros(_NUM_BINS, bool)
    for incoming in _coalesce_batches(superkmers):
        distinct, duplicates = _deduplicate_superkmers(
            pa.concat_batches([distinct, incoming])
        )
        skewed_bins |= _bin_bytes(distinct) > crowd_bytes
        needs_repartition = skewed_bins[distinct["bin"].to_numpy()]
        for runs in (duplicates, distinct.filter(needs_repartition)):
            stops = (
                runs["first"].to_numpy()
                + runs["count"].to_numpy()
                + (windows.width - 1)
            )
            yield runs["key"], runs["first"], stops, runs["text"]
        distinct = distinct.filter(~needs_repartition)

    bins = distinct["bin"].to_numpy()
    for bin_range in arrays.balanced_slices(_bin_bytes(distinct), _SORT_BYTES):
        runs = distinct[slice(*bins.searchsorted([bin_range.start, bin_range.stop]))]
        if len(runs):
            keys, starts, stops = _find_superkmer_repeats(runs, windows)
            yield keys, starts, stops, pa.nulls(len(keys), pa.binary())


def _bin_bytes(runs: pa.RecordBatch) -> np.ndarray:
    return np.bincount(runs["bin"], arrays.byte_sizes(runs["text"]), _NUM_BINS).astype(
        np.int64
    )


def _find_superkmer_repeats(runs: pa.RecordBatch, windows: WindowConfig) -> tuple:
    counts = runs["count"].to_numpy().astype(np.int64)
    is_repeated = windows.find_repeats(runs["text"], counts, windows.width)
    starts, stops = arrays.find_true_runs(
        np.insert(is_repeated, np.cumsum(counts), False)
    )
    offsets = arrays.sizes_to_offsets(counts + 1)
    run_idx = offsets.searchsorted(starts, "right") - 1
    shift = runs["first"].to_numpy()[run_idx] - offsets[run_idx]
    return runs["key"].take(run_idx), starts + shift, stops + shift + windows.width - 1
