"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Items and documents are split into sliding windows in two forms: literal (ignoring case and
punctuation) and templated. Matching windows are joined on their hash. Matches with the same
relative offset form an alignment, which counts only if its slot substitutions are consistent: each
value maps to one replacement, and distinct names remain distinct.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    least,
    lit,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from plaintscope.llm import arrays
from plaintscope.llm.corpus import (
    Batches,
    left_join_by_key,
    select_keyed_texts,
    map_batches,
    saved,
    filter_by_key,
)
from plaintscope.llm.templates import NAME, WORD, Reading, parse_templates
from plaintscope.runtime.session import repartition_if_small

# The Bloom filter uses 64 bits per benchmark window, capped at 16 MiB in total.
_BITS_PER_WINDOW = 64
_MAX_FILTER_WORDS = 2**21
_WINDOW_SCHEMA = """
    key binary, doc_id long, n_terms int, template boolean, start int, window long,
    slots array<struct<kind: byte, value: long>>
"""


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds for contamination detection, with lengths measured in terms.

    A window spans ``window_terms`` terms, or the entire item if it is shorter. Items shorter than
    ``shortest_item`` and template windows with fewer than ``fixed_terms`` non-slot words are
    skipped as too generic. A document is contaminated if it matches at least ``min_terms`` of an
    item's terms, or at least the fraction ``min_share`` of them. ``max_conflict_share`` is the
    maximum fraction of inconsistent slot substitutions in an alignment.
    """

    window_terms: int = 8
    shortest_item: int = 5
    fixed_terms: int = 3
    min_terms: int = 13
    min_share: float = 0.8
    max_conflict_share: float = 0.2


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching pair of document and ``benchmark`` item (item_id, text).

    Output columns are the document's ``key`` and ``doc_id``, plus ``item_id``, ``item_terms``,
    ``matched_terms`` and ``verbatim_terms``. ``verbatim_terms < matched_terms`` indicates a
    modified copy.

    Null and empty texts in either input never match. Duplicate rows count once, and null ids are
    preserved. Long texts are not truncated, other columns are ignored, and the result is empty if
    either input is empty. The benchmark can be any size: only a size-capped Bloom filter of its
    windows is broadcast, which prunes nearly all corpus windows before the join.
    """
    items = _sanitize_texts(
        benchmark.selectExpr("item_id AS doc_id", "text")
    ).dropDuplicates(["key"])
    item_windows = saved(
        map_batches(
            items, partial(_extract_benchmark_windows, overlap), _WINDOW_SCHEMA
        ),
        "benchmark",
    )
    widths = (
        item_windows.select(least("n_terms", lit(overlap.window_terms)))
        .distinct()
        .collect()
    )
    extract_windows = partial(
        _extract_document_windows,
        [row[0] for row in widths],
        _build_bloom_filter(item_windows),
    )
    doc_windows = map_batches(
        repartition_if_small(_sanitize_texts(docs)), extract_windows, _WINDOW_SCHEMA
    ).drop("n_terms")
    item_windows = item_windows.toDF(
        "item_key",
        "item_id",
        "item_terms",
        "template",
        "item_start",
        "window",
        "item_slots",
    )

    pair_cols = ["key", "doc_id", "item_key", "item_id", "item_terms"]
    last_position = least(col("item_start") + overlap.window_terms, "item_terms") - 1
    substitutions = zip_with(
        "item_slots",
        "slots",
        lambda old, new: struct(
            old["kind"].alias("kind"),
            old["value"].alias("old"),
            new["value"].alias("new"),
        ),
    )
    alignments = (
        doc_windows.join(item_windows, ["template", "window"])
        .groupBy(
            *pair_cols, "template", (col("start") - col("item_start")).alias("distance")
        )
        .agg(
            _union_positions(sequence("item_start", last_position)).alias("covered"),
            flatten(collect_set(substitutions)).alias("refills"),
        )
        .filter(_is_consistent_substitution(col("refills"), overlap.max_conflict_share))
    )
    required_terms = least(
        lit(overlap.min_terms), overlap.min_share * col("item_terms")
    )
    return (
        alignments.groupBy(*pair_cols)
        .agg(
            size(_union_positions(col("covered"))).alias("matched_terms"),
            size(_union_positions(when(~col("template"), col("covered")))).alias(
                "verbatim_terms"
            ),
        )
        .filter(col("matched_terms") >= required_terms)
        .drop("item_key")
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add columns summarising :func:`find_contamination` to every row of ``docs``.

    ``item_ids`` lists the matched items, ``matched_terms`` is the largest overlap, and
    ``reparameterised`` is true if any item matches more terms as a template than verbatim.
    Existing columns with the same names are overwritten.
    """
    summary = (
        find_contamination(docs, benchmark, overlap)
        .groupBy("key")
        .agg(
            lit(True).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_terms").alias("matched_terms"),
            bool_or(expr("verbatim_terms < matched_terms")).alias("reparameterised"),
        )
    )
    defaults = {
        "contaminated": lit(False),
        "item_ids": array(),
        "matched_terms": lit(0),
        "reparameterised": lit(False),
    }
    return left_join_by_key(docs, summary).withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows matched by :func:`find_contamination`, preserving all columns."""
    return filter_by_key(
        docs, find_contamination(docs, benchmark, overlap).select("key"), "anti"
    )


def _sanitize_texts(df: DataFrame) -> DataFrame:
    return select_keyed_texts(df).withColumn("text", make_valid_utf8("text"))


def _union_positions(positions: Column) -> Column:
    return array_distinct(flatten(collect_set(positions)))


def _is_consistent_substitution(
    substitutions: Column, max_conflict_share: float
) -> Column:
    def count_distinct(slots: Column, *fields: str) -> Column:
        hashes = transform(
            slots, lambda slot: xxhash64(*(slot[field] for field in fields))
        )
        return size(array_distinct(hashes))

    name_substitutions = F.filter(substitutions, lambda slot: slot["kind"] == NAME)
    one_to_many = count_distinct(substitutions, "old", "new") - count_distinct(
        substitutions, "old"
    )
    many_to_one = count_distinct(name_substitutions, "old", "new") - count_distinct(
        name_substitutions, "new"
    )
    return one_to_many + many_to_one <= max_conflict_share * count_distinct(
        substitutions, "old", "new"
    )


def _bloom_bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Return a Bloom filter word mask per hash, using its high bits to select three positions."""
    return (
        (1 << (hashes >> 58)) | (1 << (hashes >> 52 & 63)) | (1 << (hashes >> 46 & 63))
    )


def _build_bloom_filter(wanted: DataFrame) -> Broadcast:
    """Build and broadcast a blocked Bloom filter of the window hashes in ``wanted``."""
    n_words = min(
        2 ** (wanted.count() * _BITS_PER_WINDOW // 64).bit_length(), _MAX_FILTER_WORDS
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int((window >>> {shift}) & 63))" for shift in (58, 52, 46)
    )
    word_masks = (
        wanted.groupBy(col("window").bitwiseAND(n_words - 1).alias("word"))
        .agg(bit_or(expr(mask_expr)).alias("bits"))
        .toArrow()
    )
    filter_words = np.zeros(n_words, np.int64)
    filter_words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return wanted.sparkSession.sparkContext.broadcast(filter_words.view(np.uint64))


def _tokenize_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, bool, Reading]]:
    for batch in arrays.split_batches(batches):
        tokens = parse_templates(batch["text"])
        yield batch, True, tokens
        yield batch, False, tokens.literally()


def _extract_benchmark_windows(overlap: OverlapConfig, batches: Batches) -> Iterator:
    for batch, is_template, tokens in _tokenize_batches(batches):
        sizes = np.diff(tokens.bounds)
        widths = np.minimum(sizes, overlap.window_terms) * (
            sizes >= overlap.shortest_item
        )
        word_cumsum = arrays.sizes_to_offsets(tokens.kinds == WORD)
        for width in np.unique(widths[widths > 0]).tolist():
            has_width = widths == width
            starts = arrays.concat_ranges(
                tokens.bounds[:-1][has_width], sizes[has_width] - width + 1
            )
            starts = starts[
                word_cumsum[starts + width] - word_cumsum[starts] >= overlap.fixed_terms
            ]
            hashes = arrays.hash_windows(tokens.symbols(), width)
            yield _build_window_columns(
                batch, is_template, tokens, hashes, starts, width
            )


def _extract_document_windows(
    widths: list[int], wanted: Broadcast, batches: Batches
) -> Iterator:
    filter_words = wanted.value
    for batch, is_template, tokens in _tokenize_batches(batches):
        for width in widths:
            hashes = arrays.hash_windows(tokens.symbols(), width)
            masks = _bloom_bit_masks(hashes)
            stored_bits = filter_words.take(
                hashes.view(np.int64) & (len(filter_words) - 1)
            )
            starts = np.flatnonzero(stored_bits & masks == masks)
            doc_ends = tokens.bounds[tokens.bounds.searchsorted(starts, "right")]
            yield _build_window_columns(
                batch,
                is_template,
                tokens,
                hashes,
                starts[starts + width <= doc_ends],
                width,
            )


def _build_window_columns(
    batch: pa.RecordBatch,
    is_template: bool,
    tokens: Reading,
    hashes: np.ndarray,
    starts: np.ndarray,
    width: int,
) -> list:
    row_indices = tokens.bounds.searchsorted(starts, "right") - 1
    term_indices = starts[:, None] + np.arange(width)
    is_slot = tokens.kinds[term_indices] != WORD
    slot_indices = term_indices[is_slot]
    slots = pa.StructArray.from_arrays(
        [
            tokens.kinds[slot_indices].view(np.int8),
            tokens.values[slot_indices].view(np.int64),
        ],
        ["kind", "value"],
    )
    return [
        batch["key"].take(row_indices),
        batch["doc_id"].take(row_indices),
        np.diff(tokens.bounds)[row_indices],
        np.full(len(starts), is_template),
        starts - tokens.bounds[row_indices],
        hashes[starts].view(np.int64),
        pa.ListArray.from_arrays(arrays.sizes_to_offsets(is_slot.sum(axis=1)), slots),
    ]
