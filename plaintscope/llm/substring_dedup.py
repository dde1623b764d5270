"""Word-level exact substring deduplication across a corpus."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from plaintscope.llm import arrays
from plaintscope.llm.corpus import left_join_by_key
from plaintscope.llm.minimisers import (
    BUCKET_BYTES,
    SymbolBatch,
    WindowConfig,
    covered,
    find_repeated_spans,
)

WINDOW_WORDS = 35

_GRAM_WORDS = 4
_RESULT_FIELDS = {
    "kept_text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: int, stop: int>>",
}


def remove_repeated_words(
    docs: DataFrame, width: int = WINDOW_WORDS, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that occurs more than once.

    Windows are shuffled to buckets as super-k-mers (see :mod:`~plaintscope.llm.minimisers`) and
    sorted within each bucket to find duplicates. Words are split on ASCII whitespace and compared
    without normalisation. All occurrences are removed, including repeats within a single document.
    Duplicates are detected on the original input, before any removal.

    Return every input row with ``kept_text`` (the remaining words, joined by single spaces),
    ``n_words``, ``n_removed`` and ``removed_spans`` (maximal spans, as zero-based word offsets).
    These overwrite existing columns of the same name. Null texts have no words, and nothing is
    removed from texts shorter than a window. Identical rows count as duplicates of each other; null
    or duplicate ``doc_id`` values have no effect. Long texts are not truncated, and empty input
    returns an empty DataFrame.
    """
    spans_df = find_repeated_spans(docs, word_window_config(width), bucket_bytes)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items())
    result = arrow_udf(_remove_spans, schema)("text", "removed_spans")
    return left_join_by_key(docs, spans_df).withColumns(
        {name: result[name] for name in _RESULT_FIELDS}
    )


def word_window_config(width: int) -> WindowConfig:
    """Return the configuration for sliding windows of ``width`` words."""
    return WindowConfig(width, min(width, _GRAM_WORDS), _to_word_symbols, find_repeats)


def find_repeats(texts: pa.Array, counts: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the windows in the super-k-mers that have an exact duplicate."""
    data, _ = arrays.flatten(texts)
    words = arrays.cut(data, np.append(0, np.flatnonzero(data == 0x20) + 1))
    word_ids = words.dictionary_encode().indices.to_numpy()
    starts = arrays.concat_ranges(
        arrays.sizes_to_offsets(counts + width - 1)[:-1], counts
    )
    hashes = arrays.hash_windows(word_ids, width)[starts]
    order = hashes.argsort()
    order = order[arrays.flag_pair_members(np.diff(hashes[order]) == 0)]

    windows = sliding_window_view(word_ids, width)[starts[order]]
    equals_next = (windows[1:] == windows[:-1]).all(axis=1)
    if (equals_next != (np.diff(hashes[order]) == 0)).any():
        # Hash collision: identical windows may not be adjacent, so sort by content instead.
        lex_order = np.lexsort(windows.T)
        order = order[lex_order]
        windows = windows[lex_order]
        equals_next = (windows[1:] == windows[:-1]).all(axis=1)
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order[1:][equals_next]] = is_duplicate[order[:-1][equals_next]] = True
    return is_duplicate


def _to_word_symbols(texts: pa.Array) -> SymbolBatch:
    words, text_offsets = arrays.split_words(texts)
    data, byte_offsets = arrays.flatten(words)
    return SymbolBatch(
        arrays.hash_strings(words), text_offsets, data.tobytes(), byte_offsets.take
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in arrays.balanced_slices(
            arrays.byte_sizes(texts), arrays.BATCH_BYTES
        ):
            words, text_offsets = arrays.split_words(texts[chunk])
            is_removed, merged_spans = covered(spans[chunk], text_offsets)
            deduped_offsets = arrays.sizes_to_offsets(~is_removed)[text_offsets]
            data, byte_offsets = arrays.flatten(words.filter(~is_removed))
            deduped_texts = arrays.cut(data, byte_offsets[deduped_offsets]).view(
                pa.large_string()
            )
            n_words = np.diff(text_offsets)
            columns = [pc.ascii_rtrim(deduped_texts, " ").cast(pa.string()), n_words]
            columns += [n_words - np.diff(deduped_offsets), merged_spans]
            yield pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))
