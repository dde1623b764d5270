"""Byte-level exact substring deduplication across a corpus, using suffix arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from plaintscope.llm import arrays, suffix_sorting
from plaintscope.llm.corpus import left_join_by_key
from plaintscope.llm.minimisers import (
    BUCKET_BYTES,
    SymbolBatch,
    WindowConfig,
    covered,
    find_repeated_spans,
)

MATCH_BYTES = 200

_GRAM_BYTES = 16
# Appended to each text in a bucket. Its ascending bytes form an S-type suffix, so induced sorting
# never crosses a text boundary.
_SEPARATOR = b"\x00\xff"
_RESULT_FIELDS = {
    "kept_bytes": "binary",
    "kept_text": "string",
    "n_bytes": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: int, stop: int>>",
}


def remove_repeated_bytes(
    docs: DataFrame, width: int = MATCH_BYTES, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``width``-byte substring that occurs more than once.

    The corpus suffix array is partitioned by the minimiser of each suffix's first ``width`` bytes
    (see :mod:`~plaintscope.llm.minimisers`). Each partition is sorted with a two-stage suffix sort,
    and adjacent suffixes with a common prefix of ``width`` bytes are duplicates. Matches may
    overlap but never cross document boundaries. All occurrences are removed.

    Return every input row with ``kept_bytes``, ``kept_text`` (the same bytes decoded, dropping
    partial UTF-8 characters), ``n_bytes``, ``n_removed`` and ``removed_spans`` (maximal spans, as
    zero-based byte offsets). These overwrite existing columns of the same name. Null texts are
    treated as empty, and nothing is removed from texts shorter than ``width``. Identical rows count
    as duplicates of each other; null or duplicate ``doc_id`` values have no effect. Long texts are
    not truncated, and empty input returns an empty DataFrame.
    """
    spans_df = find_repeated_spans(docs, byte_window_config(width), bucket_bytes)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RESULT_FIELDS.items())
    result = arrow_udf(_remove_spans, schema)("text", "removed_spans")
    return left_join_by_key(docs, spans_df).withColumns(
        {name: result[name] for name in _RESULT_FIELDS}
    )


def byte_window_config(width: int) -> WindowConfig:
    """Return the configuration for sliding windows of ``width`` bytes."""
    return WindowConfig(width, min(width, _GRAM_BYTES), _to_byte_symbols, find_repeats)


def find_repeats(texts: pa.Array, counts: np.ndarray, width: int) -> np.ndarray:
    """Flag duplicate ``width``-byte prefixes among the first ``counts`` suffixes of each text."""
    padding = bytes(width + suffix_sorting.PADDING)
    data = np.frombuffer(_SEPARATOR.join([*texts.to_pylist(), padding]), np.uint8)
    text_offsets = arrays.sizes_to_offsets(arrays.byte_sizes(texts) + len(_SEPARATOR))
    starts = arrays.concat_ranges(text_offsets[:-1], counts)
    suffix_array = suffix_sorting.build_suffix_array(data, starts, width)
    lcp = suffix_sorting.build_lcp_array(data, suffix_array, width)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffix_array[arrays.flag_pair_members(lcp == width)]] = True
    return is_duplicate[starts]


def _to_byte_symbols(texts: pa.Array) -> SymbolBatch:
    data, text_offsets = arrays.flatten(texts)
    return SymbolBatch(data, text_offsets, data.tobytes(), np.asarray)


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, spans in batches:
        for chunk in arrays.balanced_slices(
            arrays.byte_sizes(texts), arrays.BATCH_BYTES
        ):
            data, text_offsets = arrays.flatten(texts[chunk])
            _, merged_spans = covered(spans[chunk], text_offsets)
            fragments = list(
                map(
                    _split_around_spans,
                    arrays.cut(data, text_offsets).to_pylist(),
                    merged_spans.to_pylist(),
                )
            )
            deduped_bytes = pa.array(map(b"".join, fragments), pa.binary())
            deduped_texts = [
                "".join(fragment.decode(errors="ignore") for fragment in row)
                for row in fragments
            ]
            n_bytes = np.diff(text_offsets)
            columns = [deduped_bytes, pa.array(deduped_texts, pa.string()), n_bytes]
            columns += [n_bytes - arrays.byte_sizes(deduped_bytes), merged_spans]
            yield pa.StructArray.from_arrays(columns, list(_RESULT_FIELDS))


def _split_around_spans(text: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    starts = [0, *(span["stop"] for span in spans)]
    stops = [*(span["start"] for span in spans), len(text)]
    return [text[start:stop] for start, stop in zip(starts, stops)]
