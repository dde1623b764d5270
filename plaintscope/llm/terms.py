"""Tokenize texts into terms, discarding punctuation."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from plaintscope.llm import arrays

_GAP, _LETTER, _DIGIT, _SIGN = range(4)
_BYTE_CLASSES = bytes(
    (
        _DIGIT
        if 0x30 <= byte <= 0x39
        else _LETTER if byte >= 0x80 or chr(byte).isalpha() else _GAP
    )
    for byte in range(256)
)


class TermBatch(NamedTuple):
    """A dictionary-encoded batch: distinct terms, the term ID sequence and per-text offsets."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


def split_terms(texts: pa.Array) -> TermBatch:
    """Split texts into letter runs, numbers like ``1,250.5`` and single ideographs, kana or emoji.

    The texts must be valid UTF-8.
    """
    data, byte_offsets = arrays.flatten(texts)
    data = np.insert(data, byte_offsets[1:], 0x20)
    classes = np.frombuffer(bytearray(data).translate(_BYTE_CLASSES), np.uint8)

    after_digit = np.flatnonzero(classes[:-2] == _DIGIT) + 1
    is_digit_separator = np.isin(data[after_digit], list(b".,")) & (
        classes[after_digit + 1] == _DIGIT
    )
    classes[after_digit[is_digit_separator]] = _DIGIT

    lead_positions = np.flatnonzero(data >= 0xC2)
    lead_byte = data[lead_positions]
    second_byte = data[lead_positions + 1]
    char_sizes = 2 + (lead_byte >= 0xE0) + (lead_byte >= 0xF0)
    # U+0080 to U+00BF and U+2000 to U+303F are spaces, punctuation and symbols.
    is_delimiter = (
        (lead_byte == 0xC2)
        | (lead_byte == 0xE2)
        | ((lead_byte == 0xE3) & (second_byte == 0x80))
    )
    is_single_char_term = ~is_delimiter & (
        ((lead_byte >= 0xE3) & (lead_byte <= 0xE9)) | (lead_byte == 0xF0)
    )
    classes[
        arrays.concat_ranges(lead_positions[is_delimiter], char_sizes[is_delimiter])
    ] = _GAP
    classes[
        arrays.concat_ranges(
            lead_positions[is_single_char_term], char_sizes[is_single_char_term]
        )
    ] = _SIGN

    is_boundary = np.append(True, classes[1:] != classes[:-1])
    is_boundary[lead_positions[is_single_char_term]] = True
    run_starts = np.flatnonzero(is_boundary)
    term_runs = np.flatnonzero(classes[run_starts])
    term_starts = run_starts[term_runs]
    terms = arrays.cut(
        data[classes != _GAP],
        arrays.sizes_to_offsets(run_starts[term_runs + 1] - term_starts),
    )
    encoded = terms.view(pa.large_string()).dictionary_encode()
    text_offsets = term_starts.searchsorted(byte_offsets + np.arange(len(byte_offsets)))
    return TermBatch(encoded.dictionary, encoded.indices.to_numpy(), text_offsets)
