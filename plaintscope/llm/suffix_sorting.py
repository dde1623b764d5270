"""Two-stage suffix sorting (Itoh and Tanaka, 1999) of one bucket's bytes, to a fixed depth.

``data`` must extend ``depth + PADDING`` bytes past the start of the last requested suffix, and must
contain an ascending byte pair (an S-type suffix) at or after that position.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from plaintscope.llm import arrays

PADDING = 16


def build_suffix_array(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return ``starts`` sorted by the first ``depth`` bytes of each suffix.

    Only S-type suffixes (those smaller than their successor, about half) are sorted by comparison.
    The order of the L-type suffixes is induced from their successors in a single scan over the
    first-byte buckets.
    """
    is_s_type = _s_type_mask(data)
    is_requested = np.zeros(len(data), bool)
    is_requested[starts] = True

    # Inducing a suffix requires its successor to be sorted, so extend each run to an S-type suffix.
    is_included = is_requested.copy()
    run_ends = arrays.find_true_runs(is_requested)[1] - 1
    while len(run_ends := run_ends[~is_s_type[run_ends]] + 1):
        is_included[run_ends] = True

    sorted_s_suffixes = _sort_suffixes(
        data, np.flatnonzero(is_included & is_s_type), depth
    )
    suffix_array = _induced_sort(data, sorted_s_suffixes, is_included & ~is_s_type)
    return suffix_array[is_requested[suffix_array]]


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``."""
    words = arrays.uint64_windows(data)
    prefixes = words[suffix_array]
    lcp = _common_prefix_bytes(prefixes[:-1], prefixes[1:])
    pairs = np.flatnonzero(lcp == 8)
    lcp[pairs] += _common_prefix_bytes(
        words[suffix_array[pairs] + 8], words[suffix_array[pairs + 1] + 8]
    )

    pairs = pairs[lcp[pairs] == 16]
    windows = sliding_window_view(data, depth + 1)
    mismatches = windows[suffix_array[pairs]] != windows[suffix_array[pairs + 1]]
    mismatches[:, depth] = True
    lcp[pairs] = mismatches.argmax(axis=1)
    return np.minimum(lcp, depth)


def _common_prefix_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    diff_bits = left ^ right
    return (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(np.int32)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    is_s_type = np.append(data[:-1] < data[1:], False)
    starts, stops = arrays.find_true_runs(data[:-1] == data[1:])
    is_s_type[arrays.concat_ranges(starts, stops - starts)] = np.repeat(
        is_s_type[stops], stops - starts
    )
    return is_s_type


def _sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes using their first eight bytes as an integer key.

    Ties are broken by the next few bytes, then by string comparison up to ``depth`` bytes.
    """
    words = arrays.uint64_windows(data)
    keys = words[starts].byteswap()
    order = keys.argsort()
    suffixes, keys = starts[order], keys[order]

    equals_next = keys[1:] == keys[:-1]
    tied = np.flatnonzero(arrays.flag_pair_members(equals_next))
    if not len(tied):
        return suffixes
    group_bits = len(suffixes).bit_length()
    group_ids = arrays.sizes_to_offsets(~equals_next)[tied].astype(np.uint64)
    keys = (group_ids << (64 - group_bits)) | (
        words[suffixes[tied] + 8].byteswap() >> group_bits
    )
    order = keys.argsort()
    suffixes[tied], keys = suffixes[tied[order]], keys[order]

    tied = tied[arrays.flag_pair_members(keys[1:] == keys[:-1])]
    prefixes = (
        sliding_window_view(data, depth)[suffixes[tied]].view(f"S{depth}").ravel()
    )
    suffixes[tied] = suffixes[tied[prefixes.argsort(kind="stable")]]
    return suffixes


def _induced_sort(
    data: np.ndarray, sorted_s_suffixes: np.ndarray, is_l_type: np.ndarray
) -> np.ndarray:
    """Merge L-type suffixes (each greater than its successor) into the sorted S-type suffixes."""
    l_counts = np.bincount(data[np.flatnonzero(is_l_type)], minlength=256)
    s_counts = np.bincount(data[sorted_s_suffixes], minlength=256)
    bucket_offsets = arrays.sizes_to_offsets(l_counts + s_counts)
    suffix_array = np.empty(bucket_offsets[-1], np.int64)
    # Within a bucket, L-type suffixes precede S-type suffixes.
    s_starts = bucket_offsets[:-1] + l_counts
    suffix_array[arrays.concat_ranges(s_starts, s_counts)] = sorted_s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < bucket_offsets[byte + 1]:
            scan_stop = (
                bucket_heads[byte]
                if bucket_heads[byte] < s_starts[byte]
                else bucket_offsets[byte + 1]
            )
            predecessors = suffix_array[scan_start:scan_stop] - 1
            predecessors = predecessors.compress(is_l_type[predecessors])
            scan_start = scan_stop
            first_bytes = data[predecessors]
            counts = np.bincount(first_bytes, minlength=256)
            suffix_array[arrays.concat_ranges(bucket_heads, counts)] = predecessors[
                first_bytes.argsort(kind="stable")
            ]
            bucket_heads += counts
    return suffix_array
