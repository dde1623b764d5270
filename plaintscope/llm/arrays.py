"""Executor-side array helpers. A batch of texts is represented as one byte buffer with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def flag_pair_members(pair_mask: np.ndarray) -> np.ndarray:
    """Expand a mask over adjacent pairs into a mask selecting both elements of each pair."""
    return np.append(pair_mask, False) | np.append(False, pair_mask)


def balanced_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_size``; an oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(offsets.searchsorted(offsets[start] + max_size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each ``text`` column holds about ``target_bytes`` bytes."""
    for batch in batches:
        for row_slice in balanced_slices(byte_sizes(batch["text"]), target_bytes):
            yield batch[row_slice]


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    binary_array = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from a byte buffer and offsets. Inverse of :func:`flatten`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words, each with one trailing space, and per-text offsets into it."""
    data, offsets = flatten(texts)
    data = np.insert(data, offsets[1:], 0x20)
    space_mask = is_space(data)
    starts, stops = find_true_runs(~space_mask)
    keep_mask = ~space_mask
    keep_mask[stops], data[stops] = True, 0x20
    words = cut(data[keep_mask], sizes_to_offsets(stops - starts + 1))
    return words, starts.searchsorted(offsets + np.arange(len(offsets)))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return a view whose element ``i`` is ``data[i : i + 8]`` as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a platform-independent 64-bit hash of each string."""
    data, offsets = flatten(strings)
    windows = uint64_windows(np.append(data, np.zeros(8, np.uint8)))
    sizes = np.diff(offsets)
    hashes = mix64(windows[offsets[:-1]] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_idx = np.flatnonzero(sizes > 8)
    if len(long_idx):
        tail_block_counts = (sizes[long_idx] - 1) // 8
        string_idx = np.repeat(long_idx, tail_block_counts)
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = (
            windows[offsets[string_idx] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[string_idx] - block_offsets, 8)]
        )
        tail_blocks = mix64(
            tail_blocks + block_offsets.astype(np.uint64) * GOLDEN_GAMMA
        )
        hashes[long_idx] += np.add.reduceat(
            tail_blocks, sizes_to_offsets(tail_block_counts)[:-1]
        )
    return mix64(hashes + sizes.astype(np.uint64) * GOLDEN_GAMMA)


def hash_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` codes by repeated doubling."""
    if len(codes) < width:
        return np.empty(0, np.uint64)
    hashes = unigram_hashes = codes.astype(np.uint64)
    current_width = 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-current_width] * pow(GOLDEN_GAMMA, current_width, 2**64)
            + hashes[current_width:]
        )
        current_width *= 2
        if bit == "1":
            hashes = hashes[:-1] * GOLDEN_GAMMA + unigram_hashes[current_width:]
            current_width += 1
    return mix64(hashes)


class HashSet:
    """Immutable set of 64-bit hashes. A prefilter on the low bits rejects most non-members."""

    def __init__(self, hashes: np.ndarray):
        self._sorted = np.sort(hashes)
        self._mask = 2 ** (16 * len(hashes)).bit_length() - 1
        self._seen = np.zeros(self._mask + 1, bool)
        self._seen[hashes & self._mask] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the values in ``hashes`` that belong to the set."""
        candidate_idx = np.flatnonzero(
            self._seen.take(hashes.view(np.int64) & self._mask)
        )
        nearest = self._sorted.take(
            self._sorted.searchsorted(hashes[candidate_idx]), mode="clip"
        )
        return candidate_idx[nearest == hashes[candidate_idx]]
