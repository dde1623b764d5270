"""Vectorised shingling and SuperMinHash signatures (Ertl, 2017) for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plaintscope.llm import arrays

_UNSET = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces one shingle,
    or none if it has no words.
    """
    words, text_offsets = arrays.split_words(pc.ascii_lower(texts))
    n_words = np.diff(text_offsets)
    padded_word_hashes = np.insert(
        arrays.hash_strings(words), np.repeat(text_offsets[1:], width - 1), 0
    )
    hashes = arrays.hash_windows(padded_word_hashes, width)
    starts = arrays.sizes_to_offsets(n_words + width - 1)[:-1]
    stops = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return [
        _unique_hashes(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes.sort()
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    return hashes[is_first]


def compute_signatures(shingle_sets: list[np.ndarray], size: int) -> np.ndarray:
    """Compute one signature row of ``size`` slots per set.

    The probability that two signatures match in a slot equals the Jaccard similarity of their sets.

    Each element generates a permutation of the slots, seeded by its hash. Its candidate value for
    the ``rank``-th slot is ``rank`` plus a random fraction, and each slot keeps the minimum. Since
    an element has only one candidate per rank, the slots sample more distinct elements than with
    independent hashes, which lowers the variance. A set terminates early once all its slots are
    filled, as higher ranks cannot lower a minimum, so a large set costs one step per element.
    """
    signatures = np.full((len(shingle_sets), size), _UNSET)
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])
    seeds = np.concatenate(shingle_sets)
    set_ids = arrays.parent_indices(set_sizes)
    is_active, permutations = set_sizes > 0, None
    for rank in range(size):
        seeds = seeds + arrays.GOLDEN_GAMMA
        random_bits = arrays.mix64(seeds)
        slots = rank + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        if rank:
            slots = permutations.take(rank, slots)
        np.minimum.at(
            signatures.ravel(),
            set_ids * size + slots,
            (random_bits & 0xFFFFFFFF) | rank << 32,
        )

        has_unset_slots = (signatures[is_active] == _UNSET).any(axis=1)
        if not has_unset_slots.any():
            break
        if not (rank and has_unset_slots.all()):
            is_active[is_active] = has_unset_slots
            active_indices = np.flatnonzero(is_active[set_ids])
            seeds = seeds[active_indices]
            set_ids = set_ids[active_indices]
            permutations = (
                permutations.only(active_indices)
                if rank
                else _Shuffles.after(slots[active_indices], size)
            )
    return signatures


class _Shuffles(NamedTuple):
    """Partial Fisher-Yates shuffle state, allocated only for elements that need a second step."""

    slots: np.ndarray
    origins: np.ndarray

    @classmethod
    def after(cls, first_slots: np.ndarray, size: int) -> "_Shuffles":
        slots = np.tile(
            np.arange(size, dtype=np.min_scalar_type(size)), len(first_slots)
        )
        permutations = cls(slots, size * np.arange(len(first_slots)))
        permutations.take(0, first_slots)
        return permutations

    def take(self, rank: int, positions: np.ndarray) -> np.ndarray:
        swap_indices = self.origins + positions
        selected_slots = self.slots[swap_indices]
        self.slots[swap_indices] = self.slots[self.origins + rank]
        return selected_slots

    def only(self, indices: np.ndarray) -> "_Shuffles":
        return self._replace(origins=self.origins[indices])


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots, seeding by band index to keep bands' keys distinct."""
    keys = np.broadcast_to(
        np.arange(n_bands, dtype=np.uint64), (len(signatures), n_bands)
    )
    for slot_values in signatures.reshape(len(signatures), n_bands, -1).transpose(
        2, 0, 1
    ):
        keys = arrays.mix64(keys * arrays.GOLDEN_GAMMA + slot_values)
    return keys.view(np.int64)
