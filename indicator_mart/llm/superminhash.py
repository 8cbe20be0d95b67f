"""Batched computation of shingle sets and SuperMinHash signatures (Ertl, arXiv:1706.05698)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from indicator_mart.llm.words import (
    GOLDEN_RATIO,
    splitmix64_finalize,
    sizes_to_parent_indices,
    split_words,
    rolling_hashes,
)

SLOTS = 256

_RANK_SHIFT = np.uint64(48)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``shingle_size`` words as sorted 64-bit hashes.

    A shorter text yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    shingle_hashes = rolling_hashes(word_hashes, shingle_size)

    def get_unique_shingles(start: int, stop: int) -> np.ndarray:
        if stop - start < shingle_size:
            return rolling_hashes(word_hashes[start:stop], max(stop - start, 1))
        sorted_hashes = np.sort(shingle_hashes[start : stop - shingle_size + 1])
        return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]

    return [
        get_unique_shingles(start, stop)
        for start, stop in pairwise(words.offsets.tolist())
    ]


def compute_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Compute a SuperMinHash signature of ``SLOTS`` values for each set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element generates its own permutation of the slots and a candidate value between ``j`` and
    ``j + 1`` for the slot at rank ``j``; each slot keeps its minimum. An element that is the
    minimum of one slot is less likely to be the minimum of another, giving lower variance than
    MinHash. Ranks are processed in order, and a set stops early once all its slots are filled,
    since higher ranks cannot produce smaller values.
    """
    signatures = np.full((len(sets), SLOTS), _EMPTY_SLOT)
    rng_states = np.concatenate(sets)
    set_ids = sizes_to_parent_indices([len(elements) for elements in sets])
    for rank in range(SLOTS):
        rng_states = rng_states + GOLDEN_RATIO
        random_bits = splitmix64_finalize(rng_states)
        swap_indices = rank + (
            ((random_bits & 0xFFFFFF) * (SLOTS - rank)) >> 24
        ).astype(np.int64)
        if rank == 0:
            slots = swap_indices
        else:
            if rank == 1:
                # Large sets have filled all slots, so permutations are stored only for small sets.
                permutations = np.tile(
                    np.arange(SLOTS, dtype=np.uint8), len(rng_states)
                )
                row_offsets = np.arange(len(rng_states)) * SLOTS
                permutations[row_offsets + slots] = 0
            slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        candidates = (np.uint64(rank) << _RANK_SHIFT) | (random_bits >> 24)
        np.minimum.at(signatures.ravel(), set_ids * SLOTS + slots, candidates)
        has_empty_slots = np.zeros(len(sets), bool)
        active_sets = set_ids[np.diff(set_ids, prepend=-1) > 0]
        has_empty_slots[active_sets] = (
            signatures[active_sets].max(axis=1, initial=0) == _EMPTY_SLOT
        )
        is_active = has_empty_slots[set_ids]
        if not is_active.any():
            break
        rng_states = rng_states[is_active]
        set_ids = set_ids[is_active]
        slots = slots[is_active]
        if rank:
            row_offsets = row_offsets[is_active]
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Return ``n_bands`` LSH bucket keys per signature, each a hash of ``rows_per_band`` slots."""
    bands = signatures[:, : n_bands * rows_per_band].reshape(
        len(signatures), n_bands, rows_per_band
    )
    keys = splitmix64_finalize(np.arange(n_bands, dtype=np.uint64))
    for row in range(rows_per_band):
        keys = splitmix64_finalize(keys ^ bands[:, :, row])
    return keys.view(np.int64)
