"""Compute shingle sets and SuperMinHash signatures (Ertl, 2017) for chunks of texts."""

from collections.abc import Sequence

import numpy as np

from linkcast.llm.texts import (
    GOLDEN_GAMMA,
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    changes,
    ngram_hashes,
    mix64,
)

_FRACTION_BITS = 32
_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    hashes = words.hashes()
    ngrams = ngram_hashes(hashes, width)
    sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        if count < width:
            sets.append(ngram_hashes(hashes[start : start + count], width)[:1])
        else:
            shingles = np.sort(ngrams[start : start + count - width + 1])
            sets.append(shingles[changes(shingles)])
    return sets


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Return one signature of ``num_slots`` values per set.

    The fraction of slots in which two signatures match estimates the Jaccard similarity.

    Each element defines its own permutation of the slots. Its candidate value for the slot of rank
    ``j`` is ``j`` plus a random fraction, and each slot keeps its minimum candidate. No element has
    rank 0 in two slots, which reduces variance. Permutations are generated one rank at a time, and
    a set exits early once all its slots are filled, because later candidates are always larger.
    """
    signatures = np.full((len(sets), num_slots), _EMPTY_SLOT)
    set_ids = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    elements = np.concatenate(sets)
    for rank in range(num_slots):
        hashes = mix64(elements + np.uint64((rank + 1) * int(GOLDEN_GAMMA) % (1 << 64)))
        swap_indices = rank + ((hashes >> 32) * np.uint64(num_slots - rank) >> 32).view(
            np.int64
        )
        if rank == 0:
            slots = swap_indices
        else:
            slots = permutations[rows, swap_indices]
            permutations[rows, swap_indices] = permutations[rows, rank]
        candidates = hashes & ((1 << _FRACTION_BITS) - 1) | rank << _FRACTION_BITS
        np.minimum.at(signatures.reshape(-1), set_ids * num_slots + slots, candidates)

        active_sets = set_ids[changes(set_ids)]
        has_empty_slot = np.zeros(len(sets), bool)
        has_empty_slot[active_sets] = (
            signatures[active_sets].max(axis=1, initial=0) == _EMPTY_SLOT
        )
        pending = np.flatnonzero(has_empty_slot[set_ids])
        if not len(pending):
            break
        elements = elements[pending]
        set_ids = set_ids[pending]
        if rank == 0:
            # Large sets finish at rank 0, so only elements of small sets need stored permutations.
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)),
                (len(pending), 1),
            )
            rows = np.arange(len(pending))
            permutations[rows, swap_indices[pending]] = 0
        else:
            rows = rows[pending]
    return signatures


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature to a key, seeded by band index to keep bands apart."""
    keys = np.tile(np.arange(num_bands, dtype=np.uint64), (len(signatures), 1))
    for values in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys * GOLDEN_GAMMA + values)
    return keys
