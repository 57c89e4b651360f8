"""Hilbert curve sort keys that place documents with similar tokens close together."""

import numpy as np

from linkcast.llm.texts import GOLDEN_GAMMA, changes, mix64, segment_sums

KEY_BITS = 60
_FEATURE_BITS = 16


class RandomProjection:
    """Maps a bag of token ids to a point in the unit cube, deterministically across tasks.

    Ids are hashed to features weighted by ``1 + ln(count)``. The L2-normalized weight vector is
    projected onto random directions with components of 1 or -1 (Achlioptas, 2003).
    """

    def __init__(self, dimensions: int, seed: int):
        if not 1 <= dimensions <= KEY_BITS // 2:
            raise ValueError(f"a curve has 1 to {KEY_BITS // 2} dimensions")
        indices = np.arange(dimensions << _FEATURE_BITS, dtype=np.uint64).reshape(
            dimensions, -1
        )
        random_bits = mix64(indices * GOLDEN_GAMMA + np.uint64(seed % (1 << 64)))
        self._signs = np.where(random_bits >> 63, 1, -1).astype(np.int8)

    def points(self, token_ids: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
        """Return one column of coordinates per document. Supports at most 65,536 documents."""
        doc_prefixes = np.arange(len(token_counts), dtype=np.uint32) << _FEATURE_BITS
        hashed = token_ids * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        doc_feature_pairs = np.sort(doc_prefixes.repeat(token_counts) | hashed)
        run_starts = np.flatnonzero(changes(doc_feature_pairs))
        weights = 1 + np.log(np.diff(run_starts, append=len(doc_feature_pairs)))
        doc_feature_pairs = doc_feature_pairs[run_starts]
        feature_counts = np.diff(
            np.searchsorted(doc_feature_pairs, doc_prefixes),
            append=len(doc_feature_pairs),
        )
        features = (doc_feature_pairs & (1 << _FEATURE_BITS) - 1).astype(np.intp)
        norms = np.maximum(np.sqrt(segment_sums(weights * weights, feature_counts)), 1)
        projected = [
            segment_sums(weights * signs[features], feature_counts) / norms
            for signs in self._signs
        ]
        # The projections are roughly standard normal, so this approximate CDF makes them near uniform.
        return (1 + np.tanh(0.851 * np.array(projected))) / 2


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Return the Hilbert key for each column of coordinates between 0 and 1."""
    bits = min(KEY_BITS // len(points), 32)
    return hilbert_index(
        np.minimum(points * (1 << bits), (1 << bits) - 1).astype(np.int64), bits
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index for each column of ``bits``-bit coordinates (Skilling, 2004)."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
