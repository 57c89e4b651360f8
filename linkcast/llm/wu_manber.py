"""Multi-pattern matching (Wu and Manber, 1994) over word sequences, with words as the alphabet."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkcast.llm.texts import GOLDEN_GAMMA, TokenizedTexts, mix64, spans

_WORDS_PER_LANE = 256
_MAX_BLOCK_SIZE = 3
_SLOTS_PER_PATTERN = 32


class WuManber:
    """Shift and hash tables for matching patterns of equal length.

    Each row of ``patterns`` holds indexes into ``vocabulary``. ``hashes`` holds the hash of each
    vocabulary word, as computed by :class:`TokenizedTexts`.
    """

    def __init__(self, patterns: np.ndarray, vocabulary: pa.Array, hashes: np.ndarray):
        self._patterns = patterns
        self._vocabulary = vocabulary
        num_patterns, self.length = patterns.shape
        self._block = min(_MAX_BLOCK_SIZE, max(1, self.length // 2))
        self._bits = (num_patterns * _SLOTS_PER_PATTERN).bit_length()
        word_hashes = hashes[patterns.ravel()]
        ends = np.arange(1, num_patterns + 1) * self.length

        max_shift = min(self.length - self._block + 1, np.iinfo(np.uint8).max)
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(word_hashes, ends - shift)] = shift

        keys = self._bucket_keys(word_hashes, ends)
        self._bucketed = np.argsort(keys)
        self._keys = keys[self._bucketed]

    def find(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match within a single text."""
        ends, _ = self.scan(hashes)
        ends = ends[words.owners(ends - self.length) == words.owners(ends - 1)]
        keys = self._bucket_keys(hashes, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        starts = np.repeat(ends - self.length, bucket_sizes)
        pattern_ids = self._bucketed[spans(bucket_starts, bucket_sizes)]
        for offset in range(self.length):
            if not len(starts):
                break
            expected = self._vocabulary.take(self._patterns[pattern_ids, offset])
            is_match = pc.equal(words.take(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            pattern_ids = pattern_ids[is_match]
        return starts, pattern_ids

    def scan(self, hashes: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the candidate match end positions and the number of positions examined.

        The words are split into lanes whose cursors advance together in each vectorized step.
        """
        cursors = np.arange(self.length, len(hashes) + 1, _WORDS_PER_LANE)
        lane_ends = np.minimum(cursors + _WORDS_PER_LANE, len(hashes) + 1)
        candidate_ends, num_examined = [cursors[:0]], 0
        while len(cursors):
            num_examined += len(cursors)
            shifts = self._shifts[self._slots(hashes, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends), num_examined

    def _slots(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the shift table index for the block of words before each end position."""
        return _hash_words(hashes, ends - self._block, self._block) >> (64 - self._bits)

    def _bucket_keys(self, hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Build sort keys from the suffix slot (the bucket) followed by a hash of the prefix."""
        prefix_hashes = _hash_words(
            hashes, ends - self.length, self.length - self._block
        )
        return (
            self._slots(hashes, ends) << (64 - self._bits) | prefix_hashes >> self._bits
        )


def _hash_words(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(len(starts), np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[starts + offset]
    return mix64(combined)
