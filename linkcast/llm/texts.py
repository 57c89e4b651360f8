"""Words and hashes of many texts at once, as arrays inside a task."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

CHUNK_BYTES = 1 << 20
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPACE_BYTE = 0x20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """A byte translation that turns the class ``separators`` into spaces, after folding A-Z."""
    table = bytes(range(256))
    return re.sub(separators, b" ", table.lower() if fold_case else table)


WHITESPACE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=False)
WHITESPACE_LOWERCASE_TABLE = make_translation_table(rb"[\x20\x09-\x0D]", fold_case=True)
ALPHANUMERIC_LOWERCASE_TABLE = make_translation_table(
    rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", fold_case=True
)


class TokenizedTexts:
    """The words of some texts in one sequence; text ``i`` owns ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation: bytes):
        self._texts = texts
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
        inside = np.frombuffer(self._data, np.uint8) != _SPACE_BYTE
        self._edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        self._starts = self._edges[::2].copy()
        self.lengths = self._edges[1::2] - self._starts
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self._starts)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """The text that each of these words belongs to."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Every position from which ``width`` words follow within one text."""
        return spans(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def take(self, positions: np.ndarray) -> pa.Array:
        """The words at these positions."""
        edges = pa.py_buffer(np.append(self._edges, len(self._data)))
        buffers = [None, edges, pa.py_buffer(self._data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(self._edges), buffers
        )
        return words_and_gaps.take(2 * positions)

    def spaced(self) -> np.ndarray:
        """The bytes of all words, each followed by one space."""
        data = np.frombuffer(self._data, np.uint8)
        inside = data != _SPACE_BYTE
        return data[1:][inside[1:] | inside[:-1]]

    def without(self, removed: np.ndarray) -> list[bytes]:
        """The texts as given, less the flagged words and the separators that follow those."""
        bounds = lengths_to_offsets([len(text) + 1 for text in self._texts])
        following = np.append(self._starts, bounds[-1])[1:]
        cut = (
            np.minimum(following, bounds[1:].repeat(self.counts)) - self._starts
        ) * removed
        data = np.frombuffer(b" ".join([b"", *self._texts]), np.uint8)
        rest = np.delete(data, spans(self._starts, cut)).tobytes()
        bounds -= lengths_to_offsets(cut)[self.offsets]
        return [rest[start + 1 : end] for start, end in zip(bounds, bounds[1:])]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eights = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        starts, lengths = self._starts, self.lengths
        hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        longer = np.flatnonzero(lengths > 8)
        for done in (8, 16, 24):
            left = lengths[longer] - done
            following = (
                eights[starts[longer] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
            )
            hashes[longer] = mix64(hashes[longer] ^ following)
            longer = longer[left > 8]
        hashes[longer] = [
            xxhash.xxh3_64_intdigest(word) for word in self.take(longer).to_pylist()
        ]
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values from each position on; the last few run into zeros."""
    padded = np.concatenate([hashes, np.zeros(width - 1, np.uint64)])
    grams, covered = padded, 1
    for bit in f"{width:b}"[1:]:
        grams = (
            grams[:-covered] * np.uint64(pow(int(GOLDEN_GAMMA), covered, 1 << 64))
            + grams[covered:]
        )
        covered *= 2
        if bit == "1":
            grams = grams[:-1] * GOLDEN_GAMMA + padded[covered:]
            covered += 1
    return mix64(grams)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all the given ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each value starts a run of equal ones."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive pieces that hold ``counts`` values."""
    filled = np.add.reduceat(values, lengths_to_offsets(counts)[:-1][counts > 0])
    totals = np.zeros(len(counts), filled.dtype)
    totals[counts > 0] = filled
    return totals


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """A list column whose rows hold ``counts`` of the values each."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(counts), pa.int32()), values
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of items whose sizes add up to at most ``limit`` plus that of the last item."""
    starts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def chunks(texts: pa.Array, overhead: int = 256) -> Iterator[list[bytes]]:
    """Whole texts in small runs, which bounds the arrays that are made per word and per text."""
    for portion in slice_by_size(
        pc.binary_length(texts).to_numpy() + overhead, CHUNK_BYTES
    ):
        yield texts[portion].to_pylist()


def text_bytes() -> Column:
    """The UTF-8 bytes of the column ``text``; none for null."""
    return coalesce(col("text").cast("binary"), lit(b""))


def map_text_chunks(
    function: Callable[[list[bytes]], Mapping[str, np.ndarray | pa.Array]], fields: str
) -> Column:
    """A struct of ``fields`` for each ``text``, computed for a chunk of texts at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [pa.record_batch(function(chunk)) for chunk in chunks(texts)]
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return arrow_udf(apply, fields)(text_bytes())
