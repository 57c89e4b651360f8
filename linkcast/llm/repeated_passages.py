"""Deduplicate passages across a corpus with sharded Aho-Corasick automata.

A single automaton of all repeated passages would not fit on one machine, and scanning every
document with many automata would be quadratic. Instead, documents are hash-partitioned into shards
of bounded size, and each shard builds automata for only the repeated passages it contains:

1. *Prefilter.* Each window is represented by its anchor (minimizer), the short n-gram with the
   lowest hash. Equal windows have equal anchors, and adjacent windows usually share one, so
   counting anchors cheaply filters out nearly all unique text with no false negatives.
2. *Confirm.* The remaining windows are counted by a fingerprint of all their words, which
   identifies the duplicates and the order of the shards that contain them.
3. *Extract.* Each shard merges its duplicate windows into passages and sends their text to the
   shard with the next occurrence.
4. *Match.* Every document is scanned with its shard's automata. Matches that come after a passage's
   source position are removed, so removal always requires an exact text match, not just a hash.

A shard emits and extracts each window once, however often it occurs in that or any other shard, so
a passage present in every document costs a shard no more than any other passage. Records are
shuffled as packed arrays rather than as one row per window.
"""

import math
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linkcast.llm.sharding import document_size
from linkcast.llm.texts import (
    WHITESPACE_TABLE,
    TokenizedTexts,
    changes,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    segment_sums,
    text_bytes,
)
from linkcast.settings import shuffle_partitions

_MAX_PASSAGE_WINDOWS = 256
_SHARDS_PER_TASK = 64
_MAX_DOC_ID = np.iinfo(np.int64).max
_PACKED_SCHEMA = "shard long, records binary"
_PASSAGE_SCHEMA = "shard long, doc_id long, source long, position long, passage binary"
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, text binary"

# ``position`` is a word offset within a shard. Consecutive ``link`` values mark windows that are
# always adjacent in that shard.
_ANCHOR_DTYPE = np.dtype([("key", "u8"), ("shard", "i4"), ("repeats", "?")])
_WINDOW_DTYPE = np.dtype(
    [*_ANCHOR_DTYPE.descr, ("doc_id", "i8"), ("position", "u4"), ("link", "u4")]
)
_REQUEST_DTYPE = np.dtype([("shard", "i4"), ("link", "u4"), ("position", "u4")])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = 3 << 20,
    automaton_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_words, n_removed, text``.

    Words are split on ASCII whitespace and compared without normalisation. A word is removed, along
    with its trailing whitespace, if it is part of a sequence of ``window`` words that also starts
    earlier in the input: in a document with a smaller id, or earlier in the same document.
    ``shard_bytes`` is the amount of text a task processes at once and ``automaton_bytes`` the
    amount of passage text per automaton; neither affects the result.

    Returns one row per input row. Null and empty texts have no words and produce an empty text, and
    long texts are processed in full. Null ids sort last. Rows with the same id are processed in
    sequence, so one copy of a duplicated row keeps its words. Other columns are ignored, and empty
    input returns no rows.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    total_bytes = docs.agg(F.sum(document_size())).first()[0] or 0
    num_partitions = shuffle_partitions(docs.sparkSession)
    num_shards = max(num_partitions, math.ceil(total_bytes / shard_bytes))
    texts = docs.select(
        pmod(xxhash64("doc_id", "text"), lit(num_shards)).alias("shard"),
        col("doc_id").cast("long"),
        text_bytes().alias("text"),
    )

    def group_by_shard(rows: DataFrame) -> GroupedData:
        # AQE coalesces small partitions of a grouped stage, but cannot split large ones.
        num_tasks = math.ceil(num_shards / _SHARDS_PER_TASK)
        return (
            rows.repartition(num_tasks, "shard") if num_tasks > num_partitions else rows
        ).groupBy("shard")

    def cogroup_with_texts(
        messages: DataFrame, func: partial, schema: str
    ) -> DataFrame:
        # New column ids avoid self-join ambiguity. Spark still shuffles the texts only once.
        grouped_texts = group_by_shard(texts.toDF(*texts.columns))
        return grouped_texts.cogroup(group_by_shard(messages)).applyInArrow(
            lambda rows, received: func(_Shard(rows, window), received), schema
        )

    anchors = group_by_shard(texts).applyInArrow(
        lambda rows: _emit_anchors(num_shards, _Shard(rows, window)), _PACKED_SCHEMA
    )
    repeated_anchors = group_by_shard(anchors).applyInArrow(
        _find_repeated_anchors, _PACKED_SCHEMA
    )
    windows = cogroup_with_texts(
        repeated_anchors, partial(_emit_windows, num_shards), _PACKED_SCHEMA
    )
    requests = group_by_shard(windows).applyInArrow(_request_passages, _PACKED_SCHEMA)
    passages = cogroup_with_texts(
        requests, partial(_extract_passages, _MAX_PASSAGE_WINDOWS), _PASSAGE_SCHEMA
    )
    result = cogroup_with_texts(
        passages, partial(_remove_passages, automaton_bytes), _RESULT_SCHEMA
    )
    return result.withColumn("text", col("text").cast("string"))


class _Shard:
    """The tokenized documents of one shard, in a deterministic order."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.window = window
        self.words = TokenizedTexts(self.rows["text"].to_pylist(), WHITESPACE_TABLE)

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.rows["doc_id"]
            .fill_null(_MAX_DOC_ID)
            .to_numpy()[self.words.owners(positions)]
        )

    def anchors(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all window positions and their run-length encoded anchors (keys, run lengths)."""
        ngram_size = max(1, 2 * self.window // 5)
        ngrams = min_hashes = ngram_hashes(hashes, ngram_size)
        ngrams_per_window = self.window - ngram_size + 1
        covered = 1
        while covered < ngrams_per_window:
            stride = min(covered, ngrams_per_window - covered)
            min_hashes = np.minimum(min_hashes[:-stride], min_hashes[stride:])
            covered = covered + stride
        positions = self.words.window_starts(self.window)
        keys = min_hashes[positions]
        # Also end a run when its anchor leaves the window, so no run contains duplicate windows.
        is_run_start = changes(keys)
        is_run_start[1:] |= (ngrams[positions[:-1]] == keys[:-1]) | (
            np.diff(positions) > 1
        )
        return (
            positions,
            keys[is_run_start],
            np.diff(np.flatnonzero(is_run_start), append=len(keys)),
        )

    def spaced_text(self) -> tuple[bytes, np.ndarray]:
        """Return the words with one space around each, and the offset of each leading space."""
        return b" " + self.words.spaced().tobytes(), lengths_to_offsets(
            self.words.lengths + 1
        )


def _emit_anchors(counters: int, shard: _Shard) -> pa.Table:
    _, keys, _ = shard.anchors(shard.words.hashes())
    keys, counts = np.unique(keys, return_counts=True)
    return _pack(
        mix64(keys) % counters,
        _ANCHOR_DTYPE,
        key=keys,
        shard=shard.number,
        repeats=counts > 1,
    )


def _find_repeated_anchors(reports: pa.Table) -> pa.Table:
    anchors = _unpack(reports, _ANCHOR_DTYPE)
    _, inverse, shard_counts = np.unique(
        anchors["key"], return_inverse=True, return_counts=True
    )
    anchors = anchors[anchors["repeats"] | (shard_counts[inverse] > 1)]
    return _pack(anchors["shard"], _ANCHOR_DTYPE, key=anchors["key"])


def _emit_windows(counters: int, shard: _Shard, recurring: pa.Table) -> pa.Table:
    """Emit each distinct window that has a repeated anchor, with its first position in the shard."""
    hashes = shard.words.hashes()
    positions, anchors, run_lengths = shard.anchors(hashes)
    positions = positions[
        np.isin(anchors, _unpack(recurring, _ANCHOR_DTYPE)["key"]).repeat(run_lengths)
    ]
    keys, first, inverse, counts = np.unique(
        ngram_hashes(hashes, shard.window)[positions],
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    first = positions[first]
    # Break the link sequence wherever any occurrence starts or stops matching the first occurrence.
    first_positions = first[inverse]
    is_run_start = changes(first_positions - positions) | changes(
        positions - np.arange(len(positions))
    )
    breaks = np.zeros(len(hashes) + 1, bool)
    breaks[first_positions[is_run_start]] = breaks[
        first_positions[np.roll(is_run_start, -1)] + 1
    ] = True
    return _pack(
        keys % counters,
        _WINDOW_DTYPE,
        key=keys,
        shard=shard.number,
        repeats=counts > 1,
        doc_id=shard.ids_at(first),
        position=first,
        link=first + np.cumsum(breaks)[first],
    )


def _request_passages(reports: pa.Table) -> pa.Table:
    """Order each window's shards by first occurrence and ask each to send the text to the next.

    The first shard also sends the text to itself if it contains the window more than once.
    """
    windows = _unpack(reports, _WINDOW_DTYPE)
    windows = windows[np.lexsort((windows["shard"], windows["doc_id"], windows["key"]))]
    has_previous = ~changes(windows["key"])
    duplicate_indices = np.flatnonzero(has_previous | windows["repeats"])
    sources = windows[duplicate_indices - has_previous[duplicate_indices]]
    targets = windows[duplicate_indices]
    fields = {
        "shard": targets["shard"],
        "link": targets["link"],
        "position": sources["position"],
    }
    return _pack(sources["shard"], _REQUEST_DTYPE, **fields)


def _extract_passages(most_windows: int, shard: _Shard, received: pa.Table) -> pa.Table:
    """Merge requested windows into passages where they are adjacent in both source and target."""
    requests = _unpack(received, _REQUEST_DTYPE)
    targets, links, positions = (
        requests[name].astype(np.int64) for name in _REQUEST_DTYPE.names
    )
    order = np.argsort(targets << 32 | links)
    targets = targets[order]
    links = links[order]
    positions = positions[order]
    indices = np.arange(len(order))
    is_run_start = (
        changes(targets) | changes(links - indices) | changes(positions - indices)
    )
    group_starts = np.flatnonzero(is_run_start | (links % most_windows == 0))
    starts = positions[group_starts]
    ends = starts + np.diff(group_starts, append=len(order)) + shard.window - 1
    text, offsets = shard.spaced_text()
    passages = [
        text[start : end + 1] for start, end in zip(offsets[starts], offsets[ends])
    ]
    return pa.table(
        {
            "shard": targets[group_starts],
            "doc_id": shard.ids_at(starts),
            "source": np.full(len(group_starts), shard.number),
            "position": starts,
            "passage": pa.array(passages, pa.binary()),
        }
    )


def _remove_passages(
    automaton_bytes: int, shard: _Shard, passages: pa.Table
) -> pa.Table:
    words = shard.words
    text, offsets = shard.spaced_text()
    occurrences = _find_occurrences(
        passages["passage"].to_pylist(), text, automaton_bytes
    )
    passage_indices, *bounds = np.fromiter(occurrences, np.dtype((np.int64, 3))).T
    starts, ends = np.searchsorted(offsets, bounds)

    match_keys = {
        "position": starts,
        "source": shard.number,
        "doc_id": shard.ids_at(starts),
    }
    is_duplicate = np.zeros(len(starts), bool)
    for name, value in match_keys.items():
        source_value = passages[name].to_numpy()[passage_indices]
        is_duplicate = np.where(
            value == source_value, is_duplicate, value > source_value
        )
    is_duplicate &= words.owners(starts) == words.owners(ends - 1)

    start_counts, end_counts = (
        np.bincount(pos[is_duplicate], minlength=len(words) + 1)
        for pos in (starts, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    return pa.table(
        {
            "doc_id": shard.rows["doc_id"],
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.counts),
            "text": pa.array(words.without(is_removed), pa.binary()),
        }
    )


def _find_occurrences(
    passages: list[bytes], text: bytes, max_bytes: int
) -> Iterator[tuple[int, int, int]]:
    """Yield each match's passage index and the offsets of its leading and trailing spaces."""
    decoded_text = text.decode("latin-1")
    for batch in slice_by_size(
        np.array([len(passage) for passage in passages]), max_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for index, passage in enumerate(passages[batch], batch.start):
            automaton.add_word(passage.decode("latin-1"), index)
        automaton.make_automaton()
        for end, index in automaton.iter(decoded_text):
            yield index, end - len(passages[index]) + 1, end


def _pack(
    targets: np.ndarray, layout: np.dtype, **fields: np.ndarray | int
) -> pa.Table:
    """Serialise records into one row per target shard, byte-transposed for better compression."""
    records = np.zeros(len(targets), layout)
    for name, values in fields.items():
        records[name] = values
    targets = targets.astype(np.int64)
    order = np.argsort(targets << 32 | fields.get("position", 0))
    targets = targets[order]
    rows = records.view(np.uint8).reshape(-1, layout.itemsize)[order]
    group_starts = np.flatnonzero(changes(targets))
    payloads = [group.T.tobytes() for group in np.split(rows, group_starts)[1:]]
    return pa.table(
        {"shard": targets[group_starts], "records": pa.array(payloads, pa.binary())}
    )


def _unpack(rows: pa.Table, layout: np.dtype) -> np.ndarray:
    payloads = [b"", *rows["records"].to_pylist()]
    byte_planes = [
        np.frombuffer(payload, np.uint8).reshape(layout.itemsize, -1)
        for payload in payloads
    ]
    return np.frombuffer(np.hstack(byte_planes).T.tobytes(), layout)
