"""Detect benchmark contamination in documents by Wu-Manber search for the benchmark's n-grams.

The search tables are sent to the executors, so no document text is shuffled. A benchmark too large
for one set of tables is split into blocks, and the corpus is scanned once per block.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    size,
    sort_array,
    xxhash64,
)

from linkcast.llm.joins import document_key
from linkcast.llm.selection import exclude_documents
from linkcast.llm.sharding import split_into_blocks, document_size
from linkcast.llm.texts import (
    ALPHANUMERIC_LOWERCASE_TABLE,
    TokenizedTexts,
    to_list_array,
    map_text_chunks,
    spans,
    text_bytes,
)
from linkcast.llm.wu_manber import WuManber
from linkcast.sources.scratch import materialize

_MATCH_COLUMNS = ("hit_words", "item_ids")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return ``doc_id, document, n_words, hit_words, item_ids, contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is ``window`` consecutive words of a ``benchmark`` item (``item_id, text``), or all words of a
    shorter item. ``hit_words`` lists the word positions covered by matching n-grams, and
    ``item_ids`` the items those n-grams come from. A document is contaminated if it has matches
    and they cover at least ``min_percent`` of its words. ``block_bytes`` limits how much benchmark
    text is held in memory at once.

    Each input row produces one output row, including duplicates and null ids. Null and empty texts
    have no words and are clean, and long texts are searched in full. Items with the same id, or a
    null id, count as one item; items without words, or an empty benchmark, match nothing. Other
    columns are ignored, and empty input produces no rows.
    """
    items = benchmark.select("item_id", text_bytes().alias("text")).distinct()
    order = [xxhash64("item_id", "text")]
    blocks = split_into_blocks(items, document_size(), order, block_bytes)
    report = _find_matches(docs, next(blocks), window)
    extra_matches = [
        materialize(_find_matches(docs, block, window).filter("size(hit_words) > 0"))
        for block in blocks
    ]
    if extra_matches:
        report = _merge_matches(report, reduce(DataFrame.unionByName, extra_matches))
    hit_count = size("hit_words").cast("long")
    return report.select(
        "doc_id",
        "document",
        "n_words",
        *(sort_array(name).alias(name) for name in _MATCH_COLUMNS),
        ((hit_count > 0) & (100 * hit_count >= min_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, keeping all input columns."""
    contaminated = find_contamination(docs, benchmark, **options).filter("contaminated")
    exclusions = materialize(
        contaminated.groupBy("document").agg(count("*").alias("copies"))
    )
    return exclude_documents(docs, exclusions)


def _find_matches(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"n_words long, hit_words array<long>, item_ids array<{id_type}>"
    matches = map_text_chunks(
        _BenchmarkIndex(items.toArrow(), window).search, schema
    ).alias("found")
    keyed = docs.select("doc_id", document_key().alias("document"), matches)
    return keyed.select("doc_id", "document", "found.*")


def _merge_matches(report: DataFrame, extra_matches: DataFrame) -> DataFrame:
    aggregated = extra_matches.groupBy("document").agg(
        *(flatten(collect_set(name)).alias(f"more_{name}") for name in _MATCH_COLUMNS)
    )
    return report.join(aggregated, "document", "left").withColumns(
        {
            name: array_union(name, coalesce(f"more_{name}", array()))
            for name in _MATCH_COLUMNS
        }
    )


class _BenchmarkIndex:
    """Benchmark n-gram index, with tables per length so short items do not limit shift sizes."""

    def __init__(self, items: pa.Table, window: int):
        ids = (
            items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self._ids, self._searches = ids.dictionary, []
        words = TokenizedTexts(items["text"].to_pylist(), ALPHANUMERIC_LOWERCASE_TABLE)
        encoded = words.take(np.arange(len(words))).dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.zeros(len(encoded.dictionary), np.uint64)
        hashes[codes] = words.hashes()

        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]):
            ngram_counts = np.where(lengths == length, words.counts - length + 1, 0)
            starts = spans(words.offsets[:-1], ngram_counts)
            ngrams = np.lib.stride_tricks.sliding_window_view(codes, length)[starts]
            patterns, pattern_ids = np.unique(ngrams, axis=0, return_inverse=True)
            pattern_item_pairs = np.unique(
                pattern_ids.ravel() << 32 | ids.indices.to_numpy().repeat(ngram_counts)
            )
            self._searches.append(
                (WuManber(patterns, encoded.dictionary, hashes), pattern_item_pairs)
            )

    def search(self, texts: list[bytes]) -> dict[str, np.ndarray | pa.Array]:
        words = TokenizedTexts(texts, ALPHANUMERIC_LOWERCASE_TABLE)
        hashes = words.hashes()
        hit_mask = np.zeros(len(words), bool)
        doc_item_pairs = np.zeros(0, np.int64)
        for matcher, pattern_item_pairs in self._searches:
            starts, pattern_ids = matcher.find(words, hashes)
            for offset in range(matcher.length):
                hit_mask[starts + offset] = True
            doc_indices, pattern_ids = np.divmod(
                np.unique(words.owners(starts) << 32 | pattern_ids), 1 << 32
            )
            lo, hi = np.searchsorted(
                pattern_item_pairs, [pattern_ids << 32, (pattern_ids + 1) << 32]
            )
            item_indices = pattern_item_pairs[spans(lo, hi - lo)] & 0xFFFFFFFF
            doc_item_pairs = np.union1d(
                doc_item_pairs, doc_indices.repeat(hi - lo) << 32 | item_indices
            )

        positions = np.flatnonzero(hit_mask)
        doc_indices = words.owners(positions)
        matched_docs, item_indices = np.divmod(doc_item_pairs, 1 << 32)
        hits_per_doc = np.bincount(doc_indices, minlength=len(texts))
        return {
            "n_words": words.counts,
            "hit_words": to_list_array(
                positions - words.offsets[doc_indices], hits_per_doc
            ),
            "item_ids": to_list_array(
                self._ids.take(item_indices),
                np.bincount(matched_docs, minlength=len(texts)),
            ),
        }
