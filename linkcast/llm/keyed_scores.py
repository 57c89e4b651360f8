"""Score texts with models stored as lookup tables of any size.

A model converts a text into a sequence of 64-bit keys, such as words or bytes with their context,
and assigns each key a log-probability. A bounded number of the most frequent keys is broadcast for
map-side lookup. The rest are joined, after computing scores for any keys missing from the table.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
)

from linkcast.llm.texts import changes, chunks, to_list_array, segment_sums, text_bytes
from linkcast.operators.skew import HotKeys
from linkcast.sources.scratch import materialize

_MAX_KEYS_IN_MEMORY = 1 << 20
_PARTIAL_SCORE_SCHEMA = (
    "struct<length: long, known: long, log10_p: double, rare: array<long>>"
)

# Maps a batch of texts to their concatenated keys and the number of keys per text.
KeyExtractor = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


class KeyedModel(NamedTuple):
    """A model with a materialized ``table`` of ``key, occurrences, trained, log10_p`` for a corpus.

    ``score_unseen`` adds ``log10_p`` to a table of distinct keys that were not seen in training.
    """

    keys: KeyExtractor
    table: DataFrame
    score_unseen: Callable[[DataFrame], DataFrame]


def count_keys(
    docs: DataFrame, key_extractor: KeyExtractor, is_training: Column
) -> DataFrame:
    """Count each ``key`` in all texts (``occurrences``) and in training texts (``trained``)."""
    texts = docs.select(
        text_bytes().alias("text"), coalesce(is_training, lit(False)).alias("training")
    )
    partial_counts = texts.mapInArrow(
        partial(_count, key_extractor), "key long, occurrences long, trained long"
    )
    totals = (F.sum(name).alias(name) for name in ("occurrences", "trained"))
    return materialize(partial_counts.groupBy("key").agg(*totals))


def score_texts(
    docs: DataFrame, models: Mapping[str, KeyedModel], broadcast_keys: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id`` and a ``length, known, log10_p`` struct column named after each model.

    The fields are a text's key count, how many of those keys were seen in training, and the sum of
    all its keys' log-probabilities. The models may have been built on any corpus.
    ``broadcast_keys`` limits the keys broadcast per model and does not affect the result.

    Each input row produces one output row, including duplicates and null ids. A null text is
    treated as empty, long texts are scored in full, other columns are ignored, and empty input
    produces no rows.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_models = {
        name: (
            model.keys,
            sc.broadcast(_collect_frequent_keys(model.table, broadcast_keys)),
        )
        for name, model in models.items()
    }
    schema = ", ".join(
        ["doc_id long", *(f"{name} {_PARTIAL_SCORE_SCHEMA}" for name in models)]
    )
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    scores = texts.mapInArrow(partial(_score_frequent_keys, broadcast_models), schema)
    scores = materialize(scores.withColumn("_row", monotonically_increasing_id()))
    for _, broadcast_table in broadcast_models.values():
        broadcast_table.destroy()

    def score_rare_keys(name: str) -> DataFrame:
        known_count = count_if(col("trained") > 0)
        log10_p = F.sum("log10_p")
        occurrences = scores.select("_row", explode(f"{name}.rare").alias("key"))
        return (
            _join_scores(occurrences, models[name])
            .groupBy("_row")
            .agg(
                struct(known_count.alias("known"), log10_p.alias("log10_p")).alias(
                    f"_{name}"
                )
            )
        )

    def combine_scores(name: str) -> Column:
        totals = (
            expr(f"{name}.{field} + coalesce(_{name}.{field}, 0) AS {field}")
            for field in ("known", "log10_p")
        )
        return struct(f"{name}.length", *totals).alias(name)

    joined = reduce(
        lambda df, name: df.join(score_rare_keys(name), "_row", "left"), models, scores
    )
    return joined.select("doc_id", *map(combine_scores, models))


def _join_scores(occurrences: DataFrame, model: KeyedModel) -> DataFrame:
    """Join scores with skew handling, as keys rare or absent in the model may be hot elsewhere."""
    columns = "key", "trained", "log10_p"
    key_stats = materialize(
        occurrences.groupBy("key").count().join(model.table, "key", "left")
    )
    key_scores = key_stats.dropna().select(*columns)
    unseen_keys = key_stats.where("log10_p IS NULL")
    if not unseen_keys.isEmpty():
        key_scores = key_scores.unionByName(
            model.score_unseen(unseen_keys.selectExpr("key", "0L AS trained"))
        )
    return HotKeys.from_counts(key_stats, "key", "count").lookup(
        occurrences, key_scores, "key"
    )


def _count(
    keys_of: KeyExtractor, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within a partition, flushing when they exceed the memory limit."""
    names = ["key", "occurrences", "trained"]
    partial_counts = []
    num_pending = 0
    for batch in batches:
        for is_training in (True, False):
            for texts in chunks(
                batch["text"].filter(pc.equal(batch["training"], is_training))
            ):
                keys, counts = np.unique(keys_of(texts)[0], return_counts=True)
                partial_counts.append(np.stack([keys, counts, counts * is_training]))
                num_pending += len(keys)
                if num_pending > _MAX_KEYS_IN_MEMORY:
                    partial_counts = [_merge_key_counts(partial_counts)]
                    num_pending = 0
                    if partial_counts[0].shape[1] > _MAX_KEYS_IN_MEMORY:
                        yield pa.record_batch(list(partial_counts.pop()), names=names)
    if partial_counts:
        yield pa.record_batch(list(_merge_key_counts(partial_counts)), names=names)


def _merge_key_counts(partial_counts: list[np.ndarray]) -> np.ndarray:
    keys, *counts = np.hstack(partial_counts)
    order = np.argsort(keys, kind="stable")
    run_starts = np.flatnonzero(changes(keys[order]))
    return np.stack(
        [
            keys[order[run_starts]],
            *(np.add.reduceat(row[order], run_starts) for row in counts),
        ]
    )


def _collect_frequent_keys(table: DataFrame, limit: int) -> list[np.ndarray]:
    """Collect the most frequent keys, taking as many whole frequency buckets as fit ``limit``."""
    frequency_bucket = floor(4 * log2("occurrences"))
    selected, remaining = table, limit
    for bucket, num_keys in sorted(
        table.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        remaining -= num_keys
        if remaining < 0:
            selected = table.where(frequency_bucket > bucket)
            break
    columns = selected.selectExpr("key", "trained > 0", "log10_p").toArrow().columns
    return [column.to_numpy() for column in columns]


def _score_frequent_keys(
    models: Mapping[str, tuple[KeyExtractor, Broadcast]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    scorers = {
        name: _make_scorer(keys_of, *table.value)
        for name, (keys_of, table) in models.items()
    }
    for batch in batches:
        offset = 0
        for texts in chunks(batch["text"]):
            scores = {name: score(texts) for name, score in scorers.items()}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].slice(offset, len(texts)), **scores}
            )
            offset += len(texts)


def _make_scorer(
    keys_of: KeyExtractor,
    frequent_keys: np.ndarray,
    is_known: np.ndarray,
    log10_p: np.ndarray,
) -> Callable[[list[bytes]], pa.Array]:
    # Keys missing from the index map to position -1, so append sentinels that contribute zero.
    index, is_known, log10_p = (
        pd.Index(frequent_keys),
        np.append(is_known, False),
        np.append(log10_p, 0),
    )

    def score(texts: list[bytes]) -> pa.Array:
        keys, counts = keys_of(texts)
        positions = index.get_indexer(keys)
        is_rare = positions < 0
        columns = {
            "length": counts,
            "known": segment_sums(is_known[positions], counts),
            "log10_p": segment_sums(log10_p[positions], counts),
            "rare": to_list_array(keys[is_rare], segment_sums(is_rare, counts)),
        }
        return pa.record_batch(columns).to_struct_array()

    return score
