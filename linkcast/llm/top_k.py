"""Exact top-k inner product search using TPUT (three-phase uniform threshold; Cao and Wang, 2004).

The dimensions are split round-robin into ``lists`` slices. Each slice gives a query one list of
partial scores, which is distributed across partitions and never materialized. A vector's score is
the sum of its partial scores.

1. Collect the top entries of each partition's lists. Partial scores may be negative, so these
   candidates are scored in full, and the k-th best score is a lower bound (the cutoff) on the
   final k-th score.
2. Broadcast the cutoff. A vector that reaches it scores at least ``cutoff / lists`` in some list,
   so only entries meeting that threshold are collected. Missing entries are below the threshold,
   which gives an upper bound on every score.
3. Compute exact scores for the vectors whose upper bound still reaches the refined cutoff.

Queries are processed in blocks of bounded size; the searched vectors stay on the executors.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    floor,
    forall,
    greatest,
    lit,
    size,
    transform,
    when,
    zip_with,
)

from linkcast.llm.sharding import split_into_blocks
from linkcast.llm.texts import spans
from linkcast.operators.ordering import top_n_per_group
from linkcast.sources.scratch import materialize, materialize_step

_NO_ENTRY = np.iinfo(np.int64).min
_NO_CUTOFF = _NO_ENTRY + 1
# The int64 limit, minus a margin for rounding error in bounds computed with doubles.
_LARGEST_SCORE = (1 << 63) - (1 << 36)
_HEAD_PER_RESULT = 8
_TILE_VECTORS, _TILE_QUERIES = 4096, 256
_ENTRIES = "query_id long, vec_id long, list long, score long"


def quantize(vector: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    lists: int = 2,
    block_components: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``query_id, rank, vec_id, score``.

    ``queries`` has ``query_id, vector`` and ``vectors`` has ``vec_id, vector``, with integer
    components (see :func:`quantize`). A query is never matched to the vector with the same id.
    ``block_components`` limits the number of query components broadcast at once.

    Ties are broken by the smaller ``vec_id``, and a query with fewer than ``k`` candidates returns
    all of them. Rows with a null id, vector or component are dropped, and duplicate ids keep only
    the greatest vector. Short and empty vectors are zero-padded. Other columns are ignored, and
    the result is empty if either input is. The search fails if the absolute component products of
    any pair sum to more than a long can hold.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be at least 1")
    # Only the first k identical vectors can be returned; keep one extra in case one is the query.
    capped_vectors = top_n_per_group(
        _deduplicate_vectors(vectors, "vec_id"), k + 1, ["vec_id"], ["vector"], "copy"
    )
    vectors = materialize(capped_vectors.drop("copy"))
    queries = materialize(_deduplicate_vectors(queries, "query_id"))
    blocks = split_into_blocks(
        queries, size("vector") + 1, [col("query_id")], block_components
    )
    steps = (partial(_search_top_k, block, vectors, k, lists) for block in blocks)
    return reduce(
        DataFrame.union,
        (materialize_step(queries.sparkSession, step) for step in steps),
    )


def _deduplicate_vectors(rows: DataFrame, key: str) -> DataFrame:
    is_valid = col(key).isNotNull() & forall("vector", lambda x: x.isNotNull())
    rows = rows.filter(is_valid).select(
        col(key).cast("long"), col("vector").cast("array<long>")
    )
    return rows.groupBy(key).agg(F.max("vector").alias("vector"))


def _search_top_k(
    queries: DataFrame, vectors: DataFrame, k: int, lists: int
) -> DataFrame:
    sc = queries.sparkSession.sparkContext
    query_table = queries.toArrow().sort_by("query_id")
    ids = query_table["query_id"].to_numpy()
    block = sc.broadcast((ids, query_table["vector"].combine_chunks()))
    depth = _HEAD_PER_RESULT * k

    top_entries = vectors.mapInArrow(
        partial(_emit_top_entries, block, lists, depth), _ENTRIES
    )
    candidates = (
        _top_scores_per_query(top_entries, depth, "list")
        .select("query_id", "vec_id")
        .distinct()
    )
    cutoffs = materialize(_get_kth_scores(_resolve(candidates, queries, vectors), k))

    cutoff_table = cutoffs.toArrow()
    thresholds = np.full((2, len(ids)), _NO_CUTOFF)
    thresholds[:, np.searchsorted(ids, cutoff_table["query_id"])] = (
        cutoff_table["cutoff"],
        cutoff_table["last_id"],
    )
    bars = sc.broadcast(thresholds)
    entries = vectors.mapInArrow(
        partial(_emit_entries_above_threshold, block, lists, bars), _ENTRIES
    )
    partial_sums = materialize(
        entries.groupBy("query_id", "vec_id").agg(
            F.sum("score").alias("score"), (lists - F.count("*")).alias("missing")
        )
    )
    block.destroy()
    bars.destroy()

    complete_scores = partial_sums.filter("missing = 0").drop("missing")
    refined_cutoffs = _get_kth_scores(complete_scores, k).selectExpr(
        "query_id", "cutoff AS improved"
    )
    upper_bound = expr(
        f"try_add(score, missing * ((cutoff - pmod(cutoff, {lists})) DIV {lists}))"
    )
    unresolved_pairs = (
        partial_sums.filter("missing > 0")
        .join(broadcast(cutoffs.join(refined_cutoffs, "query_id", "left")), "query_id")
        .filter(upper_bound.isNull() | (upper_bound >= greatest("cutoff", "improved")))
    )
    scores = complete_scores.unionByName(_resolve(unresolved_pairs, queries, vectors))
    return _top_scores_per_query(scores, k).select(
        "query_id", col("rank").cast("int"), "vec_id", "score"
    )


def _top_scores_per_query(scores: DataFrame, count: int, *group_cols: str) -> DataFrame:
    return top_n_per_group(
        scores, count, [desc("score"), "vec_id"], ["query_id", *group_cols], "rank"
    )


def _get_kth_scores(scores: DataFrame, k: int) -> DataFrame:
    kth_scores = _top_scores_per_query(scores, k).filter(col("rank") == k)
    return kth_scores.selectExpr("query_id", "score AS cutoff", "vec_id AS last_id")


def _resolve(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the exact score of each pair. A vector joins to at most one block of queries."""
    products = zip_with("query", "vector", lambda a, b: coalesce(a * b, lit(0)))
    score = aggregate(products, lit(0).cast("long"), lambda acc, x: acc + x)
    return (
        pairs.select("query_id", "vec_id")
        .join(vectors, "vec_id")
        .join(broadcast(queries.withColumnRenamed("vector", "query")), "query_id")
        .select("query_id", "vec_id", score.alias("score"))
    )


def _emit_top_entries(
    block: Broadcast, lists: int, depth: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``depth`` entries of each list within this partition."""
    top_entries = {}
    for query_offset, part, ids, scores in _compute_partial_scores(
        block, lists, batches
    ):
        entries = _top_per_row(depth, np.broadcast_to(ids, scores.shape), scores)
        if (query_offset, part) in top_entries:
            entries = _top_per_row(
                depth, *map(np.hstack, zip(top_entries[query_offset, part], entries))
            )
        top_entries[query_offset, part] = entries
    for (query_offset, part), (ids, scores) in top_entries.items():
        yield _build_entry_batch(
            block, query_offset, part, ids, scores, scores != _NO_ENTRY
        )


def _top_per_row(
    depth: int, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    num_dropped = max(scores.shape[1] - depth, 0)
    top_indices = np.argpartition(scores, num_dropped, axis=1)[:, num_dropped:]
    return np.take_along_axis(ids, top_indices, 1), np.take_along_axis(
        scores, top_indices, 1
    )


def _emit_entries_above_threshold(
    block: Broadcast, lists: int, bars: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the entries that reach ``cutoff / lists``, using the broadcast cutoffs in ``bars``.

    A vector that would lose the tie-break must reach ``(cutoff + 1) / lists`` instead.
    """
    for query_offset, part, ids, scores in _compute_partial_scores(
        block, lists, batches
    ):
        cutoff, last_id = bars.value[:, query_offset : query_offset + len(scores), None]
        divisor = np.where(cutoff == _NO_CUTOFF, 1, lists)
        may_tie = (scores >= -(-cutoff // divisor)) & (ids <= last_id)
        mask = may_tie | (scores > cutoff // divisor)
        yield _build_entry_batch(
            block, query_offset, part, np.broadcast_to(ids, scores.shape), scores, mask
        )


def _build_entry_batch(
    block: Broadcast,
    query_offset: int,
    part: int,
    ids: np.ndarray,
    scores: np.ndarray,
    mask: np.ndarray,
) -> pa.RecordBatch:
    indices = np.nonzero(mask)
    columns = [
        block.value[0][query_offset + indices[0]],
        ids[indices],
        np.full(len(indices[0]), part),
        scores[indices],
    ]
    return pa.record_batch(columns, names=["query_id", "vec_id", "list", "score"])


def _compute_partial_scores(
    block: Broadcast, lists: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(query offset, list index, vector ids, scores)`` tiles, one score row per query."""
    query_ids, query_vectors = block.value
    width = int(query_vectors.value_lengths().to_numpy().max(initial=0))
    queries = _matrix(query_vectors, width)
    max_query_norm = np.linalg.norm(queries, axis=1).max(initial=0)
    for batch in batches:
        for start in range(0, len(batch), _TILE_VECTORS):
            tile = batch.slice(start, _TILE_VECTORS)
            ids = tile["vec_id"].to_numpy()
            vectors = _matrix(tile["vector"], width)
            score_bound = max_query_norm * np.linalg.norm(vectors, axis=1).max()
            if score_bound >= _LARGEST_SCORE:
                _check_overflow(query_ids, queries, ids, vectors)
            # Doubles multiply much faster than integers, and are exact below 2 ** 53.
            dtype = np.float64 if score_bound < 1 << 52 else np.int64
            for part in range(lists):
                columns = vectors[:, part::lists].astype(dtype).T
                for query_offset in range(0, len(queries), _TILE_QUERIES):
                    rows = slice(query_offset, query_offset + _TILE_QUERIES)
                    scores = (
                        queries[rows, part::lists].astype(dtype) @ columns
                    ).astype(np.int64)
                    scores[query_ids[rows, None] == ids] = _NO_ENTRY
                    yield query_offset, part, ids, scores


def _check_overflow(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> None:
    """Raise ``OverflowError`` if any pair's score could overflow a long.

    Pairs are checked individually because vectors with large norms may barely overlap, or may be
    excluded as self-matches.
    """
    columns = np.abs(vectors.astype(np.float64)).T
    for query_offset in range(0, len(queries), _TILE_QUERIES):
        rows = slice(query_offset, query_offset + _TILE_QUERIES)
        bounds = np.abs(queries[rows].astype(np.float64)) @ columns
        if ((bounds >= _LARGEST_SCORE) & (query_ids[rows, None] != ids)).any():
            raise OverflowError(
                "the scores are too large; quantize with a smaller scale"
            )


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Build a zero-padded matrix with one row per vector.

    Truncating to ``width`` is safe because no query has a component beyond it.
    """
    lengths = np.minimum(vectors.value_lengths().to_numpy(), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    components = vectors.values.to_numpy()[
        spans(vectors.offsets.to_numpy()[:-1], lengths)
    ]
    matrix[np.arange(width) < lengths[:, None]] = components
    return matrix
