"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector over hashed byte n-grams of its
lowercased words. Each language's examples are clustered with spherical k-means, so different
scripts and styles get separate centroids. A text with low similarity to its nearest centroid is
rejected. Short texts score low against every centroid, so the threshold is calibrated on examples
of similar length.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    trim,
    when,
    xxhash64,
)

from linkcast.llm.joins import lookup, unused_column_name
from linkcast.llm.texts import (
    TokenizedTexts,
    make_translation_table,
    changes,
    to_list_array,
    lengths_to_offsets,
    map_text_chunks,
    segment_sums,
    text_bytes,
)
from linkcast.operators.frames import union_by_name
from linkcast.operators.ordering import number_rows, top_n_per_group
from linkcast.operators.skew import broadcast_if_small
from linkcast.sources.scratch import materialize, release

UNDETERMINED = "und"
NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
_CLUSTERING_PASSES = 8
_LETTER_TRANSLATION = make_translation_table(rb"[\x00-\x60\x7B-\x7F]", fold_case=True)
_PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
_CENTROID_SCHEMA = (
    "lang string, cluster int, features array<int>, weights array<float>,"
    " lengths array<double>, cosines array<double>"
)

# A text's feature indices and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language identification model for any number of languages.

    ``centroids`` is a materialized table, numbered in ``lang`` order. Each row holds a centroid's
    ``features`` and ``weights``, plus its language's calibration curve: the median ``cosines`` as
    a function of ``lengths``, the log of a text's feature count. Tasks load ``block_centroids``
    centroids at a time, at 256 kB each, and each additional block costs another scan of the texts.
    """

    idf: np.ndarray
    centroids: DataFrame
    block_centroids: int = 256

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        texts_per_language: int = 1000,
        centroids_per_language: int = 4,
    ) -> "LanguageIdentifier":
        """Fit on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

        Each language is fitted in its own task, on the features of at most ``texts_per_language``
        distinct, untruncated texts. Sampling is hash-based, so ids, row order and duplicates do not
        affect the result.
        """
        features = map_text_chunks(
            _feature_lists, "features array<int>, counts array<long>"
        ).alias("own")
        sampled = _sample_examples(labelled, texts_per_language).select(
            "lang", "draw", features
        )
        examples = materialize(sampled.select("lang", "draw", "own.*"))
        counts = (
            examples.select(explode("features").alias("feature"))
            .groupBy("feature")
            .count()
        )
        counts = counts.toArrow()
        doc_freq = np.zeros(_NUM_FEATURES)
        doc_freq[counts["feature"].to_numpy()] = counts["count"].to_numpy()
        idf = (1 + np.log((1 + examples.count()) / (1 + doc_freq))).astype(np.float32)

        centroids = examples.groupBy("lang").applyInArrow(
            lambda group: _fit_language_centroids(idf, centroids_per_language, group),
            _CENTROID_SCHEMA,
        )
        return cls(
            idf,
            number_rows(materialize(centroids), "number", ["lang", "cluster"], start=0),
        )

    def identify(self, docs: DataFrame, min_closeness: float = 0.3) -> DataFrame:
        """Add ``lang_pred``, ``score`` (cosine similarity to the nearest centroid) and ``rejected``.

        Only ``text`` is read, without truncation. A text is rejected if its score is below
        ``min_closeness`` times the expected score for its language and length. Rejected texts
        still get a predicted language.

        Texts that are null, empty or have no letters are labelled ``und``, score 0 and are
        rejected. A model with no centroids labels every text ``und`` but rejects only those texts.
        Ties are broken by language name. Duplicate rows, nulls and other columns pass through,
        except that existing columns with the three output names are overwritten. Empty input gives
        empty output.
        """

        def predict_block(start: int) -> Column:
            in_block = col("number").between(start, start + self.block_centroids - 1)
            block = self.centroids.filter(in_block).toArrow().sort_by("number")
            return map_text_chunks(
                _CentroidBlock(self.idf, block, min_closeness).judge, _PREDICTION_SCHEMA
            )

        pred_col, hash_col, task_col = (
            unused_column_name(docs, name) for name in ("language", "digest", "task")
        )
        block_starts = range(0, self.centroids.count(), self.block_centroids)
        if len(block_starts) <= 1:
            predicted = docs.withColumn(pred_col, predict_block(0))
        else:
            best = _select_best_predictions(
                docs, map(predict_block, block_starts)
            ).toDF(hash_col, pred_col)
            keyed = docs.withColumns(
                {hash_col: xxhash64("text"), task_col: spark_partition_id()}
            )
            predicted = lookup(keyed, best, hash_col, task_col)
        outputs = {
            field: col(pred_col)[field] for field in ("lang_pred", "score", "rejected")
        }
        return predicted.withColumns(outputs).drop(pred_col, hash_col, task_col)

    def drop_rejected(self, docs: DataFrame, **options: float) -> DataFrame:
        """Filter out the rows that :meth:`identify` rejects, keeping only the input columns.

        A null or blank ``lang`` is filled with the predicted language, if there is one.
        """
        packed = docs.select("text", struct("*").alias("row"))
        # Wrap the prediction in a generator so the filter does not evaluate the UDF a second time.
        pred_expr = "inline(array(struct(lang_pred, rejected)))"
        accepted = (
            self.identify(packed, **options)
            .selectExpr("row", pred_expr)
            .filter("NOT rejected")
        )
        if "lang" in docs.columns:
            should_fill = ~has_language(col("row.lang")) & (
                col("lang_pred") != UNDETERMINED
            )
            lang = when(should_fill, col("lang_pred")).otherwise(col("row.lang"))
            accepted = accepted.withColumn("row", col("row").withField("lang", lang))
        return accepted.select("row.*")


def has_language(lang: Column) -> Column:
    """Return whether the language label is neither null nor blank."""
    return coalesce(trim(lang) != "", lit(False))


class _CentroidBlock:
    """A block of centroids, serialized as sparse lists and expanded to a dense matrix per task."""

    def __init__(self, idf: np.ndarray, centroids: pa.Table, min_closeness: float):
        self._idf = idf
        self._centroids = centroids
        self._min_closeness = min_closeness
        self._curves = centroids.select(["lang", "lengths", "cosines"]).to_pylist()

    def judge(self, texts: list[bytes]) -> dict[str, pa.Array]:
        columns = zip(
            *map(self._decide, _tfidf_vectors(*_count_features(texts), self._idf))
        )
        return dict(zip(("lang_pred", "score", "rejected"), map(pa.array, columns)))

    @cached_property
    def _matrix(self) -> np.ndarray:
        matrix = np.zeros((_NUM_FEATURES, len(self._curves)), np.float32)
        for i, sparse in enumerate(
            zip(self._centroids["features"], self._centroids["weights"])
        ):
            features, weights = (scalar.values.to_numpy() for scalar in sparse)
            matrix[features, i] = weights
        return matrix

    def _decide(self, vector: SparseVector) -> tuple[str, float, bool]:
        features, weights = vector
        if not len(features) or not self._curves:
            return UNDETERMINED, 0.0, not len(features)
        # Rounding error in a matrix product varies by column, so rescore the top candidates.
        approx = _cosine_similarities(vector, self._matrix)
        candidates = np.flatnonzero(approx >= approx.max() * 0.9999)
        exact = [
            np.sum(weights * self._matrix[features, i], dtype=float) for i in candidates
        ]
        curve = self._curves[candidates[np.argmax(exact)]]
        score = min(float(max(exact)), 1.0)
        expected = np.interp(np.log2(len(features)), curve["lengths"], curve["cosines"])
        return curve["lang"], score, bool(score < self._min_closeness * expected)


def _select_best_predictions(
    docs: DataFrame, predictions: Iterable[Column]
) -> DataFrame:
    """Return ``digest, verdict`` with the highest-scoring prediction for each text.

    Blocks are merged into a running best one at a time, releasing the previous result after each.
    """
    previous = []
    for prediction in predictions:
        scored = docs.select(
            xxhash64("text").alias("digest"), prediction.alias("verdict")
        )
        nearest = expr(
            "min_by(verdict, (-verdict.score, verdict.lang_pred)) AS verdict"
        )
        best = materialize(
            union_by_name(scored, *previous).groupBy("digest").agg(nearest)
        )
        release(*previous)
        previous = [best]
    return previous[0]


def _sample_examples(labelled: DataFrame, limit: int) -> DataFrame:
    """Return ``lang, draw, text`` for the ``limit`` texts with the lowest hashes in each language.

    A histogram of hash bit lengths first prunes the candidates to about twice the limit, so no
    task has to rank an entire language. Only the sampled texts are shuffled.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1).alias("draw")
    rows = labelled.filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    ).select(col("lang").cast("string"), text_hash, text_bytes().alias("text"))
    hashes = materialize(rows.drop("text").distinct()).withColumn(
        "bits", length(F.bin("draw"))
    )
    count_below = F.sum("count").over(Window.partitionBy("lang").orderBy("bits")) - col(
        "count"
    )
    histogram = hashes.groupBy("lang", "bits").count().withColumn("lower", count_below)
    cutoffs = (
        histogram.filter(col("lower") < limit)
        .groupBy("lang")
        .agg(F.max("bits").alias("cut"))
    )
    candidates = lookup(hashes, materialize(cutoffs), "lang", "draw").filter(
        "bits <= cut"
    )
    sample_keys = top_n_per_group(
        candidates.select("lang", "draw"), limit, ["draw"], ["lang"], "place"
    )
    sampled = rows.join(
        broadcast_if_small(materialize(sample_keys)), ["lang", "draw"], "left_semi"
    )
    return sampled.dropDuplicates(["lang", "draw"])


def _fit_language_centroids(
    idf: np.ndarray, num_clusters: int, examples: pa.Table
) -> pa.Table:
    features, counts = (
        examples.sort_by("draw")[name] for name in ("features", "counts")
    )
    columns = (
        pc.list_flatten(features),
        pc.list_flatten(counts),
        pc.list_value_length(features),
    )
    vectors = list(_tfidf_vectors(*(column.to_numpy() for column in columns), idf))
    # Examples are sorted by hash, so initializing from the first few is a random initialization.
    centroids = _compute_centroids(vectors[:num_clusters], np.arange(num_clusters))
    for _ in range(_CLUSTERING_PASSES):
        assignments = np.array(
            [_cosine_similarities(vector, centroids).argmax() for vector in vectors]
        )
        centroids = _compute_centroids(vectors, assignments)

    scores = np.array(
        [_cosine_similarities(vector, centroids).max() for vector in vectors], float
    )
    lengths = np.log2([max(len(features), 2) for features, _ in vectors])
    bin_masks = [
        np.floor(lengths) == length_bin for length_bin in np.unique(np.floor(lengths))
    ]
    curve = {
        name: [0.0, *(np.median(values[mask]) for mask in bin_masks)]
        for name, values in (("lengths", lengths), ("cosines", scores))
    }
    count = centroids.shape[1]
    sizes = np.count_nonzero(centroids, 0)
    nonzero = centroids.T.nonzero()
    return pa.table(
        {
            "lang": examples["lang"].take([0] * count),
            "cluster": np.arange(count, dtype=np.int32),
            "features": to_list_array(nonzero[1].astype(np.int32), sizes),
            "weights": to_list_array(centroids.T[nonzero], sizes),
            **{name: [points] * count for name, points in curve.items()},
        }
    )


def _compute_centroids(
    vectors: list[SparseVector], assignments: np.ndarray
) -> np.ndarray:
    """Return a matrix with one L2-normalized column per non-empty cluster."""
    _, columns = np.unique(assignments[: len(vectors)], return_inverse=True)
    totals = np.zeros((_NUM_FEATURES, columns.max() + 1), np.float32)
    for (features, weights), column in zip(vectors, columns):
        totals[features, column] += weights
    return totals / np.maximum(
        np.linalg.norm(totals, axis=0), np.finfo(np.float32).tiny
    )


def _cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _tfidf_vectors(
    features: np.ndarray, counts: np.ndarray, sizes: np.ndarray, idf: np.ndarray
) -> Iterator[SparseVector]:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    weights /= np.sqrt(segment_sums(weights * weights, sizes)).repeat(sizes)
    split_points = lengths_to_offsets(sizes)[1:-1]
    return zip(np.split(features, split_points), np.split(weights, split_points))


def _feature_lists(texts: list[bytes]) -> dict[str, pa.Array]:
    features, counts, sizes = _count_features(texts)
    return {
        "features": to_list_array(features, sizes),
        "counts": to_list_array(counts, sizes),
    }


def _count_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened feature indices, their counts, and the number of features per text."""
    decoded = (text.decode(errors="replace") for text in texts)
    lowered = [
        text.lower().encode() if any(map(str.isalpha, text)) else b""
        for text in decoded
    ]
    words = TokenizedTexts(lowered, _LETTER_TRANSLATION)
    data = b" " + words.spaced().tobytes() + b"   "
    lengths = segment_sums(words.lengths + 1, words.counts)
    ends = np.cumsum(lengths)[lengths > 0]
    byte_windows = np.ndarray(len(data) - 4, "<u4", data, strides=(1,)).copy()
    text_prefixes = (np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS).repeat(
        lengths
    )

    keys = []
    for width in NGRAM_SIZES:
        hashes = (byte_windows & np.uint32((1 << 8 * width) - 1)) * np.uint32(
            0x9E3779B1
        )
        # Adjacent texts share a separating space. Drop n-grams that extend past it.
        cross_boundary = (ends[:, None] - np.arange(1, width - 1)).ravel()
        keys.append(
            np.delete(text_prefixes | hashes >> (32 - _FEATURE_BITS), cross_boundary)
        )
    keys = np.sort(np.concatenate(keys))
    run_starts = np.flatnonzero(changes(keys))
    counts = np.diff(run_starts, append=len(keys))
    keys = keys[run_starts]
    text_bounds = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    features = (keys & (_NUM_FEATURES - 1)).view(np.int32)
    return features, counts, np.diff(np.searchsorted(keys, text_bounds))
