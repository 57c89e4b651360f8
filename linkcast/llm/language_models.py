"""Count-based language models over a whole corpus, for use with ``keyed_scores.score_texts``.

Both models are trained on the documents where ``training`` is true, and can score any text.
Null texts are treated as empty, and duplicate rows are each counted. Counts are not pruned.
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    explode,
    expr,
    lag,
    lit,
    log10,
    shiftright,
    when,
)

from linkcast.llm.joins import lookup
from linkcast.llm.keyed_scores import KeyedModel, count_keys
from linkcast.llm.texts import (
    WHITESPACE_LOWERCASE_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
)
from linkcast.sources.scratch import materialize

MAX_CONTEXT_ORDER = 6
_NUM_SYMBOLS = 256
# This byte never occurs in UTF-8, so it is a safe sentinel for the start and end of a text.
_BOUNDARY_BYTE = b"\xff"
_END_OF_TEXT_KEY = 0


def ppm_model(docs: DataFrame, training: Column, order: int = 4) -> KeyedModel:
    """Train a static prediction by partial matching model (Cleary and Witten, 1984; Moffat, 1990).

    After lowercasing A-Z, each byte and the end-of-text marker are predicted from the preceding
    ``order`` bytes. For a context seen ``n`` times with ``d`` distinct next symbols, a symbol seen
    ``c`` times has probability ``c / (n + d)``, and the escape to the next shorter context has
    probability ``d / (n + d)``. After an escape, symbols already ruled out are excluded from ``n``.
    Escaping from the empty context gives a uniform distribution over the remaining symbols, so an
    untrained model assigns 1/256 to every symbol.
    """
    if not 0 <= order <= MAX_CONTEXT_ORDER:
        raise ValueError(f"the order must be between 0 and {MAX_CONTEXT_ORDER}")
    counts = count_keys(docs, partial(_extract_ppm_keys, order), training)
    seen = counts.filter("trained > 0")
    edges, contexts = _build_context_trie(seen, order)
    seen_scores = (
        seen.withColumn("context", shiftright(_edge_key(lit(order)), 8))
        .join(contexts, "context")
        .selectExpr(*counts.columns, "log10(trained / (total + symbols)) AS log10_p")
    )
    score_unseen = partial(
        _score_with_backoff, edges=edges, contexts=contexts, order=order
    )
    scores = materialize(
        seen_scores.unionByName(score_unseen(counts.filter("trained = 0")))
    )
    return KeyedModel(partial(_extract_ppm_keys, order), scores, score_unseen)


def unigram_model(docs: DataFrame, training: Column) -> tuple[KeyedModel, int]:
    """Train a unigram baseline and return it with the number of training tokens, ``N``.

    Tokens are lowercased words plus an end-of-text marker. With add-one smoothing over ``V``
    distinct training tokens, a token seen ``c`` times has probability ``(c + 1) / (N + V + 1)``.
    """
    counts = count_keys(docs, _extract_unigram_keys, training)
    num_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(trained), 0)", "count_if(trained > 0)"
    ).first()

    def score_keys(keys: DataFrame) -> DataFrame:
        return keys.withColumn(
            "log10_p", log10((col("trained") + 1) / (num_tokens + vocab_size + 1))
        )

    return KeyedModel(_extract_unigram_keys, score_keys(counts), score_keys), num_tokens


def _build_context_trie(seen: DataFrame, order: int) -> tuple[DataFrame, DataFrame]:
    """Build the trie as two tables: ``edge, count`` and ``context, total, symbols, excluded``.

    ``excluded`` is the total count of a context's symbols in the next shorter context. A context
    contains every symbol of its longer contexts, so an escape from it excludes nothing else. No
    join here has more than 256 rows per key.
    """
    edges = materialize(
        _explode_orders(seen, order)
        .groupBy("edge", "order")
        .agg(F.sum("trained").alias("count"))
    )
    backoff_edge = when(col("order") > 0, _edge_key(col("order") - 1, "edge"))
    contexts = (
        edges.withColumn("shorter", backoff_edge)
        .join(edges.selectExpr("edge AS shorter", "count AS weight"), "shorter", "left")
        .groupBy(shiftright("edge", 8).alias("context"))
        .agg(F.sum("count"), count("*"), F.sum("weight"))
        .toDF("context", "total", "symbols", "excluded")
    )
    return edges.drop("order"), materialize(contexts)


def _score_with_backoff(
    unseen: DataFrame, edges: DataFrame, contexts: DataFrame, order: int
) -> DataFrame:
    """Score unseen keys by backing off to the longest context in which the symbol was observed."""
    steps = _explode_orders(unseen, order).withColumn("context", shiftright("edge", 8))
    steps = lookup(
        lookup(steps, edges, "edge", "key", "left"), contexts, "context", "key", "left"
    )
    window = Window.partitionBy("key").orderBy(desc("order"))
    higher_order_cols = {
        "coded": lag("count").over(window),
        "gone": lag("excluded").over(window),
    }
    step_prob = (
        "coalesce(coalesce(count, symbols) / (total - coalesce(gone, 0) + symbols), 1)"
    )
    uniform_divisor = (
        f"IF(order = 0 AND count IS NULL, {_NUM_SYMBOLS} - coalesce(symbols, 0), 1)"
    )
    return (
        steps.withColumns(higher_order_cols)
        .filter("coded IS NULL")
        .groupBy(*unseen.columns)
        .agg(expr(f"sum(log10({step_prob} / {uniform_divisor})) AS log10_p"))
    )


def _explode_orders(keys: DataFrame, order: int) -> DataFrame:
    exploded = keys.withColumn("order", explode(lit(list(range(order + 1)))))
    return exploded.withColumn("edge", _edge_key(col("order")))


def _edge_key(order: Column, key_col: str = "key") -> Column:
    """Encode a symbol and its preceding ``order`` bytes, with a leading 1 bit to mark the length."""
    marker = call_function("shiftleft", lit(1).cast("long"), 8 * (order + 1))
    return col(key_col).bitwiseAND(marker - 1).bitwiseOR(marker)


def _extract_ppm_keys(order: int, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a key per symbol (symbol in the low byte, context above it) and key counts per text."""
    padding = _BOUNDARY_BYTE * (order + 1)
    data = (_BOUNDARY_BYTE * 7 + padding.join(texts) + padding).lower()
    byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    counts = np.array([len(text) + 1 for text in texts])
    is_target = np.ones(len(byte_windows), bool)
    is_target[lengths_to_offsets(counts + order)[1:, None] - 1 - np.arange(order)] = (
        False
    )
    return (byte_windows & ((1 << 8 * (order + 1)) - 1))[is_target], counts


def _extract_unigram_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = TokenizedTexts(texts, WHITESPACE_LOWERCASE_TABLE)
    hashes = words.hashes().view(np.int64)
    return np.insert(hashes, words.offsets[1:], _END_OF_TEXT_KEY), words.counts + 1
