"""Pack documents into training sequences, ordered along a space-filling curve.

Each text is tokenised once and materialized with a Hilbert curve sort key (see :mod:`hilbert`).
The keys are range partitioned without the token ids to compute each range's starting token offset.
The ids are then shuffled once, to their range, where documents are concatenated in curve order and
split at sequence boundaries. Related documents thus share a context, and no padding is needed.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from linkcast.llm.hilbert import RandomProjection, hilbert_keys
from linkcast.llm.sharding import bisect_bounds, array_literal
from linkcast.llm.texts import lengths_to_offsets, slice_by_size, text_bytes
from linkcast.llm.token_counts import Vocabulary
from linkcast.llm.token_ids import Encoder
from linkcast.settings import shuffle_partitions
from linkcast.sources.scratch import materialize

_TOKENS_PER_RANGE = 32 << 20
_MAX_RANGES = 1 << 16
_BATCH_BYTES = 4 << 20
_BYTES_PER_TEXT = 256


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    length: int = 4096,
    dimensions: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id, start, length, doc_tokens, sequence_id, offset, ids`` per document piece.

    Each text is encoded with a ``.json`` vocabulary and terminated with ``end_id``. A piece holds
    ``length`` token ids from position ``start`` in its document, as little-endian 32-bit integers,
    and begins at ``offset`` in its sequence. Sequences are numbered from 0 and filled completely.
    The remainder, less than one sequence, is split into shorter sequences with power-of-two
    lengths. The result does not depend on partitioning.

    A null or empty text encodes to just ``end_id``, and a long text spans multiple sequences. Ties
    on the curve, such as duplicate texts, are ordered by id, nulls first. Duplicate rows are each
    packed, and other columns are ignored. Empty input gives empty output.
    """
    if length < 1:
        raise ValueError("a sequence holds at least one token")
    # Store and shuffle token ids as 16-bit integers when they fit.
    id_bytes = (
        2 if max(Encoder(vocabulary.contents).id_count(), end_id + 1) <= 1 << 16 else 4
    )
    encoded = _encode_documents(
        vocabulary.contents, end_id, id_bytes, RandomProjection(dimensions, seed)
    )
    tokens = docs.select("doc_id", encoded.alias("encoded")).select(
        "doc_id", "encoded.*"
    )
    tiebreakers = coalesce(col("doc_id").cast("long"), lit(-(1 << 63))), xxhash64("ids")
    sort_key = array("curve_key", *tiebreakers, monotonically_increasing_id())
    with_offsets, total = _add_token_offsets(
        materialize(tokens.withColumn("place", sort_key))
    )
    pieces = with_offsets.select(
        "doc_id", "doc_tokens", inline(_split_into_pieces(total, length, id_bytes))
    )
    ids = col("ids") if id_bytes == 4 else arrow_udf(_widen_to_uint32, "binary")("ids")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        ids.alias("ids"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Merge pieces into ``sequence_id, ids``, with ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )


def _encode_documents(
    vocab_json: bytes, end_id: int, id_bytes: int, projection: RandomProjection
) -> Column:
    """Tokenise ``text`` into a struct of ``curve_key, doc_tokens, ids``."""

    def encode_texts(encoder: Encoder, texts: list[bytes]) -> pa.Array:
        ids, counts = encoder.encode(texts)
        keys = hilbert_keys(projection.points(ids, counts))
        terminated_ids = np.insert(
            ids.astype(f"<u{id_bytes}"), np.cumsum(counts), end_id
        )
        fields = [keys, counts + 1, _to_binary_array(terminated_ids, counts + 1)]
        return pa.StructArray.from_arrays(fields, ["curve_key", "doc_tokens", "ids"])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocab_json)
        for batch in batches:
            chunks = slice_by_size(
                pc.binary_length(batch).to_numpy() + _BYTES_PER_TEXT, _BATCH_BYTES
            )
            yield pa.concat_arrays(
                [encode_texts(encoder, batch[chunk].to_pylist()) for chunk in chunks]
            )

    return arrow_udf(encode, "curve_key long, doc_tokens long, ids binary")(
        text_bytes()
    )


def _add_token_offsets(tokens: DataFrame) -> tuple[DataFrame, int]:
    """Add ``before``, the global token offset in curve order, and also return the token total."""
    total = tokens.agg(F.sum("doc_tokens")).first()[0] or 0
    target_ranges = max(
        shuffle_partitions(tokens.sparkSession), total // _TOKENS_PER_RANGE
    )
    ranges = sorted(
        tokens.select("place", "doc_tokens")
        .repartitionByRange(min(target_ranges, _MAX_RANGES), "place")
        .withColumn("range", spark_partition_id())
        .groupBy("range")
        .agg(F.min("place").alias("first"), F.sum("doc_tokens").alias("tokens"))
        .collect()
    )
    range_offsets = array_literal(
        [0, *accumulate(row.tokens for row in ranges)], "long"
    )
    running_total = F.sum("doc_tokens").over(
        Window.partitionBy("range")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bounds = [row.first for row in ranges[1:]]
    with_offsets = (
        tokens.withColumn("range", bisect_bounds(col("place"), bounds))
        .repartitionById(max(len(ranges), 1), "range")
        .withColumn(
            "before", range_offsets[col("range")] + running_total - col("doc_tokens")
        )
    )
    return with_offsets, total


def _split_into_pieces(total_tokens: int, length: int, id_bytes: int) -> Column:
    """Split a document into an array of pieces, one for each sequence it overlaps."""
    num_full, remainder = divmod(total_tokens, length)
    tail_lengths = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    tail_starts = array_literal(
        list(accumulate(tail_lengths, initial=num_full * length)), "long"
    )
    doc_start = col("before")
    doc_end = col("before") + col("doc_tokens")

    def get_sequence_id(position: Column) -> Column:
        full_sequence_id = call_function("div", position, lit(length))
        tail_sequence_id = (
            num_full
            - 1
            + F.size(F.filter(tail_starts, lambda start: start <= position))
        )
        return when(position < num_full * length, full_sequence_id).otherwise(
            tail_sequence_id
        )

    def get_sequence_start(seq_id: Column) -> Column:
        return when(seq_id <= num_full, seq_id * length).otherwise(
            tail_starts[seq_id - num_full]
        )

    def build_piece(seq_id: Column) -> Column:
        global_start = greatest(doc_start, get_sequence_start(seq_id))
        start = global_start - doc_start
        size = least(doc_end, get_sequence_start(seq_id + 1)) - global_start
        return struct(
            start.alias("start"),
            size.alias("length"),
            seq_id.alias("sequence_id"),
            (global_start - get_sequence_start(seq_id)).alias("offset"),
            substring("ids", start * id_bytes + 1, size * id_bytes).alias("ids"),
        )

    return transform(
        sequence(get_sequence_id(doc_start), get_sequence_id(doc_end - 1)), build_piece
    )


def _widen_to_uint32(ids: pa.Array) -> pa.Array:
    ids_uint16 = np.frombuffer(b"".join(ids.to_pylist()), "<u2")
    return _to_binary_array(
        ids_uint16.astype("<u4"), pc.binary_length(ids).to_numpy() // 2
    )


def _to_binary_array(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    offsets = (lengths_to_offsets(counts) * ids.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)
