"""Test that packing emits every token once, adds no padding and colocates similar documents."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
import tokenizers
from hypothesis import example, given, settings
from hypothesis import strategies as st

from linkcast.llm.hilbert import RandomProjection, hilbert_keys, hilbert_index
from linkcast.llm.packing import assemble_sequences, pack_documents
from linkcast.llm.token_counts import Vocabulary
from linkcast.llm.token_ids import Encoder
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
)

TOPICS = ["ka lo mi ten", "sch un der ig", "pri go vat ja", "при го ват я"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encoders(vocabulary):
    return Encoder(vocabulary.contents), tokenizers.Tokenizer.from_buffer(
        vocabulary.contents
    )


def encode_with_reference_tokenizer(vocabulary, texts, end_id=2):
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.contents)
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id)
        for text in texts
    ]


def assert_unpadded(pieces, length):
    """Assert that sequence IDs and offsets are contiguous and only trailing sequences are short."""
    sequence_lengths = Counter()
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (
            piece["offset"] == sequence_lengths[piece["sequence_id"]]
            and piece["length"] > 0
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    n_full, remainder = divmod(sequence_lengths.total(), length)
    tail_lengths = [1 << bit for bit in reversed(range(20)) if remainder >> bit & 1]
    assert dict(sequence_lengths) == dict(enumerate([length] * n_full + tail_lengths))


def unpack_documents(pieces):
    """Return ``(doc_id, ids)`` for each document, in packing order."""
    docs = []
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        if piece["start"] == 0:
            docs.append((piece["doc_id"], piece["doc_tokens"], []))
        assert docs[-1][:2] == (piece["doc_id"], piece["doc_tokens"])
        assert (piece["start"], 4 * piece["length"]) == (
            len(docs[-1][2]),
            len(piece["ids"]),
        )
        docs[-1][2].extend(np.frombuffer(piece["ids"], "<u4").tolist())
    assert all(count == len(ids) for _, count, ids in docs)
    return [(doc_id, tuple(ids)) for doc_id, _, ids in docs]


@pytest.mark.parametrize(
    "name, end_id, length",
    [("word_bpe_49k.json", 2, 64), ("byte_bpe_50k.json", 70_000, 100)],
)
def test_edge_case_rows_round_trip(spark, name, end_id, length):
    rng = random.Random(0)
    vocabulary = Vocabulary.read(name)
    rows = [
        *((i, generate_text(rng, rng.randint(1, 40))) for i in range(60)),
        *make_edge_case_rows(),
    ]
    rows += [(None, "no id"), (None, "none either"), *[rows[0]] * 30]
    docs = with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "1 AS ids", "1 AS place"
    )
    pieces_df = pack_documents(docs, vocabulary, end_id, length)
    assert_unpadded(pieces := pieces_df.collect(), length)
    expected_ids = encode_with_reference_tokenizer(
        vocabulary, [row[1] for row in rows], end_id
    )
    assert Counter(unpack_documents(pieces)) == Counter(
        zip((row[0] for row in rows), expected_ids)
    )

    sequences = sorted(assemble_sequences(pieces_df).collect())
    stream = np.frombuffer(b"".join(sequence["ids"] for sequence in sequences), "<u4")
    assert stream.tolist() == [
        token for _, token_ids in unpack_documents(pieces) for token in token_ids
    ]
    assert all(
        4 * sum(sequence["lengths"]) == len(sequence["ids"]) for sequence in sequences
    )


def test_hilbert_order_clusters_documents_by_topic(spark, vocabulary):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, 300, TOPICS[i % 4])) for i in range(200)]
    ordered_docs = unpack_documents(
        pack_documents(documents(spark, rows), vocabulary, 2).collect()
    )
    projection = RandomProjection(6, seed=0)
    points = (
        projection.points(np.uint32(ids[:-1]), np.array([len(ids) - 1]))
        for _, ids in ordered_docs
    )
    keys = [hilbert_keys(point)[0] for point in points]
    assert keys == sorted(keys)
    assert sum(
        prev[0] % 4 == curr[0] % 4 for prev, curr in pairwise(ordered_docs)
    ) >= 0.8 * len(rows)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, 2).collect() == []


FRAGMENTS = [*" \n\t.,'sa1é\u0301\u00a0Σİ😀\x00\x1c", "'ll", "Word"]
FRAGMENTS += [*"ÉßÿªµÞ×÷öJI<=!\u030c\u0307\u0338", "<|endoftext|>", "<|ENDOFTEXT|>"]


@settings(max_examples=300, deadline=None)
@example([" J\u030c T\u0308 it's, a<|endoftext|>. b<\u0338"])
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode([text.encode() for text in texts])
    assert encoder.wordwise
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_index_is_bijective_and_preserves_locality(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()
    blocks = defaultdict(set)
    for cell, position in zip(cells, index):
        blocks[position >> dimensions].add(tuple(cell >> 1))
    assert all(len(parent_cells) == 1 for parent_cells in blocks.values())
