"""Test that contamination search finds the same n-gram matches as a brute-force scan."""

import random

import numpy as np
import pytest

from linkcast.llm.decontamination import drop_contaminated, find_contamination
from linkcast.llm.texts import WHITESPACE_TABLE, TokenizedTexts
from linkcast.llm.wu_manber import WuManber
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    runs,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, create_df

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination_brute_force(text, items):
    words = split_words(text, word=WORD_PATTERN)
    hits = set()
    matched_ids = set()
    for item_id, item in items:
        if width := min(13, len(item := split_words(item, word=WORD_PATTERN))):
            item_ngrams = set(runs(item, width))
            for start, ngram in enumerate(runs(words, width)):
                if ngram in item_ngrams:
                    hits.update(range(start, start + width))
                    matched_ids.add(item_id)
    ids = sorted(matched_ids, key=lambda item_id: (item_id is not None, item_id))
    return len(words), sorted(hits), ids, bool(hits) and 20 * len(hits) >= len(words)


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_hits_match_brute_force(spark, block_bytes):
    rng = random.Random(3)
    items = [
        (i, generate_text(rng, size))
        for i, size in enumerate([2, 5, 12, 13, 14, 40, 40])
    ]
    items += [
        (7, None),
        (8, "?!"),
        (9, items[5][1]),
        (9, "Solo"),
        (None, "la " * 15),
        items[3],
    ]
    ngram_words = items[3][1].split()
    texts = [
        *(
            f"{generate_text(rng, 30)} {item.upper().replace(' ', ', ')}-x"
            for _, item in items[:7]
        ),
        " ".join(ngram_words[:6]),
        " ".join(ngram_words[6:]),
        " ".join(ngram_words + ["pad"] * 247),
        " ".join(ngram_words + ["pad"] * 248),
        "la " * 600 + "solo",
        f"{generate_text(rng, 20_000)} {items[6][1]}",
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, texts[4]),
        (None, texts[4]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    benchmark = with_conflicting_columns(create_df(spark, items, ITEM_SCHEMA))
    report = find_contamination(docs, benchmark, block_bytes=block_bytes)
    expected = [
        (row[0], *find_contamination_brute_force(row[1], items)) for row in rows
    ]
    assert_same_rows(report.drop("document"), expected)
    assert [row[-1] for row in expected[9:11]] == [True, False]


def test_wu_manber_skips_most_positions_and_rejects_hash_collisions():
    pattern = TokenizedTexts(
        [" ".join(f"w{i}" for i in range(13)).encode()], WHITESPACE_TABLE
    )
    matcher = WuManber(
        np.arange(13)[None], pattern.take(np.arange(13)), pattern.hashes()
    )
    text = TokenizedTexts(
        [generate_text(random.Random(0), 10_000).encode()], WHITESPACE_TABLE
    )
    assert matcher.scan(text.hashes())[1] < len(text) / 7

    colliding_text = TokenizedTexts([b"x " * 13], WHITESPACE_TABLE)
    assert len(matcher.find(pattern, pattern.hashes())[0]) == 1
    assert len(matcher.find(colliding_text, pattern.hashes())[0]) == 0


def test_drop_contaminated_preserves_clean_rows_and_columns(spark):
    rows = [
        (1, "the answer is blue"),
        (1, "clean"),
        (None, "The answer, is."),
        (None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    clean_df = drop_contaminated(
        docs, create_df(spark, [(0, "the answer is")], ITEM_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "clean"), (None, None)])


def test_handles_empty_tables(spark):
    empty_benchmark = create_df(spark, [], ITEM_SCHEMA)
    benchmark = create_df(spark, [(0, "a")], ITEM_SCHEMA)
    assert find_contamination(documents(spark, []), benchmark).collect() == []
    report = find_contamination(documents(spark, [(1, "a b")]), empty_benchmark)
    assert_same_rows(report.drop("document"), [(1, 2, [], [], False)])
