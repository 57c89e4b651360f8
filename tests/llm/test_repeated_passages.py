"""Test automaton-based passage deduplication against a brute-force n-gram lookup."""

import random
import re

import pytest

from linkcast.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    generate_text,
    runs,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows


def remove_repeats_brute_force(rows, window):
    seen = set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        words, removed = split_words(text, fold=False), set()
        for start, ngram in enumerate(runs(words, window)):
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        segments = re.findall(r"(?a)\A\s*|\S+\s*", text or "")
        retained_segments = (
            segment for i, segment in enumerate(segments, start=-1) if i not in removed
        )
        yield doc_id, len(words), len(removed), "".join(retained_segments)


@pytest.mark.parametrize("window", [1, 2, 5, 9, 12])
def test_removes_dense_overlapping_repeats(spark, window):
    rng = random.Random(window)
    ids = rng.sample(range(-500, 500), 80)
    rows = [(i, " ".join(rng.choices(["a", "A"], k=rng.randint(0, 50)))) for i in ids]
    result = remove_repeated_passages(
        documents(spark, rows), window, 400, automaton_bytes=200
    )
    assert_same_rows(result, remove_repeats_brute_force(rows, window))


@pytest.mark.parametrize("shard_bytes", [20_000, 1 << 30])
def test_handles_duplicates_shared_passages_and_edge_case_rows(spark, shard_bytes):
    rng = random.Random(5)
    passage = generate_text(rng, 60).split()
    long_text = generate_text(rng, 3000)
    texts = [
        long_text,
        long_text.replace(" ", "\n "),
        "ho " * 21,
        "\n é b " * 400,
        "ha " * 20,
    ]
    for _ in range(90):
        start = rng.randint(0, 40)
        excerpt = " ".join(passage[start : start + rng.randint(19, 40)])
        texts.append(
            f"{generate_text(rng, rng.randint(0, 30))} {excerpt}\t{generate_text(rng, 9)}"
        )
    duplicate_rows = [(500, generate_text(rng, 25))] * 2
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        *duplicate_rows,
        (None, long_text[:900]),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        remove_repeated_passages(docs, shard_bytes=shard_bytes),
        remove_repeats_brute_force(rows, 20),
    )


def test_texts_are_shuffled_once(spark, capsys):
    remove_repeated_passages(documents(spark, [(1, "a")])).explain()
    assert capsys.readouterr().out.count("ReusedExchange") == 3


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], [(1, "too short"), (2, "too short")]]
)
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows)),
        remove_repeats_brute_force(rows, 20),
    )
