"""Compare spelling variant groups with a brute-force pairwise comparison.

All words and misspellings in these tests are synthetic.
"""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from linkcast.llm.spelling_variants import group_spellings, extract_word_occurrences
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, create_df

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"


def is_one_edit_apart(left, right):
    if left == right or abs(len(left) - len(right)) > 1:
        return False
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def find_variants_brute_force(
    occurrences, min_length=7, min_count=2, dominance_ratio=10
):
    counts = Counter(word for word in occurrences if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = (
            best if best and counts[best] >= dominance_ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def create_occurrences_df(spark, words):
    return with_conflicting_columns(
        create_df(spark, [(word,) for word in words], "word string").repartition(3)
    )


def test_requires_dominance_ratio_and_breaks_ties_lexicographically(spark):
    counts = {
        "kalomiten": 200,
        "kalomitan": 200,
        "kalomitn": 20,
        "kalomin": 2,
        "kalomit": 3,
    }
    words = [*Counter({**counts, "kalomi": 5000, "kalomitenx": 1}).elements()]
    assert_same_rows(
        group_spellings(create_occurrences_df(spark, words)),
        [
            ("kalomitan", None, "kalomitan", 200, 2, None),
            ("kalomiten", None, "kalomiten", 200, 2, None),
            ("kalomitn", "kalomitan", "kalomitan", 20, 4, 200),
            ("kalomin", "kalomitn", "kalomitan", 2, 2, 20),
            ("kalomit", None, "kalomit", 3, 2, None),
        ],
    )


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(random.Random(0).choices("abcé", k=30_000))
    variants = [
        long_word,
        long_word[:777] + long_word[778:],
        long_word[:-1] + "z",
        long_word[2:],
    ]
    text = "ÉcoleVerte écoleverte×2 " + " ".join(variants)
    rows = [*make_edge_case_rows()[:-2], (None, text, None, None)]
    words = [
        word
        for _, text, *_ in rows * 2
        for word in split_words(text, word=WORD_PATTERN)
    ]
    occurrences_df = extract_word_occurrences(
        with_conflicting_columns(documents(spark, rows * 2))
    )
    assert_same_rows(occurrences_df.select("word"), [(word,) for word in words])
    assert_same_rows(group_spellings(occurrences_df), find_variants_brute_force(words))


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(extract_word_occurrences(documents(spark, []))).collect() == []
    )
