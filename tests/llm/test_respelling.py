"""Test spelling normalization against a reference regex substitution.

All words and misspellings in this module are synthetic test data.
"""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pytest

from linkcast.llm.respelling import normalize_spellings
from linkcast.llm.spelling_variants import group_spellings, extract_word_occurrences
from tests.support.tables import assert_same_rows, create_df

DOCUMENTS = "doc_id bigint, text string"
GROUPS = "word string, root string"
CANONICAL_SPELLINGS = {
    "harbor": "harbour",
    "caféa": "café",
    "lanten": "lantern",
    "lantern": "lantern",
}
TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)
TO_UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)


def apply_respellings(text):
    def replace_word(match):
        original = match[0]
        word = match[0].translate(TO_LOWER)
        canonical = CANONICAL_SPELLINGS.get(word, word)
        if canonical == word:
            return original
        if original == original.translate(TO_UPPER):
            return canonical.translate(TO_UPPER)
        return (
            canonical[0].translate(TO_UPPER) + canonical[1:]
            if original[0] in ascii_uppercase
            else canonical
        )

    return text and re.sub("[A-Za-zÀ-ÿ]+", replace_word, text)


def generate_random_text(rng, n_words):
    vocabulary = [
        *CANONICAL_SPELLINGS,
        "Harbor",
        "HARBOR",
        "hArbor",
        "harbors",
        "CAFéA",
        "LanTern",
        "of",
    ]
    separators = [" ", ", ", "\n", "7", " 😀 ", ""]
    return "".join(
        rng.choice(vocabulary) + rng.choice(separators) for _ in range(n_words)
    )


def test_normalizes_spellings_using_groups_from_same_corpus(spark):
    canonical_text = "lighthouse " * 20
    docs = create_df(
        spark, [(1, canonical_text), (2, "A Lighthuse, the LIGHTHUSE.")], DOCUMENTS
    )
    result = normalize_spellings(
        docs, group_spellings(extract_word_occurrences(docs), depth=2)
    )
    assert_same_rows(
        result, [(1, canonical_text), (2, "A Lighthouse, the LIGHTHOUSE.")]
    )


def test_handles_empty_tables(spark):
    docs = create_df(spark, [(1, "harbor")], DOCUMENTS)
    groups = create_df(spark, CANONICAL_SPELLINGS.items(), GROUPS)
    assert_same_rows(normalize_spellings(docs.limit(0), groups), [])
    assert_same_rows(normalize_spellings(docs, groups.limit(0)), [(1, "harbor")])
