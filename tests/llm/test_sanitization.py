"""Test PII detection against reference regexes, and redaction of terms that disclose PII.

All names, addresses, numbers and credentials in this module are synthetic test data.
"""

import math
import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from linkcast.llm.sanitization import sanitize
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.support.tables import assert_same_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_identifiers(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_detected_identifiers_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"@._-+ (é😀",
        "a@b.c",
        "1.2.3.4",
        "0255",
        "256",
        "4111 1111 1111 1111",
        "+1 555 0100",
    ]
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(fragments, k=14)) for _ in range(400)),
    ]
    result = sanitize(documents(spark, enumerate(texts)), max_disclosure=2).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        non_account_spans = [span for span in spans if span[0] != "account"]
        assert sorted(non_account_spans) == sorted(
            find_identifiers(texts[row["doc_id"]])
        )
    assert {span["kind"] for row in result for span in row["spans"]} >= set(
        REFERENCE_DETECTORS
    )


def test_redacts_account_numbers_and_secrets(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    redactions = {
        "4111111111111112, 4111111111111111": "[ACCOUNT], [CARD]",
        "078-05-1120 4111111111111111": "[ACCOUNT] [ACCOUNT]",
        "1234-5678-9012-3456 DE00123456781234567890!": "[ACCOUNT] [ACCOUNT]!",
        'TOKEN = "0123abcd0123abcd"; api_key: made-up-key-1': "[SECRET]; [SECRET]",
        f"AKIA{'X1' * 8} ghp_{'x1' * 18}": "[SECRET] [SECRET]",
        "(eyJmYWtlIjox.bWFkZSB1cA.bm90IHJlYWw)": "([SECRET])",
        f"Wrenna {private_key}": "[REMOVED] [SECRET]",
    }
    unchanged = [
        "3.14159265358979 on 2025-03-01",
        "the token: something else",
        "password = none",
    ]
    result = sanitize(documents(spark, enumerate([*redactions, *unchanged])))
    assert_same_rows(
        result.select("doc_id", "text"), enumerate([*redactions.values(), *unchanged])
    )


def extract_terms(text, all_pairs):
    """Yield each term (word, prefix or bigram) with its word matches, which prefixes omit."""
    words = list(re.finditer(r"[^\W_]+", text))
    for word in words:
        yield word[0].lower(), [word]
        yield f"{word[0][:2].lower()}*", []
    for pair in pairwise(words):
        is_title_case = all(
            word[0][:1].isupper() and word[0][1:2].islower() for word in pair
        )
        if pair[0].end() + 1 == pair[1].start() and (is_title_case or all_pairs):
            yield " ".join(word[0].lower() for word in pair), pair


def find_term_spans(texts, threshold, min_support, all_pairs):
    """Yield the word spans to redact, using brute-force identifier-term co-occurrence counts."""
    entities = [
        {text[start:end].lower() for _, start, end in find_identifiers(text)}
        for text in texts
    ]
    terms = [{term for term, _ in extract_terms(text, all_pairs)} for text in texts]
    entity_doc_freq, term_doc_freq = (
        Counter(x for values in sets for x in values) for sets in (entities, terms)
    )

    def discloses(term, entity):
        matching_texts = [
            text
            for text, e, t in zip(texts, entities, terms)
            if entity in e and term in t
        ]
        information_content = math.log(len(texts) / entity_doc_freq[entity])
        pmi = math.log(
            len(matching_texts)
            * len(texts)
            / entity_doc_freq[entity]
            / term_doc_freq[term]
        )
        return (
            len(set(matching_texts)) >= min_support
            and pmi >= threshold * information_content
        )

    for doc_id, text in enumerate(texts):
        risky_terms = {
            term
            for term in terms[doc_id]
            if any(discloses(term, entity) for entity in entities[doc_id])
        }
        word_spans = {
            w.span()
            for term, matches in extract_terms(text, all_pairs)
            if term in risky_terms
            for w in matches
        }
        for start, end in word_spans:
            if not any(
                entity_start <= start and end <= entity_end
                for _, entity_start, entity_end in find_identifiers(text)
            ):
                masked_word = f"{text[start:end][:2]}*"
                yield doc_id, start, end, (
                    "[REMOVED]" if masked_word.lower() in risky_terms else masked_word
                )


def test_masks_names_regardless_of_distance_from_identifier(spark):
    filler = " and so on" * 500
    texts = [
        f"Wrenna{filler} w@example.com",
        f"w@example.com{filler} Wrenna and John Smith, no X17b",
    ]
    texts += [
        f"John wrote, and so on, to no Smith in X1{number}" for number in range(20)
    ]
    result = sanitize(documents(spark, enumerate(texts))).filter("size(spans) > 0")
    expected = [f"Wr*{filler} [EMAIL]", f"[EMAIL]{filler} Wr* and Jo* Sm*, no X1*"]
    assert_same_rows(result.select("doc_id", "text"), enumerate(expected))


@pytest.mark.parametrize(
    "threshold, expected", [(0.49, "[REMOVED] [IP]!"), (0.51, "wren [IP]!")]
)
def test_disclosure_is_ratio_of_pmi_to_information_content(spark, threshold, expected):
    # The IP is in 2 of 32 texts (4 bits of information). The word narrows 32 to 8 (2 bits of PMI).
    texts = ["wren 10.0.0.1!", "wren 10.0.0.1?", *["wren"] * 6, *["other"] * 24]
    result = sanitize(documents(spark, enumerate(texts)), max_disclosure=threshold)
    assert result.filter("doc_id = 0").first()["text"] == expected


def test_name_occurring_only_with_identifier_is_masked_by_default(spark):
    texts = ["Write to Wrenna at w@example.com", *["Write to us at home"] * 9]
    result = sanitize(documents(spark, enumerate(texts))).filter("size(spans) > 0")
    assert_same_rows(result.select("doc_id", "text"), [(0, "Write to Wr* at [EMAIL]")])


def test_handles_edge_case_rows(spark):
    unchanged = [
        *(row[:2] for row in make_edge_case_rows()),
        (1, "7" * 50_000 + "a" * 50_000 + "@"),
    ]
    redactions = {
        "\ufeff+1 10.20.30.40 x": "\ufeff[PHONE] [REMOVED]",
        "at a@b.c " * 5000: "[REMOVED] [EMAIL] " * 5000,
    }
    rows = [*unchanged, *[(None, text) for text in redactions] * 2]
    result = sanitize(with_conflicting_columns(documents(spark, rows))).select(
        "doc_id", "text"
    )
    assert_same_rows(
        result, [*unchanged, *[(None, text) for text in redactions.values()] * 2]
    )


def test_empty_input_returns_no_rows(spark):
    assert sanitize(documents(spark, [])).collect() == []
