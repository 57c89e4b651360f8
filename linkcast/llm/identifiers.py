"""Detect PII in text: email and IP addresses, card, phone and account numbers, and secrets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from linkcast.llm.spans import let, find_match_spans


class Detector(NamedTuple):
    """A regex pattern and a validator for its matches. Rejected matches are not rescanned."""

    pattern: str
    accepts: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def validate_digits(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        passes_luhn = aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
        return when(length(digits).between(16, 19), passes_luhn).otherwise(False)

    return let(_extract_digits(value), validate_digits)


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# and prevent stack overflows on very long runs of letters or digits.
STANDARD_DETECTORS = {
    "email": Detector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Detector(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4),
    "card": Detector(r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number),
    "phone": Detector(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
}

# Long digit sequences, four groups of four digits, social security numbers, and IBANs.
_ACCOUNT_PATTERNS = (
    r"[0-9]{12,}+",
    r"[0-9]{4}(?:[\x20-][0-9]{4}){3}",
    r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    r"[A-Z]{2}[0-9]{2}[A-Z0-9]{4}[0-9]{7}[A-Z0-9]{0,19}",
)
# Credential assignments, AWS access keys and GitHub tokens, JWTs, and PEM private keys.
_SECRET_PATTERNS = (
    r"""(?i:token|secret|passw(?:or)?d|(?:api|access|private)[_-]?key)["']?\x20?[=:]\x20?"""
    r"""(?:"[^\s"]{8,}+"|'[^\s']{8,}+'|(?=[\w+/=-]{0,64}[0-9])[\w+/=-]{8,}+)""",
    r"\b(?:AKIA[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36,}+)\b",
    r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
    r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----[\w\s+/=]++(?:-----END [A-Z ]{0,32}-----)?",
)
DETECTORS = {
    **STANDARD_DETECTORS,
    "account": Detector(
        rf"(?<![\w+])(?<![0-9][.,])(?:{'|'.join(_ACCOUNT_PATTERNS)})(?!\w)",
        lambda value: lit(True),
    ),
    "secret": Detector("|".join(_SECRET_PATTERNS), lambda value: lit(True)),
}


def find_identifiers(text: Column) -> Column:
    """Return an array of ``start, end, value, kind`` spans, ordered by kind and then by start.

    Each kind is searched independently, so spans of different kinds may overlap. A null text
    produces an empty array.
    """

    def detect_spans(kind: str, detector: Detector) -> Column:
        matches = find_match_spans(text, detector.pattern)
        valid_matches = F.filter(matches, lambda span: detector.accepts(span["value"]))
        return transform(valid_matches, lambda span: span.withField("kind", lit(kind)))

    all_spans = concat(*(detect_spans(*entry) for entry in DETECTORS.items()))
    return when(text.rlike("[0-9@=:]"), all_spans).otherwise(array())
