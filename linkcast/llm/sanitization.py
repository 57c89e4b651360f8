"""Redact PII and the terms that disclose it (C-sanitisation; Sánchez and Batet, 2016).

Masking an address is not enough if a name in the same text can re-identify it. Every direct
identifier ``c`` is a protected entity with information content ``IC(c) = -log p(c)``. A term ``t``
reveals ``PMI(c; t) = log(p(c, t) / (p(c) p(t)))`` about it, where probabilities are relative
document frequencies, regardless of position in the document. The term's *disclosure* ``PMI / IC``
is 1 when it never occurs without the entity. Terms are alphanumeric unigrams and bigrams.

The words of a term that reaches the disclosure threshold are generalised to their first letters,
or removed if that stem also reaches the threshold. Only built-in functions are used, and only texts
that contain an identifier are materialised or shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    first,
    flatten,
    get,
    greatest,
    least,
    lit,
    log,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from linkcast.llm.identifiers import STANDARD_DETECTORS, find_identifiers
from linkcast.llm.joins import lookup
from linkcast.llm.spans import (
    preceding_max_ends,
    let,
    find_match_spans,
    replace_spans,
    prefix_scan,
)
from linkcast.operators.skew import HotKeys, tiled_join
from linkcast.settings import shuffle_partitions
from linkcast.sources.scratch import materialize, materialize_step

TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"
STEM_LENGTH = 2
_WORD_CHARS = r"\p{L}\p{M}\p{N}"
_WORD_PATTERN = f"[{_WORD_CHARS}]++"
_SEPARATOR_PATTERN = f"[^{_WORD_CHARS}]"
_NUMERIC_KINDS = ("card", "phone", "account")
_BYTES_PER_TERM = 8
_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"

# Regex patterns that a word's first two characters must match for it to be part of a bigram.
PairPatterns = tuple[str, str]


def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    min_support: int = 1,
    all_pairs: bool = False,
) -> DataFrame:
    """Redact each text and return ``doc_id, text, spans``, where ``spans`` lists the replacements.

    Spans have ``start``, ``end``, ``kind`` and ``replacement``, and are sorted by start.
    Identifiers are replaced with placeholders such as ``[EMAIL]``. A term in the same text is also
    redacted, word by word with kind ``term``, if its disclosure of one of those identifiers is at
    least ``max_disclosure`` and the two co-occur in at least ``min_support`` distinct texts. Texts
    without identifiers are unchanged.

    Two words separated by one code point form a bigram term if both are capitalised, as in names.
    ``all_pairs`` drops the capitalisation requirement, which is useful for uncased text. Most
    bigrams occur in only one text, so this redacts much more.

    Returns one row per input row, preserving duplicates; these count towards probabilities but not
    towards support. Null and empty texts are unchanged and have no spans. Null ids pass through,
    long texts are scanned in full, other columns are ignored, and empty input returns no rows.
    """
    pair_patterns = (f"[{_WORD_CHARS}]", "") if all_pairs else (r"\p{Lu}", r"\p{Ll}")
    scanned_docs = docs.select(
        "doc_id", "text", find_identifiers(col("text")).alias("found")
    )
    pii_docs = materialize(
        scanned_docs.select("doc_id", "text", explode(array("found")).alias("found"))
        .filter(size("found") > 0)
        .withColumns({"digest": xxhash64("text"), "row": monotonically_increasing_id()})
    )
    terms = materialize_step(
        docs.sparkSession,
        lambda: _find_disclosing_terms(
            docs, pii_docs, max_disclosure, min_support, pair_patterns
        ),
    )
    annotated_docs = HotKeys.of(pii_docs, "digest").lookup(
        pii_docs, terms, "digest", how="left"
    )
    # Redaction is expensive relative to its input size, so stop AQE coalescing these partitions.
    annotated_docs = annotated_docs.repartition(
        shuffle_partitions(docs.sparkSession), "row"
    )
    annotated_docs = annotated_docs.withColumn("spans", _redaction_spans(pair_patterns))
    redacted_text = replace_spans(col("text"), col("spans")).alias("text")
    clean_docs = scanned_docs.filter(size("found") == 0).withColumn(
        "spans", array().cast(_SPANS_SCHEMA)
    )
    return annotated_docs.select("doc_id", redacted_text, "spans").unionByName(
        clean_docs.drop("found")
    )


def _find_disclosing_terms(
    docs: DataFrame,
    pii_docs: DataFrame,
    max_disclosure: float,
    min_support: int,
    pair_patterns: PairPatterns,
) -> DataFrame:
    """Return ``digest, terms`` with the hashes of the terms to redact from each text."""
    first_aggs = (first(name).alias(name) for name in ("text", "found"))
    texts = materialize(
        pii_docs.groupBy("digest").agg(count("*").alias("copies"), *first_aggs)
    )
    exploded_terms = explode(_term_hashes(col("text"), pair_patterns)).alias("term")
    doc_frequencies = (
        docs.select(exploded_terms).groupBy("term").agg(count("*").alias("with_term"))
    )
    text_terms = materialize(texts.select("digest", exploded_terms))
    text_terms = lookup(text_terms, materialize(doc_frequencies), "term", "digest")

    # Tile the join to avoid skew from texts with many entities and many terms.
    mentions = materialize(_extract_entity_mentions(texts))
    estimated_term_counts = texts.select(
        "digest", (octet_length("text") / _BYTES_PER_TERM).alias("terms")
    )
    term_split = HotKeys.from_counts(estimated_term_counts, "digest", "terms").split(
        "digest", by="term"
    )
    entity_split = HotKeys.of(mentions, "digest").split("digest", by="entity")
    information_content = log(lit(docs.count()) / col("with_entity"))

    def is_disclosing(joint_count: Column) -> Column:
        mutual_information = information_content + log(joint_count / col("with_term"))
        return try_divide(mutual_information, information_content) >= max_disclosure

    # Prune pairs that cannot reach the threshold even at their maximum possible co-occurrence.
    cooccurrences = materialize(
        tiled_join(mentions, text_terms, ["digest"], entity_split, term_split)
        .filter(is_disclosing(least("with_entity", "with_term")))
        .selectExpr("* EXCEPT (entity, term)", "(entity, term) AS pair")
    )
    disclosing_pairs = materialize(
        cooccurrences.groupBy("pair", "with_entity", "with_term")
        .agg(F.sum("copies").alias("together"), count("*").alias("support"))
        .filter(is_disclosing(col("together")) & (col("support") >= min_support))
        .select("pair")
    )
    flagged = lookup(
        cooccurrences.select("digest", "pair"), disclosing_pairs, "pair", "digest"
    )
    return flagged.groupBy("digest").agg(collect_set("pair.term").alias("terms"))


def _extract_entity_mentions(texts: DataFrame) -> DataFrame:
    """Return ``digest, copies, entity, with_entity`` for each entity in each text.

    Identifiers that occur in exactly the same texts are disclosed by the same terms, so they are
    merged into one entity. A page with thousands of identifiers unique to it then costs no more
    than a page with one.
    """
    exploded_identifiers = explode(
        array_distinct(transform("found", _identifier_hash))
    ).alias("identifier")
    text_identifiers = texts.select("digest", "copies", exploded_identifiers)
    entities = text_identifiers.groupBy("identifier").agg(
        bit_xor("digest").alias("entity"), F.sum("copies").alias("with_entity")
    )
    mentions = lookup(text_identifiers, materialize(entities), "identifier", "digest")
    return mentions.drop("identifier").distinct()


def _redaction_spans(pair_patterns: PairPatterns) -> Column:
    """Build spans for standard identifiers, plus non-nested other identifiers and flagged words."""

    def is_standard(span: Column) -> Column:
        return span["kind"].isin(*STANDARD_DETECTORS)

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            preceding_max_ends(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: is_standard(span) | (span["end"] > max_ends[i])
            ),
        )

    def mask_identifier(span: Column) -> Column:
        return _span(
            span, span["kind"], concat(lit("["), upper(span["kind"]), lit("]"))
        )

    word_spans = when(
        col("terms").isNotNull(), _flagged_word_spans(pair_patterns)
    ).otherwise(array())
    sortable_spans = transform(
        concat(transform("found", mask_identifier), word_spans),
        lambda span: struct(
            span["start"], -span["end"], ~is_standard(span), span.alias("span")
        ),
    )
    return let(sort_array(sortable_spans)["span"], drop_nested_spans)


def _flagged_word_spans(pair_patterns: PairPatterns) -> Column:
    """Build a span for each word in ``text``, once per entry of ``terms`` that it is part of."""
    prefix = "".join(pair_patterns)

    def attach_terms(words: Column) -> Column:
        def expand_word(word: Column, i: Column) -> Column:
            bigram_words = word, get(words, i + 1)
            bigram = concat_ws(" ", *(w["value"] for w in bigram_words))
            is_term = (bigram_words[1]["start"] == word["end"] + 1) & bigram.rlike(
                rf"^{prefix}\S*+ {prefix}"
            )
            unigram_entry = word.withField("term", word["value"])
            bigram_entries = (w.withField("term", bigram) for w in bigram_words)
            return when(is_term, array(unigram_entry, *bigram_entries)).otherwise(
                array(unigram_entry)
            )

        return flatten(transform(words, expand_word))

    def redact_word(word: Column, stem_flagged: Column) -> Column:
        replacement = when(stem_flagged, REDACTION_PLACEHOLDER).otherwise(
            _stem(word["value"])
        )
        return _span(word, lit(TERM_KIND), replacement)

    words = let(find_match_spans(col("text"), _WORD_PATTERN), attach_terms)
    term_matches = _match_terms(words, lambda word: lower(word["term"]))
    flagged_words = F.filter(term_matches, lambda entry: entry["listed"])["word"]
    stem_matches = _match_terms(flagged_words, lambda word: _stem(lower(word["value"])))
    return transform(
        stem_matches, lambda entry: redact_word(entry["word"], entry["listed"])
    )


def _match_terms(words: Column, key_func: Callable[[Column], Column]) -> Column:
    """Return ``word, listed`` structs flagging words whose key is in ``terms``, via sort-merge."""

    def make_entry(term: Column, word: Column) -> Column:
        return struct(term.alias("term"), word.alias("word"))

    def flag_matches(entries: Column) -> Column:
        def flag_entry(entry: Column, last_term_pos: Column) -> Column:
            is_match = get(entries, last_term_pos - 1)["term"].eqNullSafe(entry["term"])
            return struct(entry["word"].alias("word"), is_match.alias("listed"))

        term_positions = transform(
            entries, lambda entry, i: entry["word"].isNull().cast("int") * (i + 1)
        )
        flagged = zip_with(entries, prefix_scan(term_positions, greatest), flag_entry)
        return F.filter(flagged, lambda entry: entry["word"].isNotNull())

    term_entries = transform("terms", lambda term: make_entry(term, lit(None)))
    word_entries = transform(
        words, lambda word: make_entry(xxhash64(key_func(word)), word)
    )
    return let(sort_array(concat(term_entries, word_entries)), flag_matches)


def _term_hashes(text: Column, pair_patterns: PairPatterns) -> Column:
    """Return the distinct hashes of a text's lowercased words, stems and bigrams."""

    def hash_words_and_stems(words: Column) -> Column:
        stems = array_distinct(transform(words, lambda word: xxhash64(_stem(word))))
        return concat(transform(words, lambda word: xxhash64(word)), stems)

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return transform(
            next_words,
            lambda next_word, i: xxhash64(concat_ws(" ", words[i], next_word)),
        )

    # The regex is much faster when it starts with a character class rather than a lookbehind.
    word_pattern = (
        f"{pair_patterns[0]}(?<![{_WORD_CHARS}].){pair_patterns[1]}[{_WORD_CHARS}]*+"
    )
    phrases = regexp_extract_all(
        text, lit(f"{word_pattern}(?:{_SEPARATOR_PATTERN}{word_pattern})++"), 0
    )
    bigrams = transform(
        phrases,
        lambda phrase: let(split(lower(phrase), _SEPARATOR_PATTERN), hash_bigrams),
    )
    words = array_distinct(regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0))
    return concat(let(words, hash_words_and_stems), array_distinct(flatten(bigrams)))


def _stem(word: Column) -> Column:
    return concat(substring(word, 1, STEM_LENGTH), lit("*"))


def _identifier_hash(span: Column) -> Column:
    """Hash an identifier, ignoring case and digit grouping."""
    digits = regexp_replace(span["value"], "[^0-9]", "")
    is_numeric = span["kind"].isin(*_NUMERIC_KINDS)
    return xxhash64(
        span["kind"], when(is_numeric, digits).otherwise(lower(span["value"]))
    )


def _span(source_span: Column, kind: Column, replacement: Column) -> Column:
    bounds = (source_span[field].alias(field) for field in ("start", "end"))
    return struct(*bounds, kind.alias("kind"), replacement.alias("replacement"))
