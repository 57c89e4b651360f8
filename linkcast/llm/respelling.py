"""Normalise spellings using the groups from :mod:`spelling_variants`, without UDFs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    lit,
    overlay,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from linkcast.llm.joins import document_key, lookup, unused_column_name
from linkcast.llm.spans import let, find_match_spans, replace_spans
from linkcast.llm.spelling_variants import LATIN_LETTERS
from linkcast.operators.frames import require_columns
from linkcast.sources.scratch import materialize


def normalize_spellings(
    docs: DataFrame, groups: DataFrame, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Replace each spelling variant with its root, where a word is a sequence of ``letters``.

    ``groups`` maps each ``word`` to its ``root`` and may come from another corpus. If a variant is
    uppercase or capitalised, the same casing is applied to the root (A-Z only). The rest of the
    text is unchanged.

    Null and empty texts pass through, and long texts are processed in full. Duplicate rows and
    duplicate or null ids are allowed; each input row is returned once, with its other columns
    unchanged. Empty input returns no rows. Null words and roots are skipped, and if a word has
    multiple roots, the smallest is used.
    """
    require_columns(docs, "documents", "doc_id", "text")
    require_columns(groups, "spelling groups", "word", "root")
    roots = groups.groupBy("word").agg(F.min("root").alias("root"))
    variants = materialize(roots.filter("root != word"))
    min_length = variants.agg(F.min(length("word"))).first()[0]
    if min_length is None:
        return docs

    pattern = f"{letters}{{{max(min_length, 1)},}}+"
    exploded_matches = posexplode(regexp_extract_all("text", lit(pattern), 0)).alias(
        "at", "run"
    )
    matches = docs.select(document_key().alias("document"), exploded_matches)
    words = matches.withColumn(
        "word", translate("run", ascii_uppercase, ascii_lowercase)
    )
    edit = struct("at", _match_case(col("run"), col("root")).alias("replacement"))
    variants_by_doc = lookup(words, variants, "word", "document").groupBy("document")

    key_col = unused_column_name(docs, "document")
    edits_col = unused_column_name(docs, "edits")
    doc_edits = variants_by_doc.agg(sort_array(collect_set(edit))).toDF(
        key_col, edits_col
    )
    text = col("text")
    rewritten = replace_spans(text, _edits_to_spans(text, pattern, col(edits_col)))
    return (
        docs.withColumn(key_col, document_key())
        .join(doc_edits, key_col, "left")
        .withColumn("text", when(col(edits_col).isNull(), text).otherwise(rewritten))
        .drop(key_col, edits_col)
    )


def _match_case(word: Column, root: Column) -> Column:
    uppercased = translate(root, ascii_lowercase, ascii_uppercase)
    capitalized = overlay(root, substring(uppercased, 1, 1), 1, 1)
    return (
        when(word.rlike("[A-Z]") & ~word.rlike("[a-z]"), uppercased)
        .when(word.rlike("^[A-Z]"), capitalized)
        .otherwise(root)
    )


def _edits_to_spans(text: Column, pattern: str, edits: Column) -> Column:
    """Convert edits that reference ``pattern`` matches by index to spans with a ``replacement``."""

    def attach_replacements(matches: Column) -> Column:
        return transform(
            edits,
            lambda edit: matches[edit["at"]].withField(
                "replacement", edit["replacement"]
            ),
        )

    return let(find_match_spans(text, pattern), attach_replacements)
