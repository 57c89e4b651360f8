"""Group rare spellings in a corpus under frequent words at edit distance 1."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    when,
)

from linkcast.llm.joins import lookup
from linkcast.llm.trie_frontier import one_edit_pairs
from linkcast.sources.scratch import materialize

LATIN_LETTERS = r"[A-Za-z\xC0-\xFF]"


def extract_word_occurrences(
    docs: DataFrame, min_length: int = 1, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id, word`` for every maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null and empty texts produce no rows, long texts are not truncated,
    and duplicate rows are not removed.
    """
    matches = regexp_extract_all("text", lit(f"{letters}{{{max(min_length, 1)},}}+"), 0)
    words_df = docs.select("doc_id", explode(matches).alias("run"))
    word = col("run")
    # translate() is slow, so skip it for the majority of words, which have no uppercase letters.
    lowercased = when(
        word.rlike("[A-Z]"), translate(word, ascii_uppercase, ascii_lowercase)
    )
    return words_df.select("doc_id", lowercased.otherwise(word).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: float = 10,
    depth: int = 5,
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each sufficiently long, frequent word.

    ``occurrences`` has one row per occurrence of a ``word``, and ``n`` is the word's frequency.
    ``n_near`` counts its neighbours: words one code point insertion, deletion or substitution away.
    The most frequent neighbour (the lexicographically smallest on ties) is the word's ``form`` if
    it is at least ``dominance`` times as frequent; otherwise ``form`` and ``form_n`` are null.
    ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are skipped, and long words are not truncated. Other columns are ignored,
    and empty input gives empty output. For ``depth``, see :func:`one_edit_pairs`.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so dominance exceeds 1"
        )
    counts = materialize(
        occurrences.filter(length("word") >= max(min_length, 1))
        .groupBy(col("word").alias("spelling"))
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_count)
    )
    # Ids are assigned by descending frequency, so the best neighbour has the smallest id.
    ranked = counts.orderBy(desc("n"), "spelling")
    words = materialize(ranked.withColumn("word", monotonically_increasing_id()))
    neighbour_stats = (
        one_edit_pairs(words, depth)
        .selectExpr("stack(2, word, other, other, word) AS (word, other)")
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("other").alias("form"))
    )
    word_stats = materialize(words.join(neighbour_stats, "word", "left"))
    forms = words.selectExpr("word AS form", "spelling AS form_spelling", "n AS form_n")
    variants = lookup(word_stats.filter("form IS NOT NULL"), forms, "form", "word")
    variants = materialize(variants.filter(col("form_n") >= dominance * col("n")))
    roots = words.selectExpr("word AS root", "spelling AS root_spelling")
    resolved = lookup(_resolve_roots(variants), roots, "root", "word")
    variant_mapping = resolved.select(
        "word", "form_spelling", "root_spelling", "form_n"
    )
    return word_stats.join(variant_mapping, "word", "left").selectExpr(
        "spelling AS word",
        "form_spelling AS form",
        "coalesce(root_spelling, spelling) AS root",
        "n",
        "zeroifnull(n_near) AS n_near",
        "form_n",
    )


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping: each pass doubles the number of ``form`` links followed."""
    resolved = variants.withColumn("root", col("form"))
    while True:
        next_hops = resolved.selectExpr("word AS root", "root AS further")
        joined = materialize(lookup(resolved, next_hops, "root", "word", "left"))
        if joined.filter("further IS NOT NULL").isEmpty():
            return resolved
        resolved = joined.withColumn("root", coalesce("further", "root")).drop(
            "further"
        )
