"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.tables import create_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "shard slot size position _position _range document _document found spans row term node band"
    " digest key _key _row count _count _leaf _plan _copy _language path epoch n_tokens score"
    " training level tokenizer kept dotted.name block bitmap copies _salt"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from ``doc_id, text`` rows with optional ``lang, source``."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return create_df(spark, padded_rows, SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ten sur ba vel no"
) -> str:
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, tiny, non-ASCII and very long texts, and null metadata."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "One",
        "É \u00a0 İstanbul 😀 a\x00b \ufeffΣΑΣ",
        "x" * 200_000,
        generate_text(
            random.Random(first_id), 30_000, "ra ve thi on gul pa ze mo ith ul"
        ),
    ]
    rows = [(first_id + i, text, "en", "web") for i, text in enumerate(texts)]
    return [*rows, (-first_id, "no language and no source", None, None)]


def split_words(
    text: str | None, fold: bool = True, word: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    text = text or ""
    return re.findall(word, text.encode().lower().decode() if fold else text)


def runs(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]
