"""Predefined corpus jobs. Each applies one operator to a full table and reports on every row."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    transform,
    trim,
    xxhash64,
)

from linkcast.llm import recipe
from linkcast.llm.conversation_repair import repair_conversations
from linkcast.llm.decontamination import find_contamination
from linkcast.llm.identifiers import DETECTORS, STANDARD_DETECTORS
from linkcast.llm.keyed_scores import score_texts
from linkcast.llm.language_id import LanguageIdentifier
from linkcast.llm.language_models import ppm_model, unigram_model
from linkcast.llm.mixing import sample_mixture
from linkcast.llm.near_duplicates import find_near_duplicates
from linkcast.llm.packing import pack_documents
from linkcast.llm.repeated_passages import remove_repeated_passages
from linkcast.llm.sanitization import TERM_KIND, sanitize
from linkcast.llm.sharding import assign_shards, document_size
from linkcast.llm.spelling_variants import group_spellings, extract_word_occurrences
from linkcast.llm.texts import text_bytes
from linkcast.llm.token_counts import Vocabulary, count_tokens
from linkcast.llm.token_ledger import TokenLedger
from linkcast.llm.top_k import exact_top_k, quantize
from linkcast.sources.scratch import materialize, scratch_path
from linkcast.sources.tables import read_table

NUM_SHARDS = 24
MIXTURE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
VOCABULARIES = ("byte_bpe_50k.tiktoken", MIXTURE_VOCABULARY)

# Fragments of the DuckDB reference queries that define the expected results of some jobs: the text
# with A-Z lowercased, and one row per n-gram of ``words``, where n is ``width``.
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NGRAMS_SQL = """unnest(range(1, len(words) - width + 2)) AS start,
    unnest([array_to_string(words[i:i + width - 1], ' ')
        FOR i IN range(1, len(words) - width + 2)]) AS run"""


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of similar byte size and include a checksum of each text.

    Identical texts are adjacent and share a shard unless a shard boundary has to split them.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        document_size().alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    sharded = assign_shards(docs, NUM_SHARDS, order=[xxhash64("text"), col("doc_id")])
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr("doc_id", "size", "text_crc32", *shard_exprs)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by kind, a hash of the offsets, and all redacted spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    def count_spans(*kinds: str) -> list[Column]:
        return [
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds
        ]

    return sanitize(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_spans(*STANDARD_DETECTORS),
        sha2(format_spans(*STANDARD_DETECTORS), 256).alias("base_sha256"),
        format_spans(*DETECTORS, TERM_KIND).alias("spans"),
        *count_spans("account", "secret", TERM_KIND),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and report the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = rf"""
WITH items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark),
docs AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
windows AS (
    SELECT item_id, least(len(words), 13) AS width, {_NGRAMS_SQL} FROM items WHERE len(words) > 0),
runs AS (SELECT doc_id, width, {_NGRAMS_SQL} FROM docs, (SELECT DISTINCT width FROM windows)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(r.start, r.start + width)) AS word
    FROM runs r JOIN windows USING (width, run))
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    queries = vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id")
    return exact_top_k(queries, vectors, k=5)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS vector
    FROM embeddings WHERE len(vector) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed by 20-gram deduplication and hash the remaining text."""
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}+|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


DEDUPLICATED_PASSAGES_SQL = rf"""
WITH docs AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words, 20 AS width
    FROM documents),
runs AS (SELECT doc_id, {_NGRAMS_SQL} FROM docs),
later AS (
    SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 80% four-word shingle similarity and flag the documents to keep."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_totals(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Count documents and tokens by source, language and tokenizer.

    Counts are stored in a ledger in ``ledger_dir``. Reruns on a changed table are incremental and
    commit only the inserts, updates and deletes.
    """
    ledger = TokenLedger(spark, ledger_dir or scratch_path(spark, "token-ledger"))
    ledger.sync(
        read_table(spark, data_dir, "documents"),
        list(map(Vocabulary.read, VOCABULARIES)),
    )
    return ledger.totals()


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under PPM and unigram models, with a 1/7 holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=7)
    word_model, train_tokens = unigram_model(docs, ~held_out)
    return score_texts(
        docs, {"words": word_model, "ppm": ppm_model(docs, ~held_out)}
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("words.length").alias("n_tokens"),
        col("words.known").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_p").alias("base_score"),
        col("ppm.log10_p").alias("score"),
        expr("-ppm.log10_p * log2(10) / ppm.length AS bits_per_byte"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with a 1/4 holdout."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(folds=4)
    model = LanguageIdentifier.fit(docs.filter(~held_out))
    return model.identify(docs.select("doc_id", "text")).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the standard mixture to the corpus token count, using each document at most twice."""
    docs = read_table(spark, data_dir, "documents")
    counts = materialize(count_tokens(docs, [Vocabulary.read(MIXTURE_VOCABULARY)]))
    tokens = col("n_tokens")
    identity = struct("doc_id", "n_tokens")
    mixture = sample_mixture(
        counts,
        recipe.build_mixture_levels(),
        max_epochs=2,
        tokens=tokens,
        identity=identity,
    )
    level_cols = recipe.domain().alias("domain"), "lang", "source"
    return mixture.select("doc_id", *level_cols, "epoch", "n_tokens", "tokens_used")


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's structural errors, minimum-cost edits and a hash of the repair."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).report()


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long, recurring word to the much more frequent word it may be a typo of."""
    return group_spellings(
        extract_word_occurrences(read_table(spark, data_dir, "documents"), min_length=7)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and report each chunk's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, Vocabulary.read("word_bpe_49k.json"), end_id=2).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out(folds: int) -> Column:
    """Flag one fold as the holdout set, using a CRC32 of the id so other tools can reproduce it."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
