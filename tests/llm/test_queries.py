"""Test the predefined queries and the corpus pipeline on generated tables."""

import base64
import hashlib
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
import tiktoken
from pyspark.sql.functions import col, when

import corpus_pipeline
from linkcast.llm import queries
from linkcast.llm.token_counts import BYTE_BPE_PATTERN, Vocabulary
from linkcast.sources.scratch import materialize
from linkcast.sources.tables import read_table
from tests.llm import (
    test_conversation_repair,
    test_decontamination,
    test_near_duplicates,
)
from tests.llm.corpora import (
    SCHEMA,
    make_edge_case_rows,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_language_models import compute_unigram_scores
from tests.llm.test_packing import assert_unpadded, encode_with_reference_tokenizer
from tests.llm.test_sanitization import REFERENCE_DETECTORS, find_identifiers
from tests.llm.test_sharding import assert_contiguous_slots
from tests.llm.test_spelling_variants import WORD_PATTERN
from tests.llm.test_spelling_variants import (
    find_variants_brute_force as spelling_brute_force,
)
from tests.support.tables import assert_same_rows, run_sql, read_rows, write_table


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(read_rows(folder, "documents", "doc_id", "text"))


@pytest.mark.parametrize(
    "job, sql",
    [
        (queries.benchmark_overlap, queries.BENCHMARK_OVERLAP_SQL),
        (queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        (queries.deduplicated_passages, queries.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=["benchmark_overlap", "nearest_embeddings", "deduplicated_passages"],
)
def test_job_matches_reference_sql(spark, folder, job, sql):
    result, (columns, expected) = job(spark, folder), run_sql(folder, sql)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_document_shards(spark, folder, texts):
    result = queries.document_shards(spark, folder).collect()
    assert_contiguous_slots(result)
    assert {row["shard"] for row in result} == set(range(24))
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (i, len(data) + 8, zlib.crc32(data), "bytes") for i, data in encoded.items()
    ]
    assert_same_rows([tuple(row)[:4] for row in result], expected)
    sizes = [row["size"] for row in result]
    for boundary in range(1, 24):
        cumulative_size = sum(row["size"] for row in result if row["shard"] < boundary)
        assert abs(cumulative_size - boundary * sum(sizes) / 24) <= max(sizes) / 2


def test_personal_data(spark, folder, texts):
    result = queries.personal_data(spark, folder).collect()
    assert len(result) == len(texts)
    for row in result:
        spans = find_identifiers(texts[row["doc_id"]])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(kind for kind, *_ in spans)
        assert all(
            row[f"n_{kind}"] == kind_counts[kind] for kind in REFERENCE_DETECTORS
        )
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert row["spans"].startswith(serialized_spans)
        assert bool(row["spans"]) == bool(spans or row["n_account"] or row["n_secret"])
        assert row["n_secret"] == texts[row["doc_id"]].lower().count('token = "')


def test_near_duplicate_groups(spark, folder, texts):
    expected = test_near_duplicates.deduplicate_brute_force(texts.items(), 4)
    assert_same_rows(queries.near_duplicate_groups(spark, folder), expected)


def compute_expected_counts(rows):
    counts = defaultdict(list)
    for vocabulary in map(Vocabulary.read, queries.VOCABULARIES):
        lines = map(bytes.split, vocabulary.contents.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        encoding = tiktoken.Encoding(
            "plain", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        for _, text, lang, source in rows:
            counts[source, lang, vocabulary.version].append(
                len(encoding.encode_ordinary(text or ""))
            )
    return [
        (*group, len(token_counts), sum(token_counts))
        for group, token_counts in counts.items()
    ]


def test_token_totals_update_incrementally(spark, folder, tmp_path):
    rows = read_rows(folder, "documents", "doc_id", "text", "lang", "source")
    rows.append((None, "without an id", "en", "web"))
    updates = [(rows[2][0], None, *rows[2][2:]), (*rows[3][:2], None, rows[3][3])]
    new_snapshot = [*rows[4:], *updates, (-1, "inserted", "xx", None)]
    ledger_path = tmp_path / "ledger"
    for snapshot in (rows, new_snapshot, new_snapshot):
        write_table(tmp_path / "documents.parquet", [*snapshot, snapshot[9]], SCHEMA)
        assert_same_rows(
            queries.token_totals(spark, str(tmp_path), str(ledger_path)),
            compute_expected_counts(snapshot),
        )
    assert sorted(path.name for path in ledger_path.iterdir()) == ["batch=0", "batch=1"]
    delta_counts = (
        spark.read.parquet(f"{ledger_path}/batch=1/level=document")
        .groupBy("n_docs")
        .count()
    )
    assert_same_rows(delta_counts, [(-1, 4 * 2), (1, 3 * 2)])


def test_text_likelihoods(spark, folder, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    training_texts = [text for doc_id, text in texts.items() if not held_out[doc_id]]
    n_training_tokens = sum(len(split_words(text)) + 1 for text in training_texts)
    scores = zip(texts, compute_unigram_scores(training_texts, texts.values()))
    result = queries.text_likelihoods(spark, folder).collect()
    expected = [
        (i, held_out[i], n_tokens, n_known, n_training_tokens, log10_p)
        for i, (n_tokens, n_known, log10_p) in scores
    ]
    assert_same_rows([tuple(row)[:6] for row in result], expected)
    bits_per_byte = [row["bits_per_byte"] for row in result if row["held_out"]]
    assert 1 < sum(bits_per_byte) / len(bits_per_byte) < 3.5


def test_document_languages(spark, data_root):
    folder = str(data_root / "sf0.01")
    labels = dict(read_rows(folder, "documents", "doc_id", "lang"))
    result = queries.document_languages(spark, folder).filter("held_out").collect()
    assert (
        sum(row["lang_pred"] == labels[row["doc_id"]] for row in result)
        >= 0.98 * len(result)
        > 0
    )
    assert sum(row["rejected"] for row in result) <= 0.02 * len(result)


def test_training_mixture(spark, folder, texts):
    tokens_by_domain = Counter()
    for row in queries.training_mixture(spark, folder).collect():
        tokens_by_domain[row["domain"]] += row["tokens_used"]
    count_tokens = Vocabulary.read(queries.MIXTURE_VOCABULARY).counter()
    assert tokens_by_domain.total() == sum(
        count_tokens([text.encode() for text in texts.values()])
    )
    assert tokens_by_domain["web"] == pytest.approx(
        0.55 * tokens_by_domain.total(), abs=1
    )


def test_conversation_repairs(spark, folder):
    report, _ = test_conversation_repair.repair_brute_force(
        read_rows(folder, "conversations")
    )
    assert_same_rows(queries.conversation_repairs(spark, folder), report)


def test_spelling_groups(spark, tmp_path, texts):
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()][:60]
    write_table(tmp_path / "documents.parquet", rows, SCHEMA)
    words = [word for row in rows for word in split_words(row[1], word=WORD_PATTERN)]
    assert_same_rows(
        queries.spelling_groups(spark, str(tmp_path)), spelling_brute_force(words)
    )


def test_packed_pieces(spark, folder, texts):
    pieces = queries.packed_pieces(spark, folder).collect()
    assert_unpadded(pieces, 4096)
    ids = dict(
        zip(
            texts,
            encode_with_reference_tokenizer(
                Vocabulary.read("word_bpe_49k.json"), texts.values()
            ),
        )
    )
    offsets = Counter()
    for doc_id, start, length, checksum, doc_tokens, *_ in sorted(pieces):
        assert (start, doc_tokens) == (offsets[doc_id], len(ids[doc_id]))
        assert checksum == zlib.crc32(
            struct.pack(f"<{length}I", *ids[doc_id][start:][:length])
        )
        offsets[doc_id] += length
    assert offsets == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_pipeline_output_is_sharded_deduplicated_and_decontaminated(
    spark, folder, texts
):
    result = corpus_pipeline.run(spark, folder).collect()
    assert_contiguous_slots(result)
    rows = [(row["doc_id"], row["text"]) for row in result]
    items = read_rows(folder, "benchmark")
    assert len(texts) / 2 < len(set(rows)) == len(rows) and set(rows) < set(
        texts.items()
    )
    assert all(
        is_kept for *_, is_kept in test_near_duplicates.deduplicate_brute_force(rows, 5)
    )
    assert not any(
        test_decontamination.find_contamination_brute_force(text, items)[-1]
        for _, text in rows
    )


def test_chained_stages_drop_expected_rows_and_preserve_columns(spark, tmp_path):
    rng = random.Random(0)
    item = generate_text(rng, 20)
    long_text = generate_text(rng, 30_000)
    write_table(
        tmp_path / "benchmark.parquet", [(0, item)], test_decontamination.ITEM_SCHEMA
    )
    clean_rows = [
        *((i, generate_text(rng, 50)) for i in range(40)),
        (None, generate_text(rng, 50), None, None),
    ]
    injected_rows = [
        (50, long_text),
        (51, f"{long_text} ka"),
        (52, f"{item} {generate_text(rng, 30)}"),
        clean_rows[0],
    ]
    docs = with_conflicting_columns(
        documents(spark, [*clean_rows, *injected_rows, *make_edge_case_rows()[:3]])
    )
    columns, dropped = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        input_ids = Counter(row["doc_id"] for row in docs.collect())
        docs = materialize(stage(spark, docs, str(tmp_path)))
        dropped.append(
            set(input_ids - Counter(row["doc_id"] for row in docs.collect()))
        )
        assert docs.columns == columns
    assert (
        dropped[:3] == [{9000, 9001, 9002}, {0, 51}, {52}]
        and dropped[3]
        and not dropped[4]
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    write_table(
        tmp_path / "benchmark.parquet",
        [(0, "in no text")],
        test_decontamination.ITEM_SCHEMA,
    )
    rows = [
        *make_edge_case_rows(),
        *[(1, "a repeated row")] * 3,
        (None, "without an id", None, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    input_ids = Counter(row[0] for row in rows)
    dropped = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        dropped[name] = input_ids - Counter(row["doc_id"] for row in result.collect())
    empty_doc_ids = Counter([9000, 9001, 9002])
    assert (
        dropped["language_id"] >= empty_doc_ids and dropped["mixing"] >= empty_doc_ids
    )
    assert dropped["near_dedup"] == {1: 2} and dropped["mixing"][1] in (0, 3)
    assert not dropped["decontamination"] and not dropped["sharding"]


def test_mixture_language_shares_are_stable_when_most_labels_are_missing(
    spark, data_root
):
    folder = str(data_root / "sf0.01")
    docs = read_table(spark, folder, "documents").withColumn("truth", col("lang"))

    def compute_language_shares(df):
        labeled_df = materialize(
            corpus_pipeline.keep_known_languages(spark, df, folder)
        )
        word_counts = Counter()
        for row in corpus_pipeline.mix_to_weights(spark, labeled_df, folder).collect():
            word_counts[row["truth"]] += len(split_words(row["text"]))
        assert labeled_df.filter("lang IS NULL").isEmpty()
        return {
            lang: count / word_counts.total() for lang, count in word_counts.items()
        }

    masked_df = docs.withColumn("lang", when(col("doc_id") % 5 == 0, col("lang")))
    assert compute_language_shares(masked_df) == pytest.approx(
        compute_language_shares(docs), abs=0.01
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_table(tmp_path / "documents.parquet", [], SCHEMA)
    write_table(tmp_path / "benchmark.parquet", [], test_decontamination.ITEM_SCHEMA)
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("text", "shard", "slot")
        .collect()
        == []
    )
