"""Check token counts against reference tokenizers and incremental totals against a full recount."""

import base64
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tiktoken

from linkcast.llm.token_counts import BYTE_BPE_PATTERN, Vocabulary, count_tokens
from linkcast.llm.token_ledger import TokenLedger
from linkcast.stores import batch_table
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.support.tables import assert_same_rows, create_df

COUNT_SCHEMA = (
    "doc_id bigint, source string, lang string, tokenizer string, n_tokens bigint"
)
requires_vocabularies = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no vocabularies"
)


def compute_expected_counts(rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, *group_key, n_tokens in rows:
        doc_counts[tuple(group_key)] += 1
        token_counts[tuple(group_key)] += n_tokens or 0
    return [
        (*group_key, doc_counts[group_key], token_counts[group_key])
        for group_key in doc_counts
    ]


@requires_vocabularies
def test_token_counts_match_full_text_encoding(spark):
    rng = random.Random(0)
    fragments = [*" \n\u00a0\u2003é😀.7", "  ", "'s", "the", " word", "<|endoftext|>"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(200)]
    rows += [row[:2] for row in make_edge_case_rows()]
    rows += [
        (None, "a" + "\n" * size + " b") for size in (255, 256, 257, 258, 600, 600)
    ]
    filenames = ("byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model")
    vocabularies = [Vocabulary.read(filename) for filename in filenames]

    lines = map(bytes.split, vocabularies[0].contents.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    bpe = tiktoken.Encoding(
        "x", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    sp_model = sentencepiece.SentencePieceProcessor(
        model_proto=vocabularies[2].contents
    )
    encoders = (bpe.encode_ordinary, bpe.encode_ordinary, sp_model.encode)
    expected = [
        (doc_id, "web", "en", vocabulary.version, len(encode(text or "")))
        for doc_id, text in rows
        for vocabulary, encode in zip(vocabularies, encoders)
    ]
    assert_same_rows(
        count_tokens(with_conflicting_columns(documents(spark, rows)), vocabularies),
        expected,
    )
    assert count_tokens(documents(spark, []), vocabularies).collect() == []
    assert (
        count_tokens(documents(spark, [(1, None)]), vocabularies[:1]).first()[
            "n_tokens"
        ]
        == 0
    )


@requires_vocabularies
def test_counts_tokens_in_very_long_whitespace_run():
    counter = Vocabulary.read("byte_bpe_50k.tiktoken").counter()
    assert list(counter([b" " * 2_000_000 + b"a"])) == [2_000_000]


def test_totals_reflect_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "BATCHES_PER_SNAPSHOT", 3)
    rng, ledger, state, history = (
        random.Random(1),
        TokenLedger(spark, str(tmp_path)),
        {},
        [],
    )
    for batch_id in range(5):
        deleted_ids = rng.sample(range(40), 8)
        keys = rng.sample(
            [(i, version) for i in range(30) for version in ("v1", "v2", None)], 30
        )
        counts = [
            (
                i,
                rng.choice(["a", "b", None]),
                rng.choice(["en", None]),
                version,
                rng.randint(0, 3),
            )
            for i, version in keys
        ]
        state = {key: row for key, row in state.items() if key[0] not in deleted_ids}
        state.update(zip(keys, counts))
        deleted_df = with_conflicting_columns(
            create_df(
                spark, [(i,) for i in [*deleted_ids, *deleted_ids, None]], "doc_id int"
            )
        )
        assert ledger.commit(
            batch_id,
            with_conflicting_columns(create_df(spark, counts, COUNT_SCHEMA)),
            deleted_df,
        )
        history.append(compute_expected_counts(state.values()))
        assert_same_rows(ledger.totals(), history[-1])
    assert_same_rows(ledger.totals(before=2), history[1])


def test_commits_are_idempotent_and_atomic(spark, tmp_path):
    rows = [
        (1, "a", "en", "v", 5),
        (2, "b", "en", "v", None),
        *[(None, "a", "en", "v", 2)] * 2,
    ]
    counts_df = create_df(spark, [*rows, rows[0], (1, "z", "de", "v", 4)], COUNT_SCHEMA)
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    assert ledger.commit(0, counts_df) and ledger.commit(1)
    with pytest.raises(Exception, match="machine lost"):
        ledger.commit(
            2, counts_df.filter("IF(doc_id = 2, raise_error('machine lost'), true)")
        )
    assert_same_rows(ledger.totals(), compute_expected_counts(rows))

    resumed_ledger = TokenLedger(spark, str(tmp_path))
    assert resumed_ledger.commit(2, deleted=create_df(spark, [(2,)], "doc_id bigint"))
    files_before_replay = set(tmp_path.rglob("*"))
    assert not resumed_ledger.commit(0, counts_df)
    assert set(tmp_path.rglob("*")) == files_before_replay
    assert_same_rows(resumed_ledger.totals(), [("a", "en", "v", 3, 9)])


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="set TOKENIZER_DIR"):
        Vocabulary.read("byte_bpe_50k.json")
