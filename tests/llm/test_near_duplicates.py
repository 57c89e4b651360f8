"""Test near-duplicate groups against all-pairs comparison and SuperMinHash against its paper."""

import random
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from linkcast.llm import bucket_links
from linkcast.llm.joins import filter_duplicate_keys
from linkcast.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from linkcast.llm.superminhash import compute_signatures
from linkcast.llm.texts import GOLDEN_GAMMA, mix64
from tests.llm.corpora import (
    documents,
    generate_text,
    runs,
    with_conflicting_columns,
    split_words,
)
from tests.support.tables import assert_same_rows, create_df

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_brute_force(rows, shingle_size):
    words_by_id = {row[0]: split_words(row[1]) for row in rows}
    shingles = {
        i: set(runs(words, min(shingle_size, len(words)))) if words else set()
        for i, words in words_by_id.items()
    }
    edges = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= 80 * (len(shingles[a]) + len(shingles[b]) - overlap)
    )
    roots = find_connected_components(shingles, edges)
    return [(i, len(shingles[i]), root, i == root) for i, root in roots.items()]


def apply_random_edits(rng, text, edits):
    words = text.split()
    for i in rng.sample(range(len(words)), edits):
        words[i] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def count_existing_paths(writes):
    return sum(Path(urlparse(write.path).path).exists() for write in writes)


def test_early_stopping_signature_matches_full_permutations():
    size, rng = 16, np.random.default_rng(0)
    sets = [
        rng.integers(1 << 63, size=count, dtype=np.uint64)
        for count in (1, 3, 0, 20, 300)
    ]
    for members, signature in zip(sets, compute_signatures(sets, size)):
        expected = [(1 << 64) - 1] * size
        for element in members:
            slots = list(range(size))
            draws = mix64(
                element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
            )
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                expected[slots[rank]] = min(
                    expected[slots[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(1).integers(
        1 << 63, size=(600, 60), dtype=np.uint64
    )
    left = compute_signatures(list(elements[:, :45]), 128)
    right = compute_signatures(list(elements[:, 15:]), 128)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


def test_documents_sharing_boilerplate_are_kept_without_block_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(
        bucket_links, "_block_links", lambda *_: pytest.fail("compared blocks")
    )
    rng = random.Random(2)
    boilerplate = generate_text(rng, 100)
    rows = [(i, f"{boilerplate} {generate_text(rng, 20)}") for i in range(300)]
    assert find_near_duplicates(documents(spark, rows)).filter("kept").count() == 300


def test_thousands_of_hot_keys_are_split_across_partitions(spark):
    df = spark.range(90_000).selectExpr("id DIV 30 AS shingle", "id % 30 AS node")
    duplicates_df = filter_duplicate_keys(df, "shingle", "node").withColumn(
        "task", spark_partition_id()
    )
    counts_df = duplicates_df.groupBy("shingle").agg(
        count_distinct("task").alias("tasks"), F.count("*")
    )
    assert [row[2] for row in counts_df.collect()] == [30] * 3000
    assert counts_df.filter("tasks > 1").count() > 2700


def test_hot_key_does_not_affect_counts_of_other_keys(spark):
    keys = [*["hot"] * 50, "alone", "twice", "twice"]
    df = create_df(spark, enumerate(keys), "node bigint, band string")
    duplicates_df = filter_duplicate_keys(df, "band", "node")
    assert duplicates_df.filter("band = 'hot'").count() == 50
    assert_same_rows(
        duplicates_df.filter("band != 'hot'"), [(51, "twice", 2), (52, "twice", 2)]
    )


def test_keeps_one_row_per_duplicate_group(spark):
    expected = [
        (1, "repeated row"),
        (1, "same id"),
        (2, "named"),
        (None, "unnamed"),
        (3, ""),
        (3, ""),
    ]
    duplicates = [
        (1, "repeated row"),
        (None, "Named"),
        (None, "unnamed"),
        (4, "same ID"),
    ]
    docs = with_conflicting_columns(documents(spark, [*duplicates, *expected]))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
